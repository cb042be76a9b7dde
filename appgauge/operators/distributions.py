"""Exact quantiles, descriptive statistics and histograms.

Spark's ``percentile`` keeps a group's distinct values in one task's memory and ``summary`` does not
interpolate, so quantiles are computed from a distributed cumulative count instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.numeric import ratio, total
from appgauge.operators.joins import join_group_summary, join_null_safe
from appgauge.operators.ordering import with_window_aggregates, group_sum, running_sum
from appgauge.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def compute_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the count ``n`` and one exact quantile per entry of ``probabilities``, ignoring nulls.

    Quantile ``p`` is interpolated linearly at position ``p * (n - 1)`` of the sorted values.
    ``weight`` names an optional column of frequency weights.
    """
    cumulative_counts = _compute_cumulative_counts(
        df.filter(F.col(value_col).isNotNull()), value_col, by, weight
    )
    return cumulative_counts.groupBy(*by).agg(
        total("_copies").alias("n"),
        *(_quantile(value_col, p).alias(name) for name, p in probabilities.items()),
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, quartiles and max per group and ``metric``."""
    keys = [*by, "metric"]
    numeric_df = df.select(*by, *(F.col(name).cast("double") for name in columns))
    unpivoted_df = numeric_df.unpivot(list(by), list(columns), "metric", "value")

    n, mean = total("_copies"), ratio("_sum", "_n")
    sum_of_squares = F.sum(F.col("_copies") * (F.col("value") - mean) ** 2)
    std = F.when(
        F.min("value") < F.max("value"), F.sqrt(ratio(sum_of_squares, n - 1))
    ).when(n > 1, 0.0)
    return (
        _compute_cumulative_counts(unpivoted_df, "value", keys)
        .groupBy(*keys)
        .agg(
            n.alias("n"),
            F.max(mean).alias("mean"),
            std.alias("std"),
            F.min("value").alias("minimum"),
            *(_quantile("value", p).alias(name) for name, p in QUARTILES.items()),
            F.max("value").alias("maximum"),
        )
    )


def compute_histogram(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    bins: int | None = None,
    panels: Sequence[str] = (),
) -> DataFrame:
    """Count non-null values in equal-width bins from min to max, including empty bins.

    The ``by`` groups share bin edges so they can be overlaid, while each combination of ``panels``
    gets its own edges. If ``bins`` is omitted, the bin count is estimated from the data.
    Returns the group columns, ``bin``, ``bin_low``, ``bin_high`` and ``units``.
    """
    return count_bins(assign_bins(df, value_col, by, bins, panels), [*panels, *by])


def assign_bins(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    bins: int | None = None,
    panels: Sequence[str] = (),
) -> DataFrame:
    """Return each distinct value with its count (``units``), ``bin`` and bin layout.

    This is the first step of ``compute_histogram``. Callers can regroup the rows before
    ``count_bins`` without changing the bin edges.
    """
    if bins is not None and bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {bins}")
    counts = materialize(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*panels, *by, F.col(value_col).cast("double").alias(value_col))
        .agg(F.count("*").alias("units"))
    )
    counts_with_layout = join_group_summary(
        counts,
        materialize(_compute_bin_layout(counts, value_col, bins, panels)),
        panels,
    )
    bin_index = F.floor(
        ratio(F.col(value_col) - F.col("_low"), "_span") * F.col("_bins")
    )
    return counts_with_layout.withColumn(
        "bin", F.least(bin_index, F.col("_bins") - 1).cast("int")
    )


def count_bins(binned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the edges and count of every bin per group; the second step of ``compute_histogram``."""
    layout_cols = ["_low", "_span", "_bins"]
    bin_counts = binned.groupBy(*by, "bin").agg(F.sum("units").alias("units"))
    bin_spine = (
        binned.select(*by, *layout_cols)
        .distinct()
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)))
    )

    def bin_edge(index: Column) -> Column:
        return F.col("_low") + F.col("_span") * index / F.col("_bins")

    return join_null_safe(bin_spine, bin_counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        bin_edge(F.col("bin")).alias("bin_low"),
        bin_edge(F.col("bin") + 1).alias("bin_high"),
        F.coalesce("units", F.lit(0)).alias("units"),
    )


def _compute_cumulative_counts(
    df: DataFrame, value_col: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return distinct values with their frequency, cumulative count, and group count and sum."""
    frequency = F.count(value_col) if weight is None else F.sum(weight)
    counts = (
        df.groupBy(*by, value_col)
        .agg(frequency.alias("_copies"))
        .withColumn("_mass", F.col("_copies") * F.col(value_col).cast("double"))
    )
    totals = {"_n": group_sum("_copies"), "_sum": group_sum("_mass")}
    return with_window_aggregates(
        counts, [value_col], by, _upto=running_sum("_copies"), **totals
    )


def _quantile(value_col: str, probability: float) -> Column:
    """Build an interpolated quantile aggregate over the output of ``_compute_cumulative_counts``."""

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("_upto") > index, F.col(value_col).cast("double")))

    position = (F.col("_n") - 1) * float(probability)
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _compute_bin_layout(
    counts: DataFrame, value_col: str, bins: int | None, panels: Sequence[str]
) -> DataFrame:
    """Compute each panel's minimum value, range and number of bins."""
    value_range = F.col("high") - F.col("low")
    if bins is None:
        stats = compute_quantiles(
            counts, value_col, {"low": 0, **QUARTILES, "high": 1}, panels, "units"
        )
        # The Freedman-Diaconis rule, clamped between Sturges' rule and twice the square-root rule.
        fd_bins = ratio(
            value_range * F.pow("n", 1 / 3), 2 * (F.col("p75") - F.col("p25"))
        )
        sturges_bins = F.round(F.log2("n"), 12) + 1
        num_bins = F.ceil(F.greatest(sturges_bins, F.least(2 * F.sqrt("n"), fd_bins)))
    else:
        stats = counts.groupBy(*panels).agg(
            F.min(value_col).alias("low"), F.max(value_col).alias("high")
        )
        num_bins = F.lit(bins)
    return stats.select(
        *panels,
        F.col("low").alias("_low"),
        value_range.alias("_span"),
        F.when(value_range > 0, num_bins).otherwise(1).cast("int").alias("_bins"),
    )
