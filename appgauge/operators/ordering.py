"""Ranks, running totals and top-N rows for groups of any size.

A window partitioned by experiment arm would sort the whole arm in one task. These operators split
each group into partitions, process them in parallel, and merge only a few rows per partition.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appgauge.functions.hashing import seeded_hash
from appgauge.operators.joins import join_null_safe
from appgauge.workspace import materialize

_RANGE_ID_COLUMN = "_range"

# For limits up to this size, Spark applies a per-task group limit before a ranking window.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1_000
_TOP_N_SHARDS = 256


class Accumulator(NamedTuple):
    """A window aggregate and the function that merges its partial results across range partitions.

    The window frame ends ``reach`` rows after the current row, or spans the whole group if ``reach``
    is ``None``.
    """

    column: str
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    reach: int | None = 0


def _add_offset(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def running_sum(column: str) -> Accumulator:
    """Return an accumulator for the sum of a non-null column up to and including the current row."""
    return Accumulator(column, F.sum, _add_offset)


def running_min(column: str) -> Accumulator:
    """Return an accumulator for the minimum up to and including the current row."""
    return Accumulator(column, F.min, F.least)


def preceding_min(column: str) -> Accumulator:
    """Return an accumulator for the minimum before the current row."""
    return Accumulator(column, F.min, F.least, reach=-1)


def group_sum(column: str) -> Accumulator:
    """Return an accumulator for the sum over the row's whole group."""
    return Accumulator(
        column, F.sum, lambda own, group_total: F.coalesce(group_total, own), reach=None
    )


def with_window_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    **accumulators: Accumulator,
) -> DataFrame:
    """Add one column per accumulator, computed over each ``by`` group in ``order_by`` order.

    Rows are range-partitioned and aggregated within each partition, then merged with offsets from
    the group's other partitions. Equal sort keys share a partition, so pre-aggregate heavily tied
    values into one row to avoid skew.
    """
    # Range bounds are sampled, so checkpoint to keep them stable for both consumers and for retries.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )
    partition_window = Window.partitionBy(_RANGE_ID_COLUMN, *by)
    results = {}
    for name, acc in accumulators.items():
        window = partition_window
        if acc.reach is not None:
            window = partition_window.orderBy(*order_by).rowsBetween(
                Window.unboundedPreceding, acc.reach
            )
        results[name] = acc.aggregate(acc.column).over(window)

    # Adaptive query execution coalesces a small input into one partition, which needs no offsets.
    num_partitions = partitioned.rdd.getNumPartitions()
    if num_partitions > 1:
        offsets = F.broadcast(_compute_partition_offsets(partitioned, by, accumulators))
        repartitioned = partitioned.repartitionById(num_partitions, _RANGE_ID_COLUMN)
        partitioned = join_null_safe(
            repartitioned, offsets, [_RANGE_ID_COLUMN, *by], "left"
        )
        for name, acc in accumulators.items():
            results[name] = acc.merge(results[name], F.col("_carried")[name])
    return partitioned.withColumns(results).drop(_RANGE_ID_COLUMN, "_carried")


def _compute_partition_offsets(
    partitioned: DataFrame, by: Sequence[str], accumulators: Mapping[str, Accumulator]
) -> DataFrame:
    """Compute the cross-partition aggregates to merge into each range partition's partial results.

    Only groups that cross a partition boundary are included, so there are at most two rows per
    partition.
    """
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        acc.aggregate(name)
        .over(group_window if acc.reach is None else preceding_window)
        .alias(name)
        for name, acc in accumulators.items()
    )
    return (
        partitioned.groupBy(_RANGE_ID_COLUMN, *by)
        .agg(
            *(
                acc.aggregate(acc.column).alias(name)
                for name, acc in accumulators.items()
            )
        )
        .withColumns(
            {"_carried": F.struct(*offsets), "_ranges": F.count("*").over(group_window)}
        )
        .filter(F.col("_ranges") > 1)
        .select(_RANGE_ID_COLUMN, *by, "_carried")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must be unique within each group."""
    with_ones = df.withColumn("_one", F.lit(1))
    return with_window_aggregates(
        with_ones, order_by, by, **{name: running_sum("_one")}
    ).drop("_one")


def top_rows(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    by: Sequence[str],
    name: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1, without sending a whole group to one task."""

    def limit_per_group(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn(name, row_number).filter(F.col(name) <= n)

    if n > _WINDOW_GROUP_LIMIT_THRESHOLD:
        df = limit_per_group(df, *by, F.pmod(F.hash(*df.columns), _TOP_N_SHARDS))
    return limit_per_group(df, *by)


def sample_exact(
    df: DataFrame, n: int, by: Sequence[str], key: str, seed: int
) -> DataFrame:
    """Sample exactly ``n`` rows per group, or all if fewer, uniformly and without replacement.

    ``key`` must be unique within each group. The sample depends only on the seed and the keys.
    """
    return top_rows(df, n, [seeded_hash(seed, *by, key), key], by, "_draw").drop(
        "_draw"
    )
