"""A/B test decision table and supporting CTR histograms."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.text import explode_segments
from appgauge.operators.distributions import assign_bins, count_bins, compute_histogram
from appgauge.operators.experiments.bootstrap import compute_bootstrap_interval
from appgauge.operators.experiments.significance import (
    SIGNIFICANCE_LEVEL,
    mann_whitney,
    welch_ttest,
)
from appgauge.operators.experiments.units import (
    NUM_BUCKETS,
    SEGMENT_COLUMNS,
    SMOOTHING_VIEWS,
    bucket_ctr,
    with_smoothed_ctr,
)
from appgauge.operators.joins import union_all
from appgauge.parameters import Arms
from appgauge.workspace import materialize

# Method name reported for each test, keyed by CTR variant.
WELCH_METHODS = {"raw": "welch", "smoothed": "smoothed_welch", "bucket": "bucket_welch"}
RANK_METHODS = {"raw": "mann_whitney", "bucket": "bucket_mann_whitney"}


def compute_ctr_variants(
    units: DataFrame,
    arms: Arms,
    alpha: float = SMOOTHING_VIEWS,
    num_buckets: int = NUM_BUCKETS,
    key_bits: int = 64,
) -> DataFrame:
    """Return per-unit raw and smoothed CTRs and per-bucket CTRs as ``rate`` / ``value`` rows."""
    stacked_ctrs = F.stack(
        F.lit(2), F.lit("raw"), "ctr", F.lit("smoothed"), "smoothed_ctr"
    )
    user_rates = with_smoothed_ctr(units, arms, alpha).select(
        "exp_group", stacked_ctrs.alias("rate", "value")
    )
    bucket_rates = bucket_ctr(units, num_buckets, key_bits).select(
        "exp_group", F.lit("bucket"), "bucket_ctr"
    )
    return materialize(user_rates.union(bucket_rates))


def build_decision_table(
    rates: DataFrame, draws: DataFrame, arms: Arms, level: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run six CTR tests and report whether each rejects the null hypothesis of no difference.

    The tests can disagree: a heterogeneous treatment effect can shift the ranks while barely
    changing the mean. The inputs come from ``compute_ctr_variants`` and ``poisson_bootstrap``.
    """

    def build_method_rows(
        results: DataFrame, statistic_col: str, methods: dict[str, str]
    ) -> DataFrame:
        def get_variant_value(col_name: str, variant: str) -> Column:
            return F.max(F.when(F.col("rate") == variant, F.col(col_name)))

        rows = [
            F.struct(
                F.lit(method).alias("method"),
                get_variant_value(statistic_col, variant).alias("statistic"),
                get_variant_value("p_value", variant).alias("p_value"),
            )
            for variant, method in methods.items()
        ]
        return results.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))

    rank_test_rates = rates.filter(F.col("rate").isin(*RANK_METHODS))
    test_results = union_all(
        build_method_rows(
            welch_ttest(rates, "value", arms, ["rate"]), "t", WELCH_METHODS
        ),
        build_method_rows(
            mann_whitney(rank_test_rates, "value", arms, ["rate"]), "u", RANK_METHODS
        ),
    )
    interval = compute_bootstrap_interval(draws, level).withColumn(
        "method", F.lit("bootstrap")
    )
    return union_all(
        test_results.withColumn("rejected", F.col("p_value") <= level), interval
    ).select("method", "statistic", "p_value", "ci_low", "ci_high", "rejected")


def rate_histograms(rates: DataFrame, draws: DataFrame, arms: Arms) -> DataFrame:
    """Compute histograms of raw, smoothed, bucket and bootstrap CTRs per ``rate`` and arm.

    Each CTR variant has its own bins. The bootstrap difference has a null ``exp_group``.
    """
    series = [
        (F.lit(arms.control), F.lit("bootstrap"), "control_ctr"),
        (F.lit(arms.treatment), F.lit("bootstrap"), "treatment_ctr"),
        (F.lit(None), F.lit("bootstrap_difference"), "difference"),
    ]
    bootstrap_rates = draws.select(F.stack(F.lit(len(series)), *chain(*series)))
    return compute_histogram(
        rates.union(bootstrap_rates), "value", ["exp_group"], panels=["rate"]
    )


def segment_histograms(
    segment_units: DataFrame, segment_cols: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute a ``ctr`` histogram for each value of each segment column, using shared bin edges."""
    binned = assign_bins(segment_units, "ctr", segment_cols).select(
        "*", explode_segments(segment_cols)
    )
    return count_bins(binned, ["dimension", "dimension_value"])
