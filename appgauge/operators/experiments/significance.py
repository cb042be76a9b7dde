"""Two-sided significance tests for the difference between two arms.

Each test skips null values and returns one row per ``by`` group, or exactly one row without ``by``.
Undefined results, such as a t statistic for constant data, are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.numeric import ratio, sample_variance, total
from appgauge.functions.probability import (
    normal_two_sided_p_value,
    student_t_two_sided_p_value,
)
from appgauge.operators.experiments.units import (
    NUM_BUCKETS,
    SMOOTHING_VIEWS,
    bucket_ctr,
    outcome_counts,
    with_smoothed_ctr,
)
from appgauge.operators.joins import join_group_summary
from appgauge.operators.ordering import (
    with_window_aggregates,
    group_sum,
    running_min,
    running_sum,
)
from appgauge.parameters import Arms
from appgauge.workspace import materialize

SIGNIFICANCE_LEVEL = 0.05


def moments(value: Column) -> Column:
    """Aggregate a sample into a struct of t-test inputs: ``n``, ``mean`` and ``variance``."""
    return F.struct(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        sample_variance(value).alias("variance"),
    )


def welch_from_moments(arm_stats: DataFrame) -> DataFrame:
    """Replace the ``moments`` columns ``control`` and ``treatment`` with Welch's t-test results."""
    control = F.col("control")
    treatment = F.col("treatment")
    se_squared = [ratio(arm["variance"], arm["n"]) for arm in (control, treatment)]
    diff_variance = se_squared[0] + se_squared[1]
    dof_denominator = ratio(se_squared[0] ** 2, control["n"] - 1) + ratio(
        se_squared[1] ** 2, treatment["n"] - 1
    )
    result_columns = {
        "n_control": control["n"],
        "n_treatment": treatment["n"],
        "mean_control": control["mean"],
        "mean_treatment": treatment["mean"],
        "t": ratio(control["mean"] - treatment["mean"], F.sqrt(diff_variance)),
        "dof": ratio(diff_variance**2, dof_denominator),
    }
    return (
        arm_stats.withColumns(result_columns)
        .withColumn("p_value", student_t_two_sided_p_value(F.col("t"), F.col("dof")))
        .drop("control", "treatment")
    )


def arm_moments(value_col: str, arms: Arms) -> list[Column]:
    """Return the control and treatment aggregates expected by ``welch_from_moments``."""
    return [
        moments(F.when(in_arm, F.col(value_col))).alias(arm)
        for arm, in_arm in arms.sides().items()
    ]


def welch_ttest(
    df: DataFrame, value_col: str, arms: Arms, by: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's t-test, returning each arm's size and mean, ``t``, ``dof`` and ``p_value``."""
    return welch_from_moments(df.groupBy(*by).agg(*arm_moments(value_col, arms)))


def smoothed_ttest(
    units: DataFrame, arms: Arms, alpha: float = SMOOTHING_VIEWS
) -> DataFrame:
    """Run Welch's t-test on smoothed CTR, which reduces noise from users with few views."""
    return welch_ttest(with_smoothed_ctr(units, arms, alpha), "smoothed_ctr", arms)


def mann_whitney(
    df: DataFrame, value_col: str, arms: Arms, by: Sequence[str] = ()
) -> DataFrame:
    """Run the Mann-Whitney U test, returning arm sizes, control's ``u``, ``z`` and ``p_value``.

    The p-value uses the normal approximation with tie and continuity correction. Ties are aggregated
    into one row per distinct value, and ranks come from a distributed running count.
    """
    tie_counts = (
        df.filter(F.col(value_col).isNotNull() & arms.covers())
        .groupBy(*by, value_col)
        .agg(*(F.count_if(in_arm).alias(arm) for arm, in_arm in arms.sides().items()))
    )
    return mann_whitney_from_ties(tie_counts, value_col, by)


def mann_whitney_from_ties(
    tie_counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run the Mann-Whitney U test from ``control`` and ``treatment`` counts per distinct value."""
    ranked = with_window_aggregates(
        tie_counts, [value_col], by, treated_upto=running_sum("treatment")
    )
    return _mann_whitney_from_rank_sums(
        ranked.groupBy(*by).agg(*_rank_sum_aggregates())
    )


def run_bucket_tests(
    units: DataFrame, arms: Arms, num_buckets: int = NUM_BUCKETS, key_bits: int = 64
) -> DataFrame:
    """Run Welch's t-test on hash bucket CTRs and append the Mann-Whitney ``u`` and ``u_p_value``."""
    bucket_rates = materialize(bucket_ctr(units, num_buckets, key_bits))
    mann_whitney_results = mann_whitney(bucket_rates, "bucket_ctr", arms).select(
        "u", F.col("p_value").alias("u_p_value")
    )
    return join_group_summary(
        welch_ttest(bucket_rates, "bucket_ctr", arms), mann_whitney_results
    )


def delta_method_test(units: DataFrame, arms: Arms) -> DataFrame:
    """Test the change in pooled CTR, with a standard error that treats users as independent."""
    outcomes = materialize(outcome_counts(units))
    arm_filters = arms.sides()
    likes = F.col("likes")
    views = F.col("views")

    def arm_sum(value: Column, arm: str) -> Column:
        return total(value * F.col("units"), arm_filters[arm])

    def variance(arm: str) -> Column:
        n = total("units", arm_filters[arm])
        residual = likes - F.col(f"{arm}_ctr") * views
        return ratio(n, n - 1) * ratio(
            arm_sum(residual**2, arm), arm_sum(views, arm) ** 2
        )

    arm_ctrs = outcomes.agg(
        *(
            ratio(arm_sum(likes, arm), arm_sum(views, arm)).alias(f"{arm}_ctr")
            for arm in arm_filters
        )
    )
    return (
        join_group_summary(outcomes, arm_ctrs)
        .agg(
            F.max("control_ctr").alias("control_ctr"),
            F.max("treatment_ctr").alias("treatment_ctr"),
            F.max(F.col("treatment_ctr") - F.col("control_ctr")).alias("difference"),
            F.sqrt(variance("control") + variance("treatment")).alias("std_error"),
        )
        .withColumn(
            "p_value", normal_two_sided_p_value(F.abs(ratio("difference", "std_error")))
        )
    )


def with_q_values(tests: DataFrame) -> DataFrame:
    """Add Benjamini-Hochberg adjusted p-values, computed over all rows with a non-null ``p_value``."""
    tests = materialize(tests)
    p_value_counts = (
        tests.filter(F.col("p_value").isNotNull()).groupBy("p_value").count()
    )
    ranked = with_window_aggregates(
        p_value_counts, ["p_value"], rank=running_sum("count"), tests=group_sum("count")
    )
    scaled = ranked.selectExpr("p_value", "p_value * tests / rank AS q")
    adjusted = with_window_aggregates(
        scaled, [F.desc("p_value")], q_value=running_min("q")
    )
    return tests.join(adjusted, "p_value", "left").select(*tests.columns, "q_value")


def _rank_sum_aggregates() -> list[Column]:
    # Cast to double because cubing a large tie count overflows a 64-bit integer.
    tie_count = (F.col("control") + F.col("treatment")).cast("double")
    u_contribution = F.col("treated_upto") - F.col("treatment") / 2
    return [
        total("control").alias("n_control"),
        total("treatment").alias("n_treatment"),
        F.sum(F.col("control") * u_contribution).alias("u"),
        F.sum(tie_count * tie_count * tie_count - tie_count).alias("tie_term"),
        F.count("*").alias("distinct_values"),
    ]


def _mann_whitney_from_rank_sums(rank_sums: DataFrame) -> DataFrame:
    n = (F.col("n_control") + F.col("n_treatment")).cast("double")
    num_pairs = F.col("n_control").cast("double") * F.col("n_treatment")
    sigma = F.sqrt(num_pairs / 12 * (n + 1 - ratio("tie_term", n * (n - 1))))
    z = ratio(F.abs(F.col("u") - num_pairs / 2) - 0.5, sigma)
    return (
        rank_sums.withColumn("u", F.when(num_pairs > 0, F.col("u")))
        .withColumn("z", F.when(F.col("distinct_values") > 1, z))
        .withColumn("p_value", normal_two_sided_p_value(F.col("z")))
        .drop("tie_term", "distinct_values")
    )
