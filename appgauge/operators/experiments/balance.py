"""Balance checks that verify experiment arms are comparable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.functions.numeric import max_columns, ratio, total
from appgauge.functions.probability import chi_square_p_value
from appgauge.functions.text import explode_segments
from appgauge.operators.experiments.significance import moments, welch_from_moments
from appgauge.operators.experiments.units import (
    UNIT_KEY,
    filter_experiment_events,
    weekly_user_ctr,
)
from appgauge.operators.joins import join_group_summary
from appgauge.parameters import Arms, Period
from appgauge.workspace import materialize

BALANCE_DIMENSIONS = ("os", "source", "gender", "age", "country")


def check_arm_balance(
    feed: DataFrame,
    period: Period,
    arms: Arms,
    dimensions: Sequence[str] = BALANCE_DIMENSIONS,
) -> DataFrame:
    """Test covariate balance between the arms with Pearson's chi-square test per dimension.

    A unit's category is its maximum value in the period; null is treated as its own category.
    """
    contingency_table = materialize(
        filter_experiment_events(feed, period, arms)
        .select(*UNIT_KEY, *dimensions)
        .distinct()
        .groupBy("user_id", "exp_group")
        .agg(*max_columns(*dimensions))
        .select("exp_group", explode_segments(dimensions))
        .groupBy("dimension", "dimension_value")
        .agg(
            F.count_if(arms.is_control()).alias("a"),
            F.count_if(arms.is_treatment()).alias("b"),
        )
    )
    arm_sizes = contingency_table.filter(F.col("dimension") == dimensions[0]).agg(
        total("a").cast("double").alias("n_a"), total("b").cast("double").alias("n_b")
    )
    a, b, n_a, n_b = (F.col(name) for name in ("a", "b", "n_a", "n_b"))
    # With two arms, a category's two (observed - expected)^2 / expected terms reduce to this one.
    chi_square_term = ratio((a * n_b - b * n_a) ** 2, n_a * n_b * (a + b))
    statistics = (
        join_group_summary(contingency_table, arm_sizes)
        .groupBy("dimension")
        .agg(
            F.count("*").alias("categories"),
            F.when(F.count("*") > 1, F.sum(chi_square_term)).alias("chi_square"),
        )
    )
    return (
        arm_sizes.select(F.explode(F.lit(list(dimensions))).alias("dimension"))
        .join(statistics, "dimension", "left")
        .fillna(0, "categories")
        .withColumn(
            "p_value", chi_square_p_value(F.col("chi_square"), F.col("categories") - 1)
        )
    )


def run_weekly_pairwise_tests(feed: DataFrame) -> DataFrame:
    """Run Welch's t-test on CTR for every pair of arms in each week.

    The self-join uses aggregated moments (one row per week and arm), not user-level rows.
    """
    weekly_moments = materialize(
        weekly_user_ctr(feed)
        .filter(F.col("views") > 0)
        .groupBy("week_start", "exp_group")
        .agg(moments(F.col("ctr")).alias("moments"))
    )
    control, treatment = (
        weekly_moments.withColumnsRenamed({"exp_group": f"{arm}_group", "moments": arm})
        for arm in ("control", "treatment")
    )
    pairs = control.join(treatment, "week_start")
    return welch_from_moments(
        pairs.filter(F.col("control_group") < F.col("treatment_group"))
    )
