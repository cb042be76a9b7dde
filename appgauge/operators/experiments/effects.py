"""Follow-up experiment analyses: cumulative tests, segment effects, guardrails, CUPED and MDE."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appgauge.functions.actions import action_counts, is_like, is_view
from appgauge.functions.dates import explode_date_range
from appgauge.functions.numeric import ratio, sample_variance
from appgauge.functions.text import explode_segments
from appgauge.operators.experiments.significance import (
    arm_moments,
    welch_from_moments,
    welch_ttest,
    with_q_values,
)
from appgauge.operators.experiments.units import (
    SEGMENT_COLUMNS,
    UNIT_KEY,
    ctr_by,
    filter_experiment_events,
    roll_up_ctr,
    user_ctr,
    user_ctr_by_segment,
)
from appgauge.operators.joins import union_all
from appgauge.parameters import Arms, Period
from appgauge.workspace import materialize

GUARDRAIL_METRICS = ("views", "active_days", "messages_sent")

# The sum of the standard normal quantiles for a two-sided level of 0.05 and a power of 0.8.
_MDE_Z_MULTIPLIER = 2.801585


def run_daily_cumulative_tests(
    feed: DataFrame, period: Period, arms: Arms
) -> DataFrame:
    """Run Welch's t-test on cumulative CTR as of each day, with no sequential testing correction."""
    unit_window = Window.partitionBy("user_id", "exp_group").orderBy("event_date")
    next_active_date = F.lead("event_date").over(unit_window)
    valid_until = F.coalesce(F.date_sub(next_active_date, 1), F.lit(period.end))
    cumulative_ctr = (
        filter_experiment_events(feed, period, arms)
        .groupBy(*UNIT_KEY, "event_date")
        .agg(*action_counts())
        .select(
            "exp_group",
            "event_date",
            valid_until.alias("until"),
            ratio(
                F.sum("likes").over(unit_window), F.sum("views").over(unit_window)
            ).alias("ctr"),
        )
        .withColumn(
            "as_of_date", explode_date_range(F.col("event_date"), F.col("until"))
        )
    )
    # A date spine with null CTR keeps days before the first event in the result.
    date_spine = feed.sparkSession.range(1, numPartitions=1).select(
        explode_date_range(F.lit(period.start), F.lit(period.end)).alias("as_of_date")
    )
    return welch_ttest(
        union_all(cumulative_ctr, date_spine), "ctr", arms, ["as_of_date"]
    )


def estimate_segment_effects(
    feed: DataFrame,
    period: Period,
    arms: Arms,
    segments: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Return the treatment effect, Welch p-value and FDR-adjusted ``q_value`` for each segment."""
    segment_keys = ["dimension", "dimension_value"]
    attribute_ctr = user_ctr_by_segment(feed, period, arms, segments)
    segment_ctr = roll_up_ctr(
        attribute_ctr.select("*", explode_segments(segments)),
        [*UNIT_KEY, *segment_keys],
    )
    effect = (F.col("mean_treatment") - F.col("mean_control")).alias("effect")
    tests = welch_ttest(segment_ctr, "ctr", arms, segment_keys)
    return with_q_values(
        tests.select(*segment_keys, "n_control", "n_treatment", effect, "p_value")
    )


def run_guardrail_tests(
    feed: DataFrame, messages: DataFrame, period: Period, arms: Arms
) -> DataFrame:
    """Run Welch's t-test on per-unit views, active days and messages sent, one row per ``metric``."""
    message_counts = (
        messages.filter(period.covers())
        .groupBy("user_id")
        .agg(F.count("receiver_id").alias("messages_sent"))
    )
    units = (
        filter_experiment_events(feed, period, arms)
        .groupBy(*UNIT_KEY)
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_distinct("event_date").alias("active_days"),
        )
        .join(message_counts, "user_id", "left")
        .fillna(0, "messages_sent")
    )
    metrics = [
        F.struct(F.lit(name).alias("metric"), *arm_moments(name, arms))
        for name in GUARDRAIL_METRICS
    ]
    summary = units.agg(F.array(*metrics).alias("metrics"))
    return welch_from_moments(summary.select(F.inline("metrics")))


def run_cuped_test(
    feed: DataFrame, period: Period, pre_period: Period, arms: Arms
) -> DataFrame:
    """Run Welch's t-test on CUPED-adjusted CTR, using pre-period CTR as the covariate.

    ``theta`` is the regression slope of CTR on pre-period CTR, pooled across both arms. Users with
    no pre-period views are not adjusted.
    """
    pre_period_ctr = ctr_by(feed.filter(pre_period.covers()), ["user_id"])
    units = materialize(
        user_ctr(feed, period, arms)
        .filter(F.col("views") > 0)
        .join(
            pre_period_ctr.select("user_id", F.col("ctr").alias("earlier")),
            "user_id",
            "left",
        )
        .select("exp_group", "ctr", "earlier")
    )
    slope = ratio(F.covar_samp("ctr", "earlier"), sample_variance("earlier"))
    theta, covariate_mean = units.agg(
        F.coalesce(slope, F.lit(0.0)), F.avg("earlier")
    ).first()
    centered_covariate = F.coalesce(
        F.col("earlier") - F.lit(covariate_mean), F.lit(0.0)
    )
    adjusted = units.withColumn("adjusted", F.col("ctr") - theta * centered_covariate)
    return welch_ttest(adjusted, "adjusted", arms).select(
        F.lit(theta).alias("theta"), "*"
    )


def estimate_minimum_detectable_effect(
    feed: DataFrame, end_date: date, durations: Sequence[int] = (7, 14, 21, 28)
) -> DataFrame:
    """Estimate the minimum detectable effect (MDE) on mean CTR for each duration in days.

    Assumes two equal-sized arms, a two-sided significance level of 0.05 and a power of 0.8.
    """

    def trailing_ctr(days: int) -> Column:
        in_period = Period.ending(end_date, days).covers()
        return ratio(
            F.count_if(in_period & is_like()), F.count_if(in_period & is_view())
        )

    users = (
        feed.filter(Period.ending(end_date, max(durations)).covers())
        .groupBy("user_id")
        .agg(*(trailing_ctr(days).alias(f"ctr_{days}") for days in durations))
    )
    summaries = [
        F.struct(
            F.lit(days).alias("length_days"),
            F.count(f"ctr_{days}").alias("users"),
            F.avg(f"ctr_{days}").alias("mean_ctr"),
            F.sqrt(sample_variance(f"ctr_{days}")).alias("std_ctr"),
        )
        for days in durations
    ]
    mde = _MDE_Z_MULTIPLIER * F.col("std_ctr") * F.sqrt(ratio(F.lit(4), "users"))
    return (
        users.agg(F.array(*summaries).alias("lengths"))
        .select(F.inline("lengths"))
        .withColumn("detectable_change", mde)
    )
