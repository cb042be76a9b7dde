"""Analysis of all registered experiments in a single pass over the events."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import pooled_ctr
from appgauge.functions.dates import day_literal
from appgauge.functions.numeric import ratio
from appgauge.functions.probability import chi_square_p_value
from appgauge.operators.experiments.significance import (
    arm_moments,
    mann_whitney,
    welch_from_moments,
)
from appgauge.operators.experiments.units import UNIT_KEY, ctr_by
from appgauge.operators.joins import broadcast_join_if_small
from appgauge.parameters import Arms
from appgauge.sources.schemas import INT
from appgauge.workspace import materialize

_TREATED_FLAG = Arms(control=0, treatment=1)


def join_events_to_experiments(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return one row per feed event and matching experiment arm, with a ``treated`` flag.

    Experiments may overlap, and one without an ``end_date`` is still running. ``feed`` may be a
    streaming DataFrame.
    """
    unpivoted_arms = F.stack(
        F.lit(2), F.lit(False), "control_group", F.lit(True), "treatment_group"
    )
    arms = experiments.select(
        "experiment_id",
        "start_date",
        F.coalesce("end_date", F.lit(date.max)).alias("end_date"),
        unpivoted_arms.alias("treated", "exp_group"),
    )
    min_date, max_date = arms.agg(F.min("start_date"), F.max("end_date")).first()
    day = F.col("event_date")
    date_filter = (
        F.lit(False)
        if min_date is None
        else day.between(day_literal(min_date), day_literal(max_date))
    )
    return (
        broadcast_join_if_small(
            feed.filter(date_filter).select(day, *UNIT_KEY, "action"),
            arms,
            ["exp_group"],
        )
        .filter(day.between(F.col("start_date"), F.col("end_date")))
        .select("experiment_id", "treated", "user_id", "action")
    )


def build_experiment_scorecard(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return each experiment's viewer counts, pooled CTRs, and Welch and Mann-Whitney p-values."""
    events = join_events_to_experiments(feed, experiments).withColumn(
        "exp_group", F.col("treated").cast(INT)
    )
    units = materialize(ctr_by(events, ["experiment_id", *UNIT_KEY]).drop("user_id"))
    arm_ctrs = [
        pooled_ctr(in_arm).alias(f"{arm}_ctr")
        for arm, in_arm in _TREATED_FLAG.sides().items()
    ]
    welch_results = welch_from_moments(
        units.groupBy("experiment_id").agg(
            *arm_ctrs, *arm_moments("ctr", _TREATED_FLAG)
        )
    ).select(
        "experiment_id",
        "n_control",
        "n_treatment",
        "control_ctr",
        "treatment_ctr",
        F.col("p_value").alias("welch_p"),
    )
    mann_whitney_results = mann_whitney(
        units, "ctr", _TREATED_FLAG, ["experiment_id"]
    ).select("experiment_id", F.col("p_value").alias("mann_whitney_p"))
    return (
        experiments.select("experiment_id")
        .join(welch_results, "experiment_id", "left")
        .join(mann_whitney_results, "experiment_id", "left")
        .fillna(0, ["n_control", "n_treatment"])
    )


def check_split_integrity(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return each experiment's arm sizes, user overlap and 50/50 sample ratio mismatch (SRM) test."""
    arm_sizes = (
        join_events_to_experiments(feed, experiments)
        .groupBy("experiment_id", "user_id")
        .agg(
            F.bool_or(~F.col("treated")).alias("control"),
            F.bool_or("treated").alias("treatment"),
        )
        .groupBy("experiment_id")
        .agg(
            F.count_if("control").alias("control_users"),
            F.count_if("treatment").alias("treatment_users"),
            F.count_if(F.col("control") & F.col("treatment")).alias("users_in_both"),
        )
    )
    control = F.col("control_users")
    treatment = F.col("treatment_users")
    return (
        experiments.select("experiment_id")
        .join(arm_sizes, "experiment_id", "left")
        .fillna(0)
        .withColumn(
            "chi_square", ratio((control - treatment) ** 2, control + treatment)
        )
        .withColumn("p_value", chi_square_p_value(F.col("chi_square"), F.lit(1)))
    )
