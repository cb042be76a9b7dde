"""Streaming counts of new users per day and acquisition channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import cohort_columns, touchpoint_struct
from appgauge.sources.schemas import BIGINT, DATE, TEXT, struct_of
from appgauge.sources.sinks import overwrite_partitions
from appgauge.streaming.runner import LiveTable, StreamJob
from appgauge.streaming.state import BatchLedger, with_running_totals
from appgauge.workspace import materialize

_COHORT_KEYS = ("cohort_date", "source")
_COUNTS_SCHEMA = struct_of(cohort_date=DATE, source=TEXT, new_users=BIGINT)
_MEMBERSHIP_DELTAS_SCHEMA = struct_of(
    user_id=BIGINT, cohort_date=DATE, source=TEXT, change=BIGINT
)


def new_users(feed: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain cohort sizes, reassigning a user when an earlier event arrives late.

    The state store holds each user's first touch, so events from known users usually need no more
    work. Only a changed first touch adds the user to a cohort and retracts the old membership.
    """
    touchpoints = feed.select("user_id", touchpoint_struct().alias("touch"))
    first_touches = touchpoints.groupBy("user_id").agg(
        F.min("touch").alias("touch"), F.count("*").alias("events")
    )
    ledger = BatchLedger(feed.sparkSession, f"{job.folder}/moves", "cohort_date")

    def update_cohorts(batch_df: DataFrame, batch_id: int) -> None:
        assignments = materialize(_get_first_touch_users(batch_df))
        deltas = assignments.withColumn("change", F.lit(1)).to(
            _MEMBERSHIP_DELTAS_SCHEMA
        )
        known_users = assignments.filter("known")
        # A first touch can only move earlier, so older cohorts can be skipped.
        min_cohort_date = known_users.agg(F.min("cohort_date")).first()[0]
        if min_cohort_date is not None:
            days_to_scan = [day for day in ledger.days() if day >= min_cohort_date]
            prior_deltas = ledger.read(_MEMBERSHIP_DELTAS_SCHEMA, days_to_scan).filter(
                F.col("batch_id") < batch_id
            )
            deltas = deltas.unionByName(
                _build_membership_retractions(prior_deltas, known_users)
            )

        ledger.record(deltas, batch_id)
        days = ledger.days(batch_id)
        cohorts = ledger.read(_MEMBERSHIP_DELTAS_SCHEMA, days).groupBy(*_COHORT_KEYS)
        sizes = cohorts.agg(F.sum("change").alias("new_users"))
        overwrite_partitions(
            sizes.filter(F.col("new_users") > 0), job.table, days, "cohort_date"
        )

    query = job.for_each_batch(
        with_running_totals(touchpoints, first_touches), "update", update_cohorts
    )
    return LiveTable(feed.sparkSession, job.table, _COUNTS_SCHEMA, (query,))


def _get_first_touch_users(batch_df: DataFrame) -> DataFrame:
    """Return users whose first touch is in this micro-batch, flagged ``known`` if seen before."""
    is_total = F.col("is_total")
    return (
        batch_df.groupBy("user_id")
        .agg(
            F.min("touch").alias("first"),
            F.min(F.when(~is_total, F.col("touch"))).alias("first_in_batch"),
            (F.sum("events") > F.count_if(~is_total)).alias("known"),
        )
        .filter(F.col("first") == F.col("first_in_batch"))
        .select("user_id", *cohort_columns("first"), "known")
    )


def _build_membership_retractions(
    prior_deltas: DataFrame, users: DataFrame
) -> DataFrame:
    """Build the deltas that retract the given users' current cohort memberships."""
    return (
        prior_deltas.join(users, "user_id", "left_semi")
        .groupBy("user_id", *_COHORT_KEYS)
        .agg((-F.sum("change")).alias("change"))
        .filter(F.col("change") != 0)
    )
