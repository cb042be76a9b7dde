"""Streaming per-arm statistics for running experiments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import action_counts, ctr, is_like, is_view
from appgauge.functions.numeric import ratio
from appgauge.operators.experiments.registry import join_events_to_experiments
from appgauge.sources.schemas import BIGINT, DOUBLE, TEXT, struct_of
from appgauge.sources.sinks import replace_partitions
from appgauge.streaming.runner import LiveTable, StreamJob
from appgauge.streaming.state import SummaryTable, with_running_totals

_ARM_KEYS = ("experiment_id", "treated")
_MONITOR_SCHEMA = struct_of(
    experiment_id=BIGINT,
    arm=TEXT,
    users=BIGINT,
    likes=BIGINT,
    views=BIGINT,
    mean_ctr=DOUBLE,
    variance_ctr=DOUBLE,
)


def experiment_monitor(
    feed: DataFrame, experiments: DataFrame, job: StreamJob
) -> LiveTable:
    """Maintain each arm's size and the mean and variance of its per-user CTR.

    The state store holds each user's totals. A micro-batch moves affected users from their old
    (likes, views) pair to their new one. Statistics are computed from integer counts of those
    pairs, which avoids accumulating rounding error or rescanning an arm's users.

    ``experiments`` is read when the job starts, so register an experiment before its first event.
    """
    events = join_events_to_experiments(feed, experiments)
    totals = events.groupBy(*_ARM_KEYS, "user_id").agg(
        F.count("*").alias("events"), *action_counts()
    )
    outcome_summary = SummaryTable(
        f"{job.folder}/outcomes", [*_ARM_KEYS, "likes", "views"]
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        arm_stats = _compute_arm_statistics(
            outcome_summary.add(_compute_outcome_deltas(batch_df), batch_id)
        )
        replace_partitions(arm_stats, job.table, ["experiment_id"], summary=True)

    query = job.for_each_batch(with_running_totals(events, totals), "update", upsert)
    return LiveTable(feed.sparkSession, job.table, _MONITOR_SCHEMA, (query,))


def _compute_outcome_deltas(batch_df: DataFrame) -> DataFrame:
    """Emit +1 for each affected user's new outcome and -1 for their previous outcome, if any."""

    def build_delta(likes: Column, views: Column, users: Column) -> Column:
        return F.struct(
            likes.alias("likes"), views.alias("views"), users.alias("users")
        )

    likes, views = F.sum("likes"), F.sum("views")
    is_known = F.sum("events") > F.count_if(~F.col("is_total"))
    retraction = build_delta(
        likes - F.count_if(is_like()),
        views - F.count_if(is_view()),
        -is_known.cast("int"),
    )
    return (
        batch_df.groupBy(*_ARM_KEYS, "user_id")
        .agg(F.array(retraction, build_delta(likes, views, F.lit(1))).alias("moves"))
        .select(*_ARM_KEYS, F.inline("moves"))
    )


def _compute_arm_statistics(outcomes: DataFrame) -> DataFrame:
    users, user_ctr = F.col("users"), F.col("ctr")
    viewers = F.sum(F.when(user_ctr.isNotNull(), users))
    ctr_sum = F.sum(users * user_ctr)
    sum_sq_dev = F.sum(users * user_ctr * user_ctr) - ratio(ctr_sum * ctr_sum, viewers)
    arm = F.when(F.col("treated"), "treatment").otherwise("control").alias("arm")
    return (
        outcomes.select("*", ctr())
        .groupBy("experiment_id", arm)
        .agg(
            F.sum(users).alias("users"),
            F.sum(users * F.col("likes")).alias("likes"),
            F.sum(users * F.col("views")).alias("views"),
            ratio(ctr_sum, viewers).alias("mean_ctr"),
            ratio(
                F.when(F.min(user_ctr) < F.max(user_ctr), sum_sq_dev).otherwise(0),
                viewers - 1,
            ).alias("variance_ctr"),
        )
    )
