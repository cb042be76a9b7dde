"""Lifetime user profiles, one row per user, that can be updated incrementally in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import action_counts, touchpoint_struct
from appgauge.functions.numeric import sum_columns
from appgauge.operators.activity import USER_DAY_KEY, app_events
from appgauge.operators.joins import union_all

_COUNT_COLUMNS = ("likes", "views", "messages_sent")


def build_profile_state(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build mergeable profile state, keeping the set of active days and first feed touchpoint."""
    return (
        app_events(feed, messages)
        .groupBy(*USER_DAY_KEY, "in_feed", "source")
        .agg(
            F.min("time").alias("time"),
            F.max("time").alias("last_seen"),
            *action_counts(),
            F.count("receiver_id").alias("messages_sent"),
        )
        .groupBy("user_id")
        .agg(
            F.min("time").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.collect_set("event_date").alias("days"),
            *sum_columns(*_COUNT_COLUMNS),
            F.min(F.when(F.col("in_feed"), touchpoint_struct())).alias("first_touch"),
        )
    )


def merge_profile_states(*states: DataFrame) -> DataFrame:
    """Merge profile states. Equivalent to building one state from all the underlying events."""
    return (
        union_all(*states)
        .groupBy("user_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
            *sum_columns(*_COUNT_COLUMNS),
            F.min("first_touch").alias("first_touch"),
        )
    )


def finalize_user_profiles(state: DataFrame) -> DataFrame:
    """Convert profile state to the analyst-facing schema."""
    return state.select(
        "user_id",
        "first_seen",
        "last_seen",
        F.size("days").cast("bigint").alias("active_days"),
        *_COUNT_COLUMNS,
        "first_touch.source",
    )
