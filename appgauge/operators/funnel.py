"""Conversion funnel for measuring new user drop-off."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import (
    cohort_columns,
    is_like,
    is_view,
    touchpoint_struct,
)
from appgauge.functions.dates import to_event_date, minutes_interval, period_start
from appgauge.functions.numeric import ratio
from appgauge.operators.joins import join_lookup, union_all
from appgauge.operators.replies import filter_messages_between_users
from appgauge.workspace import materialize

_COHORT_KEY = ("cohort_week", "source")


def new_user_funnel(
    feed: DataFrame, messages: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count ``users`` per cohort week and source, and how many viewed, liked, messaged and returned.

    A user reaches each stage with their earliest qualifying event at or after the previous stage,
    within ``window_days`` of their first feed event. ``messaged`` requires a message to another
    user, and ``returned`` requires a feed event on a later date than that message. ``conversion`` is
    the fraction of users who complete the funnel.
    """
    event_time = F.col("time")
    visits = materialize(
        feed.groupBy("user_id", "event_date", "source").agg(
            F.min(event_time).alias("time"),
            F.min(F.when(is_view(), event_time)).alias("viewed_at"),
        )
    )
    first_touches = visits.groupBy("user_id").agg(
        F.min(touchpoint_struct()).alias("start"),
        F.min("viewed_at").alias("reached_at"),
    )
    first_day, source = cohort_columns("start")
    deadline = F.col("start.time") + minutes_interval(window_days * 24 * 60)
    users = first_touches.select(
        "user_id",
        period_start("week", first_day).alias("cohort_week"),
        source,
        deadline.alias("deadline"),
        "reached_at",
    )

    def compute_next_stage(previous_stage: DataFrame, events: DataFrame) -> DataFrame:
        return materialize(
            join_lookup(events.select("user_id", "time"), previous_stage, "user_id")
            .filter(
                (event_time >= F.col("reached_at")) & (event_time < F.col("deadline"))
            )
            .groupBy("user_id", *_COHORT_KEY, "deadline")
            .agg(F.min(event_time).alias("reached_at"))
        )

    viewed = users.filter(F.col("reached_at") < F.col("deadline"))
    liked = compute_next_stage(viewed, feed.filter(is_like()))
    messaged = compute_next_stage(liked, filter_messages_between_users(messages))
    next_midnight = F.date_add(to_event_date("reached_at"), 1).cast("timestamp_ntz")
    returned = compute_next_stage(
        messaged.withColumn("reached_at", next_midnight), visits
    )

    stages = dict(
        users=users, viewed=viewed, liked=liked, messaged=messaged, returned=returned
    )
    stage_users = (
        df.select(*_COHORT_KEY, F.col("user_id").alias(name))
        for name, df in stages.items()
    )
    return (
        union_all(*stage_users)
        .groupBy(*_COHORT_KEY)
        .agg(*(F.count(name).alias(name) for name in stages))
        .withColumn("conversion", ratio("returned", "users"))
    )
