"""Sessionization of feed events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appgauge.functions.actions import action_counts
from appgauge.functions.dates import minutes_interval, slot_start
from appgauge.functions.numeric import sum_columns


def sessionize_feed(feed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each user's events into sessions at inactivity gaps longer than ``gap_minutes``.

    Events in the same time slot of that length always share a session, so they are pre-aggregated
    into one span. The window then processes at most one row per slot, even for the most active user.
    """
    spans = feed.groupBy("user_id", slot_start(gap_minutes)).agg(
        F.min("time").alias("span_start"),
        F.max("time").alias("span_end"),
        F.count("*").alias("event_count"),
        *action_counts(),
    )
    user_window = Window.partitionBy("user_id").orderBy("span_start")
    inactivity_gap = F.col("span_start") - F.lag("span_end").over(user_window)
    cumulative_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("opens", inactivity_gap > minutes_interval(gap_minutes))
        .withColumn("session", F.count_if("opens").over(cumulative_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("span_start").alias("session_start"),
            F.max("span_end").alias("session_end"),
            *sum_columns("event_count", "likes", "views"),
        )
        .drop("session")
    )
