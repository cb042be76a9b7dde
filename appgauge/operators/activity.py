"""Per-user feed and messenger activity aggregations, shared by most other operators.

Every operator here starts with an aggregation, so Spark applies a map-side combine before the
shuffle. This limits skew: an account with a third of the events yields one row per task and day.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appgauge.functions.actions import action_counts
from appgauge.functions.dates import explode_date_range
from appgauge.functions.numeric import sum_columns, total
from appgauge.operators.joins import union_all

USER_DAY_KEY = ("event_date", "user_id")


def app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union feed and message events, flagging each row's source with ``in_feed``."""
    return union_all(
        feed.withColumn("in_feed", F.lit(True)),
        messages.withColumn("in_feed", F.lit(False)),
    )


def aggregate_app_usage(
    feed: DataFrame, messages: DataFrame, by: Sequence[str] = USER_DAY_KEY
) -> DataFrame:
    """Aggregate usage of each service, by default per day and user. Received messages do not count.

    ``feed_rows`` and ``message_rows`` count all events; ``messages_sent`` counts only those with
    a non-null ``receiver_id``.
    """
    return (
        app_events(feed, messages)
        .groupBy(*by)
        .agg(
            F.count_if("in_feed").alias("feed_rows"),
            F.count_if(~F.col("in_feed")).alias("message_rows"),
            *action_counts(),
            F.count("receiver_id").alias("messages_sent"),
        )
    )


def build_attribute_cells(feed: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Pre-aggregate daily feed users so that ``count_distinct_users`` can count any segment.

    A user with one attribute combination on a day falls in exactly one segment of any grouping, so
    those counts are additive. Only the few users whose attributes changed that day keep their ID
    for deduplication.
    """
    attributes_changed = (
        F.count("*").over(Window.partitionBy("user_id", "event_date")) > 1
    )
    return (
        feed.groupBy(*USER_DAY_KEY, *dimensions)
        .agg(*action_counts())
        .withColumn("changed_user", F.when(attributes_changed, F.col("user_id")))
        .groupBy("event_date", *dimensions, "changed_user")
        .agg(F.count("*").alias("users"), *sum_columns("likes", "views"))
    )


def count_distinct_users() -> Column:
    """Return the exact distinct user count for a single-day group of ``build_attribute_cells`` rows."""
    return total("users", F.col("changed_user").isNull()) + F.count_distinct(
        "changed_user"
    )


def compute_batch_cutoffs(events: DataFrame, num_batches: int) -> list[datetime]:
    """Return exclusive upper bounds that split the ``loaded_at`` range evenly, or [] if empty."""
    min_loaded_at, max_loaded_at = events.agg(
        F.min("loaded_at"), F.max("loaded_at")
    ).first()
    if min_loaded_at is None:
        return []
    span = max_loaded_at - min_loaded_at + timedelta(microseconds=1)
    return [
        min_loaded_at + span * batch // num_batches
        for batch in range(1, num_batches + 1)
    ]


def build_date_spine(
    df: DataFrame, date_col: str = "event_date", step: int = 1, skip: int = 0
) -> DataFrame:
    """Generate dates ``step`` days apart over the range of ``df``, omitting the first ``skip`` days."""
    bounds = df.agg(
        F.date_add(F.min(date_col), skip).alias("first"), F.max(date_col).alias("last")
    )
    return bounds.select(
        explode_date_range(F.col("first"), F.col("last"), step).alias(date_col)
    )
