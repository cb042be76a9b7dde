"""Message reply rates and reply latencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.numeric import ratio, sum_columns, total
from appgauge.operators.distributions import compute_quantiles
from appgauge.operators.ordering import with_window_aggregates, preceding_min
from appgauge.workspace import materialize_as_table

_CONVERSATION_KEY = ("low_id", "high_id")


def filter_messages_between_users(messages: DataFrame) -> DataFrame:
    """Filter out self-addressed messages and rows with a null receiver."""
    return messages.filter(F.col("receiver_id") != F.col("user_id"))


def reply_latencies(messages: DataFrame) -> DataFrame:
    """Compute the message count and reply latency (``wait``) per conversation, sender and time.

    In descending time order, a participant's next message time is the minimum of their times in
    the preceding rows. Implementing this as-of join as a distributed running minimum avoids a
    self-join and keeps a high-volume conversation from being processed in a single task.
    """
    sent_by_low_id = F.col("user_id") < F.col("receiver_id")
    counts_by_time = (
        filter_messages_between_users(messages)
        .groupBy(
            F.least("user_id", "receiver_id").alias("low_id"),
            F.greatest("user_id", "receiver_id").alias("high_id"),
            "event_date",
            "time",
        )
        .agg(
            F.count_if(sent_by_low_id).alias("low"),
            F.count_if(~sent_by_low_id).alias("high"),
        )
        .withColumn("low_time", F.when(F.col("low") > 0, F.col("time")))
        .withColumn("high_time", F.when(F.col("high") > 0, F.col("time")))
    )
    with_next_times = with_window_aggregates(
        counts_by_time,
        [F.desc("time")],
        _CONVERSATION_KEY,
        next_low=preceding_min("low_time"),
        next_high=preceding_min("high_time"),
    )
    sender_rows = F.stack(
        F.lit(2), "low", _seconds_until("next_high"), "high", _seconds_until("next_low")
    )
    latencies = with_next_times.select(
        *_CONVERSATION_KEY, "event_date", "time", sender_rows.alias("messages", "wait")
    )
    return latencies.filter(F.col("messages") > 0)


def reply_rates(messages: DataFrame, within_hours: int = 24) -> DataFrame:
    """Compute daily message and conversation counts, reply rate and exact median reply latency.

    Only replies sent within ``within_hours`` are counted.
    """
    latency_within_limit = F.when(F.col("wait") <= within_hours * 3600, F.col("wait"))
    latencies = materialize_as_table(
        reply_latencies(messages).select(
            "event_date",
            *_CONVERSATION_KEY,
            "messages",
            latency_within_limit.alias("wait"),
        )
    )
    daily_counts = latencies.groupBy("event_date").agg(
        *sum_columns("messages"),
        F.count_distinct(*_CONVERSATION_KEY).alias("conversations"),
        total("messages", F.col("wait").isNotNull()).alias("answered"),
    )
    medians = compute_quantiles(
        latencies, "wait", {"median_reply_seconds": 0.5}, ["event_date"], "messages"
    )
    return daily_counts.withColumn("reply_rate", ratio("answered", "messages")).join(
        medians.drop("n"), "event_date", "left"
    )


def _seconds_until(end_column: str) -> Column:
    return (F.col(end_column) - F.col("time")).cast("decimal(18,6)").cast("double")
