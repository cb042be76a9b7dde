"""The daily metrics table: six feed and messenger usage measures, sliced by user attributes.

A user's attributes can change within a day and differ between services. Each service's measures
are attributed to the maximum value of each attribute for that user, service and day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import action_counts
from appgauge.functions.numeric import max_columns, sum_columns, total
from appgauge.functions.text import explode_segments
from appgauge.operators.activity import USER_DAY_KEY
from appgauge.operators.joins import join_null_safe, union_all
from appgauge.parameters import Semantics
from appgauge.sources.schemas import BIGINT, DATE, TEXT, struct_of

ATTRIBUTES = ("gender", "age", "os")
FEED_MEASURES = ("views", "likes")
MESSAGE_MEASURES = (
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
MEASURES = (*FEED_MEASURES, *MESSAGE_MEASURES)
SLICE_KEY = ("event_date", "dimension", "dimension_value")
METRICS_SCHEMA = struct_of(
    event_date=DATE,
    dimension=TEXT,
    dimension_value=TEXT,
    **dict.fromkeys(MEASURES, BIGINT),
)


def user_feed_daily(feed: DataFrame) -> DataFrame:
    """Aggregate likes, views and attributes per feed user and day."""
    return _aggregate_feed_by_user_day(_preaggregate_feed(feed))


def user_messages_daily(
    messages: DataFrame, semantics: Semantics = Semantics.LEGACY
) -> DataFrame:
    """Aggregate the four messenger measures and sender attributes per user and day.

    Legacy semantics include senders only; corrected semantics also include receive-only users.
    """
    return _aggregate_messages_by_user_day(
        _preaggregate_messages(messages), semantics
    ).drop("sent_rows")


def user_activity_daily(feed_daily: DataFrame, messages_daily: DataFrame) -> DataFrame:
    """Merge the daily feed and messenger records on day, user and all attributes.

    Union and sum is equivalent to a null-safe full outer join with missing measures set to 0.
    """
    return (
        union_all(feed_daily, messages_daily)
        .groupBy(*USER_DAY_KEY, *ATTRIBUTES)
        .agg(*(total(measure).alias(measure) for measure in MEASURES))
    )


def aggregate_metric_slices(
    activity: DataFrame,
    dimensions: Sequence[str] = ATTRIBUTES,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Sum the measures per day, dimension and dimension value in a single aggregation."""
    return (
        activity.select("event_date", explode_segments(dimensions), *measures)
        .groupBy(*SLICE_KEY)
        .agg(*(total(measure).alias(measure) for measure in measures))
    )


def product_metrics(
    feed: DataFrame, messages: DataFrame, semantics: Semantics = Semantics.LEGACY
) -> DataFrame:
    """Build the metrics table for every day with events. Each day is computed independently."""
    daily_dfs = user_feed_daily(feed), _aggregate_messages_by_user_day(
        _preaggregate_messages(messages), semantics
    )
    if Semantics(semantics) is Semantics.CORRECTED:
        return aggregate_metric_slices(_union_with_receiver_attributes(*daily_dfs))
    # The measures are additive, so the two services' records do not need to be joined first.
    return aggregate_metric_slices(union_all(*daily_dfs))


def diff_metric_slices(stored: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes (null measures) from ``stored`` to ``restated``."""
    before = stored.select(*SLICE_KEY, F.struct(*MEASURES).alias("before"))
    after = restated.select(*SLICE_KEY, F.struct(*MEASURES).alias("after"))
    change_type = (
        F.when(F.col("before").isNull(), "insert")
        .when(F.col("after").isNull(), "delete")
        .otherwise("update")
    )
    return (
        join_null_safe(before, after, SLICE_KEY, "full")
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select(*SLICE_KEY, "after.*", change_type.alias("change_type"))
    )


def _preaggregate_feed(feed: DataFrame) -> DataFrame:
    """Pre-aggregate feed events per user, day and ``os``.

    Grouping by ``os`` keeps this a hash aggregate; ``max(os)`` would force a sort of every event.
    """
    return feed.groupBy(*USER_DAY_KEY, "os").agg(
        *action_counts(), *max_columns("gender", "age")
    )


def _preaggregate_messages(messages: DataFrame) -> DataFrame:
    """Pre-aggregate messages per day, sender and receiver.

    As in ``_preaggregate_feed``, the first pass groups by ``os`` to avoid a sort aggregate.
    """
    pair_day_key = ("user_id", "receiver_id", "event_date")
    return (
        messages.groupBy(*pair_day_key, "os")
        .agg(F.count("*").alias("messages"), *max_columns("gender", "age"))
        .groupBy(*pair_day_key)
        .agg(*sum_columns("messages"), *max_columns(*ATTRIBUTES))
    )


def _aggregate_feed_by_user_day(feed_counts: DataFrame) -> DataFrame:
    return feed_counts.groupBy(*USER_DAY_KEY).agg(
        *sum_columns("likes", "views"), *max_columns(*ATTRIBUTES)
    )


def _aggregate_messages_by_user_day(
    message_counts: DataFrame, semantics: Semantics
) -> DataFrame:
    """Aggregate sent and received measures per user and day.

    Each input row is exploded into a sender row and a receiver row to avoid a self-join.
    """
    is_sender = F.col("end") == 0
    has_receiver = F.col("receiver_id").isNotNull()
    messages_daily = (
        message_counts.withColumnRenamed("user_id", "sender_id")
        .select(
            "*",
            F.posexplode(F.array("sender_id", "receiver_id")).alias("end", "user_id"),
        )
        .filter(F.col("user_id").isNotNull())
        .groupBy(*USER_DAY_KEY)
        .agg(
            total("messages", is_sender).alias("sent_rows"),
            total("messages", is_sender & has_receiver).alias("messages_sent"),
            F.count_if(is_sender & has_receiver).alias("users_sent"),
            total("messages", ~is_sender).alias("messages_received"),
            F.count_if(~is_sender).alias("users_received"),
            *(F.max(F.when(is_sender, F.col(name))).alias(name) for name in ATTRIBUTES),
        )
    )
    if Semantics(semantics) is Semantics.CORRECTED:
        return messages_daily
    sent_if_receiver = F.when(
        F.col("messages_received") > 0, F.col("sent_rows")
    ).otherwise(0)
    return messages_daily.filter(F.col("sent_rows") > 0).withColumns(
        {"messages_received": sent_if_receiver, "users_received": sent_if_receiver}
    )


def _union_with_receiver_attributes(
    feed_daily: DataFrame, messages_daily: DataFrame
) -> DataFrame:
    """Union both services' records, using same-day feed attributes for receive-only users.

    Both inputs are already partitioned by day and user, so the join adds no shuffle.
    """
    feed_aliases = {name: f"feed_{name}" for name in ATTRIBUTES}
    joined = feed_daily.withColumnsRenamed(feed_aliases).join(
        messages_daily, list(USER_DAY_KEY), "full"
    )
    in_feed = F.col("in_feed")
    has_sent = F.col("sent_rows") > 0
    return (
        joined.withColumn("in_feed", F.explode(F.lit([True, False])))
        .filter(
            F.when(in_feed, F.col("views")).otherwise(F.col("sent_rows")).isNotNull()
        )
        .select(
            "event_date",
            *(
                F.when(~in_feed & has_sent, F.col(name))
                .otherwise(F.col(feed_alias))
                .alias(name)
                for name, feed_alias in feed_aliases.items()
            ),
            *(F.when(in_feed, F.col(name)).alias(name) for name in FEED_MEASURES),
            *(F.when(~in_feed, F.col(name)).alias(name) for name in MESSAGE_MEASURES),
        )
    )
