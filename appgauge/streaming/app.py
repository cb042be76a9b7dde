"""Streaming tables that use messenger events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import is_like, is_view
from appgauge.functions.numeric import max_columns, sum_columns
from appgauge.operators.activity import USER_DAY_KEY, app_events
from appgauge.operators.joins import union_all
from appgauge.operators.product_metrics import (
    ATTRIBUTES,
    MEASURES,
    METRICS_SCHEMA,
    SLICE_KEY,
    aggregate_metric_slices,
)
from appgauge.session import session_settings
from appgauge.sources.schemas import BIGINT, DATE, MESSAGE_EVENT_SCHEMA, struct_of
from appgauge.sources.sinks import replace_partitions
from appgauge.streaming.runner import LiveTable, StreamJob
from appgauge.streaming.state import (
    ARROW_BATCH_BYTES_KEY,
    DISABLE_STATE_ROW_TRACKING_CONF,
    UNLIMITED_ARROW_BATCH_BYTES_CONF,
    SummaryTable,
    build_changelog,
    build_bucket_changelog,
    aggregate_bucketed_state,
    deduplicate_stream,
    stamped,
)

_COUNT_COLUMNS = (
    "views",
    "likes",
    "sent_rows",
    "messages_sent",
    "users_sent",
    "senders",
)
_DAU_SCHEMA = struct_of(observation_date=DATE, dau_ever_sent=BIGINT, dau_either=BIGINT)


def distinct_messages(messages: DataFrame, job: StreamJob) -> LiveTable:
    """Deduplicate and store messages, no matter how late a duplicate arrives."""
    new_messages = deduplicate_stream(
        messages.select(*MESSAGE_EVENT_SCHEMA.names, "event_date")
    )
    query = job.with_defaults(DISABLE_STATE_ROW_TRACKING_CONF).append_by_day(
        new_messages, "table"
    )
    return LiveTable(messages.sparkSession, job.table, MESSAGE_EVENT_SCHEMA, (query,))


def product_metrics(feed: DataFrame, messages: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain the product metrics table from the feed and message streams.

    One event can move all of a user's activity for a day to another slice. State is therefore
    bucketed by user for each day, and a micro-batch retracts the updated buckets from their old
    slices and adds them to their new ones.
    """
    increments = _build_user_increments(feed, messages)
    aggs = dict.fromkeys(ATTRIBUTES, "max") | dict.fromkeys(_COUNT_COLUMNS, "sum")
    buckets = aggregate_bucketed_state(
        increments, "event_date", ["user_id"], ["in_feed"], **aggs
    )
    slice_summary = SummaryTable(f"{job.folder}/slices", SLICE_KEY)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        deltas = aggregate_metric_slices(
            _build_signed_records(batch_df), measures=[*MEASURES, "records"]
        )
        # Increment rows are narrow, so the row limit is enough. A byte limit adds a per-row check.
        with session_settings(
            batch_df.sparkSession, {ARROW_BATCH_BYTES_KEY: str(2**31 - 1)}
        ):
            totals = slice_summary.add(deltas, batch_id)
        replace_partitions(totals.drop("records"), job.table, summary=True)

    query = job.for_each_batch(buckets, "update", upsert)
    return LiveTable(feed.sparkSession, job.table, METRICS_SCHEMA, (query,))


def app_dau(feed: DataFrame, messages: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain app-wide DAU under both the legacy and the corrected definition.

    Both are derived from a per-user list of active days in each service, so a user's first message
    also increases DAU for their earlier days.
    """
    users = (
        deduplicate_stream(app_events(feed, messages).select(*USER_DAY_KEY, "in_feed"))
        .transform(stamped)
        .groupBy("user_id")
        .agg(
            F.collect_list(F.struct("batch_time", "event_date", "in_feed")).alias(
                "visits"
            )
        )
    )
    daily_summary = SummaryTable(f"{job.folder}/days", ["observation_date"])

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        totals = daily_summary.add(_compute_audience_deltas(batch_df), batch_id)
        replace_partitions(totals, job.table, daily_summary.keys, summary=True)

    # Rows sent to Python are fixed-width: only a date, a user ID and a flag.
    tuned_job = job.with_defaults(
        UNLIMITED_ARROW_BATCH_BYTES_CONF | DISABLE_STATE_ROW_TRACKING_CONF
    )
    query = tuned_job.for_each_batch(stamped(users), "update", upsert)
    return LiveTable(feed.sparkSession, job.table, _DAU_SCHEMA, (query,))


def _build_user_increments(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build user-day increments for each event and both users of each new sender-receiver pair."""
    has_receiver = F.col("receiver_id").isNotNull()
    conditions = [is_view(), is_like(), ~F.col("in_feed"), has_receiver]
    events = app_events(feed, messages).select(
        *USER_DAY_KEY,
        *ATTRIBUTES,
        "in_feed",
        *(
            condition.cast("int").alias(name)
            for name, condition in zip(_COUNT_COLUMNS, conditions)
        ),
    )
    pairs = deduplicate_stream(
        messages.filter(has_receiver).select(*USER_DAY_KEY, "receiver_id")
    )
    unpivot_expr = (
        "stack(2, user_id, 1, 0, receiver_id, 0, 1) AS (user_id, users_sent, senders)"
    )
    return union_all(
        events, pairs.selectExpr("event_date", "false AS in_feed", unpivot_expr)
    )


def _build_signed_records(updated_buckets: DataFrame) -> DataFrame:
    """Return the updated buckets' new records and negated old records, per user and service."""
    columns = ["user_id", "in_feed", *ATTRIBUTES, *_COUNT_COLUMNS]
    received = F.when(F.col("senders") > 0, F.col("sent_rows"))
    measures = {
        "records": F.lit(1),
        **{
            name: F.col(name)
            for name in ("views", "likes", "messages_sent", "users_sent")
        },
        **dict.fromkeys(["messages_received", "users_received"], received),
    }
    return (
        build_bucket_changelog(updated_buckets, *columns)
        .select("event_date", "bucket", "sign", F.inline(F.arrays_zip(*columns)))
        .groupBy("user_id", "event_date", "bucket", "sign", "in_feed")
        .agg(*max_columns(*ATTRIBUTES), *sum_columns(*_COUNT_COLUMNS))
        .filter(F.col("in_feed") | (F.col("sent_rows") > 0))
        .select(
            "event_date",
            *ATTRIBUTES,
            *((F.col("sign") * value).alias(name) for name, value in measures.items()),
        )
    )


def _compute_audience_deltas(users: DataFrame) -> DataFrame:
    feed_days = F.filter("visits", lambda visit: visit["in_feed"])["event_date"]
    days_by_metric = {
        "dau_ever_sent": F.when(F.array_contains("visits.in_feed", False), feed_days),
        "dau_either": F.array_distinct("visits.event_date"),
    }
    metric_index = F.col("reading")
    sign = F.col("sign")
    deltas = (
        F.when(metric_index == i, sign).alias(name)
        for i, name in enumerate(days_by_metric)
    )
    return (
        build_changelog(users, "visits")
        .select(
            "sign",
            F.posexplode(F.array(*days_by_metric.values())).alias("reading", "days"),
        )
        .select(F.explode("days").alias("observation_date"), *deltas)
    )
