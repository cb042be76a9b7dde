"""Streaming metrics for the news feed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import action_counts, ctr, is_like, is_view
from appgauge.functions.dates import to_event_date, minutes_interval, slot_start
from appgauge.functions.numeric import round_half_even
from appgauge.operators.joins import union_all
from appgauge.session import session_settings
from appgauge.sources.schemas import BIGINT, DATE, struct_of
from appgauge.sources.sinks import replace_partitions
from appgauge.streaming.runner import LiveTable, StreamJob
from appgauge.streaming.state import (
    ARROW_BATCH_BYTES_KEY,
    SummaryTable,
    build_bucket_changelog,
    aggregate_bucketed_state,
    deduplicate_stream,
)

_MATCH_WINDOW_MINUTES = 60
# Must be whole hours that divide a day evenly, so all likes in a period share the same date.
_PERIOD_MINUTES = 360
_UNMATCHED_SCHEMA = struct_of(event_date=DATE, likes=BIGINT, unmatched_likes=BIGINT)


def daily_kpis(feed: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain exact DAU, likes, views and click-through rate for each day."""
    # Streaming does not support distinct counts, so deduplicate users per day before counting.
    visitors = deduplicate_stream(feed.select("event_date", "user_id"))
    daily_metrics = (
        union_all(visitors, feed.select("event_date", "action"))
        .groupBy(F.col("event_date").alias("observation_date"))
        .agg(F.count("user_id").alias("dau"), *action_counts())
        .withColumn("ctr", round_half_even(ctr(), 3))
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        replace_partitions(batch_df, job.table, ["observation_date"], summary=True)

    query = job.for_each_batch(daily_metrics, "update", upsert)
    return LiveTable(feed.sparkSession, job.table, daily_metrics.schema, (query,))


def intraday(
    feed: DataFrame, job: StreamJob, minutes: int = 15, grace_minutes: int = 60
) -> LiveTable:
    """Maintain metrics for each time slot until it closes, routing later events to ``late_events``.

    A slot closes ``grace_minutes`` after it ends. Lateness is based on each event's ``loaded_at``,
    so a replay produces the same metrics as the live run.
    """
    cutoff = F.col("slot_start") + minutes_interval(minutes + grace_minutes)
    events = feed.withColumn("slot_start", slot_start(minutes))
    is_late = F.col("loaded_at") >= cutoff
    visitors = deduplicate_stream(
        events.filter(~is_late).select("slot_start", "user_id")
    )
    on_time_action = F.when(~is_late, F.col("action")).alias("action")
    metric_cols = ["active_users", "likes", "views", "ctr", "late_rows"]
    slot_metrics = (
        union_all(
            visitors, events.select("slot_start", on_time_action, is_late.alias("late"))
        )
        .groupBy("slot_start")
        .agg(
            F.count("user_id").alias("active_users"),
            *action_counts(),
            F.count_if("late").alias("late_rows"),
        )
        .withColumn("ctr", ctr())
        .select("slot_start", *metric_cols)
    )
    slot_summary = SummaryTable(f"{job.folder}/slots", ["event_date", "slot_start"])

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.withColumn("event_date", to_event_date("slot_start"))
        replace_partitions(
            slot_summary.replace(updates, batch_id), job.table, summary=True
        )

    queries = (
        job.for_each_batch(slot_metrics, "update", upsert),
        job.append_by_day(events.filter(is_late), "late_events"),
    )
    return LiveTable(feed.sparkSession, job.table, slot_metrics.schema, queries)


def unexplained_likes(feed: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain daily counts of likes with no matching view.

    A like matches a view of the same post by the same user up to an hour earlier. That view may
    arrive late or fall on the previous day. State is bucketed by user and post for each six-hour
    period, and a micro-batch re-evaluates only the likes in updated buckets. Only the first and
    last view of each clock hour are needed. Views in a period's last hour are also copied into the
    next period.
    """
    period = F.col("period")
    time = F.col("time")
    base_time = F.col("moment")
    in_last_hour = time - period >= minutes_interval(
        _PERIOD_MINUTES - _MATCH_WINDOW_MINUTES
    )
    next_period = F.when(
        is_view() & in_last_hour, period + minutes_interval(_PERIOD_MINUTES)
    )
    offset_us = ((time - base_time) * 1_000_000).cast(BIGINT)
    events = (
        feed.filter(is_like() | (is_view() & F.col("post_id").isNotNull()))
        .withColumn(
            "moment",
            F.when(is_like(), time).otherwise(slot_start(_MATCH_WINDOW_MINUTES)),
        )
        .withColumn("period", slot_start(_PERIOD_MINUTES))
        .withColumn("period", F.explode(F.array(period, next_period)))
        .filter(period.isNotNull())
        .withColumns({"liked": is_like(), "likes": is_like().cast("int")})
        .withColumns({"first_us": offset_us, "last_us": offset_us})
    )
    aggs = {"likes": "sum", "first_us": "min", "last_us": "max"}
    buckets = aggregate_bucketed_state(
        events, "period", ["user_id", "post_id"], ["liked", "moment"], **aggs
    )
    daily_summary = SummaryTable(f"{job.folder}/days", ["event_date"])

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        # Each row holds a whole bucket, so the row limit alone does not bound Python memory usage.
        with session_settings(
            batch_df.sparkSession, {ARROW_BATCH_BYTES_KEY: str(16 << 20)}
        ):
            replace_partitions(
                daily_summary.add(_compute_like_deltas(batch_df), batch_id),
                job.table,
                summary=True,
            )

    query = job.for_each_batch(buckets, "update", upsert)
    return LiveTable(feed.sparkSession, job.table, _UNMATCHED_SCHEMA, (query,))


def _compute_like_deltas(updated_buckets: DataFrame) -> DataFrame:
    """Compute signed counts of total and unmatched likes for the updated buckets.

    A record with no likes represents views, storing the first and last as microsecond offsets from
    ``moment``. After sorting by user, post and time, each like is compared with the preceding view.
    """
    key_cols = ("user_id", "post_id")
    value_cols = ("moment", "likes", "first_us", "last_us")
    match_window = np.timedelta64(_MATCH_WINDOW_MINUTES, "m")

    def count_likes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base_time, likes, first_us, last_us = (
                batch[name].flatten().to_numpy() for name in value_cols
            )
            group_id = bucket = batch["likes"].value_parent_indices().to_numpy()
            for name in key_cols:
                ids = batch[name].flatten().dictionary_encode(null_encoding="encode")
                group_id = group_id * len(ids.dictionary) + ids.indices.to_numpy()

            record_idx = np.concatenate(
                [np.arange(len(likes)), np.flatnonzero(last_us > first_us)]
            )
            time = base_time[record_idx] + np.concatenate(
                [first_us, last_us[last_us > first_us]]
            ).astype("m8[us]")
            order = np.lexsort((likes[record_idx] > 0, time, group_id[record_idx]))
            time, record_idx = time[order], record_idx[order]
            bucket, group_id, likes = (
                bucket[record_idx],
                group_id[record_idx],
                likes[record_idx],
            )
            view_idx = np.maximum.accumulate(
                np.where(likes == 0, np.arange(len(likes)), -1)
            )
            is_matched = (
                (view_idx >= 0)
                & (group_id[view_idx] == group_id)
                & (time - time[view_idx] <= match_window)
            )

            sign = batch["sign"].to_numpy()
            counts = (
                np.bincount(bucket, n, len(batch)) for n in (likes, likes * ~is_matched)
            )
            deltas = [sign * n.astype(np.int64) for n in counts]
            yield pa.record_batch(
                [batch["event_date"], *deltas], _UNMATCHED_SCHEMA.names
            )

    return (
        build_bucket_changelog(updated_buckets, *key_cols, *value_cols)
        .withColumn("event_date", to_event_date("period"))
        .mapInArrow(count_likes, _UNMATCHED_SCHEMA)
        .filter(F.col("likes") != 0)
    )
