"""Jobs that ingest events into date-partitioned tables and quarantine invalid export lines.

Each export is loaded under a ``delivery`` name. Reloading a delivery overwrites its rows and
preserves rows from other deliveries for the same dates.
"""

import re
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from appgauge.concurrency import run_concurrently
from appgauge.functions.dates import timestamp_ntz_literal, to_event_date, now_utc
from appgauge.functions.numeric import total
from appgauge.operators.activity import app_events, compute_batch_cutoffs
from appgauge.operators.joins import join_null_safe, union_all
from appgauge.operators.quality import daily_table_stats
from appgauge.session import session_settings
from appgauge.sources import exports, schemas
from appgauge.sources.arrivals import (
    FileArrivalTracker,
    arrived_between,
    summarize_files,
    file_path_filter,
)
from appgauge.sources.event_store import EventStore
from appgauge.sources.schemas import TIMESTAMP_NTZ, struct_of
from appgauge.sources.sinks import (
    append_to_log,
    get_partition_values,
    read_internal_table,
    overwrite_partitions,
)
from appgauge.sources.tables import Sources
from appgauge.workspace import materialize, materialize_as_table, release_tables

_BATCH_LOG = struct_of(loaded_before=TIMESTAMP_NTZ)

# Concurrent writers let a task keep one file open per date, avoiding a sort that could spill.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def store_feed_by_day(sources: Sources, target: str) -> None:
    """Copy feed events into a date-partitioned table so that daily jobs can prune partitions."""
    EventStore(sources.spark, target, sources.declared(schemas.FEED)).replace_days(
        sources.feed()
    )


def store_messages_by_day(sources: Sources, target: str) -> None:
    """Copy messages into a date-partitioned table so that daily jobs can prune partitions."""
    store = EventStore(sources.spark, target, sources.declared(schemas.MESSAGES))
    store.replace_days(sources.messages())


def load_event_store(
    sources: Sources,
    target: str,
    batches: int = 3,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Incrementally load both event tables, compact small files and return daily statistics.

    Other jobs can use ``target`` as their data folder. If ``loaded_before`` is given, events that
    arrived before it form one batch; otherwise all events are split into ``batches`` equal
    intervals of arrival time. Upstream loading must be complete up to each batch's cutoff. Sources
    without arrival times are loaded as a single batch.
    """
    tables = [sources.declared(table) for table in (schemas.FEED, schemas.MESSAGES)]
    spark = sources.spark
    stores = [
        EventStore(spark, f"{target}/{t.name}.parquet", t, gather=False) for t in tables
    ]
    if not sources.arrival_times:
        cutoffs = [datetime.max]
    elif loaded_before is None:
        cutoffs = compute_batch_cutoffs(app_events(*sources.events()), batches)
    else:
        cutoffs = [loaded_before]

    def load_table(store: EventStore) -> DataFrame:
        _apply_pending_batches(sources, store, cutoffs)
        store.compact()
        return materialize(daily_table_stats(store.read(), store.table))

    with session_settings(spark, {_OPEN_FILES: spark.conf.get(_OPEN_FILES, "32")}):
        return union_all(
            *run_concurrently(spark, *(partial(load_table, store) for store in stores))
        )


def load_feed_export(
    sources: Sources, target: str, quarantine: str, delivery: str
) -> DataFrame:
    """Load feed events from a JSON Lines export and return the parse result for each line."""
    store = EventStore(sources.spark, target, schemas.FEED)
    lines = _quarantine_invalid_lines(
        exports.parse_feed_export(sources.feed_export()), quarantine, delivery
    )
    store.deliver(
        _with_loaded_at(_select_valid_events(lines, schemas.FEED_EVENT_SCHEMA)),
        delivery,
    )
    is_valid = F.col("reason").isNull().alias("is_valid")
    return lines.select("line_id", is_valid, *schemas.FEED_EVENT_SCHEMA.names)


def load_message_export(
    sources: Sources, target: str, quarantine: str, delivery: str
) -> DataFrame:
    """Load messages from a TSV export and return the parse result for each line."""
    store = EventStore(sources.spark, target, schemas.MESSAGES)
    lines = _quarantine_invalid_lines(
        exports.parse_message_export(sources.message_export()), quarantine, delivery
    )
    store.deliver(
        _with_loaded_at(_select_valid_events(lines, schemas.MESSAGE_EVENT_SCHEMA)),
        delivery,
    )
    reason = F.col("reason")
    status = F.when(reason.isNull(), "valid").when(
        reason == exports.HEADER_REASON, "header"
    )
    return lines.select(
        "line_id",
        status.otherwise("invalid").alias("status"),
        *schemas.MESSAGE_EVENT_SCHEMA.names,
    )


def merge_feed_export(
    sources: Sources, target: str, quarantine: str, delivery: str
) -> DataFrame:
    """Insert exported events missing from the feed table and return daily reconciliation counts.

    Only partitions present in the export are compared, and existing files are never rewritten. An
    interrupted merge is safe to retry because the anti join skips rows that were already inserted.
    """
    store = EventStore(sources.spark, target, schemas.FEED)
    join_keys = ["event_date", *schemas.FEED_EVENT_SCHEMA.names]
    lines = _quarantine_invalid_lines(
        exports.parse_feed_export(sources.feed_export()), quarantine, delivery
    )
    incoming = _select_valid_events(lines, schemas.FEED_EVENT_SCHEMA)

    existing = store.read(get_partition_values(incoming)).select(*join_keys).distinct()
    new_events = materialize(
        join_null_safe(incoming.distinct(), existing, join_keys, "left_anti")
    )
    counts = materialize(
        union_all(
            _count_rows_per_day(store.read(), "rows_before"),
            _count_rows_per_day(new_events, "rows_inserted"),
            _count_rows_per_day(incoming, "valid_lines"),
        )
    )
    store.append(_with_loaded_at(new_events))
    release_tables(lines)

    return materialize(
        union_all(counts, _count_rows_per_day(store.read(), "rows_after"))
        .groupBy("event_date")
        .agg(
            total("rows_before").alias("rows_before"),
            total("rows_inserted").alias("rows_inserted"),
            (total("valid_lines") - total("rows_inserted")).alias("lines_skipped"),
            total("rows_after").alias("rows_after"),
        )
    )


def _apply_pending_batches(
    sources: Sources, store: EventStore, cutoffs: list[datetime]
) -> None:
    """Load one batch for each cutoff after the high-water mark in the store's batch log.

    Batches are named by start time, so a retry overwrites an interrupted batch's partial output.
    One scan of the timestamps finds each batch's files and dates, so it reads only those files.
    """
    log_path = f"{store.path}/_log/batches"
    table = store.table
    tracker = FileArrivalTracker(sources, f"{store.path}/_log/finished_files")
    last_cutoff = (
        read_internal_table(store.spark, log_path, _BATCH_LOG)
        .agg(F.max("loaded_before"))
        .first()[0]
    )
    pending = sorted(
        {cutoff for cutoff in cutoffs if last_cutoff is None or cutoff > last_cutoff}
    )
    if not pending:
        return
    unprocessed = tracker.unfinished(table)
    intervals = list(pairwise([last_cutoff, *pending]))
    file_summary = (
        materialize(summarize_files(unprocessed, intervals))
        if sources.arrival_times
        else None
    )
    for start, cutoff in intervals:
        batch, days = unprocessed, None
        if sources.arrival_times:
            in_batch = arrived_between(start, cutoff)
            batch_files = file_summary.filter(in_batch)
            batch = unprocessed.filter(
                file_path_filter(get_partition_values(batch_files, "file")) & in_batch
            )
            days = get_partition_values(batch_files)
        store.deliver(
            batch.drop("file"), f"arrivals since {start or 'the beginning'}", days
        )
        append_to_log(
            store.spark, log_path, loaded_before=timestamp_ntz_literal(cutoff)
        )
    if sources.arrival_times:
        tracker.finish_before(file_summary, pending[-1])


def _quarantine_invalid_lines(
    parsed: DataFrame, quarantine: str, delivery: str
) -> DataFrame:
    """Materialize and return all parsed lines, quarantining invalid lines other than headers."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", delivery):
        raise ValueError(
            f"a delivery name becomes a folder name, which {delivery!r} cannot be"
        )
    is_invalid = F.col("reason") != exports.HEADER_REASON
    lines = materialize_as_table(
        parsed.withColumn("body", F.when(is_invalid, F.col("body")))
    )
    invalid_lines = lines.filter(is_invalid).select(
        "line_id", "file_name", "body", "reason"
    )
    quarantine_df = invalid_lines.withColumn("delivery", F.lit(delivery))
    overwrite_partitions(
        quarantine_df, quarantine, [delivery], "delivery", summary=False
    )
    return lines


def _select_valid_events(lines: DataFrame, schema: StructType) -> DataFrame:
    return lines.filter(F.col("reason").isNull()).select(
        *schema.names, to_event_date().alias("event_date")
    )


def _with_loaded_at(events: DataFrame) -> DataFrame:
    return events.withColumn("loaded_at", now_utc())


def _count_rows_per_day(events: DataFrame, count_col: str) -> DataFrame:
    return events.groupBy("event_date").agg(F.count("*").alias(count_col))
