"""Incremental updates of lifetime user profiles, batched by arrival time.

Each batch writes a delta with the profile state of its own events, and deltas are merged on read.
Every few batches, a compacted snapshot is written instead. Either is written to a directory that
the current table does not reference and only then committed to the log. A failure at any point
therefore leaves the last committed state intact, and no event is ever counted twice.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.dates import timestamp_ntz_literal
from appgauge.operators.activity import app_events, compute_batch_cutoffs
from appgauge.operators.profiles import (
    merge_profile_states,
    build_profile_state,
    finalize_user_profiles,
)
from appgauge.sources.arrivals import FileArrivalTracker, arrived_between
from appgauge.sources.schemas import INT, TIMESTAMP_NTZ, struct_of
from appgauge.sources.sinks import (
    append_to_log,
    publish,
    read_published_table,
    read_internal_table,
)
from appgauge.sources.tables import Sources

BATCHES_PER_SNAPSHOT = 8

_LOG_SCHEMA = struct_of(batch=INT, loaded_before=TIMESTAMP_NTZ)


def applied_batches(spark: SparkSession, store: str) -> DataFrame:
    """Read the commit log. Each ``batch`` spans from the previous cutoff to ``loaded_before``."""
    return read_internal_table(spark, f"{store}/applied_batches", _LOG_SCHEMA)


def upsert_profiles(sources: Sources, store: str, loaded_before: datetime) -> DataFrame:
    """Apply the events that arrived since the last batch, and return the stored profiles.

    Ingestion must be complete up to ``loaded_before``. Nothing is written if that cutoff is at or
    before the last committed one.
    """
    spark = sources.spark
    last_commit = applied_batches(spark, store).orderBy(F.desc("batch")).first()
    if last_commit is not None and loaded_before <= last_commit.loaded_before:
        return finalize_user_profiles(
            merge_profile_states(*_parts(spark, store, last_commit.batch))
        )

    batch, start = (
        (0, None)
        if last_commit is None
        else (last_commit.batch + 1, last_commit.loaded_before)
    )
    tracker = FileArrivalTracker(sources, f"{store}/finished_files")
    pending_dfs = tracker.events()
    state = build_profile_state(
        *(df.filter(arrived_between(start, loaded_before)) for df in pending_dfs)
    )
    if batch and batch % BATCHES_PER_SNAPSHOT == 0:
        state = merge_profile_states(*_parts(spark, store, batch - 1), state)

    publish(state, store, _part_name(batch))
    log_path = f"{store}/applied_batches"
    append_to_log(
        spark,
        log_path,
        batch=F.lit(batch),
        loaded_before=timestamp_ntz_literal(loaded_before),
    )
    tracker.finish_before(app_events(*pending_dfs), loaded_before)
    return finalize_user_profiles(merge_profile_states(*_parts(spark, store, batch)))


def build_profiles(sources: Sources, store: str, batches: int = 3) -> DataFrame:
    """Backfill all history in equal arrival-time intervals. A restart skips committed batches."""
    cutoffs = compute_batch_cutoffs(app_events(*sources.events()), batches) or [
        datetime.min
    ]
    return [upsert_profiles(sources, store, cutoff) for cutoff in cutoffs][-1]


def _parts(spark: SparkSession, store: str, batch: int) -> list[DataFrame]:
    """Read the latest snapshot as of ``batch`` and the deltas that follow it."""
    batch_ids = range(batch - batch % BATCHES_PER_SNAPSHOT, batch + 1)
    return [
        read_published_table(spark, store, _part_name(batch_id))
        for batch_id in batch_ids
    ]


def _part_name(batch: int) -> str:
    return f"profiles_{batch % (BATCHES_PER_SNAPSHOT + 1)}"
