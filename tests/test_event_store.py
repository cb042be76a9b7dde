"""Tests for event store loads: shared target tables, reruns, recovery and incremental reads."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from appgauge import Sources
from appgauge.jobs import ingest, product_metrics, profiles
from appgauge.operators import quality
from appgauge.plans.ingest_sql import DAILY_TABLE_STATS
from appgauge.sources import schemas, sinks
from appgauge.sources.event_store import EventStore
from appgauge.sources.tables import read_parquet
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)
from tests.support.spark import get_physical_plan
from tests.support.tables import make_export_lines, feed_row, write_table
from tests.test_exports import as_json


class LandingZone:
    """Source event directories that simulate files arriving one at a time."""

    def __init__(self, spark, folder):
        self.sources = Sources(spark, str(folder))
        self.feed = Path(self.sources.path(schemas.FEED))
        for table in (schemas.FEED, schemas.MESSAGES):
            write_table(Path(self.sources.path(table), "0.parquet"), table, [])

    def add(self, *rows):
        path = self.feed / f"{len(list(self.feed.iterdir()))}.parquet"
        write_table(path, schemas.FEED, rows)
        return path


def corrupt_file(path):
    """Zero out a file, preserving its size and mtime, so that any job that reads it fails."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, tmp_path / "the inbox")


def test_store_load_merge_and_corrected_reload_share_target_table(
    spark, sources_of, tmp_path
):
    target = f"{tmp_path}/events"
    quarantine = f"{tmp_path}/quarantine"

    def make_export(*rows):
        return sources_of(feed_export=make_export_lines(list(map(as_json, rows))))

    ingest.store_feed_by_day(sources_of(feed=[feed_row(1, "2024-06-24")]), target)
    incorrect_export = make_export(feed_row(2, "2024-06-24"), feed_row(3, "2024-06-20"))
    ingest.load_feed_export(incorrect_export, target, quarantine, "mon")
    overlapping_export = make_export(
        feed_row(1, "2024-06-24"), feed_row(4, "2024-06-24")
    )
    ingest.merge_feed_export(overlapping_export, target, quarantine, "tue")
    corrected_export = make_export(feed_row(2, "2024-06-24"), feed_row(3, "2024-06-25"))
    ingest.load_feed_export(corrected_export, target, quarantine, "mon")

    stored_df = read_parquet(spark, target, schemas.FEED).select(
        "user_id", F.day("event_date")
    )
    assert_same_rows(collect_rows(stored_df), [(1, 24), (2, 24), (3, 25), (4, 24)])


@pytest.mark.parametrize(
    "file", ["0.parquet", "event_date=2024-01-01/hour=1/0.parquet"]
)
def test_rejects_incompatible_partition_layout_before_writing(
    sources_of, tmp_path, file
):
    write_table(tmp_path / "events" / file, schemas.FEED, [])
    with pytest.raises(schemas.SchemaError, match="not stored by day"):
        ingest.load_feed_export(
            sources_of(), f"{tmp_path}/events", f"{tmp_path}/quarantine", "mon"
        )
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_resumed_load_stores_rows_exactly_once_and_compacts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sources = Sources(spark, awkward_dir)
    target = str(tmp_path)
    ingest.load_event_store(sources, target, loaded_before=datetime(2024, 6, 1))

    def fail_log_append(*args, **kwargs):
        raise OSError("made-up stop between a batch's rows and its log entry")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ingest, "append_to_log", fail_log_append)
        ingest.load_event_store(sources, target, loaded_before=datetime(2024, 6, 25))

    counts = ingest.load_event_store(sources, target)
    assert_matches_sql(counts, connect(awkward_dir), DAILY_TABLE_STATS)
    files = set(tmp_path.glob("*/event_date=*/*.parquet"))
    assert len(files) == counts.count()
    assert_same_rows(
        collect_rows(Sources(spark, target).feed()), collect_rows(sources.feed())
    )
    ingest.load_event_store(sources, target, batches=2)
    assert set(tmp_path.glob("*/event_date=*/*.parquet")) == files


def test_failed_compaction_leaves_partition_intact(
    spark, four_users, tmp_path, monkeypatch
):
    store = EventStore(spark, str(tmp_path), schemas.FEED)
    original_read = EventStore.read
    for _ in range(2):
        store.append(four_users.feed())
    failing_filter = "assert_true(user_id IS NULL, 'made-up failure') IS NULL"
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(
            EventStore,
            "read",
            lambda *args: original_read(*args).filter(failing_filter),
        )
        store.compact()
    assert store.read().count() == 2 * four_users.feed().count()


def test_source_without_arrival_times_loads_as_single_batch(
    spark, four_users, tmp_path
):
    sources = Sources(spark, four_users.folder, arrival_times=False)
    for _ in range(2):
        ingest.load_event_store(sources, str(tmp_path))
    stored_sources = Sources(spark, str(tmp_path), arrival_times=False)
    assert_same_rows(
        collect_rows(stored_sources.messages()), collect_rows(sources.messages())
    )


def test_profile_upsert_skips_fully_processed_files(inbox, tmp_path, monkeypatch):
    monkeypatch.setattr(profiles, "BATCHES_PER_SNAPSHOT", 2)
    target = f"{tmp_path}/profiles"
    inbox.add(
        feed_row(1, "2024-01-01"),
        feed_row(1, "2023-01-01", "like", loaded_at="2024-01-04"),
    )
    for day in range(1, 6):
        daily_file = inbox.add(feed_row(1, datetime(2024, 1, day)))
        profile = profiles.upsert_profiles(
            inbox.sources, target, datetime(2024, 1, day + 1)
        ).first()
        assert (profile.views, profile.likes) == (day + 1, day >= 4)
        corrupt_file(daily_file)
    assert len(list(Path(target).glob("profiles_*"))) == 3


def test_repeated_late_event_merge_recomputes_nothing(inbox, tmp_path):
    target = f"{tmp_path}/metrics"
    late_file = inbox.add(feed_row(1, "2024-01-01", loaded_at="2024-01-05"))
    assert product_metrics.merge_late_events(inbox.sources, target).count() == 3
    corrupt_file(late_file)
    inbox.add(feed_row(1, "2024-01-06"))
    assert product_metrics.merge_late_events(inbox.sources, target).isEmpty()


def test_load_and_compaction_do_not_shuffle_events(inbox, tmp_path, monkeypatch):
    for day in range(1, 4):
        inbox.add(feed_row(day, "2024-01-01", loaded_at=datetime(2024, 1, day)))
    original_partitioned = sinks._partitioned
    plans = []

    def record_plan(df, *args):
        plans.append(get_physical_plan(df))
        return original_partitioned(df, *args)

    monkeypatch.setattr(sinks, "_partitioned", record_plan)
    assert (
        ingest.load_event_store(inbox.sources, f"{tmp_path}/store").first().row_count
        == 3
    )
    assert len(list(tmp_path.glob("store/*/event_date=*/*.parquet"))) == 1
    assert len(plans) == 4 and not any("Exchange" in plan for plan in plans)


def test_duplicate_check_compares_only_candidates_and_handles_hash_collisions(
    sources_of,
):
    rows = [feed_row(user, "2024-01-01") for user in [*range(1_000), 7, 7]]
    # Spark's hash skips nulls, so these two distinct rows produce a hash collision.
    rows += [
        feed_row(8, "2024-01-01", gender=g, age=a) for g, a in [(1, None), (None, 1)]
    ]
    feed = sources_of(feed=rows).feed()
    assert quality._find_duplicate_candidates(feed, feed.columns).count() == 5
    stats = quality.daily_table_stats(feed, schemas.FEED).first()
    assert (stats.row_count, stats.distinct_rows, stats.users) == (1_004, 1_002, 1_000)


def test_batch_reads_only_its_own_files_and_only_during_write(
    inbox, tmp_path, monkeypatch
):
    files = [inbox.add(feed_row(1, datetime(2024, 1, day))) for day in (1, 2, 3)]
    pending_files = [(file, file.read_bytes()) for file in files]
    original_deliver = EventStore.deliver

    def deliver_with_one_readable_file(store, *args):
        if store.table != schemas.FEED:
            return original_deliver(store, *args)
        for file in files:
            corrupt_file(file)
        batch_file, content = pending_files.pop(0)
        batch_file.write_bytes(content)
        original_deliver(store, *args)
        corrupt_file(batch_file)

    monkeypatch.setattr(EventStore, "deliver", deliver_with_one_readable_file)
    counts = ingest.load_event_store(inbox.sources, f"{tmp_path}/store")
    assert [row.row_count for row in counts.collect()] == [1, 1, 1]


def test_daily_table_stats_avoids_separate_count_action(four_users, monkeypatch):
    feed = four_users.feed()
    expected_count = feed.count()
    monkeypatch.setattr(
        type(feed), "count", lambda _: pytest.fail("the rows were counted apart")
    )
    daily_stats = quality.daily_table_stats(feed, schemas.FEED).collect()
    assert sum(row.row_count for row in daily_stats) == expected_count


def test_file_spanning_batches_and_runs_loads_each_row_once(spark, inbox, tmp_path):
    target = f"{tmp_path}/store"
    null_fields = dict.fromkeys(["post_id", "gender", "age", "os"])
    rows = [
        feed_row(1, "2024-01-01", None, loaded_at=f"2024-01-0{n}", **null_fields)
        for n in (1, 4, 9)
    ]
    write_table(inbox.feed / "50% späte+1.parquet", schemas.FEED, rows * 2)
    early_file = inbox.add(feed_row(2, "2024-01-07", loaded_at="2024-01-02"))
    inbox.add(feed_row(3, "2024-01-05"))
    events = collect_rows(inbox.sources.feed())

    counts = ingest.load_event_store(
        inbox.sources, target, loaded_before=datetime(2024, 1, 4)
    )
    assert sorted(row[2:5] for row in collect_rows(counts)) == [(1, 1, 1), (2, 1, 1)]
    ingest.load_event_store(inbox.sources, target, batches=4)
    corrupt_file(early_file)
    counts = ingest.load_event_store(
        inbox.sources, target, loaded_before=datetime(2024, 2, 1)
    )
    assert sorted(row[2:5] for row in collect_rows(counts)) == [
        (1, 1, 1),
        (1, 1, 1),
        (6, 3, 1),
    ]
    assert_same_rows(collect_rows(Sources(spark, target).feed()), events)


def test_catalog_tables_with_single_arrival_time_are_fully_loaded(
    spark, sources_of, tmp_path
):
    rows = [feed_row(1, f"2024-01-0{day}", loaded_at="2024-01-05") for day in (1, 1, 2)]
    file_sources = sources_of(feed=rows)
    spark.sql("CREATE DATABASE one_moment")
    for table in (schemas.FEED, schemas.MESSAGES):
        file_sources.read(table).write.saveAsTable(f"one_moment.{table.name}")
    counts = ingest.load_event_store(
        Sources(spark, database="one_moment"), str(tmp_path)
    )
    assert_matches_sql(counts, connect(file_sources.folder), DAILY_TABLE_STATS)
