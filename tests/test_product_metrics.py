from datetime import date, datetime
from pathlib import Path

import pytest

from appgauge import Period, Semantics
from appgauge.jobs import product_metrics as jobs
from appgauge.operators.product_metrics import product_metrics
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.example import DAY, DAY_BEFORE, FEED, MESSAGES, RUN_DATE
from tests.support.tables import feed_row, message_row

EXPECTED_METRICS = {
    Semantics.LEGACY: [
        ("os", "Android", 1, 0, 1, 1, 1, 1),
        ("os", "iOS", 3, 1, 3, 3, 3, 2),
        ("gender", "0", 2, 1, 3, 3, 3, 2),
        ("gender", "1", 2, 0, 1, 1, 1, 1),
        ("age", "20", 3, 1, 3, 3, 3, 2),
        ("age", "30", 1, 0, 1, 1, 1, 1),
    ],
    Semantics.CORRECTED: [
        ("os", "Android", 1, 0, 3, 1, 2, 1),
        ("os", "iOS", 3, 1, 1, 3, 1, 2),
        ("gender", "0", 2, 1, 1, 3, 1, 2),
        ("gender", "1", 2, 0, 3, 1, 2, 1),
        ("age", "20", 3, 1, 3, 3, 2, 2),
        ("age", "30", 1, 0, 1, 1, 1, 1),
    ],
}


@pytest.fixture
def target(tmp_path):
    return f"{tmp_path}/metrics"


def collect_product_metrics(sources):
    return collect_rows(product_metrics(sources.feed(), sources.messages()))


def list_partition_files(target, day):
    return set(Path(target, f"event_date={day}").glob("*.parquet"))


@pytest.mark.parametrize("semantics", Semantics)
def test_daily_load_matches_hand_computed_metrics(four_users, target, semantics):
    metrics_df = jobs.load_day(four_users, target, RUN_DATE, semantics)
    assert_same_rows(
        collect_rows(metrics_df), [(DAY, *row) for row in EXPECTED_METRICS[semantics]]
    )


def test_sender_keeps_null_attributes_and_receiver_only_user_falls_back_to_feed(
    sources_of,
):
    sources = sources_of(
        feed=[feed_row(1, "2024-01-02", os="A"), feed_row(2, "2024-01-02", os="B")],
        messages=[
            message_row(1, receiver, "2024-01-02", os=None) for receiver in (2, 3, None)
        ],
    )
    metrics_df = product_metrics(
        sources.feed(), sources.messages(), Semantics.CORRECTED
    )
    assert_same_rows(
        collect_rows(
            metrics_df.filter("dimension = 'os'").drop("event_date", "dimension")
        ),
        [("A", 1, 0, 0, 0, 0, 0), ("B", 1, 0, 1, 0, 1, 0), (None, 0, 0, 1, 2, 1, 2)],
    )


def test_daily_load_is_idempotent_and_preserves_other_partitions(
    spark, four_users, target
):
    for run_date in (DAY, RUN_DATE, RUN_DATE):
        jobs.load_day(four_users, target, run_date)
    expected = [
        row
        for row in collect_product_metrics(four_users)
        if row[0] in (DAY_BEFORE, DAY)
    ]
    assert_same_rows(collect_rows(jobs.read_metrics(spark, target)), expected)


def test_reload_clears_partition_without_source_events(four_users, sources_of, target):
    jobs.load_day(four_users, target, RUN_DATE)
    assert jobs.load_day(sources_of(), target, RUN_DATE).isEmpty()


def test_backfill_resumes_after_failure(four_users, target, tmp_path, monkeypatch):
    original_write = jobs.write_metrics
    side_effects = iter([None, OSError("executor lost")])

    def write_then_fail(metrics_df, path):
        original_write(metrics_df, path)
        if error := next(side_effects):
            raise error

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(jobs, "write_metrics", write_then_fail)
        jobs.backfill(four_users, target, f"{tmp_path}/progress", days_per_step=2)
    completed_files = list_partition_files(target, DAY_BEFORE)
    interrupted_files = list_partition_files(target, DAY)

    backfilled_df = jobs.backfill(
        four_users, target, f"{tmp_path}/progress", days_per_step=2
    )
    assert_same_rows(collect_rows(backfilled_df), collect_product_metrics(four_users))
    assert list_partition_files(target, DAY_BEFORE) == completed_files
    assert list_partition_files(target, DAY) != interrupted_files


def test_backfill_handles_timestamps_from_reset_device_clock(
    sources_of, target, tmp_path
):
    sources = sources_of(feed=[feed_row(1, "0001-01-01"), feed_row(1, "1970-01-01")])
    for _ in range(2):
        assert jobs.backfill(sources, target, f"{tmp_path}/progress").count() == 6


def test_backfill_loads_only_requested_period(spark, four_users, target, tmp_path):
    jobs.backfill(four_users, target, f"{tmp_path}/progress", Period(DAY_BEFORE, DAY))
    assert {row[0] for row in collect_rows(jobs.read_metrics(spark, target))} == {
        DAY_BEFORE,
        DAY,
    }


def test_catch_up_loads_only_days_without_a_successful_run(sources_of, target):
    runs = [
        {
            "run_id": run_id,
            "job": job,
            "started_at": datetime(2024, 1, day, 7),
            "status": status,
        }
        for run_id, (job, day, status) in enumerate(
            [
                ("product_metrics", 2, "success"),
                ("product_metrics", 3, "failed"),
                ("product_metrics", 3, None),
                ("feed_report", 3, "success"),
            ]
        )
    ]
    sources = sources_of(feed=FEED, messages=MESSAGES, job_runs=runs)
    jobs.load_day(sources, target, DAY)
    original_files = list_partition_files(target, DAY_BEFORE)
    for _ in range(2):
        loaded_days = {row[0] for row in collect_rows(jobs.catch_up(sources, target))}
        assert loaded_days == {date(2023, 12, 20), DAY, RUN_DATE}
    assert list_partition_files(target, DAY_BEFORE) == original_files
    assert_same_rows(
        collect_rows(jobs.read_metrics(sources.spark, target)),
        collect_product_metrics(sources),
    )


def test_late_event_merge_inserts_updates_and_deletes_rows(spark, sources_of, target):
    sources = sources_of(
        feed=[
            feed_row(1, "2024-01-01 10:00", loaded_at="2024-01-02 06:59:59.999999"),
            feed_row(1, "2024-01-02 10:00", os="Android"),
            feed_row(1, "2024-01-02 11:00", "like", loaded_at="2024-01-03 07:00"),
        ]
    )
    jobs.replay_daily_loads(sources, target)
    original_files = list_partition_files(target, DAY_BEFORE)
    assert jobs.merge_late_events(sources, target, datetime(2024, 1, 4)).isEmpty()

    changes_df = jobs.merge_late_events(sources, target)
    assert_same_rows(
        collect_rows(changes_df.select("dimension_value", "likes", "change_type")),
        [
            ("Android", None, "delete"),
            ("iOS", 1, "insert"),
            ("0", 1, "update"),
            ("20", 1, "update"),
        ],
    )
    assert_same_rows(
        collect_rows(jobs.read_metrics(spark, target)), collect_product_metrics(sources)
    )
    merged_files = list_partition_files(target, DAY)
    assert jobs.merge_late_events(sources, target).isEmpty()
    assert (
        list_partition_files(target, DAY_BEFORE),
        list_partition_files(target, DAY),
    ) == (original_files, merged_files)
