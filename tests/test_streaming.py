"""Streaming output must match the batch result regardless of event order, batching or restarts."""

import random
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from appgauge import Sources
from appgauge.jobs.streams import Stream, run_stream
from appgauge.plans import metrics_sql, reports_sql, streams_sql
from appgauge.sources import schemas
from appgauge.streaming import app as app_streams
from appgauge.streaming import feed as feed_streams
from appgauge.streaming.runner import StreamJob, read_stream, replay
from appgauge.streaming.state import ARROW_BATCH_BYTES_KEY, SummaryTable
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)
from tests.support.parallel import run_cases
from tests.support.tables import (
    make_edge_case_tables,
    feed_row,
    message_row,
    write_table,
)

STATEMENTS = {
    Stream.FEED_DAILY_KPIS: reports_sql.FEED_DAILY_KPIS,
    Stream.FEED_INTRADAY: streams_sql.FINALIZED_WINDOWS,
    Stream.UNMATCHED_LIKES: streams_sql.UNMATCHED_LIKES,
    Stream.NEW_USERS: streams_sql.NEW_USERS,
    Stream.EXPERIMENT_MONITOR: streams_sql.EXPERIMENT_ARMS,
    Stream.DISTINCT_MESSAGES: streams_sql.DISTINCT_MESSAGES,
    Stream.PRODUCT_METRICS: metrics_sql.PRODUCT_METRICS,
    Stream.APP_DAU: streams_sql.APP_DAU,
}
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def make_batch_runner(spark, awkward_dir, folder):
    """Return a function that adds a file to each source, runs the job and returns its output."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    path_overrides = {"experiments": f"{awkward_dir}/experiments.parquet"}
    sources = Sources(session, f"{folder}/inbox", paths=path_overrides)

    def run_batch(name, feed=(), messages=()):
        for table, rows in [(schemas.FEED, feed), (schemas.MESSAGES, messages)]:
            input_dir = Path(sources.path(table))
            write_table(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows
            )
        return run_stream(sources, name, f"{folder}/job")

    return run_batch


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    return make_batch_runner(spark, awkward_dir, tmp_path)


def delete_last_commits(job_dir):
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
            path.unlink(missing_ok=True)


def check_shuffled_deliveries(spark, awkward_dir, folder, name):
    run_batch = make_batch_runner(spark, awkward_dir, folder)
    tables = make_edge_case_tables()
    rng = random.Random(7)
    feed, messages = (
        rng.sample(rows, len(rows)) for rows in (tables["feed"], tables["messages"])
    )
    run_batch(name, feed[:2000])
    run_batch(name, feed[2000:5000], messages[:700])
    delete_last_commits(folder / "job")
    result_df = run_batch(name, feed[5000:], messages[700:])
    assert_matches_sql(result_df, connect(awkward_dir), STATEMENTS[name])


@pytest.fixture(scope="module")
def checks(request, spark, awkward_dir, tmp_path_factory):
    check = partial(check_shuffled_deliveries, spark, awkward_dir)
    return run_cases(
        request, lambda name: partial(check, tmp_path_factory.mktemp(name), name)
    )


@pytest.mark.parametrize("name", Stream)
def test_out_of_order_stream_matches_batch_result_after_crash(request, checks, name):
    checks[request.node.nodeid].result()


def test_partitions_without_new_events_are_not_rewritten(deliver, tmp_path):
    deliver(
        Stream.FEED_DAILY_KPIS, [feed_row(1, "2024-01-01"), feed_row(1, "2024-01-02")]
    )
    initial_files = set(tmp_path.glob("job/table/*/*.parquet"))
    deliver(Stream.FEED_DAILY_KPIS, [feed_row(1, "2024-01-02", "like")])
    unchanged_files = initial_files & set(tmp_path.glob("job/table/*/*.parquet"))
    assert [path.parent.name for path in unchanged_files] == [
        "observation_date=2024-01-01"
    ]


def test_late_events_are_quarantined_exactly_once(spark, deliver, tmp_path):
    on_time_event = feed_row(
        1, "2024-01-01 10:00", loaded_at="2024-01-01 11:14:59.999999"
    )
    late_event = feed_row(2, "2024-01-01 10:14:59", loaded_at="2024-01-01 11:15")
    deliver(Stream.FEED_INTRADAY, [late_event, late_event])
    delete_last_commits(tmp_path / "job")
    assert deliver(Stream.FEED_INTRADAY, [on_time_event]).first()[1:] == (
        1,
        0,
        1,
        0.0,
        2,
    )
    late_events_df = spark.read.parquet(f"{tmp_path}/job/late_events")
    assert collect_rows(late_events_df.select("user_id")) == [(2,), (2,)]


def test_user_moves_to_earlier_cohort_without_leaving_stale_rows(deliver):
    steps = [
        (feed_row(1, "2024-01-02", source="organic"), (SECOND, "organic", 1)),
        (feed_row(1, "2024-01-01", source=None), (FIRST, None, 1)),
        (feed_row(1, "2024-01-01", source="ads"), (FIRST, "ads", 1)),
        (feed_row(1, "2024-01-01", source="ads"), (FIRST, "ads", 1)),
    ]
    for event, expected_cohort in steps:
        assert collect_rows(deliver(Stream.NEW_USERS, [event])) == [expected_cohort]


def test_first_message_retroactively_updates_app_dau(deliver):
    assert collect_rows(deliver(Stream.APP_DAU, [feed_row(1, "2024-01-01")])) == [
        (FIRST, 0, 1)
    ]
    result_df = deliver(Stream.APP_DAU, messages=[message_row(1, None, "2024-01-02")])
    assert sorted(collect_rows(result_df)) == [(FIRST, 1, 1), (SECOND, 0, 1)]


def test_late_view_before_midnight_matches_next_day_like(deliver):
    like = feed_row(1, "2024-01-02 00:30", "like")
    view = feed_row(1, "2024-01-01 23:30")
    assert collect_rows(deliver(Stream.UNMATCHED_LIKES, [like, like])) == [
        (SECOND, 2, 2)
    ]
    assert collect_rows(deliver(Stream.UNMATCHED_LIKES, [view])) == [(SECOND, 2, 0)]


def test_dimension_value_with_no_remaining_users_is_removed(deliver):
    deliver(Stream.PRODUCT_METRICS, [feed_row(1, "2024-01-01", os="Android")])
    result_df = deliver(Stream.PRODUCT_METRICS, [feed_row(1, "2024-01-01", os="iOS")])
    by_os_df = result_df.filter("dimension = 'os'")
    assert collect_rows(by_os_df.select("dimension_value", "views")) == [("iOS", 2)]


def test_job_with_trigger_interval_processes_new_files_while_running(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = StreamJob(f"{tmp_path}/job", interval="100 milliseconds")
    write_table(input_dir / "0.parquet", schemas.FEED, [feed_row(1, "2024-01-01")])
    write_table(
        tmp_path / "1.parquet", schemas.FEED, [feed_row(2, "2024-01-01", "like")]
    )
    stream = feed_streams.daily_kpis(
        read_stream(spark, str(input_dir), schemas.FEED), job
    )
    try:
        stream.queries[0].processAllAvailable()
        assert collect_rows(stream.read()) == [(FIRST, 1, 0, 1, 0.0)]
        (input_dir / "1.parquet").hardlink_to(tmp_path / "1.parquet")
        # The first call may return based on a directory listing started before the file arrived.
        for _ in range(2):
            stream.queries[0].processAllAvailable()
        assert collect_rows(stream.read()) == [(FIRST, 2, 1, 1, 1.0)]
    finally:
        stream.stop()


def test_history_is_replayed_exactly_once_in_multiple_batches(
    spark, awkward_dir, tmp_path
):
    sources = Sources(spark, awkward_dir)
    job = StreamJob(f"{tmp_path}/job")
    for _ in range(2):
        history_df = replay(sources, schemas.FEED, f"{tmp_path}/staging")
        result_df = feed_streams.daily_kpis(history_df, job).wait()
    assert len(list(tmp_path.glob("job/checkpoints/table/commits/[0-9]"))) == 3
    assert_matches_sql(result_df, connect(awkward_dir), reports_sql.FEED_DAILY_KPIS)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_summary_table_is_idempotent_and_retains_two_versions(spark, tmp_path):
    summary = SummaryTable(str(tmp_path), ["day", "kind"])
    steps = [(0, 2, 2), (0, 2, 2), (1, -2, 0), (3, 5, 5), (4, 1, 6), (4, 1, 6)]
    for batch_id, delta, expected in steps:
        result_df = summary.add(
            spark.sql(f"SELECT 1 AS day, 'a' AS kind, {delta}L AS n"), batch_id
        )
        assert collect_rows(result_df) == [(1, "a", expected)] * bool(expected)
    assert len(list(tmp_path.glob("day=*/*/*.parquet"))) == 2


@pytest.mark.parametrize(
    "name", [Stream.UNMATCHED_LIKES, Stream.PRODUCT_METRICS, Stream.APP_DAU]
)
def test_late_events_update_large_partition_incrementally(
    deliver, tmp_path, monkeypatch, name
):
    deliver(name, [feed_row(user, "2024-01-01", "like") for user in range(500)])
    original_add, change_counts = SummaryTable.add, []

    def spy_add(summary, changes, batch_id):
        change_counts.append(changes.count())
        return original_add(summary, changes, batch_id)

    monkeypatch.setattr(SummaryTable, "add", spy_add)
    deliver(name, [feed_row(1, "2024-01-01"), feed_row(500, "2024-01-01")])
    num_stored = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("job/**/*.parquet")
    )
    assert 0 < sum(change_counts) < 10 and num_stored < 10


def make_stream(spark, folder, table, rows):
    write_table(folder / table.name / "0.parquet", table, rows)
    return read_stream(spark, f"{folder}/{table.name}", table)


def count_state_keys(stream):
    progress = stream.queries[0].recentProgress
    return max(
        sum(op.numRowsTotal for op in batch.stateOperators) for batch in progress
    )


def test_like_matching_shares_state_keys_and_has_microsecond_precision(spark, tmp_path):
    hour = timedelta(hours=1)
    usec = timedelta(microseconds=1)
    offsets = [
        0 * hour,
        usec,
        3 * hour,
        6 * hour - usec,
        6 * hour,
        7 * hour - usec,
        7 * hour,
    ]
    matched = [[0 * hour], [hour], [hour + usec, hour / 2, -usec], [hour, 1.5 * hour]]
    unmatched = [[], [-usec], [hour + usec], [hour + usec, -usec, -hour / 2]]
    rows = []
    cases = [(offset, lags) for offset in offsets for lags in matched + unmatched] * 200
    for user, (offset, lags) in enumerate(cases):
        liked_at = datetime(2024, 1, 2) + offset
        rows += [
            feed_row(user, liked_at, "like"),
            *(feed_row(user, liked_at - n) for n in lags),
        ]
    rows += [
        feed_row(1, "2024-01-02", action, post_id=None) for action in ("view", "like")
    ]

    events_df = make_stream(spark, tmp_path, schemas.FEED, rows)
    stream = feed_streams.unexplained_likes(events_df, StreamJob(f"{tmp_path}/job"))
    assert collect_rows(stream.wait()) == [
        (SECOND, len(cases) + 1, len(cases) // 2 + 1)
    ]
    assert 0 < count_state_keys(stream) < len(cases) / 3


def test_product_metrics_share_state_keys_across_users(spark, tmp_path):
    num_users = 5_000
    views = [
        feed_row(n, "2024-01-01", os=os)
        for n in range(num_users)
        for os in ("é", "z", None)
    ]
    feed_df = make_stream(spark, tmp_path, schemas.FEED, views)
    messages_df = make_stream(spark, tmp_path, schemas.MESSAGES, [])
    stream = app_streams.product_metrics(
        feed_df, messages_df, StreamJob(f"{tmp_path}/job")
    )
    by_os_df = stream.wait().filter("dimension = 'os'")
    assert collect_rows(by_os_df.select("dimension_value", "views")) == [
        ("é", len(views))
    ]
    assert 0 < count_state_keys(stream) < num_users / 4


def count_state_lookups(stream):
    operators = (
        op for batch in stream.queries[0].recentProgress for op in batch.stateOperators
    )
    return sum(op.customMetrics["rocksdbGetCount"] for op in operators)


@pytest.mark.parametrize("count_keys", [False, True])
def test_new_message_needs_one_state_lookup_unless_tracking_row_count(
    spark, tmp_path, count_keys
):
    session = spark.newSession()
    rows = [message_row(n, 1, "2024-01-01") for n in range(1_000)]
    if count_keys:
        session.conf.set(
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
        )
    messages_df = make_stream(session, tmp_path, schemas.MESSAGES, rows)
    stream = app_streams.distinct_messages(messages_df, StreamJob(f"{tmp_path}/job"))
    assert stream.wait().count() == len(rows)
    assert count_state_lookups(stream) == len(rows) * (2 if count_keys else 1)


def test_deduplicates_resent_messages_with_nulls_and_edge_case_strings(deliver):
    variants = [{"os": os} for os in (None, "", "iOS", "ios ", "😀" * 3_000)]
    variants += [{"gender": 1, "age": None}, {"gender": None, "age": 1}]
    rows = [message_row(1, None, "2024-01-01", **variant) for variant in variants]
    rows.append(message_row(1, None, "2024-01-01 00:00:00.000001"))
    resent_rows = [row | {"loaded_at": datetime(2025, 1, 1)} for row in rows]

    assert deliver(Stream.DISTINCT_MESSAGES).isEmpty()
    deliver(Stream.DISTINCT_MESSAGES, messages=rows[::2] * 2)
    df = deliver(Stream.DISTINCT_MESSAGES, messages=resent_rows)
    assert_same_rows(
        collect_rows(df), [tuple(map(row.get, df.columns)) for row in rows]
    )


def test_app_dau_avoids_per_row_tracking_overhead(spark, tmp_path, monkeypatch):
    num_users = 1_000
    original_add = SummaryTable.add
    byte_limits = []

    def spy_add(summary, changes, batch_id):
        byte_limits.append(changes.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY))
        return original_add(summary, changes, batch_id)

    monkeypatch.setattr(SummaryTable, "add", spy_add)
    views = [feed_row(user, "2024-01-01") for user in range(num_users)]
    feed_df = make_stream(spark, tmp_path, schemas.FEED, views)
    messages_df = make_stream(spark, tmp_path, schemas.MESSAGES, [])
    stream = app_streams.app_dau(feed_df, messages_df, StreamJob(f"{tmp_path}/job"))
    assert collect_rows(stream.wait()) == [(FIRST, 0, num_users)]
    # Detecting a new visit takes one state lookup. Storing it and the user's list adds no lookups.
    assert count_state_lookups(stream) == num_users
    assert (
        byte_limits == [str(2**31 - 1)]
        and spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
    )


def test_app_dau_counts_each_user_once_with_null_fields_and_duplicates(deliver):
    nulls = dict.fromkeys(["gender", "age", "os"])
    feed = [
        feed_row(user, "2024-01-01", None, post_id=None, **nulls)
        for user in (-(2**63), 0, 0)
    ]
    messages = [
        message_row(0, receiver, "2024-01-02", **nulls) for receiver in (None, -(2**63))
    ]
    assert deliver(Stream.APP_DAU).isEmpty()
    for _ in range(2):
        result_df = deliver(Stream.APP_DAU, feed, messages)
        assert sorted(collect_rows(result_df)) == [(FIRST, 1, 2), (SECOND, 0, 1)]
