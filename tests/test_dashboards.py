from datetime import date, datetime

import pytest

from appgauge import Period
from appgauge.jobs import dashboards as jobs
from appgauge.operators import dashboards, quality, sessions
from appgauge.plans import recipes
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import feed_row, message_row


@pytest.mark.parametrize(
    ("refresh", "rows"),
    [
        (jobs.refresh_feed_overview, 3),
        (jobs.refresh_feed_intraday, 1),
        (jobs.refresh_service_overlap, 1),
        (jobs.refresh_validation, 1),
    ],
)
def test_refresh_overwrites_table(
    spark, four_users, sources_of, tmp_path, refresh, rows
):
    assert refresh(four_users, str(tmp_path)).count() > rows
    refresh(sources_of(feed=[feed_row(9, "2024-03-01")]), str(tmp_path))
    (table_path,) = tmp_path.iterdir()
    assert spark.read.parquet(str(table_path)).count() == rows


def test_validation_filters_by_period(four_users, tmp_path):
    validation_df = jobs.refresh_validation(
        four_users, str(tmp_path), Period.ending(date(2024, 1, 2))
    )
    counts = dict(validation_df.select("table_name", "row_count").collect())
    assert counts == {"feed_actions": 5, "message_actions": 4}


def test_week_spanning_two_months_counts_user_once(sources_of):
    sources = sources_of(
        feed=[feed_row(1, "2024-01-31"), feed_row(1, "2024-02-01", post_id=None)]
    )
    overview = dashboards.compute_feed_overview(sources.feed(), ("week", "month"))
    assert_same_rows(
        collect_rows(
            overview.select("period_start", "active_users", "views", "unique_posts")
        ),
        [
            (date(2024, 1, 29), 1, 2, 1),
            (date(2024, 1, 1), 1, 1, 1),
            (date(2024, 2, 1), 1, 1, 0),
        ],
    )


def test_cube_total_counts_multi_platform_user_once(sources_of):
    feed = [
        feed_row(user, "2024-01-01", os=os)
        for user, os in [(1, "A"), (1, None), (2, "A")]
    ]
    cube = dashboards.build_feed_segment_cube(sources_of(feed=feed).feed(), ["os"])
    cells = collect_rows(cube.select("rolled_up", "os", "dau"))
    assert_same_rows(cells, [(0, "A", 2), (0, None, 1), (1, None, 2)])


def test_session_continues_across_midnight_and_exact_30_minute_gap(sources_of):
    times = [
        datetime(2024, 1, 1, 23, 45),
        datetime(2024, 1, 2, 0, 15),
        datetime(2024, 1, 2, 0, 15),
        datetime(2024, 1, 2, 0, 45, 0, 1),
    ]
    sessions_df = sessions.sessionize_feed(
        sources_of(feed=[feed_row(1, time) for time in times]).feed()
    )
    assert_same_rows(
        collect_rows(sessions_df),
        [(1, times[0], times[1], 3, 0, 3), (1, times[3], times[3], 1, 0, 1)],
    )


def test_validation_counts_each_issue_type(sources_of):
    resent_row = feed_row(1, "2024-01-01", "LIKE", age=None)
    sources = sources_of(
        feed=[
            resent_row,
            {**resent_row, "loaded_at": datetime(2024, 1, 5)},
            feed_row(1, "2024-01-01"),
        ],
        messages=[
            message_row(1, None, "2024-01-01"),
            message_row(1, 2, "2024-01-01", os="ios"),
        ],
    )
    validation_df = quality.validate_events(sources.feed(), sources.messages()).drop(
        "event_date"
    )
    assert_same_rows(
        collect_rows(validation_df),
        [("feed_actions", 3, 1, 2, 2, 0), ("message_actions", 2, 0, 1, 1, 1)],
    )


def test_single_day_validation_preserves_results_for_other_days(
    spark, four_users, tmp_path
):
    all_rows = collect_rows(jobs.refresh_validation(four_users, str(tmp_path)))
    single_day_df = jobs.refresh_validation(
        four_users, str(tmp_path), Period.ending(date(2024, 1, 2))
    )
    assert single_day_df.count() == 2 < len(all_rows)
    stored_df = spark.read.parquet(f"{tmp_path}/event_validation").select(
        single_day_df.columns
    )
    assert_same_rows(collect_rows(stored_df), all_rows)


def test_intraday_refresh_for_period_includes_one_week_lookback(sources_of, tmp_path):
    sources = sources_of(
        feed=[feed_row(1, f"2024-01-{day:02} 10:00") for day in (1, 7, 8, 9)]
    )
    period = Period.ending(date(2024, 1, 8))
    (slot,) = jobs.refresh_feed_intraday(
        sources, str(tmp_path), period=period
    ).collect()
    assert (slot.slot_start.day, slot.users_day_before, slot.users_week_before) == (
        8,
        1,
        1,
    )


def test_post_ctr_excludes_null_post_ids(spark, sources_of):
    sources = sources_of(
        feed=[feed_row(1, "2024-01-01", post_id=post) for post in (7, None)]
    )
    assert collect_rows(recipes.post_ctr(spark, sources.folder)) == [(7, 0, 1, 0.0)]
