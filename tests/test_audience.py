from datetime import date, datetime

from appgauge import Sources
from appgauge.jobs.dashboards import refresh_audience_review
from appgauge.operators import audience, retention
from appgauge.plans import audience_sql
from appgauge.plans.settings import AUDIENCE_DROP_DATE, CAMPAIGN_DATE
from appgauge.sources.sinks import read_published_table
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)
from tests.support.tables import feed_row, message_row


def make_visit_rows(user_id, *days, **attributes):
    return [feed_row(user_id, datetime(2024, 1, day), **attributes) for day in days]


def test_retention_uses_first_touch_source_and_counts_any_event(sources_of):
    feed = [
        *make_visit_rows(1, 1, source="organic"),
        *make_visit_rows(1, 1, source="ads"),
        *make_visit_rows(1, 1, 3, source=None),
        *make_visit_rows(2, 1, source="ads"),
        *make_visit_rows(3, 1, source=None),
        *make_visit_rows(3, 4, source="ads"),
    ]
    retention_df = retention.retention_by_source(sources_of(feed=feed).feed())
    expected = [(0, 2, 2, 1.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5), (3, 2, 0, 0.0)]
    assert_same_rows(
        collect_rows(retention_df),
        [("ads", date(2024, 1, 1), *row) for row in expected],
    )


def test_week_without_events_reports_churned_users(sources_of):
    feed = sources_of(
        feed=[
            *make_visit_rows(1, 1, 7, 15),
            *make_visit_rows(2, 7),
            *make_visit_rows(3, 21),
        ]
    ).feed()
    weekly_counts = [
        row[1:] for row in sorted(collect_rows(audience.weekly_audience(feed)))
    ]
    assert weekly_counts == [(2, 0, 0), (0, 0, 2), (1, 1, 0)]


def test_visit_expires_from_rolling_windows_after_7_and_30_days(sources_of):
    sources = sources_of(
        feed=make_visit_rows(1, 1), messages=[message_row(2, 1, "2024-02-01")]
    )
    rolling_df = audience.compute_rolling_active_users(
        sources.feed(), sources.messages()
    )
    daily_metrics = [row[1:] for row in sorted(collect_rows(rolling_df))]
    in_dau = (1, 1, 1, 1.0)
    in_wau = (0, 1, 1, 0.0)
    in_mau = (0, 0, 1, 0.0)
    inactive = (0, 0, 0, None)
    assert daily_metrics == [in_dau, *[in_wau] * 6, *[in_mau] * 23, inactive, in_dau]


def test_segments_that_drop_to_zero_tie_for_first_rank(sources_of):
    baseline_days = range(1, 8)
    feed = [
        *make_visit_rows(1, *baseline_days, os="A"),
        *make_visit_rows(2, *baseline_days, os=None),
        *make_visit_rows(1, 8, os="B"),
    ]
    ranked_df = audience.audience_drop(
        sources_of(feed=feed).feed(), date(2024, 1, 8), ["os"]
    )
    assert_same_rows(
        collect_rows(ranked_df.drop("dimension")),
        [
            ("A", 0, 1.0, 1.0, 1.0, 1),
            (None, 0, 1.0, 1.0, 1.0, 1),
            ("B", 1, 0.0, -1.0, None, 3),
        ],
    )


def test_audience_review_publishes_tables(spark, sample_dir, tmp_path):
    sources = Sources(spark, sample_dir)
    drop_causes = refresh_audience_review(
        sources, str(tmp_path), CAMPAIGN_DATE, AUDIENCE_DROP_DATE
    )
    for name in (
        "retention_by_source",
        "campaign_quality",
        "weekly_audience",
        "audience_drop",
    ):
        stored_df = read_published_table(spark, str(tmp_path), name)
        assert_matches_sql(
            stored_df, connect(sample_dir), getattr(audience_sql, name.upper())
        )
    named_segments = drop_causes.filter("segment != 'everyone else'").collect()
    assert sum(row.share_of_drop for row in named_segments) >= 1
