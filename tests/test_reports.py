from datetime import date

import pytest

from appgauge import Semantics
from appgauge.jobs.reports import publish_app_report, publish_feed_report
from appgauge.sources.sinks import read_published_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.example import DAY, DAY_BEFORE, RUN_DATE


def test_feed_report_publishes_text_and_series_idempotently(
    spark, four_users, tmp_path
):
    for _ in range(2):
        *report_values, message = publish_feed_report(
            four_users, str(tmp_path), RUN_DATE
        ).first()

    assert report_values == [DAY, RUN_DATE, 3, 1, 4, 0.25, DAY_BEFORE, DAY]
    assert message.splitlines() == [
        "News feed report of 03/01/2024",
        "On 02/01/2024, 3 active users gave 1 likes in 4 views: a CTR of 0.25.",
        "The attached series run from 01/01/2024 to 02/01/2024.",
    ]
    report_dir = tmp_path / "feed_report" / "2024-01-03"
    assert [path.read_text() for path in report_dir.glob("text/*.txt")] == [
        message + "\n"
    ]
    expected_series = {
        "dau": (2, 3),
        "likes": (1, 1),
        "views": (2, 4),
        "ctr": (0.5, 0.25),
    }
    assert_same_rows(
        collect_rows(read_published_table(spark, report_dir, "series")),
        [
            (day, metric, float(value))
            for metric, values in expected_series.items()
            for day, value in zip((DAY_BEFORE, DAY), values)
        ],
    )


@pytest.mark.parametrize(
    ("semantics", "messenger_and_audience"),
    [
        (Semantics.LEGACY, [2, 100.0, 2, 100.0]),
        (Semantics.CORRECTED, [4, 300.0, 4, 100.0]),
    ],
)
def test_app_report_matches_hand_computed_metrics(
    spark, four_users, tmp_path, semantics, messenger_and_audience
):
    *report_values, _ = publish_app_report(
        four_users, str(tmp_path), RUN_DATE, semantics
    ).first()
    feed_metrics = [1, 0.0, 4, 100.0, 3, 200.0]
    assert report_values == [
        DAY,
        RUN_DATE,
        *feed_metrics,
        *messenger_and_audience,
        DAY_BEFORE,
        DAY,
    ]
    assert (
        spark.read.parquet(
            f"{tmp_path}/app_report_{semantics}/{RUN_DATE}/series"
        ).count()
        == 10
    )


def test_empty_day_is_compared_with_previous_calendar_day(four_users, tmp_path):
    first_empty_day = publish_app_report(
        four_users, str(tmp_path), date(2024, 1, 5)
    ).first()
    second_empty_day = publish_app_report(
        four_users, str(tmp_path), date(2024, 1, 6)
    ).first()
    assert (
        first_empty_day.likes,
        first_empty_day.likes_diff,
        first_empty_day.views_diff,
    ) == (0, -100.0, None)
    assert (second_empty_day.likes_diff, second_empty_day.period_end) == (
        None,
        RUN_DATE,
    )
    assert "Likes: 0 (n/a)" in second_empty_day.message
    assert len(list(tmp_path.glob("app_report_legacy/*"))) == 2
