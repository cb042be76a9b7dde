from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from appgauge import Period, Sources
from appgauge.jobs.dashboards import refresh_audience_sketches
from appgauge.operators import sketches
from appgauge.plans import dashboards, experiments
from appgauge.plans.dashboards_sql import FEED_BY_GRAIN, WEEKLY_SERVICE_OVERLAP
from appgauge.plans.experiments_sql import WEEKLY_USER_CTR
from tests.support.compare import connect, collect_rows
from tests.support.tables import feed_row


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimates, exact, num_keys):
    assert {row[:num_keys]: row[num_keys:] for row in estimates} == {
        row[:num_keys]: pytest.approx(row[num_keys:], rel=0.03, abs=1) for row in exact
    }


def generate_events(spark, first_user_id, num_users):
    """Generate one event per user, distributed evenly across one week."""
    event_date = F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") % 7).cast("int"))
    return spark.range(first_user_id, first_user_id + num_users).select(
        event_date.alias("event_date"),
        F.lit("Avalon").alias("country"),
        *(F.col("id").alias(name) for name in ("user_id", "post_id", "receiver_id")),
    )


def test_active_users_are_close_to_exact_counts(spark, data_dir):
    exact = connect(data_dir).sql(
        f"""SELECT grain, period_start, country, count(DISTINCT user_id), count(DISTINCT post_id)
        FROM {FEED_BY_GRAIN} GROUP BY ALL"""
    )
    assert_close(
        collect_rows(dashboards.approx_active_users(spark, data_dir)),
        exact.fetchall(),
        3,
    )


def test_service_overlap_is_close_to_exact_counts(spark, data_dir):
    exact = connect(data_dir).sql(
        f"""SELECT week_start, feed_only + both_services, messenger_only + both_services,
        total_users, both_services FROM ({WEEKLY_SERVICE_OVERLAP})"""
    )
    assert_close(
        collect_rows(dashboards.approx_service_overlap(spark, data_dir)),
        exact.fetchall(),
        1,
    )


def test_sketches_remain_compact_and_accurate_at_high_cardinality(spark):
    feed_df = generate_events(spark, 0, 900_000)
    messages_df = generate_events(spark, 600_000, 400_000)
    audience_sketches_df = sketches.daily_audience_sketches(feed_df)
    service_sketches_df = sketches.daily_service_sketches(feed_df, messages_df)
    for sketches_df in (audience_sketches_df, service_sketches_df):
        assert sketches_df.agg(F.max(F.length("users"))).first()[0] < 150_000

    weekly_estimate = sketches.active_users_from_sketches(
        audience_sketches_df, ("week",)
    ).first()
    assert weekly_estimate.active_users == pytest.approx(900_000, rel=0.03)
    overlap = sketches.service_overlap_from_sketches(service_sketches_df).first()
    assert overlap[1:] == pytest.approx(
        (900_000, 400_000, 1_000_000, 300_000), rel=0.04
    )


def test_unused_service_and_null_post_ids_count_as_zero(sources_of):
    sources = sources_of(feed=[feed_row(1, "2024-01-01", post_id=None)])
    service_sketches_df = sketches.daily_service_sketches(
        sources.feed(), sources.messages()
    )
    assert sketches.service_overlap_from_sketches(service_sketches_df).first()[1:] == (
        1,
        0,
        1,
        0,
    )
    active_users_df = sketches.active_users_from_sketches(
        sketches.daily_audience_sketches(sources.feed())
    )
    assert active_users_df.first()[-2:] == (1, 0)


def test_incremental_refresh_reuses_stored_sketches_for_other_days(
    spark, sources_of, tmp_path
):
    monday_sources = sources_of(
        feed=[feed_row(1, "2024-01-01"), feed_row(2, "2024-01-01")]
    )
    tuesday_sources = sources_of(
        feed=[
            feed_row(user_id, f"2024-01-0{day}")
            for user_id, day in [(2, 2), (3, 2), (9, 1)]
        ]
    )
    refresh_audience_sketches(monday_sources, str(tmp_path))
    estimates_df = refresh_audience_sketches(
        tuesday_sources, str(tmp_path), Period.ending(date(2024, 1, 2))
    )
    assert estimates_df.filter("grain = 'week'").first().active_users == 3


def test_approximate_quartiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    rates = connect(data_dir).sql(
        f"SELECT (week_start, exp_group), list(ctr) FROM ({WEEKLY_USER_CTR}) GROUP BY ALL"
    )
    rates_by_group = {key: np.array(values) for key, values in rates.fetchall()}
    for week, arm, n, *quartiles in experiments.approx_ctr_quartiles(
        spark, data_dir
    ).collect():
        values = rates_by_group.pop((week, arm))
        assert n == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )
    assert not rates_by_group


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, empty_dir
):
    bucket = F.col("user_id") % 1000
    feed_df = generate_events(spark, 10, 1_000_000).withColumns(
        {
            "user_id": F.when(bucket < 333, 1)
            .when(bucket < 338, 2)
            .otherwise(F.col("user_id")),
            "post_id": F.when(bucket < 1, 3).when(bucket < 500, F.col("post_id")),
        }
    )
    heavy_hitters_df = sketches.heavy_hitters(
        feed_df, Sources(spark, empty_dir).messages()
    )
    assert sorted(collect_rows(heavy_hitters_df)) == [
        ("feed_user", 1, pytest.approx(333_000, abs=500), 1_000_000),
        ("feed_user", 2, pytest.approx(5_000, abs=500), 1_000_000),
    ]
