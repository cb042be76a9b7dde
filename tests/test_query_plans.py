"""Tests for physical plan properties that determine job performance on large tables."""

import re

import pytest

from appgauge.plans import dashboards, experiments, metrics, reports
from appgauge.session import session_settings
from tests.support.spark import CLUSTER_LIKE_CONF, get_physical_plan

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@pytest.fixture
def executed(spark, awkward_dir):
    """Provide a function that runs a query and returns its plan without AQE's initial plan."""

    def get_executed_plan(plan):
        with session_settings(spark, {**CLUSTER_LIKE_CONF, **UNTRUNCATED_PLAN_CONF}):
            result_df = plan(spark, awkward_dir)
            result_df.collect()
            return get_physical_plan(result_df).split("\n+- == Initial Plan ==")[0]

    return get_executed_plan


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [sorted(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_welch_ttest_prunes_columns_and_pushes_down_time_and_arm_filters(executed):
    plan = executed(experiments.welch_ttest)
    assert get_scanned_columns(plan) == [["action", "exp_group", "time", "user_id"]]
    assert (
        "GreaterThanOrEqual(time,2024-05-31T00:00), LessThan(time,2024-06-07T00:00)"
        in plan
    )
    assert "In(exp_group, [1,2])" in plan


def test_feed_report_reads_one_week_in_single_scan(executed):
    plan = executed(reports.feed_report)
    assert get_scanned_columns(plan) == [["action", "time", "user_id"]]
    assert (
        "GreaterThanOrEqual(time,2024-06-23T00:00), LessThan(time,2024-06-30T00:00)"
        in plan
    )


def test_product_metrics_scans_each_table_once_without_joins(executed):
    plan = executed(metrics.product_metrics)
    assert len(get_scanned_columns(plan)) == 2 and "Join" not in plan


def test_smoothed_ctr_reuses_exchange_for_user_and_arm_totals(executed):
    assert "ReusedExchange" in executed(experiments.smoothed_ctr)


def test_sampling_applies_partial_window_group_limit_before_shuffle(executed):
    assert re.search(
        r"WindowGroupLimit .* Partial", executed(experiments.sample_users_per_arm)
    )


@pytest.mark.parametrize(
    "plan",
    [
        dashboards.feed_segment_cube,
        dashboards.feed_sessions,
        dashboards.weekly_feed_by_source,
        experiments.experiment_daily_progress,
        experiments.guardrail_metric_tests,
        metrics.user_messages_daily_corrected,
        reports.app_day_over_day_history,
        reports.app_report,
    ],
)
def test_events_are_partially_aggregated_before_first_shuffle(executed, plan):
    nodes = re.findall(r"Exchange|Aggregate|FileScan", executed(plan))
    scan_parents = {
        parent for parent, node in zip(nodes, nodes[1:]) if node == "FileScan"
    }
    assert "Aggregate" in scan_parents and "Exchange" not in scan_parents


def test_app_report_scans_each_table_once_without_joins(executed):
    plan = executed(reports.app_report)
    assert len(get_scanned_columns(plan)) == 2 and "Join" not in plan


def test_product_metrics_does_not_sort_raw_events(executed):
    nodes = re.findall(r"Sort |Aggregate|FileScan", executed(metrics.product_metrics))
    assert ("Sort ", "FileScan") not in zip(nodes, nodes[1:])
