"""Check that plans match their reference SQL on sample, edge-case and empty tables."""

from functools import partial

import pytest

from appgauge.plans import (
    audience,
    audience_sql,
    dashboards,
    dashboards_sql,
    experiments,
    experiments_sql,
    ingest,
    ingest_sql,
    messenger,
    messenger_sql,
    metrics,
    metrics_sql,
    recipes,
    recipes_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support.compare import assert_matches_sql, connect
from tests.support.parallel import run_cases
from tests.support.spark import assert_scalable, every_step_checked

STATEMENTS = {
    metrics.daily_load: metrics_sql.YESTERDAYS_METRICS,
    metrics.backfill: metrics_sql.PRODUCT_METRICS,
    metrics.corrected_rebuild: metrics_sql.CORRECTED_METRICS,
    metrics.catch_up: metrics_sql.UNLOADED_DAYS_METRICS,
    metrics.late_upsert: metrics_sql.LATE_METRIC_CHANGES,
    metrics.user_feed_daily: metrics_sql.USER_FEED_DAILY,
    metrics.user_messages_daily: metrics_sql.USER_MESSAGES_DAILY,
    metrics.user_messages_daily_corrected: metrics_sql.USER_MESSAGES_DAILY_CORRECTED,
    metrics.user_activity_daily: metrics_sql.USER_ACTIVITY_DAILY,
    metrics.user_profile_upsert: metrics_sql.USER_PROFILES,
    metrics.metric_slices: metrics_sql.YESTERDAYS_METRICS,
    metrics.product_metrics: metrics_sql.PRODUCT_METRICS,
    metrics.appended_metrics: metrics_sql.PRODUCT_METRICS,
    reports.feed_daily_report: reports_sql.FEED_REPORT,
    reports.app_daily_report: reports_sql.APP_REPORT,
    reports.app_daily_report_corrected: reports_sql.APP_REPORT_CORRECTED,
    reports.feed_report_series: reports_sql.FEED_REPORT_SERIES,
    reports.app_report_series: reports_sql.APP_REPORT_SERIES,
    reports.app_day_over_day_history: reports_sql.DAY_OVER_DAY_HISTORY,
    reports.feed_kpis: reports_sql.FEED_KPIS,
    reports.feed_trend: reports_sql.FEED_TREND,
    reports.feed_day_over_day: reports_sql.FEED_DAY_OVER_DAY,
    reports.messages_day_over_day: reports_sql.MESSAGES_DAY_OVER_DAY,
    reports.app_dau_day_over_day: reports_sql.APP_DAU_DAY_OVER_DAY,
    reports.feed_content_trend: reports_sql.FEED_CONTENT_TREND,
    reports.messages_trend: reports_sql.MESSAGES_TREND,
    reports.app_dau_trend: reports_sql.APP_DAU_TREND,
    reports.messages_trend_corrected: reports_sql.MESSAGES_TREND_CORRECTED,
    reports.messages_day_over_day_corrected: reports_sql.MESSAGES_DAY_OVER_DAY_CORRECTED,
    reports.app_dau_trend_corrected: reports_sql.APP_DAU_TREND_CORRECTED,
    reports.app_dau_day_over_day_corrected: reports_sql.APP_DAU_DAY_OVER_DAY_CORRECTED,
    reports.feed_report: reports_sql.FEED_REPORT,
    reports.app_report: reports_sql.APP_REPORT,
    reports.app_report_series_corrected: reports_sql.APP_REPORT_SERIES_CORRECTED,
    dashboards.feed_overview_dashboard: dashboards_sql.FEED_OVERVIEW,
    dashboards.feed_intraday_dashboard: dashboards_sql.FEED_INTRADAY,
    dashboards.service_overlap_dashboard: dashboards_sql.DAILY_SERVICE_OVERLAP,
    dashboards.weekly_feed_by_source: dashboards_sql.WEEKLY_FEED_BY_SOURCE,
    dashboards.hourly_feed_yesterday: dashboards_sql.HOURLY_FEED_YESTERDAY,
    dashboards.weekly_service_overlap: dashboards_sql.WEEKLY_SERVICE_OVERLAP,
    dashboards.feed_segment_cube: dashboards_sql.FEED_SEGMENT_CUBE,
    dashboards.top_posts_daily: dashboards_sql.TOP_POSTS_DAILY,
    dashboards.intraday_anomaly_scores: dashboards_sql.INTRADAY_ANOMALY_SCORES,
    dashboards.feed_sessions: dashboards_sql.FEED_SESSIONS,
    audience.retention_by_source: audience_sql.RETENTION_BY_SOURCE,
    audience.retention_by_service_use: audience_sql.RETENTION_BY_SERVICE_USE,
    audience.campaign_quality: audience_sql.CAMPAIGN_QUALITY,
    audience.campaign_comparison: audience_sql.CAMPAIGN_COMPARISON,
    audience.weekly_audience: audience_sql.WEEKLY_AUDIENCE,
    audience.rolling_active_users: audience_sql.ROLLING_ACTIVE_USERS,
    audience.audience_drop: audience_sql.AUDIENCE_DROP,
    audience.audience_drop_scan: audience_sql.AUDIENCE_DROP_SCAN,
    audience.new_user_funnel: audience_sql.NEW_USER_FUNNEL,
    messenger.reply_rates: messenger_sql.REPLY_RATES,
    messenger.components: messenger_sql.CONNECTED_COMPONENTS,
    ingest.feed_events: ingest_sql.FEED_EVENTS,
    ingest.message_events: ingest_sql.MESSAGE_EVENTS,
    ingest.feed_export_load: ingest_sql.FEED_EXPORT_OUTCOMES,
    ingest.message_export_load: ingest_sql.MESSAGE_EXPORT_OUTCOMES,
    ingest.feed_export_merge: ingest_sql.FEED_EXPORT_MERGE_COUNTS,
    ingest.event_store_load: ingest_sql.DAILY_TABLE_STATS,
    ingest.event_table_validation: ingest_sql.EVENT_QUALITY_ISSUES,
    ingest.late_event_audit: ingest_sql.LATE_EVENT_AUDIT,
    ingest.likes_by_messenger_use: ingest_sql.LIKES_BY_MESSENGER_USE,
    ingest.messages_by_platform: ingest_sql.MESSAGES_BY_PLATFORM,
    experiments.arm_balance_check: experiments_sql.ARM_BALANCE,
    experiments.weekly_arm_pair_tests: experiments_sql.WEEKLY_ARM_PAIR_TESTS,
    experiments.user_ctr: experiments_sql.USER_CTR,
    experiments.user_ctr_by_segment: experiments_sql.USER_CTR_BY_SEGMENT,
    experiments.arm_describe: experiments_sql.ARM_STATISTICS,
    experiments.ctr_histogram_by_arm: experiments_sql.CTR_HISTOGRAM_BY_ARM,
    experiments.ctr_histogram_by_segment: experiments_sql.CTR_HISTOGRAM_BY_SEGMENT,
    experiments.smoothed_ctr: experiments_sql.SMOOTHED_CTR,
    experiments.bucket_ctr: experiments_sql.BUCKET_CTR,
    experiments.welch_ttest: experiments_sql.WELCH_TTEST,
    experiments.smoothed_ttest: experiments_sql.SMOOTHED_TTEST,
    experiments.mann_whitney: experiments_sql.MANN_WHITNEY,
    experiments.bucket_ttest: experiments_sql.BUCKET_TTEST,
    experiments.bucket_mann_whitney: experiments_sql.BUCKET_MANN_WHITNEY,
    experiments.bucket_tests: experiments_sql.BUCKET_TESTS,
    experiments.overall_ctr_delta_test: experiments_sql.DELTA_METHOD_TEST,
    experiments.pre_period_adjusted_test: experiments_sql.PRE_PERIOD_ADJUSTED_TEST,
    experiments.guardrail_metric_tests: experiments_sql.GUARDRAIL_TESTS,
    experiments.segment_effects: experiments_sql.SEGMENT_EFFECTS,
    experiments.experiment_daily_progress: experiments_sql.DAILY_PROGRESS,
    experiments.experiment_sizing: experiments_sql.EXPERIMENT_SIZING,
    experiments.experiment_scorecard: experiments_sql.EXPERIMENT_SCORECARD,
    experiments.split_integrity_check: experiments_sql.SPLIT_INTEGRITY,
    streams.feed_daily_kpis: reports_sql.FEED_DAILY_KPIS,
    streams.feed_intraday: streams_sql.FINALIZED_WINDOWS,
    streams.unmatched_likes: streams_sql.UNMATCHED_LIKES,
    streams.new_users: streams_sql.NEW_USERS,
    streams.experiment_monitor: streams_sql.EXPERIMENT_ARMS,
    streams.distinct_messages: streams_sql.DISTINCT_MESSAGES,
    streams.product_metrics: metrics_sql.PRODUCT_METRICS,
    streams.app_dau: streams_sql.APP_DAU,
    recipes.post_ctr: recipes_sql.POST_CTR,
    recipes.country_totals: recipes_sql.COUNTRY_TOTALS,
    recipes.labelled_country_totals: recipes_sql.LABELLED_COUNTRY_TOTALS,
    recipes.age_totals: recipes_sql.AGE_TOTALS,
    recipes.filled_daily_records: metrics_sql.USER_ACTIVITY_DAILY,
    recipes.yesterdays_feed_events: recipes_sql.YESTERDAYS_FEED_EVENTS,
    recipes.past_weeks_messages: recipes_sql.PAST_WEEKS_MESSAGES,
    recipes.ab_test_events: recipes_sql.AB_TEST_EVENTS,
    recipes.treated_users: recipes_sql.TREATED_USERS,
    recipes.reliable_user_ctr: recipes_sql.RELIABLE_USER_CTR,
    recipes.users_by_active_days: recipes_sql.USERS_BY_ACTIVE_DAYS,
    recipes.senders_feed_visits: recipes_sql.SENDERS_FEED_VISITS,
    recipes.matched_daily_records: metrics_sql.MATCHED_DAILY_RECORDS,
    recipes.senders_who_received: recipes_sql.SENDERS_WHO_RECEIVED,
    recipes.country_view_shares: recipes_sql.COUNTRY_VIEW_SHARES,
    recipes.users_beside_their_arm: recipes_sql.USERS_WITH_ARM_SUMMARY,
    recipes.daily_actions: recipes_sql.DAILY_ACTIONS,
    recipes.lifetime_feed_totals: recipes_sql.LIFETIME_FEED_TOTALS,
    recipes.actions_by_hour_of_day: recipes_sql.ACTIONS_BY_HOUR_OF_DAY,
    recipes.addressed_messages: recipes_sql.MESSAGES_WITH_RECEIVER_COUNTS,
    recipes.contacts_per_sender: recipes_sql.CONTACTS_PER_SENDER,
    recipes.daily_likers: recipes_sql.DAILY_LIKERS,
    recipes.user_attributes: recipes_sql.USER_ATTRIBUTES,
    recipes.daily_measure_totals: recipes_sql.DAILY_MEASURE_TOTALS,
    recipes.pooled_arm_ctr: recipes_sql.POOLED_ARM_CTR,
    recipes.daily_views_per_user: recipes_sql.DAILY_VIEWS_PER_USER,
    recipes.mean_bucket_ctr: recipes_sql.MEAN_BUCKET_CTR,
    recipes.service_date_bounds: recipes_sql.SERVICE_DATE_BOUNDS,
    recipes.daily_user_statistics: recipes_sql.DAILY_USER_STATISTICS,
    recipes.post_ctr_histogram: recipes_sql.POST_CTR_HISTOGRAM,
    recipes.smoothed_ctr_histogram: recipes_sql.SMOOTHED_CTR_HISTOGRAM,
    recipes.unit_preview: recipes_sql.UNIT_PREVIEW,
    recipes.kpi_history: recipes_sql.KPI_HISTORY,
    recipes.country_and_age_totals: recipes_sql.COUNTRY_AND_AGE_TOTALS,
    recipes.daily_receivers: recipes_sql.DAILY_RECEIVERS,
    recipes.run_report_dates: recipes_sql.RUN_REPORT_DATES,
    recipes.dau_a_week_earlier: recipes_sql.DAU_A_WEEK_EARLIER,
    recipes.arrival_days: recipes_sql.EVENTS_BY_LOAD_DATE,
    recipes.messages_by_day_start: recipes_sql.MESSAGES_BY_DAY_START,
    recipes.labelled_dau: recipes_sql.LABELLED_DAU,
    recipes.daily_user_ctr: recipes_sql.DAILY_USER_CTR,
    recipes.rounded_post_ctr: recipes_sql.ROUNDED_POST_CTR,
    recipes.dau_change: recipes_sql.DAU_CHANGE,
    recipes.user_buckets: recipes_sql.USER_BUCKETS,
    recipes.daily_headlines: recipes_sql.DAILY_HEADLINES,
}

CASES = [
    *((plan, "awkward_dir") for plan in STATEMENTS),
    *(
        (plan, tables)
        for tables in ("sample_dir", "empty_dir")
        for plan in STATEMENTS
        if plan.__module__ != recipes.__name__
    ),
]


def check(spark, plan, data_dir):
    result_df = plan(spark, data_dir)
    assert_scalable(result_df)
    assert_matches_sql(result_df, connect(data_dir), STATEMENTS[plan])


@pytest.fixture(scope="module")
def checks(request, spark):
    def build_check(plan, tables):
        return partial(check, spark.newSession(), plan, request.getfixturevalue(tables))

    with every_step_checked():
        return run_cases(request, build_check)


def case_name(value):
    if isinstance(value, str):
        return value
    return f"{value.__module__.rpartition('.')[2]}.{value.__name__}"


@pytest.mark.parametrize(("plan", "tables"), CASES, ids=case_name)
def test_plan_matches_reference_sql(request, checks, plan, tables):
    checks[request.node.nodeid].result()
