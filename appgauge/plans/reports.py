"""Query plans for the daily feed and app-wide reports and their components."""

from pyspark.sql import DataFrame, SparkSession

from appgauge.jobs.reports import publish_app_report, publish_feed_report
from appgauge.operators import reports
from appgauge.parameters import Semantics
from appgauge.plans.settings import RUN_DATE
from appgauge.sources.tables import Sources
from appgauge.workspace import make_unique_path


def feed_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed report's text and time series, and return its metrics."""
    return publish_feed_report(
        Sources(spark, data_dir), make_unique_path(spark, "reports"), RUN_DATE
    )


def app_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the app-wide report's text and time series, and return its metrics."""
    return publish_app_report(
        Sources(spark, data_dir), make_unique_path(spark, "reports"), RUN_DATE
    )


def app_daily_report_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the app-wide report, counting messages (not senders) and users of either service."""
    output_dir = make_unique_path(spark, "reports")
    return publish_app_report(
        Sources(spark, data_dir), output_dir, RUN_DATE, Semantics.CORRECTED
    )


def feed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed DAU, likes, views and CTR for each of the past seven days."""
    return reports.feed_trend(Sources(spark, data_dir).feed(), RUN_DATE)


def feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's feed DAU, likes, views and CTR."""
    trend = reports.feed_trend(Sources(spark, data_dir).feed(), RUN_DATE, days=1)
    return reports.feed_kpis(trend, RUN_DATE)


def feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed report's metrics and text without publishing them."""
    return reports.feed_report(feed_trend(spark, data_dir), RUN_DATE)


def feed_report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four time series charted in the feed report."""
    return reports.unpivot_trend(feed_trend(spark, data_dir))


def feed_content_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes, views and distinct posts for each of the past seven days."""
    return reports.feed_content_trend(Sources(spark, data_dir).feed(), RUN_DATE)


def feed_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's like, view and distinct post counts with day-over-day changes."""
    trend = reports.feed_content_trend(
        Sources(spark, data_dir).feed(), RUN_DATE, days=2
    )
    return reports.day_over_day(trend, RUN_DATE, reports.FEED_CHANGE_COLUMNS)


def messages_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct senders for each of the past seven days."""
    return reports.messages_trend(Sources(spark, data_dir).messages(), RUN_DATE)


def messages_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's distinct sender count with its day-over-day change."""
    trend = reports.messages_trend(
        Sources(spark, data_dir).messages(), RUN_DATE, days=2
    )
    return reports.day_over_day(trend, RUN_DATE, reports.MESSAGE_CHANGE_COLUMNS)


def app_dau_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DAU (feed users who have ever sent a message) for each of the past seven days."""
    return reports.app_dau_trend(*Sources(spark, data_dir).events(), RUN_DATE)


def app_dau_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's DAU (feed users who ever sent a message) with its day-over-day change."""
    trend = reports.app_dau_trend(*Sources(spark, data_dir).events(), RUN_DATE, days=2)
    return reports.day_over_day(trend, RUN_DATE, reports.AUDIENCE_CHANGE_COLUMNS)


def messages_trend_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages for each of the past seven days."""
    messages = Sources(spark, data_dir).messages()
    return reports.messages_trend(messages, RUN_DATE, Semantics.CORRECTED)


def messages_day_over_day_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's message count with its day-over-day change."""
    messages = Sources(spark, data_dir).messages()
    trend = reports.messages_trend(messages, RUN_DATE, Semantics.CORRECTED, days=2)
    return reports.day_over_day(trend, RUN_DATE, reports.MESSAGE_CHANGE_COLUMNS)


def app_dau_trend_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DAU (users of either service) for each of the past seven days."""
    return reports.app_dau_trend(
        *Sources(spark, data_dir).events(), RUN_DATE, Semantics.CORRECTED
    )


def app_dau_day_over_day_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's DAU (users of either service) with its day-over-day change."""
    feed, messages = Sources(spark, data_dir).events()
    trend = reports.app_dau_trend(feed, messages, RUN_DATE, Semantics.CORRECTED, days=2)
    return reports.day_over_day(trend, RUN_DATE, reports.AUDIENCE_CHANGE_COLUMNS)


def app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app-wide report's metrics and text without publishing them."""
    return reports.build_app_report(
        _app_trend(Sources(spark, data_dir), Semantics.LEGACY), RUN_DATE
    )


def app_report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five time series charted in the app-wide report."""
    return reports.unpivot_trend(_app_trend(Sources(spark, data_dir), Semantics.LEGACY))


def app_report_series_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five time series charted in the corrected app-wide report."""
    return reports.unpivot_trend(
        _app_trend(Sources(spark, data_dir), Semantics.CORRECTED)
    )


def app_day_over_day_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all legacy and corrected app-wide metrics with day-over-day changes for every date."""
    return reports.day_over_day_history(*Sources(spark, data_dir).events())


def _app_trend(sources: Sources, semantics: Semantics) -> DataFrame:
    return reports.app_trend(*sources.events(), RUN_DATE, semantics)
