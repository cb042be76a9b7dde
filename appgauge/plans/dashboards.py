"""Plans for exact and approximate dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from appgauge.functions.dates import week_start
from appgauge.jobs import dashboards as jobs
from appgauge.operators import dashboards, sessions, sketches
from appgauge.plans.settings import YESTERDAY
from appgauge.sources.tables import Sources
from appgauge.workspace import make_unique_path


def feed_overview_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily, weekly and monthly feed metrics."""
    return jobs.refresh_feed_overview(
        Sources(spark, data_dir), make_unique_path(spark, "dashboards")
    )


def feed_intraday_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 15-minute feed metrics with active user counts from a day and a week earlier."""
    return jobs.refresh_feed_intraday(
        Sources(spark, data_dir), make_unique_path(spark, "dashboards")
    )


def service_overlap_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily counts of users active in the feed only, the messenger only and both."""
    return jobs.refresh_service_overlap(
        Sources(spark, data_dir), make_unique_path(spark, "dashboards")
    )


def weekly_feed_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly feed metrics per acquisition channel."""
    return dashboards.compute_feed_overview(
        Sources(spark, data_dir).feed(), ("week",), by=["source"]
    )


def hourly_feed_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yesterday's hourly feed metrics."""
    return dashboards.compute_feed_intraday(
        Sources(spark, data_dir).feed().filter(YESTERDAY.covers()), 60
    )


def weekly_service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly users active in the feed only, the messenger only and both."""
    by_week = (
        events.select("*", week_start()) for events in Sources(spark, data_dir).events()
    )
    return dashboards.compute_service_overlap(*by_week, "week_start")


def feed_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed metrics for every combination of dashboard filters."""
    return dashboards.build_feed_segment_cube(Sources(spark, data_dir).feed())


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed posts per day."""
    return dashboards.rank_daily_top_posts(Sources(spark, data_dir).feed())


def intraday_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly active users per OS against the same hour of the previous seven days."""
    return dashboards.score_intraday_anomalies(Sources(spark, data_dir).feed())


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize feed events per user, splitting on inactivity gaps longer than 30 minutes."""
    return sessions.sessionize_feed(Sources(spark, data_dir).feed())


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate users and posts per country by day, week and month from stored daily sketches."""
    return jobs.refresh_audience_sketches(
        Sources(spark, data_dir), make_unique_path(spark, "sketches")
    )


def approx_service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly user overlap between services from stored daily sketches."""
    return jobs.refresh_service_sketches(
        Sources(spark, data_dir), make_unique_path(spark, "sketches")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and posts with enough events to skew totals."""
    return sketches.heavy_hitters(*Sources(spark, data_dir).events())
