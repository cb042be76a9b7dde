"""Plans for retention, campaign and audience change analysis."""

from pyspark.sql import DataFrame, SparkSession

from appgauge.operators import audience, funnel, retention, root_cause
from appgauge.plans.settings import AUDIENCE_DROP_DATE, CAMPAIGN_DATE
from appgauge.sources.tables import Sources


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each paid and organic cohort."""
    return retention.retention_by_source(Sources(spark, data_dir).feed())


def retention_by_service_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by first-week service usage: feed, messenger or both."""
    return retention.retention_by_service_use(*Sources(spark, data_dir).events())


def campaign_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention of users acquired by the large campaign with all other paid users."""
    return retention.campaign_quality(Sources(spark, data_dir).feed(), CAMPAIGN_DATE)


def campaign_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all campaigns by users acquired, retention and first-week click-through rate."""
    sources = Sources(spark, data_dir)
    return retention.campaign_comparison(sources.feed(), sources.campaigns())


def weekly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and churned feed users per week."""
    return audience.weekly_audience(Sources(spark, data_dir).feed())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute app-wide DAU and rolling WAU and MAU for each day."""
    return audience.compute_rolling_active_users(*Sources(spark, data_dir).events())


def audience_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by active users lost on ``AUDIENCE_DROP_DATE``."""
    return audience.audience_drop(Sources(spark, data_dir).feed(), AUDIENCE_DROP_DATE)


def audience_drop_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segment with the largest drop in active users per day and dimension."""
    return audience.scan_audience_drops(Sources(spark, data_dir).feed())


def audience_drop_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a small set of attribute combinations that explain the audience drop."""
    return root_cause.audience_drop_root_cause(
        Sources(spark, data_dir).feed(), AUDIENCE_DROP_DATE
    )


def new_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day new user funnel by cohort week and acquisition channel."""
    return funnel.new_user_funnel(*Sources(spark, data_dir).events())
