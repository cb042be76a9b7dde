"""Plans for loading and repairing the product metrics table and building per-user tables."""

from pyspark.sql import DataFrame, SparkSession

from appgauge.jobs import product_metrics as jobs
from appgauge.jobs.profiles import build_profiles
from appgauge.operators import product_metrics as metrics
from appgauge.parameters import Semantics
from appgauge.plans.settings import RUN_DATE, YESTERDAY
from appgauge.sources.tables import Sources
from appgauge.workspace import make_unique_path


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yesterday's metrics by operating system, gender and age."""
    return jobs.load_day(
        Sources(spark, data_dir), make_unique_path(spark, "metrics"), RUN_DATE
    )


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history in resumable batches."""
    output_dir = make_unique_path(spark, "backfill")
    return jobs.backfill(
        Sources(spark, data_dir), f"{output_dir}/metrics", f"{output_dir}/progress"
    )


def corrected_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metrics table, attributing received messages to their receivers."""
    return jobs.rebuild(
        Sources(spark, data_dir),
        make_unique_path(spark, "metrics"),
        Semantics.CORRECTED,
    )


def catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the dates missed by scheduled runs."""
    return jobs.catch_up(Sources(spark, data_dir), make_unique_path(spark, "metrics"))


def late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily loads, merge late-arriving events and return the changed rows."""
    sources = Sources(spark, data_dir)
    target_path = make_unique_path(spark, "metrics")
    jobs.replay_daily_loads(sources, target_path)
    return jobs.merge_late_events(sources, target_path)


def appended_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the metrics for all dates to a new table and read them back."""
    target_path = make_unique_path(spark, "metrics")
    jobs.write_metrics(product_metrics(spark, data_dir), target_path, append=True)
    return jobs.read_metrics(spark, target_path)


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for all dates as a single lazy plan, without writing them."""
    return metrics.product_metrics(*Sources(spark, data_dir).events())


def user_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed likes, views and attributes by user and day."""
    return metrics.user_feed_daily(Sources(spark, data_dir).feed())


def user_messages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messenger measures by sender and day, using legacy semantics."""
    return metrics.user_messages_daily(Sources(spark, data_dir).messages())


def user_messages_daily_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sent and received messages by user and day, using corrected semantics."""
    return metrics.user_messages_daily(
        Sources(spark, data_dir).messages(), Semantics.CORRECTED
    )


def user_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each user's daily feed and messenger activity into one table."""
    return metrics.user_activity_daily(
        user_feed_daily(spark, data_dir), user_messages_daily(spark, data_dir)
    )


def metric_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yesterday's combined user activity into metric slices."""
    return metrics.aggregate_metric_slices(
        user_activity_daily(spark, data_dir).filter(YESTERDAY.covers())
    )


def user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one lifetime profile per user from incremental event batches."""
    return build_profiles(Sources(spark, data_dir), make_unique_path(spark, "profiles"))
