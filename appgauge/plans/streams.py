"""Plans that replay historical events through each streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from appgauge.sources.schemas import FEED, MESSAGES, Table
from appgauge.sources.tables import Sources
from appgauge.streaming import app, cohorts, experiments, feed
from appgauge.streaming.runner import StreamJob, replay
from appgauge.workspace import make_unique_path


def feed_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed DAU, likes, views and CTR per day."""
    return feed.daily_kpis(
        _replay_table(spark, data_dir, FEED), _new_stream_job(spark)
    ).wait()


def feed_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 15-minute windows, finalized after an hour, and count late events separately."""
    return feed.intraday(
        _replay_table(spark, data_dir, FEED), _new_stream_job(spark)
    ).wait()


def unmatched_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of likes with no matching view."""
    return feed.unexplained_likes(
        _replay_table(spark, data_dir, FEED), _new_stream_job(spark)
    ).wait()


def new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users per day and acquisition channel."""
    return cohorts.new_users(
        _replay_table(spark, data_dir, FEED), _new_stream_job(spark)
    ).wait()


def experiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size and CTR statistics for each experiment arm."""
    events = _replay_table(spark, data_dir, FEED)
    registry = Sources(spark, data_dir).experiments()
    return experiments.experiment_monitor(
        events, registry, _new_stream_job(spark)
    ).wait()


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent messages so that each is stored once."""
    return app.distinct_messages(
        _replay_table(spark, data_dir, MESSAGES), _new_stream_job(spark)
    ).wait()


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product metrics by operating system, gender and age."""
    streams = (_replay_table(spark, data_dir, table) for table in (FEED, MESSAGES))
    return app.product_metrics(*streams, _new_stream_job(spark)).wait()


def app_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app-wide DAU under both legacy and corrected semantics."""
    streams = (_replay_table(spark, data_dir, table) for table in (FEED, MESSAGES))
    return app.app_dau(*streams, _new_stream_job(spark)).wait()


def _replay_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return replay(Sources(spark, data_dir), table, make_unique_path(spark, "replay"))


def _new_stream_job(spark: SparkSession) -> StreamJob:
    return StreamJob(make_unique_path(spark, "stream"))
