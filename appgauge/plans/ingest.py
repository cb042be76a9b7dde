"""Plans for export ingestion, event table validation and ad hoc SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from appgauge.jobs import ingest
from appgauge.jobs.dashboards import refresh_validation
from appgauge.operators import quality
from appgauge.plans.settings import PAST_WEEK, RUN_DATE
from appgauge.sources.sql import run_sql
from appgauge.sources.tables import Sources
from appgauge.workspace import make_unique_path

_BATCH_ID = f"export-{RUN_DATE}"

ACTION_BY_MESSENGER_USE = """
WITH per_user AS (
  SELECT event_date, user_id, count(*) AS actions
  FROM IDENTIFIER(:feed_table) WHERE action = :action GROUP BY event_date, user_id),
senders AS (SELECT DISTINCT user_id AS sender_id FROM IDENTIFIER(:message_table))
SELECT event_date, sender_id IS NOT NULL AS is_sender, sum(actions) AS actions, count(*) AS users
FROM per_user LEFT JOIN senders ON user_id = sender_id
GROUP BY ALL
"""

MESSAGES_BY_PLATFORM = """
SELECT event_date, os, count(*) AS messages, count(DISTINCT user_id) AS senders
FROM message_actions WHERE event_date BETWEEN :first_day AND :last_day
GROUP BY ALL
"""


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feed events, enforcing the declared schema and adding ``event_date``."""
    return Sources(spark, data_dir).feed()


def message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read message events, enforcing the declared schema and adding ``event_date``."""
    return Sources(spark, data_dir).messages()


def feed_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed export into daily partitions and quarantine invalid lines."""
    return ingest.load_feed_export(
        Sources(spark, data_dir), *_new_output_paths(spark), _BATCH_ID
    )


def message_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the message export into daily partitions and quarantine invalid lines."""
    return ingest.load_message_export(
        Sources(spark, data_dir), *_new_output_paths(spark), _BATCH_ID
    )


def feed_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed table partitioned by date, then merge the overlapping export into it."""
    sources, (target_path, quarantine_path) = Sources(
        spark, data_dir
    ), _new_output_paths(spark)
    ingest.store_feed_by_day(sources, target_path)
    return ingest.merge_feed_export(sources, target_path, quarantine_path, _BATCH_ID)


def event_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load both event logs into compacted daily partitions and return daily counts."""
    return ingest.load_event_store(
        Sources(spark, data_dir), make_unique_path(spark, "events")
    )


def event_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily counts of data quality issues for both event tables."""
    return refresh_validation(
        Sources(spark, data_dir), make_unique_path(spark, "validation")
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving events missed by each successful daily run."""
    sources = Sources(spark, data_dir)
    return quality.audit_late_events(*sources.events(), sources.job_runs())


def likes_by_messenger_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily likes by messenger usage, using SQL with parameterized table names."""
    return run_sql(
        Sources(spark, data_dir),
        ACTION_BY_MESSENGER_USE,
        {"action": "like"},
        feed_table="analyst_feed",
        message_table="analyst_messages",
    )


def messages_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the past week's messages and senders by day and platform, using parameterized SQL."""
    date_params = {"first_day": PAST_WEEK.start, "last_day": PAST_WEEK.end}
    return run_sql(Sources(spark, data_dir), MESSAGES_BY_PLATFORM, date_params)


def _new_output_paths(spark: SparkSession) -> tuple[str, str]:
    output_dir = make_unique_path(spark, "ingest")
    return f"{output_dir}/events", f"{output_dir}/quarantine"
