"""DuckDB SQL equivalents of the ``metrics`` plans."""

from appgauge.plans.common_sql import (
    APP,
    COHORTS,
    COUNTS,
    FEED,
    MESSAGES,
    YESTERDAY,
    unpivot_dimensions,
)

MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
MEASURE_SUMS = ", ".join(
    f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in MEASURES
)
_ATTRIBUTE_AGGREGATES = "max(gender) AS gender, max(age) AS age, max(os) AS os"
_RECORD_KEY = ("event_date", "user_id", "gender", "age", "os")


def _feed_records(predicate: str = "true") -> str:
    return f"""
SELECT event_date, user_id, {COUNTS}, {_ATTRIBUTE_AGGREGATES} FROM {FEED} WHERE {predicate} GROUP BY ALL"""


def _sender_records(predicate: str = "true") -> str:
    return f"""
SELECT event_date, user_id, count(receiver_id) AS messages_sent,
  count(DISTINCT receiver_id) AS users_sent, count(*) FILTER (WHERE received) AS messages_received,
  count(*) FILTER (WHERE received) AS users_received, {_ATTRIBUTE_AGGREGATES}
FROM (
  SELECT *, EXISTS (
    SELECT 1 FROM {MESSAGES} WHERE {predicate} AND receiver_id = m.user_id AND event_date = m.event_date
  ) AS received
  FROM {MESSAGES} m WHERE {predicate})
GROUP BY ALL"""


def _metric_slices_query(records_query: str) -> str:
    return f"""
WITH records AS ({records_query})
SELECT event_date, dimension, dimension_value, {MEASURE_SUMS}
FROM {unpivot_dimensions("records", "os", "gender", "age")} GROUP BY ALL"""


def _product_metrics_query(predicate: str = "true") -> str:
    return _metric_slices_query(
        f"{_feed_records(predicate)} UNION ALL BY NAME {_sender_records(predicate)}"
    )


USER_FEED_DAILY = _feed_records()
USER_MESSAGES_DAILY = _sender_records()
PRODUCT_METRICS = _product_metrics_query()
YESTERDAYS_METRICS = _product_metrics_query(YESTERDAY)

UNLOADED_DAYS_METRICS = f"""
SELECT * FROM ({PRODUCT_METRICS})
WHERE event_date + 1 NOT IN (
  SELECT started_at::DATE FROM job_runs WHERE job = 'product_metrics' AND status = 'success')"""

MATCHED_DAILY_RECORDS = f"""
SELECT {", ".join(f"coalesce(f.{key}, m.{key}) AS {key}" for key in _RECORD_KEY)},
  {", ".join(MEASURES)}
FROM ({USER_FEED_DAILY}) f FULL JOIN ({USER_MESSAGES_DAILY}) m
  ON {" AND ".join(f"f.{key} IS NOT DISTINCT FROM m.{key}" for key in _RECORD_KEY)}"""

USER_ACTIVITY_DAILY = f"""
SELECT * REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in MEASURES)})
FROM ({MATCHED_DAILY_RECORDS})"""

_SENT_AND_RECEIVED = f"""
SELECT event_date, user_id, coalesce(s.messages, 0) AS messages_sent,
  coalesce(s.partners, 0) AS users_sent, coalesce(r.messages, 0) AS messages_received,
  coalesce(r.partners, 0) AS users_received, gender, age, os, s.messages IS NOT NULL AS has_sent
FROM (
  SELECT event_date, user_id, count(receiver_id) AS messages,
    count(DISTINCT receiver_id) AS partners, {_ATTRIBUTE_AGGREGATES}
  FROM {MESSAGES} GROUP BY ALL) s
FULL JOIN (
  SELECT event_date, receiver_id AS user_id, count(*) AS messages,
    count(DISTINCT m.user_id) AS partners
  FROM {MESSAGES} m WHERE receiver_id IS NOT NULL GROUP BY ALL) r USING (event_date, user_id)"""

USER_MESSAGES_DAILY_CORRECTED = (
    f"SELECT * EXCLUDE (has_sent) FROM ({_SENT_AND_RECEIVED})"
)

CORRECTED_METRICS = _metric_slices_query(
    f"""
{USER_FEED_DAILY} UNION ALL BY NAME
SELECT m.* REPLACE (
  if(has_sent, m.gender, f.gender) AS gender, if(has_sent, m.age, f.age) AS age,
  if(has_sent, m.os, f.os) AS os)
FROM ({_SENT_AND_RECEIVED}) m LEFT JOIN ({USER_FEED_DAILY}) f USING (event_date, user_id)"""
)

LATE_METRIC_CHANGES = f"""
SELECT coalesce(a.event_date, b.event_date) AS event_date,
  coalesce(a.dimension, b.dimension) AS dimension,
  coalesce(a.dimension_value, b.dimension_value) AS dimension_value,
  {", ".join(f"a.{name}" for name in MEASURES)},
  CASE WHEN b.views IS NULL THEN 'insert' WHEN a.views IS NULL THEN 'delete' ELSE 'update' END
    AS change_type
FROM ({_product_metrics_query("loaded_at < event_date + INTERVAL 31 HOUR")}) b FULL JOIN ({PRODUCT_METRICS}) a
  ON a.event_date = b.event_date AND a.dimension = b.dimension
  AND a.dimension_value IS NOT DISTINCT FROM b.dimension_value
WHERE {" OR ".join(f"a.{name} IS DISTINCT FROM b.{name}" for name in MEASURES)}"""

USER_PROFILES = f"""
SELECT users.*, source
FROM (
  SELECT user_id, min(time) AS first_seen, max(time) AS last_seen,
    count(DISTINCT event_date) AS active_days, {COUNTS}, count(receiver_id) AS messages_sent
  FROM {APP} GROUP BY ALL) users
LEFT JOIN {COHORTS} USING (user_id)"""
