"""DuckDB reference queries for the ``dashboards`` plans that produce exact results."""

from appgauge.plans.common_sql import (
    APP,
    COUNTS,
    COUNTS_AND_CTR,
    FEED,
    FIRST_DAY,
    LAST_DAY,
    WEEK,
    YESTERDAY,
)

_FEED_AGGREGATES = f"""count(DISTINCT user_id) AS active_users, {COUNTS_AND_CTR},
  count(DISTINCT post_id) AS unique_posts"""

FEED_BY_GRAIN = """(
  SELECT *, date_trunc(grain, time)::DATE AS period_start
  FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM feed_actions))"""


def _service_overlap(period: str, alias: str) -> str:
    return f"""
SELECT {alias}, count(*) FILTER (WHERE NOT messenger) AS feed_only,
  count(*) FILTER (WHERE NOT feed) AS messenger_only,
  count(*) FILTER (WHERE feed AND messenger) AS both_services, count(*) AS total_users
FROM (
  SELECT {period} AS {alias}, user_id, bool_or(in_feed) AS feed, bool_or(NOT in_feed) AS messenger
  FROM {APP} GROUP BY ALL)
GROUP BY ALL"""


DAILY_SERVICE_OVERLAP = _service_overlap("time::DATE", "event_date")
WEEKLY_SERVICE_OVERLAP = _service_overlap(WEEK, "week_start")

FEED_OVERVIEW = (
    f"SELECT grain, period_start, {_FEED_AGGREGATES} FROM {FEED_BY_GRAIN} GROUP BY ALL"
)

WEEKLY_FEED_BY_SOURCE = f"""
SELECT 'week' AS grain, {WEEK} AS period_start, source, {_FEED_AGGREGATES} FROM feed_actions GROUP BY ALL"""

HOURLY_FEED_YESTERDAY = f"""
SELECT date_trunc('hour', time) AS slot_start, {_FEED_AGGREGATES}
FROM feed_actions WHERE {YESTERDAY} GROUP BY ALL"""

FEED_INTRADAY = f"""
WITH slots AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS slot_start, {_FEED_AGGREGATES}
  FROM feed_actions GROUP BY ALL)
SELECT s.*, coalesce(d.active_users, 0) AS users_day_before,
  coalesce(w.active_users, 0) AS users_week_before
FROM slots s
LEFT JOIN slots d ON d.slot_start = s.slot_start - INTERVAL 1 DAY
LEFT JOIN slots w ON w.slot_start = s.slot_start - INTERVAL 7 DAY"""

FEED_SEGMENT_CUBE = f"""
SELECT event_date, grouping(os, source, gender, country)::INT AS rolled_up,
  os, source, gender, country, count(DISTINCT user_id) AS dau, {COUNTS_AND_CTR}
FROM {FEED} GROUP BY event_date, CUBE (os, source, gender, country)"""

TOP_POSTS_DAILY = f"""
SELECT event_date,
  row_number() OVER (PARTITION BY event_date ORDER BY views DESC, likes DESC, post_id)::INT
    AS place,
  post_id, views, likes, viewers, ctr
FROM (
  SELECT event_date, post_id, {COUNTS_AND_CTR},
    count(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers
  FROM {FEED} WHERE post_id IS NOT NULL GROUP BY ALL)
WHERE views > 0 QUALIFY place <= 10"""

INTRADAY_ANOMALY_SCORES = f"""
WITH hours AS (
  SELECT unnest(['Android', 'iOS']) AS os, hour_start
  FROM (SELECT unnest(range({FIRST_DAY}, {LAST_DAY} + 1, INTERVAL 1 HOUR)) AS hour_start)),
counts AS (
  SELECT os, date_trunc('hour', time) AS hour_start, count(DISTINCT user_id) AS users
  FROM feed_actions GROUP BY ALL),
baselines AS (
  SELECT os, hour_start, coalesce(users, 0) AS active_users,
    avg(coalesce(users, 0)) OVER week AS expected,
    stddev_samp(coalesce(users, 0)) OVER week AS spread
  FROM hours LEFT JOIN counts USING (os, hour_start)
  WINDOW week AS (
    PARTITION BY os, hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN spread > 1e-6 THEN (active_users - expected) / spread END AS score
FROM baselines WHERE hour_start >= {FIRST_DAY} + 7"""

FEED_SESSIONS = f"""
WITH moments AS (
  SELECT *, coalesce(
    time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE, true) AS opens
  FROM (SELECT DISTINCT user_id, time FROM feed_actions)),
starts AS (SELECT user_id, time AS session_start FROM moments WHERE opens)
SELECT f.user_id, session_start, max(time) AS session_end, count(*) AS event_count, {COUNTS}
FROM feed_actions f ASOF JOIN starts s ON f.user_id = s.user_id AND f.time >= s.session_start
GROUP BY ALL"""
