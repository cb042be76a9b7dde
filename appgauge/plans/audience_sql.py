"""DuckDB reference queries for the ``audience`` plans."""

from appgauge.plans.common_sql import (
    APP,
    COHORTS,
    CTR,
    FEED,
    FIRST_DAY,
    LAST_DAY,
    WEEK,
    unpivot_dimensions,
    date_spine,
)

_SEGMENT_DAU = f"""(
  SELECT event_date, dimension, dimension_value, count(DISTINCT user_id) AS users
  FROM {unpivot_dimensions(FEED, "country", "os", "source", "gender", "age")} GROUP BY ALL)"""


def _audience_loss_query(days: str) -> str:
    return f"""(
  SELECT day, dimension, dimension_value,
    coalesce(sum(users) FILTER (WHERE event_date = day), 0)::BIGINT AS dau,
    (sum(users) - dau) / 7 AS baseline_dau, (sum(users) - 8 * dau) / 7 AS lost_users
  FROM {days} JOIN {_SEGMENT_DAU} ON event_date BETWEEN day - 7 AND day
  GROUP BY day, dimension, dimension_value)"""


RETENTION_BY_SOURCE = f"""
SELECT source, cohort_date, day_n, count(*) AS cohort_size, count(event_date) AS retained,
  count(event_date) / count(*) AS retention
FROM (SELECT *, unnest(range({LAST_DAY} - cohort_date + 1))::INT AS day_n FROM {COHORTS}) c
LEFT JOIN (SELECT DISTINCT user_id, event_date FROM {FEED}) v
  ON v.user_id = c.user_id AND event_date = cohort_date + day_n
WHERE source IN ('ads', 'organic') GROUP BY ALL"""

_CAMPAIGN_SIDES = ", ".join(
    f"""coalesce(sum(cohort_size) FILTER (WHERE {predicate}), 0)::BIGINT AS {group}_users,
  coalesce(sum(retained) FILTER (WHERE {predicate}), 0)::BIGINT AS {group}_retained,
  {group}_retained / nullif({group}_users, 0) AS {group}_retention"""
    for group, predicate in {
        "campaign": "cohort_date = DATE '2024-06-13'",
        "other": "cohort_date <> DATE '2024-06-13'",
    }.items()
)

CAMPAIGN_QUALITY = f"""
SELECT day_n, {_CAMPAIGN_SIDES}
FROM (SELECT unnest(range({LAST_DAY} - DATE '2024-06-13' + 1))::INT AS day_n)
LEFT JOIN (SELECT * FROM ({RETENTION_BY_SOURCE}) WHERE source = 'ads') USING (day_n)
GROUP BY day_n"""

_CAMPAIGN_RETENTION = ", ".join(
    f"""CASE WHEN launch_date + {day} <= {LAST_DAY} THEN (
    SELECT count(DISTINCT user_id) FILTER (WHERE day_n = {day}) / nullif(count(DISTINCT user_id), 0)
    FROM events WHERE source = c.source AND cohort_date = launch_date) END AS retention_day{day}"""
    for day in (1, 7)
)

CAMPAIGN_COMPARISON = f"""
WITH cohorts AS {COHORTS},
events AS (
  SELECT cohorts.*, action, time::DATE - cohort_date AS day_n
  FROM cohorts JOIN feed_actions USING (user_id))
SELECT campaign_id,
  (SELECT count(*) FROM cohorts WHERE source = c.source AND cohort_date = launch_date) AS new_users,
  (SELECT count(*) FROM cohorts
   WHERE source = c.source AND launch_date - cohort_date BETWEEN 1 AND 7) / 7 AS usual_new_users,
  {_CAMPAIGN_RETENTION},
  (SELECT {CTR} FROM events
   WHERE source = c.source AND cohort_date = launch_date AND day_n <= 6) AS ctr
FROM campaigns c"""

RETENTION_BY_SERVICE_USE = f"""
WITH weeks AS (
  SELECT user_id, {WEEK} AS week_start,
    CASE WHEN bool_and(in_feed) THEN 'feed' WHEN bool_or(in_feed) THEN 'both' ELSE 'messenger' END
      AS used
  FROM {APP} GROUP BY ALL),
users AS (
  SELECT user_id, min(week_start) AS cohort_week, arg_min(used, week_start) AS services
  FROM weeks GROUP BY ALL),
ages AS (
  SELECT *,
    unnest(range(((SELECT max(week_start) FROM weeks) - cohort_week) // 7 + 1))::INT AS week_n
  FROM users)
SELECT cohort_week, services, week_n, count(*) AS cohort_size, count(week_start) AS retained,
  count(week_start) / count(*) AS retention
FROM ages a LEFT JOIN weeks w ON a.user_id = w.user_id AND week_start = cohort_week + 7 * week_n
GROUP BY ALL"""

WEEKLY_AUDIENCE = f"""
WITH active AS (
  SELECT *, min(monday) OVER (PARTITION BY user_id) AS since
  FROM (SELECT DISTINCT user_id, {WEEK} AS monday FROM feed_actions))
SELECT day AS week_start,
  (SELECT count(*) FROM active WHERE monday = day AND since = day) AS new_users,
  (SELECT count(*) FROM active WHERE monday = day AND since < day) AS old_users,
  (SELECT count(*) FROM active WHERE monday = day - 7
   AND user_id NOT IN (SELECT user_id FROM active WHERE monday = day)) AS gone_users
FROM {date_spine("(SELECT min(monday) FROM active)", "(SELECT max(monday) FROM active)", 7)}"""

ROLLING_ACTIVE_USERS = f"""
WITH visits AS (SELECT DISTINCT user_id, event_date AS visit FROM {APP})
SELECT day AS event_date, count(DISTINCT user_id) FILTER (WHERE visit = day) AS dau,
  count(DISTINCT user_id) FILTER (WHERE visit > day - 7) AS wau, count(DISTINCT user_id) AS mau,
  dau / nullif(mau, 0) AS stickiness
FROM {date_spine("(SELECT min(visit) FROM visits)", "(SELECT max(visit) FROM visits)")}
LEFT JOIN visits ON visit BETWEEN day - 29 AND day
GROUP BY day"""

AUDIENCE_DROP = f"""
SELECT * EXCLUDE (day), lost_users / nullif(baseline_dau, 0) AS lost_share,
  rank() OVER (PARTITION BY dimension ORDER BY lost_users DESC)::INT AS loss_rank
FROM {_audience_loss_query("(SELECT DATE '2024-06-22' AS day)")}"""

AUDIENCE_DROP_SCAN = f"""
SELECT day AS event_date, * EXCLUDE (day)
FROM {_audience_loss_query(date_spine(f"{FIRST_DAY} + 7", LAST_DAY))}
WHERE baseline_dau > 0
QUALIFY 1 = row_number() OVER (
  PARTITION BY day, dimension ORDER BY lost_users DESC, dimension_value NULLS LAST)"""

NEW_USER_FUNNEL = """
WITH starts AS (
  SELECT user_id, time AS start, time + INTERVAL 7 DAY AS deadline, source FROM feed_actions
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS LAST) = 1),
viewers AS (
  SELECT *, (SELECT min(time) FROM feed_actions e WHERE e.user_id = u.user_id
    AND action = 'view' AND time < deadline) AS viewed_at FROM starts u),
likers AS (
  SELECT *, (SELECT min(time) FROM feed_actions e WHERE e.user_id = u.user_id
    AND action = 'like' AND time >= viewed_at AND time < deadline) AS liked_at FROM viewers u),
writers AS (
  SELECT *, (SELECT min(time) FROM message_actions e WHERE e.user_id = u.user_id
    AND receiver_id != e.user_id AND time >= liked_at AND time < deadline) AS wrote_at
  FROM likers u),
returners AS (
  SELECT *, (SELECT min(time) FROM feed_actions e WHERE e.user_id = u.user_id
    AND time::DATE > wrote_at::DATE AND time < deadline) AS returned_at FROM writers u)
SELECT date_trunc('week', start)::DATE AS cohort_week, source, count(*) AS users,
  count(viewed_at) AS viewed, count(liked_at) AS liked, count(wrote_at) AS messaged,
  count(returned_at) AS returned, count(returned_at) / count(*) AS conversion
FROM returners GROUP BY ALL"""
