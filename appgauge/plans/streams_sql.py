"""DuckDB SQL equivalents of the ``streams`` outputs not already covered by a batch plan."""

from appgauge.plans.common_sql import APP, COHORTS, COUNTS_AND_CTR, FEED, IS_SENDER
from appgauge.plans.experiments_sql import REGISTERED_UNITS

FINALIZED_WINDOWS = f"""
SELECT slot_start, count(DISTINCT user_id) FILTER (WHERE NOT late) AS active_users,
  {COUNTS_AND_CTR}, count(*) FILTER (WHERE late) AS late_rows
FROM (
  SELECT user_id, time_bucket(INTERVAL 15 MINUTE, time) AS slot_start,
    loaded_at >= slot_start + INTERVAL 75 MINUTE AS late, if(late, NULL, action) AS action
  FROM feed_actions)
GROUP BY ALL"""

UNMATCHED_LIKES = f"""
SELECT event_date, count(*) AS likes, count(*) FILTER (WHERE NOT explained) AS unmatched_likes
FROM (
  SELECT event_date, EXISTS (
    SELECT 1 FROM feed_actions v
    WHERE v.action = 'view' AND v.user_id = l.user_id AND v.post_id = l.post_id
      AND v.time BETWEEN l.time - INTERVAL 1 HOUR AND l.time) AS explained
  FROM {FEED} l WHERE action = 'like')
GROUP BY ALL"""

NEW_USERS = (
    f"SELECT cohort_date, source, count(*) AS new_users FROM {COHORTS} GROUP BY ALL"
)

EXPERIMENT_ARMS = f"""
SELECT experiment_id, if(control, 'control', 'treatment') AS arm, count(*) AS users,
  sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views, avg(ctr) AS mean_ctr,
  var_samp(ctr) AS variance_ctr
FROM {REGISTERED_UNITS} GROUP BY ALL"""

DISTINCT_MESSAGES = """
SELECT DISTINCT user_id, receiver_id, time, gender, age, os FROM message_actions"""

APP_DAU = f"""
SELECT event_date AS observation_date,
  count(DISTINCT user_id) FILTER (WHERE in_feed AND {IS_SENDER}) AS dau_ever_sent,
  count(DISTINCT user_id) AS dau_either
FROM {APP} GROUP BY event_date"""
