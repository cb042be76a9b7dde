"""DuckDB SQL equivalents of the ``recipes`` plans."""

from appgauge.plans.common_sql import (
    AB_EVENTS,
    APP,
    COUNTS,
    COUNTS_AND_CTR,
    CTR,
    FEED,
    MESSAGES,
    PAST_WEEK,
    VIEWS,
    YESTERDAY,
    unpivot_dimensions,
    summary_statistics,
    histogram,
    percent_change,
    round_half_even,
    with_bucket,
)
from appgauge.plans.experiments_sql import BUCKET_CTR, USER_CTR
from appgauge.plans.metrics_sql import MEASURE_SUMS, USER_ACTIVITY_DAILY
from appgauge.plans.reports_sql import FEED_DAILY_KPIS


def _slice_totals(*dimensions: str) -> str:
    return f"""
SELECT event_date, dimension, dimension_value, {COUNTS}
FROM {unpivot_dimensions(FEED, *dimensions)} GROUP BY ALL"""


def _with_lagged_dau(days: int) -> str:
    return f"""
WITH days AS ({FEED_DAILY_KPIS})
SELECT observation_date, dau, observation_date - {days} AS earlier_date,
  (SELECT dau FROM days WHERE observation_date = d.observation_date - {days}) AS earlier_dau
FROM days d"""


POST_CTR = f"""
SELECT post_id, {COUNTS_AND_CTR} FROM feed_actions WHERE post_id IS NOT NULL GROUP BY ALL"""
DAILY_USER_CTR = (
    f"SELECT event_date, user_id, {COUNTS_AND_CTR} FROM {FEED} GROUP BY ALL"
)

LABELLED_COUNTRY_TOTALS = _slice_totals("country")
COUNTRY_AND_AGE_TOTALS = _slice_totals("country", "age")
COUNTRY_TOTALS = f"SELECT * EXCLUDE (dimension) FROM ({LABELLED_COUNTRY_TOTALS})"
AGE_TOTALS = f"SELECT * EXCLUDE (dimension) FROM ({_slice_totals('age')})"

YESTERDAYS_FEED_EVENTS = f"SELECT * FROM {FEED} WHERE {YESTERDAY}"
PAST_WEEKS_MESSAGES = f"SELECT * FROM {MESSAGES} WHERE {PAST_WEEK}"
AB_TEST_EVENTS = f"SELECT * FROM {AB_EVENTS}"
TREATED_USERS = f"SELECT * FROM ({USER_CTR}) WHERE exp_group = 2"
RELIABLE_USER_CTR = (
    f"SELECT * REPLACE (if(views >= 10, ctr, NULL) AS ctr) FROM ({USER_CTR})"
)
UNIT_PREVIEW = f"{USER_CTR} ORDER BY exp_group, user_id LIMIT 10"

USERS_BY_ACTIVE_DAYS = f"""
SELECT active_days, count(*) AS users
FROM (SELECT user_id, count(DISTINCT event_date) AS active_days FROM {FEED} GROUP BY ALL)
GROUP BY ALL"""

SENDERS_FEED_VISITS = f"""
SELECT DISTINCT event_date, user_id FROM {FEED} SEMI JOIN message_actions USING (user_id)"""

DAILY_RECEIVERS = f"""
SELECT DISTINCT event_date, receiver_id AS user_id FROM {MESSAGES} WHERE receiver_id IS NOT NULL"""

SENDERS_WHO_RECEIVED = f"""
SELECT DISTINCT event_date, user_id,
  EXISTS (SELECT 1 FROM {MESSAGES} WHERE receiver_id = m.user_id AND event_date = m.event_date)
    AS has_received
FROM {MESSAGES} m"""

COUNTRY_VIEW_SHARES = f"""
SELECT *, sum(views) OVER ()::BIGINT AS all_views, views / nullif(all_views, 0) AS share
FROM (SELECT country, {VIEWS} AS views FROM feed_actions GROUP BY ALL)"""

USERS_WITH_ARM_SUMMARY = f"""
SELECT * EXCLUDE (arm)
FROM (SELECT exp_group, user_id, {COUNTS_AND_CTR} FROM feed_actions GROUP BY ALL)
JOIN (SELECT exp_group AS arm, {CTR} AS arm_ctr FROM feed_actions GROUP BY ALL)
    ON exp_group IS NOT DISTINCT FROM arm"""

DAILY_ACTIONS = (
    f"SELECT event_date, action, count(*) AS events FROM {FEED} GROUP BY ALL"
)
LIFETIME_FEED_TOTALS = (
    f"SELECT count(DISTINCT user_id) AS users, {COUNTS} FROM feed_actions"
)
ACTIONS_BY_HOUR_OF_DAY = (
    f"SELECT hour(time)::INT AS hour, {COUNTS} FROM feed_actions GROUP BY ALL"
)

MESSAGES_WITH_RECEIVER_COUNTS = f"""
SELECT event_date, count(*) AS message_rows, count(receiver_id) AS addressed
FROM {MESSAGES} GROUP BY ALL"""

CONTACTS_PER_SENDER = """
SELECT user_id, count(DISTINCT receiver_id) AS contacts FROM message_actions GROUP BY ALL"""

DAILY_LIKERS = f"""
SELECT event_date, count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) FILTER (WHERE action = 'like') AS likers
FROM {FEED} GROUP BY ALL"""

USER_ATTRIBUTES = """
SELECT user_id, max(gender) AS gender, max(age) AS age, max(os) AS os
FROM feed_actions GROUP BY ALL"""

DAILY_MEASURE_TOTALS = f"""
SELECT event_date, {MEASURE_SUMS} FROM ({USER_ACTIVITY_DAILY}) GROUP BY ALL"""

POOLED_ARM_CTR = f"SELECT exp_group, {CTR} AS arm_ctr FROM {AB_EVENTS} GROUP BY ALL"
MEAN_BUCKET_CTR = (
    f"SELECT exp_group, avg(bucket_ctr) AS mean_ctr FROM ({BUCKET_CTR}) GROUP BY ALL"
)

DAILY_VIEWS_PER_USER = f"""
SELECT event_date, avg(views) AS mean_views, max(views) AS most_views
FROM ({DAILY_USER_CTR}) GROUP BY ALL"""

SERVICE_DATE_BOUNDS = f"""
SELECT in_feed, min(event_date) AS first_day, max(event_date) AS last_day FROM {APP} GROUP BY ALL"""

DAILY_USER_STATISTICS = summary_statistics(
    f"""(
  SELECT event_date, unnest(['likes', 'views']) AS metric, unnest([likes, views])::DOUBLE AS v
  FROM ({DAILY_USER_CTR}))""",
    "event_date, metric",
)

POST_CTR_HISTOGRAM = histogram(f"(SELECT ctr AS v FROM ({POST_CTR}))", bins=50)

# Use a single division per unit, as floating-point error could shift a value across a bin edge.
SMOOTHED_CTR_HISTOGRAM = histogram(
    f"""(
  SELECT exp_group, (likes * sum(views) OVER arm + 5 * sum(likes) OVER arm)
    / nullif((views + 5) * sum(views) OVER arm, 0) AS v
  FROM ({USER_CTR}) WINDOW arm AS (PARTITION BY exp_group))""",
    "exp_group",
)

KPI_HISTORY = f"{FEED_DAILY_KPIS} ORDER BY observation_date"

RUN_REPORT_DATES = f"""
SELECT DISTINCT event_date AS observation_date, event_date + 1 AS report_date, {YESTERDAY} AS due
FROM {FEED}"""

DAU_A_WEEK_EARLIER = _with_lagged_dau(7)

DAU_CHANGE = f"""
SELECT *, {percent_change("dau", "earlier_dau")} AS change_pct FROM ({_with_lagged_dau(1)})"""

EVENTS_BY_LOAD_DATE = f"""
SELECT event_date, loaded_at::DATE AS loaded_on, count(*) AS events FROM {FEED} GROUP BY ALL"""

MESSAGES_BY_DAY_START = """
SELECT time::DATE::TIMESTAMP AS day_start, count(*) AS messages FROM message_actions GROUP BY ALL"""

LABELLED_DAU = f"SELECT strftime(observation_date, '%d/%m/%Y') AS day, dau FROM ({FEED_DAILY_KPIS})"

ROUNDED_POST_CTR = f"""
SELECT post_id, {", ".join(f"{round_half_even('ctr', digits)} AS ctr_{digits}" for digits in (1, 2, 3))}
FROM ({POST_CTR})"""

USER_BUCKETS = (
    f"SELECT * FROM {with_bucket('(SELECT DISTINCT user_id FROM feed_actions)')}"
)

DAILY_HEADLINES = f"""
SELECT observation_date, printf('%s: %d users, %d likes, %d views',
  strftime(observation_date, '%d/%m/%Y'), dau, likes, views) AS headline
FROM ({FEED_DAILY_KPIS})"""
