"""DuckDB reference queries for the ``experiments`` plans that use no random sampling."""

from appgauge.plans.common_sql import (
    AA_WEEK,
    AB_EVENTS,
    AB_WEEK,
    COUNTS,
    COUNTS_AND_CTR,
    CTR,
    FEED,
    VIEWS,
    WEEK,
    unpivot_dimensions,
    chi_square_tail,
    date_spine,
    summary_statistics,
    histogram,
    mann_whitney,
    welch,
    with_bucket,
)

_SEGMENTS = ("os", "source", "gender", "country")
POOLED_CTR = "sum(likes) / nullif(sum(views), 0)"


def _test_input(query: str, value_expr: str) -> str:
    return f"(SELECT *, exp_group = 1 AS control, {value_expr} AS v FROM ({query}))"


USER_CTR = f"SELECT exp_group, user_id, {COUNTS_AND_CTR} FROM {AB_EVENTS} GROUP BY ALL"

USER_CTR_BY_SEGMENT = f"""
SELECT exp_group, user_id, {", ".join(_SEGMENTS)}, {COUNTS_AND_CTR} FROM {AB_EVENTS} GROUP BY ALL"""

SMOOTHED_CTR = f"""
SELECT *, (likes + 5 * arm_ctr) / (views + 5) AS smoothed_ctr
FROM ({USER_CTR})
JOIN (SELECT exp_group, {POOLED_CTR} AS arm_ctr FROM ({USER_CTR}) GROUP BY ALL) USING (exp_group)"""

BUCKET_CTR = f"""
SELECT exp_group, bucket, count(DISTINCT user_id) AS units, {COUNTS}, {CTR} AS bucket_ctr
FROM {with_bucket(AB_EVENTS)} GROUP BY ALL"""

ARM_STATISTICS = summary_statistics(
    f"""(
  SELECT exp_group, unnest(['likes', 'views', 'ctr']) AS metric, unnest([likes, views, ctr]) AS v
  FROM ({USER_CTR}))""",
    "exp_group, metric",
)

CTR_HISTOGRAM_BY_ARM = histogram(_test_input(USER_CTR, "ctr"), "exp_group")

CTR_HISTOGRAM_BY_SEGMENT = histogram(
    f"(SELECT *, ctr AS v FROM ({USER_CTR_BY_SEGMENT}) WHERE exp_group = 2)",
    "dimension, dimension_value",
    unpivot_dimensions("observed", *_SEGMENTS),
)

WELCH_TTEST = f"SELECT * FROM {welch(_test_input(USER_CTR, 'ctr'))}"
SMOOTHED_TTEST = f"SELECT * FROM {welch(_test_input(SMOOTHED_CTR, 'smoothed_ctr'))}"
MANN_WHITNEY = f"SELECT * FROM {mann_whitney(_test_input(USER_CTR, 'ctr'))}"
BUCKET_TTEST = f"SELECT * FROM {welch(_test_input(BUCKET_CTR, 'bucket_ctr'))}"
BUCKET_MANN_WHITNEY = (
    f"SELECT * FROM {mann_whitney(_test_input(BUCKET_CTR, 'bucket_ctr'))}"
)

BUCKET_TESTS = f"""
SELECT means.*, u, ranks.p_value AS u_p_value
FROM ({BUCKET_TTEST}) means POSITIONAL JOIN ({BUCKET_MANN_WHITNEY}) ranks"""

DELTA_METHOD_TEST = f"""
WITH arms AS (
  SELECT exp_group, arm_ctr, count(*) / nullif(count(*) - 1, 0)
    * sum((likes - arm_ctr * views) ** 2) / nullif(sum(views), 0) ** 2 AS variance
  FROM ({SMOOTHED_CTR}) GROUP BY ALL)
SELECT *, {chi_square_tail("(difference / nullif(std_error, 0)) ** 2")} AS p_value
FROM (
  SELECT max(arm_ctr) FILTER (WHERE exp_group = 1) AS control_ctr,
    max(arm_ctr) FILTER (WHERE exp_group = 2) AS treatment_ctr,
    treatment_ctr - control_ctr AS difference,
    CASE WHEN count(variance) = 2 THEN sqrt(sum(variance)) END AS std_error
  FROM arms)"""

PRE_PERIOD_ADJUSTED_TEST = f"""
WITH centred AS (
  SELECT exp_group, ctr, x, coalesce(x - avg(x) OVER (), 0) AS c
  FROM ({USER_CTR})
  LEFT JOIN (SELECT user_id, {CTR} AS x FROM feed_actions WHERE {AA_WEEK} GROUP BY ALL)
    USING (user_id)
  WHERE views > 0),
slope AS (SELECT if(min(x) < max(x), sum(c * ctr) / sum(c * c), 0) FROM centred)
SELECT (FROM slope) AS theta, * FROM {welch(_test_input("FROM centred", "ctr - (FROM slope) * c"))}"""

_GUARDRAIL_UNITS = f"""
SELECT exp_group, user_id, {VIEWS} AS views, count(DISTINCT event_date) AS active_days,
  (SELECT count(receiver_id) FROM message_actions WHERE user_id = f.user_id AND {AB_WEEK})
    AS messages_sent
FROM {AB_EVENTS} f GROUP BY exp_group, user_id"""

GUARDRAIL_TESTS = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, * FROM {welch(_test_input(_GUARDRAIL_UNITS, metric))}"
    for metric in ("views", "active_days", "messages_sent")
)

_SEGMENT_UNITS = f"""
SELECT dimension, dimension_value, exp_group, user_id, {CTR} AS ctr
FROM {unpivot_dimensions(AB_EVENTS, *_SEGMENTS)} GROUP BY ALL"""

SEGMENT_EFFECTS = f"""
WITH tests AS (
  SELECT *, p_value * count(p_value) OVER () / count(p_value) OVER (ORDER BY p_value) AS scaled
  FROM {welch(_test_input(_SEGMENT_UNITS, "ctr"), "dimension, dimension_value")})
SELECT dimension, dimension_value, n_control, n_treatment, mean_treatment - mean_control AS effect,
  p_value, min(scaled) OVER (ORDER BY p_value DESC NULLS FIRST) AS q_value
FROM tests"""

_CUMULATIVE_UNITS = f"""
SELECT day AS as_of_date, exp_group, user_id, {CTR} AS ctr
FROM {date_spine("DATE '2024-05-31'", "DATE '2024-06-06'")}
LEFT JOIN {AB_EVENTS} ON event_date <= day GROUP BY ALL"""

DAILY_PROGRESS = (
    f"SELECT * FROM {welch(_test_input(_CUMULATIVE_UNITS, 'ctr'), 'as_of_date')}"
)

EXPERIMENT_SIZING = " UNION ALL ".join(
    f"""
SELECT {days} AS length_days, count(ctr) AS users, avg(ctr) AS mean_ctr,
  stddev_samp(ctr) AS std_ctr, 2.801585 * std_ctr * sqrt(4 / users) AS detectable_change
FROM (
  SELECT user_id, {CTR} AS ctr FROM {FEED}
  WHERE DATE '2024-05-31' - event_date BETWEEN 1 AND {days} GROUP BY ALL)"""
    for days in (7, 14, 21, 28)
)

REGISTERED_UNITS = f"""(
  SELECT experiment_id, control, user_id, {COUNTS_AND_CTR}
  FROM (SELECT *, unnest([true, false]) AS control FROM experiments) JOIN {FEED}
    ON exp_group = if(control, control_group, treatment_group)
    AND event_date BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
  GROUP BY ALL)"""

EXPERIMENT_SCORECARD = f"""
WITH units AS (SELECT *, ctr AS v FROM {REGISTERED_UNITS})
SELECT experiment_id, coalesce(w.n_control, 0) AS n_control,
  coalesce(w.n_treatment, 0) AS n_treatment,
  (SELECT {POOLED_CTR} FROM units WHERE experiment_id = e.experiment_id AND control) AS control_ctr,
  (SELECT {POOLED_CTR} FROM units WHERE experiment_id = e.experiment_id AND NOT control)
    AS treatment_ctr,
  w.p_value AS welch_p, m.p_value AS mann_whitney_p
FROM experiments e
LEFT JOIN {welch("units", "experiment_id")} w USING (experiment_id)
LEFT JOIN {mann_whitney("units", "experiment_id")} m USING (experiment_id)"""

SPLIT_INTEGRITY = f"""
SELECT *, {chi_square_tail("chi_square")} AS p_value
FROM (
  SELECT experiment_id, count(*) FILTER (WHERE control) AS control_users,
    count(*) FILTER (WHERE NOT control) AS treatment_users,
    count(user_id) - count(DISTINCT user_id) AS users_in_both,
    (control_users - treatment_users) ** 2 / nullif(count(user_id), 0) AS chi_square
  FROM experiments LEFT JOIN {REGISTERED_UNITS} USING (experiment_id) GROUP BY experiment_id)"""

_BALANCE_DIMENSIONS = ["os", "source", "gender", "age", "country"]

ARM_BALANCE = f"""
WITH units AS (
  SELECT exp_group, user_id, {", ".join(f"max({name}) AS {name}" for name in _BALANCE_DIMENSIONS)}
  FROM feed_actions WHERE {AA_WEEK} AND exp_group IN (2, 3) GROUP BY ALL),
cells AS (
  SELECT dimension, dimension_value, count(*) FILTER (WHERE exp_group = 2) AS a, count(*) - a AS b,
    count(*) * (SELECT nullif(avg((exp_group = 2)::INT), 0) FROM units) AS expected_a,
    count(*) * (SELECT nullif(avg((exp_group = 3)::INT), 0) FROM units) AS expected_b
  FROM {unpivot_dimensions("units", *_BALANCE_DIMENSIONS)} GROUP BY dimension, dimension_value)
SELECT *, {chi_square_tail("chi_square", "categories - 1")} AS p_value
FROM (
  SELECT dimension, count(a) AS categories, CASE WHEN count(a) > 1 THEN
    sum((a - expected_a) ** 2 / expected_a + (b - expected_b) ** 2 / expected_b) END AS chi_square
  FROM (SELECT unnest({_BALANCE_DIMENSIONS}) AS dimension) LEFT JOIN cells USING (dimension)
  GROUP BY ALL)"""

WEEKLY_USER_CTR = f"""
SELECT {WEEK} AS week_start, exp_group, user_id, {CTR} AS ctr
FROM feed_actions WHERE exp_group IS NOT NULL GROUP BY ALL HAVING {VIEWS} > 0"""

WEEKLY_ARM_PAIR_TESTS = f"""
WITH units AS ({WEEKLY_USER_CTR}),
paired AS (
  SELECT week_start, least(exp_group, other) AS control_group,
    greatest(exp_group, other) AS treatment_group, exp_group < other AS control, ctr AS v
  FROM units JOIN (SELECT DISTINCT week_start, exp_group AS other FROM units) USING (week_start)
  WHERE other <> exp_group)
SELECT * FROM {welch("paired", "week_start, control_group, treatment_group")}"""
