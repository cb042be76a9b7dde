"""DuckDB SQL equivalents of the ``reports`` plans."""

from string import Formatter

from appgauge.operators.reports import APP_REPORT_TEMPLATE, FEED_REPORT_TEMPLATE
from appgauge.plans.common_sql import (
    APP,
    COUNTS,
    CTR,
    FEED,
    IS_SENDER,
    LIKES,
    MESSAGES,
    PAST_WEEK,
    VIEWS,
    YESTERDAY,
    percent_change,
    round_half_even,
)

_REPORT_DATE_COLUMNS = (
    "DATE '2024-06-29' AS observation_date, DATE '2024-06-30' AS report_date"
)
_PERIOD_COLUMNS = f"""(SELECT min(event_date) FROM {FEED} WHERE {PAST_WEEK}) AS period_start,
  (SELECT max(event_date) FROM {FEED} WHERE {PAST_WEEK}) AS period_end"""

# Maps each metric to its aggregate expression and source relation.
_METRICS = {
    "likes": (LIKES, FEED),
    "views": (VIEWS, FEED),
    "unique_posts": ("count(DISTINCT post_id)", FEED),
    "messages": ("count(*)", MESSAGES),
    "senders": ("count(DISTINCT user_id)", MESSAGES),
    "dau_ever_sent": (
        "count(DISTINCT user_id)",
        f"(SELECT * FROM {FEED} WHERE {IS_SENDER})",
    ),
    "dau_either": ("count(DISTINCT user_id)", APP),
}


def _metric_on_date(metric: str, date_expr: str) -> str:
    aggregate, events = _METRICS[metric]
    return f"(SELECT {aggregate} FROM {events} WHERE event_date = {date_expr})"


def _metric_with_change(metric: str, alias: str, change_alias: str) -> str:
    current = _metric_on_date(metric, "DATE '2024-06-29'")
    previous = _metric_on_date(metric, "DATE '2024-06-28'")
    return (
        f"{current} AS {alias}, {percent_change(current, previous)} AS {change_alias}"
    )


def _day_over_day_query(metric: str, alias: str, change_alias: str) -> str:
    return f"SELECT {_REPORT_DATE_COLUMNS}, {_metric_with_change(metric, alias, change_alias)}"


def _trend_query(metric: str, alias: str) -> str:
    aggregate, events = _METRICS[metric]
    return f"""
SELECT event_date AS observation_date, {aggregate} AS {alias}
FROM {events} WHERE {PAST_WEEK} GROUP BY ALL"""


def _app_series_query(**metrics: str) -> str:
    series_metrics = {
        "likes": "likes",
        "views": "views",
        "unique_posts": "unique_posts",
        **metrics,
    }
    return " UNION ALL ".join(
        f"SELECT observation_date, '{name}' AS metric, n::DOUBLE AS value "
        f"FROM ({_trend_query(metric, 'n')})"
        for name, metric in series_metrics.items()
    )


def _report_query(metrics_query: str, template: str) -> str:
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(f"'{literal}'")
        if name:
            is_date = name.endswith("_date") or name.startswith("period_")
            text_expr = (
                f"strftime({name}, '%d/%m/%Y')" if is_date else f"{name}::VARCHAR"
            )
            parts.append(f"coalesce({text_expr}, 'n/a')")
    return f"SELECT *, {' || '.join(parts)} AS message FROM (SELECT *, {_PERIOD_COLUMNS} FROM ({metrics_query}))"


_FEED_CHANGE_COLUMNS = f"""{_metric_with_change("likes", "likes", "likes_diff")},
  {_metric_with_change("views", "views", "views_diff")},
  {_metric_with_change("unique_posts", "unique_posts", "post_diff")}"""


def _app_report_query(
    messages_metric: str, dau_metric: str, messenger_label: str
) -> str:
    metrics_query = f"""
SELECT {_REPORT_DATE_COLUMNS}, {_FEED_CHANGE_COLUMNS}, {_metric_with_change(messages_metric, "messages_sent", "messages_diff")},
  {_metric_with_change(dau_metric, "dau", "dau_diff")}"""
    return _report_query(
        metrics_query, APP_REPORT_TEMPLATE.replace("{messenger_label}", messenger_label)
    )


FEED_DAILY_KPIS = f"""
SELECT event_date AS observation_date, count(DISTINCT user_id) AS dau, {COUNTS},
  {round_half_even(CTR, 3)} AS ctr
FROM {FEED} GROUP BY ALL"""

FEED_TREND = f"""
SELECT * FROM ({FEED_DAILY_KPIS})
WHERE observation_date BETWEEN DATE '2024-06-23' AND DATE '2024-06-29'"""

FEED_KPIS = f"""
SELECT {_REPORT_DATE_COLUMNS}, count(DISTINCT user_id) AS dau, {COUNTS}, {round_half_even(CTR, 2)} AS ctr
FROM feed_actions WHERE {YESTERDAY}"""

FEED_REPORT_SERIES = " UNION ALL ".join(
    f"SELECT observation_date, '{name}' AS metric, {name}::DOUBLE AS value FROM ({FEED_TREND})"
    for name in ("dau", "likes", "views", "ctr")
)

FEED_CONTENT_TREND = f"""
SELECT event_date AS observation_date, {COUNTS}, count(DISTINCT post_id) AS unique_posts
FROM {FEED} WHERE {PAST_WEEK} GROUP BY ALL"""

MESSAGES_TREND = _trend_query("senders", "messages_sent")
MESSAGES_TREND_CORRECTED = _trend_query("messages", "messages_sent")
APP_DAU_TREND = _trend_query("dau_ever_sent", "dau")
APP_DAU_TREND_CORRECTED = _trend_query("dau_either", "dau")

FEED_DAY_OVER_DAY = f"SELECT {_REPORT_DATE_COLUMNS}, {_FEED_CHANGE_COLUMNS}"
MESSAGES_DAY_OVER_DAY = _day_over_day_query("senders", "messages_sent", "messages_diff")
MESSAGES_DAY_OVER_DAY_CORRECTED = _day_over_day_query(
    "messages", "messages_sent", "messages_diff"
)
APP_DAU_DAY_OVER_DAY = _day_over_day_query("dau_ever_sent", "dau", "dau_diff")
APP_DAU_DAY_OVER_DAY_CORRECTED = _day_over_day_query("dau_either", "dau", "dau_diff")

FEED_REPORT = _report_query(FEED_KPIS, FEED_REPORT_TEMPLATE)
APP_REPORT = _app_report_query("senders", "dau_ever_sent", "Message senders")
APP_REPORT_CORRECTED = _app_report_query("messages", "dau_either", "Messages")

APP_REPORT_SERIES = _app_series_query(messages_sent="senders", dau="dau_ever_sent")
APP_REPORT_SERIES_CORRECTED = _app_series_query(
    messages_sent="messages", dau="dau_either"
)

_ALL_METRICS_BY_DAY = " UNION ALL ".join(
    f"""SELECT day AS observation_date, '{metric}' AS metric, {_metric_on_date(metric, "day")} AS value,
    {_metric_on_date(metric, "day - 1")} AS previous FROM days"""
    for metric in _METRICS
)

DAY_OVER_DAY_HISTORY = f"""
WITH days AS (SELECT DISTINCT event_date AS day FROM {APP})
SELECT *, {percent_change("value", "previous")} AS change_pct FROM ({_ALL_METRICS_BY_DAY})"""
