"""The daily feed and app-wide reports: trends, previous-day metrics and message text.

A report dated ``report_date`` covers the previous day. A *trend* has one row per day with events.
The metrics, text and chart series are all derived from it, so the events are aggregated only once.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appgauge.functions.actions import action_counts, ctr
from appgauge.functions.dates import format_day
from appgauge.functions.numeric import percent_change, round_half_even, total
from appgauge.functions.text import fill_template
from appgauge.operators.activity import aggregate_app_usage
from appgauge.parameters import Period, Semantics

TREND_DAYS = 7

# Map each reported metric to its day-over-day change column.
FEED_CHANGE_COLUMNS = {
    "likes": "likes_diff",
    "views": "views_diff",
    "unique_posts": "post_diff",
}
MESSAGE_CHANGE_COLUMNS = {"messages_sent": "messages_diff"}
AUDIENCE_CHANGE_COLUMNS = {"dau": "dau_diff"}

FEED_REPORT_TEMPLATE = """News feed report of {report_date}
On {observation_date}, {dau} active users gave {likes} likes in {views} views: a CTR of {ctr}.
The attached series run from {period_start} to {period_end}."""

APP_REPORT_TEMPLATE = """App report of {report_date}
Figures for {observation_date}, with the change in percent since the day before:
* Active users: {dau} ({dau_diff})
* Views: {views} ({views_diff})
* Likes: {likes} ({likes_diff})
* Posts seen: {unique_posts} ({post_diff})
* {messenger_label}: {messages_sent} ({messages_diff})
The attached series run from {period_start} to {period_end}."""


def feed_daily_kpis(feed: DataFrame) -> DataFrame:
    """Compute ``dau``, ``likes``, ``views`` and ``ctr`` (three decimals) per day with events."""
    return (
        feed.groupBy(_observation_date())
        .agg(F.count_distinct("user_id").alias("dau"), *action_counts())
        .withColumn("ctr", round_half_even(ctr(), 3))
    )


def feed_trend(feed: DataFrame, report_date: date, days: int = TREND_DAYS) -> DataFrame:
    """Compute daily feed KPIs for the last ``days`` full days."""
    return feed_daily_kpis(feed.filter(Period.before(report_date, days).covers()))


def feed_content_trend(
    feed: DataFrame, report_date: date, days: int = TREND_DAYS
) -> DataFrame:
    """Compute daily ``likes``, ``views`` and ``unique_posts`` for the last ``days`` full days."""
    return _feed_content_daily(feed.filter(Period.before(report_date, days).covers()))


def messages_trend(
    messages: DataFrame,
    report_date: date,
    semantics: Semantics = Semantics.LEGACY,
    days: int = TREND_DAYS,
) -> DataFrame:
    """Compute daily ``messages_sent``: distinct senders (legacy) or message rows (corrected)."""
    is_legacy = Semantics(semantics) is Semantics.LEGACY
    return (
        messages.filter(Period.before(report_date, days).covers())
        .groupBy(_observation_date())
        .agg(
            (F.count_distinct("user_id") if is_legacy else F.count("*")).alias(
                "messages_sent"
            )
        )
    )


def app_dau_trend(
    feed: DataFrame,
    messages: DataFrame,
    report_date: date,
    semantics: Semantics = Semantics.LEGACY,
    days: int = TREND_DAYS,
) -> DataFrame:
    """Compute the app-wide ``dau`` per day.

    Legacy semantics count feed users who sent a message on any date, even a later one. Filter
    ``messages`` first to reproduce a past report as of its original date.
    """
    period = Period.before(report_date, days)

    def select_user_days(events: DataFrame) -> DataFrame:
        return events.filter(period.covers()).select("event_date", "user_id")

    if Semantics(semantics) is Semantics.LEGACY:
        active_users = (
            select_user_days(feed)
            .distinct()
            .join(_distinct_senders(messages), "user_id", "left_semi")
        )
    else:
        active_users = (
            select_user_days(feed).union(select_user_days(messages)).distinct()
        )
    return active_users.groupBy(_observation_date()).agg(F.count("*").alias("dau"))


def app_trend(
    feed: DataFrame,
    messages: DataFrame,
    report_date: date,
    semantics: Semantics = Semantics.LEGACY,
    days: int = TREND_DAYS,
) -> DataFrame:
    """Compute the five app report metrics per day. A metric with no events is null.

    Each table is scanned once and aggregated to one row per day and entity (user or post).
    """
    in_period = Period.before(report_date, days).covers()
    is_legacy = Semantics(semantics) is Semantics.LEGACY
    in_feed = F.col("feed_rows") > 0
    sent_count = F.col("message_rows")
    is_user = F.col("is_user")
    entities = F.stack(F.lit(2), F.lit(True), "user_id", F.lit(False), "post_id")
    senders = (messages if is_legacy else messages.filter(in_period)).select(
        F.when(in_period, F.col("event_date")).alias("event_date"),
        F.lit(True).alias("is_user"),
        F.col("user_id").alias("entity_id"),
        "receiver_id",
    )
    feed_entities = feed.filter(in_period).select(
        "*", entities.alias("is_user", "entity_id")
    )
    usage = aggregate_app_usage(
        feed_entities, senders, ["event_date", "is_user", "entity_id"]
    )
    ever_sent = F.max(sent_count).over(Window.partitionBy("is_user", "entity_id")) > 0
    content_metrics = {
        "likes": total("likes", is_user),
        "views": total("views", is_user),
        "unique_posts": F.count(F.when(~is_user, F.col("entity_id"))),
    }
    return (
        usage.withColumn("counted", in_feed & ever_sent if is_legacy else is_user)
        .filter(F.col("event_date").isNotNull())
        .groupBy(_observation_date())
        .agg(
            *(
                F.when(F.bool_or(in_feed), metric).alias(name)
                for name, metric in content_metrics.items()
            ),
            F.nullifzero(
                F.count_if(sent_count > 0) if is_legacy else F.sum(sent_count)
            ).alias("messages_sent"),
            F.nullifzero(F.count_if("counted")).alias("dau"),
        )
    )


def day_over_day(
    trend: DataFrame, report_date: date, change_columns: Mapping[str, str]
) -> DataFrame:
    """Return one row with each metric's previous-day value and day-over-day change."""
    return trend.agg(
        *_report_date_columns(report_date),
        *_day_over_day_columns(report_date, change_columns),
    )


def feed_kpis(trend: DataFrame, report_date: date) -> DataFrame:
    """Return one row of previous-day feed KPIs (``ctr`` to two decimals, missing counts as 0)."""
    return trend.agg(
        *_report_date_columns(report_date), *_feed_kpi_columns(report_date)
    )


def feed_report(trend: DataFrame, report_date: date) -> DataFrame:
    """Build the feed report's metrics, period and ``message`` from ``feed_trend`` output."""
    metrics = trend.agg(
        *_report_date_columns(report_date),
        *_feed_kpi_columns(report_date),
        *_feed_period_columns(),
    )
    return metrics.withColumn("message", _render_report_text(FEED_REPORT_TEMPLATE))


def build_app_report(
    trend: DataFrame, report_date: date, semantics: Semantics = Semantics.LEGACY
) -> DataFrame:
    """Build the app report's metrics, period and ``message`` from ``app_trend`` output."""
    change_columns = (
        FEED_CHANGE_COLUMNS | MESSAGE_CHANGE_COLUMNS | AUDIENCE_CHANGE_COLUMNS
    )
    metrics = trend.agg(
        *_report_date_columns(report_date),
        *_day_over_day_columns(report_date, change_columns),
        *_feed_period_columns(),
    )
    label = (
        "Message senders" if Semantics(semantics) is Semantics.LEGACY else "Messages"
    )
    text = _render_report_text(APP_REPORT_TEMPLATE, messenger_label=F.lit(label))
    return metrics.withColumn("message", text)


def unpivot_trend(trend: DataFrame) -> DataFrame:
    """Unpivot a trend to ``(observation_date, metric, value)`` rows, sorted for charting.

    Null counts are dropped, but a null ``ctr`` is kept so that it shows as a gap in the chart.
    """
    metrics = [name for name in trend.columns if name != "observation_date"]
    return (
        trend.withColumns({name: F.col(name).cast("double") for name in metrics})
        .unpivot("observation_date", metrics, "metric", "value")
        .filter(F.col("value").isNotNull() | (F.col("metric") == "ctr"))
        .orderBy("metric", "observation_date")
    )


def day_over_day_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each day's app metrics with the previous calendar day, under both semantics."""
    usage_metrics = (
        aggregate_app_usage(feed, messages)
        .join(
            _distinct_senders(messages).withColumn("ever_sent", F.lit(True)),
            "user_id",
            "left",
        )
        .groupBy(_observation_date())
        .agg(
            F.sum("message_rows").alias("messages"),
            F.count_if(F.col("message_rows") > 0).alias("senders"),
            F.count_if((F.col("feed_rows") > 0) & F.col("ever_sent")).alias(
                "dau_ever_sent"
            ),
            F.count("*").alias("dau_either"),
        )
    )
    metrics = (
        usage_metrics.join(_feed_content_daily(feed), "observation_date", "left")
        .unpivot("observation_date", None, "metric", "figure")
        .withColumn("days_later", F.explode(F.lit([0, 1])))
    )
    is_current_day = F.col("days_later") == 0
    return (
        metrics.withColumn(
            "observation_date", F.date_add("observation_date", "days_later")
        )
        .groupBy("observation_date", "metric")
        .agg(
            total("figure", is_current_day).alias("value"),
            total("figure", ~is_current_day).alias("previous"),
            F.bool_or(is_current_day).alias("has_events"),
        )
        .filter("has_events")
        .drop("has_events")
        .withColumn("change_pct", percent_change("value", "previous"))
    )


def _observation_date() -> Column:
    return F.col("event_date").alias("observation_date")


def _distinct_senders(messages: DataFrame) -> DataFrame:
    return messages.select("user_id").distinct()


def _feed_content_daily(feed: DataFrame) -> DataFrame:
    return feed.groupBy(_observation_date()).agg(
        *action_counts(), F.count_distinct("post_id").alias("unique_posts")
    )


def _metric_days_ago(metric: str, report_date: date, days_ago: int = 1) -> Column:
    return total(metric, F.col("observation_date") == report_date - timedelta(days_ago))


def _report_date_columns(report_date: date) -> list[Column]:
    return [
        F.lit(report_date - timedelta(1)).alias("observation_date"),
        F.lit(report_date).alias("report_date"),
    ]


def _feed_kpi_columns(report_date: date) -> list[Column]:
    dau, likes, views = (
        _metric_days_ago(metric, report_date) for metric in ("dau", "likes", "views")
    )
    rounded_ctr = round_half_even(F.try_divide(likes, views), 2)
    return [
        dau.alias("dau"),
        likes.alias("likes"),
        views.alias("views"),
        rounded_ctr.alias("ctr"),
    ]


def _day_over_day_columns(
    report_date: date, change_columns: Mapping[str, str]
) -> list[Column]:
    columns = []
    for metric, change_column in change_columns.items():
        value = _metric_days_ago(metric, report_date)
        previous = _metric_days_ago(metric, report_date, 2)
        columns += [
            value.alias(metric),
            percent_change(value, previous).alias(change_column),
        ]
    return columns


def _feed_period_columns() -> list[Column]:
    feed_day = F.when(F.col("views").isNotNull(), F.col("observation_date"))
    return [F.min(feed_day).alias("period_start"), F.max(feed_day).alias("period_end")]


def _render_report_text(template: str, **values: Column) -> Column:
    date_columns = ("report_date", "observation_date", "period_start", "period_end")
    return fill_template(
        template, **{name: format_day(name) for name in date_columns}, **values
    )
