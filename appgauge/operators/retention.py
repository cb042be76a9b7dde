"""Cohort retention by acquisition channel, campaign and first-week service usage.

A feed user's cohort is the date of their earliest event, and their source is the minimum non-null
source at that timestamp. Each user's history is held as an array of active days or weeks, so its
size is bounded by the date range rather than by the user's event count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import (
    action_counts,
    cohort_columns,
    pooled_ctr,
    touchpoint_struct,
)
from appgauge.functions.dates import explode_date_range, week_start
from appgauge.functions.numeric import ratio, sum_columns, total
from appgauge.operators.activity import USER_DAY_KEY, aggregate_app_usage
from appgauge.operators.joins import join_group_summary
from appgauge.workspace import materialize

CHANNELS = ("ads", "organic")


def cohort_activity(feed: DataFrame) -> DataFrame:
    """Count active users, likes and views per observed ``(source, cohort_date, day_n)``."""
    user_days = (
        feed.groupBy(*USER_DAY_KEY, "source")
        .agg(F.min("time").alias("time"), *action_counts())
        .groupBy("user_id", "event_date")
        .agg(F.min(touchpoint_struct()).alias("touch"), *sum_columns("likes", "views"))
    )
    users = user_days.groupBy("user_id").agg(
        F.min("touch").alias("first"),
        F.collect_list(F.struct("event_date", "likes", "views")).alias("days"),
    )
    return (
        users.select(*cohort_columns("first"), F.inline("days"))
        .groupBy(
            "source",
            "cohort_date",
            F.datediff("event_date", "cohort_date").alias("day_n"),
        )
        .agg(F.count("*").alias("retained"), *sum_columns("likes", "views"))
    )


def retention_by_source(
    feed: DataFrame, sources: Sequence[str] = CHANNELS
) -> DataFrame:
    """Compute the share of each cohort active on exactly ``day_n``, up to the last observed day."""
    return _daily_retention(materialize(_cohort_active_users(feed)), sources)


def campaign_quality(
    feed: DataFrame, campaign_date: date, source: str = "ads"
) -> DataFrame:
    """Compare campaign cohort retention with the source's other cohorts that reached ``day_n``."""
    retained_counts = materialize(_cohort_active_users(feed))
    day_offsets = (
        _last_observed_date(retained_counts)
        .select(
            explode_date_range(F.lit(campaign_date), F.col("last_day")).alias("day")
        )
        .select(F.datediff("day", F.lit(campaign_date)).alias("day_n"))
    )
    in_campaign = F.col("cohort_date") == campaign_date
    aggregates = []
    for group, in_group in {"campaign": in_campaign, "other": ~in_campaign}.items():
        users = total("cohort_size", in_group)
        retained = total("retained", in_group)
        aggregates += [
            users.alias(f"{group}_users"),
            retained.alias(f"{group}_retained"),
            ratio(retained, users).alias(f"{group}_retention"),
        ]
    retention = _daily_retention(retained_counts, [source])
    return (
        day_offsets.join(retention, "day_n", "left").groupBy("day_n").agg(*aggregates)
    )


def campaign_comparison(feed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute new users, their pre-launch baseline, retention and first-week CTR per campaign."""
    activity = materialize(cohort_activity(feed))
    launch_date = F.col("launch_date")
    cohorts = join_group_summary(campaigns, _last_observed_date(activity)).withColumn(
        "cohort_date", explode_date_range(F.date_sub(launch_date, 7), launch_date)
    )
    in_campaign = F.col("cohort_date") == launch_date
    day_n = F.col("day_n")
    new_users = total("retained", in_campaign & (day_n == 0))

    def day_n_retention(day: int) -> Column:
        is_observed = F.max(F.date_add(launch_date, day) <= F.col("last_day"))
        retention_rate = ratio(
            total("retained", in_campaign & (day_n == day)), new_users
        )
        return F.when(is_observed, retention_rate).alias(f"retention_day{day}")

    return (
        cohorts.join(activity.filter(day_n <= 7), ["source", "cohort_date"], "left")
        .groupBy("campaign_id")
        .agg(
            new_users.alias("new_users"),
            (total("retained", ~in_campaign & (day_n == 0)) / 7).alias(
                "usual_new_users"
            ),
            day_n_retention(1),
            day_n_retention(7),
            pooled_ctr(in_campaign & (day_n < 7)).alias("ctr"),
        )
    )


def retention_by_service_use(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute app-wide weekly retention, split by the services used in a user's first week."""
    events_with_week = (events.select("*", week_start()) for events in (feed, messages))
    user_weeks = aggregate_app_usage(*events_with_week, ["user_id", "week_start"])
    week = F.col("week_start")
    users = user_weeks.groupBy("user_id").agg(
        F.min(F.when(F.col("feed_rows") > 0, week)).alias("feed_since"),
        F.min(F.when(F.col("message_rows") > 0, week)).alias("messenger_since"),
        F.min(week).alias("cohort_week"),
        F.collect_list(week).alias("weeks"),
    )
    services = (
        F.when(F.col("feed_since") == F.col("messenger_since"), "both")
        .when(F.col("feed_since") == F.col("cohort_week"), "feed")
        .otherwise("messenger")
    )
    retained_counts = materialize(
        users.select(
            "cohort_week", services.alias("services"), F.explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week", "services", F.datediff("week", "cohort_week").alias("day_n")
        )
        .agg(F.count("*").alias("retained"))
    )
    return (
        _retention_curves(
            retained_counts, ["cohort_week", "services"], "cohort_week", step=7
        )
        .withColumn("day_n", (F.col("day_n") / 7).cast("int"))
        .withColumnRenamed("day_n", "week_n")
    )


def _cohort_active_users(feed: DataFrame) -> DataFrame:
    """Compute ``cohort_activity`` without likes and views, saving a column read and a shuffle."""
    users = (
        feed.groupBy(*USER_DAY_KEY, "source")
        .agg(F.min("time").alias("time"))
        .groupBy("user_id")
        .agg(
            F.min(touchpoint_struct()).alias("first"),
            F.collect_set("event_date").alias("days"),
        )
    )
    return (
        users.select(*cohort_columns("first"), F.explode("days").alias("day"))
        .groupBy(
            "source", "cohort_date", F.datediff("day", "cohort_date").alias("day_n")
        )
        .agg(F.count("*").alias("retained"))
    )


def _last_observed_date(
    retained_counts: DataFrame, cohort_column: str = "cohort_date"
) -> DataFrame:
    return retained_counts.agg(
        F.max(F.date_add(cohort_column, "day_n")).alias("last_day")
    )


def _daily_retention(retained_counts: DataFrame, sources: Sequence[str]) -> DataFrame:
    curves = _retention_curves(
        retained_counts, ["source", "cohort_date"], "cohort_date", step=1
    )
    return curves.filter(F.col("source").isin(*sources))


def _retention_curves(
    retained_counts: DataFrame, keys: list[str], cohort_column: str, step: int
) -> DataFrame:
    """Build each cohort's retention curve up to the last observed day, filling gaps with zeros."""
    cohort_sizes = retained_counts.filter(F.col("day_n") == 0).select(
        *keys, F.col("retained").alias("cohort_size")
    )
    day_offsets = F.sequence(
        F.lit(0), F.datediff("last_day", cohort_column), F.lit(step)
    )
    return (
        join_group_summary(
            cohort_sizes, _last_observed_date(retained_counts, cohort_column)
        )
        .select(*keys, F.explode(day_offsets).alias("day_n"), "cohort_size")
        .join(retained_counts, [*keys, "day_n"], "left")
        .fillna(0, "retained")
        .withColumn("retention", ratio("retained", "cohort_size"))
    )
