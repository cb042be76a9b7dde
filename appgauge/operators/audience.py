"""Audience metrics: active users, weekly churn and DAU drops by segment."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appgauge.functions.dates import week_start
from appgauge.functions.numeric import ratio, total
from appgauge.functions.text import explode_segments
from appgauge.operators.activity import (
    USER_DAY_KEY,
    app_events,
    build_attribute_cells,
    build_date_spine,
    count_distinct_users,
)
from appgauge.operators.ordering import with_window_aggregates, running_sum, top_rows
from appgauge.parameters import Period
from appgauge.workspace import materialize

SEGMENT_DIMENSIONS = ("country", "os", "source", "gender", "age")
SEGMENT_KEY = ("dimension", "dimension_value")
ROLLING_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def weekly_audience(feed: DataFrame) -> DataFrame:
    """Count each week's new users, returning users and users churned since the previous week."""
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    next_week = F.date_add("week_start", 7)
    weekly_counts = materialize(
        feed.select("user_id", week_start())
        .distinct()
        .select(
            "week_start",
            F.lag("week_start").over(user_window).isNull().alias("is_new"),
            F.lead("week_start").over(user_window).eqNullSafe(next_week).alias("stays"),
        )
        .groupBy("week_start")
        .agg(
            F.count_if("is_new").alias("new_users"),
            F.count_if(~F.col("is_new")).alias("old_users"),
            F.count_if(~F.col("stays")).alias("leaving"),
        )
    )
    churn_counts = weekly_counts.select(
        next_week.alias("week_start"), F.col("leaving").alias("gone_users")
    )
    return (
        build_date_spine(weekly_counts, "week_start", step=7)
        .join(weekly_counts.drop("leaving"), "week_start", "left")
        .join(churn_counts, "week_start", "left")
        .fillna(0)
    )


def compute_rolling_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute exact app-wide DAU, WAU and MAU over trailing 1, 7 and 30-day windows for each date.

    Each user is counted through their latest visit, so a visit is valid until the next one.
    Visits are aggregated by date and validity length before being exploded across dates,
    which avoids duplicating every user into 30 windows.
    """
    max_window_days = max(ROLLING_WINDOWS.values())
    next_visit = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    visits = materialize(
        app_events(feed, messages)
        .select(*USER_DAY_KEY)
        .distinct()
        .withColumn(
            "stands",
            F.least(F.datediff(next_visit, "event_date"), F.lit(max_window_days)),
        )
        .groupBy("event_date", "stands")
        .agg(F.count("*").alias("users"))
    )
    active_users = (
        visits.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands") - 1)))
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(
            *(
                total("users", F.col("age") < n).alias(name)
                for name, n in ROLLING_WINDOWS.items()
            )
        )
    )
    return (
        build_date_spine(visits)
        .join(active_users, "event_date", "left")
        .fillna(0)
        .withColumn("stickiness", ratio("dau", "mau"))
    )


def compute_segment_dau(
    feed: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Count distinct ``users`` per day and segment. Users count in every segment they appear in."""
    return (
        build_attribute_cells(feed, dimensions)
        .select("*", explode_segments(dimensions))
        .groupBy("event_date", *SEGMENT_KEY)
        .agg(count_distinct_users().alias("users"))
    )


def audience_drop(
    feed: DataFrame,
    target_date: date,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    baseline_days: int = 7,
) -> DataFrame:
    """Rank each dimension's segments by DAU drop on ``target_date``; ties share a rank."""
    recent_events = feed.filter(Period.ending(target_date, baseline_days + 1).covers())
    losses = materialize(
        _compute_audience_losses(
            compute_segment_dau(recent_events, dimensions), baseline_days
        ).filter(F.col("event_date") == target_date)
    )
    tie_counts = losses.groupBy("dimension", "lost_users").agg(
        F.count("*").alias("tied")
    )
    ranks = with_window_aggregates(
        tie_counts, [F.desc("lost_users")], ["dimension"], upto=running_sum("tied")
    )
    return losses.join(ranks, ["dimension", "lost_users"]).select(
        *SEGMENT_KEY,
        "dau",
        "baseline_dau",
        "lost_users",
        ratio("lost_users", "baseline_dau").alias("lost_share"),
        (F.col("upto") - F.col("tied") + 1).cast("int").alias("loss_rank"),
    )


def scan_audience_drops(
    feed: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    baseline_days: int = 7,
) -> DataFrame:
    """Find the segment with the largest DAU drop per dimension for each day with a full baseline."""
    segment_dau = materialize(compute_segment_dau(feed, dimensions))
    losses = (
        _compute_audience_losses(segment_dau, baseline_days)
        .filter(F.col("baseline_dau") > 0)
        .join(
            build_date_spine(segment_dau, skip=baseline_days), "event_date", "left_semi"
        )
    )
    order_by = [F.desc("lost_users"), F.asc_nulls_last("dimension_value")]
    return top_rows(losses, 1, order_by, ["event_date", "dimension"]).drop("place")


def _compute_audience_losses(segment_dau: DataFrame, baseline_days: int) -> DataFrame:
    """Compare each segment's DAU with its trailing mean, including days when it had no users."""
    is_current_day = F.col("days_later") == 0
    dau = total("users", is_current_day)
    baseline_total = total("users", ~is_current_day)
    return (
        segment_dau.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
        )
        .groupBy(
            F.date_add("event_date", "days_later").alias("event_date"), *SEGMENT_KEY
        )
        .agg(
            dau.alias("dau"),
            (baseline_total / baseline_days).alias("baseline_dau"),
            ((baseline_total - baseline_days * dau) / baseline_days).alias(
                "lost_users"
            ),
        )
    )
