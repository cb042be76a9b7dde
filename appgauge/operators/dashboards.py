"""Aggregate tables for the dashboards. All distinct counts are exact at every grain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appgauge.functions.actions import action_counts, ctr, is_view
from appgauge.functions.dates import (
    GRAINS,
    explode_periods,
    minutes_interval,
    slot_start,
    start_of_day,
)
from appgauge.functions.numeric import ratio, sample_variance, sum_columns, total
from appgauge.operators.activity import (
    aggregate_app_usage,
    build_attribute_cells,
    build_date_spine,
    count_distinct_users,
)
from appgauge.operators.joins import broadcast_join_if_small
from appgauge.operators.ordering import top_rows
from appgauge.workspace import materialize

CUBE_DIMENSIONS = ("os", "source", "gender", "country")
PLATFORMS = ("Android", "iOS")


def compute_feed_overview(
    feed: DataFrame, grains: tuple[str, ...] = GRAINS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute feed metrics per ``grain``, ``period_start`` and any ``by`` columns.

    A user or post is counted only on its first active day in each period. Tracking its previous
    active day turns the distinct counts at every grain into sums over days.
    """
    entity_window = Window.partitionBy("entity_id", "is_user", *by).orderBy(
        "event_date"
    )
    daily_counts = (
        _aggregate_users_and_posts(feed, ["event_date", *by])
        .withColumn("previous_day", F.lag("event_date").over(entity_window))
        .groupBy("event_date", "previous_day", "is_user", *by)
        .agg(*sum_columns("entities", "likes", "views"))
    )
    already_counted = F.col("previous_day") >= F.col("period_start")
    periods = daily_counts.select("*", explode_periods(grains)).withColumn(
        "entities", F.when(already_counted, 0).otherwise(F.col("entities"))
    )
    return _aggregate_feed_metrics(periods, ["grain", "period_start", *by])


def compute_feed_intraday(feed: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Compute feed metrics for each time slot that has events."""
    slotted_events = feed.withColumn("slot_start", slot_start(slot_minutes))
    return _aggregate_feed_metrics(
        _aggregate_users_and_posts(slotted_events, ["slot_start"]), ["slot_start"]
    )


def with_lagged_active_users(slot_metrics: DataFrame) -> DataFrame:
    """Add ``active_users`` for the same slot one day and one week earlier, defaulting to 0."""
    time_of_day = F.col("slot_start") - start_of_day("slot_start")
    slot_window = Window.partitionBy(time_of_day).orderBy(
        F.unix_date(F.to_date("slot_start"))
    )
    return slot_metrics.withColumns(
        {
            name: F.coalesce(
                F.max("active_users").over(
                    slot_window.rangeBetween(-lag_days, -lag_days)
                ),
                F.lit(0),
            )
            for name, lag_days in {
                "users_day_before": 1,
                "users_week_before": 7,
            }.items()
        }
    )


def compute_service_overlap(
    feed: DataFrame, messages: DataFrame, period_col: str = "event_date"
) -> DataFrame:
    """Count users of the feed only, the messenger only and both, grouped by ``period_col``."""
    in_feed = F.col("feed_rows") > 0
    in_messenger = F.col("message_rows") > 0
    return (
        aggregate_app_usage(feed, messages, [period_col, "user_id"])
        .groupBy(period_col)
        .agg(
            F.count_if(~in_messenger).alias("feed_only"),
            F.count_if(~in_feed).alias("messenger_only"),
            F.count_if(in_feed & in_messenger).alias("both_services"),
            F.count("*").alias("total_users"),
        )
    )


def build_feed_segment_cube(
    feed: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Build a cube of daily feed metrics over the dashboard's filter dimensions.

    ``rolled_up`` is a bitmask of the rolled-up dimensions; the first dimension is the highest bit.
    """
    grouping_sets = [
        [
            "event_date",
            *(name for bit, name in enumerate(dimensions) if mask >> bit & 1),
        ]
        for mask in range(2 ** len(dimensions))
    ]
    return (
        build_attribute_cells(feed, dimensions)
        .groupingSets(grouping_sets, "event_date", *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            count_distinct_users().alias("dau"),
            *sum_columns("likes", "views"),
        )
        .select("event_date", "rolled_up", *dimensions, "dau", "likes", "views", ctr())
    )


def rank_daily_top_posts(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's ``top_n`` posts by views, breaking ties by most likes, then lowest ID.

    Distinct viewers are counted in a second pass, for the top posts only. Counting them for every
    post would shuffle nearly every event.
    """
    keys = ["event_date", "post_id"]
    post_metrics = (
        feed.filter(F.col("post_id").isNotNull()).groupBy(*keys).agg(*action_counts())
    )
    order_by = [F.desc("views"), F.desc("likes"), "post_id"]
    top_posts = materialize(
        top_rows(
            post_metrics.filter(F.col("views") > 0), top_n, order_by, ["event_date"]
        )
    )
    return (
        broadcast_join_if_small(
            feed.filter(is_view()).select(*keys, "user_id"), top_posts, keys
        )
        .groupBy("event_date", "place", "post_id", "views", "likes")
        .agg(F.count_distinct("user_id").alias("viewers"))
        .select("*", ctr())
    )


def score_intraday_anomalies(
    feed: DataFrame, platforms: Sequence[str] = PLATFORMS, baseline_days: int = 7
) -> DataFrame:
    """Compute z-scores of hourly active users per platform against the same hour on previous days.

    Hours without events are filled with 0, since that is how an outage appears in the data.
    """
    # Rows from other platforms are kept only to determine the range of the date spine.
    is_monitored = F.col("os").isin(*platforms)
    hourly_users = materialize(
        feed.groupBy(
            "event_date",
            F.hour("time").alias("hour"),
            F.when(is_monitored, F.col("os")).alias("os"),
        ).agg(F.count_distinct("user_id").alias("active_users"))
    )
    hour_spine = (
        build_date_spine(hourly_users)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("os", F.explode(F.lit(list(platforms))))
    )
    baseline = F.when(F.col("days_later") > 0, F.col("active_users"))
    return (
        hour_spine.join(hourly_users, ["event_date", "hour", "os"], "left")
        .fillna(0, "active_users")
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .groupBy("os", "hour", F.date_add("event_date", "days_later").alias("day"))
        .agg(
            total("active_users", F.col("days_later") == 0).alias("active_users"),
            F.avg(baseline).alias("expected"),
            F.sqrt(sample_variance(baseline)).alias("spread"),
            F.count("*").alias("days_known"),
        )
        .filter(F.col("days_known") == baseline_days + 1)
        .select(
            "os",
            (start_of_day("day") + minutes_interval(F.col("hour") * 60)).alias(
                "hour_start"
            ),
            "active_users",
            "expected",
            "spread",
            ratio(F.col("active_users") - F.col("expected"), "spread").alias("score"),
        )
    )


def _aggregate_users_and_posts(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate per user and per post within ``keys``, so both distinct counts take one pass."""
    entities = F.array(
        F.struct(F.lit(True).alias("is_user"), F.col("user_id").alias("entity_id")),
        F.struct(F.lit(False).alias("is_user"), F.col("post_id").alias("entity_id")),
    )
    return (
        feed.select(*keys, "action", F.inline(entities))
        .groupBy(*keys, "is_user", "entity_id")
        .agg(*action_counts())
        .withColumn("entities", F.col("entity_id").isNotNull().cast("int"))
    )


def _aggregate_feed_metrics(entities: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_user = F.col("is_user")
    return (
        entities.groupBy(*keys)
        .agg(
            total("entities", is_user).alias("active_users"),
            total("likes", is_user).alias("likes"),
            total("views", is_user).alias("views"),
            total("entities", ~is_user).alias("unique_posts"),
        )
        .select(*keys, "active_users", "likes", "views", ctr(), "unique_posts")
    )
