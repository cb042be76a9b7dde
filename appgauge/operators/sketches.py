"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.dates import GRAINS, explode_periods, week_start
from appgauge.operators.activity import app_events
from appgauge.operators.distributions import QUARTILES
from appgauge.operators.frequency import find_frequent_values
from appgauge.workspace import materialize

# Sketches of 2^14 registers or hashes have a standard error of about 0.8%.
_LG_SKETCH_SIZE = 14


def daily_audience_sketches(feed: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of users and posts per day and country, at most 16 KB each."""
    return feed.groupBy("event_date", "country").agg(
        F.hll_sketch_agg("user_id", _LG_SKETCH_SIZE).alias("users"),
        F.hll_sketch_agg("post_id", _LG_SKETCH_SIZE).alias("posts"),
    )


def active_users_from_sketches(
    sketches: DataFrame, grains: tuple[str, ...] = GRAINS
) -> DataFrame:
    """Estimate distinct users and posts per grain, period and country."""
    return (
        sketches.select("*", explode_periods(grains))
        .groupBy("grain", "period_start", "country")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
            F.hll_sketch_estimate(F.hll_union_agg("posts")).alias("unique_posts"),
        )
    )


def daily_service_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build a theta sketch of users per day and service.

    Unlike HyperLogLog, theta sketches support set intersection.
    """
    service = F.when(F.col("in_feed"), "feed").otherwise("messenger")
    return (
        app_events(feed, messages)
        .groupBy("event_date", service.alias("service"))
        .agg(F.theta_sketch_agg("user_id", _LG_SKETCH_SIZE).alias("users"))
    )


def service_overlap_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate weekly users of the feed, the messenger, either service and both services."""

    def merge_sketches(service: str) -> Column:
        service_sketch = F.when(F.col("service") == service, F.col("users"))
        return F.theta_union_agg(service_sketch, _LG_SKETCH_SIZE).alias(service)

    audiences = {
        "feed_users": F.col("feed"),
        "messenger_users": F.col("messenger"),
        "either_users": F.theta_union("feed", "messenger", _LG_SKETCH_SIZE),
        "both_users": F.theta_intersection("feed", "messenger"),
    }
    return (
        sketches.groupBy(week_start())
        .agg(merge_sketches("feed"), merge_sketches("messenger"))
        .select(
            "week_start",
            *(
                F.theta_sketch_estimate(sketch).alias(name)
                for name, sketch in audiences.items()
            ),
        )
    )


def approx_quartiles(
    df: DataFrame, column: str, by: list[str], accuracy: int = 2_000
) -> DataFrame:
    """Compute the non-null count ``n`` and approximate quartiles of ``column`` per group.

    Each quartile is an observed value with a rank error of at most about ``n / accuracy``.
    """
    estimates = F.percentile_approx(column, list(QUARTILES.values()), accuracy)
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            *(estimates[i].alias(q) for i, q in enumerate(QUARTILES)),
        )
    )


def heavy_hitters(
    feed: DataFrame, messages: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find users, posts, senders and receivers with at least ``min_share`` of their role's rows.

    The count error is at most ``min_share / 8`` of the total, so no entity with a true share below
    ``min_share / 2`` is reported.
    """
    resolution = math.ceil(8 / min_share)
    counts = materialize(
        find_frequent_values(feed, resolution, feed_user="user_id", post="post_id")
        .union(
            find_frequent_values(
                messages, resolution, sender="user_id", receiver="receiver_id"
            )
        )
        .toDF("role_name", "entity_id", "estimated_rows")
    )
    is_total = F.col("entity_id").isNull()
    totals = counts.filter(is_total).select(
        "role_name", F.col("estimated_rows").alias("role_rows")
    )
    return (
        counts.filter(~is_total)
        .join(totals, "role_name")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("role_rows"))
    )
