"""Input tables for significance tests: per-user, smoothed and hash-bucketed CTR."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import action_counts, ctr, pooled_ctr
from appgauge.functions.dates import week_start
from appgauge.functions.hashing import hash_bucket
from appgauge.functions.numeric import ratio, sum_columns, total
from appgauge.operators.joins import join_group_summary
from appgauge.parameters import Arms, Period

UNIT_KEY = ("exp_group", "user_id")
SEGMENT_COLUMNS = ("os", "source", "gender", "country")
SMOOTHING_VIEWS = 5
NUM_BUCKETS = 50

_OUTCOME_PARTITIONS = 256


def filter_experiment_events(feed: DataFrame, period: Period, arms: Arms) -> DataFrame:
    return feed.filter(period.covers() & arms.covers())


def ctr_by(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``likes``, ``views`` and ``ctr`` per key. CTR can exceed 1 and is null without views."""
    return feed.groupBy(*keys).agg(*action_counts()).select("*", ctr())


def user_ctr(feed: DataFrame, period: Period, arms: Arms) -> DataFrame:
    """Compute CTR for each unit with at least one event in the period."""
    return ctr_by(filter_experiment_events(feed, period, arms), UNIT_KEY)


def user_ctr_by_segment(
    feed: DataFrame,
    period: Period,
    arms: Arms,
    segments: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Compute CTR for each unit and combination of segment values found in its events."""
    return ctr_by(filter_experiment_events(feed, period, arms), [*UNIT_KEY, *segments])


def roll_up_ctr(rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the output of ``ctr_by`` to a coarser grain without rescanning the events."""
    return rates.groupBy(*keys).agg(*sum_columns("likes", "views")).select("*", ctr())


def weekly_user_ctr(feed: DataFrame) -> DataFrame:
    """Compute CTR per week and unit, across all arms and the full history."""
    assigned_events = feed.filter(F.col("exp_group").isNotNull()).select(
        "*", week_start()
    )
    return ctr_by(assigned_events, ["week_start", *UNIT_KEY])


def with_smoothed_ctr(
    units: DataFrame, arms: Arms, alpha: float = SMOOTHING_VIEWS
) -> DataFrame:
    """Add ``arm_ctr`` and ``smoothed_ctr``, smoothing with ``alpha`` pseudo-views at the arm's CTR.

    ``units`` is scanned twice, once to compute the arm totals.
    """
    totals = units.agg(
        *(
            F.struct(
                *(total(name, in_arm).alias(name) for name in ("likes", "views"))
            ).alias(arm)
            for arm, in_arm in arms.sides().items()
        )
    )
    arm_totals = F.when(arms.is_control(), F.col("control")).when(
        arms.is_treatment(), F.col("treatment")
    )
    arm_likes = arm_totals["likes"].cast("double")
    arm_views = arm_totals["views"].cast("double")
    # Divide only once so that mathematically equal rates produce identical doubles.
    smoothed = ratio(
        F.col("likes") * arm_views + alpha * arm_likes,
        (F.col("views") + alpha) * arm_views,
    )
    return join_group_summary(units, totals).select(
        *units.columns,
        ratio(arm_likes, arm_views).alias("arm_ctr"),
        smoothed.alias("smoothed_ctr")
    )


def bucket_ctr(
    units: DataFrame, num_buckets: int = NUM_BUCKETS, key_bits: int = 64
) -> DataFrame:
    """Compute pooled CTR per arm and hash bucket. A user's bucket is the same in every arm."""
    bucket = hash_bucket("user_id", num_buckets, key_bits).alias("bucket")
    return units.groupBy("exp_group", bucket).agg(
        F.count("*").alias("units"),
        *sum_columns("likes", "views"),
        pooled_ctr().alias("bucket_ctr")
    )


def outcome_counts(units: DataFrame) -> DataFrame:
    """Count the ``units`` for each combination of arm, likes and views.

    These counts are sufficient for resampling and model fitting, and the table grows far more slowly
    than ``units``. Each row costs thousands of operations downstream, so the result uses more
    partitions than its size suggests.
    """
    num_partitions = min(
        units.sparkSession.sparkContext.defaultParallelism, _OUTCOME_PARTITIONS
    )
    counts = units.groupBy("exp_group", "likes", "views").agg(
        F.count("*").alias("units")
    )
    return counts.repartition(num_partitions, "likes", "views")
