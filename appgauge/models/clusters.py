"""Behavioural user segmentation with k-means."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.concurrency import run_concurrently
from appgauge.functions.numeric import sample_variance, sum_columns
from appgauge.operators.activity import aggregate_app_usage
from appgauge.workspace import materialize

BEHAVIOUR_FEATURES = ("likes", "views", "messages_sent", "active_days")


def cluster_users_by_behaviour(
    feed: DataFrame,
    messages: DataFrame,
    seed: int,
    num_segments: int = 5,
    restarts: int = 4,
) -> DataFrame:
    """Return each user's lifetime counts and k-means ``segment``, numbered by increasing activity.

    Counts are log-transformed and standardised so that a few outlier accounts do not form their
    own segments. The restart with the lowest training cost is used.
    """
    users = materialize(
        aggregate_app_usage(feed, messages)
        .groupBy("user_id")
        .agg(
            *sum_columns("likes", "views", "messages_sent"),
            F.count("*").alias("active_days")
        )
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))

    scaled_features = _standardise_log_counts(users)
    # Collapse users with identical counts into one weighted point to reduce the k-means input.
    distinct_points = (
        users.groupBy(*BEHAVIOUR_FEATURES).count().select("count", *scaled_features)
    )
    vectors = materialize(
        VectorAssembler(
            inputCols=list(BEHAVIOUR_FEATURES), outputCol="features"
        ).transform(distinct_points)
    )
    distances = F.array(
        *(
            sum(
                (feature - float(value)) ** 2
                for feature, value in zip(scaled_features, centroid)
            )
            for centroid in sorted(
                _fit_centroids(vectors, num_segments, seed, restarts), key=sum
            )
        )
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return users.withColumn("segment", nearest.cast("int"))


def compute_segment_centroids(clustered: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, converted from log scale back to counts."""
    centroid = [
        F.expm1(F.avg(F.log1p(name))).alias(name) for name in BEHAVIOUR_FEATURES
    ]
    return clustered.groupBy("segment").agg(F.count("*").alias("users"), *centroid)


def _fit_centroids(
    vectors: DataFrame, num_segments: int, seed: int, restarts: int
) -> list[Sequence[float]]:
    first_points = vectors.take(num_segments + 1)
    if len(first_points) <= num_segments:
        return [row.features.toArray() for row in first_points]

    def fit(attempt: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed + attempt, weightCol="count", tol=0.005
        ).fit(vectors)

    models = run_concurrently(
        vectors.sparkSession, *(partial(fit, n) for n in range(restarts))
    )
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _standardise_log_counts(users: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed count, or 0 for a constant feature."""
    log_counts = [F.log1p(name) for name in BEHAVIOUR_FEATURES]
    stats = users.agg(
        *(F.array(F.avg(col), F.sqrt(sample_variance(col))) for col in log_counts)
    ).first()
    return [
        ((col - mean) / stddev if stddev else F.lit(0.0)).alias(name)
        for name, col, (mean, stddev) in zip(BEHAVIOUR_FEATURES, log_counts, stats)
    ]
