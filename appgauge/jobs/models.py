"""Model training jobs that write predictions and their evaluation on held-out data."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.concurrency import run_concurrently
from appgauge.models import churn, clusters, likes, recommendations, uplift
from appgauge.models.logistic import evaluate_predictions
from appgauge.operators.joins import union_all
from appgauge.parameters import Arms, Period
from appgauge.sources.sinks import publish
from appgauge.sources.tables import Sources
from appgauge.workspace import materialize_as_table, scratch_scope


def score_churn(sources: Sources, output: str, week_end: date) -> DataFrame:
    """Predict which of the week's active feed users will churn the following week."""
    predictions = churn.predict_churn(*sources.events(), week_end)
    scored = publish(predictions, output, "churn_predictions")
    publish(
        evaluate_predictions(scored, "gone", "gone_probability"),
        output,
        "churn_quality",
    )
    return scored


@scratch_scope()
def score_likes(sources: Sources, output: str, held_out_from: date) -> DataFrame:
    """Predict the like probability of posts viewed on or after ``held_out_from``."""
    scored = publish(
        likes.predict_likes(sources.feed(), held_out_from), output, "like_predictions"
    )
    publish(
        evaluate_predictions(scored, "liked", "like_probability"),
        output,
        "like_quality",
    )
    return scored


def score_treatment_response(
    sources: Sources, output: str, period: Period, arms: Arms, seed: int
) -> DataFrame:
    """Predict per-user treatment response, suppressing labels that fail holdout validation."""
    return _validate_and_publish_predictions(
        uplift.predict_response(*sources.events(), period, arms, seed), output, arms
    )


def score_retest_response(
    sources: Sources, output: str, period: Period, arms: Arms, seed: int
) -> DataFrame:
    """Predict per-user treatment response for the separately logged ranking retest."""
    predictions = uplift.predict_response(
        *sources.events(), period, arms, seed, sources.retest()
    )
    return _validate_and_publish_predictions(predictions, output, arms)


@scratch_scope()
def recommend_posts(
    sources: Sources, output: str, as_of: date, places: int = 10
) -> DataFrame:
    """Recommend posts from likes before ``as_of`` and compare the hit rate with two baselines.

    Hyperparameters are tuned on the previous day, with results stored in ``recommendation_tuning``.
    """
    # Co-locate each user's likes so that downstream aggregations shuffle one row per user.
    rebalanced = recommendations.deduplicate_likes(sources.feed()).hint(
        "rebalance", "user_id"
    )
    user_likes = materialize_as_table(rebalanced.sortWithinPartitions("user_id"))
    settings, tuning_results = recommendations.fit_settings(
        user_likes, as_of - timedelta(1), places
    )
    recommenders = {
        "similar_posts": partial(
            recommendations.recommend_similar_posts, settings=settings
        ),
        "fresh_posts": partial(
            recommendations.recommend_popular_posts, decay=settings.decay
        ),
        "popular_posts": recommendations.recommend_popular_posts,
    }

    def publish_recommendations(name: str) -> DataFrame:
        return publish(recommenders[name](user_likes, as_of, places), output, name)

    def compute_hit_rate(df: DataFrame, name: str) -> DataFrame:
        return recommendations.hit_rate(df, user_likes, as_of).select(
            F.lit(name).alias("list"), "*"
        )

    tables = run_concurrently(
        sources.spark,
        *(partial(publish_recommendations, name) for name in recommenders)
    )
    publish(
        union_all(*map(compute_hit_rate, tables, recommenders)),
        output,
        "recommendation_quality",
    )
    publish(tuning_results, output, "recommendation_tuning")
    return tables[0]


def segment_users(
    sources: Sources, output: str, seed: int, segments: int = 5
) -> DataFrame:
    """Cluster users by behaviour and write the segment assignments and centroids."""
    clustered = clusters.cluster_users_by_behaviour(*sources.events(), seed, segments)
    user_segments = publish(clustered, output, "user_segments")
    publish(
        clusters.compute_segment_centroids(user_segments), output, "segment_centres"
    )
    return user_segments


def _validate_and_publish_predictions(
    predictions: DataFrame, output: str, arms: Arms
) -> DataFrame:
    validation = publish(
        uplift.validate_predicted_response(predictions, arms),
        output,
        "response_quality",
    )
    confirmed_labels = [
        row.response for row in validation.filter("confirmed").collect()
    ]
    is_confirmed = F.col("response").isin(confirmed_labels)
    response = F.when(is_confirmed, F.col("response")).otherwise("undetermined")
    labelled = predictions.withColumns(
        {"response": response, "confirmed": is_confirmed}
    )
    return publish(labelled, output, "response_predictions")
