"""Predict the probability that a user likes a post they are shown."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import is_like, is_view
from appgauge.functions.numeric import total
from appgauge.models.logistic import fit_logistic, log_age, smoothed_log_odds
from appgauge.operators.joins import hot_keys, join_lookup
from appgauge.workspace import materialize_as_table

# Smoothing pseudo-counts: views at the overall like rate added to each user's and post's history.
_SHRINKAGE = {"user_id": 20, "post_id": 40}


def predict_likes(
    feed: DataFrame, holdout_start: date, training_days: int = 7
) -> DataFrame:
    """Return ``like_probability`` and the label ``liked`` per user and post viewed in the holdout.

    The features are the user's and the post's historical like rates and the viewer's age. The
    model is trained on the last ``training_days`` before ``holdout_start``, using rates from before
    that window to avoid target leakage.
    """
    events = feed.filter(F.col("post_id").isNotNull() & (is_view() | is_like()))
    period_starts = {
        "training": holdout_start - timedelta(training_days),
        "scoring": holdout_start,
    }
    impressions = materialize_as_table(_build_impressions(events, period_starts))

    examples = impressions.withColumn("log_age", log_age())
    for key, strength in _SHRINKAGE.items():
        prior_counts = materialize_as_table(
            _aggregate_prior_counts(events, key, period_starts)
        )
        likes, views = prior_counts.agg(
            total("scoring.likes"), total("scoring.views")
        ).first()
        overall_rate = (min(likes, views) + 1) / (views + 2)
        counts = F.when(F.col("held_out"), F.col("scoring")).otherwise(
            F.col("training")
        )
        examples = (
            join_lookup(examples, prior_counts, key, "left", hot_keys(impressions, key))
            .withColumn(
                f"{key}_odds",
                smoothed_log_odds(counts.likes, counts.views, overall_rate, strength),
            )
            .drop(*period_starts)
        )

    features = ["log_age", *(f"{key}_odds" for key in _SHRINKAGE)]
    model = fit_logistic(examples.filter(~F.col("held_out")), features, F.col("liked"))
    return examples.filter("held_out").select(
        "user_id", "post_id", "liked", model.probability().alias("like_probability")
    )


def _build_impressions(events: DataFrame, period_starts: dict[str, date]) -> DataFrame:
    """Return one row per period, user and viewed post. Age is read from views, never from likes."""
    event_date = F.col("event_date")
    return (
        events.filter(event_date >= period_starts["training"])
        .groupBy(
            "user_id",
            "post_id",
            (event_date >= period_starts["scoring"]).alias("held_out"),
        )
        .agg(
            F.bool_or(is_view()).alias("viewed"),
            F.bool_or(is_like()).alias("liked"),
            F.max(F.when(is_view(), F.col("age"))).alias("age"),
        )
        .filter("viewed")
        .drop("viewed")
    )


def _aggregate_prior_counts(
    events: DataFrame, key: str, period_starts: dict[str, date]
) -> DataFrame:
    """Count each user's or post's likes and views before the start of each period."""
    event_date = F.col("event_date")
    period_counts = [
        F.struct(
            F.count_if((event_date < start) & is_like()).alias("likes"),
            F.count_if((event_date < start) & is_view()).alias("views"),
        ).alias(period)
        for period, start in period_starts.items()
    ]
    return (
        events.filter(event_date < period_starts["scoring"])
        .groupBy(key)
        .agg(*period_counts)
    )
