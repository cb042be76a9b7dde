"""Uplift modeling: predict which users respond positively or negatively to a treatment."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import action_counts, ctr
from appgauge.functions.hashing import seeded_hash
from appgauge.functions.numeric import max_columns
from appgauge.models.logistic import (
    LogisticModel,
    fit_logistic,
    log_age,
    smoothed_log_odds,
)
from appgauge.operators.activity import aggregate_app_usage
from appgauge.operators.experiments.significance import (
    SIGNIFICANCE_LEVEL,
    arm_moments,
    welch_from_moments,
)
from appgauge.operators.experiments.units import UNIT_KEY, filter_experiment_events
from appgauge.parameters import Arms, Period
from appgauge.workspace import materialize

# A unit with this many views gets half the sample weight of one whose CTR is known exactly.
_HALF_WEIGHT_VIEWS = 20
_TYPICAL_CTR = 0.2


def predict_response(
    feed: DataFrame,
    messages: DataFrame,
    period: Period,
    arms: Arms,
    seed: int,
    experiment_feed: DataFrame | None = None,
) -> DataFrame:
    """Predict each unit's CTR under both arms, the resulting ``uplift`` and its direction.

    Fits one model per arm (a T-learner) on user attributes and all pre-experiment activity.
    Users are randomly split into two folds, each scored by models trained on the other, so
    ``validate_predicted_response`` evaluates out-of-fold predictions. Pass ``experiment_feed``
    if the experiment's events were logged separately from ``feed``.
    """
    features = _feature_columns()
    fold = (seeded_hash(seed, "user_id") < 0).alias("half")
    events = filter_experiment_events(
        feed if experiment_feed is None else experiment_feed, period, arms
    )
    units = materialize(
        _build_units_with_history(events, feed, messages, period.start).select(
            *UNIT_KEY,
            "views",
            ctr(),
            fold,
            *(value.alias(name) for name, value in features.items()),
        )
    )

    def fit(condition: Column) -> LogisticModel:
        weight = (
            F.col("views") / (F.col("views") + _HALF_WEIGHT_VIEWS) * _HALF_WEIGHT_VIEWS
        )
        return fit_logistic(
            units.filter(condition), list(features), F.least("ctr", F.lit(1.0)), weight
        )

    in_first_fold = F.col("half")
    predictions = [
        F.when(in_first_fold, fit(in_arm & ~in_first_fold).probability())
        .otherwise(fit(in_arm & in_first_fold).probability())
        .alias(f"predicted_{arm}_ctr")
        for arm, in_arm in arms.sides().items()
    ]
    return (
        units.select(*UNIT_KEY, "views", "ctr", *predictions)
        .withColumn(
            "uplift", F.col("predicted_treatment_ctr") - F.col("predicted_control_ctr")
        )
        .withColumn("response", F.when(F.col("uplift") > 0, "helped").otherwise("hurt"))
    )


def validate_predicted_response(predictions: DataFrame, arms: Arms) -> DataFrame:
    """Compare the predicted and observed treatment effects for each ``response`` group.

    A response is ``confirmed`` if the observed effect is significant and has the predicted sign.
    """
    agg_exprs = [F.avg("uplift").alias("predicted_effect"), *arm_moments("ctr", arms)]
    effects = welch_from_moments(
        predictions.groupBy("response").agg(*agg_exprs)
    ).select(
        "response",
        "predicted_effect",
        "n_control",
        "n_treatment",
        (F.col("mean_treatment") - F.col("mean_control")).alias("observed_effect"),
        "p_value",
    )
    signs_match = F.col("predicted_effect") * F.col("observed_effect") > 0
    is_confirmed = (signs_match & (F.col("p_value") <= SIGNIFICANCE_LEVEL)).eqNullSafe(
        True
    )
    return effects.withColumn("confirmed", is_confirmed)


def _build_units_with_history(
    events: DataFrame, feed: DataFrame, messages: DataFrame, start_date: date
) -> DataFrame:
    is_pre_experiment = F.col("event_date") < start_date
    history = aggregate_app_usage(
        feed.filter(is_pre_experiment), messages.filter(is_pre_experiment), ["user_id"]
    ).select("user_id", F.struct("likes", "views", "messages_sent").alias("earlier"))
    return (
        events.groupBy(*UNIT_KEY)
        .agg(
            *action_counts(),
            *max_columns("gender", "age"),
            F.bool_or(F.col("os") == "iOS").alias("on_ios"),
            F.bool_or(F.col("source") == "ads").alias("from_ads"),
        )
        .filter(F.col("views") > 0)
        .join(history, "user_id", "left")
    )


def _feature_columns() -> dict[str, Column]:
    history = F.col("earlier")
    features = {
        "earlier_ctr": smoothed_log_odds(
            history.likes, history.views, _TYPICAL_CTR, _HALF_WEIGHT_VIEWS
        ),
        "earlier_views": F.log1p(history.views),
        "earlier_messages": F.log1p(history.messages_sent),
        "log_age": log_age(),
        "gender_one": F.col("gender") == 1,
        "on_ios": F.col("on_ios"),
        "from_ads": F.col("from_ads"),
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }
