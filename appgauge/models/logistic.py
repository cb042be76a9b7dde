"""Logistic regression that is fitted by MLlib and applied as a plain column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.numeric import ratio, total
from appgauge.operators.experiments.significance import mann_whitney
from appgauge.operators.joins import join_group_summary
from appgauge.parameters import Arms
from appgauge.workspace import materialize

# Task completion order only affects low-order digits, so rounding makes a fit reproducible.
_ROUNDING_DECIMALS = 6

_TYPICAL_AGE = 25


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def smoothed_log_odds(
    successes: Column, trials: Column, prior: float, strength: float
) -> Column:
    """Return the log-odds of a rate shrunk towards ``prior``; null counts fall back to the prior."""
    trials = F.coalesce(trials, F.lit(0))
    successes = F.least(F.coalesce(successes, F.lit(0)), trials)
    return F.log(
        (successes + strength * prior) / (trials - successes + strength * (1 - prior))
    )


def log_age() -> Column:
    """Return the log of ``age`` relative to a typical age, or 0 if it is null or out of range."""
    age = F.col("age")
    return F.when(age.between(10, 100), F.log(age / _TYPICAL_AGE)).otherwise(0.0)


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column | None = None,
) -> LogisticModel:
    """Fit a label between 0 and 1 on non-null features, with a light ridge penalty.

    Constant features are dropped. If none remain or the label is constant, return an intercept-only
    model that predicts the smoothed base rate.
    """
    training_data = materialize(
        examples.select(
            *(F.col(name).cast("double") for name in features),
            label.cast("double").alias("label"),
            (F.lit(1.0) if weight is None else weight).alias("weight"),
        )
    )
    variance_checks = F.struct(
        *((F.min(name) < F.max(name)).alias(name) for name in [*features, "label"])
    )
    row_count, positives, has_variance = training_data.agg(
        F.count("*"), total("label"), variance_checks
    ).first()
    input_cols = [name for name in features if has_variance[name]]
    if not input_cols or not has_variance["label"]:
        return LogisticModel(
            math.log((positives + 1) / (row_count - positives + 1)), {}
        )

    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1 / row_count, tol=1e-4
    )
    model = regression.fit(
        VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            training_data
        )
    )
    coefficients = (
        round(float(coef), _ROUNDING_DECIMALS) for coef in model.coefficients
    )
    return LogisticModel(
        round(model.intercept, _ROUNDING_DECIMALS), dict(zip(input_cols, coefficients))
    )


def evaluate_predictions(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of metrics comparing predicted probabilities with a boolean label.

    ROC AUC is exact: it is computed from the Mann-Whitney statistic over all pairs.
    """
    labelled = predictions.select(
        F.col(label_col).cast("int").alias("exp_group"), probability_col
    )
    rank_test = mann_whitney(labelled, probability_col, Arms(control=1, treatment=0))
    pair_count = F.col("n_control").cast("double") * F.col("n_treatment")
    calibration = labelled.agg(
        F.count("*").alias("examples"),
        F.avg("exp_group").alias("observed_rate"),
        F.avg(probability_col).alias("mean_probability"),
        F.avg((F.col(probability_col) - F.col("exp_group")) ** 2).alias("brier_score"),
    )
    return join_group_summary(
        calibration, rank_test.select(ratio("u", pair_count).alias("roc_auc"))
    )
