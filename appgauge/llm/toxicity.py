"""Toxicity scoring with a classifier chain of one linear model per category.

Each model takes the predicted probabilities of earlier categories as extra features. Training uses
out-of-fold predictions for these features, so their weights reflect accuracy on unseen texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.llm.arrays import is_blank
from appgauge.llm.documents import make_text_udf, sanitize_text
from appgauge.llm.linear import (
    LinearModel,
    TextFeatures,
    sigmoid,
    extract_text_features,
)
from appgauge.llm.training import SampleLimits, sample_by_labels


@dataclass(frozen=True)
class ClassifierChain:
    models: dict[str, LinearModel]

    def probabilities(self, texts: pa.Array) -> pa.StructArray:
        features = extract_text_features(texts)
        predictions = []
        for model in self.models.values():
            predictions.append(sigmoid(model.logits(features)))
            features = features.with_measure(predictions[-1])
        return pa.StructArray.from_arrays(
            [p * ~is_blank(texts) for p in predictions], list(self.models)
        )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 5,
    limits: SampleLimits = SampleLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ClassifierChain:
    """Fit one model per category, in order, on a sample within ``limits``.

    ``categories`` names the 0/1 columns of ``labels``. A null label excludes the text from that
    category only, and labels with no matching document are ignored. A category with no labels
    predicts 0.5, which rejects nothing at the default threshold.
    """
    if not categories or num_folds < 2:
        raise ValueError("a chain needs at least one category and two folds")
    texts, targets = sample_by_labels(
        docs, labels, categories, limits, id_column, text_column
    )
    features = extract_text_features(texts)
    models = {}
    for category, target in zip(categories, targets.T):
        models[category] = LinearModel.fit(features, target)
        if category != categories[-1]:
            features = features.with_measure(
                predict_out_of_fold(features, target, num_folds)
            )
    return ClassifierChain(models)


def predict_out_of_fold(
    features: TextFeatures, target: np.ndarray, num_folds: int
) -> np.ndarray:
    """Predict each text's probability using a model fitted on the other folds."""
    fold_ids = np.arange(len(target)) % num_folds
    predictions = np.zeros(len(target))
    for held_out in (fold_ids == fold for fold in range(num_folds)):
        model = LinearModel.fit(features, np.where(held_out, np.nan, target))
        predictions[held_out] = sigmoid(model.logits(features))[held_out]
    return predictions


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_categories: Sequence[str] | None = None,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document's toxicity without a shuffle.

    Returns the id, ``is_toxic`` and one ``<category>_score`` per category for each row. A text is
    toxic if any of ``reject_categories`` (all categories by default) scores above ``threshold``.

    Null and blank texts score 0. Rows are scored independently and without truncation, so duplicate
    rows and null ids are preserved. Other columns are ignored, and empty input produces empty
    output.
    """
    scored_df = docs.select(
        id_column, _category_scores(chain, text_column).alias("scores")
    )
    return scored_df.select(
        id_column,
        _exceeds_threshold(
            F.col("scores"), reject_categories or chain.models, threshold
        ).alias("is_toxic"),
        *(
            F.col("scores")[category].alias(f"{category}_score")
            for category in chain.models
        ),
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_categories: Sequence[str] | None = None,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` flags as toxic and return the rest unchanged."""
    return docs.filter(
        ~_exceeds_threshold(
            _category_scores(chain, text_column),
            reject_categories or chain.models,
            threshold,
        )
    )


def _category_scores(chain: ClassifierChain, text_column: str) -> Column:
    fields = ", ".join(f"`{category}`: double" for category in chain.models)
    return make_text_udf(chain.probabilities, f"struct<{fields}>")(
        sanitize_text(text_column)
    )


def _exceeds_threshold(
    scores: Column, categories: Sequence[str], threshold: float
) -> Column:
    return (
        F.array_max(F.array(*(scores[category] for category in categories))) > threshold
    )
