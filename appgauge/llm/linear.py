"""Logistic regression on binary bag-of-words features and dense style features.

Terms are words and stems, stored as 64-bit hashes. Only terms significantly associated with the
label get a weight, so long texts do not accumulate noise. Each term is scaled by its naive Bayes
log-ratio (Wang and Manning, 2012), which lets a rare but informative word have a large weight.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from appgauge.llm.arrays import (
    distinct,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_text_slices,
)
from appgauge.llm.words import NUM_CHARACTER_CLASSES, extract_normalised_words

_NUM_DENSE_FEATURES = NUM_CHARACTER_CLASSES + 3
_STEM_LENGTHS = (4, 6)
_MAX_TERMS = 5_000
# G-test critical value, exceeded by chance for about one term in ten thousand.
_MIN_G_STATISTIC = 15.0
_MAX_Z_SCORE = 6.0
_TERM_PENALTY = 2.0
_DENSE_FEATURE_PENALTY = 1.0


@dataclass(frozen=True)
class TextFeatures:
    """Sparse term occurrences and dense features for a batch of texts.

    Text ``rows[i]`` contains the term ``vocabulary[terms[i]]``. ``measures`` holds the dense
    features, one row per text.
    """

    vocabulary: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    measures: np.ndarray

    def with_measure(self, values: np.ndarray) -> "TextFeatures":
        return replace(self, measures=np.column_stack([self.measures, values]))


def extract_text_features(texts: pa.Array) -> TextFeatures:
    """Extract each text's distinct terms, character class distribution, length and lexical diversity."""
    parts = [
        _extract_slice_features(texts[row_slice])
        for row_slice in [*iter_text_slices(texts)] or [slice(0)]
    ]
    if len(parts) == 1:
        return parts[0]
    codes, vocabulary = pd.factorize(
        np.concatenate([part.vocabulary for part in parts])
    )
    term_mappings = np.split(
        codes.astype(np.int32),
        lengths_to_offsets([len(p.vocabulary) for p in parts])[1:],
    )
    row_offsets = lengths_to_offsets([len(part.measures) for part in parts]).tolist()
    return TextFeatures(
        vocabulary,
        np.concatenate(
            [part.rows + offset for part, offset in zip(parts, row_offsets)]
        ),
        np.concatenate(
            [mapping[part.terms] for part, mapping in zip(parts, term_mappings)]
        ),
        np.vstack([part.measures for part in parts]),
    )


@dataclass(frozen=True)
class LinearModel:
    terms: np.ndarray
    term_weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    measure_weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: TextFeatures, targets: np.ndarray) -> "LinearModel":
        """Fit on texts labelled 0 or 1, ignoring NaN targets. If none are labelled, all logits are 0."""
        is_labelled = ~np.isnan(targets)
        selected_terms, log_ratios = _select_informative_terms(features, targets)
        rows, columns = _find_term_occurrences(
            features, features.vocabulary[selected_terms]
        )
        num_dense = features.measures.shape[1]
        labelled_dense = (
            features.measures[is_labelled]
            if is_labelled.any()
            else np.zeros((1, num_dense))
        )
        mean = labelled_dense.mean(axis=0)
        std = labelled_dense.std(axis=0) + 0.02
        dense = np.column_stack(
            [_standardise(features.measures, mean, std), np.ones(len(is_labelled))]
        )
        block_sizes = [len(selected_terms), num_dense, 1]
        penalty = np.repeat([_TERM_PENALTY, _DENSE_FEATURE_PENALTY, 0.01], block_sizes)
        signs = np.where(targets == 1, 1.0, -1.0)

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            term_weights, dense_weights = np.split(weights, [len(selected_terms)])
            term_logits = np.bincount(
                rows, (term_weights * log_ratios)[columns], len(is_labelled)
            )
            margins = signs * (term_logits + dense @ dense_weights)
            errors = -signs * sigmoid(-margins) * is_labelled
            term_gradient = log_ratios * np.bincount(
                columns, errors[rows], len(selected_terms)
            )
            loss = np.logaddexp(0, -margins) @ is_labelled + penalty @ weights**2 / 2
            return loss, np.append(term_gradient, errors @ dense) + penalty * weights

        weights = _minimise_lbfgs(loss_and_gradient, np.zeros(len(penalty)))
        term_weights, measure_weights, (bias,) = np.split(
            weights, np.cumsum(block_sizes)[:-1]
        )
        terms = features.vocabulary[selected_terms]
        return cls(terms, term_weights * log_ratios, mean, std, measure_weights, bias)

    def logits(self, features: TextFeatures) -> np.ndarray:
        rows, columns = _find_term_occurrences(features, self.terms)
        term_logits = np.bincount(
            rows, self.term_weights[columns], len(features.measures)
        )
        dense = _standardise(features.measures, self.centre, self.spread)
        return term_logits + dense @ self.measure_weights + self.bias


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_slice_features(texts: pa.Array) -> TextFeatures:
    words = extract_normalised_words(texts.to_pylist(), _STEM_LENGTHS)
    codes, vocabulary = pd.factorize(np.concatenate([words.hashes, *words.stems]))
    row_bits = lengths_to_parent_indices(words.counts) << 32
    pairs_by_term_type = [
        distinct(row_bits | term_codes)
        for term_codes in np.split(codes, 1 + len(words.stems))
    ]
    pairs = np.concatenate(pairs_by_term_type)
    distinct_word_counts = np.bincount(
        pairs_by_term_type[0] >> 32, minlength=len(texts)
    )
    dense = [
        np.sqrt(words.kind_counts() / words.text_lengths[:, None]),
        np.log1p(words.counts),
        np.log(words.text_lengths / (1 + words.counts)),
        np.log(2 + distinct_word_counts) / np.log(2 + words.counts),
    ]
    rows = (pairs >> 32).astype(np.int32)
    terms = pairs.astype(np.int32)
    return TextFeatures(
        vocabulary, rows, terms, np.column_stack(dense).reshape(-1, _NUM_DENSE_FEATURES)
    )


def _standardise(values: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    return np.clip((values - mean) / std, -_MAX_Z_SCORE, _MAX_Z_SCORE)


def _find_term_occurrences(
    features: TextFeatures, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the index into ``terms`` for every occurrence of those terms."""
    columns = (
        pd.Index(terms)
        .get_indexer(features.vocabulary)
        .astype(np.int32)[features.terms]
    )
    return features.rows[columns >= 0], columns[columns >= 0]


def _select_informative_terms(
    features: TextFeatures, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select terms by G-test against the target and return their indices and smoothed log-ratios."""
    vocab_size = len(features.vocabulary)
    class_masks = [targets == 0, targets == 1]
    class_sizes = np.array([[mask.sum()] for mask in class_masks])
    terms_by_class = (features.terms[mask[features.rows]] for mask in class_masks)
    doc_freqs = np.array(
        [np.bincount(terms, minlength=vocab_size) for terms in terms_by_class]
    )
    frequent_terms = np.flatnonzero(doc_freqs.sum(axis=0) > 2)
    doc_freqs = doc_freqs[:, frequent_terms]

    def deviance(observed: np.ndarray) -> np.ndarray:
        expected = observed.sum(axis=0) * class_sizes / max(1, class_sizes.sum())
        return 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
            axis=0
        )

    g_statistics = deviance(doc_freqs) + deviance(class_sizes - doc_freqs)
    top_indices = np.argsort(-g_statistics, kind="stable")[:_MAX_TERMS]
    top_indices = top_indices[g_statistics[top_indices] >= _MIN_G_STATISTIC]
    rates = (doc_freqs[:, top_indices] + 0.5) / (class_sizes + 1)
    return frequent_terms[top_indices], np.log(rates[1] / rates[0])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective with L-BFGS, stopping when the loss converges."""
    loss, gradient = objective(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))

        while (trial := objective(point + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        if loss - trial[0] <= 1e-7 * max(1.0, loss):
            return point + direction
        history = [*history[-19:], (direction, trial[1] - gradient)]
        point, (loss, gradient) = point + direction, trial
