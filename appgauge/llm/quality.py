"""Document quality scoring with hierarchical empirical Bayes priors per host and path.

A classifier produces a log-likelihood ratio for each text. The ratio updates a prior: the rate of
good documents under the same path, shrunk towards the host's rate, which is in turn shrunk towards
the corpus rate. Shrinkage at each level is estimated from the variance between its groups. Host
and path priors use leave-one-out statistics to avoid double-counting a document's evidence.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.numeric import as_column
from appgauge.llm.arrays import is_blank
from appgauge.llm.documents import (
    find_hot_keys,
    materialize_and_clean_shuffle,
    make_text_udf,
    sanitize_text,
)
from appgauge.llm.linear import LinearModel, extract_text_features
from appgauge.llm.training import SampleLimits, sample_by_labels
from appgauge.operators.joins import join_lookup

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_RANGE = (1.0, 1e12)


@dataclass(frozen=True)
class QualityClassifier:
    model: LinearModel
    sample_log_odds: float
    base_log_odds: float

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return each text's log-likelihood ratio (good vs. bad), or null if the text is blank."""
        log_ratios = (
            self.model.logits(extract_text_features(texts)) - self.sample_log_odds
        )
        return pa.array(log_ratios, mask=is_blank(texts))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    limits: SampleLimits = SampleLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityClassifier:
    """Fit a classifier on documents labelled 1 (good) or 0 (bad), sampled within ``limits``.

    Null labels are skipped. If there are no labels, the classifier gives every text evidence 0.
    """
    texts, targets = sample_by_labels(
        docs, labels, [label_column], limits, id_column, text_column
    )
    is_good = F.col(label_column).cast("boolean")
    return QualityClassifier(
        LinearModel.fit(extract_text_features(texts), targets[:, 0]),
        sample_log_odds=_log_odds(np.sum(targets == 1), np.sum(targets == 0)),
        base_log_odds=_log_odds(
            *labels.agg(F.count_if(is_good), F.count_if(~is_good)).first()
        ),
    )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's lowercase host (without ``www.``) and top-level directory.

    Both are null for a malformed URL.
    """
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document's quality from its text, host and path.

    Returns the id, ``kept``, ``quality``, ``evidence``, ``host_quality`` and ``path_quality`` for
    each row. ``quality`` is the posterior probability that the document is good, and ``kept`` is
    true when it is at least ``threshold``.

    Null and blank texts get null evidence and quality 0, and do not affect site statistics. Rows
    with a null host use the corpus prior; a null path is treated as a separate path of its host.
    Duplicate rows and null ids are treated like any other row. Other columns are ignored, and empty
    input produces empty output.
    """
    evidence = make_text_udf(classifier.evidence, "double")(sanitize_text(text_column))
    site_columns = (as_column(part).cast("string") for part in (host, path))
    scored_df = docs.select(id_column, *site_columns, evidence).toDF(
        "id", "host", "path", "evidence"
    )
    return with_site_posteriors(scored_df, classifier.base_log_odds).select(
        F.col("id").alias(id_column),
        (F.col("quality") >= threshold).alias("kept"),
        *("quality", "evidence", "host_quality", "path_quality"),
    )


def with_site_posteriors(scored_df: DataFrame, base_log_odds: float = 0.0) -> DataFrame:
    """Add document, host and path posteriors to a DataFrame with ``host, path, evidence``."""
    docs = materialize_and_clean_shuffle(
        scored_df.withColumn("site", F.to_json(F.struct("host", "path"))).withColumn(
            "share", _sigmoid(F.col("evidence") + base_log_odds)
        )
    )
    path_stats = materialize_and_clean_shuffle(
        docs.groupBy("site", "host").agg(
            F.count("share").cast("double").alias("path_size"),
            F.coalesce(F.sum("share"), F.lit(0.0)).alias("path_good"),
            F.sum(F.col("share") ** 2).alias("squares"),
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_size").alias("host_size"), F.sum("path_good").alias("host_good")
    )
    corpus_rate, host_strength, path_strength = _estimate_hyperparameters(path_stats)

    def shrink_to_prior(
        good_expr: str, size_expr: str, prior: Column | float, strength: float
    ) -> Column:
        posterior = (F.expr(good_expr) + strength * prior) / (
            F.expr(size_expr) + strength
        )
        return F.coalesce(
            F.when(F.col("host").isNotNull(), posterior), F.lit(corpus_rate)
        )

    path_prior = shrink_to_prior(
        "host_good - path_good", "host_size - path_size", corpus_rate, host_strength
    )
    prior = shrink_to_prior(
        "path_good - share", "path_size - 1", path_prior, path_strength
    )
    prior = F.least(F.greatest(prior, F.lit(1e-9)), F.lit(1 - 1e-9))
    quality = _sigmoid(F.col("evidence") + F.log(prior / (1 - prior)))

    site_stats = join_lookup(
        path_stats, host_stats, "host", "left", find_hot_keys(path_stats, "host")
    ).drop("host")
    return join_lookup(
        docs, site_stats, "site", "left", find_hot_keys(docs, "site")
    ).select(
        *scored_df.columns,
        F.coalesce(quality, F.lit(0.0)).alias("quality"),
        shrink_to_prior("host_good", "host_size", corpus_rate, host_strength).alias(
            "host_quality"
        ),
        shrink_to_prior("path_good", "path_size", path_prior, path_strength).alias(
            "path_quality"
        ),
    )


def _estimate_hyperparameters(path_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus rate of good documents and the host and path prior strengths.

    Each strength is the within-path variance divided by the between-group variance at that level.
    Variances are method-of-moments estimates from an unbalanced nested ANOVA.
    """
    host_stats = (
        path_stats.filter("path_size > 0")
        .groupBy("host")
        .agg(
            F.count("*").alias("paths"),
            F.expr("sum(path_size) AS size"),
            F.expr("sum(path_good) AS good"),
            F.expr("sum(squares) AS squares"),
            F.expr("sum(path_good * path_good / path_size) AS by_path"),
            F.expr("sum(path_size * path_size) AS path_pairs"),
        )
    )
    totals_df = host_stats.filter("host IS NOT NULL").selectExpr(
        "count(*) AS hosts",
        *(f"sum({name}) AS {name}" for name in host_stats.columns[1:]),
        "sum(good * good / size) AS by_host",
        "sum(size * size) AS host_pairs",
        "sum(path_pairs / size) AS usual_paths",
    )
    corpus_size, corpus_good = host_stats.agg(F.sum("size"), F.sum("good")).first()
    corpus_rate = ((corpus_good or 0) + 0.5) / ((corpus_size or 0) + 1)
    totals = totals_df.first()
    if not totals.hosts or totals.size == totals.paths:
        within_var = corpus_rate * (1 - corpus_rate)
    else:
        within_var = (totals.squares - totals.by_path) / (totals.size - totals.paths)

    between_path_var = between_host_var = 0.0
    if totals.hosts and totals.paths > totals.hosts:
        excess = (
            totals.by_path - totals.by_host - (totals.paths - totals.hosts) * within_var
        )
        between_path_var = max(0.0, excess / (totals.size - totals.usual_paths))
    if totals.hosts > 1:
        excess = (
            totals.by_host
            - totals.good**2 / totals.size
            - (totals.hosts - 1) * within_var
        )
        excess -= (
            totals.usual_paths - totals.path_pairs / totals.size
        ) * between_path_var
        between_host_var = excess / (totals.size - totals.host_pairs / totals.size)

    def prior_strength(between_var: float) -> float:
        return float(
            np.clip(
                within_var / between_var if between_var > 0 else math.inf,
                *_PRIOR_STRENGTH_RANGE,
            )
        )

    return (
        corpus_rate,
        prior_strength(between_host_var),
        prior_strength(between_path_var),
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _log_odds(num_good: int, num_bad: int) -> float:
    return math.log((num_good + 0.5) / (num_bad + 0.5))
