"""Deterministic, size-limited stratified sampling of labelled texts for classifier training."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appgauge.llm.documents import sanitize_text

_MAX_CLASSES = 1_000
_OVERSAMPLING_FACTOR = 1.25


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the training sample collected to the driver, regardless of input size.

    Both limits are split equally across classes. Texts are deduplicated and never truncated. Any
    text larger than a tenth of its class's byte budget is skipped.
    """

    documents: int = 12_000
    text_bytes: int = 32 << 20


def sample_by_class(
    docs: DataFrame, label_column: str, limits: SampleLimits, text_column: str = "text"
) -> tuple[pa.Array, list[str]]:
    """Return a stratified sample of texts and their labels, skipping rows with a null label."""
    label = F.col(label_column).cast("string")
    labelled_df = docs.filter(label.isNotNull()).select(
        label.alias("stratum"), sanitize_text(text_column).alias("text")
    )
    sampled_df, num_classes = _sample_stratified(labelled_df, "text", limits)
    sample = _collect_sample(sampled_df, num_classes, limits)
    return sample["text"].combine_chunks(), sample["stratum"].to_pylist()


def sample_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limits: SampleLimits,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[pa.Array, np.ndarray]:
    """Return sampled texts and a target matrix with one column per category.

    Targets are 1, 0, or NaN for a null label. The sample is stratified by label combination. If an
    id has conflicting labels, the positive label takes precedence.
    """
    label_exprs = [
        F.max(F.col(name).cast("boolean").cast("int")).cast("string")
        for name in categories
    ]
    stratum = F.concat_ws(
        " ", *(F.coalesce(label_expr, F.lit("nan")) for label_expr in label_exprs)
    )
    corpus = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    labelled_ids = labels.groupBy(F.col(id_column).alias("id")).agg(
        stratum.alias("stratum")
    )
    labelled_ids = labelled_ids.filter(F.col("stratum").rlike("[01]")).join(
        corpus.select("id"), "id", "left_semi"
    )
    sampled_ids, num_classes = _sample_stratified(labelled_ids, "id", limits)
    # At most ``limits.documents`` ids are sampled, so they are small enough to broadcast.
    sample = _collect_sample(
        corpus.join(F.broadcast(sampled_ids), "id"), num_classes, limits
    )
    targets = np.array(
        [stratum.split() for stratum in sample["stratum"].to_pylist()], float
    )
    return sample["text"].combine_chunks(), targets.reshape(-1, len(categories))


def _sample_stratified(
    df: DataFrame, key: str, limits: SampleLimits
) -> tuple[DataFrame, int]:
    """Return the rows with the smallest ``key`` hashes in each stratum, and the number of strata.

    Each stratum is prefiltered to roughly its quota to avoid ranking a large window partition.
    """
    stratum_sizes = dict(
        df.groupBy("stratum").count().limit(_MAX_CLASSES + 1).collect()
    )
    if len(stratum_sizes) > min(_MAX_CLASSES, limits.documents):
        raise ValueError("there are too many distinct labels to sample each of them")
    if not stratum_sizes:
        return df.limit(0), 1
    quota = limits.documents // len(stratum_sizes)
    fractions = [_OVERSAMPLING_FACTOR * quota / size for size in stratum_sizes.values()]
    fraction = F.map_from_arrays(F.lit(list(stratum_sizes)), F.lit(fractions))[
        F.col("stratum")
    ]
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy(uniform_hash))
    ranked_df = df.filter(uniform_hash < fraction).distinct().withColumn("rank", rank)
    return ranked_df.filter(F.col("rank") <= quota), len(stratum_sizes)


def _collect_sample(df: DataFrame, num_classes: int, limits: SampleLimits) -> pa.Table:
    bytes_per_class = limits.text_bytes // num_classes
    text_size = F.octet_length("text")
    texts_df = (
        df.filter(text_size <= bytes_per_class // 10)
        .select("stratum", "text")
        .distinct()
    )
    stratum_window = Window.partitionBy("stratum").orderBy(F.xxhash64("text"))
    capped_df = texts_df.withColumn(
        "spent", F.sum(text_size).over(stratum_window)
    ).filter(F.col("spent") <= bytes_per_class)
    return capped_df.toArrow().sort_by(
        [("stratum", "ascending"), ("text", "ascending")]
    )
