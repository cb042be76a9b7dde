"""Benchmark decontamination using BM25 retrieval followed by n-gram overlap verification.

Benchmark items are indexed as entries of at most ``entry_words`` words. Documents are split into
passages of twice that length with 50% overlap, so a copied entry is fully contained in one passage.
Each passage is used as a query to retrieve all entries above a threshold. Each candidate item is
then verified by measuring how much of its question and answer appears verbatim in the document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.llm.arrays import (
    span_coverage_mask,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    hash_windows,
)
from appgauge.llm.bm25 import Bm25Index
from appgauge.llm.documents import (
    DOCUMENT_KEY,
    drop_rejected_documents,
    flat_map_documents,
    select_keyed_text,
    materialize_and_clean_shuffle,
    sanitize_text,
)
from appgauge.llm.words import NormalisedWords, extract_normalised_words
from appgauge.operators.joins import join_null_safe, union_all

_MATCH_METRICS = ("bm25_score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class MatchRules:
    """Contamination thresholds. Word matching ignores case, punctuation and whitespace.

    ``min_score`` is the fraction of an entry's BM25 self-score that a passage must reach. Overlap
    is the fraction of words covered by n-grams of length ``run_words`` shared with the document.
    The question, the answer or both combined must reach ``min_overlap``, with ``min_words`` covered
    in total, or the whole item if it is shorter. An answer, question or item shorter than
    ``run_words`` is indistinguishable from ordinary text, so it never triggers a match on its own.

    Each task's index covers at most about ``index_bytes`` of item text. A larger benchmark is
    hash-partitioned into several indexes, and the corpus is scanned once per index.
    """

    min_score: float = 0.4
    min_overlap: float = 0.6
    min_words: int = 10
    run_words: int = 5
    entry_words: int = 32
    index_bytes: int = 8 << 20


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    rules: MatchRules = MatchRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``item_id``, ``bm25_score`` and both overlaps per row and match.

    ``items`` has ``item_id``, ``question`` and ``answer``. Null text is empty, with overlap 0.
    """
    corpus = select_keyed_text(docs, id_column, text_column)
    id_type = items.schema["item_id"].dataType.simpleString()
    output_schema = ", ".join(
        [f"item_id {id_type}", *(f"{name} double" for name in _MATCH_METRICS)]
    )
    matchers = (
        _BenchmarkMatcher(shard, rules).matches
        for shard in _iter_item_shards(items, rules.index_bytes)
    )
    return union_all(
        *(
            materialize_and_clean_shuffle(
                flat_map_documents(corpus, matcher, output_schema)
            )
            for matcher in matchers
        )
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: MatchRules = MatchRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated``, sorted ``item_ids`` and maximum score and overlaps.

    Clean rows have no item ids and zero metrics. Null and empty texts are clean, as is every row if
    the benchmark is empty. An item with a null id flags rows but is omitted from ``item_ids``.
    Duplicate rows get the same result, and null ids are preserved. Other columns are ignored. Empty
    input returns no rows.
    """
    matches = (
        find_benchmark_matches(docs, items, rules, id_column, text_column)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            *(F.max(name).alias(name) for name in _MATCH_METRICS),
        )
    )
    doc_keys = select_keyed_text(docs, id_column, text_column).select(*DOCUMENT_KEY)
    return join_null_safe(doc_keys, matches, DOCUMENT_KEY, "left").select(
        F.col("id").alias(id_column),
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in _MATCH_METRICS),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: MatchRules = MatchRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving the rest unchanged."""
    matches = find_benchmark_matches(docs, items, rules, id_column, text_column)
    return drop_rejected_documents(docs, matches, id_column, text_column)


def _iter_item_shards(items: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items, measure their size and collect them in size-bounded shards."""
    text_columns = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    items = items.select("item_id", *text_columns).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat("question", "answer")) + 8)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / index_bytes)
    sort_keys = [(name, "ascending") for name in items.columns]
    for shard in range(num_shards):
        yield items.filter(
            F.pmod(F.xxhash64("*"), num_shards) == shard
        ).toArrow().sort_by(sort_keys)


class _BenchmarkMatcher:
    """Retrieves and verifies matches against one shard of benchmark items."""

    def __init__(self, items: pa.Table, rules: MatchRules):
        self._rules = rules
        self._item_ids = items["item_id"].combine_chunks()
        columns = (
            extract_normalised_words(items[name].to_pylist())
            for name in ("question", "answer")
        )
        self._parts = list(zip(*(column.per_text() for column in columns)))
        entries, self._item_of = [], []
        for item_idx, words in enumerate(map(np.concatenate, self._parts)):
            if len(words) >= rules.run_words:
                chunks = np.array_split(
                    words, math.ceil(len(words) / rules.entry_words)
                )
                entries += chunks
                self._item_of += [item_idx] * len(chunks)
        self._index = Bm25Index(entries) if entries else None

    def matches(self, batch: pa.RecordBatch) -> tuple[np.ndarray, list]:
        words = extract_normalised_words(batch["text"].to_pylist())
        offsets = lengths_to_offsets(words.counts)
        match_rows = []
        for text_idx, scores in self._retrieve(words).items():
            doc_ngrams = _Runs(words.hashes[offsets[text_idx] : offsets[text_idx + 1]])
            for item_idx, score in scores.items():
                if overlaps := self._verify(doc_ngrams, item_idx):
                    match_rows.append((text_idx, item_idx, score, *overlaps))
        text_indices, item_indices, *metrics = (
            np.array(match_rows).reshape(-1, 2 + len(_MATCH_METRICS)).T
        )
        return text_indices.astype(int), [
            self._item_ids.take(item_indices.astype(int)),
            *metrics,
        ]

    def _retrieve(self, words: NormalisedWords) -> dict[int, dict[int, float]]:
        """Return each text's candidate items with their best BM25 score across its passages."""
        best_scores: dict[int, dict[int, float]] = {}
        if self._index is None:
            return best_scores
        term_ids = self._index.term_codes(words.hashes)
        stride = self._rules.entry_words
        in_vocab = np.flatnonzero(term_ids >= 0)
        text_idx = lengths_to_parent_indices(words.counts)[in_vocab]
        chunk_idx = concat_ranges(0, words.counts)[in_vocab] // stride
        # Passage p of a text spans chunks p and p + 1.
        passage_counts = np.maximum((words.counts - 1) // stride, 1)
        passage_ids = (
            np.clip([chunk_idx - 1, chunk_idx], 0, passage_counts[text_idx] - 1)
            + lengths_to_offsets(passage_counts)[text_idx]
        )
        hits = self._index.search(
            passage_ids.ravel(), np.tile(term_ids[in_vocab], 2), self._rules.min_score
        )
        passage_to_text = lengths_to_parent_indices(passage_counts)
        for passage_id, entry_id, score in hits:
            scores = best_scores.setdefault(passage_to_text[passage_id], {})
            item_idx = self._item_of[entry_id]
            scores[item_idx] = max(score, scores.get(item_idx, 0.0))
        return best_scores

    def _verify(self, doc_ngrams: "_Runs", item_idx: int) -> list[float] | None:
        rules, fields = self._rules, self._parts[item_idx]
        counts = np.array(
            [(doc_ngrams.cover(field, rules.run_words), len(field)) for field in fields]
        )
        covered_counts, lengths = np.vstack([counts, counts.sum(axis=0)]).T
        overlaps = covered_counts / np.maximum(lengths, 1)
        meets_min_overlap = (overlaps >= rules.min_overlap) & (
            lengths >= rules.run_words
        )
        meets_min_words = covered_counts[-1] >= min(rules.min_words, lengths[-1])
        return (
            overlaps[:-1].tolist()
            if meets_min_words and meets_min_overlap.any()
            else None
        )


class _Runs:
    """The word n-gram hashes of one document, computed lazily and cached per n-gram length."""

    def __init__(self, words: np.ndarray):
        self._words, self._by_length = words, {}

    def cover(self, item_words: np.ndarray, ngram_size: int) -> int:
        """Count the words in ``item_words`` covered by an n-gram shared with the document."""
        if not (length := min(ngram_size, len(item_words))):
            return 0
        if length not in self._by_length:
            self._by_length[length] = np.sort(hash_windows(self._words, length))
        doc_hashes = self._by_length[length]
        item_hashes = hash_windows(item_words, length)
        is_shared = doc_hashes.searchsorted(
            item_hashes, "right"
        ) > doc_hashes.searchsorted(item_hashes)
        return int(
            span_coverage_mask(np.flatnonzero(is_shared), length, len(item_words)).sum()
        )
