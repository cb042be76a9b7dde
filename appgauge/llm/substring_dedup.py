"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted into the set by
the same offset, smaller than the period. Anchors are the word n-grams that start at positions in
the cover. Any two identical windows therefore contain an identical anchor at the same offset, so
only the anchors (4 in 13 positions by default) are hashed and compared across the whole corpus.

1. Find duplicate anchors. A unique anchor cannot align two windows.
2. Expand each to the full windows around it. Up to 64 adjacent windows form a candidate span.
3. Find the first occurrence of each distinct span, then of each window within those spans.
4. Remove the candidate windows that are not first occurrences.

Anchors, spans and windows are never used as join keys. They are combined map-side before the
shuffle, so even a passage that appears in a third of the corpus causes no skew. Sets of positions
are encoded as 64-bit masks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.llm.arrays import (
    TextSegments,
    span_coverage_mask,
    split_batches_by_text_size,
    lengths_to_offsets,
    concat_ranges,
    flatten_struct_lists,
    hash_windows,
)
from appgauge.llm.documents import (
    DOCUMENT_KEY,
    flat_map_documents,
    select_keyed_text,
    materialize_and_clean_shuffle,
    join_collected_marks,
)
from appgauge.llm.shared_keys import find_rows_with_duplicate_keys
from appgauge.llm.words import hash_strings, split_on_whitespace
from appgauge.workspace import release_tables

_MAX_PERIOD = 40
_MASK_BITS = 64
# Low-end estimate of bytes per word, including the space. Only used to size the shards.
_WORD_BYTES = 5


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    period: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence of each.

    Returns the id, ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` for each row.
    ``kept_text`` is the remaining words joined by single spaces, and spans are half-open ranges of
    word positions.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of a sequence of ``window`` words that also starts earlier in the input: in a document
    with a smaller id, or earlier in the same document. Windows are compared by 128-bit hash.
    ``period`` must not exceed ``window`` and does not affect the result. A larger period produces
    fewer but shorter anchors, which match by chance more often.

    Null texts have no words, and nothing is removed from texts shorter than a window. Null ids sort
    first, and different texts with the same id are ordered by checksum. Identical rows do not count
    as repeats of each other. Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= period <= min(window, _MAX_PERIOD):
        raise ValueError(
            f"period must be between 1 and {min(window, _MAX_PERIOD)}, not {period}"
        )
    scheme = _AnchorScheme(window, period, find_difference_cover(period))
    corpus = select_keyed_text(docs, id_column, text_column)
    repeated_windows = _find_repeated_windows(
        _find_candidate_spans(corpus, scheme), scheme
    )
    spans_type = "array<struct<start: int, end: int>>"
    schema = (
        f"n_words long, n_removed long, removed_spans {spans_type}, kept_text string"
    )
    deduplicated_df = flat_map_documents(
        join_collected_marks(corpus, repeated_windows, "repeats"), scheme.cut, schema
    )
    return deduplicated_df.drop("checksum").withColumnRenamed("id", id_column)


def find_difference_cover(period: int) -> tuple[int, ...]:
    """Find a smallest set of residues whose differences cover every residue modulo ``period``."""
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


def _find_candidate_spans(corpus: DataFrame, scheme: "_AnchorScheme") -> DataFrame:
    """Materialize the candidate spans, each with its location, ``windows`` bitmask and text.

    Anchors reference their document by hash. A collision is harmless: it only produces extra
    candidates in both documents.
    """
    corpus = corpus.withColumn("holder", F.xxhash64(*DOCUMENT_KEY))
    estimated_words = (
        corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _WORD_BYTES
    duplicate_anchors = find_rows_with_duplicate_keys(
        corpus.select("holder", "text").sortWithinPartitions("holder"),
        scheme.anchors,
        "anchor long, holder long, offset int",
        estimated_words * len(scheme.cover) // scheme.period,
    )
    position = (F.col("block") * _MASK_BITS).alias("position")
    anchor_masks = materialize_and_clean_shuffle(
        _build_offset_bitmasks(duplicate_anchors, "holder").select(
            "holder", position, "mask"
        )
    )
    candidate_docs = join_collected_marks(
        corpus, anchor_masks, "shared_anchors", "inner", ["holder"]
    )
    spans = flat_map_documents(
        candidate_docs, scheme.extend, "position int, windows long, text string"
    )
    spans = materialize_and_clean_shuffle(spans)
    release_tables(anchor_masks)
    return spans


def _find_repeated_windows(spans: DataFrame, scheme: "_AnchorScheme") -> DataFrame:
    """Materialize a ``mask`` of each span's windows that also occur earlier, and release ``spans``.

    Distinct spans get increasing ids in corpus order, so a single offset can order any two windows.
    """
    location = F.struct(*DOCUMENT_KEY, "position").alias("place")
    distinct_spans = (
        spans.groupBy("text").agg(F.min(location).alias("place")).orderBy("place")
    )
    distinct_spans = materialize_and_clean_shuffle(
        distinct_spans.withColumn("block", F.monotonically_increasing_id())
    )
    first_windows = (
        distinct_spans.select("block", "text")
        .mapInArrow(scheme.windows, "high long, low long, offset long")
        .groupBy("high", "low")
        .agg(F.min("offset").alias("offset"))
    )
    first_window_masks = _build_offset_bitmasks(first_windows).join(
        distinct_spans.select("block", "place"), "block"
    )
    repeated_windows = materialize_and_clean_shuffle(
        spans.select(location, "windows")
        .distinct()
        .join(first_window_masks, "place", "left")
        .select("place.*", F.expr("windows & ~coalesce(mask, 0) AS mask"))
        .filter("mask != 0")
    )
    release_tables(spans, distinct_spans)
    return repeated_windows


def _build_offset_bitmasks(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each key's ``offset`` values into one ``mask`` per ``block`` of 64 offsets."""
    block = f"offset DIV {_MASK_BITS}"
    bit = f"shiftleft(1L, int(offset % {_MASK_BITS}))"
    return df.groupBy(*keys, F.expr(block).alias("block")).agg(
        F.expr(f"bit_or({bit}) AS mask")
    )


def _decode_word_masks(words: TextSegments, masks: pa.ListArray) -> np.ndarray:
    """Decode each document's list of ``(position, mask)`` pairs into word indices."""
    document, position, mask = flatten_struct_lists(masks)
    bits = np.unpackbits(mask.view(np.uint8), bitorder="little")
    block, bit = np.divmod(np.flatnonzero(bits), _MASK_BITS)
    document = document[block]
    position = position[block] + bit
    return words.index(document, position)[position < words.counts[document]]


def _words(batch: pa.RecordBatch) -> TextSegments:
    return TextSegments(*split_on_whitespace(batch["text"].cast(pa.string())))


@dataclass(frozen=True)
class _AnchorScheme:
    window: int
    period: int
    cover: tuple[int, ...]

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the hash and location of each anchor.

        Anchors use the maximum length that fits in a window at every offset below the period.
        """
        anchor_length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), self.cover)
        for batch in split_batches_by_text_size(batches):
            words = _words(batch)
            starts = in_cover[words.position % self.period] & (
                words.remaining >= anchor_length
            )
            starts = np.flatnonzero(starts)
            hashes = hash_windows(
                hash_strings(words.values), anchor_length, starts
            ).view(np.int64)
            doc_hashes = batch["holder"].take(words.document[starts])
            columns = {
                "anchor": hashes,
                "holder": doc_hashes,
                "offset": words.position[starts],
            }
            yield pa.record_batch(columns)

    def extend(self, batch: pa.RecordBatch) -> tuple[np.ndarray, list]:
        """Build spans from full windows that start less than a period before a duplicate anchor."""
        words = _words(batch)
        anchors = _decode_word_masks(words, batch["shared_anchors"])
        near_anchor = span_coverage_mask(
            anchors - self.period + 1, self.period, len(words.values)
        )
        starts, ends = map(
            np.flatnonzero,
            words.run_ends(near_anchor & (words.remaining >= self.window)),
        )
        spans_per_run = (ends - starts) // _MASK_BITS + 1
        starts = (
            np.repeat(starts, spans_per_run)
            + concat_ranges(0, spans_per_run) * _MASK_BITS
        )
        window_counts = np.minimum(
            np.repeat(ends, spans_per_run) - starts + 1, _MASK_BITS
        )
        masks = ~np.uint64(0) >> (_MASK_BITS - window_counts).astype(np.uint64)
        lengths = window_counts + self.window - 1
        span_words = words.values.take(concat_ranges(starts, lengths))
        texts = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), span_words), " "
        )
        return words.document[starts], [
            words.position[starts],
            masks.view(np.int64),
            texts,
        ]

    def windows(
        self, span_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(span_batches):
            words = _words(batch)
            starts = np.flatnonzero(words.remaining >= self.window)
            hashes = hash_strings(words.values)
            high, low = (
                hash_windows(hashes, self.window, starts, seed) for seed in (1, 2)
            )
            blocks = batch["block"].to_numpy()[words.document[starts]]
            offsets = blocks * _MASK_BITS + words.position[starts]
            columns = {
                "high": high.view(np.int64),
                "low": low.view(np.int64),
                "offset": offsets,
            }
            yield pa.record_batch(columns)

    def cut(self, batch: pa.RecordBatch) -> tuple[np.ndarray, list]:
        words = _words(batch)
        is_removed = span_coverage_mask(
            _decode_word_masks(words, batch["repeats"]), self.window, len(words.values)
        )
        is_span_start, is_span_end = words.run_ends(is_removed)
        bounds = [words.position[is_span_start], words.position[is_span_end] + 1]
        spans = words.per_document(
            is_span_start, pa.StructArray.from_arrays(bounds, ["start", "end"])
        )
        columns = [
            words.counts,
            words.count(is_removed),
            spans,
            words.joined(~is_removed, " "),
        ]
        return np.arange(len(batch)), columns
