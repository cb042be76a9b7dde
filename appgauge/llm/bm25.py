"""A BM25 inverted index with threshold retrieval by block-max WAND (Ding and Suel, 2011).

Weights are normalised by each entry's self-score, so one threshold works for entries of any length.
All posting lists are split into blocks at the same entry ids. A query's upper bound for a block is
then a single sum, vectorized across queries, and cursors scan only the blocks whose bound reaches
the threshold. Pruning never drops an entry that reaches the threshold.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from appgauge.llm.arrays import (
    slice_by_size,
    distinct,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)

_COMMON_TERMS = 256
_MAX_BOUNDS_PER_BATCH = 1 << 20
# Pruning is relaxed by this tolerance so that rounding errors cannot drop a result.
_SCORE_TOLERANCE = 1e-4


class Bm25Index:
    """An inverted index over entries, each a non-empty array of term hashes."""

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        block_size: int = 4,
        k1: float = 1.2,
        b: float = 0.75,
    ):
        lengths = np.array([len(entry) for entry in entries])
        codes, vocabulary = pd.factorize(np.concatenate(entries))
        postings, term_freq = np.unique(
            codes * len(entries) + lengths_to_parent_indices(lengths),
            return_counts=True,
        )
        term_ids, self._entry = np.divmod(postings, len(entries))
        doc_freq = np.bincount(term_ids)
        idf = np.log1p((len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = k1 * (1 - b + b * lengths / lengths.mean())
        weights = (
            idf[term_ids]
            * term_freq
            * (k1 + 1)
            / (term_freq + length_norm[self._entry])
        )
        self._weight = weights / np.bincount(self._entry, weights)[self._entry]
        self._vocabulary = pd.Index(vocabulary)

        # A segment holds one term's postings within one block.
        self._blocks = -(-len(entries) // block_size)
        keys = term_ids * self._blocks + self._entry // block_size
        starts = find_run_starts(keys)
        self._segment_keys = keys[starts]
        self._segment_offsets = np.append(starts, len(keys))
        self._segment_max = np.maximum.reduceat(self._weight, starts)
        self._term_offsets = lengths_to_offsets(np.bincount(term_ids[starts]))

        # Common terms occur in most blocks, so their maxima are also stored as a dense matrix.
        common_terms = np.argsort(-doc_freq, kind="stable")[:_COMMON_TERMS]
        self._dense_row = np.full(len(vocabulary), -1)
        self._dense_row[common_terms] = np.arange(len(common_terms))
        maxima = self._sum_maxima(
            np.arange(len(common_terms)), common_terms, len(common_terms)
        )
        self._dense_maxima = maxima.astype(np.float32)

    def term_codes(self, hashes: np.ndarray) -> np.ndarray:
        """Map term hashes to term ids, with -1 for out-of-vocabulary terms."""
        return self._vocabulary.get_indexer(hashes)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query_id, entry_id, score)`` with a score of at least ``threshold``.

        The inputs are parallel arrays: query ``query_ids[i]`` contains term ``term_ids[i]``.
        """
        pairs = distinct(query_ids << 32 | term_ids)
        query_ids = pairs >> 32
        term_ids = pairs & 0xFFFFFFFF
        query_lengths = np.bincount(query_ids)
        offsets = lengths_to_offsets(query_lengths)
        for batch in slice_by_size(
            np.full(len(query_lengths), self._blocks + _COMMON_TERMS),
            _MAX_BOUNDS_PER_BATCH,
        ):
            pair_slice = slice(offsets[batch.start], offsets[batch.stop])
            bounds = self._bounds(
                query_ids[pair_slice] - batch.start,
                term_ids[pair_slice],
                batch.stop - batch.start,
            )
            for row, block in zip(*np.nonzero(bounds >= threshold - _SCORE_TOLERANCE)):
                query_id = batch.start + row
                cursors = self._cursors(
                    term_ids[offsets[query_id] : offsets[query_id + 1]], block
                )
                yield from ((query_id, *hit) for hit in self._wand(cursors, threshold))

    def _bounds(
        self, query_ids: np.ndarray, term_ids: np.ndarray, num_queries: int
    ) -> np.ndarray:
        """Compute the score upper bound per query and block by summing the terms' block maxima."""
        dense_rows = self._dense_row[term_ids]
        is_common = dense_rows >= 0
        query_term_matrix = np.zeros((num_queries, len(self._dense_maxima)), np.float32)
        query_term_matrix[query_ids[is_common], dense_rows[is_common]] = 1
        rare_term_bounds = self._sum_maxima(
            query_ids[~is_common], term_ids[~is_common], num_queries
        )
        return query_term_matrix @ self._dense_maxima + rare_term_bounds

    def _sum_maxima(
        self, query_ids: np.ndarray, term_ids: np.ndarray, num_queries: int
    ) -> np.ndarray:
        counts = self._term_offsets[term_ids + 1] - self._term_offsets[term_ids]
        segments = concat_ranges(self._term_offsets[term_ids], counts)
        flat_indices = (
            np.repeat((query_ids - term_ids) * self._blocks, counts)
            + self._segment_keys[segments]
        )
        sums = np.bincount(
            flat_indices, self._segment_max[segments], num_queries * self._blocks
        )
        return sums.reshape(num_queries, self._blocks)

    def _cursors(
        self, term_ids: np.ndarray, block: int
    ) -> list[tuple[int, float, int, int]]:
        """Return ``(entry_id, block_max, pos, end)`` for each term with postings in the block."""
        keys = term_ids * self._blocks + block
        segments = self._segment_keys.searchsorted(keys)
        segments = segments[self._segment_keys.take(segments, mode="clip") == keys]
        starts = self._segment_offsets[segments]
        ends = self._segment_offsets[segments + 1]
        fields = (self._entry[starts], self._segment_max[segments], starts, ends)
        return list(zip(*(field.tolist() for field in fields)))

    def _wand(
        self, cursors: list[tuple], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run WAND: advance the cursors to each pivot entry and score it once they align."""
        entry_ids = self._entry.data
        weights = self._weight.data
        while True:
            cursors.sort()
            bound = _SCORE_TOLERANCE
            for pivot, block_max, _, _ in cursors:
                if (bound := bound + block_max) >= threshold:
                    break
            else:
                return
            if cursors[0][0] == pivot:
                score = sum(
                    weights[pos] for entry_id, _, pos, _ in cursors if entry_id == pivot
                )
                if score >= threshold:
                    yield pivot, score
                pivot += 1
            next_cursors = []
            for _, block_max, pos, end in cursors:
                while pos < end and entry_ids[pos] < pivot:
                    pos += 1
                if pos < end:
                    next_cursors.append((entry_ids[pos], block_max, pos, end))
            cursors = next_cursors
