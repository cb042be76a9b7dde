"""MinHash LSH banding and exact Jaccard similarity over the character shingles of lines."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from appgauge.llm.arrays import (
    SLICE_BYTES,
    code_points,
    slice_by_size,
    distinct,
    mix64,
    generate_odd_multipliers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    hash_windows,
)

_EMPTY = np.uint32(2**32 - 1)
_LINES_PER_BATCH = 2048


@dataclass(frozen=True)
class LineSimilarity:
    """Match lines whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are ``shingle`` characters long, and a shorter line is a single shingle. Two lines are
    a candidate pair if they match in all ``rows`` of any of the ``bands``. The defaults find 99.8%
    of pairs exactly at the threshold, and all but one in a million at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle: int = 7
    bands: int = 16
    rows: int = 5

    def band_keys(self, lines: pa.Array) -> pa.ListArray:
        """Hash each band of each line's signature."""
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(lines), 1))
        for start in range(0, len(lines), _LINES_PER_BATCH):
            batch_slice = slice(start, start + _LINES_PER_BATCH)
            signatures = self.signatures(lines[batch_slice].to_pylist())
            for row in range(self.rows):
                keys[batch_slice] = mix64(
                    keys[batch_slice] + signatures[:, row :: self.rows]
                )
        offsets = np.arange(len(lines) + 1) * self.bands
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))

    def signatures(self, lines: list[str]) -> np.ndarray:
        """Compute MinHash values, which two lines share with probability equal to their similarity.

        Uses the fast similarity sketch of Dahlgaard, Knudsen and Thorup (2017). Each round hashes a
        shingle to one slot instead of all, and only lines with empty slots enter the next round.
        """
        num_slots = self.bands * self.rows
        round_bits = (2 * num_slots).bit_length()
        shingles, counts = self._shingles(lines, np.uint32)
        active = np.arange(len(lines))
        sketch = np.full((len(lines), num_slots), _EMPTY)
        for round_index, multipliers in enumerate(
            generate_odd_multipliers(6 * num_slots, seed=1)
            .astype(np.uint32)
            .reshape(-1, 3)
        ):
            hashes = shingles * multipliers[0]
            hashes ^= hashes >> 15
            slot = (
                (hashes * multipliers[1] >> 16) * num_slots >> 16
                if round_index < num_slots
                else round_index - num_slots
            )
            # Values from later rounds are larger, so they can only fill empty slots.
            values = (
                hashes * multipliers[2] >> round_bits | round_index << 32 - round_bits
            )
            np.minimum.at(
                sketch.ravel(), np.repeat(active * num_slots, counts) + slot, values
            )
            has_empty_slots = sketch[active].max(axis=1) == _EMPTY
            if not has_empty_slots.any():
                break
            shingles = shingles[np.repeat(has_empty_slots, counts)]
            active = active[has_empty_slots]
            counts = counts[has_empty_slots]
        return sketch

    def alike(
        self, lines: list[str], probes: np.ndarray, groups: np.ndarray
    ) -> list[tuple]:
        """Return enough edges between ``groups`` to connect every probe to all lines similar to it.

        ``probes`` are indices into ``lines``, and ``groups`` holds each line's current group id.
        """
        shingles, counts = self._shingles(lines)
        codes, vocabulary = pd.factorize(shingles)
        line_shingle_pairs = distinct(lengths_to_parent_indices(counts) << 32 | codes)
        sizes = np.bincount(line_shingle_pairs >> 32)
        codes = line_shingle_pairs & 0xFFFFFFFF
        offsets = lengths_to_offsets(sizes)
        in_probe = np.zeros(len(vocabulary), np.int32)
        groups, edges = groups.copy(), []
        for probe in probes:
            probe_codes = codes[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_codes] = 1
            intersection_sizes = np.add.reduceat(
                in_probe.take(codes), offsets[:-1], dtype=np.int32
            )
            in_probe[probe_codes] = 0
            should_merge = self._reaches(
                intersection_sizes, sizes + sizes[probe] - intersection_sizes
            ) & (groups != groups[probe])
            for group in set(groups[should_merge].tolist()):
                edges.append((groups[probe], group))
                groups[groups == group] = groups[probe]
        return edges

    def pairs_alike(self, left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        """Return whether each element-wise pair of lines meets the similarity threshold."""
        results = []
        for batch_slice in slice_by_size(
            sum(pc.binary_length(a).to_numpy() for a in (left_lines, right_lines)),
            SLICE_BYTES,
        ):
            for left, right in zip(
                self._sets(left_lines[batch_slice]),
                self._sets(right_lines[batch_slice]),
            ):
                intersection_size = np.count_nonzero(
                    left.take(left.searchsorted(right), mode="clip") == right
                )
                results.append(
                    self._reaches(
                        intersection_size, len(left) + len(right) - intersection_size
                    )
                )
        return pa.array(results, pa.bool_())

    def _reaches(
        self, intersection_size: np.ndarray | int, union_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return intersection_size / union_size >= self.threshold

    def _sets(self, lines: pa.Array) -> Iterator[np.ndarray]:
        shingles, counts = self._shingles(lines.to_pylist())
        return (
            distinct(shingles[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        )

    def _shingles(
        self, lines: list[str], dtype: type = np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and the shingle count per line. Lines must not contain newlines."""
        codes, lengths = code_points([line.ljust(self.shingle, "\n") for line in lines])
        hashes = hash_windows(codes.astype(dtype, copy=False), self.shingle)
        within_line = np.ones(len(codes), bool)
        within_line[np.cumsum(lengths)[:, None] - np.arange(1, self.shingle)] = False
        return hashes[within_line[: len(hashes)]], lengths - self.shingle + 1
