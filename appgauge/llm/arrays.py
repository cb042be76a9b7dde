"""Ragged NumPy array helpers for vectorized processing of words and characters within a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that the per-character working arrays of a slice fit in a CPU core's cache.
SLICE_BYTES = 1 << 17

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: Sequence[int]) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def span_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true within any ``[start, start + width)`` span."""
    start_counts = np.bincount(np.clip(starts, 0, size), minlength=size + 1)
    end_counts = np.bincount(np.clip(starts + width, 0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([True], values[1:] != values[:-1]))[: len(values)]
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def slice_by_size(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield size-bounded slices of ``texts`` to keep per-character working arrays small."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def split_batches_by_text_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``iter_text_slices`` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``min_rows`` rows. The last one may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into their parent indices, followed by one array per field."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return [
        lengths_to_parent_indices(lengths),
        *(field.to_numpy() for field in lists.flatten().flatten()),
    ]


def is_blank(texts: pa.Array) -> np.ndarray:
    """Return a mask of the texts that are empty or contain only whitespace."""
    blank = pc.or_(pc.utf8_is_space(texts), pc.equal(pc.binary_length(texts), 0))
    return blank.to_numpy(zero_copy_only=False)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return codes, np.fromiter(map(len, texts), np.int64, len(texts))


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer to uint64 values. Each seed gives a different bijection."""
    mixed = values + np.uint64((seed + 1) * _GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def generate_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic, pseudorandom odd multipliers for multilinear hashing."""
    return mix64(np.arange(count, dtype=np.uint64), seed) | np.uint64(1)


def hash_windows(
    values: np.ndarray, width: int, starts: np.ndarray | None = None, seed: int = 0
) -> np.ndarray:
    """Hash windows of ``width`` unsigned values at ``starts`` (default: all), keeping the dtype."""
    size = max(0, len(values) - width + 1) if starts is None else len(starts)
    hashes = np.zeros(size, values.dtype)
    for offset, multiplier in enumerate(
        generate_odd_multipliers(width, seed).astype(values.dtype)
    ):
        hashes += multiplier * (
            values[offset : offset + size]
            if starts is None
            else values[offset:][starts]
        )
    return hashes


class TextSegments:
    """The flattened words or lines of a batch of documents, selected with boolean masks."""

    def __init__(self, values: pa.Array, counts: np.ndarray):
        self.values = values
        self.counts = counts.astype(np.int64)
        self.document = lengths_to_parent_indices(counts)
        self.position = concat_ranges(0, counts).astype(np.int32)
        self.remaining = self.counts[self.document] - self.position

    def index(self, document: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Convert (document, position) pairs to flat indices into ``values``."""
        return lengths_to_offsets(self.counts)[document] + position

    def run_ends(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the first and last segment of each selected run within a document."""
        is_run_start = mask & ((self.position == 0) | ~np.roll(mask, 1))
        return is_run_start, mask & ((self.remaining == 1) | ~np.roll(mask, -1))

    def count(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.document[mask], minlength=len(self.counts))

    def per_document(self, mask: np.ndarray, values: pa.Array) -> pa.ListArray:
        """Group ``values``, one per selected segment, by document."""
        return pa.ListArray.from_arrays(lengths_to_offsets(self.count(mask)), values)

    def joined(self, mask: np.ndarray, separator: str) -> pa.Array:
        """Join each document's selected segments with ``separator``."""
        return pc.binary_join(
            self.per_document(mask, self.values.filter(mask)), separator
        )
