"""Byte-level BPE as a tree reduction over a monoid.

Encodings form a monoid: joining the encodings of two byte strings gives the encoding of their
concatenation. A pre-token is therefore encoded by recursively encoding its halves and joining them.
Halves repeat far more often than whole pre-tokens, so most are cache hits. Any split point gives
the same result, so the most likely token boundary within two bytes of the midpoint is used.

A join re-encodes a window of tokens around the split point, expanding it until its outermost tokens
are unchanged. Tokens outside the window then cannot change either, because a sequence is the BPE
encoding of its bytes if and only if each adjacent pair is the encoding of that pair's bytes: the
first merge to cross a token boundary in the sequence would also cross it in the isolated pair.
Every pair in the joined sequence lies within the left encoding, the window or the right encoding.
"""

import base64
import heapq
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.llm.arrays import SLICE_BYTES, slice_by_size, lengths_to_offsets
from appgauge.llm.documents import make_text_udf, sanitize_text

# GPT-2 style pre-tokenization: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or numbers after Unicode 16. tiktoken splits by that version, so
# they are treated as symbols regardless of the Unicode version that the regex module uses.
_NEWER_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTER = "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _NEWER_CHARACTERS) + "]"
_ANY_SYMBOL = "\N{REPLACEMENT CHARACTER}"

_LEAF_BYTES = 4
_LEAF_TOKENS = 2048
_MAX_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_BYTES = 150

# Token ids are stored as the code points of a string, which is fast to slice and hash.
Tokens = str


@dataclass(frozen=True)
class BpeVocabulary:
    """A mapping of tokens to ranks, which serve as both token ids and merge order."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if max(self.ranks.values()) > sys.maxunicode:
            raise ValueError(f"ranks above {sys.maxunicode} are not supported")
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BpeVocabulary":
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(line[0]): int(line[1]) for line in lines if line}, pattern
        )

    def tokens(self) -> list[bytes | None]:
        """Return the tokens indexed by id, with None for unused ids."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return [by_rank.get(rank) for rank in range(max(by_rank) + 1)]


def encode_documents(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``token_ids`` and ``n_tokens``, with no special tokens and no shuffle.

    Null and empty texts have no tokens. Rows are encoded independently and without truncation, so
    duplicates and null ids are preserved. Other columns are ignored. Empty input returns no rows.
    """
    encode_udf = make_text_udf(TreeEncoder(vocabulary).encode_all, "array<int>")
    encoded = docs.select(
        id_column, encode_udf(sanitize_text(text_column)).alias("token_ids")
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_tokens(token_ids: Column | str, vocabulary: BpeVocabulary) -> Column:
    """Decode arrays of token ids to bytes. Null arrays stay null; unknown ids raise an error."""
    tokens = pa.array(vocabulary.tokens(), pa.binary())

    def decode_ids(ids: pa.Array) -> bytes:
        if len(ids) > _LEAF_TOKENS:
            return decode_ids(ids[: len(ids) // 2]) + decode_ids(ids[len(ids) // 2 :])
        if (leaf := tokens.take(ids)).null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        return leaf.buffers()[2].to_pybytes()[: leaf.total_values_length]

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(batch).fill_null(0).to_numpy(), SLICE_BYTES
            ):
                decoded = [
                    decode_ids(row.values) if row.is_valid else None
                    for row in batch[row_slice]
                ]
                yield pa.array(decoded, pa.binary())

    return F.arrow_udf(decode, "binary")(token_ids)


class TreeEncoder:
    """A per-task BPE encoder with size-bounded caches of intermediate results."""

    def __init__(self, vocabulary: BpeVocabulary):
        self._ranks = vocabulary.ranks
        self._tokens = vocabulary.tokens()
        self._pattern = regex.compile(vocabulary.pattern)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        encode = self._pre_tokens.__getitem__
        rows = ["".join(map(encode, pre_tokens)) for pre_tokens in self._split(texts)]
        ids = np.frombuffer(
            "".join(rows).encode("utf-32-le", "surrogatepass"), np.int32
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(row) for row in rows]), ids
        )

    def reduce(self, data: bytes) -> Tokens:
        """Encode a byte string by recursively encoding and joining its halves."""
        if len(data) <= _LEAF_BYTES:
            return self._merge(data)
        start = (len(data) - _LEAF_BYTES) // 2
        split_point = start + self._seams[data[start : start + _LEAF_BYTES + 1]]
        return self.join(
            self._halves[data[:split_point]], self._halves[data[split_point:]]
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        left_width = right_width = 1
        while True:
            window = self._windows[left[-left_width:] + right[:right_width]]
            left_changed = left_width < len(left) and window[0] != left[-left_width]
            right_changed = (
                right_width < len(right) and window[-1] != right[right_width - 1]
            )
            if not (left_changed or right_changed):
                return left[:-left_width] + window + right[right_width:]
            left_width = left_width << left_changed
            right_width = right_width << right_changed

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Pre-tokenize each text, matching post-Unicode 16 characters via a placeholder symbol."""
        has_newer_chars = pc.match_substring_regex(texts, _NEWER_CHARACTER)
        masked_texts = pc.replace_substring_regex(
            texts.filter(has_newer_chars), _NEWER_CHARACTER, _ANY_SYMBOL
        )
        matches = map(self._pattern.finditer, masked_texts.to_pylist())
        for text, is_masked in zip(texts.to_pylist(), has_newer_chars.to_pylist()):
            if is_masked:
                yield [text[match.start() : match.end()] for match in next(matches)]
            else:
                yield self._pattern.findall(text, concurrent=False)

    @cached_property
    def _pre_tokens(self) -> "_Memo":
        return _Memo(self._encode_pre_token)

    @cached_property
    def _halves(self) -> "_Memo":
        return _Memo(self.reduce)

    @cached_property
    def _windows(self) -> "_Memo":
        return _Memo(
            lambda ids: self._merge(b"".join([self._tokens[ord(i)] for i in ids]))
        )

    @cached_property
    def _seams(self) -> "_Memo":
        return _Memo(self._weakest_seam)

    def _weakest_seam(self, middle: bytes) -> int:
        """Return the split point between the adjacent bytes that merge last or never merge."""
        ranks = [
            self._ranks.get(middle[i : i + 2], sys.maxsize)
            for i in range(len(middle) - 1)
        ]
        return ranks.index(max(ranks)) + 1

    def _encode_pre_token(self, pre_token: str) -> Tokens:
        """Encode a pre-token, preferring an exact vocabulary match even if no merges produce it."""
        data = pre_token.encode()
        return chr(self._ranks[data]) if data in self._ranks else self.reduce(data)

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
        size, get_rank = len(data), self._ranks.get
        # The token that starts at i ends at end[i], and the one that ends at i starts at start[i].
        end = list(range(1, size + 2))
        start = list(range(-1, size))
        pairs = ((get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, left, mid, right = heapq.heappop(heap)
            if end[left] != mid or end[mid] != right:
                continue
            end[left], end[mid], start[right] = right, 0, left
            if left and (rank := get_rank(data[start[left] : right])) is not None:
                heapq.heappush(heap, (rank, start[left], left, right))
            if right < size and (rank := get_rank(data[left : end[right]])) is not None:
                heapq.heappush(heap, (rank, left, right, end[right]))
        return "".join([chr(get_rank(data[i : end[i]])) for i in range(size) if end[i]])


class _Memo(dict):
    """A memoization cache that is cleared when its estimated size exceeds ``_MAX_CACHE_BYTES``."""

    __slots__ = ("_compute", "_room")

    def __init__(self, compute: Callable):
        self._compute = compute
        self._room = _MAX_CACHE_BYTES

    def __missing__(self, key):
        if self._room < 0:
            self.clear()
            self._room = _MAX_CACHE_BYTES
        self._room -= _CACHE_ENTRY_BYTES + 2 * len(key)
        value = self[key] = self._compute(key)
        return value
