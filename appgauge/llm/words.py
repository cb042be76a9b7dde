"""Vectorised word tokenisation, either on whitespace or normalised for matching."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from appgauge.llm.arrays import (
    code_points,
    mix64,
    generate_odd_multipliers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Character classes. The first four are word characters; each ideograph is a separate word.
LOWER, UPPER, DIGIT, IDEOGRAPH, SPACE, NEWLINE, STOP, SYMBOL = range(8)
NUM_CHARACTER_CLASSES = 8


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty words and the count per text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    counts = np.bincount(
        parts.value_parent_indices().to_numpy()[non_empty], minlength=len(texts)
    )
    return words.filter(non_empty), counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, computed once per distinct value."""
    encoded = pc.dictionary_encode(strings)
    hashes = map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(encoded.dictionary))[
        encoded.indices.to_numpy()
    ]


@dataclass(frozen=True)
class NormalisedWords:
    """Hashes of the case-folded alphanumeric words in a batch of texts, in reading order."""

    hashes: np.ndarray
    stems: list[np.ndarray]
    counts: np.ndarray
    character_kinds: np.ndarray
    text_lengths: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, lengths_to_offsets(self.counts)[1:])[:-1]

    def kind_counts(self) -> np.ndarray:
        """Count each text's characters by class, including an appended trailing newline."""
        flat_indices = (
            lengths_to_parent_indices(self.text_lengths) * NUM_CHARACTER_CLASSES
            + self.character_kinds
        )
        size = len(self.counts) * NUM_CHARACTER_CLASSES
        return np.bincount(flat_indices, minlength=size).reshape(
            -1, NUM_CHARACTER_CLASSES
        )


def extract_normalised_words(
    texts: list[str], stem_lengths: Sequence[int] = ()
) -> NormalisedWords:
    """Tokenise and hash words, ignoring case, punctuation and spacing. Stems are word prefixes."""
    # The sharp s is the only common letter that uppercases to two letters.
    codes, text_lengths = code_points(
        [text.replace("ß", "ss") + "\n" for text in texts]
    )
    class_table, hash_table = _build_character_tables(codes)
    char_classes = class_table.take(codes)
    is_word_char = char_classes <= IDEOGRAPH
    is_alphanumeric = char_classes < IDEOGRAPH
    continues_word = is_alphanumeric[:-1] & is_alphanumeric[1:]
    starts = np.flatnonzero(is_word_char & ~np.append(False, continues_word))
    lengths = (
        np.flatnonzero(is_word_char & ~np.append(continues_word, False)) + 1 - starts
    )

    # A word's hash is the sum of its character hashes, each weighted by its position in the word.
    terms = hash_table.take(codes[is_word_char])
    terms *= generate_odd_multipliers(lengths.max(initial=0)).take(
        concat_ranges(0, lengths)
    )
    prefix_sums = np.zeros(len(terms) + 1, np.uint64)
    np.cumsum(terms, out=prefix_sums[1:])
    offsets = lengths_to_offsets(lengths)[:-1]
    return NormalisedWords(
        hashes=mix64(prefix_sums[offsets + lengths] - prefix_sums[offsets]),
        stems=[
            mix64(prefix_sums[offsets + lengths.clip(max=n)] - prefix_sums[offsets], n)
            for n in stem_lengths
        ],
        counts=np.diff(np.searchsorted(starts, lengths_to_offsets(text_lengths))),
        character_kinds=char_classes,
        text_lengths=text_lengths,
    )


def _build_character_tables(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from each observed code point to its class and its case-folded hash."""
    occurrences = np.bincount(codes)
    present = np.flatnonzero(occurrences)
    characters = [chr(code) for code in present]
    classes = np.zeros(len(occurrences), np.uint8)
    hashes = np.zeros(len(occurrences), np.uint64)
    classes[present] = [_classify_character(character) for character in characters]
    hashes[present] = mix64(
        np.array([ord(c.casefold()[0]) for c in characters], np.uint64), seed=2
    )
    return classes, hashes


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category[0] in "LM":
        return UPPER if character.isupper() else LOWER
    if category[0] == "N":
        return DIGIT
    if character.isspace():
        return NEWLINE if character == "\n" else SPACE
    return STOP if character in ".,;:" else SYMBOL
