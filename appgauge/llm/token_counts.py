"""Token counting with a unigram model, using a trie to memoize the Viterbi forward pass.

The best segmentation of a prefix does not depend on the text after it. Each task therefore inserts
its distinct pre-tokens into a trie and computes the forward score once per node, i.e. once per
shared prefix. A pre-token's terminal node stores its token count, which is summed per document.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from appgauge.llm.arrays import slice_by_size
from appgauge.llm.documents import make_text_udf, sanitize_text

# SentencePiece's whitespace marker, and its unknown-piece penalty relative to the lowest score.
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0

_SLICE_BYTES = 12 << 20
_TRIE_CHARACTERS = 1 << 14


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their log-probabilities.

    An out-of-vocabulary character counts as one token, or one per UTF-8 byte with
    ``byte_fallback``.
    """

    scores: dict[str, float]
    byte_fallback: bool = True

    @classmethod
    def load(cls, path: str) -> "UnigramVocabulary":
        """Load the vocabulary from a SentencePiece model.

        Unigram model scores are used as is. BPE models store each piece's negated rank instead,
        which is converted to a probability using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in piece_ids])
        if np.array_equal(scores, np.rint(scores)):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        piece_scores = dict(zip(map(model.id_to_piece, piece_ids), scores.tolist()))
        return cls(piece_scores, any(map(model.is_byte, range(len(model)))))


def count_tokens(
    docs: DataFrame,
    vocabulary: UnigramVocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Count the tokens in each document without a shuffle.

    Returns the id, ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for each row. A pre-token
    starts at the beginning of the text and at every space. Each is tokenized using its most
    probable segmentation, with ties broken by the longer last piece.

    Null and empty texts have zero counts. Rows are processed independently and without truncation,
    so duplicate rows and null ids are preserved. Other columns are ignored, and empty input
    produces empty output.
    """
    return_type = "struct<n_pre_tokens: long, n_tokens: long, log_probability: double>"
    count_udf = make_text_udf(
        partial(_count_batch_tokens, vocabulary=vocabulary), return_type, _SLICE_BYTES
    )
    counts_df = docs.select(
        id_column, count_udf(sanitize_text(text_column)).alias("counts")
    )
    return counts_df.select(id_column, "counts.*")


class ForwardScorer:
    """Scores pre-tokens against a vocabulary stored as a character trie."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        # Each state maps a character to the next state, and None to the score of a complete piece.
        self._pieces: dict = {}
        for piece, score in vocabulary.scores.items():
            state = self._pieces
            for character in piece:
                state = state.setdefault(character, {})
            state[None] = score

    def terminals(self, pre_tokens: list[str]) -> list[tuple[float, int]]:
        """Insert the pre-tokens into a trie and return each terminal node's score and token count.

        A node is ``(score, token count, partial matches, children)``. A single pre-token has no
        prefixes to share, so its nodes are not cached and it can be arbitrarily long.
        """
        root = (0.0, 0, [], {})
        results = []
        cache_nodes = len(pre_tokens) > 1
        for pre_token in pre_tokens:
            node = root
            for character in pre_token:
                child = node[3].get(character)
                if child is None:
                    child = self._child(node, character)
                    if cache_nodes:
                        node[3][character] = child
                node = child
            results.append(node[:2])
        return results

    def _child(self, node: tuple, character: str) -> tuple:
        """Advance the forward pass by one character and return the child node.

        A partial match is a vocabulary trie state with the score and token count before the piece.
        """
        score, token_count, partial_matches, _ = node
        best_score = -math.inf
        best_count = 0
        next_matches = []
        for state, prefix_score, prefix_count in (
            *partial_matches,
            (self._pieces, score, token_count),
        ):
            if state := state.get(character):
                next_matches.append((state, prefix_score, prefix_count))
                if None in state and prefix_score + state[None] > best_score:
                    best_score = prefix_score + state[None]
                    best_count = prefix_count + 1
        # After the loop, ``state`` is the lookup result for this character on its own.
        if not (state and None in state) and score + self._unknown_score > best_score:
            best_score = score + self._unknown_score
            best_count = token_count + (
                len(character.encode()) if self._byte_fallback else 1
            )
        return best_score, best_count, next_matches, {}


def _count_batch_tokens(texts: pa.Array, vocabulary: UnigramVocabulary) -> pa.Array:
    words = pc.split_pattern(texts, " ")
    encoded = pc.dictionary_encode(words.flatten())
    # Sort so that pre-tokens with a common prefix end up in the same size-limited trie.
    sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
    sorted_words = encoded.dictionary.take(sort_order)
    scorer = ForwardScorer(vocabulary)
    terminals = np.zeros((len(sorted_words), 2))
    for chunk in slice_by_size(
        pc.utf8_length(sorted_words).to_numpy(), _TRIE_CHARACTERS
    ):
        pre_tokens = WORD_START + sorted_words[chunk].to_numpy(zero_copy_only=False)
        terminals[sort_order[chunk]] = scorer.terminals(pre_tokens.tolist())

    offsets = words.offsets.to_numpy()
    is_nonempty = pc.binary_length(texts).to_numpy() > 0
    scores, token_counts = (
        np.add.reduceat(values[encoded.indices.to_numpy()], offsets[:-1])
        for values in terminals.T
    )
    counts = {
        "n_pre_tokens": np.diff(offsets).astype(np.int64),
        "n_tokens": token_counts.astype(np.int64),
        "log_probability": scores,
    }
    return pa.StructArray.from_arrays(
        [np.where(is_nonempty, v, 0) for v in counts.values()], counts
    )
