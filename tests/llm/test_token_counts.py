import math
from functools import cache

import pytest

from appgauge.llm import plans
from appgauge.llm.token_counts import (
    UNKNOWN_PENALTY,
    ForwardScorer,
    UnigramVocabulary,
    count_tokens,
)
from tests.llm.corpora import make_edge_case_rows, documents, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows

SMALL_VOCABULARY = {"a": -2.0, "b": -2.0, "c": -9.0, "ab": -1.0, "bc": -3.0, "aa": -4.0}


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.load(plans.tokenizer_path(plans.PIECE_FILE))


def compute_reference_token_counts(rows, vocabulary):
    scores = vocabulary.scores
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    max_piece_length = max(map(len, scores))

    @cache
    def find_best_path(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            candidates = [
                (best[start][0] + scores[word[start:end]], best[start][1] + 1)
                for start in range(max(0, end - max_piece_length), end)
                if word[start:end] in scores
            ]
            if word[end - 1] not in scores:
                candidates.append(
                    (
                        best[-1][0] + unknown_score,
                        best[-1][1] + len(word[end - 1].encode()),
                    )
                )
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        return best[-1]

    for doc_id, text in rows:
        paths = [find_best_path(f"▁{word}") for word in text.split(" ")] if text else []
        yield doc_id, len(paths), sum(p[1] for p in paths), math.fsum(
            p[0] for p in paths
        )


def test_plan_matches_reference_viterbi(spark, sample_dir, vocabulary):
    rows = collect_rows(plans.read_table(spark, sample_dir).select("doc_id", "text"))
    counts = plans.token_counts(spark, sample_dir)
    assert_same_rows(
        collect_rows(counts), compute_reference_token_counts(rows, vocabulary)
    )


def test_ranks_are_converted_to_log_probabilities(vocabulary):
    assert math.fsum(map(math.exp, vocabulary.scores.values())) == pytest.approx(1)
    assert vocabulary.byte_fallback and "<s>" not in vocabulary.scores


def test_scorer_finds_optimal_path_and_breaks_ties_by_longer_piece():
    scorer = ForwardScorer(UnigramVocabulary(SMALL_VOCABULARY))
    expected = [(-5.0, 2), (-1.0, 1), (-4.0, 1), (-20.0, 3)]
    assert scorer.terminals(["abc", "ab", "aa", "abé"]) == expected
    assert ForwardScorer(UnigramVocabulary(SMALL_VOCABULARY, False)).terminals(
        ["abé"]
    ) == [(-20.0, 2)]


def test_shared_prefix_is_scored_once():
    steps = []

    class RecordingScorer(ForwardScorer):
        def _child(self, node, character):
            steps.append(character)
            return super()._child(node, character)

    RecordingScorer(UnigramVocabulary(SMALL_VOCABULARY)).terminals(
        ["abca", "abcb", "ab"]
    )
    assert steps == list("abcab")


def test_edge_case_rows_match_reference(spark, vocabulary):
    rows = make_edge_case_rows()
    counts = count_tokens(with_conflicting_columns(documents(spark, rows)), vocabulary)
    assert_same_rows(
        collect_rows(counts), compute_reference_token_counts(rows, vocabulary)
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
