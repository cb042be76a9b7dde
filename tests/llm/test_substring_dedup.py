import random

import pytest

from appgauge.llm import plans, plans_sql
from appgauge.llm.substring_dedup import find_difference_cover, remove_repeated_passages
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)


def deduplicate_substrings_brute_force(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


def test_plan_matches_sql(spark, sample_dir):
    deduped = plans.substring_dedup(spark, sample_dir)
    assert_matches_sql(
        deduped, connect(sample_dir), plans_sql.WITHOUT_REPEATED_PASSAGES
    )


@pytest.mark.parametrize("period, size", [(1, 1), (2, 2), (7, 3), (13, 4), (21, 5)])
def test_difference_cover_has_common_shift_for_every_residue_pair(period, size):
    cover = find_difference_cover(period)
    residues = range(period)
    assert len(cover) == size
    for i in residues:
        for j in residues:
            assert any(
                {(i + k) % period, (j + k) % period} <= set(cover) for k in residues
            )


@pytest.mark.parametrize(
    "window, period, alphabet", [(20, 13, "aaaaab"), (8, 7, "ab"), (5, 3, "abcd")]
)
def test_overlapping_repeats_match_brute_force(
    spark, spread_out, window, period, alphabet
):
    rng = random.Random(window)
    rows = [
        (i, " ".join(rng.choices(alphabet, k=rng.randrange(70)))) for i in range(60)
    ]
    deduped = remove_repeated_passages(documents(spark, rows), window, period)
    assert_same_rows(
        collect_rows(deduped.drop("removed_spans")),
        deduplicate_substrings_brute_force(rows, window),
    )


def test_removes_20_word_but_not_19_word_repeats_at_every_alignment(spark):
    rows, expected = [], {}
    for case, (offset_a, offset_b) in enumerate(
        (a, b) for a in range(13) for b in range(13)
    ):
        for length in (19, 20):
            passage = generate_text(case * 100 + length, length)
            doc_id = len(rows)
            rows.append((doc_id, f"{'first ' * offset_a}{passage} done"))
            rows.append((doc_id + 1, f"{'second ' * offset_b}{passage}"))
            expected |= {
                doc_id: [],
                doc_id + 1: [(offset_b, offset_b + 20)] * (length == 20),
            }
    deduped = remove_repeated_passages(documents(spark, rows))
    assert dict(collect_rows(deduped.select("doc_id", "removed_spans"))) == expected


def test_edge_case_rows_keep_all_words_and_null_id_sorts_first(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        documents(spark, [*rows, (-9, generate_text(6, 60))])
    )
    unchanged = [
        (i, len(split_words(text)), 0, " ".join(split_words(text))) for i, text in rows
    ]
    deduped = remove_repeated_passages(docs).drop("removed_spans")
    assert_same_rows(collect_rows(deduped), [*unchanged, (-9, 60, 60, "")])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_rejects_period_larger_than_window(spark):
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(documents(spark, []), window=10, period=13)
