import math
import re
from collections import Counter

import numpy as np
import pytest

from appgauge.llm import plans
from appgauge.llm.bm25 import Bm25Index
from appgauge.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

# Synthetic benchmark items.
QUESTION = generate_text(101, 24)
ANSWER = generate_text(102, 3)
LONG_QUESTION = generate_text(103, 300)
BENCHMARK_ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, LONG_QUESTION, None),
    (3, "ba be", "bi"),
    (4, None, None),
    *((i, generate_text(i, 30), generate_text(i + 500, 5)) for i in range(200, 240)),
]


def make_items_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, question string, answer string")


def compute_reference_bm25(entries, query):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry in entries:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            term: math.log((len(entries) + 1) / (doc_freq[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        yield sum(weights.get(term, 0) for term in set(query)) / sum(weights.values())


@pytest.mark.parametrize(
    "block_size, threshold", [(1, 0.3), (4, 0.15), (16, 0.4), (500, 0.25)]
)
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    entries, queries = (
        [
            rng.zipf(1.3, rng.integers(2, max_length)).astype(np.uint64) % 900
            for _ in range(size)
        ]
        for size, max_length in ((120, 25), (60, 70))
    )
    expected = [
        (query_id, entry_id, score)
        for query_id, query in enumerate(queries)
        for entry_id, score in enumerate(
            compute_reference_bm25([e.tolist() for e in entries], query.tolist())
        )
        if score >= threshold
    ]
    index = Bm25Index(entries, block_size)
    terms = index.term_codes(np.concatenate(queries))
    query_ids = np.repeat(np.arange(len(queries)), list(map(len, queries)))
    assert len(expected) > 50
    assert_same_rows(
        index.search(query_ids[terms >= 0], terms[terms >= 0], threshold), expected
    )


def test_plan_flags_exactly_the_contaminated_documents(spark, sample_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    benchmark = collect_rows(plans.read_table(spark, sample_dir, "benchmark"))
    items = [(item_id, normalize(text)) for item_id, text in benchmark]
    texts = {
        row.doc_id: normalize(row.text)
        for row in plans.read_table(spark, sample_dir).collect()
    }
    matches = {
        i: sorted(item_id for item_id, item_text in items if item_text in text)
        for i, text in texts.items()
    }
    leaks = plans.benchmark_leaks(spark, sample_dir).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert any(matches.values())
    assert_same_rows(
        collect_rows(leaks),
        [(i, bool(item_ids), item_ids) for i, item_ids in matches.items()],
    )


@pytest.mark.parametrize("rules", [MatchRules(), MatchRules(index_bytes=4000)])
def test_leaks_are_detected_at_any_offset_and_verified_by_text_overlap(spark, rules):
    words = QUESTION.split()
    cases = [
        *(
            (
                f"{generate_text(n, n)} {QUESTION} {ANSWER} {generate_text(7, 50)}",
                [1],
                1.0,
                1.0,
            )
            for n in range(70)
        ),
        (
            f"{generate_text(1, 30_000)}\nQ: {'!\n'.join(words).upper()}? A: {ANSWER}.",
            [1],
            1.0,
            1.0,
        ),
        (QUESTION, [1], 1.0, 0.0),
        (" ".join([*words[:10], "changed", *words[11:]]), [1], 23 / 24, 0.0),
        (f"{LONG_QUESTION} {QUESTION}", [1, 2], 1.0, 0.0),
        (" ".join(sorted(words)), [], 0.0, 0.0),
        (f"ba be bi {ANSWER} {' '.join(words[:8])}", [], 0.0, 0.0),
    ]
    docs = documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    leaks = flag_contaminated(docs, make_items_df(spark, BENCHMARK_ITEMS), rules)
    actual = collect_rows(leaks.drop("contaminated", "bm25_score"))
    assert_same_rows(actual, [(i, *case[1:]) for i, case in enumerate(cases)])


def test_edge_case_rows_are_not_flagged_and_are_kept_unchanged(spark):
    clean = make_edge_case_rows()
    leaked = [(None, QUESTION), (5, QUESTION), (5, QUESTION)]
    docs = with_conflicting_columns(documents(spark, clean + leaked))
    items = with_conflicting_columns(
        make_items_df(spark, [(None, QUESTION, ANSWER), *BENCHMARK_ITEMS[2:]])
    )
    flags = flag_contaminated(docs, items).select("doc_id", "contaminated")
    assert_same_rows(
        collect_rows(flags), [(row[0], row in leaked) for row in clean + leaked]
    )
    decontaminated = drop_contaminated(docs, items)
    assert decontaminated.dtypes == docs.dtypes
    assert_same_rows(collect_rows(decontaminated.select("doc_id", "text")), clean)


def test_handles_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), make_items_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    without_items = flag_contaminated(
        documents(spark, [(1, QUESTION)]), make_items_df(spark, [])
    )
    assert collect_rows(without_items) == [(1, False, [], 0.0, 0.0, 0.0)]
