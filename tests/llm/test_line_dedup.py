import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from appgauge.llm import plans
from appgauge.llm.line_dedup import remove_repeated_lines
from appgauge.llm.minhash import LineSimilarity
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    least_linked,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


@cache
def shingles(line):
    return frozenset(line[i : i + 7] for i in range(max(1, len(line) - 6)))


def jaccard(left, right):
    return len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))


def apply_random_edits(rng, line, num_edits):
    characters = list(line)
    for _ in range(num_edits):
        characters[rng.randrange(len(line))] = rng.choice("uvwxyzé")
    return "".join(characters)


def deduplicate_lines_brute_force(rows, is_duplicate):
    first_seen = {}
    for doc_id, text in sorted(rows):
        for position, line in enumerate(text.split("\n")):
            first_seen.setdefault(line, (doc_id, position))
    line_at = {location: line for line, location in first_seen.items()}
    roots = least_linked(
        list(line_at), lambda a, b: is_duplicate(line_at[a], line_at[b])
    )
    canonical_locations = set(roots.values())
    for doc_id, text in rows:
        lines = text.split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) in canonical_locations
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def generate_near_threshold_lines():
    """Generate documents from clusters of lines with similarities on both sides of the threshold."""
    rng, lines = random.Random(1), []
    for cluster_id in range(6):
        variants = [generate_text(cluster_id, 20)]
        for _ in range(60):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 3))
            )
        lines += variants
    rng.shuffle(lines)
    return [
        (start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]


def test_components_match_brute_force(spark):
    rows = generate_near_threshold_lines()
    expected = deduplicate_lines_brute_force(rows, lambda a, b: jaccard(a, b) >= 0.8)
    assert_same_rows(
        collect_rows(remove_repeated_lines(documents(spark, rows))), expected
    )


def test_bucket_tiling_preserves_all_candidate_pairs(spark, spread_out):
    rows = generate_near_threshold_lines()
    single_band = LineSimilarity(bands=1, rows=1)
    get_bucket = cache(lambda line: single_band.signatures([line]).item())
    expected = deduplicate_lines_brute_force(
        rows, lambda a, b: get_bucket(a) == get_bucket(b) and jaccard(a, b) >= 0.8
    )
    deduped = remove_repeated_lines(documents(spark, rows), single_band, tile_bytes=700)
    assert_same_rows(collect_rows(deduped), expected)


@pytest.mark.parametrize("words", [6, 20, 200])
def test_pairs_just_above_threshold_share_lsh_band(words):
    lines = [generate_text(seed, words) for seed in range(1000)]
    pairs = [(line, line[: 6 + -(-(len(line) - 6) * 4 // 5)]) for line in lines]
    pairs = [pair for pair in pairs if jaccard(*pair) >= 0.8]
    left_keys, right_keys = (
        np.array(LineSimilarity().band_keys(pa.array(s)).tolist()) for s in zip(*pairs)
    )
    assert len(pairs) > 500 and (left_keys == right_keys).any(axis=1).mean() >= 0.99


def test_plan_removes_duplicates_and_keeps_most_distinct_lines(spark, sample_dir):
    deduped = plans.line_dedup(spark, sample_dir).collect()
    kept_lines = [
        line.strip()
        for row in deduped
        for line in row.kept_text.split("\n")
        if line.strip()
    ]
    input_rows = plans.read_table(spark, sample_dir).collect()
    distinct_lines = {
        line.strip() for row in input_rows for line in row.text.split("\n")
    }
    assert (
        len(deduped) == len(input_rows)
        and len(kept_lines) == len(set(kept_lines))
        and set(kept_lines) < distinct_lines
    )
    assert len(kept_lines) > 0.9 * len(distinct_lines)


def test_handles_edge_case_rows_and_blank_lines(spark):
    rows = make_edge_case_rows()
    extra_rows = [(-9, f" {generate_text(6, 60)}\r\n\nab\n\nab\nabc\n")]
    deduped = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows + extra_rows))
    )
    unchanged = [(i, (text or "").count("\n") + 1, 0, text or "") for i, text in rows]
    assert_same_rows(collect_rows(deduped), [*unchanged, (-9, 7, 2, "\nab\n\nabc\n")])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
