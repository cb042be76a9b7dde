import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from appgauge.llm import plans
from appgauge.llm.gray_index import GrayIndex
from appgauge.llm.simhash import (
    BitBlocks,
    drop_near_duplicates,
    find_hamming_edges,
    find_simhash_groups,
)
from appgauge.llm.union_find import find_connected_components
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    least_linked,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def generate_clustered_fingerprints(seed, num_clusters, cluster_size):
    """Generate random walks that flip a few bits per step, so clusters connect only transitively."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1}
    for _ in range(num_clusters):
        fingerprint = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    return sorted(fingerprints)


def get_duplicate_groups(roots: dict) -> set:
    members = {}
    for node, root in roots.items():
        members.setdefault(root, set()).add(node % 2**64)
    return {frozenset(group) for group in members.values() if len(group) > 1}


def test_plan_matches_brute_force(spark, sample_dir):
    rows = collect_rows(plans.read_table(spark, sample_dir).select("doc_id", "text"))
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    roots = least_linked(
        list(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4,
    )
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    groups = plans.simhash_dedup(spark, sample_dir)
    assert groups.columns == ["doc_id", "fingerprint", "component_id"]
    assert_same_rows(collect_rows(groups), expected)


@pytest.mark.parametrize("size", [1, 5, 1500])
def test_gray_index_search_matches_brute_force(size):
    fingerprints = np.array(generate_clustered_fingerprints(size, 30, 50), np.uint64)
    pairs = {
        pair
        for batch in GrayIndex(fingerprints[:size]).search(fingerprints, 4)
        for pair in zip(*batch)
    }
    within_distance = np.bitwise_count(fingerprints[:, None] ^ fingerprints[:size]) <= 4
    assert pairs == set(zip(*np.nonzero(within_distance)))


def test_leading_bits_increase_with_page_count():
    block_configs = [
        BitBlocks.for_pages(num_pages, 4) for num_pages in (0, 4096, 10**6, 10**7)
    ]
    sizes = [(blocks.leading_bits, len(blocks.layouts())) for blocks in block_configs]
    assert sizes == [(12, 5), (12, 5), (20, 15), (27, 35)]


@pytest.mark.parametrize(
    "max_distance, leading, page_size",
    [(4, 1, 2), (4, 2, 3), (4, 3, 50), (2, 1, 50), (0, 1, 50)],
)
def test_components_stay_connected_across_pages(
    spark, spread_out, max_distance, leading, page_size
):
    fingerprints = generate_clustered_fingerprints(page_size, 12, 40)
    table = pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    blocks = BitBlocks(max_distance, leading)
    roots = find_connected_components(
        find_hamming_edges(spark.createDataFrame(table), blocks, page_size)
    )
    expected_roots = least_linked(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    assert get_duplicate_groups(dict(collect_rows(roots))) == get_duplicate_groups(
        expected_roots
    )


def test_union_find_resolves_chain_and_star_graphs_across_tasks(spark, spread_out):
    chain_edges = spark.range(3000).selectExpr("id", "id + 1 AS other")
    star_edges = spark.range(10_000, 15_000).selectExpr("id", "-1L AS other")
    sizes = (
        find_connected_components(chain_edges.union(star_edges), links_at_once=10)
        .groupBy("root")
        .count()
    )
    assert sorted(row["count"] for row in sizes.collect()) == [3001, 5001]


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    groups = find_simhash_groups(with_conflicting_columns(documents(spark, rows)))
    expected = [(i, simhash(text), i if split_words(text) else 1) for i, text in rows]
    assert_same_rows(
        [(i, value % 2**64, root) for i, value, root in collect_rows(groups)], expected
    )


def test_dedup_keeps_one_full_row_per_group(spark):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 50)
    rows = [(7, long_text), (3, f"{long_text} more"), (None, long_text.upper())]
    rows += [(5, short_text), (5, short_text), (None, "a")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(deduped.select("doc_id", "text")), [rows[1], rows[3], rows[5]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_groups(documents(spark, [])).count() == 0
