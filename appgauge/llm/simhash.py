"""SimHash near-duplicate detection using a hierarchical index in Gray code order.

Spark sorts the distinct fingerprints by Gray rank and splits them into pages of bounded size. Pages
form the top level of the index, and tasks traverse the lower levels (see ``gray_index``).

When split into ``k + m`` bit blocks, fingerprints within Hamming distance ``k`` match on at least
``m`` blocks (Manku, Jain and Das Sarma, 2007). The index is therefore built once per combination of
``m`` blocks, with those blocks as the prefix. To find every match, a page only needs to be compared
with itself and with later pages that start with its last prefix. ``m`` grows with the corpus size
to keep the number of page pairs small.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from appgauge.llm.arrays import lengths_to_offsets, concat_ranges
from appgauge.llm.documents import (
    DOCUMENT_KEY,
    find_hot_keys,
    select_keyed_text,
    keep_first_per_group,
    materialize_and_clean_shuffle,
    make_text_udf,
)
from appgauge.llm.gray_index import GrayIndex
from appgauge.llm.union_find import find_connected_components, find_roots
from appgauge.llm.words import split_on_whitespace
from appgauge.operators.joins import join_lookup
from appgauge.workspace import release_tables

HASH_SEED = 42
PAGE_SIZE = 1 << 15

_MAX_LEADING_BLOCKS = 4


@dataclass(frozen=True)
class BitBlocks:
    """A split of a fingerprint into ``max_distance + leading`` equal blocks plus remainder bits."""

    max_distance: int
    leading: int = 1

    def __post_init__(self):
        if not 0 <= self.max_distance <= 64 - self.leading:
            raise ValueError(
                f"64 bits cannot be searched at a distance of {self.max_distance}"
            )

    @classmethod
    def for_pages(cls, num_pages: float, max_distance: int) -> "BitBlocks":
        """Choose the fewest leading blocks that give roughly as many prefixes as pages."""
        blocks = cls(max_distance)
        max_leading = min(_MAX_LEADING_BLOCKS, 64 - max_distance)
        while 2**blocks.leading_bits < num_pages and blocks.leading < max_leading:
            blocks = cls(max_distance, blocks.leading + 1)
        return blocks

    @property
    def leading_bits(self) -> int:
        return 64 // (self.max_distance + self.leading) * self.leading

    def layouts(self) -> list[tuple[int, ...]]:
        """Return one block permutation for each combination of leading blocks."""
        blocks = range(self.max_distance + self.leading)
        prefixes = combinations(blocks, self.leading)
        return [
            (*prefix, *(block for block in blocks if block not in prefix))
            for prefix in prefixes
        ]


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning each row's id, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    minimum id in the row's connected component.

    Null and blank texts get fingerprint zero, which is matched like any other. ``component_id`` is
    null only if every id in the component is null. Duplicate rows get the same result. Other
    columns are ignored, and empty input produces empty output.
    """
    members = _assign_components(
        select_keyed_text(docs, id_column, text_column), shingle_words, max_distance
    )
    component_ids = members.groupBy("root").agg(F.min("id").alias("component_id"))
    labelled_df = join_lookup(
        members, component_ids, "root", hot=find_hot_keys(members, "root")
    )
    return labelled_df.select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_simhash_groups`` group, choosing the minimum id."""
    members = _assign_components(
        select_keyed_text(docs, id_column, text_column), shingle_words, max_distance
    )
    ranked_df = members.withColumns({"group": F.col("root"), "rank": F.isnull("id")})
    deduplicated_df = keep_first_per_group(docs, ranked_df, id_column, text_column)
    release_tables(members)
    return deduplicated_df


def fingerprints(texts: pa.Array, shingle_words: int = 4) -> pa.Array:
    """Compute each text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are joined by a single space. A text with fewer than
    ``shingle_words`` words is treated as one shingle.
    """
    words, word_counts = split_on_whitespace(pc.ascii_lower(texts))
    word_list = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary()))
    joined = pc.binary_join(word_list, b" ")[0].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    shingle_starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    spans = map(
        slice, word_starts[shingle_starts].data, (word_starts[shingle_ends] - 1).data
    )
    digests = map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64, len(shingle_starts))

    result = np.zeros(len(texts), np.uint64)
    nonempty_indices = np.flatnonzero(shingle_counts)
    hash_offsets = lengths_to_offsets(shingle_counts)[nonempty_indices]
    for bit in map(np.uint64, range(64)):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), hash_offsets)
        result[nonempty_indices] |= (
            2 * bit_counts > shingle_counts[nonempty_indices]
        ).astype(np.uint64) << bit
    return pa.array(result.view(np.int64))


def find_hamming_edges(
    fingerprints_df: DataFrame, blocks: BitBlocks, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Find edges between distinct ``fingerprint`` values within the maximum Hamming distance.

    Each task reduces its matching pairs to a spanning forest, which preserves the connected
    components while emitting few rows for dense clusters.
    """
    pages = materialize_and_clean_shuffle(
        _build_pages(fingerprints_df, blocks, page_size)
    )
    queries = F.col("codes").alias("queries")
    cross_page_pairs = (
        _find_candidate_page_pairs(pages, blocks)
        .join(
            pages.select("layout", F.col("first").alias("one"), queries),
            ["layout", "one"],
        )
        .join(
            pages.select("layout", F.col("first").alias("other"), "codes"),
            ["layout", "other"],
        )
        .select("layout", "queries", "codes")
    )
    page_pairs = pages.select("layout", queries, "codes").union(cross_page_pairs)
    search = partial(_search_page_pairs, blocks=blocks)
    return page_pairs.hint("rebalance").mapInArrow(search, "one long, other long")


def _find_candidate_page_pairs(pages: DataFrame, blocks: BitBlocks) -> DataFrame:
    """Return the page pairs to compare: their ``layout`` and first codes, ``one`` and ``other``.

    The join uses page metadata only, so when a cluster spans many pages with the same prefix, the
    task for that join key receives just a few bytes per page.
    """

    def extract_prefix(code_column: str) -> Column:
        return F.shiftrightunsigned(code_column, 64 - blocks.leading_bits).alias(
            "leading"
        )

    # Two pages can share a prefix only if one ends with it and the other starts with it.
    earlier_pages = pages.select(
        "layout", extract_prefix("last"), F.struct("first", "shared").alias("a")
    )
    later_pages = pages.select(
        "layout", extract_prefix("first"), F.struct("first", "shared").alias("b")
    )
    in_order = _gray_rank(F.col("a.first")) < _gray_rank(F.col("b.first"))
    within_distance = (
        F.expr("bit_count((a.first ^ b.first) & a.shared & b.shared)")
        <= blocks.max_distance
    )
    candidate_pairs = earlier_pages.join(later_pages, ["layout", "leading"]).filter(
        in_order & within_distance
    )
    return candidate_pairs.selectExpr("layout", "a.first AS one", "b.first AS other")


def _assign_components(
    corpus: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Materialize each row's ``DOCUMENT_KEY``, ``fingerprint`` and connected component ``root``."""
    fingerprint_udf = make_text_udf(
        partial(fingerprints, shingle_words=shingle_words), "long"
    )
    fingerprints_df = materialize_and_clean_shuffle(
        corpus.select(*DOCUMENT_KEY, fingerprint_udf("text").alias("fingerprint"))
    )
    blocks = BitBlocks.for_pages(fingerprints_df.count() / PAGE_SIZE, max_distance)
    roots = find_connected_components(
        find_hamming_edges(fingerprints_df.select("fingerprint").distinct(), blocks)
    )
    hot_keys = find_hot_keys(fingerprints_df, "fingerprint")
    joined_df = join_lookup(
        fingerprints_df,
        roots.toDF("fingerprint", "root"),
        "fingerprint",
        "left",
        hot_keys,
    )
    members = materialize_and_clean_shuffle(
        joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    release_tables(fingerprints_df, roots)
    return members


def _gray_rank(code: Column) -> Column:
    """Return the rank of ``code`` in reflected Gray code order, i.e. the prefix XOR of its bits."""
    return F.aggregate(
        F.lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda rank, shift: rank.bitwiseXOR(
            F.call_function("shiftrightunsigned", rank, shift)
        ),
    )


def _permute_blocks(values: np.ndarray, order: Sequence[int]) -> np.ndarray:
    """Reorder the bit blocks of unsigned fingerprints. Block 0 is the most significant."""
    width, remainder_bits = divmod(64, len(order))
    result = values & (2**remainder_bits - 1)
    for position, block in enumerate(order):
        result |= values << block * width >> 64 - width << 64 - (position + 1) * width
    return result


def _build_pages(
    fingerprints_df: DataFrame, blocks: BitBlocks, page_size: int
) -> DataFrame:
    """Build pages of permuted fingerprints in Gray order, each with a mask of its common bits."""
    sorted_df = (
        fingerprints_df.mapInArrow(
            partial(_emit_permuted_fingerprints, blocks=blocks),
            "layout long, code long",
        )
        .withColumn("rank", _gray_rank(F.col("code")))
        .orderBy("layout", "rank")
    )
    schema = "layout long, first long, last long, shared long, codes binary"
    return sorted_df.mapInArrow(partial(_split_into_pages, page_size=page_size), schema)


def _emit_permuted_fingerprints(
    batches: Iterator[pa.RecordBatch], blocks: BitBlocks
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch["fingerprint"].to_numpy().view(np.uint64)
        for layout, order in enumerate(blocks.layouts()):
            codes = _permute_blocks(values, order).view(np.int64)
            yield pa.record_batch(
                {"layout": np.full(len(codes), layout), "code": codes}
            )


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    pending_pages: dict[int, np.ndarray] = {}
    for batch in batches:
        layouts = batch["layout"].to_numpy()
        codes = batch["code"].to_numpy()
        for layout in np.unique(layouts).tolist():
            layout_codes = np.append(
                pending_pages.get(layout, codes[:0]), codes[layouts == layout]
            )
            *full_pages, pending_pages[layout] = np.split(
                layout_codes, range(page_size, len(layout_codes), page_size)
            )
            yield from (_build_page_batch(layout, page) for page in full_pages)
    yield from (
        _build_page_batch(layout, page) for layout, page in pending_pages.items()
    )


def _build_page_batch(layout: int, codes: np.ndarray) -> pa.RecordBatch:
    shared_mask = np.bitwise_and.reduce(codes) | ~np.bitwise_or.reduce(codes)
    row = {
        "layout": layout,
        "first": codes[0],
        "last": codes[-1],
        "shared": shared_mask,
    }
    return pa.RecordBatch.from_pylist([row | {"codes": codes.tobytes()}])


def _search_page_pairs(
    batches: Iterator[pa.RecordBatch], blocks: BitBlocks
) -> Iterator[pa.RecordBatch]:
    prefix_mask = 2**64 - 2 ** (64 - blocks.leading_bits)
    inverse_permutations = np.argsort(blocks.layouts()).tolist()
    for layout, *page_pair in (row for batch in batches for row in zip(*batch.columns)):
        queries, codes = (np.frombuffer(page.as_py(), np.uint64) for page in page_pair)
        nodes, node_ids = np.unique(np.append(queries, codes), return_inverse=True)
        roots = np.arange(len(nodes))
        for query_indices, match_indices in GrayIndex(codes).search(
            queries, blocks.max_distance, prefix_mask
        ):
            endpoints = (
                roots[node_ids[query_indices]],
                roots[node_ids[len(queries) + match_indices]],
            )
            roots = find_roots(len(nodes), *endpoints)[roots]
        nodes = _permute_blocks(nodes, inverse_permutations[layout.as_py()]).view(
            np.int64
        )
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            [nodes[is_non_root], nodes[roots][is_non_root]], names=["one", "other"]
        )
