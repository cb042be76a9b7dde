"""Corpus-wide removal of duplicate and near-duplicate lines.

1. Deduplicate identical lines and compute MinHash band keys for each distinct line.
2. Group lines that share a key into an LSH bucket. Verify each line against its bucket's leader
   only, which resolves a cluster of near duplicates in a linear number of comparisons.
3. If a bucket still spans several components, verify the lines outside its largest component
   against all the others, in tiles of bounded size. This gives the same components as verifying
   every candidate pair, without materializing the pairs.
4. Merge the verified edges with union-find and keep the first line of each connected component.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from appgauge.llm.arrays import TextSegments, flatten_struct_lists
from appgauge.llm.documents import (
    DOCUMENT_KEY,
    find_hot_keys,
    flat_map_documents,
    select_keyed_text,
    materialize_and_clean_shuffle,
    join_collected_marks,
)
from appgauge.llm.minhash import LineSimilarity
from appgauge.llm.shared_keys import find_rows_with_duplicate_keys
from appgauge.llm.union_find import find_connected_components
from appgauge.operators.joins import join_lookup
from appgauge.workspace import release_tables

TILE_BYTES = 1 << 18

_LINE_KEY = (*DOCUMENT_KEY, "position")


def remove_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    tile_bytes: int = TILE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines and return each row's id, ``n_lines``, ``n_removed`` and ``kept_text``.

    Lines are split on newlines and trimmed for comparison. Among directly or transitively similar
    lines, the first one in the document with the smallest id is kept unchanged. Blank lines are
    always kept, and a null text counts as one blank line. Null ids sort first, and different texts
    with the same id are ordered by checksum. Identical rows are not deduplicated against each other.
    Other columns are ignored, and empty input produces empty output. ``tile_bytes`` only affects
    how the work is split.
    """
    corpus = select_keyed_text(docs, id_column, text_column)
    lines = materialize_and_clean_shuffle(_get_distinct_lines(corpus, similarity))
    components = _find_line_components(corpus, lines, similarity, tile_bytes)
    lines_with_roots = lines.join(components.toDF("line", "root"), "line", "left")
    first_occurrences = lines_with_roots.groupBy(F.coalesce("root", "line")).agg(
        F.min("place").alias("place")
    )
    marked_docs = join_collected_marks(
        corpus,
        materialize_and_clean_shuffle(first_occurrences.select("place.*")),
        "firsts",
    )
    release_tables(lines, components)
    deduplicated = flat_map_documents(
        marked_docs,
        _remove_marked_lines,
        "n_lines long, n_removed long, kept_text string",
    )
    return deduplicated.drop("checksum").withColumnRenamed("id", id_column)


class _LineBatch(TextSegments):
    """The lines of a batch of documents, both in original form and trimmed for comparison."""

    def __init__(self, batch: pa.RecordBatch):
        line_lists = pc.split_pattern(batch["text"].cast(pa.string()), "\n")
        super().__init__(line_lists.flatten(), line_lists.value_lengths().to_numpy())
        self.trimmed = pc.ascii_trim_whitespace(self.values)
        self.blank = pc.binary_length(self.trimmed).to_numpy() == 0


def _compute_line_signatures(
    batch: pa.RecordBatch, similarity: LineSimilarity
) -> tuple[np.ndarray, list]:
    lines = _LineBatch(batch)
    encoded = pc.dictionary_encode(lines.trimmed.filter(~lines.blank))
    texts = encoded.dictionary
    indices = encoded.indices.to_numpy()
    digests = np.frombuffer(b"".join(map(xxh3_128_digest, texts.to_pylist())), np.int64)
    columns = [
        *digests.reshape(-1, 2)[indices].T,
        similarity.band_keys(texts).take(indices),
    ]
    return lines.document[~lines.blank], [lines.position[~lines.blank], *columns]


def _fetch_line_texts(batch: pa.RecordBatch) -> tuple[np.ndarray, list]:
    lines = _LineBatch(batch)
    doc_indices, positions, line_ids = flatten_struct_lists(batch["wanted"])
    return doc_indices, [
        line_ids,
        lines.trimmed.take(lines.index(doc_indices, positions)),
    ]


def _remove_marked_lines(batch: pa.RecordBatch) -> tuple[np.ndarray, list]:
    lines = _LineBatch(batch)
    keep_mask = lines.blank.copy()
    keep_mask[lines.index(*flatten_struct_lists(batch["firsts"]))] = True
    columns = [lines.counts, lines.count(~keep_mask), lines.joined(keep_mask, "\n")]
    return np.arange(len(batch)), columns


def _get_distinct_lines(corpus: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Deduplicate lines by 128-bit hash and return each one's id, first ``place`` and ``buckets``."""
    output_ddl = "position int, high long, low long, buckets array<long>"
    return (
        flat_map_documents(
            corpus, partial(_compute_line_signatures, similarity=similarity), output_ddl
        )
        .groupBy("high", "low")
        .agg(
            F.min(F.struct(F.struct(*_LINE_KEY).alias("place"), "buckets")).alias(
                "first"
            )
        )
        .select(F.monotonically_increasing_id().alias("line"), "first.*")
    )


def _explode_lsh_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        line_ids = np.repeat(
            batch["line"].to_numpy(), batch["buckets"].value_lengths().to_numpy()
        )
        yield pa.record_batch({"bucket": batch["buckets"].flatten(), "line": line_ids})


def _find_line_components(
    corpus: DataFrame, lines: DataFrame, similarity: LineSimilarity, tile_bytes: int
) -> DataFrame:
    """Return the connected component ``root`` of every line that has a near duplicate."""
    line_buckets = lines.select("line", "buckets")
    num_keys = lines.count() * similarity.bands
    collisions = materialize_and_clean_shuffle(
        find_rows_with_duplicate_keys(
            line_buckets, _explode_lsh_buckets, "bucket long, line long", num_keys
        )
    )
    buckets = collisions.groupBy("bucket").agg(
        F.min("line").alias("leader"), F.count("*").alias("size")
    )
    hot_buckets = find_hot_keys(collisions, "bucket")
    members = materialize_and_clean_shuffle(
        join_lookup(collisions, buckets, "bucket", hot=hot_buckets)
    )

    # Re-read the text for candidate lines only.
    candidates = lines.join(members, "line", "left_semi").select("place.*", "line")
    marked_docs = join_collected_marks(corpus, candidates, "wanted", "inner")
    candidate_texts = flat_map_documents(
        marked_docs, _fetch_line_texts, "line long, text string"
    )
    texts = materialize_and_clean_shuffle(
        candidate_texts.select("line", "text").distinct()
    )

    initial_components = find_connected_components(
        _link_to_bucket_leaders(members, texts, similarity)
    )
    non_leaders = members.filter("line != leader AND size > 2").select("bucket", "line")
    tiles = _build_comparison_tiles(
        non_leaders, initial_components, texts, hot_buckets, tile_bytes
    )
    verify = partial(_verify_tiles, similarity=similarity)
    components = find_connected_components(
        initial_components.union(tiles.mapInArrow(verify, "one long, other long"))
    )
    release_tables(collisions, members, texts, initial_components)
    return components


def _link_to_bucket_leaders(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    pairs = (
        members.filter("line != leader")
        .select("line", "leader")
        .distinct()
        .join(texts, "line")
    )
    leaders = texts.toDF("leader", "leader_text")
    hot_leaders = find_hot_keys(members, "leader")
    is_similar = F.arrow_udf(
        lambda left, right: similarity.pairs_alike(left, right), "boolean"
    )
    verified_pairs = join_lookup(pairs, leaders, "leader", hot=hot_leaders).filter(
        is_similar("text", "leader_text")
    )
    return verified_pairs.select("line", "leader")


def _build_comparison_tiles(
    non_leaders: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    hot_buckets: list,
    tile_bytes: int,
) -> DataFrame:
    """Build tiles that pair each line outside a bucket's largest component with every other non-leader.

    Lines outside the largest component are hash-partitioned across a grid's rows, and all
    non-leaders across its columns, with about ``tile_bytes`` in each. This splits a large bucket
    into many tiles that can be processed in parallel.
    """
    line_stats = texts.join(components.toDF("line", "root"), "line", "left").select(
        "line",
        F.coalesce("root", "line").alias("root"),
        F.octet_length("text").alias("bytes"),
    )
    non_leaders = non_leaders.join(line_stats, "line")
    unresolved_buckets = (
        non_leaders.groupBy("bucket", "root")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("bucket")
        .agg(
            F.sum("bytes").alias("total"),
            F.max(F.struct("bytes", "root")).alias("largest"),
        )
        .filter("total > largest.bytes")
    )
    num_rows = F.ceil((F.col("total") - F.col("largest.bytes")) / tile_bytes)
    num_columns = F.ceil(F.col("total") / tile_bytes)
    row, column = (
        F.pmod(F.xxhash64("line"), count) for count in (num_rows, num_columns)
    )
    is_outside_largest = F.col("root") != F.col("largest.root")
    row_tiles = F.when(
        is_outside_largest, F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    )
    column_tiles = F.sequence(column, num_rows * num_columns - 1, num_columns)
    is_probe = is_outside_largest & (F.floor(F.col("tile") / num_columns) == row)
    return (
        join_lookup(non_leaders, unresolved_buckets, "bucket", hot=hot_buckets)
        .withColumn(
            "tile",
            F.explode(F.array_union(column_tiles, F.coalesce(row_tiles, column_tiles))),
        )
        .select("bucket", "tile", "line", "root", is_probe.alias("probes"))
        .join(texts, "line")
        .groupBy("bucket", "tile")
        .agg(F.collect_list(F.struct("text", "probes", "root")).alias("lines"))
        .select(F.sort_array("lines"))
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: LineSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = set()
        for tile in batch.column(0):
            texts, is_probe, roots = (
                field.to_numpy(zero_copy_only=False) for field in tile.values.flatten()
            )
            edges.update(
                similarity.alike(texts.tolist(), np.flatnonzero(is_probe), roots)
            )
        edge_array = np.array(list(edges), np.int64).reshape(-1, 2)
        yield pa.record_batch(list(edge_array.T), names=["one", "other"])
