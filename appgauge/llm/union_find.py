"""Distributed connected components using union-find.

Each task runs union-find on its partition of the edges. Nodes shared by several tasks connect those
tasks' roots, giving a contracted graph for the next pass. Edges are partitioned by node and roots
are chosen at random, so the graph shrinks by a constant factor per pass, even for one long chain.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appgauge.llm.arrays import coalesce_batches, mix64
from appgauge.llm.documents import find_hot_keys, materialize_and_clean_shuffle
from appgauge.operators.joins import join_lookup
from appgauge.workspace import release_tables

EDGES_PER_BATCH = 1 << 19


def find_connected_components(
    edges: DataFrame, links_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return a materialized table mapping each ``node`` to its component's arbitrary ``root``.

    ``edges`` has two non-null bigint columns and may contain duplicates in either direction. Each
    task holds at most about ``links_at_once`` edges at a time, and iteration stops once no more
    than that many remain between roots.
    """
    forests: list[DataFrame] = []

    def build_forest(partitioned_edges: DataFrame) -> DataFrame:
        union_find = partial(
            _build_local_forests, seed=len(forests), links_at_once=links_at_once
        )
        return materialize_and_clean_shuffle(
            partitioned_edges.mapInArrow(union_find, "node long, root long")
        )

    while not forests or edges.count() > links_at_once:
        bidirectional = F.stack(F.lit(2), *edges.columns, *reversed(edges.columns))
        # Rebalancing handles skew by splitting a high-degree node's edges across tasks.
        partitioned_edges = edges.select(bidirectional.alias("node", "other")).hint(
            "rebalance", "node"
        )
        forest = build_forest(partitioned_edges.sortWithinPartitions("node"))
        if forests:
            release_tables(edges)
        forests.append(forest)
        edges = materialize_and_clean_shuffle(_find_edges_between_roots(forest))

    roots = build_forest(edges.coalesce(1))
    for forest in reversed(forests):
        parent_roots = roots
        hot_roots = find_hot_keys(forest, "root")
        joined = join_lookup(
            _select_min_roots(forest),
            parent_roots.toDF("root", "onward"),
            "root",
            "left",
            hot_roots,
        )
        roots = materialize_and_clean_shuffle(
            joined.select("node", F.coalesce("onward", "root").alias("root"))
        )
        release_tables(parent_roots)
    release_tables(edges, *forests)
    return roots


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in the component of each node ``0 .. num_nodes - 1``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _build_local_forests(
    batches: Iterator[pa.RecordBatch], seed: int, links_at_once: int
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, links_at_once):
        endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
        hashes = mix64(endpoints.view(np.uint64), seed)
        _, first_indices, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = find_roots(len(first_indices), *local_ids.reshape(2, -1))
        yield pa.record_batch([nodes, nodes[roots]], names=["node", "root"])


def _find_edges_between_roots(forest: DataFrame) -> DataFrame:
    """Return edges connecting the roots that share a node.

    A node has one row per task that saw it, so the window stays small even for high-degree nodes.
    """
    min_root = F.min("root").over(Window.partitionBy("node"))
    return (
        forest.select("root", min_root.alias("least"))
        .filter("root != least")
        .distinct()
    )


def _select_min_roots(forest: DataFrame) -> DataFrame:
    return forest.groupBy("node").agg(F.min("root").alias("root"))
