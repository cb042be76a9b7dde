"""Connected components and PageRank on the messaging graph.

Both algorithms use iterative joins. Each pass is written to shared storage, so a lost executor costs
at most one pass, and high-degree nodes such as a help desk are salted wherever they are a join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.functions.hashing import seeded_hash
from appgauge.functions.numeric import sum_columns
from appgauge.operators.joins import (
    HOT_KEY_ROWS,
    join_group_summary,
    hot_keys,
    join_lookup,
    union_all,
)
from appgauge.operators.replies import filter_messages_between_users
from appgauge.workspace import materialize_as_table, release_tables

_STEPS_PER_PASS = 6


def messenger_connected_components(messages: DataFrame) -> DataFrame:
    """Return each user's connected component, identified by its minimum user id, and its size.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the node
    with the minimum hash among itself and its neighbours. The graph shrinks by a constant factor per
    hash, so even a long chain takes a logarithmic number of passes.
    """
    edges, num_edges = _materialize_edges(
        filter_messages_between_users(messages), "user_id", "receiver_id"
    )
    initial_num_edges, contractions = num_edges, []
    while num_edges or not contractions:
        # Use each seed twice so a hub can take its min-hash neighbour's label, then merge the rest.
        mapping = materialize_as_table(
            _find_contraction_targets(edges, seed=len(contractions) // 2)
        )
        contractions.append((mapping, num_edges))
        hot_nodes = _find_hot_nodes(_symmetrize_edges(edges), "node", num_edges)
        previous_edges = edges
        for endpoint in ("low", "high"):
            edges = join_lookup(
                edges,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                hot=hot_nodes,
            )
        edges, num_edges = _materialize_edges(edges, "new_low", "new_high")
        release_tables(previous_edges)

    # Propagate root labels from the final contracted graph back to the original users.
    roots, _ = contractions[-1]
    for mapping, num_edges in reversed(contractions[:-1]):
        target_roots = roots.toDF("target", "root")
        hot_nodes = _find_hot_nodes(mapping, "target", num_edges)
        resolved = join_lookup(mapping, target_roots, "target", "left", hot_nodes)
        roots = resolved.select("node", F.coalesce("root", "target"))

    members = materialize_as_table(roots.toDF("user_id", "root"))
    release_tables(edges, *(mapping for mapping, _ in contractions))
    components = members.groupBy("root").agg(
        F.min("user_id").alias("component_id"), F.count("*").alias("component_size")
    )
    hot_roots = _find_hot_nodes(members, "root", initial_num_edges)
    return join_lookup(members, components, "root", hot=hot_roots).drop("root")


def compute_pagerank(
    messages: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.005,
    max_passes: int = 100,
) -> DataFrame:
    """Compute each user's message-weighted PageRank to a relative error of about ``tolerance``.

    Iterates ``visits = 1 + damping * inflow`` and normalizes to a sum of 1 at the end. This is
    equivalent to uniform teleportation from dangling nodes (users who sent nothing), and needs no
    global aggregation between steps.
    """
    pair_counts = materialize_as_table(
        filter_messages_between_users(messages)
        .groupBy("user_id", "receiver_id")
        .count()
    )
    hot_nodes = hot_keys(pair_counts, "user_id")
    sent_counts = pair_counts.groupBy("user_id").agg(F.sum("count").alias("sent"))
    edges = materialize_as_table(
        join_lookup(pair_counts, sent_counts, "user_id", hot=hot_nodes).select(
            "user_id",
            "receiver_id",
            (damping * F.col("count") / F.col("sent")).alias("share"),
        )
    )
    base_ranks = materialize_as_table(
        pair_counts.select(
            F.explode(F.array("user_id", "receiver_id")).alias("user_id")
        )
        .distinct()
        .withColumn("visits", F.lit(1.0))
    )
    release_tables(pair_counts)

    def compute_contributions(source_ranks: DataFrame) -> DataFrame:
        edges_with_ranks = join_lookup(
            edges, source_ranks.select("user_id", "visits"), "user_id", hot=hot_nodes
        )
        return base_ranks.union(
            edges_with_ranks.select("receiver_id", F.col("visits") * F.col("share"))
        )

    # The total change in a pass is at most this fraction of the previous pass's change, so the
    # remaining error is estimated as a geometric series from the latest delta.
    decay = damping**_STEPS_PER_PASS
    # Rank sinks converge slowest, so initialize ranks at the steady-state value of a closed cycle.
    ranks = base_ranks.withColumn("visits", F.lit(1 / (1 - damping)))
    for _ in range(max_passes):
        step_ranks = previous_ranks = ranks
        for _ in range(_STEPS_PER_PASS - 1):
            step_ranks = (
                compute_contributions(step_ranks)
                .groupBy("user_id")
                .agg(*sum_columns("visits"))
            )
        start_ranks = ranks.select("user_id", F.col("visits").alias("start"))
        ranks = materialize_as_table(
            union_all(compute_contributions(step_ranks), start_ranks)
            .groupBy("user_id")
            .agg(*sum_columns("visits", "start"))
        )
        release_tables(previous_ranks)
        estimated_error = F.abs(F.col("visits") - F.col("start")) * (
            decay / (1 - decay)
        )
        if ranks.filter(estimated_error > tolerance * F.col("visits")).isEmpty():
            release_tables(edges, base_ranks)
            ranks_with_total = join_group_summary(
                ranks, ranks.agg(F.sum("visits").alias("all_visits"))
            )
            return ranks_with_total.select(
                "user_id", (F.col("visits") / F.col("all_visits")).alias("score")
            )
    raise RuntimeError(f"influence scores did not settle within {max_passes} passes")


def _materialize_edges(df: DataFrame, column: str, other: str) -> tuple[DataFrame, int]:
    """Materialize and count the distinct undirected edges between two columns, without self-loops."""
    edges = materialize_as_table(
        df.filter(F.col(column) != F.col(other))
        .select(
            F.least(column, other).alias("low"), F.greatest(column, other).alias("high")
        )
        .distinct()
    )
    return edges, edges.count()


def _find_hot_nodes(df: DataFrame, key: str, num_edges: int) -> list:
    """Return the hot keys, skipping the scan if the graph has too few edges to contain any."""
    return hot_keys(df, key) if num_edges >= HOT_KEY_ROWS else []


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "low", "high", "high", "low").alias("node", "neighbour")
    )


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    node_has_lower_hash = seeded_hash(seed, "node") < seeded_hash(seed, "neighbour")
    candidate = F.when(node_has_lower_hash, F.col("node")).otherwise(F.col("neighbour"))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min_by(candidate, seeded_hash(seed, candidate)).alias("target"))
    )
