import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from appgauge import Sources
from appgauge.operators import graph, joins, replies
from appgauge.plans.messenger_sql import REPLY_RATES
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)
from tests.support.tables import message_row


@pytest.fixture
def salt_small_hubs(monkeypatch):
    monkeypatch.setattr(joins.hot_keys, "__defaults__", (20,))
    monkeypatch.setattr(graph, "HOT_KEY_ROWS", 20)


def make_messages_df(sources_of, edges):
    return sources_of(
        messages=[message_row(*edge, "2024-01-01") for edge in edges]
    ).messages()


def test_reply_must_be_strictly_later_and_within_one_day(sources_of):
    messages_df = sources_of(
        messages=[
            message_row(1, 2, "2024-01-01 10:00"),
            message_row(1, 2, "2024-01-01 10:00"),
            message_row(2, 1, "2024-01-01 10:00"),
            message_row(2, 1, "2024-01-01 10:00:00.5"),
            message_row(1, 2, "2024-01-02 10:00:00.5"),
            message_row(3, 3, "2024-01-03"),
            message_row(3, None, "2024-01-03"),
        ]
    ).messages()
    assert_same_rows(
        collect_rows(replies.reply_rates(messages_df)),
        [
            (date(2024, 1, 1), 4, 1, 3, 0.75, 0.5),
            (date(2024, 1, 2), 1, 1, 0, 0.0, None),
        ],
    )


def test_replies_are_found_across_partitions(spark, awkward_dir, spread_out):
    rates_df = replies.reply_rates(Sources(spark, awkward_dir).messages())
    assert_matches_sql(rates_df, connect(awkward_dir), REPLY_RATES)


def test_connected_components_on_chain_star_and_random_edges(
    sources_of, salt_small_hubs
):
    rng = random.Random(2)
    chain = [(n, n + 1) if n % 3 else (n + 1, n) for n in range(1000, 2500)]
    star = [(-(2**63), 2**40 + n) for n in range(300)]
    random_edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(300)]
    edges = [*chain, *star, *star, *random_edges, (9000, 9000), (9001, None)]

    components = {}
    for src, dst in edges:
        if dst not in (src, None):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (user, min(members), len(members)) for user, members in components.items()
    ]
    assert_same_rows(
        collect_rows(
            graph.messenger_connected_components(make_messages_df(sources_of, edges))
        ),
        expected,
    )


def compute_exact_page_rank(edges):
    edge_weights = Counter((src, dst) for src, dst in edges if dst not in (src, None))
    user_index = {
        user: i
        for i, user in enumerate({user for edge in edge_weights for user in edge})
    }
    adjacency = np.zeros((len(user_index), len(user_index)))
    for (sender, receiver), weight in edge_weights.items():
        adjacency[user_index[receiver], user_index[sender]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    damped_transitions = 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            user_index,
            np.linalg.solve(
                np.eye(len(user_index)) - damped_transitions,
                [0.15 / len(user_index)] * len(user_index),
            ),
        )
    )


def test_pagerank_handles_cycles_fan_in_and_dangling_nodes(sources_of, salt_small_hubs):
    fan_in = [(n, 500) for n in range(300)] + [(n, n + 1) for n in range(500, 515)]
    cycles = [
        (515, 600),
        *((600 + n, 600 + (n + 1) % 5) for n in range(5)),
        (700, 701),
        (701, 700),
    ]
    edges = [
        *fan_in,
        *cycles,
        *((800, n) for n in range(50)),
        *[(800, 2**62)] * 40,
        (9, 9),
        (8, None),
    ]
    scores = dict(graph.compute_pagerank(make_messages_df(sources_of, edges)).collect())
    assert scores == pytest.approx(compute_exact_page_rank(edges), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_matches_exact_solution_on_sample_data(spark, sample_dir):
    messages_df = Sources(spark, sample_dir).messages()
    expected = compute_exact_page_rank(
        collect_rows(messages_df.select("user_id", "receiver_id"))
    )
    assert dict(graph.compute_pagerank(messages_df).collect()) == pytest.approx(
        expected, rel=0.01
    )
