import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from appgauge.operators import joins, ordering
from appgauge.operators.distributions import (
    describe,
    compute_histogram,
    compute_quantiles,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.spark import get_physical_plan

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(scope="module")
def records():
    """Return (group, key, value) rows with skewed group sizes, including a null group."""
    rng = random.Random(3)
    sizes = {"huge": 2500, None: 700, "small": 5, "single": 1}
    groups = [group for group, size in sizes.items() for _ in range(size)]
    return [(group, key, rng.randint(-40, 400)) for key, group in enumerate(groups)]


@pytest.fixture
def frame(spark, records):
    return spark.createDataFrame(records, "group string, key bigint, value bigint")


def get_group_values(records, group):
    return [value for row_group, _, value in records if row_group == group]


def test_window_aggregates_span_range_partitions(frame, records):
    result_df = ordering.with_window_aggregates(
        frame,
        [F.desc("key")],
        ["group"],
        upto=ordering.running_sum("value"),
        least=ordering.running_min("value"),
        overall=ordering.group_sum("value"),
    )
    expected = []
    for group in {row[0] for row in records}:
        rows = sorted(
            (row for row in records if row[0] == group), key=lambda row: -row[1]
        )
        values = np.array([row[2] for row in rows])
        running = zip(values.cumsum().tolist(), np.minimum.accumulate(values).tolist())
        expected += [
            (*row, *aggs, int(values.sum())) for row, aggs in zip(rows, running)
        ]
    assert_same_rows(collect_rows(result_df), expected)


def test_rows_are_numbered_without_groups(frame, records):
    numbered_df = ordering.with_row_number(frame, ["key"]).select("key", "position")
    assert dict(numbered_df.collect()) == {key: key + 1 for _, key, _ in records}


@pytest.mark.parametrize("n", [3, 1200])
def test_top_rows(frame, records, n):
    top_df = ordering.top_rows(frame, n, [F.desc("value"), "key"], ["group"])
    sorted_rows = sorted(records, key=lambda row: (-row[2], row[1]))
    expected = [
        (*row, rank)
        for group in {row[0] for row in records}
        for rank, row in enumerate(
            [row for row in sorted_rows if row[0] == group][:n], 1
        )
    ]
    assert_same_rows(collect_rows(top_df), expected)


def test_sample_is_exact_uniform_and_independent_of_row_order(frame):
    def collect_sample(df, seed):
        return sorted(
            collect_rows(ordering.sample_exact(df, 500, ["group"], "key", seed)),
            key=str,
        )

    sample = collect_sample(frame, 1)
    sizes = Counter(group for group, _, _ in set(sample))
    mean_key = np.mean([key for group, key, _ in sample if group == "huge"])
    assert sizes == {"huge": 500, None: 500, "small": 5, "single": 1}
    assert mean_key == pytest.approx(1250, abs=120)
    assert (
        sample
        == collect_sample(frame.repartition(5).sortWithinPartitions("value"), 1)
        != collect_sample(frame, 2)
    )


def test_describe_matches_numpy(frame, records):
    expected = []
    for group in {row[0] for row in records}:
        values = np.array(get_group_values(records, group), dtype=float)
        stddev = float(values.std(ddof=1)) if len(values) > 1 else None
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
        expected.append(
            (group, "value", len(values), float(values.mean()), stddev, *quantiles)
        )
    assert_same_rows(collect_rows(describe(frame, ["value"], ["group"])), expected)


def test_describe_interpolates_quartiles_and_keeps_all_null_metrics(spark):
    df = spark.range(1, 5).withColumn("nothing", F.lit(None).cast("double"))
    summary_df = describe(df, ["id", "nothing"]).select(
        "metric", "n", "p25", "p50", "p75"
    )
    assert_same_rows(
        collect_rows(summary_df),
        [("id", 4, 1.75, 2.5, 3.25), ("nothing", 0, None, None, None)],
    )


def test_weighted_quantiles_match_repeated_rows(spark):
    df = spark.createDataFrame(
        [(1.0, 3), (2.0, 1), (10.0, 4)], "value double, copies bigint"
    )
    assert collect_rows(
        compute_quantiles(df, "value", {"median": 0.5}, weight="copies")
    ) == [(8, 6.0)]


def test_automatic_bins_match_numpy(spark):
    values = np.random.default_rng(5).lognormal(size=800)
    counts, edges = np.histogram(values, "auto")
    df = spark.createDataFrame([(value,) for value in values.tolist()], "value double")
    expected = zip(
        range(len(counts)), edges.tolist(), edges[1:].tolist(), counts.tolist()
    )
    assert_same_rows(collect_rows(compute_histogram(df, "value")), expected)


def test_histogram_uses_per_panel_edges_and_one_bin_for_constants(spark):
    rows = (
        [("steps", n / 4) for n in range(5)]
        + [("constant", 7.0)] * 3
        + [("steps", None)]
    )
    df = spark.createDataFrame(rows, "panel string, value double")
    assert_same_rows(
        collect_rows(compute_histogram(df, "value", bins=2, panels=["panel"])),
        [
            ("steps", 0, 0.0, 0.5, 2),
            ("steps", 1, 0.5, 1.0, 3),
            ("constant", 0, 7.0, 7.0, 3),
        ],
    )


def compute_max_partition_share(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, frame, how):
    lookup_df = spark.createDataFrame(
        [("huge", 1), ("small", 2)], "group string, label int"
    )
    hot_keys = joins.hot_keys(frame, "group", min_rows=1000)
    unsalted_df = frame.join(lookup_df, "group", how)
    assert hot_keys == ["huge"] and compute_max_partition_share(unsalted_df) > 0.7

    for salted_df in (
        joins.join_lookup(frame, lookup_df, "group", how, hot_keys),
        joins.broadcast_join_if_small(
            frame, lookup_df, ["group"], how, max_broadcast_rows=1
        ),
    ):
        assert_same_rows(collect_rows(salted_df), collect_rows(unsalted_df))
        assert (
            "Broadcast" not in get_physical_plan(salted_df)
            and compute_max_partition_share(salted_df) < 0.4
        )


def test_duplicate_rows_are_salted_when_lookup_is_too_large_to_broadcast(spark):
    duplicates_df = spark.range(4000, numPartitions=40).select(
        (F.col("id") * 0).alias("id")
    )
    joined_df = joins.broadcast_join_if_small(
        duplicates_df, spark.range(2), ["id"], max_broadcast_rows=1
    )
    assert joined_df.count() == 4000 and compute_max_partition_share(joined_df) < 0.4


def test_histogram_includes_null_panel(spark):
    df = spark.range(90).selectExpr("nullif(id % 3, 0) AS panel", "id AS value")
    counts_df = (
        compute_histogram(df, "value", panels=["panel"])
        .groupBy("panel")
        .agg(F.sum("units"))
    )
    assert dict(collect_rows(counts_df)) == {None: 30, 1: 30, 2: 30}
