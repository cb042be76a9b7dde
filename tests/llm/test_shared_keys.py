import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from appgauge.llm.shared_keys import _pack_by_shard, find_rows_with_duplicate_keys
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.spark import get_physical_plan


@pytest.mark.parametrize("expected_rows", [0, 100_000])
def test_finds_rows_with_duplicate_keys_in_one_shuffle(spark, expected_rows):
    key_expr = "xxhash64(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 = 0 THEN id % 21000 ELSE id END)"
    df = spark.range(0, 45_000, 1, 2).selectExpr(f"{key_expr} AS key", "id")
    duplicates = find_rows_with_duplicate_keys(
        df, iter, "key long, id long", expected_rows, keys_at_once=5000
    )
    with_counts = df.withColumn("copies", F.count("*").over(Window.partitionBy("key")))
    assert get_physical_plan(duplicates).count("Exchange") == 1
    assert_same_rows(
        collect_rows(duplicates),
        collect_rows(with_counts.filter("copies > 1").drop("copies")),
    )


def test_skewed_key_is_balanced_across_shards():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 30_000)
    keys[::3] = 7
    shard_ids, _, packed_rows = _pack_by_shard(
        pa.record_batch({"key": keys}), shards=20
    )
    shard_sizes = np.bincount(shard_ids, packed_rows.value_lengths())
    assert (
        shard_sizes.sum() == len(keys) and shard_sizes.max() < 1.2 * shard_sizes.mean()
    )
