"""Find duplicate hashes in a large set of mostly unique hashes.

Anchors and band keys are small and mostly unique, so per-row overhead would cost more than the
search itself. They are shuffled as arrays instead, into shards sized to fit in a single task.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from appgauge.llm.arrays import coalesce_batches, find_run_starts
from appgauge.llm.documents import get_shuffle_partitions

KEYS_PER_BATCH = 1 << 19


def find_rows_with_duplicate_keys(
    source_df: DataFrame,
    map_func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema_ddl: str,
    expected_rows: int,
    keys_at_once: int = KEYS_PER_BATCH,
) -> DataFrame:
    """Return the rows of ``source_df.mapInArrow(map_func, schema_ddl)`` with a duplicate key.

    The key is the first column and must be a non-null 64-bit hash. ``expected_rows`` is only used
    to size the shards. A key that repeats within a batch is a known duplicate, so one of its rows
    goes to the key's shard and the rest are distributed evenly. This avoids skew: even a hot key
    routes only one row per batch by hash. Each partition of ``source_df`` must be materialized or
    sorted so that shard assignment is deterministic across task retries.
    """
    num_partitions = get_shuffle_partitions(source_df)
    shards = num_partitions * math.ceil(
        max(1, expected_rows) / (keys_at_once * num_partitions)
    )
    schema = StructType.fromDDL(schema_ddl)
    fields = (StructField(field.name, ArrayType(field.dataType)) for field in schema)
    packed_schema = StructType(
        [*StructType.fromDDL("shard int, shared array<boolean>"), *fields]
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(map_func(batches), keys_at_once):
            yield pa.record_batch(
                _pack_by_shard(batch, shards), names=packed_schema.names
            )

    packed_df = source_df.mapInArrow(pack_batches, packed_schema).repartitionById(
        num_partitions, "shard"
    )
    return packed_df.groupBy("shard").applyInArrow(_filter_to_duplicate_keys, schema)


def _pack_by_shard(batch: pa.RecordBatch, shards: int) -> list:
    keys = batch.column(0).to_numpy().view(np.uint64)
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    is_repeat = np.append(False, keys[1:] == keys[:-1])
    first_indices = np.flatnonzero(~is_repeat)
    repeat_indices = np.flatnonzero(is_repeat)
    key_shards = (keys[first_indices] >> 33).astype(np.int64) * shards >> 31
    repeat_shards = np.linspace(
        0, shards, len(repeat_indices), endpoint=False, dtype=np.int64
    )
    shard_ids = np.append(
        key_shards, (repeat_shards + int(keys.sum()) % shards) % shards
    ).astype(np.int32)

    pack_order = np.append(first_indices, repeat_indices)
    run_starts = find_run_starts(shard_ids)
    is_duplicate = (is_repeat | np.roll(is_repeat, -1))[pack_order]
    offsets = np.append(run_starts, len(batch))
    columns = batch.take(sort_order[pack_order]).columns
    return [
        shard_ids[run_starts],
        *(pa.ListArray.from_arrays(offsets, c) for c in (is_duplicate, *columns)),
    ]


def _filter_to_duplicate_keys(packs: pa.Table) -> pa.Table:
    is_known_duplicate, *columns = map(pc.list_flatten, packs.columns[1:])
    is_duplicate = is_known_duplicate.to_numpy() | pd.Index(
        columns[0].to_numpy()
    ).duplicated(keep=False)
    return pa.table(columns, names=packs.column_names[2:]).filter(is_duplicate)
