"""State management utilities for the streaming jobs."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from appgauge.files import glob_paths
from appgauge.functions.numeric import total
from appgauge.operators.joins import union_all
from appgauge.sources.schemas import BIGINT, INT, struct_of
from appgauge.sources.sinks import (
    build_partition_glob,
    get_partition_values,
    read_internal_table,
    replace_partitions,
)
from appgauge.workspace import materialize

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Row tracking costs an extra key lookup per write, only to report a query's ``numRowsTotal``.
DISABLE_STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}
# With any other limit, Spark measures the Arrow batch after every row. Fixed-width rows do not
# need that check, since the row limit already bounds the batch size.
UNLIMITED_ARROW_BATCH_BYTES_CONF = {ARROW_BATCH_BYTES_KEY: str(2**31 - 1)}

# The persisted state layout depends on this value, so changing it requires a new job folder.
_NUM_BUCKETS = 1_024
_BATCHES_PER_COMPACTION = 25


def pre_aggregate(
    stream: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Group each Arrow batch by ``keys``, taking the ``sum``, ``min`` or ``max`` of other columns.

    Stateful operators send all rows for a key to one task, so this reduces skew from hot keys.
    """
    schema = stream.select(*keys, *aggregates).schema
    output_cols = [
        *keys,
        *(f"{name}_{function}" for name, function in aggregates.items()),
    ]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(keys, use_threads=False)
            combined = groups.aggregate(list(aggregates.items())).select(output_cols)
            yield from combined.rename_columns(schema.names).to_batches()

    return stream.select(*schema.names).mapInArrow(combine, schema.toNullable())


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears."""
    return pre_aggregate(stream, stream.columns).dropDuplicates()


def stamped(stream: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column that identifies the micro-batch and is stable across retries."""
    return stream.withColumn("batch_time", F.current_timestamp())


def build_changelog(updates: DataFrame, *array_cols: str) -> DataFrame:
    """Emit each updated key's new state with ``sign`` 1 and its previous state with ``sign`` -1.

    Both ``updates`` and the records in ``array_cols`` need a ``batch_time`` from ``stamped``. The
    signed sum of any value computed from the two rows is the delta for this micro-batch.
    """
    sign = F.col("sign")
    batch_time = F.col("batch_time")

    def filter_records(name: str) -> Column:
        return F.filter(
            name, lambda record: (sign > 0) | (record["batch_time"] != batch_time)
        )

    signed_df = updates.withColumn("sign", F.explode(F.lit([1, -1])))
    return signed_df.withColumns({name: filter_records(name) for name in array_cols})


def aggregate_bucketed_state(
    stream: DataFrame,
    period: str,
    hash_keys: Sequence[str],
    dimensions: Sequence[str],
    **aggregates: str,
) -> DataFrame:
    """Accumulate a stream's records in hash buckets per ``period`` and emit the updated buckets.

    State store overhead is per key, so each bucket holds records for many ``hash_keys`` values, as
    one array per column. Within a chunk of Arrow batches, rows with the same ``period``,
    ``hash_keys`` and ``dimensions`` are merged using the ``sum``, ``min`` or ``max`` of the other
    columns. Use ``build_bucket_changelog`` to unpack a micro-batch of the result.
    """
    bucket_keys = [period, "bucket"]
    group_keys = [period, "bucket", *hash_keys, *dimensions]
    bucketed_df = stream.withColumn(
        "bucket", F.pmod(F.xxhash64(*hash_keys), _NUM_BUCKETS).cast(INT)
    )
    agg_exprs = (
        F.call_function(function, name).alias(name)
        for name, function in aggregates.items()
    )
    columns = [*hash_keys, *dimensions, *aggregates]
    list_exprs = (F.collect_list(name).alias(name) for name in columns)
    schema = (
        bucketed_df.groupBy(*group_keys)
        .agg(*agg_exprs)
        .groupBy(*bucket_keys)
        .agg(*list_exprs)
        .schema
    )
    output_cols = [
        *hash_keys,
        *dimensions,
        *(f"{name}_{function}" for name, function in aggregates.items()),
    ]

    def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.Table.from_batches, batched(batches, _BATCHES_PER_COMPACTION)
        ):
            records = chunk.group_by(group_keys, use_threads=False).aggregate(
                list(aggregates.items())
            )
            indexed = records.select(bucket_keys).append_column(
                "fact", [np.arange(len(records))]
            )
            buckets = indexed.group_by(bucket_keys, use_threads=False).aggregate(
                [("fact", "list")]
            )
            indices = buckets["fact_list"].combine_chunks()
            values = records.select(output_cols).take(indices.values).columns
            arrays = (
                pa.ListArray.from_arrays(indices.offsets, v.combine_chunks())
                for v in values
            )
            yield from pa.table(
                [*buckets.select(bucket_keys).columns, *arrays], schema.names
            ).to_batches()

    return stamped(
        bucketed_df.select(*group_keys, *aggregates)
        .mapInArrow(pack_buckets, schema.toNullable())
        .transform(stamped)
        .groupBy(*bucket_keys)
        .agg(F.collect_list(F.struct("batch_time", *columns)).alias("packs"))
    )


def build_bucket_changelog(updated_buckets: DataFrame, *columns: str) -> DataFrame:
    """Apply ``build_changelog`` to updated buckets, flattening records to one array per column."""
    return (
        build_changelog(updated_buckets, "packs")
        .filter(F.size("packs") > 0)
        .withColumns({name: F.flatten(f"packs.{name}") for name in columns})
        .drop("packs", "batch_time")
    )


def with_running_totals(stream: DataFrame, totals: DataFrame) -> DataFrame:
    """Union a stream's new rows with its updated aggregate rows, flagged by ``is_total``.

    In update mode, an aggregation emits only its new values. Including the input rows lets a
    micro-batch derive the previous values it needs to retract.
    """
    return union_all(
        totals.withColumn("is_total", F.lit(True)),
        stream.withColumn("is_total", F.lit(False)),
    )


@dataclass(frozen=True)
class SummaryTable:
    """A small table updated by micro-batches, keyed by ``keys`` and partitioned by the first key.

    Each partition has two slots. A batch reads the latest slot written by an earlier batch and
    overwrites the other, so it is safe to retry at any point and the folder count stays bounded.
    """

    path: str
    keys: Sequence[str]

    def add(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """Add signed counts and return the non-zero totals in the affected partitions."""
        count_cols = [name for name in deltas.columns if name not in self.keys]
        sums = [total(name).alias(name) for name in count_cols]
        is_non_zero = F.exists(F.array(*count_cols), lambda count: count != 0)
        return self._fold(
            deltas.groupBy(*self.keys).agg(*sums), batch_id, sums, is_non_zero
        )

    def replace(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Upsert rows by key and return the contents of the affected partitions."""
        value_cols = [name for name in updates.columns if name not in self.keys]
        latest_values = [
            F.max_by(name, F.isnull("batch_id")).alias(name) for name in value_cols
        ]
        return self._fold(updates, batch_id, latest_values, F.lit(True))

    def _fold(
        self,
        updates: DataFrame,
        batch_id: int,
        agg_exprs: list[Column],
        is_active: Column,
    ) -> DataFrame:
        updates, partition_col = materialize(updates), self.keys[0]
        partition_glob = build_partition_glob(
            get_partition_values(updates, partition_col), partition_col
        )
        schema = StructType([*updates.schema, *struct_of(batch_id=BIGINT, slot=INT)])

        def read_partitions() -> DataFrame:
            return read_internal_table(
                updates.sparkSession, self.path, schema, partition_glob
            )

        # A newly inactive row is written once more as a tombstone, so no slot is left empty.
        latest = F.max(F.struct("batch_id", "slot")).over(
            Window.partitionBy(partition_col)
        )
        merged = (
            union_all(read_partitions().filter(F.col("batch_id") < batch_id), updates)
            .withColumn("latest", latest)
            .filter(
                F.isnull("batch_id")
                | (F.col("batch_id") == F.col("latest.batch_id")) & is_active
            )
            .groupBy(
                *self.keys, F.coalesce(1 - F.col("latest.slot"), F.lit(0)).alias("slot")
            )
            .agg(*agg_exprs)
            .withColumn("batch_id", F.lit(batch_id).cast(BIGINT))
        )
        replace_partitions(merged, self.path, [partition_col, "slot"], summary=True)
        return (
            read_partitions()
            .filter((F.col("batch_id") == batch_id) & is_active)
            .select(*updates.columns)
        )


@dataclass(frozen=True)
class BatchLedger:
    """A Parquet log of each micro-batch's entries, partitioned by ``column`` and ``batch_id``.

    A retried micro-batch overwrites its own entries. Results are recomputed only from the
    partitions that changed, so days with no new events are not reprocessed.
    """

    spark: SparkSession
    path: str
    column: str

    def record(self, entries: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's entries."""
        # Rebalance to write one file per small partition while splitting large ones across tasks.
        batch_df = entries.withColumn("batch_id", F.lit(batch_id)).hint(
            "rebalance", self.column
        )
        replace_partitions(batch_df, self.path, [self.column, "batch_id"])

    def days(self, batch_id: int | None = None) -> list[date]:
        """List the days with entries for ``batch_id``, or for any micro-batch if omitted."""
        suffix = "" if batch_id is None else f"/batch_id={batch_id}"
        paths = glob_paths(self.spark, f"{self.path}/{self.column}=*{suffix}")
        return [
            date.fromisoformat(path.removesuffix(suffix).rpartition("=")[2])
            for path in paths
        ]

    def read(self, schema: StructType, days: Sequence[date]) -> DataFrame:
        """Read the entries for the given days, including their ``batch_id``."""
        read_schema = StructType([*schema, StructField("batch_id", BIGINT)])
        return read_internal_table(
            self.spark, self.path, read_schema, build_partition_glob(days, self.column)
        )
