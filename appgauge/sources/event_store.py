"""Reads, writes and compaction for a date-partitioned event table.

The only supported layout is Parquet files in ``event_date=<day>`` directories. Rows written as a
named batch store the batch ID in a ``delivery`` column, so it survives compaction. Logs are stored
in ``_log``, which table readers ignore.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from appgauge.concurrency import run_concurrently
from appgauge.files import glob_paths, list_data_files
from appgauge.functions.dates import day_literal, event_date_filter
from appgauge.operators.joins import union_all
from appgauge.sources.schemas import (
    DATE,
    EVENT_DATE,
    TEXT,
    SchemaError,
    Table,
    struct_of,
)
from appgauge.sources.sinks import (
    append_rows,
    append_to_log,
    build_partition_glob,
    get_partition_values,
    read_internal_table,
    replace_partitions,
    overwrite_partitions,
)

TARGET_FILE_BYTES = 64 << 20

_MAX_CONCURRENT_DAYS = 32
_BATCH_ID_FIELD = StructField("delivery", TEXT)
_BATCH_LOG_SCHEMA = struct_of(delivery=TEXT, event_date=DATE)


@dataclass(frozen=True)
class EventStore:
    """Date-partitioned storage for ``table`` at ``path``. Any other layout raises ``SchemaError``.

    New rows are rebalanced into a few files per date. Callers that will ``compact`` the store
    anyway can skip that shuffle with ``gather=False``, which keeps the input partitioning.
    """

    spark: SparkSession
    path: str
    table: Table
    gather: bool = True

    def __post_init__(self) -> None:
        children = glob_paths(self.spark, f"{self.path}/[!_.]*")
        unexpected_paths = [
            child for child in children if "event_date=" not in child.rpartition("/")[2]
        ]
        if unexpected_paths := unexpected_paths or glob_paths(
            self.spark, f"{self.path}/event_date=*/*=*"
        ):
            raise SchemaError(
                f"{self.path} is not stored by day alone: it holds {unexpected_paths[0]}"
            )

    def read(self, days: list[date] | None = None) -> DataFrame:
        """Read all stored rows, or only the partitions for ``days``."""
        schema = StructType([*self.table.schema, _BATCH_ID_FIELD, EVENT_DATE])
        partition_glob = "" if days is None else build_partition_glob(days)
        return read_internal_table(self.spark, self.path, schema, partition_glob)

    def append(self, events: DataFrame) -> None:
        """Append rows without deduplication. The caller must ensure they are new."""
        append_rows(self._as_stored(events), self.path)

    def replace_days(self, events: DataFrame) -> None:
        """Overwrite the date partitions present in ``events``."""
        replace_partitions(self._as_stored(events), self.path)

    def deliver(
        self, events: DataFrame, batch_id: str, days: list[date] | None = None
    ) -> None:
        """Idempotently write ``events`` as batch ``batch_id``, preserving all other rows.

        A new batch is appended. Its dates are logged before the write, so that a rerun, correction
        or retry after a failure can rewrite those partitions without the batch's previous rows.
        Pass ``days`` if the dates in ``events`` are already known, to avoid an extra scan.
        """
        log_path = f"{self.path}/_log/deliveries"
        attempts = read_internal_table(self.spark, log_path, _BATCH_LOG_SCHEMA).filter(
            F.col("delivery") == batch_id
        )
        logged_days = get_partition_values(attempts)
        events = events.withColumn("delivery", F.lit(batch_id))
        days = get_partition_values(events) if days is None else days
        if new_days := sorted(set(days).difference(logged_days)):
            exploded_days = F.explode(F.array(*map(day_literal, new_days)))
            append_to_log(
                self.spark, log_path, delivery=F.lit(batch_id), event_date=exploded_days
            )
        if logged_days:
            retained_events = self.read(logged_days).filter(
                ~F.col("delivery").eqNullSafe(batch_id)
            )
            merged_events = self._as_stored(
                union_all(
                    retained_events, events.filter(event_date_filter(logged_days))
                )
            )
            overwrite_partitions(merged_events, self.path, logged_days, summary=False)
        if new_days:
            self.append(events.filter(~event_date_filter(logged_days)))

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> list[date]:
        """Compact partitions whose files average well below the target size, and return their dates.

        Each partition is coalesced in a separate job, without a shuffle. Its old files are
        replaced only after all its new files are written.
        """
        if not glob_paths(self.spark, f"{self.path}/event_date=*"):
            return []
        partition_date = F.regexp_extract(
            "path", "event_date=([^/]+)/[^/]+$", 1
        ).try_cast(DATE)
        fragmented_partitions = sorted(
            list_data_files(self.spark, self.path)
            .groupBy(partition_date.alias("event_date"))
            .agg(
                F.count("*").alias("files"),
                (F.sum("length") / target_file_bytes).alias("full_files"),
            )
            .filter("files > ceil(2 * full_files) AND event_date IS NOT NULL")
            .select("event_date", F.ceil("full_files"))
            .collect()
        )

        def compact_partitions(partitions: list[tuple[date, int]]) -> None:
            for event_date, num_files in partitions:
                replace_partitions(
                    self.read([event_date]).coalesce(max(num_files, 1)), self.path
                )

        if concurrency := min(
            len(fragmented_partitions),
            self.spark.sparkContext.defaultParallelism,
            _MAX_CONCURRENT_DAYS,
        ):
            run_concurrently(
                self.spark,
                *(
                    partial(compact_partitions, fragmented_partitions[i::concurrency])
                    for i in range(concurrency)
                ),
            )
        return [row.event_date for row in fragmented_partitions]

    def _as_stored(self, events: DataFrame) -> DataFrame:
        """Align ``events`` with the storage schema, and rebalance by date if ``gather`` is set.

        Rebalancing produces one file for a small partition and splits a large one.
        """
        df = union_all(self.read([]), events)
        return df.hint("rebalance", "event_date") if self.gather else df
