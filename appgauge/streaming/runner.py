"""Read event folders as streams and start the queries that maintain streaming tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from appgauge.session import is_local_mode, session_settings
from appgauge.sources.schemas import TEXT, Table, struct_of
from appgauge.sources.sinks import append_to_log, read_internal_table
from appgauge.sources.tables import Sources, get_validated_schema, enforce_file_schema

# Without a watermark, state outgrows executor memory, so store it on disk with RocksDB.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the running queries that maintain it."""

    spark: SparkSession
    path: str
    schema: StructType
    queries: tuple[StreamingQuery, ...]

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return read_internal_table(self.spark, self.path, self.schema)

    def wait(self) -> DataFrame:
        """Block until the queries terminate and return the table. If one fails, stop them all."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamJob:
    """Output location, checkpoint location and trigger interval for a streaming job.

    Without an ``interval`` such as ``"15 minutes"``, the job processes available data and stops.
    Queries start with the Spark settings in ``defaults`` unless the session overrides them.
    """

    folder: str
    interval: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict, hash=False)

    @property
    def table(self) -> str:
        return f"{self.folder}/table"

    def with_defaults(self, settings: Mapping[str, str]) -> "StreamJob":
        """Return a copy of the job with additional ``defaults``. Existing ones take precedence."""
        return replace(self, defaults={**settings, **self.defaults})

    def for_each_batch(
        self,
        stream: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID. A crash may cause a retry."""

        def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful queries disable adaptive query execution, but batch work on their output
            # needs it to size shuffles and files. The streaming plan is already fixed by now.
            with session_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                process_batch(batch_df, batch_id)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(
            process_with_aqe
        )
        return self._start(stream.sparkSession, writer, "table")

    def append_by_day(self, stream: DataFrame, name: str) -> StreamingQuery:
        """Append to ``<folder>/<name>`` using Spark's exactly-once file sink."""
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
        return self._start(stream.sparkSession, writer.partitionBy("event_date"), name)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        # A query copies the session's settings at startup.
        with session_settings(spark, _resolve_state_conf(spark, self.defaults)):
            return writer.trigger(**trigger).start()


def _resolve_state_conf(
    spark: SparkSession, job_defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the streaming state configuration. Session settings override the defaults."""
    defaults = dict(_ROCKSDB_STATE_CONF)
    if is_local_mode(spark):
        # State partitions are never coalesced, and the default 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    defaults.update(job_defaults)
    return {key: spark.conf.get(key, default) for key, default in defaults.items()}


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a declared table's Parquet files as they are added to a folder."""
    reader = spark.readStream.schema(get_validated_schema(spark, path, table))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return enforce_file_schema(reader.parquet(path), table)


def replay(
    sources: Sources, table: Table, staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Stream a stored table in roughly ``num_batches`` micro-batches to backfill its history.

    A table with enough files is streamed in place. Otherwise it is first copied, unchanged and
    without a shuffle, into smaller files under ``staging_dir``. That copy is reused on restart.
    """
    table = sources.declared(table)
    spark = sources.spark
    path = sources.path(table)
    events = sources.read(table)
    if len(events.inputFiles()) < max(num_batches, 2):
        path = f"{staging_dir}/{table.name}"
        marker_path = f"{staging_dir}/{table.name}_receipt"
        if read_internal_table(spark, marker_path, struct_of(table=TEXT)).isEmpty():
            writer = events.select(*table.schema.names).write.mode("overwrite")
            writer.option(
                "maxRecordsPerFile", events.count() // num_batches + 1
            ).parquet(path)
            append_to_log(spark, marker_path, table=F.lit(table.name))
        events = read_internal_table(spark, path, table.schema)
    return read_stream(
        spark, path, table, max(1, round(len(events.inputFiles()) / num_batches))
    )
