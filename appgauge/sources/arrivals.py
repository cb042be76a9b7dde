"""Incremental reads of event files that a recurring job has not fully processed.

Events can arrive any number of days late, so a date filter cannot identify new ones, and Spark
cannot prune files by ``loaded_at``. Each job therefore logs the files it has fully processed. The
log is only an optimization: a file that is not logged, or has since been rewritten, is read again.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.files import list_data_files
from appgauge.functions.dates import timestamp_ntz_literal
from appgauge.sources import schemas
from appgauge.sources.schemas import TEXT, Table, struct_of
from appgauge.sources.sinks import read_internal_table
from appgauge.sources.tables import Sources, get_validated_schema, enforce_file_schema

_LOG_SCHEMA = struct_of(file=TEXT)


@dataclass(frozen=True)
class FileArrivalTracker:
    sources: Sources
    log: str

    def events(self) -> tuple[DataFrame, DataFrame]:
        """Return feed events and messages from files not yet marked as processed."""
        return self.unfinished(schemas.FEED), self.unfinished(schemas.MESSAGES)

    def finish(self, files: DataFrame) -> None:
        """Mark the keys in the ``file`` column as processed so that later reads skip them."""
        files.select("file").dropna().hint("rebalance").write.mode("append").parquet(
            self.log
        )

    def finish_before(self, events: DataFrame, cutoff: datetime) -> None:
        """Mark files in ``events`` as processed if all their rows arrived before ``cutoff``."""
        latest_arrivals = events.groupBy("file").agg(
            F.max("loaded_at").alias("loaded_at")
        )
        self.finish(latest_arrivals.filter(arrived_between(None, cutoff)))

    def unfinished(self, table: Table) -> DataFrame:
        """Read files not yet marked as processed, adding each row's file key as ``file``.

        Catalog tables are read in full, with a null file key.
        """
        spark = self.sources.spark
        null_file_key = F.lit(None).cast(TEXT)
        if self.sources.in_catalog(table):
            return self.sources.read(table).withColumn("file", null_file_key)
        path = self.sources.path(table)
        processed_files = read_internal_table(spark, self.log, _LOG_SCHEMA)
        pending_files = list_data_files(spark, path, _file_key()).join(
            processed_files, "file", "left_anti"
        )
        # Only file paths are collected, and Spark's file index keeps those on the driver anyway.
        paths = [row.path for row in pending_files.select("path").collect()]
        if not paths:
            return self.sources.read(table).limit(0).withColumn("file", null_file_key)
        table = self.sources.declared(table)
        df = spark.read.schema(get_validated_schema(spark, paths[0], table)).parquet(
            *paths
        )
        return enforce_file_schema(df, table, _file_key())


def arrived_between(start: datetime | None, end: datetime) -> Column:
    """Return a filter for ``start <= loaded_at < end``; ``start=None`` omits the lower bound."""
    before_end = F.col("loaded_at") < timestamp_ntz_literal(end)
    return (
        before_end
        if start is None
        else before_end & (F.col("loaded_at") >= timestamp_ntz_literal(start))
    )


def summarize_files(
    events: DataFrame, intervals: Sequence[tuple[datetime | None, datetime]]
) -> DataFrame:
    """Return the latest ``loaded_at`` per ``file``, event date and arrival interval.

    Events outside all intervals are grouped separately. This small summary can be used in place of
    the events to find an interval's files and dates, and to identify fully processed files.
    """
    interval_index = F.coalesce(
        *(F.when(arrived_between(*bounds), i) for i, bounds in enumerate(intervals))
    )
    return (
        events.groupBy("file", "event_date", interval_index.alias("span"))
        .agg(F.max("loaded_at").alias("loaded_at"))
        .drop("span")
    )


def file_path_filter(file_keys: Sequence[str | None]) -> Column:
    """Return a filter that prunes a ``FileArrivalTracker.unfinished`` scan to the given files.

    Paths are compared to avoid building a file key for every row. Catalog tables are not filtered.
    """
    if None in file_keys:
        return F.lit(True)
    paths = [file_key.rsplit(" ", 2)[0] for file_key in file_keys]
    return F.col("_metadata.file_path").isin(paths) if paths else F.lit(False)


def _file_key() -> Column:
    modified_at_ms = F.unix_millis("_metadata.file_modification_time")
    return F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified_at_ms
    ).alias("file")
