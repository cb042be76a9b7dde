"""Intermediate results that outlive any executor, kept under ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from appgauge.files import resolve_hadoop_path
from appgauge.session import is_local_mode

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

# Paths of the intermediate tables created by this process. No other tables are ever deleted.
_materialized_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_scope: ContextVar[list[DataFrame]] = ContextVar("scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured on a cluster. Local mode falls back to a temporary folder that is deleted
    when the application exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_KEY, None) or context.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="appgauge-")
        _remove_at_exit(spark, folder)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that all readers see the same rows."""
    get_shared_folder(df.sparkSession)
    # A checkpoint keeps its source's column IDs, which can break a join between the two.
    return df.toDF(*df.columns).checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and read it back.

    A checkpoint inherits its plan's size estimate, which compounds with each join in a loop. A
    table gets a fresh estimate and supports column pruning, so it suits loops and large results.
    It is deleted by ``release_tables``, when its ``scratch_scope`` ends, or at application exit.
    """
    spark = df.sparkSession
    folder = make_unique_path(spark, "table")
    df.write.parquet(folder)
    _remove_at_exit(spark, folder)
    table = spark.read.schema(df.schema).parquet(folder)
    _materialized_table_paths[table] = folder
    _current_scope.get([]).append(table)
    return table


def release_tables(*tables: DataFrame) -> None:
    """Delete tables created by ``materialize_as_table``, ignoring other DataFrames.

    Call this only after all readers have finished.
    """
    for table in tables:
        if folder := _materialized_table_paths.pop(table, None):
            file_system, path = resolve_hadoop_path(table.sparkSession, folder)
            file_system.delete(path, True)


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Release tables created in this scope on exit, except those removed from the yielded list."""
    token = _current_scope.set(tables := [])
    try:
        yield tables
    finally:
        _current_scope.reset(token)
        release_tables(*tables)


def _remove_at_exit(spark: SparkSession, temp_folder: str) -> None:
    file_system, path = resolve_hadoop_path(spark, temp_folder)
    file_system.deleteOnExit(path)
