"""Parquet writers for idempotent jobs, and readers for the tables they produce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from appgauge.files import glob_paths

BY_DAY = ("event_date",)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = BY_DAY,
    summary: bool = False,
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    By default, rows are written without a shuffle. Use ``summary=True`` for aggregate tables with
    small partitions to repartition the data into one file per partition.
    """
    writer = _partitioned(df, partition_by, summary).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    values: Sequence,
    column: str = "event_date",
    summary: bool = True,
) -> None:
    """Overwrite the listed partitions with ``df``, truncating any it has no rows for.

    Spark writes the new files to a staging directory and commits them once all are complete, so a
    failed job leaves the partitions unchanged.
    """
    spark = df.sparkSession
    pattern = f"{path}/{build_partition_glob(values, column)}/*.parquet"
    existing_files = set(glob_paths(spark, pattern))
    replace_partitions(df, path, [column], summary)
    written_partitions = {
        file.split("/")[-2]
        for file in glob_paths(spark, pattern)
        if file not in existing_files
    }
    for empty_partition in {
        f"{column}={value}" for value in values
    } - written_partitions:
        df.drop(column).limit(0).write.mode("overwrite").parquet(
            f"{path}/{empty_partition}"
        )


def append_rows(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = BY_DAY,
    summary: bool = False,
) -> None:
    """Append rows to a partitioned table. The caller is responsible for avoiding duplicates."""
    _partitioned(df, partition_by, summary).mode("append").parquet(path)


def append_to_log(spark: SparkSession, path: str, **values: Column) -> None:
    """Log a completed step. The entry is a single file, so the write is atomic."""
    columns = (value.alias(name) for name, value in values.items())
    spark.range(1, numPartitions=1).select(*columns).write.mode("append").parquet(path)


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or overwrite the table ``name`` in ``folder``, and read it back.

    The table has a single partition, ``edition=current``, so that a failed refresh preserves the
    previous version. Other contents of ``folder`` are unchanged.
    """
    path = f"{folder}/{name}"
    partitioned_df = df.withColumn("edition", F.lit("current"))
    overwrite_partitions(partitioned_df, path, ["current"], "edition", summary=False)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/edition=current")


def read_published_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by ``publish``."""
    return spark.read.parquet(f"{folder}/{name}/edition=current")


def read_internal_table(
    spark: SparkSession, path: str, schema: StructType, folders: str = ""
) -> DataFrame:
    """Read an internal table, or return an empty DataFrame if it does not exist yet.

    A ``folders`` glob restricts file listing to the matching partitions.
    """
    matched_paths = glob_paths(spark, f"{path}/{folders}")
    if matched_paths:
        reader = spark.read.schema(schema).option("basePath", path)
        return reader.parquet(*matched_paths).select(*schema.names)
    # limit(0) tells the optimizer that the relation is empty, so no tasks are scheduled for it.
    return spark.createDataFrame([], schema.toNullable()).limit(0)


def build_partition_glob(values: Sequence, column: str = "event_date") -> str:
    """Build a glob for ``read_internal_table`` that matches the given partition values."""
    return f"{column}={{{','.join(map(str, values))}}}"


def get_partition_values(df: DataFrame, column: str = "event_date") -> list:
    """Return the sorted distinct values of a partition column in ``df``."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def _partitioned(
    df: DataFrame, partition_by: Sequence[str], summary: bool
) -> DataFrameWriter:
    if summary:
        # Opening files dominates the cost, so parallelize the write even though there are few rows.
        df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    return df.write.partitionBy(*partition_by)
