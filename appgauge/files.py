"""Path utilities for any Hadoop-compatible file system that Spark can read."""

from pyspark.sql import Column, DataFrame, SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def list_data_files(
    spark: SparkSession, location: str, *extra_columns: Column
) -> DataFrame:
    """Return the ``path`` and ``length`` of a table's data files without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
    )
    return files.select("path", "length", *extra_columns)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
