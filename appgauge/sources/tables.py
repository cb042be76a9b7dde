"""Schema-validating readers for input tables from Parquet, a catalog or any other DataFrame.

Event tables are returned with an ``event_date`` column, the only column operators use to filter by
day. If a table is partitioned by it, partition pruning limits a daily job to one day's files.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from appgauge.files import resolve_hadoop_path
from appgauge.functions.dates import to_event_date, to_utc_ntz
from appgauge.sources import schemas
from appgauge.sources.schemas import EVENT_DATE, LOADED_AT, Table

# Spark reads a column missing from a file as null unless it has a default. These sentinel defaults
# never occur in real data, so they distinguish a missing column from null values.
_MISSING_COLUMN_SENTINELS = {
    schemas.BIGINT: "-9223372036854770123L",
    schemas.INT: "-2147480123",
    schemas.TEXT: "'(this file lacks the column)'",
    schemas.DATE: "DATE'9999-01-23'",
    schemas.TIMESTAMP_NTZ: "TIMESTAMP_NTZ'9999-01-23 01:23:45.678901'",
}


def _has_event_date_column(schema: StructType) -> bool:
    return (
        EVENT_DATE.name in schema.names
        and schema[EVENT_DATE.name].dataType == schemas.DATE
    )


def enforce_schema(df: DataFrame, table: Table, *extra_columns: Column) -> DataFrame:
    """Enforce a table's schema on a batch or streaming DataFrame from any source, such as JDBC.

    Timezone-aware timestamps are converted to UTC, regardless of the session time zone.
    """
    table.check(df.schema)
    tz_cols = [
        name
        for name in table.schema.names
        if df.schema[name].dataType == TimestampType()
    ]
    if tz_cols:
        df = df.withColumns({name: to_utc_ntz(name) for name in tz_cols})
    day = (
        F.col(EVENT_DATE.name)
        if _has_event_date_column(df.schema)
        else to_event_date("time")
    )
    date_cols = [day.alias(EVENT_DATE.name)] if table.holds_events else []
    return df.select(*table.schema.names, *date_cols, *extra_columns)


def get_validated_schema(spark: SparkSession, path: str, table: Table) -> StructType:
    """Validate one file in ``path`` against the declared schema and return the read schema."""
    file_schema = spark.read.parquet(path).schema
    table.check(file_schema)
    columns = [
        StructField(
            name, dtype, metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]}
        )
        for name, dtype in ((column.name, column.dataType) for column in table.schema)
    ]
    return StructType(
        [*columns, EVENT_DATE] if _has_event_date_column(file_schema) else columns
    )


def enforce_file_schema(
    df: DataFrame, table: Table, *extra_columns: Column
) -> DataFrame:
    """Apply ``enforce_schema`` to a multi-file read, failing if any file is missing a column.

    ``df`` must be read with ``get_validated_schema``. The check runs during the scan, so only the
    days and columns that a job uses are read.
    """

    def require_column(column: StructField) -> Column:
        message = F.lit(f"{table.name}: {column.name} is missing from one of the files")
        is_missing = F.col(column.name) == F.expr(
            _MISSING_COLUMN_SENTINELS[column.dataType]
        )
        return F.when(is_missing, F.raise_error(message)).otherwise(F.col(column.name))

    validated_df = df.withColumns(
        {column.name: require_column(column) for column in table.schema}
    )
    return enforce_schema(validated_df, table, *extra_columns)


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a declared table from Parquet. Timezone-aware timestamps are read as UTC."""
    schema, (file_system, location) = get_validated_schema(
        spark, path, table
    ), resolve_hadoop_path(spark, path)
    if file_system.isFile(location):
        return enforce_schema(spark.read.schema(table.schema).parquet(path), table)
    return enforce_file_schema(spark.read.schema(schema).parquet(path), table)


@dataclass(frozen=True)
class Sources:
    """Locations and readers for a job's input tables.

    A table is looked up by its name in ``paths``, then as ``<folder>/<name>.parquet``, and
    otherwise as ``<database>.<name>`` in the session's catalog. With ``arrival_times=False``, event
    tables do not require ``loaded_at``, which only jobs that use arrival times need.
    """

    spark: SparkSession
    folder: str | None = None
    database: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    arrival_times: bool = True

    def path(self, table: Table) -> str:
        if table.name in self.paths:
            return self.paths[table.name]
        if self.folder is None:
            raise ValueError(f"no location is given for {table.name}")
        return f"{self.folder}/{table.name}.parquet"

    def in_catalog(self, table: Table) -> bool:
        return (
            bool(self.database) and self.folder is None and table.name not in self.paths
        )

    def declared(self, table: Table) -> Table:
        """Return the table definition with the columns these sources must provide."""
        columns = [
            column
            for column in table.schema
            if self.arrival_times or column != LOADED_AT
        ]
        return Table(table.name, StructType(columns))

    def read(self, table: Table) -> DataFrame:
        table = self.declared(table)
        if self.in_catalog(table):
            return enforce_schema(
                self.spark.table(f"{self.database}.{table.name}"), table
            )
        return read_parquet(self.spark, self.path(table), table)

    def feed(self) -> DataFrame:
        return self.read(schemas.FEED)

    def messages(self) -> DataFrame:
        return self.read(schemas.MESSAGES)

    def events(self) -> tuple[DataFrame, DataFrame]:
        """Return the feed and message events, in the order operators expect."""
        return self.feed(), self.messages()

    def retest(self) -> DataFrame:
        return self.read(schemas.RETEST)

    def feed_export(self) -> DataFrame:
        return self.read(schemas.FEED_EXPORT)

    def message_export(self) -> DataFrame:
        return self.read(schemas.MESSAGE_EXPORT)

    def experiments(self) -> DataFrame:
        return self.read(schemas.EXPERIMENTS)

    def campaigns(self) -> DataFrame:
        return self.read(schemas.CAMPAIGNS)

    def job_runs(self) -> DataFrame:
        return self.read(schemas.JOB_RUNS)
