"""Data quality checks for event table issues that distort the metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import is_like, is_view
from appgauge.functions.dates import to_event_date
from appgauge.functions.numeric import max_columns, sum_columns, total
from appgauge.operators.activity import USER_DAY_KEY, app_events
from appgauge.operators.joins import broadcast_join_if_small, union_all
from appgauge.sources import schemas
from appgauge.sources.schemas import BIGINT, INT, Table
from appgauge.workspace import materialize

# Caps the duplicate Bloom filter at 2 ** _BLOOM_INDEX_BITS words, regardless of row count.
_BLOOM_INDEX_BITS = 19
_HASHES_PER_TASK = 2_000_000


def validate_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count data quality issues per table and day.

    Covers duplicate, incomplete and uncounted rows, and users with conflicting attributes.
    """
    return _count_daily_quality_issues(
        feed, schemas.FEED, counted=is_view() | is_like()
    ).union(
        _count_daily_quality_issues(
            messages, schemas.MESSAGES, counted=F.col("receiver_id").isNotNull()
        )
    )


def daily_table_stats(events: DataFrame, table: Table) -> DataFrame:
    """Compute daily row, distinct row and user counts, and the first and last event times."""
    columns = ["event_date", *table.schema.names]
    daily_stats = materialize(
        events.groupBy(*USER_DAY_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
        )
        .groupBy("event_date")
        .agg(
            F.sum("rows").alias("rows"),
            F.count("user_id").alias("users"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    row_count = sum(row.rows for row in daily_stats.select("rows").collect())
    duplicate_counts = (
        _find_duplicate_candidates(events, columns, row_count)
        .groupBy(*columns)
        .count()
        .groupBy("event_date")
        .agg(F.sum(F.col("count") - 1).alias("repeats"))
    )
    return (
        union_all(daily_stats, duplicate_counts)
        .groupBy("event_date")
        .agg(
            F.sum("rows").alias("row_count"),
            (total("rows") - total("repeats")).alias("distinct_rows"),
            total("users").alias("users"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
        )
        .select(F.lit(table.name).alias("table_name"), "*")
    )


def get_successful_runs(job_runs: DataFrame) -> DataFrame:
    """Return successful runs with the ``event_date`` each processed (the day before it started)."""
    return job_runs.filter(F.col("status") == "success").select(
        "run_id",
        "job",
        "started_at",
        F.date_sub(to_event_date("started_at"), 1).alias("event_date"),
    )


def audit_late_events(
    feed: DataFrame, messages: DataFrame, job_runs: DataFrame
) -> DataFrame:
    """Count the on-time and late-arriving rows for each successful run's event date."""
    runs = get_successful_runs(job_runs)
    events = app_events(feed, messages).select(*USER_DAY_KEY, "in_feed", "loaded_at")
    in_feed = F.col("in_feed")
    is_on_time = F.col("loaded_at") < F.col("started_at")
    count_conditions = {
        "feed_rows_seen": in_feed & is_on_time,
        "feed_rows_missed": in_feed & ~is_on_time,
        "message_rows_seen": ~in_feed & is_on_time,
        "message_rows_missed": ~in_feed & ~is_on_time,
    }
    all_feed_rows_late = (F.col("feed_rows_seen") == 0) & (
        F.col("feed_rows_missed") > 0
    )
    run_counts = (
        broadcast_join_if_small(events, runs.drop("job"), ["event_date"])
        .groupBy("run_id", F.when(in_feed, F.col("user_id")))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy("run_id")
        .agg(
            *sum_columns(*count_conditions),
            F.count_if(all_feed_rows_late).alias("feed_users_missed"),
        )
    )
    return runs.drop("started_at").join(run_counts, "run_id", "left").fillna(0)


def _find_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Return all rows that are duplicated on ``columns``, possibly with false positives.

    Only hashes are shuffled. Each duplicate hash sets four bits of one word in a broadcast Bloom
    filter. The false positive rate grows as the filter fills, but there are no false negatives.
    ``row_count`` determines the number of shuffle partitions; omitting it costs an extra scan.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    row_hash = F.col("_hash")
    word_index = F.shiftrightunsigned(row_hash, 64 - _BLOOM_INDEX_BITS)
    one = F.lit(1).cast(BIGINT)
    bit_positions = (
        F.shiftright(row_hash, 6 * i).bitwiseAND(63).cast(INT) for i in range(4)
    )
    bit_masks = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    word_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    row_count = df.count() if row_count is None else row_count
    num_partitions = max(
        row_count // _HASHES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    bloom_filter = (
        hashed.select(row_hash)
        .repartition(num_partitions, row_hash)
        .groupBy(row_hash)
        .count()
        .filter(F.col("count") > 1)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(word_mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(word_mask) == word_mask
    )
    return hashed.join(F.broadcast(bloom_filter), might_contain).select(*df.columns)


def _count_daily_quality_issues(
    events: DataFrame, table: Table, counted: Column
) -> DataFrame:
    data_columns = [
        name for name in table.schema.names if name != schemas.LOADED_AT.name
    ]
    has_nulls = F.greatest(*(F.col(name).isNull() for name in data_columns))
    row_issues = (
        events.groupBy("event_date", *data_columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("event_date")
        .agg(
            total("copies").alias("row_count"),
            total(F.col("copies") - 1).alias("repeated_rows"),
            total("copies", has_nulls).alias("incomplete_rows"),
            (total("copies") - total("copies", counted)).alias("uncounted_rows"),
        )
    )
    numeric_columns = ("gender", "age")
    conflict_conditions = [
        F.min(f"least_{name}") < F.max(name) for name in numeric_columns
    ]
    user_conflicts = (
        events.groupBy(*USER_DAY_KEY, "os")
        .agg(
            *(F.min(name).alias(f"least_{name}") for name in numeric_columns),
            *max_columns(*numeric_columns),
        )
        .groupBy(*USER_DAY_KEY)
        .agg(F.greatest(F.count("os") > 1, *conflict_conditions).alias("conflicting"))
        .groupBy("event_date")
        .agg(F.count_if("conflicting").alias("conflicting_users"))
    )
    return row_issues.join(user_conflicts, "event_date").select(
        F.lit(table.name).alias("table_name"), "*"
    )
