"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.operators.frequency import find_frequent_values

MAX_BROADCAST_ROWS = 100_000
HOT_KEY_ROWS = 200_000

_MIN_SALTS = 128
_MAX_HOT_KEYS = 1_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe equality. Each join key column appears once in the result."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys)
    )
    joined = left.join(right.withColumnsRenamed(aliases), join_condition, how)
    if how.startswith(("full", "outer", "right")):
        joined = joined.withColumns(
            {key: F.coalesce(key, aliases[key]) for key in keys}
        )
    return joined.drop(*aliases.values())


def broadcast_join_if_small(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner- or left-join a narrow lookup table that is expected to be small, such as a registry.

    The table is counted first and broadcast if it has at most ``max_broadcast_rows`` rows. Otherwise
    every key is salted, because low-cardinality join keys (an arm, a day) would skew the partitions.
    """
    if lookup.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return facts.join(F.broadcast(lookup), list(keys), how)
    # Fact rows may be exact duplicates, so include the input partition id to vary their salt.
    salt_hash = F.hash(*facts.columns, F.spark_partition_id())
    return _salted_join(facts, lookup, keys, how, F.lit(True), salt_hash)


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's summary row.

    Group keys are matched null-safely. Without ``by`` the summary has a single row, which is attached
    as a scalar subquery.
    """
    if by:
        facts, groups = (
            side.withColumn("_group", F.struct(*by)) for side in (df, summary)
        )
        return broadcast_join_if_small(
            facts, groups.drop(*by), ["_group"], "left"
        ).drop("_group")
    summary_row = summary.select(F.struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_row).select(*df.columns, "_summary.*")


def hot_keys(facts: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return the most frequent values of ``key`` with an estimated count of at least ``min_rows``.

    A single pass with fixed-size sketches finds every such key that holds at least 0.1% of the rows.
    The result only affects partitioning, never which rows are joined.
    """
    frequent = find_frequent_values(facts, 2 * _MAX_HOT_KEYS, key=key).dropna()
    hot = frequent.filter(F.col("estimated_rows") >= min_rows).orderBy(
        F.desc("estimated_rows")
    )
    return [row.value for row in hot.take(_MAX_HOT_KEYS)]


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Inner- or left-join a lookup table of any size with one row per ``key``, salting hot keys.

    When joining the same facts repeatedly, precompute ``hot`` once with ``hot_keys``.
    """
    hot = hot_keys(facts, key) if hot is None else hot
    if not hot:
        return facts.join(lookup, key, how)
    return _salted_join(
        facts, lookup, [key], how, F.col(key).isin(*hot), F.hash(*facts.columns)
    )


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column,
    salt_hash: Column,
) -> DataFrame:
    """Join after salting hot-key fact rows and replicating their lookup rows for every salt."""
    num_salts = max(
        _MIN_SALTS, int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    fact_salt = F.when(is_hot, F.pmod(salt_hash, num_salts)).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        facts.withColumn("_salt", fact_salt)
        .join(lookup.withColumn("_salt", lookup_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )
