"""Approximate frequent value (heavy hitter) detection using top-k sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_SHARDS = 256


def find_frequent_values(df: DataFrame, top_k: int, **columns: str) -> DataFrame:
    """Return each frequent ``value`` and its ``estimated_rows`` per ``label`` in ``columns``.

    The estimation error is at most ``1 / top_k`` of the total row count. The row with a null
    ``value`` instead holds the exact non-null count. All columns must have the same type.

    A single pass builds fixed-size sketches. They are merged per shard and the shards' top-k counts
    are then summed, because a single task could not merge the sketches of a million input files.
    """
    summaries = [
        F.struct(
            F.lit(label).alias("label"),
            F.count(column).alias("rows"),
            F.call_function(
                "approx_top_k", F.col(column), F.lit(top_k), F.lit(4 * top_k)
            ).alias("top"),
        )
        for label, column in columns.items()
    ]
    non_null_entries = F.filter("top", lambda entry: entry["item"].isNotNull())
    exact_total = F.struct(F.lit(None).alias("item"), F.col("rows").alias("count"))
    return (
        df.select(*dict.fromkeys(columns.values()))
        .groupBy(F.spark_partition_id() % _NUM_SHARDS)
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("label", F.inline(F.concat(non_null_entries, F.array(exact_total))))
        .groupBy("label", F.col("item").alias("value"))
        .agg(F.sum("count").alias("estimated_rows"))
    )
