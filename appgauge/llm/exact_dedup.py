"""Exact deduplication in pure Spark SQL, robust to skew from heavily duplicated texts.

Duplicates are aggregated in three stages: per input partition, per salted digest group, and
globally. All three group by the full content, so the digest only routes rows and never determines
equality. However often a text occurs, the final stage receives it at most once per salt.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.llm.documents import (
    DOCUMENT_KEY,
    MAX_HOT_KEYS,
    get_hot_key_threshold,
    select_keyed_text,
    keep_first_per_group,
    materialize_and_clean_shuffle,
)
from appgauge.operators.joins import join_lookup


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, using the much faster ``lower`` for pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def sha256(content: Column | str) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are duplicates if they are identical after ``normalise``, and each group keeps its largest
    id. Null and empty texts form one group. A null id is kept only if its group has no other id.
    Duplicate rows all count towards ``group_size`` and get the same result. Other columns are
    ignored, and empty input produces empty output.
    """
    groups = _assign_duplicate_groups(
        select_keyed_text(docs, id_column, text_column), normalise, digest, salts
    )
    return groups.select(
        F.col("id").alias(id_column), "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    salts: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one unchanged row per ``find_exact_duplicates`` group, even when ids tie."""
    groups = _assign_duplicate_groups(
        select_keyed_text(docs, id_column, text_column), normalise, sha256, salts
    )
    return keep_first_per_group(
        docs, groups.withColumn("rank", ~F.col("kept")), id_column, text_column
    )


def _assign_duplicate_groups(
    corpus: DataFrame,
    normalise: Callable[[Column], Column],
    digest: Callable[[Column], Column],
    salts: int,
) -> DataFrame:
    rows = corpus.select(*DOCUMENT_KEY, normalise(F.col("text")).alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    aggregated = _aggregate_by_content(rows, salts)

    # If the aggregation shows no digest collisions, join rows to their groups on the digest to
    # avoid shuffling the texts again. Otherwise fall back to joining on the content.
    join_key = F.col("digest")
    groups = materialize_and_clean_shuffle(
        aggregated.select(join_key.alias("group"), "keep_id", "group_size")
    )
    collision_check = F.count("*") > F.count_distinct("group")
    has_collision, doc_count = groups.agg(collision_check, F.sum("group_size")).first()
    if has_collision:
        join_key = F.col("content")
        groups = materialize_and_clean_shuffle(
            aggregated.select(join_key.alias("group"), "keep_id", "group_size")
        )

    hot_groups = groups.filter(
        F.col("group_size") >= get_hot_key_threshold(groups, doc_count or 0)
    )
    hot_keys = [
        row.group for row in hot_groups.orderBy(F.desc("group_size")).take(MAX_HOT_KEYS)
    ]
    members = rows.select(*DOCUMENT_KEY, "digest", join_key.alias("group"))
    return join_lookup(members, groups, "group", "left", hot_keys).withColumn(
        "kept", F.col("id").eqNullSafe(F.col("keep_id"))
    )


def _aggregate_by_content(rows: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per distinct content.

    Rows in a partition share a salt, so the map side of the first aggregation is the local stage
    and shuffles each text once per partition. Its reduce side merges the salted groups.
    """
    partial_aggregates = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return partial_aggregates.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
