"""Shared Spark helpers for the corpus operators: keying, mapping and filtering documents."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from appgauge.llm.arrays import (
    SLICE_BYTES,
    split_batches_by_text_size,
    iter_text_slices,
)
from appgauge.session import session_settings
from appgauge.workspace import materialize_as_table

# Documents are keyed by id and a text checksum, which distinguishes rows that share an id.
DOCUMENT_KEY = ("id", "checksum")

MAX_HOT_KEYS = 1_000

_MIN_HOT_KEY_ROWS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_keyed_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id``, ``checksum`` and ``text`` to avoid column name collisions."""
    corpus = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    return corpus.select("id", F.xxhash64("text").alias("checksum"), "text")


def keep_first_per_group(
    docs: DataFrame, members: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the first full row of ``docs`` in each group, ordered by rank, then ``DOCUMENT_KEY``.

    ``members`` has the ``DOCUMENT_KEY``, ``group`` and ``rank`` of every row. A shuffle hash join
    streams the texts against the selected keys. Texts are sorted only if a document appears more
    than once, so that each task can drop its duplicates before the shuffle.
    """
    first_key = F.min(F.struct("rank", F.struct(*DOCUMENT_KEY).alias("document")))[
        "document"
    ]
    member_counts = members.groupBy("group", "rank", *DOCUMENT_KEY).count()
    selected_keys = materialize_and_clean_shuffle(
        member_counts.groupBy("group")
        .agg(first_key.alias("document"), (F.max("count") > 1).alias("has_copies"))
        .drop("group")
    )
    metadata_json = F.to_json(F.struct("*").dropFields(text_column))
    rows = _pack_rows(
        docs, id_column, text_column, F.xxhash64(metadata_json).alias("other_columns")
    )
    if not selected_keys.filter("has_copies").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("document").orderBy("other_columns")
        )
        rows = rows.withColumn("copy", row_number).filter(F.col("copy") == 1)
    return rows.join(
        selected_keys.hint("shuffle_hash"), "document", "left_semi"
    ).select("row.*")


def drop_rejected_documents(
    docs: DataFrame, rejected: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the full rows of ``docs`` whose ``DOCUMENT_KEY`` is not in ``rejected``."""
    rows = _pack_rows(docs, id_column, text_column)
    rejected_keys = rejected.select(F.struct(*DOCUMENT_KEY).alias("document"))
    return rows.join(rejected_keys, "document", "left_anti").select("row.*")


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``batch_fn`` to non-null texts, about ``slice_bytes`` at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield batch_fn(texts[row_slice])

    return F.arrow_udf(process_batches, return_type)


def flat_map_documents(
    corpus: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Map each document to zero or more rows of ``DOCUMENT_KEY`` plus the columns in ``output_ddl``.

    ``batch_fn`` takes a batch of ``corpus``. It returns each output row's source index within that
    batch, and the output columns.
    """
    schema = StructType(
        [*corpus.select(*DOCUMENT_KEY).schema, *StructType.fromDDL(output_ddl)]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            source_indices, columns = batch_fn(batch)
            keys = batch.select(DOCUMENT_KEY).take(source_indices).columns
            yield pa.record_batch([*keys, *columns], names=schema.names)

    return corpus.mapInArrow(process_batches, schema)


def join_collected_marks(
    corpus: DataFrame,
    marks: DataFrame,
    output_column: str,
    how: str = "left",
    keys: Sequence[str] = DOCUMENT_KEY,
) -> DataFrame:
    """Attach each document's rows in ``marks`` as an array of structs of their non-key columns.

    Marks are distinct and refer to words or lines, so the array size is bounded by document length.
    A shuffle hash join streams the texts without sorting them. It also prevents Spark from
    broadcasting arrays that are many times larger in memory than on disk.
    """
    join_key = F.struct(*keys)
    mark = F.struct(*marks.drop(*keys).columns)
    marks = marks.select(join_key.alias("key"), mark.alias("mark")).repartition("key")
    collected_marks = marks.groupBy("key").agg(
        F.collect_list("mark").alias(output_column)
    )
    return (
        corpus.withColumn("key", join_key)
        .join(collected_marks.hint("shuffle_hash"), "key", how)
        .drop("key")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(df: DataFrame, row_count: int) -> int:
    """Return how many of ``row_count`` rows a single key needs to fill a shuffle partition."""
    return max(_MIN_HOT_KEY_ROWS, row_count // get_shuffle_partitions(df))


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key`` with roughly ``get_hot_key_threshold`` rows or more.

    Joins salt these keys. They only affect load balancing, so sampling a materialized table is enough.
    """
    row_count = df.count()
    threshold = get_hot_key_threshold(df, row_count)
    if row_count <= threshold:
        return []
    sample = (
        df.select(key)
        .dropna()
        .sample(2 * _SAMPLED_ROWS_PER_HOT_KEY / threshold, seed=0)
    )
    hot_key_counts = (
        sample.groupBy(key).count().filter(F.col("count") >= _SAMPLED_ROWS_PER_HOT_KEY)
    )
    return [
        row[0] for row in hot_key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and delete the shuffle files used to compute it."""
    with session_settings(df.sparkSession, _DROP_SHUFFLE_FILES):
        return materialize_as_table(df)


def _pack_rows(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    checksum = F.xxhash64(sanitize_text(text_column))
    key = F.struct(F.col(id_column).alias("id"), checksum.alias("checksum"))
    return docs.select(
        key.alias("document"), F.struct("*").alias("row"), *extra_columns
    )
