"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    "id checksum document row copy digest content group kept keep_id root fingerprint line start "
    "count score toxic token_ids n_tokens host path site evidence stratum draw _salt"
).split()

_SYLLABLES = (
    "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no".split()
)


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, tied ids, duplicates, unusual characters and very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, generate_text(4, 60)),
        (4, generate_text(4, 60)),
        (5, generate_text(5, 60)),
        (5, generate_text(55, 60)),
        (None, generate_text(6, 60)),
        (None, None),
        (-7, "naïve café 日本語 🙂 \x00 İstanbul end\x1c\x85"),
        (2**62, generate_text(8, 120_000)),
        (9, "x" * 100_000),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with ``num_partitions`` partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in docs.columns
    ]
    return docs.withColumns({name: F.lit("extra") for name in missing_columns})


def least_linked(nodes: list, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    roots = {node: node for node in nodes}
    for index, left in enumerate(nodes):
        for right in nodes[:index]:
            if roots[left] != roots[right] and has_edge(left, right):
                low, high = sorted((roots[left], roots[right]))
                roots = {
                    node: low if root == high else root for node, root in roots.items()
                }
    return roots
