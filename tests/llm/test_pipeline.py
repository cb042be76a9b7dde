from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from appgauge.llm import plans
from appgauge.llm.documents import materialize_and_clean_shuffle
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

ITEM = generate_text(900, 40)
LONG = generate_text(901, 3000)
# "grumphle" is a made-up placeholder for toxic language.
LABELLED_DOCS = [
    (i, f"{generate_text(i, 80)} {'grumphle' * (i % 3 == 0)}") for i in range(100, 190)
]
INJECTED_DOCS = [
    (20, f"{generate_text(20, 80)} grumphle"),
    (21, generate_text(21, 80)),
    (22, generate_text(21, 80).title()),
    (23, LONG),
    (24, f"{LONG} more"),
    (25, f"{generate_text(25, 80)} {ITEM}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        "documents": documents(spark, LABELLED_DOCS),
        "labels": spark.range(100, 190).selectExpr(
            "id AS doc_id", "1 AS quality", "int(id % 3 = 0) AS toxic"
        ),
        "benchmark": documents(spark, [(1, ITEM), (2, None), (None, "")]).toDF(
            "item_id", "text"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        with_conflicting_columns(table).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_drops_expected_rows(spark, folder):
    docs = with_conflicting_columns(
        documents(spark, INJECTED_DOCS + make_edge_case_rows())
    )
    remaining = INJECTED_DOCS + make_edge_case_rows()
    dropped_by_stage = [
        [INJECTED_DOCS[0]],
        [INJECTED_DOCS[1], (1, None), (None, None), (4, generate_text(4, 60))],
    ]
    dropped_by_stage += [[INJECTED_DOCS[4], (3, " \t\r\n ")], [INJECTED_DOCS[5]]]
    for (_, stage), dropped_rows in zip(corpus_pipeline.STAGES, dropped_by_stage):
        input_dtypes = docs.dtypes
        docs = materialize_and_clean_shuffle(stage(spark, docs, folder))
        for row in dropped_rows:
            remaining.remove(row)
        assert docs.dtypes == input_dtypes
        assert_same_rows(collect_rows(docs.select("doc_id", "text")), remaining)

    tokenized = corpus_pipeline.tokenize(spark, docs, folder).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(
        collect_rows(tokenized),
        [(i, sha256(text.encode()).hexdigest()) for i, text in remaining],
    )


def test_pipeline_deduplicates_and_tokenizes_sample_corpus(spark, sample_dir):
    tokenized = corpus_pipeline.run(spark, sample_dir)
    docs = plans.read_table(spark, sample_dir)
    round_tripped = tokenized.join(docs, "doc_id").filter(
        F.sha2("text", 256) == F.col("decoded_sha256")
    )
    assert 0.7 * docs.count() < tokenized.count() < 0.9 * docs.count()
    assert round_tripped.select("text").distinct().count() == tokenized.count()


def test_empty_input_returns_no_rows(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_table = plans.read_table(spark, folder, name).limit(0)
        empty_table.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
