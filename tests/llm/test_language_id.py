import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from appgauge.llm import plans
from appgauge.llm.byte_cnn import ByteCnn, CnnSettings
from appgauge.llm.language_id import fit_language_identifier, identify_languages
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

CYRILLIC_SYLLABLES = "жу жи ра ру со сы ту ть".split()


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_text(i, 40, CYRILLIC_SYLLABLES) if i % 2 else generate_text(i, 40))
        for i in range(60)
    ]
    return documents(spark, rows).withColumn(
        "lang", F.expr("if(doc_id % 2 = 1, 'yy', 'xx')")
    )


@pytest.fixture(scope="module")
def identifier(spark, labelled):
    invalid_docs = spark.sql(
        "VALUES (70L, NULL, 'zz'), (71L, '123', 'zz'), (NULL, 'words', NULL)"
    )
    docs = with_conflicting_columns(labelled.union(invalid_docs))
    return fit_language_identifier(docs, settings=CnnSettings(steps=60))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = dict(
        collect_rows(plans.read_table(spark, sample_dir).select("doc_id", "lang"))
    )
    predictions = plans.language_predictions(spark, sample_dir)
    rows = predictions.collect()
    assert predictions.columns == ["doc_id", "held_out", "lang_pred", "score"]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, labelled, tmp_path):
    lang_col = F.expr("if(crc32(string(doc_id)) % 3 = 1, 'leaked', 'xx')")
    labelled.withColumn("lang", lang_col).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = plans.language_predictions(spark, tmp_path).collect()
    assert {row.lang_pred for row in predictions} == {"xx"}


def test_gradients_match_finite_differences():
    texts = [b"abcdefgh", b"hgfaecdb"]
    classes = np.array([0, 2])
    network = ByteCnn(3, CnnSettings(window=8, filters_per_width=3))
    rng = np.random.default_rng(0)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    padded = np.array([[*text, 256, 256, 256] for text in texts]).T

    def compute_loss():
        return -np.log(network.probabilities(texts)[[0, 1], classes]).mean()

    for name, gradient in network.gradients(padded, classes).items():
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        )
        assert compute_loss() != loss_before


def test_prediction_uses_full_text(spark, identifier):
    text = f"{generate_text(1, 2000)} {generate_text(2, 20_000, CYRILLIC_SYLLABLES)}"
    assert (
        identify_languages(documents(spark, [(1, text)]), identifier).first().lang_pred
        == "yy"
    )


def test_handles_edge_case_rows(spark, identifier):
    rows = [*make_edge_case_rows(), (20, "12 + 3 = 15!")]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), identifier
    )
    undetermined = predictions.selectExpr("doc_id", "lang_pred = 'und'", "score = 0")
    has_no_letters = [not any(map(str.isalpha, text or "")) for _, text in rows]
    assert identifier.languages == ("xx", "yy")
    assert_same_rows(
        collect_rows(undetermined),
        [(r[0], flag, flag) for r, flag in zip(rows, has_no_letters)],
    )


def test_predicts_undetermined_without_training_data(spark, labelled):
    untrained = fit_language_identifier(labelled.limit(0))
    assert collect_rows(
        identify_languages(documents(spark, [(1, "a")]), untrained)
    ) == [(1, "und", 0.0)]
    assert identify_languages(documents(spark, []), untrained).collect() == []
