import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from appgauge.llm import plans
from appgauge.llm.linear import extract_text_features
from appgauge.llm.toxicity import (
    drop_toxic,
    fit_chain,
    predict_out_of_fold,
    score_toxicity,
)
from appgauge.llm.training import SampleLimits, sample_by_labels
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

CATEGORIES = ["insult", "threat", "severe"]


def make_comment(seed, insult, threat):
    # The two marker words are made-up placeholders for abusive language.
    return f"{generate_text(seed, 30)} {'Grumphle!' * insult} {generate_text(seed + 1, 30)} {'zwack' * threat}"


@pytest.fixture(scope="module")
def labelled(spark):
    doc_flags = [(i, int(i % 3 == 0), int(i % 4 == 0)) for i in range(240)]
    docs = documents(
        spark, [(i, make_comment(2 * i, *flags)) for i, *flags in doc_flags]
    )
    rows = [
        (i, insult, threat if i % 7 else None, insult * threat)
        for i, insult, threat in doc_flags
    ]
    rows += [rows[0], (999, 1, 1, 1), (None, 1, 1, 1)]
    labels = spark.createDataFrame(
        rows, "doc_id long, insult int, threat int, severe int"
    )
    return with_conflicting_columns(docs), with_conflicting_columns(labels)


@pytest.fixture(scope="module")
def chain(labelled):
    return fit_chain(*labelled, CATEGORIES)


def test_holdout_has_high_recall_and_low_false_positive_rate(spark):
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    docs, labels = (
        plans.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_holdout = F.col("doc_id") % 4 == 0
    fitted_chain = fit_chain(docs, labels.filter(~is_holdout), ["quality", "toxic"])
    scored_df = score_toxicity(docs.filter(is_holdout), fitted_chain, ["toxic"]).join(
        labels, "doc_id"
    )
    rejection_rates = dict(
        collect_rows(
            scored_df.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int")))
        )
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01


def test_plan_scores_every_document(spark, sample_dir):
    scores = plans.toxicity_scores(spark, sample_dir)
    assert scores.columns == ["doc_id", "is_toxic", "junk_score", "toxic_score"]
    rows = scores.collect()
    assert len(rows) == plans.read_table(spark, sample_dir).count()
    assert all(row.is_toxic == (row.toxic_score > 0.5) for row in rows)


def test_chain_predicts_each_category_using_earlier_predictions(spark, chain):
    flag_pairs = [(0, 0), (1, 0), (0, 1), (1, 1)]
    docs = documents(
        spark,
        [(i, make_comment(1000 + i, *flags)) for i, flags in enumerate(flag_pairs)],
    )
    scores = score_toxicity(docs, chain)
    predictions = scores.select(
        "doc_id", "is_toxic", *(F.col(f"{c}_score") > 0.5 for c in CATEGORIES)
    )
    expected = [
        (i, a or b, a, b, a and b)
        for i, (a, b) in enumerate(np.array(flag_pairs, bool))
    ]
    assert_same_rows(collect_rows(predictions), expected)
    assert (chain.models["severe"].measure_weights[-2:] > 0).all()


def test_out_of_fold_prediction_ignores_own_label():
    features = extract_text_features(
        pa.array([make_comment(i, i % 2, 0) for i in range(40)])
    )
    labels = np.arange(40.0) % 2
    before, after = (
        predict_out_of_fold(features, np.append(first_label, labels[1:]), 5)
        for first_label in (0, 1)
    )
    assert before[0] == after[0] and before[1] != after[1]


def test_sample_respects_document_and_byte_limits(labelled):
    texts, targets = sample_by_labels(*labelled, ["insult"], SampleLimits(documents=40))
    assert 30 <= len(texts) <= 40 and 0.4 <= targets.mean() <= 0.6
    texts, _ = sample_by_labels(*labelled, ["insult"], SampleLimits(text_bytes=10_000))
    assert 8_000 < len("".join(texts.to_pylist())) <= 10_000


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, chain):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, f"{generate_text(1, 50_000)} zwack")])
    )
    filtered_df = drop_toxic(docs, chain)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(collect_rows(filtered_df.select("doc_id", "text")), rows)
    blank_doc_scores = (
        score_toxicity(docs, chain).filter("doc_id IN (1, 2, 3)").drop("doc_id")
    )
    assert collect_rows(blank_doc_scores) == [(False, 0.0, 0.0, 0.0)] * 3


def test_drops_nothing_when_labels_are_empty_or_all_negative(spark, labelled):
    docs, labels = labelled
    for label_subset in (labels.limit(0), labels.filter("insult = 0 AND threat = 0")):
        assert (
            drop_toxic(
                docs, untrained_chain := fit_chain(docs, label_subset, CATEGORIES)
            ).count()
            == 240
        )
    assert score_toxicity(documents(spark, []), untrained_chain).collect() == []
