import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from appgauge.llm import plans
from appgauge.llm.quality import (
    fit_quality_classifier,
    score_quality,
    parse_host_and_path,
    with_site_posteriors,
)
from tests.llm.corpora import make_edge_case_rows, documents, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows

STRONG_EVIDENCE = 30.0


def compute_posteriors(spark, rows):
    """Score all ``(name, host, path, evidence)`` rows and return quality by non-empty name."""
    table = pa.table(
        list(map(list, zip(*rows))), names=["name", "host", "path", "evidence"]
    )
    scored = with_site_posteriors(spark.createDataFrame(table)).filter("name != ''")
    return dict(collect_rows(scored.select("name", "quality")))


def make_page_rows(host, path, num_good, num_bad):
    return [("", host, path, STRONG_EVIDENCE)] * num_good + [
        ("", host, path, -STRONG_EVIDENCE)
    ] * num_bad


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    docs, labels = (
        plans.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_quality_classifier(docs, labels.filter("doc_id % 3 != 0"))
    scored = score_quality(docs, classifier, "source", "lang").filter("doc_id % 3 = 0")
    keep_rates_df = (
        scored.join(labels, "doc_id")
        .groupBy(labels.quality)
        .agg(F.expr("avg(int(kept))"))
    )
    keep_rates = dict(collect_rows(keep_rates_df))
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_plan_scores_every_document(spark, sample_dir):
    rows = plans.quality_scores(spark, sample_dir).collect()
    assert len(rows) == plans.read_table(spark, sample_dir).count()
    assert all(row.kept == (row.quality >= 0.5) for row in rows)
    assert 0.8 < np.mean([row.kept for row in rows]) < 0.95


def test_sparse_site_shrinkage_matches_true_prior_strengths(spark):
    rng, rows = np.random.default_rng(0), []
    for host, host_rate in enumerate(rng.beta(3, 3, 1500)):
        for path in "abc":
            num_good = rng.binomial(12, rng.beta(10 * host_rate, 10 * (1 - host_rate)))
            rows += make_page_rows(str(host), path, num_good, 12 - num_good)
    rows += [
        *make_page_rows("dense", "a", 0, 60),
        *make_page_rows("sparse", "a", 0, 2),
        *make_page_rows("alone", "b", 10, 0),
    ]
    rows += [
        (host or "none", host, "b", 0.0)
        for host in ("dense", "sparse", "alone", "new", None)
    ]
    rows.append(("convincing", "dense", "a", STRONG_EVIDENCE))
    expected = {
        "dense": 4 / 67,
        "sparse": 3 / 8,
        "alone": 15 / 20,
        "new": 0.5,
        "none": 0.5,
    }
    assert compute_posteriors(spark, rows) == pytest.approx(
        expected | {"convincing": 1}, abs=0.025
    )


def test_handles_edge_case_rows(spark, sample_dir):
    docs, labels = (
        plans.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_quality_classifier(docs, labels)
    rows = make_edge_case_rows()
    host = F.when(F.col("doc_id") > 2, "site")
    path = F.when(F.col("doc_id") > 4, "path")
    scored = score_quality(
        with_conflicting_columns(documents(spark, rows)), classifier, host, path
    )
    checks = scored.selectExpr(
        "doc_id", "evidence IS NULL AND NOT kept", "quality BETWEEN 0 AND 1"
    )
    assert_same_rows(
        collect_rows(checks), [(i, not (text or "").strip(), True) for i, text in rows]
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "words")]).withColumn("site", F.lit("a"))
    untrained = fit_quality_classifier(
        docs, docs.withColumn("quality", F.lit(1)).limit(0)
    )
    assert collect_rows(score_quality(docs, untrained, "site", "site")) == [
        (1, True, 0.5, 0, 0.5, 0.5)
    ]
    assert score_quality(docs.limit(0), untrained, "site", "site").collect() == []


def test_parses_host_and_top_level_directory_from_url(spark):
    urls = F.lit(
        ["https://WWW.Example.org/en/a/1?x=/y/", "http://example.org/1", "a b", None]
    )
    sites = collect_rows(
        spark.range(1).select(F.explode(urls)).select(*parse_host_and_path("col"))
    )
    assert sites == [
        ("example.org", "en"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
