import pytest
from pyspark.sql import functions as F

from appgauge.llm import plans, plans_sql
from appgauge.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import make_edge_case_rows, documents, with_conflicting_columns
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)
from tests.support.spark import get_physical_plan

CASES = [
    (1, "Abc É"),
    (2, "aBC É"),
    (None, "ABC É"),
    (3, "abc é"),
    (4, None),
    (5, ""),
    (6, "abc  é"),
]
EXPECTED_GROUPS = [
    (1, 2, 3, False),
    (2, 2, 3, True),
    (None, 2, 3, False),
    (3, 3, 1, True),
    (4, 5, 2, False),
    (5, 5, 2, True),
    (6, 6, 1, True),
]


def test_plan_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    groups = plans.exact_dedup(spark, sample_dir)
    assert_matches_sql(groups, connect(sample_dir), plans_sql.EXACT_DUPLICATE_GROUPS)
    assert "Python" not in get_physical_plan(
        groups
    ) and "Arrow" not in get_physical_plan(groups)


def test_ignores_only_ascii_case_and_keeps_largest_id(spark, spread_out):
    groups = find_exact_duplicates(documents(spark, CASES), salts=2)
    assert_same_rows(collect_rows(groups.drop("digest")), EXPECTED_GROUPS)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    groups = find_exact_duplicates(
        documents(spark, CASES), digest=lambda text: F.length(text) % 2
    )
    assert_same_rows(collect_rows(groups.drop("digest")), EXPECTED_GROUPS)


@pytest.mark.parametrize("copies", [2_000, 220_000])
def test_skewed_key_is_salted(spark, spread_out, copies):
    text = F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string"))
    docs = spark.range(3 * copies).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    groups = find_exact_duplicates(docs)
    assert "_salt" in get_physical_plan(groups)
    sizes = groups.groupBy("group_size").agg(F.count("*"), F.count_if("kept"))
    assert_same_rows(
        collect_rows(sizes), [(1, 2 * copies, 2 * copies), (copies, copies, 1)]
    )


def test_edge_case_rows_match_sql(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    groups = plans.exact_dedup(spark, str(tmp_path))
    assert_matches_sql(groups, connect(str(tmp_path)), plans_sql.EXACT_DUPLICATE_GROUPS)


def test_dedup_keeps_one_full_row_per_group_when_ids_tie(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (2, "b"),
        (3, "B"),
        (None, "c"),
        (None, "c"),
        (1, "d"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped = drop_exact_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    expected = [(1, "a"), (3, "b"), (None, "c"), (1, "d")]
    assert_same_rows(collect_rows(deduped.select("doc_id", F.lower("text"))), expected)


def test_sorts_text_only_to_drop_duplicate_rows_before_shuffle(spark):
    rows = [(1, "a"), (2, "A"), (3, "b")]
    from_distinct, from_duplicates = (
        drop_exact_duplicates(documents(spark, rows + rows[:1] * n)) for n in (0, 9)
    )
    assert "Window" not in get_physical_plan(
        from_distinct
    ) and "SortMergeJoin" not in get_physical_plan(from_distinct)
    assert "row_number(), 1, Partial" in get_physical_plan(from_duplicates)
    for deduped in (from_distinct, from_duplicates):
        assert_same_rows(collect_rows(deduped), rows[1:])


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
