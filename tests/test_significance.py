import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from appgauge import Arms
from appgauge.operators.experiments.significance import (
    mann_whitney,
    welch_ttest,
    with_q_values,
)
from appgauge.session import session_settings
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.spark import CLUSTER_LIKE_CONF

ARMS = Arms(1, 2)


def make_samples_df(spark, *pairs):
    rows = [
        (pair_id, arm, None if value is None else float(value))
        for pair_id, pair in enumerate(pairs)
        for arm, values in zip(ARMS, pair)
        for value in values
    ]
    return spark.createDataFrame(rows, "pair int, exp_group int, value double")


def test_welch_on_known_values(spark):
    result_df = welch_ttest(
        make_samples_df(spark, ([1, 2, 3, 4, 5, None], [2, 4, 6, 8, 10])), "value", ARMS
    )
    assert result_df.first() == pytest.approx(
        (5, 5, 3, 6, -1.897367, 5.882353, 0.107531), abs=1e-6
    )


def test_mann_whitney_on_known_values(spark):
    result_df = mann_whitney(
        make_samples_df(spark, ([1, 2, 2, 3, 5], [2, 3, 4, 6, 7, None])), "value", ARMS
    )
    assert result_df.first() == pytest.approx((5, 5, 5.5, 1.378858, 0.167938), abs=1e-6)


def test_undefined_statistics_are_null(spark):
    samples_df = make_samples_df(
        spark, ([1, 2], []), ([1, 2], [3]), ([0.1] * 7, [0.3] * 7), ([5, 5], [5, 5])
    )
    welch_df = welch_ttest(samples_df, "value", ARMS, ["pair"]).select(
        "t", "dof", "p_value"
    )
    assert collect_rows(welch_df) == [(None, None, None)] * 4
    u_test_results = {
        row.pair: row[-3:]
        for row in mann_whitney(samples_df, "value", ARMS, ["pair"]).collect()
    }
    assert (u_test_results[0], u_test_results[3]) == (
        (None, None, None),
        (2.0, None, None),
    )


def test_welch_handles_zero_variance_in_one_arm(spark):
    result = welch_ttest(
        make_samples_df(spark, ([1, 3], [0, 0, 0])), "value", ARMS
    ).first()
    assert result[-3:] == pytest.approx((2, 1, 1 - 2 * math.atan(2) / math.pi))


arm_values = st.lists(st.integers(0, 12), min_size=2, max_size=25)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(arm_values, arm_values), min_size=15, max_size=30))
def test_u_matches_pairwise_count_and_swapping_arms_only_negates_t(spark, pairs):
    samples_df = make_samples_df(spark, *pairs)
    with session_settings(spark, CLUSTER_LIKE_CONF):
        u_by_pair = dict(
            mann_whitney(samples_df, "value", ARMS, ["pair"])
            .select("pair", "u")
            .collect()
        )
    assert u_by_pair == {
        pair_id: sum((a > b) + (a == b) / 2 for a in control for b in treatment)
        for pair_id, (control, treatment) in enumerate(pairs)
    }
    original_df = welch_ttest(samples_df, "value", ARMS, ["pair"]).selectExpr(
        "pair", "t", "p_value"
    )
    swapped_df = welch_ttest(samples_df, "value", Arms(2, 1), ["pair"]).selectExpr(
        "pair", "-t", "p_value"
    )
    assert_same_rows(collect_rows(original_df), collect_rows(swapped_df))


def test_q_values_are_monotone_and_skip_nulls(spark, spread_out):
    p_values = [0.01, 0.04, 0.04, 0.03, 0.5, None]
    tests_df = spark.createDataFrame(
        list(enumerate(p_values)), "test int, p_value double"
    )
    q_values = [
        row.q_value for row in with_q_values(tests_df).orderBy("test").collect()
    ]
    assert q_values == pytest.approx([0.05, 0.05, 0.05, 0.05, 0.5, None])
