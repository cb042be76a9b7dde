"""Compare estimated rejection rates with a user-level NumPy simulation."""

import numpy as np
import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from appgauge.operators.experiments.power import estimate_power_by_method
from tests.support.compare import collect_rows


@pytest.fixture(scope="module")
def users():
    """Return many low-activity users, who share aggregation cells, and some high-activity users."""
    rng = np.random.default_rng(0)
    views = np.append(rng.integers(0, 4, 900), rng.integers(20, 60, 150))
    likes = rng.binomial(views, rng.beta(8, 12, len(views)))
    return pd.DataFrame(
        {"user_id": np.arange(len(views)), "likes": likes, "views": views}
    )


def welch_rejects(control, treatment, critical_value):
    std_error = np.sqrt(
        control.var(ddof=1) / len(control) + treatment.var(ddof=1) / len(treatment)
    )
    return abs(control.mean() - treatment.mean()) > critical_value * std_error


def mann_whitney_rejects(control, treatment):
    values = np.append(control, treatment)
    _, inverse, ties = np.unique(values, return_inverse=True, return_counts=True)
    ranks = np.cumsum(ties) - (ties - 1) / 2
    n = len(values)
    n_pairs = len(control) * len(treatment)
    u = ranks[inverse[: len(control)]].sum() - len(control) * (len(control) + 1) / 2
    sigma = np.sqrt(n_pairs / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1))))
    return abs(u - n_pairs / 2) - 0.5 > 1.96 * sigma


def simulate_trial(rng, likes, views, bucket_ids, loss_pct):
    is_treated = rng.random(len(likes)) < 0.5
    likes = np.where(is_treated, rng.binomial(likes, 1 - loss_pct / 100), likes)
    arms = [
        (likes[mask], views[mask], bucket_ids[mask])
        for mask in (~is_treated, is_treated)
    ]
    raw_ctrs = [k / n for k, n, _ in arms]
    smoothed_ctrs = [(k + 5 * k.sum() / n.sum()) / (n + 5) for k, n, _ in arms]
    bucket_ctrs = [
        np.bincount(b, k)[np.unique(b)] / np.bincount(b, n)[np.unique(b)]
        for k, n, b in arms
    ]
    return {
        "welch": welch_rejects(*raw_ctrs, 1.963),
        "smoothed_welch": welch_rejects(*smoothed_ctrs, 1.963),
        "bucket_welch": welch_rejects(*bucket_ctrs, 1.985),
        "mann_whitney": mann_whitney_rejects(*raw_ctrs),
        "bucket_mann_whitney": mann_whitney_rejects(*bucket_ctrs),
    }


def test_rejection_rates_match_numpy_simulation(spark, users):
    viewers_pdf = users[users.views > 0]
    rng = np.random.default_rng(1)
    bucket_ids = np.array(
        [xxh64_intdigest(i.to_bytes(8, "little")) % 50 for i in viewers_pdf.user_id]
    )
    columns = viewers_pdf.likes.to_numpy(), viewers_pdf.views.to_numpy(), bucket_ids
    expected = {
        loss_pct: pd.DataFrame(
            simulate_trial(rng, *columns, loss_pct) for _ in range(2000)
        ).mean()
        for loss_pct in (0, 12, 100)
    }
    rows = estimate_power_by_method(
        spark.createDataFrame(users), 3, list(expected)
    ).collect()
    assert len(rows) == 15
    for loss_pct, method, user_count, trials, rate in rows:
        assert (user_count, trials) == (len(viewers_pdf), 1000)
        assert rate == pytest.approx(expected[loss_pct][method], abs=0.06), (
            loss_pct,
            method,
        )


def test_seeded_results_are_independent_of_row_order_and_partitioning(spark, users):
    users_df, reversed_df = (spark.createDataFrame(pdf) for pdf in (users, users[::-1]))
    expected_df, actual_df = (
        estimate_power_by_method(df, 3, [12], 50)
        for df in (users_df, reversed_df.repartition(3))
    )
    assert sorted(collect_rows(expected_df)) == sorted(collect_rows(actual_df))
