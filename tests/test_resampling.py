"""Validate resampling methods against NumPy reference simulations of the same procedure."""

import numpy as np
import pandas as pd
import pytest

from appgauge import Arms, Sources
from appgauge.functions.actions import ctr
from appgauge.jobs import experiments as jobs
from appgauge.operators.experiments import aa_test, bootstrap, decision, significance
from appgauge.plans import experiments, experiments_sql
from appgauge.plans.settings import AA_ARMS, AA_PERIOD, AB_ARMS, AB_PERIOD
from appgauge.sources.sinks import read_published_table
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)

ARMS = Arms(1, 2)


def simulate_units(*rates_per_arm, seed=0):
    """Simulate views and likes from each arm's list of per-unit like probabilities."""
    rng, arm_pdfs = np.random.default_rng(seed), []
    for arm, rates in zip(ARMS, rates_per_arm):
        views = rng.integers(20, 120, len(rates))
        columns = {
            "user_id": np.arange(len(rates)),
            "likes": rng.binomial(views, rates),
        }
        arm_pdfs.append(
            pd.DataFrame({"exp_group": np.int32(arm), **columns, "views": views})
        )
    return pd.concat(arm_pdfs)


def make_units_df(spark, units_pdf):
    return spark.createDataFrame(units_pdf).select("*", ctr())


def compute_ks_statistic(sample_a, sample_b):
    """Return the two-sample Kolmogorov-Smirnov statistic (maximum distance between ECDFs)."""
    points = np.concatenate([sample_a, sample_b]) + 1e-12
    ecdfs = [
        np.searchsorted(np.sort(sample), points) / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_bootstrap_matches_per_unit_poisson_weighting(spark):
    units_pdf = simulate_units([0.2] * 150, [0.25] * 40)
    units_pdf[["likes", "views"]] //= 12
    units_pdf.iloc[0, 2:] = [30, 400]
    replicates_pdf = bootstrap.poisson_bootstrap(
        make_units_df(spark, units_pdf), ARMS, seed=1
    ).toPandas()

    expected_ctrs = []
    for _, arm_pdf in units_pdf.groupby("exp_group"):
        weights = np.random.default_rng(len(arm_pdf)).poisson(1, (20_000, len(arm_pdf)))
        expected_ctrs.append(weights @ arm_pdf.likes / (weights @ arm_pdf.views))
    assert sorted(replicates_pdf.replicate) == list(range(2000))
    assert compute_ks_statistic(replicates_pdf.control_ctr, expected_ctrs[0]) < 0.04
    assert compute_ks_statistic(replicates_pdf.treatment_ctr, expected_ctrs[1]) < 0.04
    assert (
        compute_ks_statistic(
            replicates_pdf.difference, expected_ctrs[1] - expected_ctrs[0]
        )
        < 0.04
    )


def test_zero_weight_replicate_is_null(spark):
    replicates_pdf = bootstrap.poisson_bootstrap(
        make_units_df(spark, simulate_units([0.2])), ARMS, seed=1
    ).toPandas()
    assert replicates_pdf.control_ctr.isna().mean() == pytest.approx(
        np.exp(-1), abs=0.04
    )
    assert len(replicates_pdf) == 2000 and replicates_pdf.difference.isna().all()


@pytest.mark.parametrize("arms", [Arms(1, 2), Arms(2, 1)])
def test_subsamples_are_uniform_and_without_replacement(spark, arms):
    # Rates are powers of two, so each sample's sum is a bitmask of the selected units.
    rows = [(1, n, 2.0**n) for n in range(9)] + [
        (2, n, 2.0 ** (n + 9)) for n in range(14)
    ]
    units_df = spark.createDataFrame(
        [*rows, (1, 99, None)], "exp_group int, user_id long, ctr double"
    )
    result = aa_test.run_subsample_tests(units_df, arms, seed=3, tests=4000)
    means_pdf = result.pvalues.toPandas()
    bit_positions = {1: range(9), 2: range(9, 23)}

    assert (result.n_a, result.n_b, result.sample_size) == (
        *(len(bit_positions[arm]) for arm in arms),
        4,
    )
    for arm, column in zip(arms, ("mean_a", "mean_b")):
        is_sampled = (means_pdf[column].to_numpy()[:, None] * 4).astype(
            int
        ) >> np.array(bit_positions[arm]) & 1
        assert (is_sampled.sum(axis=1) == 4).all()
        assert is_sampled.mean(axis=0) == pytest.approx(
            4 / len(bit_positions[arm]), abs=0.03
        )


def test_subsamples_are_independent_of_block_size(spark, monkeypatch):
    units_pdf = simulate_units([0.2] * 900, [0.3] * 700)
    units_pdf[["likes", "views"]] //= 12

    def collect_pvalues():
        return collect_rows(
            aa_test.run_subsample_tests(
                make_units_df(spark, units_pdf), ARMS, 1, tests=40
            ).pvalues
        )

    one_position_per_block = collect_pvalues()
    monkeypatch.setattr(aa_test, "_MIN_BLOCKS", 1)
    assert_same_rows(collect_pvalues(), one_position_per_block)


def test_aa_check_distinguishes_unbiased_and_biased_splits(spark):
    def run_aa_check(rate):
        units_df = make_units_df(spark, simulate_units([0.2] * 20_000, [rate] * 20_000))
        pvalues_df = aa_test.run_subsample_tests(
            units_df, ARMS, seed=1, tests=3000
        ).pvalues
        return aa_test.compute_false_positive_rate(pvalues_df).first()

    unbiased = run_aa_check(0.2)
    biased = run_aa_check(0.21)
    assert unbiased.tests == 3000 and unbiased.false_positive_pct == pytest.approx(
        5, abs=1.5
    )
    assert biased.false_positive_pct > 50 and biased.split_ok is False


def test_results_depend_on_seed_but_not_row_order_or_join_strategy(
    spark, spread_out, monkeypatch
):
    units_pdf = simulate_units([0.2] * 300, [0.2] * 200)

    def run_resampling(input_pdf, seed):
        units_df = make_units_df(spark, input_pdf)
        return (
            sorted(
                collect_rows(
                    bootstrap.poisson_bootstrap(units_df, ARMS, seed, replicates=50)
                )
            ),
            sorted(
                collect_rows(
                    aa_test.run_subsample_tests(units_df, ARMS, seed, tests=50).pvalues
                )
            ),
        )

    baseline = run_resampling(units_pdf, 1)
    reseeded = run_resampling(units_pdf, 2)
    monkeypatch.setattr(aa_test, "MAX_BROADCAST_ROWS", 0)
    shuffled = run_resampling(units_pdf.sample(frac=1, random_state=0), 1)
    assert baseline[0] == shuffled[0] != reseeded[0]
    assert_same_rows(baseline[1], shuffled[1])
    assert baseline[1] != reseeded[1]


def test_only_mann_whitney_detects_bimodal_treatment_with_unchanged_mean(spark):
    units_df = make_units_df(
        spark, simulate_units([0.2] * 4000, [0.13] * 2600 + [0.33] * 1400)
    )
    replicates_df = bootstrap.poisson_bootstrap(units_df, ARMS, 1)
    decision_df = decision.build_decision_table(
        decision.compute_ctr_variants(units_df, ARMS), replicates_df, ARMS
    )
    assert [row.method for row in decision_df.collect() if row.rejected] == [
        "mann_whitney"
    ]


def test_all_methods_detect_true_ctr_drop(spark):
    units_df = make_units_df(spark, simulate_units([0.2] * 3000, [0.19] * 3000))
    replicates_df = bootstrap.poisson_bootstrap(units_df, ARMS, 1)
    decision_df = decision.build_decision_table(
        decision.compute_ctr_variants(units_df, ARMS), replicates_df, ARMS
    )
    assert [row.rejected for row in decision_df.collect()] == [True] * 6
    summary = bootstrap.summarise_bootstrap(units_df, replicates_df, ARMS).first()
    assert (
        summary.ci_low < -0.01 < summary.ci_high < 0 and summary.share_below_zero == 1
    )
    assert summary.mean_difference == pytest.approx(summary.observed, abs=2e-4)


def test_ab_analysis_writes_all_tables(spark, awkward_dir, tmp_path):
    sources = Sources(spark, awkward_dir)
    connection = connect(awkward_dir)
    decision_df = jobs.analyse_ab_test(
        sources, str(tmp_path), AB_PERIOD, AB_ARMS, seed=1
    )

    def read_output(name):
        return read_published_table(spark, str(tmp_path), name)

    reference_queries = {
        "welch": ("t", experiments_sql.WELCH_TTEST),
        "smoothed_welch": ("t", experiments_sql.SMOOTHED_TTEST),
        "mann_whitney": ("u", experiments_sql.MANN_WHITNEY),
        "bucket_welch": ("t", experiments_sql.BUCKET_TTEST),
        "bucket_mann_whitney": ("u", experiments_sql.BUCKET_MANN_WHITNEY),
    }
    expected_sql = " UNION ALL ".join(
        f"SELECT '{method}' AS method, {statistic} AS statistic, p_value, "
        f"p_value <= 0.05 AS rejected FROM ({sql})"
        for method, (statistic, sql) in reference_queries.items()
    )
    assert_matches_sql(
        decision_df.where("ci_low IS NULL").drop("ci_low", "ci_high"),
        connection,
        expected_sql,
    )
    intervals_df = decision_df.where("ci_low < ci_high")
    assert collect_rows(intervals_df.select("method", "p_value")) == [
        ("bootstrap", None)
    ]
    assert_matches_sql(
        read_output("arm_statistics"), connection, experiments_sql.ARM_STATISTICS
    )
    assert_matches_sql(
        read_output("segment_histograms"),
        connection,
        experiments_sql.CTR_HISTOGRAM_BY_SEGMENT,
    )
    raw_histogram_df = read_output("rate_histograms").where("rate = 'raw'").drop("rate")
    assert_matches_sql(
        raw_histogram_df, connection, experiments_sql.CTR_HISTOGRAM_BY_ARM
    )
    unit_counts = dict(
        read_output("rate_histograms").groupBy("rate").sum("units").collect()
    )
    assert (
        len(unit_counts),
        unit_counts["bootstrap"],
        unit_counts["bootstrap_difference"],
    ) == (5, 4000, 2000)
    assert read_output("unit_preview").count() == 10


def test_aa_and_bootstrap_jobs_write_histograms(spark, awkward_dir, tmp_path):
    sources = Sources(spark, awkward_dir)
    aa_result = jobs.check_split(
        sources, str(tmp_path), AA_PERIOD, AA_ARMS, seed=1, tests=600
    ).first()
    jobs.bootstrap_effect(
        sources, str(tmp_path), AB_PERIOD, AB_ARMS, seed=1, replicates=300
    )

    histogram_pdf = spark.read.parquet(f"{tmp_path}/p_value_histogram").toPandas()
    assert aa_result.sample_size == min(aa_result.n_a, aa_result.n_b) // 2
    assert (len(histogram_pdf), histogram_pdf.units.sum()) == (50, 600)
    assert (
        spark.read.parquet(f"{tmp_path}/difference_histogram").toPandas().units.sum()
        == 300
    )


def test_method_settings_propagate_to_decision_table(spark, sample_dir, tmp_path):
    settings = {
        "alpha": 40,
        "replicates": 50,
        "buckets": 7,
        "key_bits": 32,
        "level": 0.999,
    }
    sources = Sources(spark, sample_dir)
    units_df = experiments.user_ctr(spark, sample_dir)
    decision_df = jobs.analyse_ab_test(
        sources, str(tmp_path), AB_PERIOD, AB_ARMS, 1, **settings
    )
    results_by_method = {row.method: row for row in decision_df.collect()}

    bucket_result = significance.run_bucket_tests(
        units_df, AB_ARMS, 7, key_bits=32
    ).first()
    replicates_pdf = bootstrap.poisson_bootstrap(units_df, AB_ARMS, 1, 50).toPandas()
    smoothed_result = significance.smoothed_ttest(units_df, AB_ARMS, 40).first()
    assert bucket_result.t != pytest.approx(
        significance.run_bucket_tests(units_df, AB_ARMS, 7).first().t
    )
    assert results_by_method["bucket_welch"].statistic == pytest.approx(bucket_result.t)
    assert results_by_method["smoothed_welch"].statistic == pytest.approx(
        smoothed_result.t
    )
    assert results_by_method["bootstrap"].ci_low == pytest.approx(
        replicates_pdf.difference.quantile(0.4995)
    )
    assert (
        results_by_method["welch"].rejected
        and results_by_method["welch"].p_value > 0.05
    )


def query_reference_units(data_dir, first_day, arms):
    """Query a week of per-user CTR for explicit dates and arms, independent of plan settings."""
    return connect(data_dir).sql(f"""
        SELECT exp_group, user_id, count(*) FILTER (action = 'like') AS likes,
          count(*) FILTER (action = 'view') AS views, likes / nullif(views, 0) AS ctr
        FROM feed_actions
        WHERE time::DATE - DATE '{first_day}' BETWEEN 0 AND 6 AND exp_group IN {arms}
        GROUP BY exp_group, user_id""").to_arrow_table()


def test_aa_resampling_plans_use_aa_period_and_arms(spark, sample_dir):
    units_df = spark.createDataFrame(
        query_reference_units(sample_dir, "2024-05-24", (2, 3))
    )
    arms = Arms(2, 3)
    pvalues_df = aa_test.run_subsample_tests(units_df, arms, 42).pvalues
    expected_by_plan = {
        experiments.aa_pvalues: pvalues_df,
        experiments.aa_false_positive_rate: aa_test.compute_false_positive_rate(
            pvalues_df
        ),
        experiments.sample_users_per_arm: units_df.where("views > 0"),
        experiments.aa_bootstrap_difference: (
            bootstrap.poisson_bootstrap(units_df, arms, 42).select(
                "replicate", "difference"
            )
        ),
    }
    for plan, expected_df in expected_by_plan.items():
        assert_same_rows(
            collect_rows(plan(spark, sample_dir)), collect_rows(expected_df)
        )


def test_ab_resampling_plans_use_ab_period_and_arms(spark, sample_dir):
    units_df = spark.createDataFrame(
        query_reference_units(sample_dir, "2024-05-31", (1, 2))
    )
    replicates_df = bootstrap.poisson_bootstrap(units_df, Arms(1, 2), 42)
    decision_df = decision.build_decision_table(
        decision.compute_ctr_variants(units_df, Arms(1, 2)), replicates_df, Arms(1, 2)
    )
    assert_same_rows(
        collect_rows(experiments.poisson_bootstrap(spark, sample_dir)),
        collect_rows(replicates_df),
    )
    assert_same_rows(
        collect_rows(experiments.ab_summary(spark, sample_dir)),
        collect_rows(decision_df),
    )
