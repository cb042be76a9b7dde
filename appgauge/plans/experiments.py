"""Plans for the A/A check, the feed ranking A/B test and all registered experiments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from appgauge.jobs import experiments as jobs
from appgauge.operators.distributions import describe, compute_histogram
from appgauge.operators.experiments import (
    aa_test,
    balance,
    bootstrap,
    decision,
    effects,
    registry,
    significance,
    units,
)
from appgauge.operators.ordering import sample_exact
from appgauge.operators.sketches import approx_quartiles
from appgauge.plans.settings import AA_ARMS, AA_PERIOD, AB_ARMS, AB_PERIOD, SEED
from appgauge.sources.tables import Sources
from appgauge.workspace import materialize, make_unique_path


def aa_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the user split using the false positive rate of A/A subsample tests."""
    output_dir = make_unique_path(spark, "aa-test")
    return jobs.check_split(
        Sources(spark, data_dir), output_dir, AA_PERIOD, AA_ARMS, SEED
    )


def aa_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p-values of 10,000 A/A subsample tests."""
    return aa_test.run_subsample_tests(
        _aa_units(spark, data_dir), AA_ARMS, SEED
    ).pvalues


def aa_false_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of A/A subsample tests that are statistically significant."""
    return aa_test.compute_false_positive_rate(aa_pvalues(spark, data_dir))


def sample_users_per_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 500 users with at least one view from each A/A arm."""
    viewers = _aa_units(spark, data_dir).filter("views > 0")
    return sample_exact(viewers, aa_test.SAMPLE_SIZE, ["exp_group"], "user_id", SEED)


def arm_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check covariate balance between the two A/A arms."""
    return balance.check_arm_balance(
        Sources(spark, data_dir).feed(), AA_PERIOD, AA_ARMS
    )


def weekly_arm_pair_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on per-user CTR for every pair of arms in each week."""
    return balance.run_weekly_pairwise_tests(Sources(spark, data_dir).feed())


def approx_ctr_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-user CTR quartiles for each arm and week."""
    weekly_ctr = units.weekly_user_ctr(Sources(spark, data_dir).feed())
    return approx_quartiles(weekly_ctr, "ctr", ["week_start", "exp_group"])


def ab_test_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full A/B analysis and return its decision table."""
    output_dir = make_unique_path(spark, "ab-test")
    return jobs.analyse_ab_test(
        Sources(spark, data_dir), output_dir, AB_PERIOD, AB_ARMS, SEED
    )


def ab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the A/B decision table without writing the full analysis."""
    ctr_df = materialize(user_ctr(spark, data_dir))
    replicates = bootstrap.poisson_bootstrap(ctr_df, AB_ARMS, SEED)
    return decision.build_decision_table(
        decision.compute_ctr_variants(ctr_df, AB_ARMS), replicates, AB_ARMS
    )


def ab_method_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test's false positive rate and power to detect a known drop on A/A data."""
    output_dir = make_unique_path(spark, "power")
    return jobs.compare_methods(Sources(spark, data_dir), output_dir, AA_PERIOD, SEED)


def user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes, views and click-through rate (CTR) for each user in the A/B test."""
    return units.user_ctr(Sources(spark, data_dir).feed(), AB_PERIOD, AB_ARMS)


def user_ctr_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user A/B metrics by OS, acquisition channel, gender and country."""
    return units.user_ctr_by_segment(
        Sources(spark, data_dir).feed(), AB_PERIOD, AB_ARMS
    )


def arm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of likes, views and CTR per arm."""
    return describe(user_ctr(spark, data_dir), ["likes", "views", "ctr"], ["exp_group"])


def ctr_histogram_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a CTR histogram for each arm using shared bins."""
    return compute_histogram(user_ctr(spark, data_dir), "ctr", ["exp_group"])


def ctr_histogram_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a CTR histogram for each user segment in the treatment arm."""
    treatment_df = user_ctr_by_segment(spark, data_dir).filter(AB_ARMS.is_treatment())
    return decision.segment_histograms(treatment_df)


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each user's CTR by shrinking it towards their arm's pooled CTR."""
    return units.with_smoothed_ctr(user_ctr(spark, data_dir), AB_ARMS)


def bucket_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR for 50 hash buckets per arm."""
    return units.bucket_ctr(user_ctr(spark, data_dir))


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on per-user CTR."""
    return significance.welch_ttest(user_ctr(spark, data_dir), "ctr", AB_ARMS)


def smoothed_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on smoothed CTR."""
    return significance.smoothed_ttest(user_ctr(spark, data_dir), AB_ARMS)


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test on per-user CTR."""
    return significance.mann_whitney(user_ctr(spark, data_dir), "ctr", AB_ARMS)


def bucket_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on per-bucket CTR."""
    return significance.welch_ttest(bucket_ctr(spark, data_dir), "bucket_ctr", AB_ARMS)


def bucket_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test on per-bucket CTR."""
    return significance.mann_whitney(bucket_ctr(spark, data_dir), "bucket_ctr", AB_ARMS)


def bucket_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Welch and Mann-Whitney results for per-bucket CTR in one row."""
    return significance.run_bucket_tests(user_ctr(spark, data_dir), AB_ARMS)


def poisson_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both arms' pooled CTRs and their difference for 2,000 bootstrap replicates."""
    return bootstrap.poisson_bootstrap(user_ctr(spark, data_dir), AB_ARMS, SEED)


def aa_bootstrap_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the A/A difference in CTR to estimate the noise that an effect must exceed."""
    replicates = bootstrap.poisson_bootstrap(_aa_units(spark, data_dir), AA_ARMS, SEED)
    return replicates.select("replicate", "difference")


def bootstrap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled CTR change's bootstrap confidence interval and whether it excludes zero."""
    output_dir = make_unique_path(spark, "bootstrap")
    return jobs.bootstrap_effect(
        Sources(spark, data_dir), output_dir, AB_PERIOD, AB_ARMS, SEED
    )


def overall_ctr_delta_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the change in pooled CTR using the delta method, which needs no resampling."""
    return significance.delta_method_test(user_ctr(spark, data_dir), AB_ARMS)


def pre_period_adjusted_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on CUPED-adjusted CTR, with each user's A/A week CTR as the covariate."""
    feed = Sources(spark, data_dir).feed()
    return effects.run_cuped_test(feed, AB_PERIOD, AA_PERIOD, AB_ARMS)


def guardrail_metric_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the treatment effect on guardrail metrics: views, active days and messages sent."""
    return effects.run_guardrail_tests(
        *Sources(spark, data_dir).events(), AB_PERIOD, AB_ARMS
    )


def segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect within each user segment."""
    return effects.estimate_segment_effects(
        Sources(spark, data_dir).feed(), AB_PERIOD, AB_ARMS
    )


def experiment_daily_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative A/B test result as of the end of each day."""
    return effects.run_daily_cumulative_tests(
        Sources(spark, data_dir).feed(), AB_PERIOD, AB_ARMS
    )


def experiment_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minimum detectable effect for one to four weeks of pre-experiment traffic."""
    pre_period_end = AB_PERIOD.start - timedelta(1)
    return effects.estimate_minimum_detectable_effect(
        Sources(spark, data_dir).feed(), pre_period_end
    )


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the results of all registered experiments."""
    sources = Sources(spark, data_dir)
    return registry.build_experiment_scorecard(sources.feed(), sources.experiments())


def split_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each registered experiment for sample ratio mismatch and users in both arms."""
    sources = Sources(spark, data_dir)
    return registry.check_split_integrity(sources.feed(), sources.experiments())


def _aa_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return units.user_ctr(Sources(spark, data_dir).feed(), AA_PERIOD, AA_ARMS)
