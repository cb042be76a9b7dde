"""End-to-end experiment analysis jobs that read raw events and write result tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.concurrency import run_concurrently
from appgauge.operators.distributions import describe, compute_histogram
from appgauge.operators.experiments import aa_test, bootstrap, decision, power
from appgauge.operators.experiments.significance import SIGNIFICANCE_LEVEL
from appgauge.operators.experiments.units import (
    NUM_BUCKETS,
    SMOOTHING_VIEWS,
    UNIT_KEY,
    ctr_by,
    roll_up_ctr,
    user_ctr,
    user_ctr_by_segment,
)
from appgauge.parameters import Arms, Period
from appgauge.sources.sinks import publish
from appgauge.sources.tables import Sources
from appgauge.workspace import materialize, scratch_scope

PREVIEW_ROWS = 10
P_VALUE_BINS = 50


def check_split(
    sources: Sources,
    output: str,
    period: Period,
    arms: Arms,
    seed: int,
    tests: int = aa_test.TESTS,
    sample_size: int = aa_test.SAMPLE_SIZE,
    level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Validate the user split with an A/A test and write the p-value histogram and verdict."""
    units = user_ctr(sources.feed(), period, arms)
    aa_result = aa_test.run_subsample_tests(units, arms, seed, tests, sample_size)
    pvalues = materialize(aa_result.pvalues)
    summary = aa_test.compute_false_positive_rate(pvalues, level).select(
        F.lit(aa_result.n_a).cast("bigint").alias("n_a"),
        F.lit(aa_result.n_b).cast("bigint").alias("n_b"),
        F.lit(aa_result.sample_size).alias("sample_size"),
        "*",
    )
    tables = _publish_all(
        sources,
        output,
        p_value_histogram=lambda: compute_histogram(
            pvalues, "p_value", bins=P_VALUE_BINS
        ),
        verdict=lambda: summary,
    )
    return tables["verdict"]


def analyse_ab_test(
    sources: Sources,
    output: str,
    period: Period,
    arms: Arms,
    seed: int,
    alpha: float = SMOOTHING_VIEWS,
    replicates: int = bootstrap.REPLICATES,
    buckets: int = NUM_BUCKETS,
    key_bits: int = 64,
    level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Analyse an A/B test and write a preview, statistics, histograms and the decision table.

    Events are scanned once; all later steps use per-user aggregates. ``alpha`` is the smoothing
    pseudocount in views, and ``key_bits`` is the bit width of the IDs hashed into ``buckets``.
    """
    segment_units = materialize(user_ctr_by_segment(sources.feed(), period, arms))
    units = materialize(roll_up_ctr(segment_units, UNIT_KEY))
    bootstrap_samples, ctr_variants = run_concurrently(
        sources.spark,
        lambda: materialize(bootstrap.poisson_bootstrap(units, arms, seed, replicates)),
        lambda: decision.compute_ctr_variants(units, arms, alpha, buckets, key_bits),
    )
    treatment_units = segment_units.filter(arms.is_treatment())
    tables = _publish_all(
        sources,
        output,
        unit_preview=lambda: units.orderBy(*UNIT_KEY).limit(PREVIEW_ROWS),
        arm_statistics=lambda: describe(
            units, ["likes", "views", "ctr"], ["exp_group"]
        ),
        rate_histograms=lambda: decision.rate_histograms(
            ctr_variants, bootstrap_samples, arms
        ),
        segment_histograms=lambda: decision.segment_histograms(treatment_units),
        decisions=lambda: decision.build_decision_table(
            ctr_variants, bootstrap_samples, arms, level
        ),
    )
    return tables["decisions"]


def bootstrap_effect(
    sources: Sources,
    output: str,
    period: Period,
    arms: Arms,
    seed: int,
    replicates: int = bootstrap.REPLICATES,
    level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Write the bootstrap confidence interval and histogram for the difference in pooled CTR."""
    units = materialize(user_ctr(sources.feed(), period, arms))
    bootstrap_samples = materialize(
        bootstrap.poisson_bootstrap(units, arms, seed, replicates)
    )
    tables = _publish_all(
        sources,
        output,
        difference_histogram=lambda: compute_histogram(bootstrap_samples, "difference"),
        bootstrap_summary=lambda: bootstrap.summarise_bootstrap(
            units, bootstrap_samples, arms, level
        ),
    )
    return tables["bootstrap_summary"]


@scratch_scope()
def compare_methods(
    sources: Sources,
    output: str,
    period: Period,
    seed: int,
    losses: Sequence[int] = power.LIKE_LOSS_PERCENTAGES,
    trials: int = power.TRIALS,
    alpha: float = SMOOTHING_VIEWS,
    buckets: int = NUM_BUCKETS,
    key_bits: int = 64,
    level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Estimate and write the statistical power of each A/B test method.

    Power is the simulated rejection rate when a random half of users loses a percentage of likes.
    """
    users = ctr_by(sources.feed().filter(period.covers()), ["user_id"])
    rejection_rates = power.estimate_power_by_method(
        users, seed, losses, trials, alpha, buckets, key_bits, level
    )
    return publish(rejection_rates, output, "method_power")


def _publish_all(
    sources: Sources, output: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and publish independent tables concurrently, and return the stored tables by name."""

    def publish_table(name: str) -> DataFrame:
        return publish(builders[name](), output, name)

    tables = run_concurrently(
        sources.spark, *(partial(publish_table, name) for name in builders)
    )
    return dict(zip(builders, tables))
