"""A/A testing: with valid randomization, about 5% of tests between untreated arms are significant."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.hashing import seeded_hash
from appgauge.functions.numeric import ratio, round_half_even, total
from appgauge.operators.experiments.significance import SIGNIFICANCE_LEVEL, welch_ttest
from appgauge.operators.joins import MAX_BROADCAST_ROWS
from appgauge.operators.ordering import with_window_aggregates, running_sum
from appgauge.parameters import Arms
from appgauge.workspace import materialize

TESTS = 10_000
SAMPLE_SIZE = 500

_MIN_BLOCKS = 20_000


@dataclass(frozen=True)
class SubsampleTestResults:
    """Per-arm counts of units with views, the sample size used, and one test result per replicate."""

    n_a: int
    n_b: int
    sample_size: int
    pvalues: DataFrame


def run_subsample_tests(
    units: DataFrame,
    arms: Arms,
    seed: int,
    tests: int = TESTS,
    sample_size: int = SAMPLE_SIZE,
) -> SubsampleTestResults:
    """Run Welch's t-test on ``tests`` pairs of samples, each drawn without replacement.

    The sample size is capped at half of the smaller arm. Samples are drawn as positions in each
    arm's sorted CTRs, then looked up in the cumulative counts of the distinct CTRs. Units are
    therefore only aggregated, and the sampling cost does not grow with arm size.
    """
    ctr_counts = (
        units.filter(arms.covers() & F.col("ctr").isNotNull())
        .groupBy(arms.is_treatment().alias("treated"), "ctr")
        .agg(F.count("*").alias("units"))
    )
    ctr_runs = materialize(
        with_window_aggregates(ctr_counts, ["treated", "ctr"], end=running_sum("units"))
    )
    is_treatment = F.col("treated")
    sizes = ctr_runs.agg(
        total("units", ~is_treatment), total("units", is_treatment), F.count("*")
    )
    n_a, n_b, run_count = sizes.first()
    size = min(sample_size, n_a // 2, n_b // 2)

    samples = F.array(
        _sample_positions(seed, 0, n_a, size), _sample_positions(seed, n_a, n_b, size)
    )
    draws = (
        units.sparkSession.range(tests)
        .select(F.col("id").cast("int").alias("replicate"))
        .select("replicate", F.posexplode(samples).alias("exp_group", "positions"))
        .select(
            "replicate", "exp_group", F.explode_outer("positions").alias("position")
        )
    )
    sampled_rates = _join_rates_by_position(
        draws, ctr_runs, positions=n_a + n_b, run_count=run_count
    )
    results = welch_ttest(sampled_rates, "ctr", Arms(0, 1), ["replicate"])
    pvalues = results.select(
        "replicate",
        F.lit(size).alias("sample_size"),
        F.col("mean_control").alias("mean_a"),
        F.col("mean_treatment").alias("mean_b"),
        "t",
        "dof",
        "p_value",
    )
    return SubsampleTestResults(n_a, n_b, size, pvalues)


def compute_false_positive_rate(
    pvalues: DataFrame, level: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Return the test count, the percentage of non-null p-values <= ``level``, and ``split_ok``."""
    false_positive_rate = ratio(
        F.count_if(F.col("p_value") <= level), F.count("p_value")
    )
    return pvalues.agg(
        F.count("*").cast("int").alias("tests"),
        round_half_even(false_positive_rate * 100, 2).alias("false_positive_pct"),
    ).withColumn("split_ok", F.col("false_positive_pct") <= round(level * 100, 2))


def _join_rates_by_position(
    draws: DataFrame, ctr_runs: DataFrame, positions: int, run_count: int
) -> DataFrame:
    """Look up each sampled position in the run-length encoded CTRs.

    Positions are binned into at least as many blocks as there are runs, and each run is exploded
    into the blocks it overlaps. This turns a range join into an equi-join with about two candidate
    runs per draw.
    """
    block_size = max(1, positions // max(run_count, _MIN_BLOCKS))
    start = F.col("end") - F.col("units")
    position = F.col("position")
    blocks = F.sequence(
        F.floor(start / block_size), F.floor((F.col("end") - 1) / block_size)
    )
    lookup = ctr_runs.select(
        "ctr", start.alias("start"), "end", F.explode(blocks).alias("block")
    )
    if run_count + positions // block_size <= MAX_BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    in_run = (position >= F.col("start")) & (position < F.col("end"))
    return draws.join(
        lookup, (F.floor(position / block_size) == F.col("block")) & in_run, "left"
    )


def _sample_positions(seed: int, first: int, population_size: int, size: int) -> Column:
    """Sample ``size`` positions from one arm without replacement by deduplicating random draws."""
    if size == 0:
        return F.array().cast("array<bigint>")
    candidates = F.transform(
        F.sequence(F.lit(1), F.lit(_compute_required_draws(population_size, size))),
        lambda i: first
        + F.pmod(seeded_hash(seed, F.lit(first), "replicate", i), population_size),
    )
    return F.slice(F.array_distinct(candidates), 1, size)


def _compute_required_draws(population_size: int, size: int) -> int:
    """Return a draw count that yields ``size`` distinct values with failure probability < 1e-30.

    The number of duplicates before each new value is geometrically distributed; this applies the
    Chernoff bound to their sum.
    """
    base = 1.5
    collision_probs = (num_drawn / population_size for num_drawn in range(size))
    log_mgf = sum(math.log((1 - p) / (1 - base * p)) for p in collision_probs)
    return size + math.ceil((log_mgf - math.log(1e-30)) / math.log(base))
