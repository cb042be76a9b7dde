"""Monte Carlo estimates of the power and false positive rate of A/B tests on observed traffic."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import ctr
from appgauge.functions.hashing import hash_bucket, seeded_hash
from appgauge.functions.numeric import ratio, total
from appgauge.operators.experiments.decision import RANK_METHODS, WELCH_METHODS
from appgauge.operators.experiments.significance import (
    SIGNIFICANCE_LEVEL,
    mann_whitney,
    mann_whitney_from_ties,
    welch_from_moments,
    welch_ttest,
)
from appgauge.operators.experiments.units import NUM_BUCKETS, SMOOTHING_VIEWS
from appgauge.operators.joins import union_all
from appgauge.parameters import Arms
from appgauge.workspace import materialize, materialize_as_table

LIKE_LOSS_PERCENTAGES = (0, 2, 5, 10)
TRIALS = 1_000

_ARMS = Arms(control=0, treatment=1)
_TRIAL_KEY = ("loss_pct", "trial")
_OUTCOMES_SCHEMA = "loss_pct int, trial int, exp_group int, bucket int, views long, likes long, users long"


def estimate_power_by_method(
    users: DataFrame,
    seed: int,
    loss_pcts: Sequence[int] = LIKE_LOSS_PERCENTAGES,
    num_trials: int = TRIALS,
    alpha: float = SMOOTHING_VIEWS,
    num_buckets: int = NUM_BUCKETS,
    key_bits: int = 64,
    significance_level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Return the rejection rate over ``num_trials`` simulations per ``loss_pct`` and ``method``.

    Each trial randomly assigns the ``users`` with views to two equally likely arms, and drops each
    treatment like with probability ``loss_pct / 100``. At loss 0, every rejection is a false positive.
    Users with the same bucket, likes and views are sampled together, so cost scales with the number
    of these strata.
    """
    loss_pcts = sorted(set(loss_pcts))
    if num_trials < 1 or not loss_pcts or not 0 <= loss_pcts[0] <= loss_pcts[-1] <= 100:
        raise ValueError("there must be a trial and a loss, and losses are percentages")
    strata = materialize(
        users.filter(F.col("views") > 0)
        .groupBy(
            hash_bucket("user_id", num_buckets, key_bits).alias("bucket"),
            "views",
            "likes",
        )
        .agg(F.count("*").alias("users"))
    )
    outcomes = materialize_as_table(
        _simulate_outcomes(strata, seed, loss_pcts, num_trials)
    )

    tie_counts = outcomes.groupBy(*_TRIAL_KEY, ctr()).agg(
        *(total("users", in_arm).alias(arm) for arm, in_arm in _ARMS.sides().items())
    )
    pooled_ctr = ratio(
        *(F.sum(F.col("users") * F.col(name)) for name in ("likes", "views"))
    )
    bucket_rates = materialize(
        outcomes.groupBy(*_TRIAL_KEY, "exp_group", "bucket").agg(
            pooled_ctr.alias("ctr")
        )
    )
    tests = {
        WELCH_METHODS["raw"]: _smoothed_welch(outcomes, 0),
        WELCH_METHODS["smoothed"]: _smoothed_welch(outcomes, alpha),
        WELCH_METHODS["bucket"]: welch_ttest(bucket_rates, "ctr", _ARMS, _TRIAL_KEY),
        RANK_METHODS["raw"]: mann_whitney_from_ties(tie_counts, "ctr", _TRIAL_KEY),
        RANK_METHODS["bucket"]: mann_whitney(bucket_rates, "ctr", _ARMS, _TRIAL_KEY),
    }
    p_values = (
        df.select("loss_pct", F.lit(method).alias("method"), "p_value")
        for method, df in tests.items()
    )
    result_grid = (
        strata.agg(total("users").alias("users"))
        .withColumn("loss_pct", F.explode(F.lit(loss_pcts)))
        .withColumn("method", F.explode(F.lit(list(tests))))
    )
    return (
        union_all(result_grid, *p_values)
        .groupBy("loss_pct", "method")
        .agg(
            F.max("users").alias("users"),
            F.lit(num_trials).alias("trials"),
            (F.count_if(F.col("p_value") <= significance_level) / num_trials).alias(
                "rejection_rate"
            ),
        )
    )


def _simulate_outcomes(
    strata: DataFrame, seed: int, loss_pcts: list[int], num_trials: int
) -> DataFrame:
    """Simulate each stratum's user counts by trial, arm and number of likes."""
    loss_by_trial = np.repeat(np.int32(loss_pcts), num_trials)
    trial_ids = np.arange(len(loss_by_trial), dtype=np.int32)

    def simulate_stratum(
        bucket: int, views: int, likes: int, num_users: int, stratum_seed: int
    ) -> pa.RecordBatch:
        rng = np.random.default_rng(stratum_seed % 2**64)
        num_treated = rng.binomial(num_users, 0.5, len(trial_ids))
        # Sample per user or per possible like count, whichever needs fewer draws.
        if num_users <= likes:
            treatment_trials = np.repeat(trial_ids, num_treated)
            retained_likes = rng.binomial(
                likes, 1 - loss_by_trial[treatment_trials] / 100
            )
            counts = np.ones_like(treatment_trials)
        else:
            k = np.arange(likes + 1)
            log_binom_coeffs = np.append(0, np.cumsum(np.log(k[:0:-1] / k[1:])))
            drop_prob = np.clip(loss_by_trial / 100, 1e-300, 1 - 1e-16)[:, None]
            pmf = np.exp(
                log_binom_coeffs
                + k * np.log1p(-drop_prob)
                + k[::-1] * np.log(drop_prob)
            )
            histogram = rng.multinomial(
                num_treated, pmf / pmf.sum(axis=1, keepdims=True)
            )
            (treatment_trials, retained_likes), counts = (
                np.nonzero(histogram),
                histogram[histogram > 0],
            )
        control_trials = trial_ids[num_treated < num_users]
        row_trials = np.append(control_trials, treatment_trials).astype(np.int32)
        arms = np.repeat(np.int32([0, 1]), [len(control_trials), len(retained_likes)])
        columns = [
            loss_by_trial[row_trials],
            row_trials,
            arms,
            np.full_like(row_trials, bucket),
            np.full(len(row_trials), views),
        ]
        columns.append(np.append(np.full(len(control_trials), likes), retained_likes))
        columns.append(np.append(num_users - num_treated[control_trials], counts))
        return pa.record_batch(columns, names=_OUTCOMES_SCHEMA.split()[::2])

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(simulate_stratum, *batch.to_pydict().values())

    seeded_strata = strata.withColumn(
        "key", seeded_hash(seed, "bucket", "views", "likes")
    )
    num_partitions = strata.sparkSession.sparkContext.defaultParallelism
    return seeded_strata.repartition(num_partitions, "key").mapInArrow(
        simulate_partition, _OUTCOMES_SCHEMA
    )


def _smoothed_welch(outcomes: DataFrame, alpha: float) -> DataFrame:
    """Run Welch's t-test on smoothed CTR in one pass, without precomputing each arm's pooled CTR.

    Smoothed CTR is ``user_term + arm_ctr * weight``, so its moments can be derived from sums over
    ``user_term`` and ``weight``.
    """
    user_term = F.col("likes") / (F.col("views") + alpha)
    weight = alpha / (F.col("views") + alpha)

    def smoothed_moments(in_arm: Column) -> Column:
        def arm_sum(value: Column) -> Column:
            return total(F.col("users") * value, in_arm)

        n = total("users", in_arm)
        arm_ctr = ratio(arm_sum(F.col("likes")), arm_sum(F.col("views")))
        mean = ratio(arm_sum(user_term) + arm_ctr * arm_sum(weight), n)
        sum_sq = (
            arm_sum(user_term * user_term)
            + 2 * arm_ctr * arm_sum(user_term * weight)
            + arm_ctr * arm_ctr * arm_sum(weight * weight)
        )
        centered_sum_sq = sum_sq - n * mean * mean
        variance = ratio(
            F.when(centered_sum_sq > 1e-12 * sum_sq, centered_sum_sq).otherwise(0),
            n - 1,
        )
        return F.struct(n.alias("n"), mean.alias("mean"), variance.alias("variance"))

    aggregates = (
        smoothed_moments(in_arm).alias(arm) for arm, in_arm in _ARMS.sides().items()
    )
    return welch_from_moments(outcomes.groupBy(*_TRIAL_KEY).agg(*aggregates))
