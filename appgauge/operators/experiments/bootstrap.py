"""Poisson bootstrap of each arm's pooled click-through rate."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.functions.actions import pooled_ctr
from appgauge.functions.hashing import seeded_hash
from appgauge.operators.experiments.significance import SIGNIFICANCE_LEVEL
from appgauge.operators.experiments.units import outcome_counts
from appgauge.operators.joins import join_group_summary
from appgauge.parameters import Arms

REPLICATES = 2_000


def compute_bootstrap_totals(
    units: DataFrame, seed: int, replicates: int = REPLICATES
) -> DataFrame:
    """Sum ``likes`` and ``views`` per arm and ``replicate``, using Poisson(1) unit weights.

    The weights of ``c`` units with the same likes and views sum to one Poisson(``c``) draw, so the
    cost scales with distinct outcomes rather than units while the distribution is unchanged.
    Each outcome seeds its own RNG and all sums are integers, which makes the result deterministic
    regardless of partitioning or task retries.
    """

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for arm, likes, views, unit_count, outcome_seed in zip(
                *batch.to_pydict().values()
            ):
                weights = np.random.default_rng(outcome_seed % 2**64).poisson(
                    unit_count, replicates
                )
                totals[arm] = totals.get(arm, 0) + np.outer((likes, views), weights)
        for arm, (likes, views) in totals.items():
            yield pa.record_batch(
                {
                    "exp_group": pa.array([arm] * replicates, pa.int32()),
                    "replicate": np.arange(replicates, dtype=np.int32),
                    "likes": likes,
                    "views": views,
                }
            )

    return (
        outcome_counts(units)
        .withColumn("key", seeded_hash(seed, "exp_group", "likes", "views"))
        .mapInArrow(
            resample_partition,
            "exp_group int, replicate int, likes bigint, views bigint",
        )
        .groupBy("exp_group", "replicate")
        .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    )


def poisson_bootstrap(
    units: DataFrame, arms: Arms, seed: int, replicates: int = REPLICATES
) -> DataFrame:
    """Return both arms' pooled CTRs and their ``difference`` (treatment - control) per replicate."""
    rates = (
        compute_bootstrap_totals(units.filter(arms.covers()), seed, replicates)
        .groupBy("replicate")
        .agg(
            *(
                pooled_ctr(in_arm).alias(f"{arm}_ctr")
                for arm, in_arm in arms.sides().items()
            )
        )
    )
    replicate_ids = units.sparkSession.range(replicates, numPartitions=1)
    return (
        replicate_ids.select(F.col("id").cast("int").alias("replicate"))
        .join(rates, "replicate", "left")
        .withColumn("difference", F.col("treatment_ctr") - F.col("control_ctr"))
    )


def compute_bootstrap_interval(
    draws: DataFrame, level: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compute the mean difference, its percentile confidence interval and whether that excludes 0."""
    difference = F.col("difference")
    return draws.agg(
        F.avg(difference).alias("mean_difference"),
        F.percentile(difference, level / 2).alias("ci_low"),
        F.percentile(difference, 1 - level / 2).alias("ci_high"),
        F.avg((difference < 0).cast("int")).alias("share_below_zero"),
    ).withColumn("rejected", (F.col("ci_low") > 0) | (F.col("ci_high") < 0))


def summarise_bootstrap(
    units: DataFrame, draws: DataFrame, arms: Arms, level: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Return the ``observed`` pooled CTR difference and the ``compute_bootstrap_interval`` columns."""
    observed = pooled_ctr(arms.is_treatment()) - pooled_ctr(arms.is_control())
    return join_group_summary(
        units.agg(observed.alias("observed")), compute_bootstrap_interval(draws, level)
    )
