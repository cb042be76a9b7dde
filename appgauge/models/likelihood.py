"""Batch evaluation of candidate parameters against an experiment's users in one Spark pass.

Evaluating many candidates per pass, on distinct outcomes rather than individual users, takes a few
small jobs where a standard optimiser would take hundreds of large ones.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.numeric import ratio, sum_columns
from appgauge.operators.experiments.units import outcome_counts
from appgauge.parameters import Arms
from appgauge.workspace import materialize

VectorsByArm = Mapping[int, Sequence[Sequence[float]]]


def aggregate_view_outcomes(units: DataFrame, arms: Arms) -> DataFrame:
    """Count units with views by arm, liked views (``hits``) and unliked views (``misses``)."""
    hits = F.least("likes", "views")
    return materialize(
        outcome_counts(units.filter(arms.covers() & (F.col("views") > 0))).select(
            "exp_group",
            "units",
            hits.alias("hits"),
            (F.col("views") - hits).alias("misses"),
        )
    )


def compute_arm_totals(outcomes: DataFrame) -> DataFrame:
    """Return each arm's ``units`` and ``prior_ctr``, the fraction of its views that were liked."""
    hits, misses = (F.sum(F.col(name) * F.col("units")) for name in ("hits", "misses"))
    prior_ctr = ratio(hits, hits + misses).alias("prior_ctr")
    return outcomes.groupBy("exp_group").agg(*sum_columns("units"), prior_ctr)


def mean_over_units(value: Column) -> Column:
    """Return the unit-weighted mean of an expression of an outcome and the ``candidate`` vector."""
    return ratio(F.sum(value * F.col("units")), F.sum("units"))


def evaluate_candidates(
    outcomes: DataFrame, candidates: VectorsByArm, aggregates: Sequence[Column]
) -> dict[int, np.ndarray]:
    """Return a matrix for each arm, with one row per candidate and one column per aggregate."""
    rows = (
        outcomes.select(
            "*",
            F.posexplode(_lookup_arm_vectors(candidates)).alias("number", "candidate"),
        )
        .groupBy("exp_group", "number")
        .agg(*aggregates)
        .collect()
    )
    matrices = defaultdict(list)
    for arm, _, *results in sorted(rows):
        matrices[arm].append(results)
    return {arm: np.array(matrix) for arm, matrix in matrices.items()}


def with_fitted_params(
    arm_totals: DataFrame, fits: Mapping[int, Sequence[float]], names: Sequence[str]
) -> DataFrame:
    """Add each arm's fitted values as columns, which are null for an arm without a fit."""
    arm_params = _lookup_arm_vectors({arm: [fit] for arm, fit in fits.items()})[0]
    return arm_totals.withColumns(
        {name: arm_params[position] for position, name in enumerate(names)}
    )


def _lookup_arm_vectors(vectors: VectorsByArm) -> Column:
    """Look up the vectors for each row's arm.

    Passing them as a single literal keeps Spark's generated code the same across passes.
    """
    by_arm = F.from_json(
        F.lit(json.dumps(vectors)), "map<string, array<array<double>>>"
    )
    return F.try_element_at(by_arm, F.col("exp_group").cast("string"))
