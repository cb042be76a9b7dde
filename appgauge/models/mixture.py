"""Model each arm's bimodal click-through rates as a mixture of two binomials.

A parameter vector is (first component's mixing weight, its like rate, the second's like rate).
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.numeric import ratio
from appgauge.models import likelihood
from appgauge.parameters import Arms

# Initial rates, as log-odds offsets from the arm's pooled rate.
_START_OFFSETS = (-4.0, -1.5, -0.7, -0.25, 0.0, 0.25, 0.7, 1.5, 4.0)
_STEP_LENGTHS = (1, 1.5, 2, 3, 6, 16, 64)

# A run stays active if, at its current gain per pass, it could beat the best within this many passes.
_LOOKAHEAD_PASSES = 30


@dataclass
class _EmRun:
    """State of one expectation-maximisation (EM) run.

    ``proposals`` are the parameter vectors to evaluate next, ``point`` is the current one,
    ``height`` is its mean log-likelihood and ``gain`` is the latest improvement.
    """

    proposals: list[np.ndarray]
    point: np.ndarray
    height: float = -math.inf
    gain: float = math.inf

    def advance(self, results: np.ndarray) -> None:
        """Accept the best proposal; each ``results`` row is a log-likelihood and its EM update."""
        best = results[:, 0].argmax()
        log_likelihood = results[best, 0]
        updated = np.clip(results[best, 1:], 0, 1)
        directions = updated - self.proposals[best], updated - self.point
        self.point, self.height, self.gain = (
            self.proposals[best],
            log_likelihood,
            log_likelihood - self.height,
        )
        # Clip longer steps short of the bounds, because EM cannot move a parameter off 0 or 1.
        self.proposals = [
            np.clip(
                updated + (step - 1) * direction,
                updated / step,
                1 - (1 - updated) / step,
            )
            for direction in directions
            for step in _STEP_LENGTHS
        ]


def fit_ctr_mixture(
    units: DataFrame, arms: Arms, tolerance: float = 1e-5, max_passes: int = 200
) -> DataFrame:
    """Fit each arm's two like rates and the lower rate's mixing weight by maximum likelihood.

    Expectation-maximisation runs from many initial values at once. To converge faster where the
    likelihood is flat, each pass also extrapolates along the update and along the last two steps.
    The fit stops when no run can improve the best log-likelihood by a relative ``tolerance``, and
    raises ``RuntimeError`` if that takes more than ``max_passes``.
    """
    outcomes = likelihood.aggregate_view_outcomes(units, arms)
    totals = likelihood.compute_arm_totals(outcomes)
    em_aggregates = _em_step_aggregates()
    runs = {row.exp_group: _initialise_runs(row.prior_ctr) for row in totals.collect()}

    active, passes = runs, 0
    while any(active.values()):
        if (passes := passes + 1) > max_passes:
            raise RuntimeError(f"the mixture did not settle within {max_passes} passes")
        candidates = {
            arm: [
                _to_log_params(params)
                for run in active[arm]
                for params in run.proposals
            ]
            for arm in active
        }
        for arm, results in likelihood.evaluate_candidates(
            outcomes, candidates, em_aggregates
        ).items():
            for run, run_results in zip(
                active[arm], np.split(results, len(active[arm]))
            ):
                run.advance(run_results)
        active = {arm: _prune_runs(runs[arm], tolerance) for arm in runs}

    fits = {arm: _select_best_fit(runs[arm]) for arm in runs}
    names = ["low_share", "low_ctr", "high_ctr", "log_likelihood"]
    return likelihood.with_fitted_params(totals.drop("prior_ctr"), fits, names)


def _initialise_runs(pooled_ctr: float) -> list[_EmRun]:
    """Even splits between two rates, and small groups of outliers beside everyone else."""
    rates = [
        pooled_ctr * math.exp(x) / (1 + pooled_ctr * math.expm1(x))
        for x in _START_OFFSETS
    ]
    balanced = [(0.5, low, high) for low, high in combinations(rates, 2)]
    outliers = [(0.01, rate, pooled_ctr) for rate in (0.001, *rates, 0.999)]
    return [_EmRun([params], params) for params in np.clip(balanced + outliers, 0, 1)]


def _prune_runs(runs: list[_EmRun], tolerance: float) -> list[_EmRun]:
    best_log_likelihood = max(run.height for run in runs)
    threshold = best_log_likelihood + tolerance * max(abs(best_log_likelihood), 1e-6)
    return [
        run for run in runs if run.height + _LOOKAHEAD_PASSES * run.gain > threshold
    ]


def _select_best_fit(runs: list[_EmRun]) -> tuple[float, ...]:
    best = max(runs, key=lambda run: run.height)
    weight, rate_1, rate_2 = best.point
    ordered_params = (
        (weight, rate_1, rate_2) if rate_1 <= rate_2 else (1 - weight, rate_2, rate_1)
    )
    return (*ordered_params, best.height)


def _to_log_params(params: np.ndarray) -> list[float]:
    """Return the logs of the three parameters, followed by the logs of their complements."""
    return np.log(np.maximum([*params, *(1 - params)], 1e-300)).tolist()


def _em_step_aggregates() -> list[Column]:
    """Build aggregates for a candidate's mean log-likelihood and parameters after one EM step."""
    log_params = F.col("candidate")
    hits = F.col("hits")
    misses = F.col("misses")
    log_joint_1 = log_params[0] + hits * log_params[1] + misses * log_params[4]
    log_joint_2 = log_params[3] + hits * log_params[2] + misses * log_params[5]
    log_likelihood = F.greatest(log_joint_1, log_joint_2) + F.log1p(
        F.exp(-F.abs(log_joint_1 - log_joint_2))
    )
    mean = likelihood.mean_over_units

    def estimate_rate(posterior: Column) -> Column:
        rate = ratio(mean(posterior * hits), mean(posterior * (hits + misses)))
        return F.coalesce(rate, F.lit(0.5))

    posterior_1 = F.exp(log_joint_1 - log_likelihood)
    posterior_2 = F.exp(log_joint_2 - log_likelihood)
    mean_log_likelihood = F.least(mean(log_likelihood), F.lit(0.0))
    return [
        mean_log_likelihood,
        mean(posterior_1),
        estimate_rate(posterior_1),
        estimate_rate(posterior_2),
    ]
