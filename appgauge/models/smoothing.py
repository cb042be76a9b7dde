"""Estimate the smoothing strength for each arm's click-through rates."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.probability import log_gamma
from appgauge.models import likelihood
from appgauge.parameters import Arms

_GRID_POINTS = 41
_GRID_REFINEMENTS = 3


def fit_smoothing_prior(
    units: DataFrame, arms: Arms, min_alpha: float = 0.1, max_alpha: float = 1000.0
) -> DataFrame:
    """Fit each arm's smoothing strength ``alpha`` by maximum likelihood.

    The model is a beta-binomial with its mean fixed at ``prior_ctr``, fitted by a coarse-to-fine
    search on a logarithmic grid. ``alpha`` is null for an arm where none or all views were liked.
    """
    outcomes = likelihood.aggregate_view_outcomes(units, arms)
    totals = likelihood.compute_arm_totals(outcomes)
    priors = {
        row.exp_group: row.prior_ctr
        for row in totals.collect()
        if 0 < row.prior_ctr < 1
    }

    alpha = F.col("candidate")[0]
    prior = F.col("candidate")[1]
    log_likelihood = likelihood.mean_over_units(
        _log_rising_factorial(alpha * prior, F.col("hits"))
        + _log_rising_factorial(alpha * (1 - prior), F.col("misses"))
        - _log_rising_factorial(alpha, F.col("hits") + F.col("misses"))
    )
    bounds = dict.fromkeys(priors, (min_alpha, max_alpha))
    fits = {}
    for _ in range(_GRID_REFINEMENTS):
        grids = {
            arm: np.geomspace(*bounds[arm], _GRID_POINTS).tolist() for arm in priors
        }
        candidates = {
            arm: [(value, priors[arm]) for value in grids[arm]] for arm in priors
        }
        for arm, results in likelihood.evaluate_candidates(
            outcomes, candidates, [log_likelihood]
        ).items():
            grid, best = grids[arm], results.argmax()
            bounds[arm] = grid[max(best - 1, 0)], grid[min(best + 1, _GRID_POINTS - 1)]
            fits[arm] = grid[best], results.max()
    return likelihood.with_fitted_params(totals, fits, ["alpha", "log_likelihood"])


def _log_rising_factorial(x: Column, n: Column) -> Column:
    return log_gamma(x + n) - log_gamma(x)
