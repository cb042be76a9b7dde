"""Tail probabilities and the log-gamma function, which Spark SQL lacks.

The p-value functions call Apache Commons Math, which ships with Spark. They are intended for
pre-aggregated rows, and Spark does not allow them inside an aggregate: project the p-value first.
"""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"

# Coefficients of 1/x, 1/x^3, ... in Stirling's series, and the argument shift that makes it
# accurate to about twelve decimal places.
_STIRLING_SERIES = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)
_STIRLING_SHIFT = 7


def _call_special_function(java_class: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    class_name = F.lit(f"{_SPECIAL_FUNCTIONS}.{java_class}")
    return F.try_reflect(class_name, F.lit(method), *double_args).cast("double")


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic with ``dof`` degrees of freedom."""
    return _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )


def normal_two_sided_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    return F.when(z <= 0, 1.0).otherwise(
        _call_special_function("Erf", "erfc", z / math.sqrt(2))
    )


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic with ``dof`` degrees of freedom."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def log_gamma(x: Column) -> Column:
    """Compute ln(Gamma(x)) for ``x > 0`` with native expressions, so it works inside aggregates."""
    shifted = x + _STIRLING_SHIFT
    series = sum(
        coefficient / F.pow(shifted, 2 * i + 1)
        for i, coefficient in enumerate(_STIRLING_SERIES)
    )
    stirling = (
        (shifted - 0.5) * F.log(shifted) - shifted + math.log(2 * math.pi) / 2 + series
    )
    return stirling - F.log(
        reduce(mul, (x + float(step) for step in range(_STIRLING_SHIFT)))
    )
