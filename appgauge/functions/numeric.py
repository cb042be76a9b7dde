"""Ratio, rounding and aggregation helpers that follow the report definitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator regardless of ANSI mode."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimal places by scaling the double and rounding ties to even.

    ``round`` and ``bround`` use the double's decimal representation instead, so both round 0.575 to
    0.58, whereas this returns 0.57.
    """
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percent change to one decimal place, or null if ``previous`` is zero or null."""
    return round_half_even(
        ratio(as_column(current) - as_column(previous), previous) * 100, 1
    )


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a column with an optional filter, returning 0 instead of null if there are no values."""
    addend = as_column(value) if where is None else F.when(where, as_column(value))
    return F.coalesce(F.sum(addend), F.lit(0))


def sample_variance(value: Column | str) -> Column:
    """Return the sample variance: null for fewer than two values, exactly 0 if all are equal.

    Merging partial moments can introduce floating-point error that looks like a small variance.
    """
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.var_samp(value))


def sum_columns(*columns: str) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def max_columns(*columns: str) -> list[Column]:
    """Return the maximum non-null value of each column, computed independently."""
    return [F.max(column).alias(column) for column in columns]
