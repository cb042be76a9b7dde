"""Column expressions for report text and segment labels."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "n/a"


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` with the given value, falling back to the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            value = values[name] if name in values else F.col(name)
            parts.append(F.coalesce(value.cast("string"), F.lit(MISSING_TEXT)))
    return F.concat(*parts)


def explode_segments(dimensions: Sequence[str]) -> Column:
    """Unpivot dimensions into ``(dimension, dimension_value)`` string pairs, preserving nulls."""
    segments = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.col(name).cast("string").alias("dimension_value"),
        )
        for name in dimensions
    ]
    return F.inline(F.array(*segments))
