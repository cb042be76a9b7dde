"""Column expressions for likes, views, CTR and first-touch attribution.

Actions are matched exactly: ``LIKE`` or a padded ``like`` is reported by validation, not counted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from appgauge.functions.dates import to_event_date
from appgauge.functions.numeric import ratio


def is_like() -> Column:
    return F.col("action") == "like"


def is_view() -> Column:
    return F.col("action") == "view"


def action_counts() -> list[Column]:
    """Return aggregate expressions that count ``likes`` and ``views`` in feed events."""
    return [F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")]


def ctr() -> Column:
    """Return the per-row click-through rate, ``likes / views``, or null if there are no views."""
    return ratio("likes", "views").alias("ctr")


def pooled_ctr(where: Column | None = None) -> Column:
    """Return total likes / total views, which weights active users more than a mean CTR does."""
    cond = F.lit(True) if where is None else where
    return ratio(
        F.sum(F.when(cond, F.col("likes"))), F.sum(F.when(cond, F.col("views")))
    )


def touchpoint_struct() -> Column:
    """Build a struct that sorts by ``time``, then by ``source`` with null sources last."""
    return F.struct("time", F.col("source").isNull().alias("unattributed"), "source")


def cohort_columns(first_touch_col: str) -> list[Column]:
    """Derive ``cohort_date`` and ``source`` from a user's first-touch struct."""
    touch = F.col(first_touch_col)
    return [
        to_event_date(touch["time"]).alias("cohort_date"),
        touch["source"].alias("source"),
    ]
