"""Date arithmetic on ``timestamp_ntz`` event times, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from appgauge.functions.numeric import as_column

GRAINS = ("day", "week", "month")


def to_event_date(time: Column | str = "time") -> Column:
    return as_column(time).cast("date")


def start_of_day(time: Column | str = "time") -> Column:
    """Truncate to midnight as ``timestamp_ntz``; ``date_trunc`` would return ``timestamp_ltz``."""
    return to_event_date(time).cast("timestamp_ntz")


def period_start(grain: str, day: Column | str = "event_date") -> Column:
    """Truncate a date to the given grain. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return as_column(day) if grain == "day" else F.trunc(day, grain)


def week_start(day: Column | str = "event_date") -> Column:
    return period_start("week", day).alias("week_start")


def explode_periods(grains: tuple[str, ...] = GRAINS) -> Column:
    """Explode ``event_date`` into one ``(grain, period_start)`` row per grain."""
    periods = [
        F.struct(F.lit(grain).alias("grain"), period_start(grain).alias("period_start"))
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def explode_date_range(start: Column, end: Column, step: int = 1) -> Column:
    """Explode an inclusive date range into a row every ``step`` days; empty if ``start > end``."""
    days = F.sequence(start, end, F.make_dt_interval(days=F.lit(step)))
    return F.explode(F.when(start <= end, days))


def slot_start(minutes: int, time: Column | str = "time") -> Column:
    """Return the start of the tumbling window of length ``minutes`` that contains ``time``."""
    return F.window(time, f"{minutes} minutes").start


def minutes_interval(minutes: Column | int) -> Column:
    return F.make_dt_interval(mins=F.lit(minutes))


def day_literal(day: date) -> Column:
    """Build a date literal.

    ``lit`` fails on years before 1000, which a device with a reset clock can report.
    """
    return F.lit(day.isoformat()).cast("date")


def event_date_filter(days: Iterable[date]) -> Column:
    """Build an ``event_date`` predicate that allows static partition pruning."""
    return F.col("event_date").isin([day_literal(day) for day in days])


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would apply the system time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC; a cast would use the session time zone."""
    return F.timestamp_add(
        "microsecond",
        F.unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def now_utc() -> Column:
    """Return the query start time as a UTC ``timestamp_ntz``, to match event times."""
    return to_utc_ntz(F.current_timestamp())


def format_day(day: Column | str) -> Column:
    """Format a date as ``dd/MM/yyyy`` for reports."""
    return F.date_format(day, "dd/MM/yyyy")
