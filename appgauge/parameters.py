"""Analysis parameters: date ranges, experiment arms and metric definitions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def ending(cls, end: date, days: int = 1) -> Period:
        return cls(end - timedelta(days - 1), end)

    @classmethod
    def before(cls, as_of_date: date, days: int = 1) -> Period:
        """Return the last ``days`` complete days before ``as_of_date``."""
        return cls.ending(as_of_date - timedelta(1), days)

    def days(self) -> list[date]:
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]

    def covers(self, date_col: str = "event_date") -> Column:
        """Return a date range predicate that enables partition pruning on date-partitioned data."""
        return F.col(date_col).between(self.start, self.end)


class Arms(NamedTuple):
    """The two values of ``exp_group`` to compare."""

    control: int
    treatment: int

    def is_control(self) -> Column:
        return F.col("exp_group") == self.control

    def is_treatment(self) -> Column:
        return F.col("exp_group") == self.treatment

    def sides(self) -> dict[str, Column]:
        """Map each arm's name to the predicate that selects its rows."""
        return {"control": self.is_control(), "treatment": self.is_treatment()}

    def covers(self) -> Column:
        return F.col("exp_group").isin(self.control, self.treatment)


class Semantics(StrEnum):
    """Which definition of the messenger and audience metrics to use.

    ``LEGACY`` keeps historical time series comparable, although three of its metrics do not measure
    what their names suggest:

    * ``messages_received`` and ``users_received`` both count the rows that a user *sent*, provided
      that the user received anything that day;
    * a report's ``messages_sent`` counts distinct senders;
    * the app-wide ``dau`` counts feed users who have ever sent a message.

    ``CORRECTED`` attributes received messages to their receivers, counts messages rather than
    senders, and includes active users from both services.
    """

    LEGACY = "legacy"
    CORRECTED = "corrected"
