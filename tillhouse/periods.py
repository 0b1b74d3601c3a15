"""Date ranges and default dates for the built-in queries."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, sequence


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @property
    def day_before(self) -> date:
        return self.first - timedelta(days=1)

    @property
    def day_after(self) -> date:
        return self.last + timedelta(days=1)

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first <= day <= self.last

    def covers(self, column: str = "event_date") -> Column:
        """Return a predicate that checks whether a date column falls within the period."""
        return col(column).between(self.first, self.last)

    def days(self) -> Column:
        """Return an array column of every date in the period."""
        return sequence(lit(self.first), lit(self.last))


RUN_AT = datetime(2024, 9, 1, 2, tzinfo=timezone.utc)
"""The default run timestamp."""

CUTOFF = datetime(2024, 6, 1, tzinfo=timezone.utc)
"""The boundary between previously loaded rows and those of the next load."""

TRADING_PERIOD = Period(date(2023, 12, 1), date(2024, 7, 31))
"""The date range with complete sales data; time series reports ignore mistyped dates outside it."""
