"""Date expressions. None of them depends on the session time zone or fails on invalid input."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def is_in_dates(date_col: Column, dates: Collection[date | None]) -> Column:
    """Check whether a date is in ``dates``, where None matches null. Never returns null."""
    # Pass dates as strings, since Java's calendar would shift those in the October 1582 cutover gap.
    is_listed = date_col.isin(
        [value.isoformat() for value in dates if value is not None]
    )
    return (
        date_col.isNull() | is_listed
        if None in dates
        else date_col.isNotNull() & is_listed
    )


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the Unix epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * _MICROS_PER_SECOND)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def sales_month() -> Column:
    """Truncate ``event_date`` to the first day of its month."""
    return trunc("event_date", "month").alias("sales_month")
