"""Date and time helpers. Timestamps are timezone-naive and represent UTC, regardless of the session time zone."""

from calendar import monthrange
from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    expr,
    last_day,
    lit,
    substring,
    timestamp_add,
    when,
)

# Sentinel end date for open-ended validity intervals.
OPEN_END_DATE = date(9999, 12, 31)

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def month_number(date_col: Column | str) -> Column:
    """Return a month index for the date that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_end(date_col: Column | str, month_offset: Column | int = 0) -> Column:
    """Return the last day of the month ``month_offset`` months after the date."""
    return last_day(add_months(date_col, month_offset))


def month_end_of(day: date, month_offset: int = 0) -> date:
    """Compute ``month_end`` for a Python date, such as a job parameter."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month_index + 1, monthrange(year, month_index + 1)[1])


def in_months(date_col: str, months: Collection[date]) -> Column:
    """Check whether a date is in the same month as any of ``months``. The predicate allows Parquet file skipping."""
    if not months:
        return lit(False)
    in_range = col(date_col).between(
        min(months).replace(day=1), month_end_of(max(months))
    )
    return in_range & last_day(date_col).isin([month_end_of(month) for month in months])


def valid_until(next_start: Column | str) -> Column:
    """Return an interval's end date: the day before ``next_start``, or ``OPEN_END_DATE`` if that is null."""
    return coalesce(date_sub(next_start, 1), lit(OPEN_END_DATE))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null outside the years 1 to 9999."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND),
        timestamp_add("SECOND", seconds, epoch),
    )


def utc_literal(value: date) -> Column:
    """Convert a date or naive datetime to ``timestamp_ntz``. Plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def format_timestamp(timestamp_col: str) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYY-MM-DD HH:MM:SS``. ``date_format`` would shift values in a DST gap."""
    return substring(col(timestamp_col).cast("string"), 1, 19)
