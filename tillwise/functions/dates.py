"""Date and time expressions. Timestamps are TIMESTAMP_NTZ, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years above the threshold are Buddhist-era years, which run 543 ahead of Gregorian ones.
ERA_THRESHOLD = 2500
ERA_OFFSET = 543

# Year, month and day with a consistent separator, then optionally hour:minute:second.
SALE_TIME_PATTERN = (
    r"\A(?!0000)\d{4}([-/])\d{1,2}\1\d{1,2}(?: \d{1,2}:\d{1,2}:\d{1,2})?\z"
)

SECONDS_PER_DAY = 86_400


def written_year(date_str: Column) -> Column:
    """Extract the leading year from a date string, without era conversion."""
    return F.substring(date_str, 1, 4).try_cast("int")


def parse_sale_timestamp(
    date_str: Column, era_threshold: int = ERA_THRESHOLD, era_offset: int = ERA_OFFSET
) -> Column:
    """Parse a Buddhist-era or Gregorian date string as a timestamp; null if it is invalid.

    The era is converted before the date is validated, because leap years differ between
    the two numberings: ``2567/2/29`` exists and ``2568/2/29`` does not.
    """
    year = written_year(date_str)
    gregorian_year = F.when(year > era_threshold, year - era_offset).otherwise(year)
    suffix = F.replace(F.substr(date_str, F.lit(5)), F.lit("/"), F.lit("-"))
    gregorian_str = F.concat(F.lpad(gregorian_year.cast("string"), 4, "0"), suffix)
    return F.when(
        date_str.rlike(SALE_TIME_PATTERN), gregorian_str.try_cast("timestamp_ntz")
    )


def moment(value: date | datetime | None = None) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date maps to midnight, and ``None`` to the current time."""
    if value is None:
        return F.localtimestamp()
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def calendar_day(value: date | None = None) -> Column:
    """Return a date literal, defaulting to the current date."""
    return moment(value).cast("date")


def day_of(column: str = "transaction_date") -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")


def month_of(column: str = "transaction_date") -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(day_of(column), "month")


def month_index(column: str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    day = day_of(column)
    return (F.year(day) * 12 + F.month(day)).cast("long")


def in_period(column: str, start: date | None, end: date | None) -> Column:
    """Return the predicate ``start <= column < end``; ``None`` leaves that side unbounded.

    Range predicates are pushed down to the Parquet scan, unlike a filter on ``year(column)``.
    """
    value = F.col(column)
    condition = value.isNotNull()
    if start is not None:
        condition &= value >= moment(start)
    if end is not None:
        condition &= value < moment(end)
    return condition


def date_range(start: date, end: date) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    return F.sequence(calendar_day(start), calendar_day(end))


def calendar_days_since(value: Column, as_of: date | None = None) -> Column:
    """Count calendar days from ``value`` to ``as_of``; negative for dates after ``as_of``."""
    return F.datediff(calendar_day(as_of), value.cast("date")).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def elapsed_days_since(value: Column, as_of: datetime | None = None) -> Column:
    """Count 24-hour periods from ``value`` to ``as_of``, rounded down."""
    return F.floor(seconds_between(value, moment(as_of)) / SECONDS_PER_DAY).cast("long")
