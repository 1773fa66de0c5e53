"""Time windows and calendar arithmetic on timestamps without time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def cutoff(as_of: datetime, years: int) -> datetime:
    """``as_of`` minus whole calendar years, keeping the time of day (29 Feb becomes 28 Feb)."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def day_bound(limit: datetime) -> datetime:
    """First midnight at or after ``limit``.

    ``to_date(ts) >= limit`` (a date compared with a time) holds exactly when
    ``ts >= day_bound(limit)``; the plain bound is what reaches the Parquet scan.
    """
    d: date = limit.date()
    if limit != datetime(d.year, d.month, d.day):
        d = d + timedelta(days=1)
    return datetime(d.year, d.month, d.day)


def days_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in days as a double; NULL if either is NULL, negative kept."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(86_400_000_000.0)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in hours as a double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(3_600_000_000.0)


def month_start(c: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(col), "month")


def ntz(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone.

    It folds to a constant, so comparisons with it reach the Parquet scan as
    pushed filters.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
