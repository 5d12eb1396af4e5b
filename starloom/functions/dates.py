"""Calendar arithmetic on dates and ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def date_key(date: Column | str) -> Column:
    """Convert a date column to an integer yyyyMMdd key."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def date_to_key(date: dt.date) -> int:
    """Convert a Python date to the same key as :func:`date_key`."""
    return date.year * 10000 + date.month * 100 + date.day


def in_date_range(column: str, start_date: dt.date, end_date: dt.date) -> Column:
    """Check whether a date column is in an inclusive range. ``date.min`` and ``date.max`` are valid bounds."""
    return F.expr(f"`{column}` BETWEEN DATE'{start_date}' AND DATE'{end_date}'")


def iso_year(date: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), date)


def is_weekend(date: Column) -> Column:
    return F.weekday(date) >= 5


def calendar_fields(date: Column) -> dict[str, Column]:
    """Return the calendar dimension attributes by column name. Weeks and weekdays follow ISO 8601 (Monday is 1)."""
    return {
        "date_id": date_key(date),
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "iso_year": iso_year(date),
        "iso_week": F.weekofyear(date),
        "day_of_week": F.weekday(date) + 1,
        "day_name": F.date_format(date, "EEEE"),
        "is_weekend": is_weekend(date),
    }


def start_of_week(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def start_of_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which is affected by the session time zone and DST."""
    return F.make_timestamp_ntz(
        F.year(time),
        F.month(time),
        F.dayofmonth(time),
        F.hour(time),
        F.lit(0),
        F.lit(0),
    )


def seconds_interval(seconds: int) -> Column:
    """Return an interval of the given number of seconds, for timestamp arithmetic."""
    return F.expr(f"INTERVAL {seconds} SECONDS")


def time_bucket(column: str, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.expr(
        f"(`{column}` - TIMESTAMP_NTZ'0001-01-01') div INTERVAL {width_seconds} SECONDS"
    )


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day in the inclusive range, or no rows if the range is reversed or a bound is null."""
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))
