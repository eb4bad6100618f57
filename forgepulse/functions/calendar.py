"""Calendar fields in UTC.

Hour and weekday come from epoch seconds, so they are UTC whatever the session
time zone is. Weeks start on Sunday and weekdays count 1 (Sunday) to 7
(Saturday).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

DateLike = str | dt.date


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 of a timestamp, in UTC, as a long."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_day_of_week(ts: Column) -> Column:
    """Weekday of a timestamp in UTC, 1 Sunday to 7 Saturday, as a long."""
    return F.dayofweek(utc_date(ts)).cast("long")


def week_start_sunday(d: Column) -> Column:
    """The Sunday on or before a date."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(d: Column) -> Column:
    """The first day of the date's month, as a date."""
    return F.trunc(d, "month")


def is_business_hour(hour: Column) -> Column:
    """Hours 9 to 17 inclusive, that is 09:00 to 17:59."""
    return hour.between(9, 17)


def is_weekend(day_of_week: Column) -> Column:
    """Sunday (1) or Saturday (7)."""
    return day_of_week.isin(1, 7)
