"""Reading the event table and the other input tables.

A table is addressed by its path. Reads of the event table always carry
a date range on ``event_date``, the partition column, so Spark prunes
partitions and pushes the bound into the scan; a read without both bounds is
refused, as the stored table requires.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.calendar import DateLike, as_date
from forgepulse.schemas import EVENT_COLUMNS
from forgepulse.sources.versions import read_stored

def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def date_lit(value: DateLike) -> Column:
    return F.lit(as_date(value))


def require_bounds(start: DateLike | None, end: DateLike | None) -> tuple[dt.date, dt.date]:
    if start is None or end is None:
        raise ValueError("a scan of the event table needs both a start and an end date")
    lo, hi = as_date(start), as_date(end)
    if lo > hi:
        raise ValueError(f"start {lo} is after end {hi}")
    return lo, hi


def between_dates(df: DataFrame, start: DateLike | None, end: DateLike | None,
                  column: str = "event_date") -> DataFrame:
    """Rows whose date column lies in [start, end]; both bounds required."""
    lo, hi = require_bounds(start, end)
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def scan_events(spark: SparkSession, table: str, start: DateLike | None,
                end: DateLike | None) -> DataFrame:
    """The event table for ``start <= event_date <= end``, ten columns unchanged.

    Rows are chosen by the partition column only, never by ``created_at``.
    """
    return between_dates(read_stored(spark, table), start, end).select(*EVENT_COLUMNS)


def lookup_events(spark: SparkSession, table: str, start: DateLike | None,
                  end: DateLike | None, columns: list[str] | None = None,
                  **equals: str | None) -> DataFrame:
    """Date-range and clustering-key lookup returning only ``columns``.

    ``equals`` holds exact values for ``repo_name``, ``actor_login`` or
    ``event_type``; a value of None means no filter on that key. The equality
    filters reach the Parquet scan, where the per-date sort on these keys lets
    row-group statistics skip most of each file.
    """
    df = between_dates(read_stored(spark, table), start, end)
    for key, value in equals.items():
        if key not in ("repo_name", "actor_login", "event_type"):
            raise ValueError(f"unknown lookup key {key}")
        if value is not None:
            df = df.where(F.col(key) == F.lit(value))
    return df.select(*(columns or EVENT_COLUMNS))


def last_n_days(df: DataFrame, date_col: str, days: int, as_of: DateLike) -> DataFrame:
    """Rows with ``date >= as_of - days``: days + 1 dates up to as_of, no upper bound."""
    return df.where(F.col(date_col) >= F.date_sub(date_lit(as_of), days))
