"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.session import new_work_folder

# Values (rows times columns) of a narrow table that the driver and every task may hold at once.
BROADCAST_VALUES = 1_000_000


def written(frame: DataFrame, name: str) -> DataFrame:
    """The rows written once below the shared folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor was lost.
    """
    folder = new_work_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def small_side(frame: DataFrame, rows: int | None = None) -> DataFrame:
    """Marks a written narrow table for broadcast if it has at most ``rows`` rows.

    Unless given, the limit is lower for a table with more columns. A larger
    table is joined by shuffling both sides, with the same result.
    """
    rows = BROADCAST_VALUES // len(frame.columns) if rows is None else rows
    return F.broadcast(frame) if frame.count() <= rows else frame
