"""Repairing events that were loaded more than once.

Rows are of one event if they share event_date and a non-empty event_id. Of an
event the rows of its latest load stay, one of each if they are equal in all
columns. Rows of that load that differ all stay: nothing tells which is right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT = ["event_date", "event_id"]
# Rows without a date or an id are not compared with others.
IS_NAMED = "coalesce(event_date is not null and event_id != '', false)"


def without_repeats(events: DataFrame) -> DataFrame:
    """All events, each in its latest load only; other rows and columns are unchanged.

    Whole rows are shuffled once, by event.
    """
    equal = Window.partitionBy(*EVENT, *[c for c in events.columns if c not in EVENT]).orderBy("loaded_at")
    latest = (events.where(IS_NAMED).withColumn("_latest", F.max("loaded_at").over(Window.partitionBy(*EVENT)))
              .where(F.col("loaded_at").eqNullSafe(F.col("_latest"))).drop("_latest")
              .withColumn("_copy", F.row_number().over(equal)).where("_copy = 1"))
    return events.where(f"not {IS_NAMED}").unionByName(latest.select(*events.columns))


def dates_to_repair(events: DataFrame) -> DataFrame:
    """Per date with rows to remove: event_date and removed_rows.

    Rows are compared by a hash of all columns, so payloads are not shuffled.
    """
    content = F.xxhash64(*events.columns, *[F.col(c).isNull() for c in events.columns])
    rows = events.where(IS_NAMED).select(*EVENT, "loaded_at", content.alias("_content")).repartition(*EVENT)
    loads = (rows.groupBy(*EVENT, "loaded_at", "_content").agg(F.count(F.lit(1)).alias("_rows"))
             .groupBy(*EVENT, "loaded_at").agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_different")))
    removed = F.sum("_rows") - F.max(F.struct("loaded_at", "_different"))["_different"]
    return (loads.groupBy(*EVENT).agg(removed.alias("_removed")).where("_removed > 0")
            .groupBy("event_date").agg(F.sum("_removed").alias("removed_rows")))
