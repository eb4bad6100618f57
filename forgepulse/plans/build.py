"""Model build and incremental mart refresh.

The build publishes staging and the timeline as temporary views and the three
date-keyed marts as Parquet tables partitioned by date and clustered on their
keys, then runs the declared data tests against what was published.

Because every mart row depends only on the events of its own date, a refresh
after some dates were re-loaded recomputes just those dates (the event-table
scan is pruned to them) and replaces the mart partitions of those dates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.operators import marts, quality, staging
from forgepulse.plans.models import events as read_events
from forgepulse.schemas import EVENT_TABLE
from forgepulse.session import new_work_folder
from forgepulse.sources import sinks
from forgepulse.sources.tables import DateLike, as_date
from forgepulse.sources.versions import VersionedTable, key_of


@dataclass(frozen=True)
class ModelSpec:
    name: str
    kind: str                       # "view" or "table"
    partition_column: str | None
    cluster_columns: tuple[str, ...]


# The published models in dependency order.
MODEL_SPECS = [
    ModelSpec("staged_events", "view", None, ()),
    ModelSpec("daily_stats", "table", "stats_date", ("event_type",)),
    ModelSpec("repo_health", "table", "snapshot_date", ("repo_owner", "repo_name")),
    ModelSpec("ai_agent_stats", "table", "stats_date", ("actor_type",)),
    ModelSpec("ai_ratio_timeline", "view", None, ()),
]
TABLE_SPECS = [s for s in MODEL_SPECS if s.kind == "table"]

MART_BUILDERS = {
    "daily_stats": marts.daily_stats,
    "repo_health": marts.repo_health,
    "ai_agent_stats": marts.ai_agent_stats,
    "ai_ratio_timeline": marts.ai_ratio_timeline,
}

BUILD_SUMMARY = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("partition_column", T.StringType()),
    T.StructField("cluster_columns", T.ArrayType(T.StringType())),
])


def mart_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def mart_table(spark: SparkSession, folder: str, spec: ModelSpec) -> VersionedTable:
    return VersionedTable(spark, mart_path(folder, spec.name), spec.partition_column)


def read_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A published mart, its latest version, with the columns its model gives."""
    schema = MART_BUILDERS[name](staging.staged_events(spark.createDataFrame([], EVENT_TABLE))).schema
    return mart_table(spark, folder, next(s for s in TABLE_SPECS if s.name == name)).read(schema).select(*schema.names)


def publish_table(df: DataFrame, folder: str, spec: ModelSpec) -> DataFrame:
    """Write a mart as a date-partitioned, clustered table (full rebuild) and read it back.

    Readers see the version before until the new one is complete.
    """
    table = mart_table(df.sparkSession, folder, spec)
    table.replace(sinks.clustered(df, spec.partition_column, list(spec.cluster_columns)))
    return table.read(df.schema).select(*df.columns)


def materialize(df: DataFrame, name: str, kind: str, folder: str | None = None,
                partition_by: str | None = None, cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Publish a model as a temporary view or as a fully rebuilt table.

    A view stays lazy; a table is written below ``folder`` partitioned by
    ``partition_by`` and clustered on ``cluster_by``. Either way the model is
    registered under ``name`` for SQL and returned.
    """
    if kind == "view":
        published = df
    elif kind == "table":
        if folder is None or partition_by is None:
            raise ValueError("a table needs a folder and a partition column")
        published = publish_table(df, folder,
                                  ModelSpec(name, kind, partition_by, tuple(cluster_by)))
    else:
        raise ValueError(f"unknown kind {kind}")
    published.createOrReplaceTempView(name)
    return published


def model_build(events: DataFrame, folder: str, run_checks: bool = True
                ) -> tuple[DataFrame, DataFrame | None, dict[str, DataFrame]]:
    """Build and publish all models from the event table.

    Returns the build summary, the data-test report (written to
    ``<folder>/quality_report``) and the published models by name.
    """
    spark = events.sparkSession
    published: dict[str, DataFrame] = {}
    stg = staging.staged_events(events)
    for spec in MODEL_SPECS:
        df = stg if spec.name == "staged_events" else MART_BUILDERS[spec.name](stg)
        published[spec.name] = materialize(df, spec.name, spec.kind, folder,
                                           spec.partition_column, spec.cluster_columns)

    rows = []
    for spec in MODEL_SPECS:
        rows.append((spec.name, spec.kind, published[spec.name].count(), spec.partition_column,
                     list(spec.cluster_columns)))
    summary = spark.createDataFrame(rows, BUILD_SUMMARY)

    report = None
    if run_checks:
        frames = {"loaded_events": events, **published}
        stored = VersionedTable(spark, f"{folder.rstrip('/')}/quality_report", None)
        stored.replace(quality.quality_report(frames))
        report = stored.read()
    return summary, report, published


def model_build_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Build every model from the event table of a tables folder; the summary."""
    out = folder or new_work_folder(spark, "models")
    summary, _, _ = model_build(read_events(spark, tables_dir), out)
    return summary


def refresh_mart_dates(events: DataFrame, folder: str, dates: list[DateLike]) -> list[tuple[str, dt.date, int]]:
    """Recompute the three mart tables for ``dates`` only, each in one step.

    ``events`` is the event table after the re-load. Dates that no longer
    have rows lose their mart partitions. Returns (model, date, rows) for the
    refreshed dates that have rows.
    """
    spark = events.sparkSession
    days = sorted(set(map(as_date, dates)))
    stg = staging.staged_events(events.where(F.col("event_date").isin(days)))
    refreshed = []
    for spec in TABLE_SPECS:
        table = mart_table(spark, folder, spec)
        rows = MART_BUILDERS[spec.name](stg)
        change = sinks.stage_dates(rows, table, list(spec.cluster_columns))
        parts = table.staged(change)
        table.publish({key_of(d): parts.get(key_of(d)) for d in days}, change)
        counts = (table.read(rows.schema).where(F.col(spec.partition_column).isin(days))
                  .groupBy(spec.partition_column).count().orderBy(spec.partition_column).collect())
        refreshed += [(spec.name, day, int(n)) for day, n in counts]
    return refreshed


def mart_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (model_name, mart_date) of the three mart tables."""
    return reduce(DataFrame.unionByName, [
        read_mart(spark, folder, spec.name).groupBy(F.col(spec.partition_column).alias("mart_date"))
        .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(spec.name).alias("model_name"), "mart_date", "row_count")
        for spec in TABLE_SPECS])
