"""The scheduled jobs as a whole: load dates, bring the marts up to date, test, report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators import marts, quality, staging
from forgepulse.operators.ingest import utc_instant
from forgepulse.plans import build, ingest
from forgepulse.sources import sinks
from forgepulse.sources.tables import DateLike, as_date
from forgepulse.sources.versions import VersionedTable, read_stored


def _rows_per_date(rows: DataFrame, dates: list[dt.date], column: str, name: str) -> DataFrame:
    """Rows of each of the dates in a table; dates without rows are absent."""
    return rows.where(F.col(column).isin(dates)).groupBy(F.col(column).alias("target_date")).agg(F.count(F.lit(1)).alias(name))


def published_models(spark: SparkSession, table: str, marts_folder: str) -> dict[str, DataFrame]:
    """The event table, the views on it and the marts as they are stored now."""
    events = sinks.read_event_table(spark, table)
    stg = staging.staged_events(events)
    return {"loaded_events": events, "staged_events": stg, "ai_ratio_timeline": marts.ai_ratio_timeline(stg),
            **{spec.name: build.read_mart(spark, marts_folder, spec.name) for spec in build.TABLE_SPECS}}


def daily_refresh(spark: SparkSession, archive_folder: str, table: str, marts_folder: str, target_dates: list[DateLike],
                  loaded_at: dt.datetime = ingest.DEFAULT_LOADED_AT, work_folder: str | None = None) -> DataFrame:
    """Load the target dates, refresh the marts for them and run the data tests.

    One row per target date, read after the run: the load's status, rows of the
    event table and of each mart, the day's AI share, and how many data tests
    fail. A date that cannot be loaded keeps its old rows everywhere. A run that
    stopped is made good by running it again.
    """
    dates = sorted(set(map(as_date, target_dates)))
    outcomes = ingest.load_archive_dates(spark, archive_folder, table, dates, loaded_at, work_folder=work_folder)
    loaded = [o.target_date for o in outcomes if o.status == ingest.LOADED]
    if loaded:
        build.refresh_mart_dates(sinks.read_event_table(spark, table), marts_folder, loaded)

    models = published_models(spark, table, marts_folder)
    failed = quality.quality_report(models).where("not passed").count()
    wanted = models["staged_events"].where(F.col("event_date").isin(dates))
    report = (ingest.outcome_report(spark, outcomes).select("target_date", "status")
              .join(_rows_per_date(models["loaded_events"], dates, "event_date", "event_rows"), "target_date", "left")
              .join(marts.ai_ratio_timeline(wanted).select(
                  F.col("event_date").alias("target_date"), "total_events", "ai_events", "ai_percentage"), "target_date", "left"))
    for spec in build.TABLE_SPECS:
        report = report.join(_rows_per_date(models[spec.name], dates, spec.partition_column, f"{spec.name}_rows"), "target_date", "left")
    counts = ["event_rows", "total_events", "ai_events", "ai_percentage", *[f"{s.name}_rows" for s in build.TABLE_SPECS]]
    return report.select("target_date", "status", *[
        F.col(name) if name == "ai_percentage" else F.coalesce(name, F.lit(0)).alias(name) for name in counts],
        F.lit(failed).cast("long").alias("failed_tests"))


def catch_up_loads(spark: SparkSession, archive_folder: str, table: str, runs_path: str,
                   loaded_at: dt.datetime = ingest.DEFAULT_LOADED_AT, work_folder: str | None = None) -> DataFrame:
    """Load every date that the scheduler owes, and add these runs to the run list.

    Owed are target dates whose latest run failed or that have no rows. The run
    list at ``runs_path`` becomes a table with versions; each owed date gets one
    run, so the next call owes exactly the dates that could not be loaded.
    """
    loaded_at = utc_instant(loaded_at)
    runs = read_stored(spark, runs_path)
    owed = quality.rerun_candidates(runs, sinks.read_event_table(spark, table)).select(
        "target_date", "reason", F.col("loaded_rows").alias("rows_before")).collect()
    schema = "target_date date, reason string, status string, rows_before bigint, rows_after bigint, still_owed boolean"
    if not owed:
        return spark.createDataFrame([], schema)
    dates = [r["target_date"] for r in owed]
    outcomes = {o.target_date: o.status for o in
                ingest.load_archive_dates(spark, archive_folder, table, dates, loaded_at, work_folder=work_folder)}

    last = runs.agg(F.max("run_id")).first()[0]
    made = spark.createDataFrame(
        [(last + 1 + i, day + dt.timedelta(days=1), "backfill", loaded_at, "success" if outcomes[day] == ingest.LOADED else "failed")
         for i, day in enumerate(sorted(dates))], "run_id bigint, run_date date, run_kind string, requested_at timestamp, state string")
    VersionedTable(spark, runs_path, None).replace(runs.unionByName(made))

    after = _rows_per_date(sinks.read_event_table(spark, table), dates, "event_date", "rows_after")
    found = spark.createDataFrame([(r["target_date"], r["reason"], outcomes[r["target_date"]], r["rows_before"]) for r in owed],
                                  "target_date date, reason string, status string, rows_before bigint")
    return found.join(after, "target_date", "left").select(
        "target_date", "reason", "status", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        (F.col("status") != ingest.LOADED).alias("still_owed"))
