"""Event-table maintenance: clustered write, scans, whole-date replacement,
deletion, retention, load verification and CSV export.

Every change of the event table makes a new version of it. Replaced, deleted
and expired dates stay in the versions before, so every change can be undone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators import marts, repair, staging
from forgepulse.plans import models
from forgepulse.plans.build import refresh_mart_dates
from forgepulse.plans.ingest import verify_load
from forgepulse.schemas import EVENT_COLUMNS, EVENT_TABLE
from forgepulse.session import new_work_folder
from forgepulse.sources import archive, sinks
from forgepulse.sources.tables import DateLike, as_date, read_table, scan_events, table_path
from forgepulse.sources.versions import VersionedTable, changed_dates


def clustered_event_write(spark: SparkSession, tables_dir: str,
                          table: str | None = None) -> DataFrame:
    """Write the event table partitioned by date and clustered, and read it back."""
    target = table or new_work_folder(spark, "events")
    sinks.write_clustered(models.events(spark, tables_dir).select(*EVENT_COLUMNS), target)
    return sinks.read_event_table(spark, target)


def scan_events_job(spark: SparkSession, tables_dir: str,
                    start: DateLike | None = dt.date(2024, 3, 1),
                    end: DateLike | None = dt.date(2024, 3, 31)) -> DataFrame:
    """The event table between two dates; both bounds are required."""
    return scan_events(spark, table_path(tables_dir, models.EVENTS_TABLE), start, end)


SCAN_EVENTS_SQL = """
SELECT * FROM loaded_events WHERE event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""


def verify_load_job(spark: SparkSession, tables_dir: str,
                    dates: list[DateLike] | None = None,
                    raise_on_empty: bool = False) -> DataFrame:
    """Rows per date of ``dates`` in the event table and whether there are any.

    With ``raise_on_empty`` the job fails when a date has no row, as it does
    after a load; without it the report is returned for inspection.
    """
    days = dates or [dt.date(2024, 3, 28) + dt.timedelta(days=i) for i in range(7)]
    report = verify_load(models.events(spark, tables_dir), days)
    if raise_on_empty:
        empty = [r["event_date"] for r in report.where(~F.col("ok")).collect()]
        if empty:
            raise RuntimeError(f"no rows for {', '.join(d.isoformat() for d in empty)}")
    return report


VERIFY_LOAD_SQL = """
SELECT d AS event_date, CAST(count(e.event_date) AS BIGINT) AS row_count, count(e.event_date) > 0 AS ok
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-03-28', DATE '2024-04-04', INTERVAL 1 DAY)) days
LEFT JOIN loaded_events e ON e.event_date = days.d
GROUP BY d
"""


def export_csv_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The daily activity mart exported as CSV with a header, read back."""
    out = folder or new_work_folder(spark, "export")
    daily = marts.daily_stats(staging.staged_events(models.events(spark, tables_dir)))
    sinks.export_csv(daily, out)
    return sinks.read_csv(spark, out, daily.schema)


def replace_dates(spark: SparkSession, table: str, new_rows: DataFrame, dates: list[DateLike]) -> DataFrame:
    """Replace whole dates of a stored event table with ``new_rows``, all at once.

    Only new rows dated in ``dates`` are written. When some date has no new
    row the job fails and the table stays as it is. Replacing twice with the same
    rows gives the same table. Returns the table read back.
    """
    days = sorted(set(map(as_date, dates)))
    stored = VersionedTable(spark, table)
    change = sinks.stage_dates(new_rows.select(*EVENT_COLUMNS).where(F.col("event_date").isin(days)), stored)
    parts = stored.staged(change)
    empty = [d.isoformat() for d in days if d.isoformat() not in parts]
    if empty:
        raise ValueError(f"no new rows for {', '.join(empty)}; nothing was replaced")
    stored.publish(parts, change)
    return sinks.read_event_table(spark, table)


def remove_duplicate_loads(spark: SparkSession, table: str, dates: list[DateLike] | None = None) -> DataFrame:
    """Keep each event of the stored table once, in its latest load; the repaired table.

    ``dates`` limits the repair. Only dates that lose rows are rewritten, all in
    one step, so a second run writes nothing. What stays is described in
    ``forgepulse.operators.repair``.
    """
    events = sinks.read_event_table(spark, table)
    if dates is not None:
        events = events.where(F.col("event_date").isin([as_date(d) for d in dates]))
    days = [r["event_date"] for r in repair.dates_to_repair(events).collect()]
    if days:
        stored = VersionedTable(spark, table)
        change = sinks.stage_dates(repair.without_repeats(events.where(F.col("event_date").isin(days))), stored)
        stored.publish(stored.staged(change), change)
    return sinks.read_event_table(spark, table)


def version_contents(spark: SparkSession, table: str) -> DataFrame:
    """Per version and date of the stored event table: its rows and their latest load."""
    stored = VersionedTable(spark, table)
    return reduce(DataFrame.unionByName, [
        stored.read(EVENT_TABLE, version).groupBy("event_date").agg(
            F.count(F.lit(1)).alias("row_count"), F.max("loaded_at").alias("last_loaded_at"))
        .select(F.lit(version).cast("long").alias("version"), "event_date", "row_count", "last_loaded_at")
        for version in range(stored.latest() + 1)])


def restore_event_table(spark: SparkSession, table: str, version: int, marts_folder: str | None = None) -> int:
    """Bring back an earlier version of the event table; the number it now has.

    The marts in ``marts_folder`` are refreshed for the dates that changed.
    """
    stored = VersionedTable(spark, table)
    before = stored.latest()
    after = stored.restore(version)
    days = changed_dates(stored, before, after)
    if marts_folder and days:
        refresh_mart_dates(sinks.read_event_table(spark, table), marts_folder, days)
    return after


def _rows_per_date(spark: SparkSession, table: str, days: list[dt.date]) -> dict[dt.date, int]:
    if not days:
        return {}
    events = sinks.read_event_table(spark, table).where(F.col("event_date").isin(days))
    return {r["event_date"]: int(r["n"]) for r in
            events.groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).collect()}


def _removal_report(spark: SparkSession, days: list[dt.date], counts: dict[dt.date, int]) -> DataFrame:
    return spark.createDataFrame([(d, counts.get(d, 0)) for d in days],
                                 "event_date date, rows_removed bigint")


def delete_dates(spark: SparkSession, table: str, dates: list[DateLike]) -> DataFrame:
    """Drop whole dates from the table at once; report the rows each drop took."""
    days = sorted(set(map(as_date, dates)))
    counts = _rows_per_date(spark, table, days)
    VersionedTable(spark, table).drop(days)
    return _removal_report(spark, days, counts)


# Days of event-table history kept by retention.
RETENTION_DAYS = 90


def retention_expiry(spark: SparkSession, table: str, as_of: DateLike,
                     days: int = RETENTION_DAYS) -> DataFrame:
    """Drop dates older than ``as_of - days``; one row per dropped date.

    Expired dates come from the partition listing, so no data is scanned to
    find them.
    """
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    expired = [d for d in sinks.partition_dates(spark, table) if d < cutoff]
    counts = _rows_per_date(spark, table, expired)
    VersionedTable(spark, table).drop(expired)
    return _removal_report(spark, expired, counts)


# --------------------------------------------------------------------------
# Landing area and scheduling


def hourly_manifest_job(spark: SparkSession, tables_dir: str, lag_days: int = 1) -> DataFrame:
    """The 24 expected archive files of every run date's target date."""
    return archive.hourly_manifest(read_table(spark, tables_dir, "ingest_runs"), lag_days)


HOURLY_MANIFEST_SQL = """
SELECT run_date, CAST(h AS INTEGER) AS hour, CAST(run_date - 1 AS DATE) AS target_date,
  strftime(CAST(run_date - 1 AS DATE), '%Y-%m-%d') || '-' || lpad(CAST(h AS VARCHAR), 2, '0') || '.json.gz' AS file_name
FROM (SELECT DISTINCT run_date FROM ingest_runs) r, (SELECT range AS h FROM range(24)) hours
"""

DEFAULT_TARGETS = (dt.date(2024, 3, 30), dt.date(2024, 4, 3))


def _targets(spark: SparkSession, start: DateLike, end: DateLike) -> DataFrame:
    return archive.date_range_frame(spark, start, end)


def archive_coverage_job(spark: SparkSession, tables_dir: str,
                         start: DateLike = DEFAULT_TARGETS[0],
                         end: DateLike = DEFAULT_TARGETS[1]) -> DataFrame:
    """Per target date: archive hours present and missing, and the coverage status."""
    return archive.archive_coverage(read_table(spark, tables_dir, "archive_files"),
                                    _targets(spark, start, end))


_ARCHIVE_HOURS_SQL = """
SELECT DISTINCT CAST(regexp_extract(file_name, '^(\\d{4}-\\d{2}-\\d{2})-(\\d{1,2})\\.json\\.gz$', 1) AS DATE) AS target_date,
  CAST(regexp_extract(file_name, '^(\\d{4}-\\d{2}-\\d{2})-(\\d{1,2})\\.json\\.gz$', 2) AS INTEGER) AS hour
FROM archive_files
WHERE path = 'landing/data/' || file_name
  AND regexp_matches(file_name, '^(\\d{4}-\\d{2}-\\d{2})-(\\d{1,2})\\.json\\.gz$')
  AND CAST(regexp_extract(file_name, '^(\\d{4}-\\d{2}-\\d{2})-(\\d{1,2})\\.json\\.gz$', 2) AS INTEGER) BETWEEN 0 AND 23
"""

_TARGET_DATES_SQL = ("SELECT CAST(range AS DATE) AS target_date "
                     "FROM range(DATE '2024-03-30', DATE '2024-04-04', INTERVAL 1 DAY)")

ARCHIVE_COVERAGE_SQL = f"""
WITH found AS ({_ARCHIVE_HOURS_SQL}), targets AS ({_TARGET_DATES_SQL})
SELECT t.target_date, CAST(count(f.hour) AS BIGINT) AS hours_present,
  CAST(24 - count(f.hour) AS BIGINT) AS hours_missing,
  CAST(min(f.hour) AS INTEGER) AS first_hour, CAST(max(f.hour) AS INTEGER) AS last_hour,
  CASE WHEN count(f.hour) = 0 THEN 'empty' WHEN 24 - count(f.hour) > 12 THEN 'degraded' ELSE 'ok' END AS status
FROM targets t LEFT JOIN found f ON f.target_date = t.target_date
GROUP BY t.target_date
"""


def missing_archive_hours_job(spark: SparkSession, tables_dir: str,
                              start: DateLike = DEFAULT_TARGETS[0],
                              end: DateLike = DEFAULT_TARGETS[1]) -> DataFrame:
    """Every expected hourly archive file of the target dates that is not in the landing area."""
    return archive.missing_archive_hours(read_table(spark, tables_dir, "archive_files"),
                                         _targets(spark, start, end))


MISSING_ARCHIVE_HOURS_SQL = f"""
WITH found AS ({_ARCHIVE_HOURS_SQL}), targets AS ({_TARGET_DATES_SQL})
SELECT t.target_date, CAST(h.range AS INTEGER) AS hour,
  strftime(t.target_date, '%Y-%m-%d') || '-' || lpad(CAST(h.range AS VARCHAR), 2, '0') || '.json.gz' AS expected_file
FROM targets t, range(24) h
WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.target_date = t.target_date AND f.hour = h.range)
"""


def landing_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object count and bytes of the landing folder; empty is invalid."""
    return archive.landing_audit(read_table(spark, tables_dir, "archive_files"))


LANDING_AUDIT_SQL = """
SELECT count(*) > 0 AS valid, CAST(count(*) AS BIGINT) AS file_count,
  CAST(sum(length) AS BIGINT) AS total_size_bytes,
  CASE WHEN count(*) = 0 THEN 'No files found' END AS reason
FROM archive_files WHERE starts_with(path, 'landing/data/')
"""
