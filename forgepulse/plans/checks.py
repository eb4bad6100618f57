"""Data-quality and troubleshooting jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import marts, quality, staging
from forgepulse.plans import models
from forgepulse.plans import sql_statements as rs
from forgepulse.sources.tables import DateLike, read_table


def model_frames(events: DataFrame) -> dict[str, DataFrame]:
    """The event table, staging and the four marts, built lazily from the events."""
    stg = staging.staged_events(events)
    return {
        "loaded_events": events,
        "staged_events": stg,
        "daily_stats": marts.daily_stats(stg),
        "repo_health": marts.repo_health(stg),
        "ai_agent_stats": marts.ai_agent_stats(stg),
        "ai_ratio_timeline": marts.ai_ratio_timeline(stg),
    }


def select_checks(names: list[str] | None) -> list[quality.Check]:
    """Checks by ``model.column.check`` name; None means all declared checks."""
    if not names:
        return quality.DECLARED_CHECKS
    index = {f"{c.model}.{c.column}.{c.check}": c for c in quality.DECLARED_CHECKS}
    return [index[n] for n in names]


def quality_report(spark: SparkSession, tables_dir: str,
                   checks: list[str] | None = None) -> DataFrame:
    """The declared data tests and their failure counts."""
    frames = model_frames(models.events(spark, tables_dir))
    return quality.quality_report(frames, select_checks(checks))


def failing_rows(spark: SparkSession, tables_dir: str,
                 checks: list[str] | None = None) -> DataFrame:
    """The rows that break the chosen checks, each as a JSON object."""
    frames = model_frames(models.events(spark, tables_dir))
    return quality.failing_rows(frames, select_checks(checks))


def duplicate_event_ids(spark: SparkSession, tables_dir: str, event_date: DateLike | None = None,
                        limit: int = 100) -> DataFrame:
    """Event ids loaded more than once per date (optionally of one date), most
    repeated first, at most ``limit``."""
    return quality.duplicate_event_ids(models.events(spark, tables_dir), event_date, limit)


DUPLICATE_EVENT_IDS_SQL = """
SELECT event_date, event_id, CAST(count(*) AS BIGINT) AS dup_count
FROM loaded_events GROUP BY event_date, event_id HAVING count(*) > 1
ORDER BY dup_count DESC, event_date ASC, event_id ASC LIMIT 100
"""


def events_per_day(spark: SparkSession, tables_dir: str, start: DateLike | None = None) -> DataFrame:
    """Rows per date of the event table, in date order, optionally from ``start`` on."""
    return quality.events_per_day(models.events(spark, tables_dir), start)


EVENTS_PER_DAY_SQL = """
SELECT event_date, CAST(count(*) AS BIGINT) AS row_count
FROM loaded_events GROUP BY event_date ORDER BY event_date
"""


def event_hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date-hours without any staged event, for every date that has events."""
    return quality.event_hour_gaps(models.staged(spark, tables_dir))


EVENT_HOUR_GAPS_SQL = rs.with_staged("""
SELECT d.event_date, CAST(h.event_hour AS BIGINT) AS event_hour
FROM (SELECT DISTINCT event_date FROM staged_events) d
CROSS JOIN (SELECT range AS event_hour FROM range(24)) h
WHERE NOT EXISTS (SELECT 1 FROM staged_events s
                  WHERE s.event_date = d.event_date AND s.event_hour = h.event_hour)
""")


def late_arrivals(spark: SparkSession, tables_dir: str, late_after_days: int = 1) -> DataFrame:
    """Per event date: rows, rows loaded a day or more after they happened, longest delay."""
    return quality.late_arrivals(models.events(spark, tables_dir), late_after_days)


LATE_ARRIVALS_SQL = """
SELECT event_date, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count_if(floor((epoch(loaded_at) - epoch(created_at)) / 86400) >= 1) AS BIGINT) AS late_rows,
  CAST(max(floor((epoch(loaded_at) - epoch(created_at)) / 86400)) AS BIGINT) AS max_delay_days
FROM loaded_events GROUP BY event_date ORDER BY event_date
"""


def rerun_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target dates whose latest ingest run failed or that still have no rows."""
    return quality.rerun_candidates(read_table(spark, tables_dir, "ingest_runs"),
                                    models.events(spark, tables_dir))


RERUN_CANDIDATES_SQL = """
SELECT target_date, latest_run_id, latest_state, loaded_rows,
  CASE WHEN latest_state = 'failed' THEN 'failed_run' ELSE 'no_rows' END AS reason
FROM (
  SELECT CAST(r.run_date - 1 AS DATE) AS target_date, r.run_id AS latest_run_id,
    r.state AS latest_state,
    CAST((SELECT count(*) FROM loaded_events e WHERE e.event_date = r.run_date - 1) AS BIGINT) AS loaded_rows
  FROM ingest_runs r
  WHERE r.run_id = (SELECT max(run_id) FROM ingest_runs x WHERE x.run_date = r.run_date)
) t
WHERE latest_state = 'failed' OR loaded_rows = 0
"""
