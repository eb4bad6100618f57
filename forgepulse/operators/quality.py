"""Data-quality checks and troubleshooting queries.

The declared checks are plain data. The report runs all checks of one model
in a single aggregate (one pass over the model, one partial aggregate per
task), turns the one-row result into one row per check, and unions the
models. ``failing_rows`` returns the offending rows themselves as JSON.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions import actors, scores

NOT_NULL, RANGE, ACCEPTED_VALUES = "not_null", "range", "accepted_values"

# JSON rendering of failing rows: keep NULL fields, keep microseconds.
ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    check: str
    low: float | None = None
    high: float | None = None
    allowed: tuple[str, ...] = field(default_factory=tuple)

    def violation(self) -> Column:
        """True for a row that breaks the check; NULL passes range and value checks."""
        c = F.col(self.column)
        if self.check == NOT_NULL:
            return c.isNull()
        if self.check == RANGE:
            return c.isNotNull() & ~c.between(self.low, self.high)
        if self.check == ACCEPTED_VALUES:
            return c.isNotNull() & ~c.isin(list(self.allowed))
        raise ValueError(f"unknown check {self.check}")


def _not_null(model: str, *columns: str) -> list[Check]:
    return [Check(model, c, NOT_NULL) for c in columns]


def _range(model: str, low: float, high: float, *columns: str) -> list[Check]:
    return [Check(model, c, RANGE, low, high) for c in columns]


# The 32 declared checks, model by model.
DECLARED_CHECKS: list[Check] = [
    *_not_null("loaded_events", "event_id", "created_at"),
    *_not_null("staged_events", "event_id", "event_type", "actor_login", "repo_name",
               "created_at", "event_date"),
    *_not_null("daily_stats", "stats_date", "event_type", "total_events", "unique_actors"),
    *_range("daily_stats", 0, 1, "business_hours_ratio", "weekend_ratio"),
    *_not_null("repo_health", "snapshot_date", "repo_owner", "repo_name", "repo_full_name"),
    *_range("repo_health", 0, 100, "overall_health_score"),
    Check("repo_health", "health_status", ACCEPTED_VALUES,
          allowed=tuple(scores.HEALTH_STATUSES)),
    *_not_null("ai_agent_stats", "stats_date", "actor_type", "total_events", "unique_agents"),
    *_range("ai_agent_stats", 0, 1, "push_ratio", "pr_ratio"),
    Check("ai_agent_stats", "actor_type", ACCEPTED_VALUES, allowed=(*actors.ACTOR_TYPES, actors.OTHER_AI_TYPE)),
    *_not_null("ai_ratio_timeline", "event_date", "total_events", "ai_events", "human_events"),
    *_range("ai_ratio_timeline", 0, 100, "ai_percentage"),
]


def _by_model(checks: list[Check]) -> dict[str, list[Check]]:
    grouped: dict[str, list[Check]] = {}
    for chk in checks:
        grouped.setdefault(chk.model, []).append(chk)
    return grouped


def quality_report(models: dict[str, DataFrame],
                   checks: list[Check] | None = None) -> DataFrame:
    """One row per check: model, column_name, check, failures, passed."""
    parts = []
    for model, model_checks in _by_model(checks or DECLARED_CHECKS).items():
        df = models[model]
        counts = df.agg(*[F.count_if(chk.violation()).alias(f"_f{i}")
                          for i, chk in enumerate(model_checks)])
        rows = F.explode(F.array(*[
            F.struct(F.lit(chk.model).alias("model"), F.lit(chk.column).alias("column_name"),
                     F.lit(chk.check).alias("check"), F.col(f"_f{i}").alias("failures"))
            for i, chk in enumerate(model_checks)]))
        parts.append(counts.select(rows.alias("r")).select("r.*"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select("model", "column_name", "check", "failures",
                         (F.col("failures") == 0).alias("passed"))


def failing_rows(models: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """Every (check, row) where the row breaks the check, the row as JSON.

    Each model is read once; a row leaves once for every check it breaks.
    """
    parts = []
    for model, model_checks in _by_model(checks or DECLARED_CHECKS).items():
        df = models[model]
        broken = F.array_compact(F.array(*[
            F.when(chk.violation(), F.struct(F.lit(chk.column).alias("column_name"), F.lit(chk.check).alias("check")))
            for chk in model_checks]))
        rows = df.select(F.struct(*df.columns).alias("row"), F.explode(broken).alias("broken"))
        parts.append(rows.select(F.lit(model).alias("model"), "broken.column_name", "broken.check",
                                 F.to_json("row", ROW_JSON_OPTIONS).alias("row_json")))
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------
# Troubleshooting


def duplicate_event_ids(events: DataFrame, event_date=None, limit: int = 100) -> DataFrame:
    """Event ids loaded more than once per date, most repeated first.

    It only reports; nothing is removed.
    """
    df = events if event_date is None else events.where(F.col("event_date") == F.lit(event_date))
    dups = (df.groupBy("event_date", "event_id").agg(F.count(F.lit(1)).alias("dup_count"))
              .where(F.col("dup_count") > 1))
    return dups.orderBy(F.col("dup_count").desc(), F.col("event_date").asc(),
                        F.col("event_id").asc()).limit(limit)


def events_per_day(events: DataFrame, start=None) -> DataFrame:
    """Rows per date of the event table, in date order."""
    df = events if start is None else events.where(F.col("event_date") >= F.lit(start))
    return (df.groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"))
              .orderBy("event_date"))


def event_hour_gaps(stg: DataFrame) -> DataFrame:
    """Date-hours without any staged event, for every date that has events."""
    seen = stg.select("event_date", "event_hour").distinct()
    # The dates come from the distinct date-hours (at most 24 per date), so
    # the staging view is scanned once.
    every_hour = (seen.select("event_date").distinct()
                  .select("event_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
                  .select("event_date", F.col("h").cast("long").alias("event_hour")))
    return every_hour.join(seen, ["event_date", "event_hour"], "left_anti")


def late_arrivals(events: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per event date: rows, rows loaded ``late_after_days`` or more days after
    they happened, and the longest delay in whole days.

    Late rows are why loads run a day behind and why dates are re-loaded; the
    longest delay sizes the re-run window.
    """
    delay = F.floor((F.unix_seconds("loaded_at") - F.unix_seconds("created_at")) / 86400)
    return (events.groupBy("event_date").agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.coalesce(delay >= late_after_days, F.lit(False))).alias("late_rows"),
                F.max(delay).cast("long").alias("max_delay_days"))
            .orderBy("event_date"))


def rerun_candidates(runs: DataFrame, events: DataFrame, lag_days: int = 1) -> DataFrame:
    """Target dates whose latest run failed or that have no rows yet."""
    latest = runs.groupBy("run_date").agg(
        F.max("run_id").alias("latest_run_id"),
        F.max_by("state", "run_id").alias("latest_state"))
    targets = latest.select(F.date_sub("run_date", lag_days).alias("target_date"),
                            "latest_run_id", "latest_state")
    # Only the dates asked about are counted; the semi join keeps the scan to
    # the partition column.
    wanted = targets.select(F.col("target_date").alias("event_date"))
    counts = (events.select("event_date").join(wanted, "event_date", "left_semi")
              .groupBy("event_date").agg(F.count(F.lit(1)).alias("loaded_rows")))
    joined = targets.join(counts, targets.target_date == counts.event_date, "left").select(
        "target_date", "latest_run_id", "latest_state",
        F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("long").alias("loaded_rows"))
    reason = (F.when(F.col("latest_state") == "failed", F.lit("failed_run"))
              .when(F.col("loaded_rows") == 0, F.lit("no_rows")))
    return joined.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())

