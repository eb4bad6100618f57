"""The declared checks pass on clean data and each kind fails on seeded faults."""

import datetime as dt
import json

from pyspark.sql import functions as F

from forgepulse.operators import quality
from forgepulse.plans import checks, models

from .builders import UTC, event, events_frame


def test_thirty_two_checks_pass_on_clean_data(spark, small):
    report = checks.quality_report(spark, small).collect()
    assert len(report) == 32
    assert all(r["passed"] for r in report)
    assert checks.failing_rows(spark, small).count() == 0


def test_seeded_faults(spark, small):
    frames = checks.model_frames(models.events(spark, small))
    # A null required column, out-of-range values and an unknown label.
    frames["loaded_events"] = frames["loaded_events"].withColumn(
        "event_id", F.when(F.col("event_id").endswith("3"), F.lit(None)).otherwise(F.col("event_id")))
    frames["daily_stats"] = frames["daily_stats"].withColumn(
        "weekend_ratio", F.when(F.col("total_events") > 3, F.lit(1.5)).otherwise(F.col("weekend_ratio")))
    frames["repo_health"] = frames["repo_health"].withColumn(
        "health_status", F.when(F.col("total_events") > 1, F.lit("Thriving")).otherwise(F.col("health_status")))
    report = {(r["model"], r["column_name"], r["check"]): r for r in
              quality.quality_report(frames).collect()}
    assert not report[("loaded_events", "event_id", "not_null")]["passed"]
    assert not report[("daily_stats", "weekend_ratio", "range")]["passed"]
    assert not report[("repo_health", "health_status", "accepted_values")]["passed"]
    assert report[("ai_agent_stats", "actor_type", "accepted_values")]["passed"]
    failing = quality.failing_rows(frames, [c for c in quality.DECLARED_CHECKS
                                            if c.model == "loaded_events"]).collect()
    expected = report[("loaded_events", "event_id", "not_null")]["failures"]
    assert len(failing) == expected
    row = json.loads(failing[0]["row_json"])
    assert row["event_id"] is None and "created_at" in row


def test_nulls_pass_range_and_value_checks(spark):
    df = spark.createDataFrame([(None, None)], "ratio double, label string")
    checks_ = [quality.Check("m", "ratio", quality.RANGE, 0, 1),
               quality.Check("m", "label", quality.ACCEPTED_VALUES, allowed=("a",)),
               quality.Check("m", "ratio", quality.NOT_NULL)]
    report = {r["check"]: r["failures"] for r in quality.quality_report({"m": df}, checks_).collect()}
    assert report == {"range": 0, "accepted_values": 0, "not_null": 1}


def test_duplicates_and_gaps(spark):
    ts = dt.datetime(2024, 1, 1, 5, tzinfo=UTC)
    rows = [event(event_id="1", created_at=ts), event(event_id="1", created_at=ts),
            event(event_id="1", created_at=ts, actor_login="bob"), event(event_id="2", created_at=ts)]
    events = events_frame(spark, rows)
    dups = quality.duplicate_event_ids(events).collect()
    assert [(r["event_id"], r["dup_count"]) for r in dups] == [("1", 3)]
    from forgepulse.operators import staging
    gaps = quality.event_hour_gaps(staging.staged_events(events)).collect()
    assert len(gaps) == 23 and 5 not in {r["event_hour"] for r in gaps}


def test_a_row_leaves_once_for_each_check_it_breaks(spark):
    df = spark.createDataFrame([(None, "b"), (0.5, "a"), (2.0, "b")], "ratio double, label string")
    broken = quality.failing_rows({"m": df}, [
        quality.Check("m", "ratio", quality.NOT_NULL), quality.Check("m", "ratio", quality.RANGE, 0, 1),
        quality.Check("m", "label", quality.ACCEPTED_VALUES, allowed=("a",))]).collect()
    assert sorted((r["column_name"], r["check"], json.loads(r["row_json"])["ratio"] or 0) for r in broken) == [
        ("label", "accepted_values", 0), ("label", "accepted_values", 2.0), ("ratio", "not_null", 0), ("ratio", "range", 2.0)]
