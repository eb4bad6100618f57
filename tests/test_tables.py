"""Writes of the event table: clustered layout, whole-date replacement, deletion,
retention, and the archive load with its budget, journal and restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from forgepulse.plans import ingest as ingest_jobs
from forgepulse.plans import tables as table_jobs
from forgepulse.schemas import EVENT_COLUMNS
from forgepulse.sources import sinks

from . import archive_files as af
from .builders import UTC, event, events_frame

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*EVENT_COLUMNS).collect()), key=repr)


def base_events(spark):
    rows = []
    for i, day in enumerate([D1, D1, D2, D3, D3, D3]):
        ts = dt.datetime(day.year, day.month, day.day, 10, i, tzinfo=UTC)
        rows.append(event(event_id=str(i), created_at=ts, repo_name=f"acme/r{i % 2}"))
    rows.append(rows[0])
    return events_frame(spark, rows)


@pytest.fixture()
def table(spark, scratch):
    path = os.path.join(scratch, "events")
    sinks.write_clustered(base_events(spark), path)
    return path


def test_clustered_write_keeps_every_row(spark, table):
    assert rows_of(sinks.read_event_table(spark, table)) == rows_of(base_events(spark))
    assert sinks.partition_dates(spark, table) == [D1, D2, D3]


def test_rows_sorted_inside_each_file(spark, table):
    df = sinks.read_event_table(spark, table).withColumn("f", F.input_file_name())
    for f in [r["f"] for r in df.select("f").distinct().collect()]:
        keys = [(r["repo_name"], r["actor_login"], r["event_type"])
                for r in df.where(F.col("f") == f).collect()]
        assert keys == sorted(keys)


def test_replace_dates_is_idempotent_and_local(spark, table, scratch):
    new = events_frame(spark, [
        event(event_id="n1", created_at=dt.datetime(2024, 1, 2, 5, tzinfo=UTC)),
        event(event_id="n2", created_at=dt.datetime(2024, 1, 2, 6, tzinfo=UTC)),
        event(event_id="n3", created_at=dt.datetime(2024, 1, 9, 6, tzinfo=UTC)),
    ])
    before = rows_of(sinks.read_event_table(spark, table))
    first = rows_of(table_jobs.replace_dates(spark, table, new, [D2]))
    second = rows_of(table_jobs.replace_dates(spark, table, new, [D2]))
    assert first == second
    kept = [r for r in before if r[6] != D2]
    assert first == sorted(kept + [r for r in rows_of(new) if r[6] == D2], key=repr)


def test_replace_fails_before_writing_when_a_date_is_empty(spark, table, scratch):
    new = events_frame(spark, [event(event_id="n1", created_at=dt.datetime(2024, 1, 2, 5, tzinfo=UTC))])
    before = rows_of(sinks.read_event_table(spark, table))
    with pytest.raises(ValueError):
        table_jobs.replace_dates(spark, table, new, [D2, D3])
    assert rows_of(sinks.read_event_table(spark, table)) == before


def test_delete_and_retention(spark, table, scratch):
    removed = table_jobs.delete_dates(spark, table, [D1, dt.date(2024, 2, 1)]).collect()
    assert sorted((r["event_date"], r["rows_removed"]) for r in removed) == [
        (D1, 3), (dt.date(2024, 2, 1), 0)]
    assert sinks.partition_dates(spark, table) == [D2, D3]
    expired = table_jobs.retention_expiry(spark, table, dt.date(2024, 4, 2), 90).collect()
    assert [(r["event_date"], r["rows_removed"]) for r in expired] == [(D2, 1)]
    left = sinks.read_event_table(spark, table).select("event_date").distinct().collect()
    assert [r[0] for r in left] == [D3]


def test_scan_requires_both_bounds(spark, table):
    from forgepulse.sources.tables import scan_events
    with pytest.raises(ValueError):
        scan_events(spark, table, None, D2)
    assert scan_events(spark, table, D2, D3).count() == 4


# --------------------------------------------------------------------------
# Archive loads


def archive(scratch):
    folder = os.path.join(scratch, "archive")
    n = af.day_files(folder, "2024-01-01", [0, 1, 2])
    n = af.day_files(folder, "2024-01-02", [5], padded=False, start_id=n)
    af.write_file(folder, "2024-01-02-06.json.gz", [
        af.line("x1", "2024-01-01T23:00:00Z"),            # off date
        af.line("x2", ""),                                # bad timestamp
        "{broken",                                        # malformed
        "",                                               # blank
        af.line("x3", "2024-01-02T06:00:00Z"),
        af.line("x3", "2024-01-02T06:00:00Z"),            # repeated line
    ])
    return folder


def test_load_archive_dates(spark, table, scratch):
    folder = archive(scratch)
    outcomes = ingest_jobs.load_archive_dates(spark, folder, table, [D1, D2, dt.date(2024, 1, 4)],
                                              work_folder=os.path.join(scratch, "w"))
    by_day = {o.target_date: o for o in outcomes}
    assert (by_day[D1].status, by_day[D1].rows_loaded, by_day[D1].files_read) == ("loaded", 9, 3)
    d2 = by_day[D2]
    assert (d2.status, d2.rows_loaded, d2.off_date_rows, d2.bad_records, d2.malformed_lines,
            d2.blank_lines, d2.records) == ("loaded", 5, 1, 1, 1, 1, 7)
    assert by_day[dt.date(2024, 1, 4)].status == "no_files"
    table_rows = sinks.read_event_table(spark, table)
    counts = {r[0]: r[1] for r in table_rows.groupBy("event_date").count().collect()}
    assert counts == {D1: 9, D2: 5, D3: 3}
    assert table_rows.where(F.col("event_id") == "x3").count() == 2


def test_budget_keeps_old_rows(spark, table, scratch):
    folder = os.path.join(scratch, "archive")
    bad = [af.line(f"b{i}", "") for i in range(101)]
    af.write_file(folder, "2024-01-02-01.json.gz", [af.line("g", "2024-01-02T01:00:00Z")] + bad)
    af.write_file(folder, "2024-01-03-01.json.gz", [af.line("g", "2024-01-03T01:00:00Z")] + bad[:100])
    outcomes = ingest_jobs.load_archive_dates(spark, folder, table, [D2, D3],
                                              work_folder=os.path.join(scratch, "w"))
    assert [(o.target_date, o.status) for o in outcomes] == [(D2, "over_budget"), (D3, "loaded")]
    counts = {r[0]: r[1] for r in sinks.read_event_table(spark, table)
              .groupBy("event_date").count().collect()}
    assert counts == {D1: 3, D2: 1, D3: 1}


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([("", 1.0), (None, None), (" a,\"b\"\n", 0.1 + 0.2)],
                               "event_type string, ratio double")
    path = os.path.join(scratch, "csv")
    sinks.export_csv(df, path)
    back = sinks.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as f:
        assert f.readline().strip() == "event_type,ratio"


def test_cap_in_the_load(spark, table, scratch):
    folder = os.path.join(scratch, "archive")
    af.write_file(folder, "2024-01-02-01.json.gz", [
        af.line("a", "2024-01-02T01:00:00Z"), "{broken", af.line("b", ""),
        af.line("c", "2024-01-02T01:00:02Z"), af.line("d", "2024-01-02T01:00:03Z")])
    af.write_file(folder, "2024-01-02-02.json.gz", [af.line("e", "2024-01-02T02:00:00Z")])
    outcomes = ingest_jobs.load_archive_dates(spark, folder, table, [D2], cap=2,
                                              work_folder=os.path.join(scratch, "w"))
    o = outcomes[0]
    assert (o.status, o.records, o.bad_records, o.rows_loaded) == ("loaded", 3, 1, 2)
    ids = {r[0] for r in sinks.read_event_table(spark, table).where(F.col("event_date") == D2)
           .select("event_id").collect()}
    assert ids == {"a", "e"}


def test_cap_thresholds_limit_before_the_shuffle(spark):
    rows = [("f1", i, i % 3 != 0) for i in range(1, 50)] + [("f2", 1, True)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, is_record boolean")
    files = ingest_jobs.files_over_cap(df, 5)
    assert files == ["f1"]
    thresholds = ingest_jobs.cap_thresholds(df, 5, files)
    assert [(r[0], r[1]) for r in thresholds.collect()] == [("f1", 7)]
    assert "WindowGroupLimit" in thresholds._jdf.queryExecution().executedPlan().toString()


def test_model_build_publishes_every_model(spark, small, scratch):
    from forgepulse.plans import build, models
    summary, report, published = build.model_build(models.events(spark, small),
                                                   os.path.join(scratch, "marts"))
    rows = {r["model_name"]: r for r in summary.collect()}
    assert [r["model_name"] for r in summary.collect()] == [
        "staged_events", "daily_stats", "repo_health", "ai_agent_stats", "ai_ratio_timeline"]
    assert rows["daily_stats"]["partition_column"] == "stats_date"
    assert rows["repo_health"]["cluster_columns"] == ["repo_owner", "repo_name"]
    assert rows["staged_events"]["kind"] == "view" and rows["staged_events"]["cluster_columns"] == []
    assert rows["daily_stats"]["row_count"] == spark.table("daily_stats").count()
    assert report.count() == 32 and report.where("not passed").count() == 0
    assert sinks.partition_dates(spark, os.path.join(scratch, "marts", "repo_health"),
                                 "snapshot_date")


def test_rebuild_replaces_marts_and_keeps_the_old_version(spark, small, scratch):
    from forgepulse.plans import build, models
    folder = os.path.join(scratch, "marts")
    events = models.events(spark, small)
    first, _, _ = build.model_build(events, folder, run_checks=False)
    before = build.read_mart(spark, folder, "daily_stats").count()
    build.model_build(events.where("event_date >= '2024-03-01'"), folder, run_checks=False)
    table = build.mart_table(spark, folder, build.MODEL_SPECS[1])
    assert table.dates()[0] == dt.date(2024, 3, 1)
    assert table.read(version=1).count() == before


def test_first_load_creates_the_table_and_failures_can_raise(spark, scratch):
    folder = archive(scratch)
    table = os.path.join(scratch, "new-table")
    outcomes = ingest_jobs.daily_archive_ingest(spark, folder, table, [dt.date(2024, 1, 2)],
                                                work_folder=os.path.join(scratch, "w1"))
    assert [(o.target_date, o.status) for o in outcomes] == [(D1, "loaded")]
    assert sinks.partition_dates(spark, table) == [D1]
    with pytest.raises(ingest_jobs.LoadFailed):
        ingest_jobs.daily_archive_ingest(spark, folder, table, [dt.date(2024, 1, 10)],
                                         work_folder=os.path.join(scratch, "w2"),
                                         raise_on_failure=True)
    assert sinks.partition_dates(spark, table) == [D1]


def test_command_line(spark, scratch, capsys):
    from forgepulse.__main__ import main
    folder = archive(scratch)
    table = os.path.join(scratch, "cli-table")
    assert main(["ingest", "--archive", folder, "--table", table, "--run-date", "2024-01-02",
                 "--loaded-at", "2024-01-05T00:00:00Z"]) == 0
    assert main(["ingest", "--archive", folder, "--table", table, "--run-date", "2024-01-09"]) == 1
    assert main(["backfill", "--archive", folder, "--table", table, "--date", "2024-01-01",
                 "--date", "2024-01-02"]) == 0
    assert main(["build", "--table", table, "--marts", os.path.join(scratch, "cli-marts")]) == 0
    assert "over_budget" not in capsys.readouterr().out
    assert sinks.partition_dates(spark, table) == [D1, D2]
