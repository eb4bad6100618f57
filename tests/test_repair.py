"""Duplicate loads, damaged landed files and the daily jobs, on hand-made rows."""

import datetime as dt
import gzip
import os
import re

import pytest

from forgepulse.operators import repair
from forgepulse.plans import build, daily
from forgepulse.plans import ingest as ingest_jobs
from forgepulse.plans import tables as table_jobs
from forgepulse.sources import sinks
from forgepulse.sources.versions import VersionedTable

from . import archive_files as af
from .builders import UTC, event, events_frame

D1, D2, D3, D4 = (dt.date(2024, 1, d) for d in (1, 2, 3, 4))


def at(day, hour=9):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def loaded(row, hour):
    return (*row[:-1], at(dt.date(2024, 1, 20), hour))


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def stored(spark, scratch, rows):
    path = os.path.join(scratch, "events")
    sinks.write_clustered(events_frame(spark, rows), path)
    return path


def test_each_event_stays_once_in_its_latest_load(spark, scratch):
    a, b, c = (event(event_id=i, created_at=at(D1)) for i in "abc")
    other = event(event_id="b", created_at=at(D1), payload=None)
    blank = event(event_id="", created_at=at(D1))
    case = event(event_id="A", created_at=at(D1))
    next_day = event(event_id="a", created_at=at(D2))
    keep = [loaded(a, 3), loaded(b, 2), loaded(other, 2), c, blank, blank, case, next_day]
    table = stored(spark, scratch, [loaded(a, 1), loaded(a, 3), loaded(a, 3), loaded(b, 1), *keep[1:]])
    expected = rows_of(events_frame(spark, keep))
    assert rows_of(table_jobs.remove_duplicate_loads(spark, table)) == expected
    versions = VersionedTable(spark, table)
    assert versions.latest() == 1 and versions.parts()["2024-01-02"] == "event_date=2024-01-02"
    assert rows_of(table_jobs.remove_duplicate_loads(spark, table)) == expected
    assert versions.latest() == 1


def test_repair_of_chosen_dates_only(spark, scratch):
    rows = [loaded(event(event_id="x", created_at=at(day)), hour) for day in (D1, D2) for hour in (1, 2)]
    table = stored(spark, scratch, rows)
    repaired = table_jobs.remove_duplicate_loads(spark, table, [D2])
    assert sorted((r["event_date"], r["loaded_at"].hour) for r in repaired.collect()) == [(D1, 1), (D1, 2), (D2, 2)]


def test_payloads_are_shuffled_once(spark, capsys):
    events = events_frame(spark, [event(event_id="x", created_at=at(D1))])

    def shuffles_with_payload(frame):
        frame.explain("formatted")
        return len(re.findall(r"\) Exchange\nInput[^\n]*\bpayload#", capsys.readouterr().out))

    assert shuffles_with_payload(repair.dates_to_repair(events)) == 0
    assert shuffles_with_payload(repair.without_repeats(events)) == 1


def test_damaged_files_are_reported_and_others_counted(spark, scratch):
    folder = os.path.join(scratch, "landing")
    good = af.line("1", "2024-01-01T00:00:00Z")
    af.write_file(folder, "2024-01-01-00.json.gz", [
        good, "", "{broken", af.line("", "2024-01-01T00:00:00Z"), af.line("2", None), af.line("3", "x", actor=None),
        af.line("4", "x", repo=""), af.line("5", "x", public=False)])
    whole = open(af.write_file(folder, "2024-01-01-01.json.gz", [good] * 500), "rb").read()
    files = {"2024-01-01-02.json.gz": whole[:len(whole) // 2], "2024-01-01-03.json.gz": b"", "2024-01-01-04.json.gz": b"plain text",
             "2024-01-01-05.json.gz": whole[:-8] + bytes(8), "2024-01-01-06.json.gz": whole + whole, "notes.txt": b"x",
             "2024-01-01-07.json.gz": gzip.compress(b"")}
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(content)
    report = {(r["area"], r["file_name"]): r for r in ingest_jobs.validate_landing(spark, {"in": folder, "gone": folder + "-2"}).collect()}
    counts = lambda name: tuple(report["in", name])[2:8]
    assert counts("2024-01-01-00.json.gz") == (True, 8, 1, 1, 6, 4)
    assert counts("2024-01-01-01.json.gz") == (True, 500, 0, 0, 500, 0)
    assert counts("2024-01-01-06.json.gz") == (True, 1000, 0, 0, 1000, 0)
    assert counts("2024-01-01-07.json.gz") == (True, 0, 0, 0, 0, 0)
    bad = ["2024-01-01-02.json.gz", "2024-01-01-03.json.gz", "2024-01-01-04.json.gz", "2024-01-01-05.json.gz", "notes.txt"]
    for name in bad:
        assert counts(name) == (False, *[None] * 5) and report["in", name]["reason"]
    assert len(report) == 10 and not report["gone", ""]["valid"] and report["gone", ""]["reason"]


@pytest.fixture()
def site(spark, scratch):
    """An event table with marts, and an archive of two dates, one of them without usable lines."""
    table = stored(spark, scratch, [event(event_id=str(i), created_at=at(day)) for i, day in enumerate([D1, D2, D2, D3])])
    marts_folder, folder = os.path.join(scratch, "marts"), os.path.join(scratch, "archive")
    build.model_build(sinks.read_event_table(spark, table), marts_folder, run_checks=False)
    af.write_file(folder, "2024-01-02-01.json.gz", [
        af.line("n1", "2024-01-02T01:00:00Z", login="Copilot"), af.line("n2", "2024-01-02T01:00:00Z", kind="ForkEvent"),
        af.line("n3", "2024-01-02T02:00:00Z", repo="none")])
    af.write_file(folder, "2024-01-03-01.json.gz", ["{broken"])
    return folder, table, marts_folder


def test_daily_refresh(spark, site):
    folder, table, marts_folder = site
    for _ in range(2):
        report = daily.daily_refresh(spark, folder, table, marts_folder, [D2, D3, D4])
        assert rows_of(report) == [
            (D2, "loaded", 3, 3, 1, 33.33, 2, 1, 1, 0), (D3, "no_rows", 1, 1, 0, 0.0, 1, 1, 0, 0), (D4, "no_files", 0, 0, 0, None, 0, 0, 0, 0)]
    rebuilt = marts_folder + "-rebuilt"
    build.model_build(sinks.read_event_table(spark, table), rebuilt, run_checks=False)
    for spec in build.TABLE_SPECS:
        assert rows_of(build.read_mart(spark, marts_folder, spec.name)) == rows_of(build.read_mart(spark, rebuilt, spec.name))


def test_catch_up_loads_what_is_owed(spark, scratch, site):
    folder, table, _ = site
    runs = os.path.join(scratch, "runs")
    row = lambda run_id, day, state: (run_id, day, "scheduled", at(day), state)
    spark.createDataFrame([row(1, D2, "success"), row(2, D3, "success"), row(3, D3, "failed"), row(4, D4, "failed"), row(5, dt.date(2024, 1, 5), "success")],
                          "run_id long, run_date date, run_kind string, requested_at timestamp, state string").write.parquet(runs)
    assert rows_of(daily.catch_up_loads(spark, folder, table, runs)) == [
        (D2, "failed_run", "loaded", 2, 3, False), (D3, "failed_run", "no_rows", 1, 1, True), (D4, "no_rows", "no_files", 0, 0, True)]
    listed = VersionedTable(spark, runs, None).read()
    assert rows_of(listed.where("run_id > 5").select("run_id", "run_date", "state")) == [
        (6, D3, "success"), (7, D4, "failed"), (8, dt.date(2024, 1, 5), "failed")]
    assert [(r["target_date"], r["still_owed"]) for r in daily.catch_up_loads(spark, folder, table, runs).orderBy("target_date").collect()] == [
        (D3, True), (D4, True)]


def test_undo_brings_marts_in_line(spark, site):
    folder, table, marts_folder = site
    before = {spec.name: rows_of(build.read_mart(spark, marts_folder, spec.name)) for spec in build.TABLE_SPECS}
    daily.daily_refresh(spark, folder, table, marts_folder, [D2])
    assert rows_of(build.read_mart(spark, marts_folder, "daily_stats")) != before["daily_stats"]
    assert table_jobs.restore_event_table(spark, table, 0, marts_folder) == 2
    assert {spec.name: rows_of(build.read_mart(spark, marts_folder, spec.name)) for spec in build.TABLE_SPECS} == before
    contents = rows_of(table_jobs.version_contents(spark, table).select("version", "event_date", "row_count"))
    assert contents == [(0, D1, 1), (0, D2, 2), (0, D3, 1), (1, D1, 1), (1, D2, 3), (1, D3, 1), (2, D1, 1), (2, D2, 2), (2, D3, 1)]
