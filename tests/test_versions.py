"""Changes of stored tables that stop at any point, compete, or are undone."""

import datetime as dt
import os

import pytest

from forgepulse.operators import staging
from forgepulse.plans import build
from forgepulse.plans import ingest as ingest_jobs
from forgepulse.plans import tables as table_jobs
from forgepulse.sources import sinks
from forgepulse.sources.storage import Storage
from forgepulse.sources.tables import scan_events
from forgepulse.sources.versions import VersionedTable, changed_dates

from . import archive_files as af
from .builders import UTC, event, events_frame

D1, D2, D3 = (dt.date(2024, 1, d) for d in (1, 2, 3))


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def events_on(spark, ids):
    return events_frame(spark, [event(event_id=i, created_at=dt.datetime(day.year, day.month, day.day, 9, tzinfo=UTC)) for i, day in ids])


@pytest.fixture()
def table(spark, scratch):
    path = os.path.join(scratch, "events")
    sinks.write_clustered(events_on(spark, [("a", D1), ("a", D1), ("b", D2), ("c", D3)]), path)
    return path


class Stop(RuntimeError):
    """Stands in for a driver that is lost."""


def stop_at(monkeypatch, call, before):
    """The ``call``-th write of a state file stops the job, before or after the file is there."""
    write, calls = Storage.write_text, []

    def stopping(self, *arguments, **options):
        calls.append(1)
        if len(calls) == call and before:
            raise Stop
        result = write(self, *arguments, **options)
        if len(calls) == call:
            raise Stop
        return result

    monkeypatch.setattr(Storage, "write_text", stopping)


def stopped_everywhere(monkeypatch, job, look):
    """Runs ``job`` again and again, each time stopped one write later; what ``look`` saw after each."""
    seen = []
    for before in (True, False):
        for call in range(1, 50):
            with monkeypatch.context() as patch:
                stop_at(patch, call, before)
                try:
                    job(f"{before}-{call}")
                    break
                except Stop:
                    seen.append(look(f"{before}-{call}"))
        else:
            raise AssertionError("the job never ended")
    return seen


def test_load_stopped_at_every_write(spark, scratch, monkeypatch):
    """Readers see all dates old or all dates new, and a second start finishes the load."""
    folder = os.path.join(scratch, "archive")
    af.day_files(folder, "2024-01-01", [0, 1])
    af.day_files(folder, "2024-01-02", [5], start_id=50)
    path = lambda run: os.path.join(scratch, f"events-{run}")
    load = lambda run: ingest_jobs.load_archive_dates(spark, folder, path(run), [D1, D2], work_folder=os.path.join(scratch, f"work-{run}"))
    ids = lambda run: sorted(r[0] for r in sinks.read_event_table(spark, path(run)).select("event_id").collect())

    def job(run):
        sinks.write_clustered(events_on(spark, [("old1", D1), ("old2", D2), ("old3", D3)]), path(run))
        load(run)

    new = ["1", "2", "3", "4", "5", "50", "51", "52", "6", "old3"]

    def look(run):
        seen = ids(run)
        load(run)
        assert ids(run) == new
        return seen

    seen = stopped_everywhere(monkeypatch, job, look)
    assert ["old1", "old2", "old3"] in seen and new in seen
    assert all(ids_ in (["old1", "old2", "old3"], new) for ids_ in seen)


def test_mart_refresh_stopped_at_every_write(spark, scratch, monkeypatch):
    """Each mart is whole at all times."""
    folder = os.path.join(scratch, "marts")
    old, new = events_on(spark, [("a", D1), ("b", D2)]), events_on(spark, [("a", D1), ("b", D2), ("c", D2)])
    build.model_build(old, folder, run_checks=False)
    days = lambda run=None: {spec.name: build.mart_table(spark, folder, spec).dates() for spec in build.TABLE_SPECS}
    whole = days()
    seen = stopped_everywhere(monkeypatch, lambda run: build.refresh_mart_dates(new, folder, [D1, D2]), days)
    assert seen and all(s == whole for s in seen)
    expected = build.MART_BUILDERS["repo_health"](staging.staged_events(new))
    assert rows_of(build.read_mart(spark, folder, "repo_health")) == rows_of(expected)


def test_versions_stay_readable_and_come_back(spark, table):
    stored = VersionedTable(spark, table)
    first = rows_of(sinks.read_event_table(spark, table))
    table_jobs.delete_dates(spark, table, [D1])
    table_jobs.replace_dates(spark, table, events_on(spark, [("n", D2)]), [D2])
    assert stored.latest() == 2 and stored.dates() == [D2, D3]
    assert changed_dates(stored, 0, 2) == [D1, D2]
    assert rows_of(stored.read(version=0).select(*sinks.EVENT_COLUMNS)) == first
    assert stored.restore(0) == 3
    assert rows_of(sinks.read_event_table(spark, table)) == first
    assert scan_events(spark, table, D1, D2).count() == 3
    assert [f.rsplit("=")[-1] for f in stored.unused_folders(keep=1)] == ["2024-01-02"]
    with pytest.raises(LookupError):
        stored.read(version=9)


def test_changes_at_the_same_time_both_count(spark, table, monkeypatch):
    """A job that finds its version number taken follows on the other's version."""
    stored = VersionedTable(spark, table)
    record, competing = VersionedTable._record, []

    def read_while_another_job_publishes(self, version):
        found = record(self, version)
        if not competing:
            competing.append(1)
            VersionedTable(spark, table).drop([D1])
        return found

    monkeypatch.setattr(VersionedTable, "_record", read_while_another_job_publishes)
    stored.publish({D3.isoformat(): None})
    assert stored.dates() == [D2]


def test_emptied_table(spark, table):
    table_jobs.delete_dates(spark, table, [D1, D2, D3])
    assert sinks.read_event_table(spark, table).count() == 0
    assert table_jobs.delete_dates(spark, table, [D1]).first()["rows_removed"] == 0
