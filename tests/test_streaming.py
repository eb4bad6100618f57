"""Streaming ingest and AI share against their batch counterparts on tiny archives."""

import datetime as dt
import os

import pytest

from forgepulse.operators import marts, staging
from forgepulse.plans import ingest as ingest_jobs
from forgepulse.schemas import EVENT_COLUMNS
from forgepulse.sources import archive, sinks
from forgepulse.sources.versions import VersionedTable
from forgepulse.streaming.archive_stream import AiRatioStream, ArchiveStreamIngest

from . import archive_files as af
from .builders import UTC, event, events_frame


def build_archive(folder):
    n = af.day_files(folder, "2024-01-01", [0, 1])
    n = af.day_files(folder, "2024-01-02", [3, 4], start_id=n)
    af.write_file(folder, "2024-01-02-05.json.gz", [
        af.line("c1", "2024-01-02T05:00:00Z", login="Copilot"),
        af.line("c2", "2024-01-01T23:59:00Z", login="claude[bot]"),  # late row of the 1st
        af.line("c3", "", login="Copilot"),
        "not json",
    ])
    af.day_files(folder, "2024-01-03", [0], start_id=n + 100)


def table_rows(spark, path):
    df = sinks.read_event_table(spark, path).select(*EVENT_COLUMNS)
    return sorted((tuple(r) for r in df.collect()), key=repr)


def old_table(spark, path):
    rows = [event(event_id="old", created_at=dt.datetime(2024, 1, 2, 1, tzinfo=UTC)),
            event(event_id="keep", created_at=dt.datetime(2023, 12, 1, 1, tzinfo=UTC))]
    sinks.write_clustered(events_frame(spark, rows), path)


def test_stream_ingest_equals_batch_load(spark, scratch):
    source = os.path.join(scratch, "incoming")
    build_archive(source)
    names = sorted(os.listdir(source))

    batch_table = os.path.join(scratch, "batch")
    old_table(spark, batch_table)
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    ingest_jobs.load_archive_dates(spark, source, batch_table, days,
                                   work_folder=os.path.join(scratch, "wb"))

    stream_table = os.path.join(scratch, "stream")
    old_table(spark, stream_table)
    watched = os.path.join(scratch, "landing")
    os.makedirs(watched)
    job = ArchiveStreamIngest(spark, watched, stream_table, os.path.join(scratch, "ws"))
    storage = sinks.Storage(spark)
    for wave in (names[:2], names[2:4], names[4:]):
        for name in wave:
            storage.move(os.path.join(source, name), os.path.join(watched, name))
        job.run_available(os.path.join(scratch, "ws", "checkpoint"), max_files_per_trigger=1)
    outcomes = job.flush()
    assert [o.status for o in outcomes] == ["loaded", "loaded", "loaded"]
    assert table_rows(spark, stream_table) == table_rows(spark, batch_table)


def test_stream_ai_share_equals_batch(spark, scratch):
    source = os.path.join(scratch, "archive")
    build_archive(source)
    job = AiRatioStream(spark, source, os.path.join(scratch, "w"))
    job.run_available(os.path.join(scratch, "w", "checkpoint"), max_files_per_trigger=2)
    streamed = sorted(tuple(r) for r in job.current().collect())

    lines = archive.read_lines(spark, [os.path.join(source, n) for n in sorted(os.listdir(source))])
    from forgepulse.operators import ingest
    typed = ingest.typed_rows(ingest.typed_columns(ingest.flatten_events(lines)),
                              dt.datetime(2024, 1, 5, tzinfo=UTC))
    stg = staging.staged_events(typed.select(*EVENT_COLUMNS))
    batch = sorted(tuple(r) for r in marts.ai_ratio_timeline(stg).collect())
    assert streamed == batch
    late = [r for r in streamed if r[0] == dt.date(2024, 1, 1)][0]
    assert late[2] == 1  # the late claude[bot] row counts under its own date


def test_stream_goes_on_after_a_stop_and_after_expiry(spark, scratch, monkeypatch):
    source = os.path.join(scratch, "archive")
    build_archive(source)
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    batch_table, stream_table = os.path.join(scratch, "batch"), os.path.join(scratch, "stream")
    old_table(spark, batch_table)
    old_table(spark, stream_table)
    ingest_jobs.load_archive_dates(spark, source, batch_table, days, work_folder=os.path.join(scratch, "wb"))

    publish = VersionedTable.publish

    def publish_then_stop(self, parts, *options, **more):
        publish(self, parts, *options, **more)
        if list(parts) == [days[1].isoformat()]:
            raise RuntimeError("stopped after the change")

    work = os.path.join(scratch, "ws")
    job = ArchiveStreamIngest(spark, source, stream_table, work)
    monkeypatch.setattr(VersionedTable, "publish", publish_then_stop)
    with pytest.raises(Exception, match="stopped after the change"):
        job.run_available(os.path.join(work, "checkpoint"), max_files_per_trigger=10)
    monkeypatch.setattr(VersionedTable, "publish", publish)

    job = ArchiveStreamIngest(spark, source, stream_table, work)
    job.run_available(os.path.join(work, "checkpoint"), max_files_per_trigger=10)
    assert [o.status for o in job.flush()] == ["loaded", "loaded", "loaded"]
    assert table_rows(spark, stream_table) == table_rows(spark, batch_table)
    kept = os.path.join(stream_table, job.journal.get(days[1])["original"])
    assert [r["event_id"] for r in spark.read.parquet(kept).collect()] == ["old"]

    VersionedTable(spark, stream_table).drop([days[0]])
    assert len(job.flush()) == 3
