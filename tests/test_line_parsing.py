"""Unusual archive lines and values; all lines are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from forgepulse.operators import ingest
from forgepulse.plans import ingest as loads
from forgepulse.schemas import FLAT_COLUMNS, FLAT_RECORD
from forgepulse.sources import sinks
from forgepulse.sources.versions import VersionedTable

FILE = "2024-03-30-01.json.gz"


def flat(spark, *lines):
    rows = [(FILE, i, line) for i, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return ingest.flatten_events(frame)


@pytest.mark.parametrize("line,is_record", [
    ('{"id":"1"}', True), ('  {"id":"1"}\t', True), ('{"id":"1"} junk', False), ('{"id":"1"},0] junk', False),
    ('{"id":"1"}]', False), ('{"id":"1"}{"id":"2"}', False), ('{"id":"1"},"x"', False), ("[1]", False),
    ("null", False), ('{"id":', False), ("", False)])
def test_only_single_objects_are_records(spark, line, is_record):
    assert flat(spark, line).count() == int(is_record)


def test_very_long_texts_are_kept(spark):
    size = 21_000_000
    start = spark.range(1).select(F.lit(FILE).alias("file_name"), F.lit(1).cast("long").alias("line_no"), F.concat(
        F.lit('{"id":"7","repo":{"name":"a/b"},"payload":{"body":"'), F.repeat(F.lit("x"), size), F.lit('"')).alias("line"))
    good, cut = (start.withColumn("line", F.concat("line", F.lit(end))) for end in ("}}", "}} junk"))
    rows = ingest.flatten_events(good.union(cut)).select(
        "event_id", "repo_owner", F.length("payload")).collect()
    assert list(map(tuple, rows)) == [("7", "a", size + len('{"body":""}'))]


def test_long_numbers_keep_their_digits(spark):
    digits = "12345678901234567890123456789012345678901234567890"
    row = flat(spark, f'{{"id":{digits},"payload":{{"n":{digits}}}}}').first()
    assert row["event_id"] == digits
    assert row["payload"].replace(" ", "") == f'{{"n":{digits}}}'


def test_long_fractions_are_cut_to_microseconds(spark):
    rows = ingest.typed_load(flat(spark, '{"id":"1","created_at":"2024-03-30T01:02:03.123456789Z"}'),
                             dt.datetime(2024, 4, 1)).select("created_at").collect()
    assert [r[0].microsecond for r in rows] == [123456]


def test_long_date_texts_survive_ndjson(spark, scratch):
    frame = flat(spark, '{"id":"1","created_at":"%s"}' % ("x" * 300), '{"id":"2","created_at":"2024-03-30T01:00:00Z"}')
    path = os.path.join(scratch, "ndjson")
    sinks.write_ndjson(frame, path, "event_date")
    back = sinks.read_ndjson(spark, path, FLAT_RECORD).select(*FLAT_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, frame.select(*FLAT_COLUMNS).collect()))


def test_null_marker_survives_csv(spark, scratch):
    values = ["\\N", "\\\\N", "\\", "", None, "a,\"b\"\n"]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    path = os.path.join(scratch, "csv")
    sinks.export_csv(frame, path)
    assert [r["v"] for r in sinks.read_csv(spark, path, frame.schema).orderBy("i").collect()] == values


def test_loads_are_whole_and_can_be_repeated(spark, scratch):
    import gzip
    day, folder, table = dt.date(2024, 3, 30), os.path.join(scratch, "in"), os.path.join(scratch, "table")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, FILE), "wt") as out:
        for i in range(60_000):
            out.write('{"id":"%d","created_at":"2024-03-30T01:00:00Z"}\n' % i)
    capped, = loads.load_archive_dates(spark, folder, table, [day], cap=50_000)
    assert (capped.rows_loaded, capped.capped_records) == (50_000, 10_000)
    whole, = loads.load_archive_dates(spark, folder, table, [day])
    assert (whole.rows_loaded, whole.capped_records) == (60_000, 0)
    VersionedTable(spark, table).drop([day])
    loads.load_archive_dates(spark, folder, table, [day])
    assert sinks.read_event_table(spark, table).count() == 60_000
