"""Line parsing, flattening, the per-file cap, the bad-record budget and rejects."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from forgepulse.operators import ingest
from forgepulse.sources import archive

from . import archive_files as af

FILE = "2024-01-06-09.json.gz"
BASE = {"id": "1001", "type": "PushEvent", "actor": {"id": 7, "login": "alice"},
        "repo": {"id": 9, "name": "acme/widgets"}, "payload": {"size": 2}, "public": True,
        "created_at": "2024-01-06T09:00:00Z"}


def variant(**change):
    obj = dict(BASE)
    for key, value in change.items():
        if value is _ABSENT:
            obj.pop(key, None)
        else:
            obj[key] = value
    return json.dumps(obj)


_ABSENT = object()


def lines_frame(spark, texts, file_name=FILE):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no long, line string")


def flat_by_line(spark, texts):
    out = ingest.flatten_events(lines_frame(spark, texts)).collect()
    return {r["line_no"]: r for r in out}


def test_flatten_defaults(spark):
    texts = [
        variant(id=1001),
        variant(id=_ABSENT),
        variant(id=None),
        variant(actor=_ABSENT),
        variant(actor=None),
        variant(repo=_ABSENT),
        variant(payload=_ABSENT),
        variant(payload=None),
        variant(public=_ABSENT),
        variant(public=None),
        variant(public="false"),
        variant(created_at=_ABSENT),
        variant(created_at="2024-01-06T23:30:00-02:00"),
        variant(actor={"login": None}),
        variant(repo={"name": "noslash"}),
        variant(public=0),
        variant(public=2.5),
    ]
    got = flat_by_line(spark, texts)
    assert got[1]["event_id"] == "1001"
    assert got[2]["event_id"] == ""
    assert got[3]["event_id"] == "None"
    assert got[4]["actor_login"] == "" and got[5]["actor_login"] == ""
    assert (got[6]["repo_name"], got[6]["repo_owner"]) == ("", "")
    assert got[7]["payload"] == "{}"
    assert got[8]["payload"] is None
    assert got[9]["public"] is False and got[10]["public"] is False
    assert got[11]["public"] is True
    assert (got[12]["created_at"], got[12]["event_date"]) == ("", "")
    assert got[13]["event_date"] == "2024-01-06"
    assert got[14]["actor_login"] == "None"
    assert (got[15]["repo_name"], got[15]["repo_owner"]) == ("noslash", "")
    assert got[16]["public"] is False and got[17]["public"] is True
    assert json.loads(got[1]["payload"]) == {"size": 2}


def test_lines_that_are_not_one_object(spark):
    texts = ["", "   ", "\t", '{"id": "1", "type": "Push', "[1]", "null", "42", '"text"',
             variant() + " trailing", variant() + variant(), variant() + "]",
             "  " + variant() + "  "]
    got = flat_by_line(spark, texts)
    assert sorted(got) == [12]
    counts = ingest.ingest_counts(lines_frame(spark, texts)).first()
    assert (counts["lines"], counts["blank_lines"], counts["malformed_lines"], counts["records"]) == (12, 3, 8, 1)


def test_repeated_key_keeps_last_value(spark):
    got = flat_by_line(spark, ['{"id": "1", "id": "2", "type": "PushEvent"}'])
    assert got[1]["event_id"] == "2"


def test_cap_counts_parsed_records_only(spark):
    texts = [variant(id="a"), "{broken", variant(id="b"), variant(id="c")]
    flat = ingest.flatten_events(lines_frame(spark, texts))
    kept = ingest.cap_per_file(flat, 2).collect()
    assert sorted((r["line_no"], r["record_rank"]) for r in kept) == [(1, 1), (3, 2)]


def test_typed_load_budget(spark):
    loaded_at = dt.datetime(2024, 4, 4, 12, tzinfo=dt.timezone.utc)
    good = [variant(id=str(i)) for i in range(5)]
    bad = [variant(id=f"b{i}", created_at="") for i in range(100)]
    ok_day = lines_frame(spark, good + bad, "2024-01-06-09.json.gz")
    over = lines_frame(spark, good + bad + [variant(id="extra", created_at="2024-01-07 10:00")],
                       "2024-01-07-09.json.gz")
    typed = ingest.typed_load(ingest.flatten_events(ok_day.unionByName(over)), loaded_at)
    rows = typed.collect()
    assert sorted({r["file_name"] for r in rows}) == ["2024-01-06-09.json.gz"]
    assert len(rows) == 5
    assert rows[0]["loaded_at"].replace(tzinfo=None) == dt.datetime(2024, 4, 4, 12)


def test_typed_values(spark):
    texts = [variant(created_at="2024-01-06T23:30:00-02:00"),
             variant(created_at="2024-01-06T09:00:00.123456Z"),
             variant(created_at="2024-01-06T09:00Z"),
             variant(created_at="2024-01-06T09:00:00+0200")]
    typed = ingest.typed_columns(ingest.flatten_events(lines_frame(spark, texts)))
    got = {r["line_no"]: r for r in typed.collect()}
    assert got[1]["_event_dt"] == dt.date(2024, 1, 6)
    assert not got[1]["is_bad"] and not got[2]["is_bad"]
    assert got[3]["is_bad"] and got[4]["is_bad"]
    utc = typed.select("line_no", F.unix_seconds("_created_ts").alias("s")).collect()
    seconds = {r["line_no"]: r["s"] for r in utc}
    assert seconds[1] == int(dt.datetime(2024, 1, 7, 1, 30, tzinfo=dt.timezone.utc).timestamp())


def test_rejects_with_reasons(spark):
    texts = ["", "not json", variant(created_at=""), variant(created_at="2024-01-05T10:00:00Z"),
             variant(), "   "]
    rejects = ingest.ingest_rejects(lines_frame(spark, texts)).collect()
    assert sorted((r["line_no"], r["reason"]) for r in rejects) == [
        (2, "malformed"), (3, "bad_timestamp"), (4, "off_date")]
    assert [r["line"] for r in rejects if r["line_no"] == 2] == ["not json"]


def test_read_lines_positions(spark, scratch):
    af.write_file(scratch, "2024-01-01-00.json.gz", ["a", "", "c"])
    af.write_file(scratch, "2024-01-01-1.json.gz", ["x", "y"])
    listing = archive.list_archive_files(spark, scratch, ["2024-01-01"])
    assert len(listing[dt.date(2024, 1, 1)]) == 2
    rows = archive.scan_archive(spark, scratch, ["2024-01-01"]).collect()
    got = sorted((r["file_name"], r["line_order"], r["line"]) for r in rows)
    assert got == [("2024-01-01-00.json.gz", 1, "a"), ("2024-01-01-00.json.gz", 2, ""),
                   ("2024-01-01-00.json.gz", 3, "c"), ("2024-01-01-1.json.gz", 1, "x"),
                   ("2024-01-01-1.json.gz", 2, "y")]


def test_scan_refuses_a_date_without_files(spark, scratch):
    af.write_file(scratch, "2024-01-01-00.json.gz", ["a"])
    with pytest.raises(FileNotFoundError):
        archive.scan_archive(spark, scratch, ["2024-01-01", "2024-01-02"])


def test_coverage_status(spark):
    def listing(day, hours):
        return [(f"landing/data/{day}-{h:02d}.json.gz", f"{day}-{h:02d}.json.gz", 10, None)
                for h in hours]
    rows = (listing("2024-01-01", range(12, 24)) + listing("2024-01-02", range(13, 24))
            + [("landing/old/2024-01-03-01.json.gz", "2024-01-03-01.json.gz", 10, None),
               ("landing/data/2024-01-01-05.json.gz.tmp", "2024-01-01-05.json.gz.tmp", 0, None),
               ("landing/data/2024-01-02-5.json.gz", "2024-01-02-5.json.gz", 0, None)])
    files = spark.createDataFrame(rows, "path string, file_name string, length long, modification_time timestamp")
    targets = archive.date_range_frame(spark, "2024-01-01", "2024-01-03")
    cov = {r["target_date"].isoformat(): r for r in archive.archive_coverage(files, targets).collect()}
    assert (cov["2024-01-01"]["hours_missing"], cov["2024-01-01"]["status"]) == (12, "ok")
    assert (cov["2024-01-02"]["hours_missing"], cov["2024-01-02"]["status"]) == (12, "ok")
    assert cov["2024-01-02"]["first_hour"] == 5
    assert (cov["2024-01-03"]["hours_present"], cov["2024-01-03"]["status"]) == (0, "empty")
    assert cov["2024-01-03"]["first_hour"] is None
    missing = archive.missing_archive_hours(files, targets).collect()
    assert len(missing) == 12 + 12 + 24
    audit = archive.landing_audit(files).first()
    assert (audit["valid"], audit["file_count"], audit["reason"]) == (True, 25, None)
    empty = archive.landing_audit(files.where("false")).first()
    assert (empty["valid"], empty["file_count"], empty["total_size_bytes"], empty["reason"]) == (
        False, 0, None, "No files found")


def test_thirteen_missing_hours_is_degraded(spark):
    rows = [(f"landing/data/2024-01-01-{h:02d}.json.gz", f"2024-01-01-{h:02d}.json.gz", 1, None)
            for h in range(13, 24)]
    files = spark.createDataFrame(rows, "path string, file_name string, length long, modification_time timestamp")
    targets = archive.date_range_frame(spark, "2024-01-01", "2024-01-01")
    assert archive.archive_coverage(files, targets).first()["status"] == "degraded"


def test_manifest(spark):
    runs = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 1))],
                                 "run_id long, run_date date")
    rows = archive.hourly_manifest(runs).collect()
    assert len(rows) == 24
    assert {r["target_date"] for r in rows} == {dt.date(2023, 12, 31)}
    assert sorted(r["file_name"] for r in rows)[5] == "2023-12-31-05.json.gz"


def test_ndjson_round_trip(spark, scratch):
    import os
    from forgepulse.schemas import FLAT_COLUMNS, FLAT_RECORD
    from forgepulse.sources import sinks
    # Made-up lines with odd values: unicode, quotes, an embedded newline,
    # an empty date and a null payload.
    texts = [variant(), variant(id="ü\"x\"", type="Push\nEvent"), variant(created_at=_ABSENT),
             variant(payload=None), variant(repo={"name": "a/" + "b" * 300})]
    flat = ingest.flatten_events(lines_frame(spark, texts))
    path = os.path.join(scratch, "ndjson")
    sinks.write_ndjson(flat, path, "event_date")
    back = sinks.read_ndjson(spark, path, FLAT_RECORD).select(*FLAT_COLUMNS)

    def norm(rows):
        return sorted((tuple(json.loads(v) if k == "payload" and v is not None else v
                             for k, v in r.asDict().items()) for r in rows), key=repr)
    assert norm(back.collect()) == norm(flat.collect())
    folders = sorted(os.listdir(path))
    assert any(f.startswith("date_folder=2024-01-06") for f in folders)
    assert all(n.endswith(".json.gz") for f in folders if f.startswith("date_folder=")
               for n in os.listdir(os.path.join(path, f)) if n.startswith("part-"))


def test_cap_limits_each_file_before_the_shuffle(spark):
    texts = [variant(id=str(i)) for i in range(30)]
    flat = ingest.flatten_events(lines_frame(spark, texts))
    kept = ingest.cap_per_file(flat, 2000)
    assert "WindowGroupLimit" in kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 30


def test_listing_of_a_real_landing_area(spark, scratch):
    import os
    root = os.path.join(scratch, "bucket")
    af.write_file(os.path.join(root, "landing", "data"), "2024-01-01-00.json.gz", ["a"])
    af.write_file(os.path.join(root, "landing", "data"), "2024-01-01-7.json.gz", ["b"])
    af.write_file(os.path.join(root, "landing", "old"), "2024-01-01-01.json.gz", ["c"])
    files = archive.landing_listing(spark, root)
    paths = sorted(r["path"] for r in files.collect())
    assert paths == ["landing/data/2024-01-01-00.json.gz", "landing/data/2024-01-01-7.json.gz",
                     "landing/old/2024-01-01-01.json.gz"]
    audit = archive.landing_audit(files).first()
    assert (audit["valid"], audit["file_count"]) == (True, 2)
    assert audit["total_size_bytes"] == sum(
        os.path.getsize(os.path.join(root, "landing", "data", n))
        for n in os.listdir(os.path.join(root, "landing", "data")))
    cov = archive.archive_coverage(files, archive.date_range_frame(spark, "2024-01-01", "2024-01-01")).first()
    assert (cov["hours_present"], cov["first_hour"], cov["last_hour"]) == (2, 0, 7)


def test_audit_of_a_folder_that_cannot_be_listed(spark, scratch):
    audit = archive.audit_landing_folder(spark, f"{scratch}/absent").first()
    assert not audit["valid"] and audit["file_count"] == 0 and "absent" in audit["reason"]
