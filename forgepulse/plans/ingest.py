"""Ingest jobs: raw archive lines to the day-partitioned event table.

Line-level jobs (flatten, cap, counts, typed load, rejects, NDJSON round trip)
take any DataFrame of ``file_name``, ``line_no``, ``line``; the functions
ending in ``_job`` read it from the ``archive_lines`` table of a tables folder.

``load_archive_dates`` is the daily job and the backfill: it reads every file
of all target dates in one scan, classifies each line once, writes that
classification to the job's work folder (cutting the lineage, so counts,
quarantine and the load all reuse it and a lost executor costs one stage, not
the whole parse), checks the per-date bad-record budget, stages the loadable
dates and puts them all in force in one step, journaling progress so a
restarted job picks up where it stopped.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from dataclasses import asdict, dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.operators import ingest
from forgepulse.schemas import EVENT_COLUMNS, FLAT_COLUMNS, FLAT_RECORD
from forgepulse.session import new_work_folder, shared_folder
from forgepulse.sources import archive, sinks
from forgepulse.sources.tables import DateLike, as_date, read_table
from forgepulse.sources.versions import VersionedTable, key_of

# Load time used when none is given, so repeated runs give identical tables.
DEFAULT_LOADED_AT = dt.datetime(2024, 4, 4, 12, 0, 0, tzinfo=dt.timezone.utc)

LOADED, NO_FILES, OVER_BUDGET, NO_ROWS = "loaded", "no_files", "over_budget", "no_rows"


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw archive lines table of a tables folder."""
    return read_table(spark, tables_dir, "archive_lines").select("file_name", "line_no", "line")


# --------------------------------------------------------------------------
# Line-level jobs


def flatten_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive line that is one JSON object, flattened with the source's defaults."""
    return ingest.flatten_events(archive_lines(spark, tables_dir))


def cap_per_file_job(spark: SparkSession, tables_dir: str, n: int = ingest.TRIAL_CAP) -> DataFrame:
    """The first ``n`` records of each archive file with their rank."""
    flat = ingest.flatten_events(archive_lines(spark, tables_dir))
    return ingest.cap_per_file(flat, n).select("file_name", "line_no", "record_rank")


def ingest_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: lines, blank lines, malformed lines and records."""
    return ingest.ingest_counts(archive_lines(spark, tables_dir))


def typed_load_job(spark: SparkSession, tables_dir: str,
                   loaded_at: dt.datetime = DEFAULT_LOADED_AT,
                   budget: int = ingest.DEFAULT_BAD_RECORD_BUDGET) -> DataFrame:
    """Typed good records of the file dates within the bad-record budget.

    The flat records are written once; the budget and the load both read them.
    """
    folder = new_work_folder(spark, "flat-records")
    ingest.flatten_events(archive_lines(spark, tables_dir)).write.parquet(folder)
    return ingest.typed_load(spark.read.parquet(folder), loaded_at, budget)


def quarantine_rejects(rejects: DataFrame, folder: str, read_back: bool = True) -> DataFrame | None:
    """Write rejects under ``folder`` by file date; return them read back if asked."""
    keyed = rejects.withColumn("file_date", archive.file_date(F.col("file_name")))
    keyed.write.mode("errorifexists").partitionBy("file_date").parquet(folder)
    if not read_back:
        return None
    spark = rejects.sparkSession
    return spark.read.parquet(folder).select("file_name", "line_no", "reason", "line")


def ingest_rejects_job(spark: SparkSession, tables_dir: str,
                       quarantine_folder: str | None = None) -> DataFrame:
    """Every unloadable line with its reason, written to a quarantine folder."""
    folder = quarantine_folder or new_work_folder(spark, "quarantine")
    return quarantine_rejects(ingest.ingest_rejects(archive_lines(spark, tables_dir)), folder)


def ndjson_round_trip_job(spark: SparkSession, tables_dir: str,
                          folder: str | None = None) -> DataFrame:
    """Flattened events written as gzip NDJSON by event date, then read back."""
    out = folder or new_work_folder(spark, "ndjson")
    flat = ingest.flatten_events(archive_lines(spark, tables_dir))
    sinks.write_ndjson(flat, out, "event_date")
    return sinks.read_ndjson(spark, out, FLAT_RECORD).select(*FLAT_COLUMNS)


# --------------------------------------------------------------------------
# Checking landed files

LANDING_REPORT = T.StructType([
    T.StructField("area", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("valid", T.BooleanType()),
    *[T.StructField(name, T.LongType()) for name in ("lines", "blank_lines", "malformed_lines", "records", "incomplete_records")],
    T.StructField("reason", T.StringType())])


def validate_landing(spark: SparkSession, areas: dict[str, str]) -> DataFrame:
    """Whether landed archive files can be loaded: one row per file of each area.

    ``areas`` maps names to folders. A file is valid if it can be decompressed
    to its end; its lines are then counted as a load would see them. A damaged
    file has a reason and no counts, and does not keep the others from being
    checked. An area that cannot be listed has one row with file_name ''.
    """
    storage = sinks.Storage(spark)
    reports = []
    for area, folder in areas.items():
        try:
            names = storage.list_files(folder) if storage.exists(folder) else None
            problem = f"{folder} does not exist"
        except Py4JJavaError as error:
            names, problem = None, str(error.java_exception)
        if names is None:
            reports.append(spark.createDataFrame([(area, "", False, *[None] * 5, problem)], LANDING_REPORT))
            continue
        packed = [name for name in names if name.endswith(".gz")]
        files = spark.createDataFrame([(name, None if name in packed else "not a .gz file") for name in names],
                                      "file_name string, unfit string")
        if packed:
            checked = archive.checked_files(spark, [f"{folder}/{name}" for name in packed])
            bad = {r["file_name"] for r in checked.where("reason is not null").collect()}
            sound = [f"{folder}/{name}" for name in packed if name not in bad]
        else:
            checked, sound = spark.createDataFrame([], "file_name string, reason string"), []
        lines = (spread_for_parse(archive.read_lines_in_order(spark, sound), len(sound)) if sound
                 else spark.createDataFrame([], "file_name string, line_no long, line string"))
        counts = ingest.completeness_counts(lines)
        found = (files.join(checked, "file_name", "left").join(counts, "file_name", "left")
                 .withColumn("reason", F.coalesce("reason", "unfit")))
        valid = F.col("reason").isNull()
        count = lambda name: F.when(valid, F.coalesce(name, F.lit(0))).cast("long").alias(name)
        reports.append(found.select(F.lit(area).alias("area"), "file_name", valid.alias("valid"),
                                    *[count(f.name) for f in LANDING_REPORT.fields[3:8]], "reason"))
    return reduce(DataFrame.unionByName, reports) if reports else spark.createDataFrame([], LANDING_REPORT)


# --------------------------------------------------------------------------
# Loading dates into the event table


@dataclass
class DateOutcome:
    target_date: dt.date
    files_read: int = 0
    records: int = 0
    malformed_lines: int = 0
    blank_lines: int = 0
    bad_records: int = 0
    off_date_rows: int = 0
    capped_records: int = 0
    rows_loaded: int = 0
    status: str = NO_FILES

    def to_json(self) -> dict:
        d = asdict(self)
        d["target_date"] = self.target_date.isoformat()
        return d

    @classmethod
    def from_json(cls, d: dict) -> DateOutcome:
        d = dict(d)
        d["target_date"] = dt.date.fromisoformat(d["target_date"])
        return cls(**{k: v for k, v in d.items() if k in cls.__dataclass_fields__})


REPORT_SCHEMA = T.StructType([
    T.StructField("target_date", T.DateType()),
    T.StructField("files_read", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("malformed_lines", T.LongType()),
    T.StructField("blank_lines", T.LongType()),
    T.StructField("bad_records", T.LongType()),
    T.StructField("off_date_rows", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("status", T.StringType()),
])


class LoadFailed(RuntimeError):
    """Raised after the load when some target dates could not be loaded."""

    def __init__(self, outcomes: list[DateOutcome]):
        self.outcomes = outcomes
        failed = [f"{o.target_date} ({o.status})" for o in outcomes if o.status != LOADED]
        super().__init__("dates not loaded: " + ", ".join(failed))


def _run_key(table: str, folder: str, dates: list[dt.date], cap: int | None, budget: int,
             files: list[tuple[str, int, int]]) -> str:
    """Identity of a load: the same request over the same files gives the same key."""
    text = json.dumps({"table": table, "archive": folder, "dates": [d.isoformat() for d in dates],
                       "cap": cap, "budget": budget,
                       "files": files}, sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()[:20]


FINISHED = "finished"


def _open_run(storage: sinks.Storage, folder: str, loaded_at: dt.datetime) -> tuple[str, dt.datetime]:
    """The folder and load time of the run to work on.

    A run that stopped half-way is resumed with the load time it began with. A
    finished one is never reused, since the table may have changed after it.
    """
    runs = [int(name[4:]) for name in storage.list_dirs(folder) if name.startswith("run-")]
    last = max(runs, default=0)
    if runs and not storage.exists(f"{folder}/run-{last}/{FINISHED}"):
        began = storage.read_text(f"{folder}/run-{last}/loaded_at")
        if began:
            return f"{folder}/run-{last}", dt.datetime.fromisoformat(began)
    work = f"{folder}/run-{last + 1}"
    storage.write_text(f"{work}/loaded_at", loaded_at.isoformat())
    return work, loaded_at


def spread_for_parse(lines: DataFrame, file_count: int) -> DataFrame:
    """Spread lines over the cluster's task slots before the JSON parse.

    Gzip files are read by one task each, so a daily load of 24 files would
    parse on 24 cores however large the cluster. When there are fewer files
    than slots, the lines (already numbered) are hash-partitioned on
    (file_name, line_no), a deterministic layout that retries reproduce.
    """
    slots = lines.sparkSession.sparkContext.defaultParallelism
    if file_count >= slots:
        return lines
    return lines.repartition(slots, "file_name", "line_no")


def classify_archive_lines(lines: DataFrame) -> DataFrame:
    """Every line with its outcome and typed event columns, in one projection.

    Columns: file_name, file_date, line_no, line, outcome (NULL for a loadable
    row), is_record and the typed event columns. No shuffle: the per-file cap
    is applied afterwards by ``apply_cap``.
    """
    out = ingest.line_outcomes(lines)
    is_record = ~F.coalesce(F.col("outcome").isin(ingest.BLANK, ingest.MALFORMED), F.lit(False))
    return out.select(
        "file_name", "file_date", "line_no", "line", "outcome", is_record.alias("is_record"),
        "event_id", "event_type", "actor_login", "repo_name", "repo_owner",
        F.col("_created_ts").alias("created_at"), F.col("_event_dt").alias("event_date"),
        "payload", "public")


def files_over_cap(classified: DataFrame, cap: int) -> list[str]:
    """Files with more than ``cap`` records (one small aggregate, one row per file)."""
    records = classified.where(F.col("is_record"))
    counts = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    return [r["file_name"] for r in counts.where(F.col("n") > cap).select("file_name").collect()]


def cap_thresholds(classified: DataFrame, cap: int, files: list[str]) -> DataFrame:
    """(file_name, last_kept_line) of the given files: the line of their cap-th record.

    Only these files are ranked, on two narrow columns, and Spark keeps at
    most ``cap`` rows per file in each task before the window's shuffle, so a
    file never moves more than ``cap`` positions.
    """
    ingest.allow_group_limit(classified.sparkSession, cap)
    records = (classified.where(F.col("is_record") & F.col("file_name").isin(files))
               .select("file_name", "line_no"))
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    return (records.withColumn("_rank", rank).where(F.col("_rank") <= cap)
                   .groupBy("file_name").agg(F.max("line_no").alias("last_kept_line")))


def apply_cap(classified: DataFrame, cap: int, files: list[str] | None = None) -> DataFrame:
    """Mark records past the first ``cap`` of their file with outcome ``capped``.

    ``files`` are the files over the cap when already known.
    """
    files = files_over_cap(classified, cap) if files is None else files
    if not files:
        return classified
    thresholds = cap_thresholds(classified, cap, files)
    # One row per file over the cap; their number is known, which bounds what
    # is broadcast.
    side = F.broadcast(thresholds) if len(files) <= archive.BROADCAST_FILE_LIMIT else thresholds
    joined = classified.join(side, "file_name", "left")
    past = (F.col("is_record") & F.col("last_kept_line").isNotNull()
            & (F.col("line_no") > F.col("last_kept_line")))
    return (joined.withColumn("outcome", F.when(past, F.lit("capped")).otherwise(F.col("outcome")))
                  .drop("last_kept_line").select(*classified.columns))


def _file_counts(classified: DataFrame) -> list:
    """Lines per (file, outcome): a few rows per file, collected once."""
    outcome = F.coalesce(F.col("outcome"), F.lit("good"))
    return (classified.groupBy("file_name", "file_date", outcome.alias("o"))
            .agg(F.count(F.lit(1)).alias("n")).collect())


def _date_counts(rows: list) -> dict[dt.date, dict[str, int]]:
    """Per file date: the number of lines of each outcome."""
    out: dict[dt.date, dict[str, int]] = {}
    for r in rows:
        day = out.setdefault(r["file_date"], {})
        day[r["o"]] = day.get(r["o"], 0) + int(r["n"])
    return out


def _over_cap(rows: list, cap: int) -> list[str]:
    """Files with more than ``cap`` records, from the per-file counts."""
    records: dict[str, int] = {}
    for r in rows:
        if r["o"] not in (ingest.BLANK, ingest.MALFORMED):
            records[r["file_name"]] = records.get(r["file_name"], 0) + int(r["n"])
    return sorted(f for f, n in records.items() if n > cap)


def capped_counts(classified: DataFrame, cap: int | None
                  ) -> tuple[DataFrame, dict[dt.date, dict[str, int]], dict[dt.date, int]]:
    """The lines with the cap applied, their counts per date and outcome, and
    the number of files per date.

    One aggregate gives the per-file counts; only when some file is over the
    cap are the thresholds computed and the counts taken again.
    """
    rows = _file_counts(classified)
    files: dict[dt.date, set[str]] = {}
    for r in rows:
        files.setdefault(r["file_date"], set()).add(r["file_name"])
    file_count = {d: len(names) for d, names in files.items()}
    over = _over_cap(rows, cap) if cap is not None else []
    if not over:
        return classified, _date_counts(rows), file_count
    capped = apply_cap(classified, cap, over)
    return capped, _date_counts(_file_counts(capped)), file_count


def load_archive_dates(spark: SparkSession, archive_folder: str, table: str,
                       target_dates: list[DateLike],
                       loaded_at: dt.datetime = DEFAULT_LOADED_AT,
                       cap: int | None = None,
                       budget: int = ingest.DEFAULT_BAD_RECORD_BUDGET,
                       work_folder: str | None = None) -> list[DateOutcome]:
    """Load the archive of each target date into the event table, all in one job.

    Per date: its files yield the typed rows of their records, or of the first
    ``cap`` of each file in a trial load, which reports how many it left out;
    rows dated on another day are rejected as ``off_date``. A date with no
    file, more than ``budget`` bad records or no loadable row keeps its old
    rows. Loadable dates are replaced whole and all at once. Rejected lines, with their
    reason and text, are written to the attempt's ``quarantine`` folder below
    the work folder. Returns one outcome per target date.
    """
    loaded_at = ingest.utc_instant(loaded_at)
    dates = sorted(set(map(as_date, target_dates)))
    statuses = archive.list_archive_file_status(spark, archive_folder, dates)
    listing = {d: [path for path, _, _ in files] for d, files in statuses.items()}
    fingerprint = [f for d in dates for f in statuses[d]]
    key = _run_key(table, archive_folder, dates, cap, budget, fingerprint)
    storage = sinks.Storage(spark)
    work, loaded_at = _open_run(storage, (work_folder or f"{shared_folder(spark)}/forgepulse/ingest-{key}").rstrip("/"),
                                loaded_at)
    journal = sinks.DateJournal(storage, work)
    stored = VersionedTable(spark, table)

    records = {d: journal.get(d) for d in dates}
    todo = [d for d in dates if records[d] is None]
    if todo:
        attempt = f"{work}/attempt-{uuid.uuid4().hex[:8]}"
        outcomes = {d: DateOutcome(d, files_read=len(listing[d])) for d in todo}
        with_files = [d for d in todo if listing[d]]
        if with_files:
            paths = [p for d in with_files for p in listing[d]]
            lines = spread_for_parse(archive.read_lines_in_order(spark, paths), len(paths))
            classified_path = f"{attempt}/classified"
            classify_archive_lines(lines).write.partitionBy("file_date").parquet(classified_path)
            classified, counts, _ = capped_counts(archive.positions_from_order(
                spark.read.parquet(classified_path), len(paths)), cap)
            quarantine_rejects(
                classified.where(F.col("outcome").isin(
                    ingest.MALFORMED, ingest.BAD_TIMESTAMP, ingest.OFF_DATE))
                .select("file_name", "line_no", F.col("outcome").alias("reason"), "line"),
                f"{attempt}/quarantine", read_back=False)
            loadable = []
            for d in with_files:
                c = counts.get(d, {})
                o = outcomes[d]
                o.blank_lines = c.get(ingest.BLANK, 0)
                o.malformed_lines = c.get(ingest.MALFORMED, 0)
                o.bad_records = c.get(ingest.BAD_TIMESTAMP, 0)
                o.off_date_rows = c.get(ingest.OFF_DATE, 0)
                o.capped_records = c.get("capped", 0)
                good = c.get("good", 0)
                o.records = good + o.bad_records + o.off_date_rows
                if o.bad_records > budget:
                    o.status = OVER_BUDGET
                elif good == 0:
                    o.status = NO_ROWS
                else:
                    o.status = LOADED
                    o.rows_loaded = good
                    loadable.append(d)
            if loadable:
                rows = (classified.where(F.col("outcome").isNull()
                                         & F.col("file_date").isin(loadable))
                        .select(*EVENT_COLUMNS[:-1], F.lit(loaded_at).alias("loaded_at")))
                change = sinks.stage_dates(rows, stored)
                for d in loadable:
                    journal.put(d, {"state": "staged", "change": change,
                                    "outcome": outcomes[d].to_json()})
        for d in todo:
            if outcomes[d].status != LOADED:
                journal.put(d, {"state": "failed", "outcome": outcomes[d].to_json()})
        records = {d: journal.get(d) for d in dates}

    # A stop while dates were being journaled leaves the rest to a second change.
    by_change: dict[str, list[dt.date]] = {}
    for d in dates:
        if records[d]["state"] == "staged":
            by_change.setdefault(records[d]["change"], []).append(d)
    for change, days in by_change.items():
        parts = stored.staged(change)
        stored.publish({key_of(d): parts[key_of(d)] for d in days}, change)

    outcomes_final = [DateOutcome.from_json(journal.get(d)["outcome"]) for d in dates]
    verify_loaded(spark, table, [o.target_date for o in outcomes_final if o.status == LOADED])
    storage.write_text(f"{work}/{FINISHED}", "")
    return outcomes_final


def verify_loaded(spark: SparkSession, table: str, dates: list[DateLike]) -> None:
    """Raise when a loaded date has no row in the table."""
    if not dates:
        return
    counts = verify_load(sinks.read_event_table(spark, table), dates).collect()
    empty = [r["event_date"].isoformat() for r in counts if not r["ok"]]
    if empty:
        raise RuntimeError(f"no rows in the event table for {', '.join(empty)}")


def verify_load(events: DataFrame, dates: list[DateLike]) -> DataFrame:
    """Rows of each date in the table and whether there are any."""
    spark = events.sparkSession
    wanted = archive.dates_frame(spark, list(dates), "event_date")
    counts = (events.select("event_date").join(wanted, "event_date", "left_semi")
              .groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count")))
    joined = wanted.join(counts, "event_date", "left").select(
        "event_date", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))
    return joined.withColumn("ok", F.col("row_count") > 0)


def outcome_report(spark: SparkSession, outcomes: list[DateOutcome]) -> DataFrame:
    """The per-date outcomes as a DataFrame (one row per target date)."""
    rows = [(o.target_date, o.files_read, o.records, o.malformed_lines, o.blank_lines,
             o.bad_records, o.off_date_rows, o.rows_loaded, o.status) for o in outcomes]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def daily_archive_ingest(spark: SparkSession, archive_folder: str, table: str,
                         run_dates: list[DateLike], loaded_at: dt.datetime = DEFAULT_LOADED_AT,
                         cap: int | None = None, lag_days: int = 1,
                         work_folder: str | None = None,
                         raise_on_failure: bool = False) -> list[DateOutcome]:
    """The scheduled job: load the archive of each run date's previous day.

    With ``raise_on_failure`` a date that could not be loaded (no file, over
    the bad-record budget, no loadable row) fails the job after the other
    dates are loaded, so a scheduler sees it and can run the date again.
    """
    targets = [as_date(r) - dt.timedelta(days=lag_days) for r in run_dates]
    outcomes = load_archive_dates(spark, archive_folder, table, targets, loaded_at, cap,
                                  work_folder=work_folder)
    if raise_on_failure and any(o.status != LOADED for o in outcomes):
        raise LoadFailed(outcomes)
    return outcomes
