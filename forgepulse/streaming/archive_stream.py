"""Streaming versions of the archive ingest and of the daily AI share.

Both read the archive folder with the file stream source, so Spark's
checkpoint records which files were taken by which micro-batch and no file is
processed twice across stops and restarts. Every write made by a micro-batch
is keyed by its batch id and skipped when that batch already committed its
output, which makes a replayed batch harmless.

Streaming ingest. Each micro-batch classifies its lines once and writes them,
by file date, below the job's work folder. A date is published to the event
table once a file of a later date has arrived (files land in name order, so
the date is complete), or when the stream is flushed; a late file of a date
already published publishes that date again from all of its files. Publishing
applies the same cap, budget and whole-date replacement as the batch load, so the
final table equals a backfill of the same files. A date that goes over budget
after an earlier publish gets its pre-stream rows back.

Streaming AI share. Lines are flattened, typed and classified; a stateful
aggregation per event date (no watermark: late rows count under their own
date, nothing is dropped) emits the whole per-date result after every
micro-batch, one row per date, written under the batch id; a pointer names
the latest committed batch, which is the current result.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse.operators import ingest, marts, staging
from forgepulse.plans.ingest import (DEFAULT_LOADED_AT, LOADED, NO_ROWS, OVER_BUDGET, DateOutcome,
                                     capped_counts, classify_archive_lines, spread_for_parse,
                                     verify_loaded)
from forgepulse.schemas import EVENT_COLUMNS
from forgepulse.sources import archive, sinks
from forgepulse.sources.versions import VersionedTable, key_of

ARCHIVE_GLOB = "*.json.gz"


def archive_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The archive folder as a stream of raw lines with their file."""
    return (spark.readStream.format("text")
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("pathGlobFilter", ARCHIVE_GLOB)
            .load(folder)
            .select("value", "_metadata"))


def _commit_once(storage: sinks.Storage, df: DataFrame, final: str, attempts: str,
                 partition_by: str | None = None) -> None:
    """Write ``df`` to a fresh attempt folder, then move it to ``final``.

    A replayed micro-batch finds ``final`` in place and writes nothing; an
    attempt that died before its move is left unused in ``attempts``.
    """
    if storage.exists(final):
        return
    attempt = f"{attempts}/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(attempt)
    storage.move(attempt, final)


def _in_order(batch: DataFrame) -> DataFrame:
    """Lines of a micro-batch with an id that increases in file order.

    Positions are derived from it when the date is published; a file always
    lies whole in one micro-batch.
    """
    return batch.select(F.col("_metadata.file_name").alias("file_name"),
                        F.monotonically_increasing_id().alias("line_no"),
                        F.col("value").alias("line"))


# --------------------------------------------------------------------------
# Streaming ingest


class ArchiveStreamIngest:
    """Continuous ingest of archive files into the event table."""

    def __init__(self, spark: SparkSession, archive_folder: str, table: str, work_folder: str,
                 loaded_at: dt.datetime = DEFAULT_LOADED_AT, cap: int | None = None,
                 budget: int = ingest.DEFAULT_BAD_RECORD_BUDGET):
        self.spark = spark
        self.archive_folder = archive_folder
        self.table = table
        self.work = work_folder.rstrip("/")
        self.loaded_at = ingest.utc_instant(loaded_at)
        self.cap = cap
        self.budget = budget
        self.storage = sinks.Storage(spark)
        self.journal = sinks.DateJournal(self.storage, f"{self.work}/published")

    @property
    def classified_folder(self) -> str:
        return f"{self.work}/classified"

    def _done_marker(self, batch_id: int) -> str:
        return f"{self.work}/batches/{batch_id}.done"

    def _date_index(self, day: dt.date) -> str:
        return f"{self.work}/dates/{day.isoformat()}.json"

    def _indexed_batches(self, day: dt.date) -> list[int]:
        text = self.storage.read_text(self._date_index(day))
        return json.loads(text) if text else []

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Classify one micro-batch's lines once, index them by date, publish complete dates."""
        if self.storage.exists(self._done_marker(batch_id)):
            return
        lines = _in_order(batch).where(archive.file_date(F.col("file_name")).isNotNull())
        lines = spread_for_parse(lines, 1)
        out = f"{self.classified_folder}/batch={batch_id}"
        _commit_once(self.storage, classify_archive_lines(lines), out, f"{self.work}/attempts",
                     "file_date")
        # Each date keeps the list of batches holding its lines, so publishing
        # never has to list every batch the stream has seen.
        for name in self.storage.list_dirs(out):
            if name.startswith("file_date="):
                day = dt.date.fromisoformat(name[len("file_date="):])
                ids = self._indexed_batches(day)
                if batch_id not in ids:
                    self.storage.write_text(self._date_index(day), json.dumps(sorted(ids + [batch_id])))
        self.storage.write_text(self._done_marker(batch_id), "done")
        self.publish(final=False)

    def _batches_by_date(self) -> dict[dt.date, list[int]]:
        out: dict[dt.date, list[int]] = {}
        for name in self.storage.list_files(f"{self.work}/dates"):
            if name.endswith(".json"):
                day = dt.date.fromisoformat(name[:-len(".json")])
                out[day] = self._indexed_batches(day)
        return out

    def publish(self, final: bool) -> list[DateOutcome]:
        """Publish every complete date whose files changed since its last publish."""
        by_date = self._batches_by_date()
        if not by_date:
            return []
        newest = max(by_date)
        outcomes = []
        for day in sorted(by_date):
            if day >= newest and not final:
                continue
            record = self.journal.get(day) or {}
            if record.get("batches") == by_date[day]:
                continue
            outcomes.append(self._publish_date(day, by_date[day], record))
        verify_loaded(self.spark, self.table, [o.target_date for o in outcomes if o.status == LOADED])
        return outcomes

    def _publish_date(self, day: dt.date, batches: list[int], record: dict) -> DateOutcome:
        generation = int(record.get("generation", 0)) + 1
        paths = [f"{self.classified_folder}/batch={b}/file_date={day.isoformat()}" for b in batches]
        read = self.spark.read.option("basePath", self.classified_folder).parquet(*paths)
        rows, by_date, file_count = capped_counts(archive.positions_from_order(read), self.cap)
        counts = by_date.get(day, {})
        files = file_count.get(day, 0)
        o = DateOutcome(day, files_read=files, blank_lines=counts.get(ingest.BLANK, 0),
                        malformed_lines=counts.get(ingest.MALFORMED, 0),
                        bad_records=counts.get(ingest.BAD_TIMESTAMP, 0),
                        off_date_rows=counts.get(ingest.OFF_DATE, 0),
                        capped_records=counts.get("capped", 0))
        good = counts.get("good", 0)
        o.records = good + o.bad_records + o.off_date_rows
        stored = VersionedTable(self.spark, self.table)
        key = key_of(day)
        if o.bad_records > self.budget or good == 0:
            o.status = OVER_BUDGET if o.bad_records > self.budget else NO_ROWS
            if record.get("published") and stored.parts().get(key) == record["published"]:
                # Undo earlier publishes: the rows from before the stream come back.
                stored.publish({key: record["original"]})
            self.journal.put(day, {"batches": batches, "generation": generation, "outcome": o.to_json()})
            return o
        o.status, o.rows_loaded = LOADED, good
        good_rows = rows.where(F.col("outcome").isNull()).select(
            *EVENT_COLUMNS[:-1], F.lit(self.loaded_at).alias("loaded_at"))
        change = sinks.stage_dates(good_rows, stored)
        # What the date held before the stream is noted first, for a restart after a stop.
        now = stored.parts().get(key)
        original = record["original"] if record.get("published") and now == record["published"] else now
        record = {"generation": generation, "published": stored.staged(change)[key], "original": original}
        self.journal.put(day, {**record, "batches": None})
        stored.publish({key: record["published"]}, change)
        self.journal.put(day, {**record, "batches": batches, "outcome": o.to_json()})
        return o

    def start(self, checkpoint: str, available_now: bool = True,
              max_files_per_trigger: int = 1) -> StreamingQuery:
        stream = archive_line_stream(self.spark, self.archive_folder, max_files_per_trigger)
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute")
        return writer.start()

    def run_available(self, checkpoint: str, max_files_per_trigger: int = 1) -> None:
        """Process every file that has landed, then stop."""
        query = self.start(checkpoint, True, max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def flush(self) -> list[DateOutcome]:
        """Publish the dates still open; the last outcome of every date seen."""
        self.publish(final=True)
        return [DateOutcome.from_json(self.journal.get(d)["outcome"]) for d in sorted(self._batches_by_date())]


# --------------------------------------------------------------------------
# Streaming AI share


def timeline_records(lines: DataFrame) -> DataFrame:
    """Typed, classified rows of raw lines: no cap, no budget; bad timestamps and
    empty ids dropped."""
    flat = ingest.flatten_events(lines.withColumn("line_no", F.lit(0).cast("long")))
    typed = ingest.typed_columns(flat).where(~F.col("is_bad") & (F.col("event_id") != ""))
    return staging.classify_actor_columns(
        typed.select(F.col("_event_dt").alias("event_date"), "actor_login"))


class AiRatioStream:
    """Per-date AI share kept current as archive lines stream in."""

    def __init__(self, spark: SparkSession, archive_folder: str, work_folder: str):
        self.spark = spark
        self.archive_folder = archive_folder
        self.work = work_folder.rstrip("/")
        self.storage = sinks.Storage(spark)

    @property
    def updates_folder(self) -> str:
        return f"{self.work}/updates"

    @property
    def latest_pointer(self) -> str:
        return f"{self.work}/latest.json"

    def _write_updates(self, batch: DataFrame, batch_id: int) -> None:
        """Each batch carries the whole per-date result (complete output mode)."""
        _commit_once(self.storage, batch, f"{self.updates_folder}/batch={batch_id}",
                     f"{self.work}/attempts")
        self.storage.write_text(self.latest_pointer, json.dumps({"batch": batch_id}))

    def start(self, checkpoint: str, available_now: bool = True,
              max_files_per_trigger: int = 1) -> StreamingQuery:
        lines = archive_line_stream(self.spark, self.archive_folder, max_files_per_trigger).select(
            F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
        counts = marts.actor_type_counts(timeline_records(lines))
        writer = (counts.writeStream.outputMode("complete").foreachBatch(self._write_updates)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute")
        return writer.start()

    def run_available(self, checkpoint: str, max_files_per_trigger: int = 1) -> None:
        query = self.start(checkpoint, True, max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def current(self) -> DataFrame:
        """The latest counts of every date with the AI percentage, by date."""
        pointer = json.loads(self.storage.read_text(self.latest_pointer))
        latest = self.spark.read.parquet(f"{self.updates_folder}/batch={pointer['batch']}")
        pct = F.round(F.try_divide(F.col("ai_events").cast("double"), F.col("total_events")) * 100.0, 2)
        return latest.select(
            "event_date", "total_events", "ai_events", "human_events", pct.alias("ai_percentage"),
            *[name for name, _ in marts.TIMELINE_TYPE_COLUMNS]).orderBy("event_date")
