"""Writing tables: clustered partitioned Parquet, CSV and NDJSON.

New rows of stored tables are written clustered like the table and put in force
by ``forgepulse.sources.versions``. A small journal in a job's work folder
records how far each date is, so a restarted job goes on where it stopped and
never loads a date twice.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.raw_json import ANY_LENGTH
from forgepulse.schemas import EVENT_CLUSTER_KEYS, EVENT_COLUMNS, EVENT_TABLE
from forgepulse.sources.storage import Storage
from forgepulse.sources.versions import VersionedTable


# --------------------------------------------------------------------------
# Writing


def clustered(df: DataFrame, partition_by: str, cluster_by: list[str],
              tie_breaker: str | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on (partition column, clustering keys).

    Range partitioning samples the keys, so a hot date or repository is split
    across tasks instead of landing on one, and each task writes a few sorted
    files per date. ``tie_breaker`` (a fine-grained column such as the event
    time) is appended to the range keys so that even one hot key group, say a
    bot in one repository on one day, is split across tasks. Parquet row-group
    statistics on the sorted keys let lookups by date and key skip data.
    """
    keys = [partition_by, *cluster_by] + ([tie_breaker] if tie_breaker else [])
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, path: str, partition_by: str = "event_date",
                    cluster_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a day-partitioned table clustered on ``cluster_by`` inside each day."""
    keys = EVENT_CLUSTER_KEYS if cluster_by is None else cluster_by
    tie = "created_at" if cluster_by is None and "created_at" in df.columns else None
    clustered(df, partition_by, keys, tie).write.mode(mode).partitionBy(partition_by).parquet(path)


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored event table, its latest version, with its declared schema."""
    return VersionedTable(spark, table).read(EVENT_TABLE).select(*EVENT_COLUMNS)


class DateJournal:
    """Per-date progress of a replacement job, kept as small JSON files."""

    def __init__(self, storage: Storage, folder: str):
        self.storage = storage
        self.folder = folder.rstrip("/")

    def _path(self, day: dt.date) -> str:
        return f"{self.folder}/journal/{day.isoformat()}.json"

    def get(self, day: dt.date) -> dict | None:
        text = self.storage.read_text(self._path(day))
        return json.loads(text) if text else None

    def put(self, day: dt.date, record: dict) -> None:
        self.storage.write_text(self._path(day), json.dumps(record, sort_keys=True))


def stage_dates(df: DataFrame, table: VersionedTable, cluster_by: list[str] | None = None) -> str:
    """Write the rows of a change clustered like the table; the change's name."""
    keys = EVENT_CLUSTER_KEYS if cluster_by is None else cluster_by
    tie = "created_at" if cluster_by is None and "created_at" in df.columns else None
    return table.stage(clustered(df, table.partition_by, keys, tie))


def partition_dates(spark: SparkSession, table: str, partition_by: str = "event_date") -> list[dt.date]:
    """The dates that have rows in the table (a listing, no scan)."""
    return VersionedTable(spark, table, partition_by).dates()


# --------------------------------------------------------------------------
# Text formats

# CSV settings that round-trip every value: RFC 4180 quoting, NULL written as
# \N so that it stays apart from '' (written as ""), timestamps with
# microseconds and offset, records that may span lines, and white space kept
# as it is (the writer would otherwise trim it).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with one header row each.

    Texts that begin with a backslash get another one, so that none reads as
    the null marker.
    """
    escaped = {f.name: F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), F.col(f.name))).otherwise(F.col(f.name))
               for f in df.schema if f.dataType.simpleString() == "string"}
    df.withColumns(escaped).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV files written by ``export_csv`` with an explicit schema."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    return df.withColumns({f.name: F.regexp_replace(f.name, r"^\\\\", r"\\")
                           for f in df.schema if f.dataType.simpleString() == "string"})


# Folder key of NDJSON output; records keep their own copy of the value.
NDJSON_FOLDER = "date_folder"


def write_ndjson(df: DataFrame, path: str, partition_by: str) -> None:
    """gzip NDJSON files in one folder per value of ``partition_by``.

    The partition value is kept inside each record as well. Records whose value
    is no date share the folder ``undated``, whatever the value's length.
    """
    is_date = F.col(partition_by).cast("string").rlike(r"^\d{4}-\d{2}-\d{2}$")
    keyed = df.withColumn(NDJSON_FOLDER, F.when(is_date, F.col(partition_by).cast("string")).otherwise("undated"))
    (keyed.write.mode("errorifexists").partitionBy(NDJSON_FOLDER)
          .option("compression", "gzip").option("ignoreNullFields", "false")
          .json(path))


def read_ndjson(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read gzip NDJSON written by ``write_ndjson`` with an explicit schema."""
    fields = [f.name for f in schema.fields]
    return spark.read.schema(schema).options(**ANY_LENGTH).json(path).select(*fields)
