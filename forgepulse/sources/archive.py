"""The raw archive: hourly gzip NDJSON files named ``YYYY-MM-DD-HH.json.gz``.

Files are listed on the driver (names only, through the Hadoop file system
API) and read with ``spark.read.text``. Gzip is not splittable, so each file is
read by one task, start to end; the position of a line in its file is its
offset from the file's first row in that task, which needs no shuffle of the
lines. The landing-area functions work on a listing DataFrame with ``path``,
``file_name``, ``length`` and ``modification_time``.
"""

from __future__ import annotations

import datetime as dt
import zlib

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.session import new_work_folder
from forgepulse.sources.tables import DateLike, as_date

# Archive file name: the date, a dash, the hour with or without zero padding.
ARCHIVE_NAME = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$"

# Above this many files the per-file offsets are joined without a broadcast.
BROADCAST_FILE_LIMIT = 200_000


def file_date(file_name: Column) -> Column:
    """The date named by an archive file, NULL for other names."""
    return F.try_to_date(F.regexp_extract(file_name, ARCHIVE_NAME, 1), "yyyy-MM-dd")


def file_hour(file_name: Column) -> Column:
    """The hour named by an archive file (0-23), NULL for other names."""
    text = F.regexp_extract(file_name, ARCHIVE_NAME, 2)
    hour = F.when(text != "", text.cast("int"))
    return F.when(hour.between(0, 23) & file_date(file_name).isNotNull(), hour)


def expected_file_name(date: Column, hour: Column) -> Column:
    """``YYYY-MM-DD-HH.json.gz`` with a two-digit hour."""
    return F.format_string("%s-%02d.json.gz", F.date_format(date, "yyyy-MM-dd"), hour)


def date_range_frame(spark: SparkSession, start: DateLike, end: DateLike,
                     name: str = "target_date") -> DataFrame:
    """One row per date from start to end inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias(name))


def dates_frame(spark: SparkSession, dates: list[DateLike], name: str = "target_date") -> DataFrame:
    """One row per given date."""
    return spark.createDataFrame([(as_date(d),) for d in sorted(set(map(as_date, dates)))],
                                 f"{name} date")


# --------------------------------------------------------------------------
# Scheduling and landing area


def hourly_manifest(runs: DataFrame, lag_days: int = 1) -> DataFrame:
    """The 24 expected files of the target date of every distinct run date."""
    run_dates = runs.select("run_date").distinct()
    return (run_dates
            .select("run_date", F.date_sub("run_date", lag_days).alias("target_date"),
                    F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
            .select("run_date", F.col("hour").cast("int").alias("hour"), "target_date",
                    expected_file_name(F.col("target_date"), F.col("hour")).alias("file_name")))


def landing_listing(spark: SparkSession, root: str) -> DataFrame:
    """The objects below ``root``: path (relative to ``root``), file_name,
    length, modification_time.

    Uses the binary-file source without its content column, so no object is
    read, only listed; the listing itself runs as a distributed job.
    """
    _, base = _hadoop_path(spark, root)
    prefix = str(base.toUri().getPath()).rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root))
    full = F.expr("parse_url(path, 'PATH')")
    relative = F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 20))
    return files.select(
        F.coalesce(relative, F.col("path")).alias("path"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("length"), F.col("modificationTime").alias("modification_time"))


def archive_hours(files: DataFrame, folder_prefix: str = "landing/data/") -> DataFrame:
    """(target_date, hour) of every archive file directly under ``folder_prefix``."""
    direct = files.where(F.col("path") == F.concat(F.lit(folder_prefix), F.col("file_name")))
    return (direct.select(file_date(F.col("file_name")).alias("target_date"),
                          file_hour(F.col("file_name")).alias("hour"))
                  .where(F.col("hour").isNotNull()))


def archive_coverage(files: DataFrame, targets: DataFrame,
                     folder_prefix: str = "landing/data/") -> DataFrame:
    """Per target date: hours present and missing, first and last hour, status.

    Status is ``empty`` with no hour, ``degraded`` with more than 12 missing,
    else ``ok``.
    """
    found = (archive_hours(files, folder_prefix)
             .join(targets.select("target_date"), "target_date", "left_semi")
             .groupBy("target_date").agg(
                 F.count_distinct("hour").alias("hours_present"),
                 F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour")))
    joined = targets.select("target_date").join(found, "target_date", "left")
    present = F.coalesce(F.col("hours_present"), F.lit(0)).cast("long")
    missing = (F.lit(24) - present).cast("long")
    status = (F.when(present == 0, F.lit("empty"))
              .when(missing > 12, F.lit("degraded")).otherwise(F.lit("ok")))
    return joined.select("target_date", present.alias("hours_present"),
                         missing.alias("hours_missing"),
                         F.col("first_hour").cast("int"), F.col("last_hour").cast("int"),
                         status.alias("status"))


def missing_archive_hours(files: DataFrame, targets: DataFrame,
                          folder_prefix: str = "landing/data/") -> DataFrame:
    """Each expected (date, hour) without a file, with its expected name."""
    expected = targets.select(
        "target_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    found = archive_hours(files, folder_prefix).distinct()
    gaps = expected.join(found, ["target_date", "hour"], "left_anti")
    return gaps.select("target_date", F.col("hour").cast("int"),
                       expected_file_name(F.col("target_date"), F.col("hour")).alias("expected_file"))


def landing_audit(files: DataFrame, folder_prefix: str = "landing/data/") -> DataFrame:
    """Object count and bytes under the landing folder; empty is invalid.

    The audit reports and never blocks a load.
    """
    counted = files.where(F.col("path").startswith(folder_prefix)).agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("total_size_bytes"))
    valid = F.col("file_count") > 0
    return counted.select(valid.alias("valid"), "file_count",
                          F.when(valid, F.col("total_size_bytes")).alias("total_size_bytes"),
                          F.when(~valid, F.lit("No files found")).alias("reason"))


def audit_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all objects below ``root``; a folder that cannot be listed is
    invalid, with the error as reason."""
    try:
        return landing_audit(landing_listing(spark, root), "")
    except (PySparkException, Py4JJavaError) as error:
        return spark.createDataFrame([(False, 0, None, str(error))],
                                     "valid boolean, file_count bigint, total_size_bytes bigint, reason string")


# Larger objects do not fit in one row of the binary-file source.
LARGEST_CHECKED = 2**31 - 1


def _gzip_error(content: bytes) -> str | None:
    """Why gzip data cannot be decompressed to its end; None if it can."""
    rest = memoryview(content)
    while rest:
        member = zlib.decompressobj(wbits=31)
        try:
            piece = rest
            while piece:
                member.decompress(piece, 1 << 20)
                piece = member.unconsumed_tail
        except zlib.error as error:
            return f"damaged: {error}"
        if not member.eof:
            return "cut off: the compressed data has no end"
        # Members may follow each other; zeros may fill up the file.
        rest = memoryview(member.unused_data.lstrip(b"\0"))
    return None


def checked_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Per file why it cannot be decompressed to its end, or null: file_name and reason.

    Each file is one row of the binary-file source and is decompressed piece by
    piece, so a task holds one compressed file at a time.
    """
    @F.udf("string")
    def reason(content: bytes | None) -> str | None:
        return "the file cannot be read" if content is None else _gzip_error(content)

    # One row per batch: batches of many files would not fit in memory.
    one_by_one = spark.newSession()
    one_by_one.conf.set("spark.sql.execution.python.udf.maxRecordsPerBatch", "1")
    name = F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name")
    files = one_by_one.read.format("binaryFile").load(paths)
    folder = new_work_folder(spark, "file-check")
    (files.where(F.col("length") <= LARGEST_CHECKED).select(name, reason("content").alias("reason"))
     .unionByName(files.where(F.col("length") > LARGEST_CHECKED).select(name, F.lit("over 2 GB: not checked").alias("reason")))
     .write.parquet(folder))
    # Sources leave out files without any byte.
    listed = spark.createDataFrame([(path.rsplit("/", 1)[-1],) for path in paths], "file_name string")
    found = spark.read.schema("file_name string, reason string").parquet(folder).withColumn("seen", F.lit(True))
    return listed.join(found, "file_name", "left").select(
        "file_name", F.when(F.col("seen"), F.col("reason")).otherwise("the file is empty").alias("reason"))


# --------------------------------------------------------------------------
# Reading archive files


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_archive_file_status(spark: SparkSession, folder: str, dates: list[DateLike]
                             ) -> dict[dt.date, list[tuple[str, int, int]]]:
    """(path, length, modification time) of the archive files of each date.

    One glob per date (padded or unpadded hours); the listing's own metadata
    is kept, so no file is asked for its status again.
    """
    out: dict[dt.date, list[tuple[str, int, int]]] = {}
    for d in sorted(set(map(as_date, dates))):
        pattern = f"{folder.rstrip('/')}/{d.isoformat()}-{{[0-9],[0-9][0-9]}}.json.gz"
        fs, p = _hadoop_path(spark, pattern)
        statuses = fs.globStatus(p) or []
        out[d] = sorted((str(s.getPath().toString()), int(s.getLen()), int(s.getModificationTime()))
                        for s in statuses if s.isFile())
    return out


def list_archive_files(spark: SparkSession, folder: str,
                       dates: list[DateLike]) -> dict[dt.date, list[str]]:
    """The archive files of each date in ``folder`` (padded or unpadded hours)."""
    return {d: [path for path, _, _ in files]
            for d, files in list_archive_file_status(spark, folder, dates).items()}


def _require_gzip(paths: list[str]) -> None:
    """Positions rely on each file being read whole by one task, as gzip is."""
    if not paths:
        raise ValueError("no archive files to read")
    other = [p for p in paths if not p.endswith(".gz")]
    if other:
        raise ValueError(f"archive files must be gzip; got {other[:3]}")


def read_lines_in_order(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line of the given files with an id that increases in file order.

    ``line_no`` here is a monotonically increasing id, not yet a position: it
    orders the lines of a file and is turned into a 1-based position by
    ``positions_from_order`` once the lines have been written, which spares
    reading (and decompressing) every file a second time.
    """
    _require_gzip(paths)
    return spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"))


def positions_from_order(df: DataFrame, file_count: int | None = None) -> DataFrame:
    """Replace the ordering id ``line_no`` by the 1-based position in the file.

    Only ``file_name`` and ``line_no`` are read to find each file's first id,
    one row per file, which is joined back (broadcast when the file count is
    known to be bounded).
    """
    first = df.groupBy("file_name").agg(F.min("line_no").alias("_first"))
    if file_count is not None and file_count <= BROADCAST_FILE_LIMIT:
        first = F.broadcast(first)
    return (df.join(first, "file_name")
              .withColumn("line_no", F.col("line_no") - F.col("_first") + 1)
              .drop("_first").select(*df.columns))


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line of the given files: file_name, line_no (1-based), line.

    Blank and broken lines are kept. File names must differ. The lines are
    written once and numbered from that copy, so each file is read once.
    """
    folder = new_work_folder(spark, "archive-lines")
    read_lines_in_order(spark, paths).write.parquet(folder)
    return positions_from_order(spark.read.parquet(folder), len(paths))


def scan_archive(spark: SparkSession, folder: str, dates: list[DateLike]) -> DataFrame:
    """Lines of every archive file of the given dates, each file read once.

    Fails, before reading anything, when a date has no file.
    """
    listing = list_archive_files(spark, folder, dates)
    empty = [d.isoformat() for d, files in listing.items() if not files]
    if empty:
        raise FileNotFoundError(f"no archive files for {', '.join(empty)} in {folder}")
    paths = [p for files in listing.values() for p in files]
    return read_lines(spark, paths).withColumnRenamed("line_no", "line_order")
