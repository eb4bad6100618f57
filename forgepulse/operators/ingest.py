"""From raw archive lines to typed event rows.

Input is a DataFrame of ``file_name``, ``line_no``, ``line``. Each line is
parsed once; everything after is column arithmetic in the same stage. The only
shuffles are the per-file rank for the record cap and the small per-date
counts behind the bad-record budget.

Line outcomes, in the order they are decided:

* ``blank``          empty or white space only; not a record, not a reject
* ``malformed``      anything else that is not exactly one JSON object
* record             flattened to the ten text columns with the source's defaults
* ``bad_timestamp``  a record whose ``created_at`` is not ISO-8601 with seconds
                     and ``Z`` or ``+hh:mm``, or whose date is not ``yyyy-MM-dd``
* ``off_date``       a good record dated on another day than its file
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions import raw_json, repos
from forgepulse.sources.archive import file_date

BLANK, MALFORMED, BAD_TIMESTAMP, OFF_DATE = "blank", "malformed", "bad_timestamp", "off_date"

# ISO-8601 date-time with seconds, optional fraction, and Z or +hh:mm.
CREATED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
EVENT_DATE_FORMAT = "yyyy-MM-dd"

# The source's per-file record limit for trial loads and its bad-record budget per date.
TRIAL_CAP = 50_000
DEFAULT_BAD_RECORD_BUDGET = 100


def utc_instant(value: dt.datetime | str) -> dt.datetime:
    """A load time as an aware UTC datetime; naive values are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


# A repeated key in a JSON object keeps its last value, as JSON readers do.
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``is_blank`` and ``_event``, the line as a VARIANT when it is a record.

    Each line is stripped once and parsed once.
    """
    lines.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, "true")
    text = lines.select("*", raw_json.stripped(F.col("line")).alias("_text"))
    parsed = text.select("*", raw_json.parse(F.col("_text")).alias("_parsed"))
    return parsed.select(
        *lines.columns, (F.col("_text") == "").alias("is_blank"),
        raw_json.single_object(F.col("_text"), F.col("_parsed")).alias("_event"))


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is true, without ``flag``.

    A plain filter on a computed column is moved by the optimizer below the
    projection that computes it, so the JSON parse behind the flag would run
    once for the filter and again for the output. Rows leave through a
    generator of zero or one element instead, which filters are not pushed
    through, so every expression is evaluated once per line.
    """
    cols = [c for c in df.columns if c != flag]
    one_or_none = F.filter(F.array(F.struct(*cols, F.col(flag).alias(flag))),
                           lambda r: F.coalesce(r[flag], F.lit(False)))
    return df.select(F.inline(one_or_none)).drop(flag)


def flat_columns(v: Column, line: Column) -> list[Column]:
    """The ten flat text columns of the event parsed from a line."""
    repo_name = raw_json.text_or(v, "$.repo.name", "", None)
    created_at = raw_json.text_or(v, "$.created_at", "", None)
    return [
        raw_json.id_text(v, line).alias("event_id"),
        raw_json.text_or(v, "$.type", "", "None").alias("event_type"),
        raw_json.text_or(v, "$.actor.login", "", "None").alias("actor_login"),
        repo_name.alias("repo_name"),
        repos.ingest_owner(repo_name).alias("repo_owner"),
        created_at.alias("created_at"),
        F.substring_index(created_at, "T", 1).alias("event_date"),
        raw_json.payload_text(v, line).alias("payload"),
        raw_json.truthy(v, "$.public").alias("public"),
    ]


def flatten_events(lines: DataFrame) -> DataFrame:
    """One flat record per line that is exactly one JSON object."""
    parsed = parse_lines(lines).select(
        "file_name", "line_no", "line", "_event", F.col("_event").isNotNull().alias("_keep"))
    flat = parsed.select("file_name", "line_no", *flat_columns(F.col("_event"), F.col("line")), "_keep")
    return keep_where(flat, "_keep")


def ingest_counts(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, malformed lines and records. No cap applies."""
    parsed = parse_lines(lines)
    is_record = F.col("_event").isNotNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_blank")).alias("blank_lines"),
        F.count_if(~F.col("is_blank") & ~is_record).alias("malformed_lines"),
        F.count_if(is_record).alias("records"))


# Fields without which an event is of little use.
REQUIRED_FIELDS = ("$.id", "$.type", "$.actor.login", "$.repo.name", "$.public", "$.created_at")


def completeness_counts(lines: DataFrame) -> DataFrame:
    """The counts of ``ingest_counts`` and ``incomplete_records``: records in which
    a required field is absent, null or ''."""
    missing = reduce(Column.__or__, [
        F.coalesce(F.try_variant_get("_event", path, "string"), F.lit("")) == "" for path in REQUIRED_FIELDS])
    parsed = parse_lines(lines)
    is_record = F.col("_event").isNotNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_blank")).alias("blank_lines"),
        F.count_if(~F.col("is_blank") & ~is_record).alias("malformed_lines"),
        F.count_if(is_record).alias("records"),
        F.count_if(is_record & missing).alias("incomplete_records"))


# Settings key of the per-group row limit Spark applies before a window's shuffle.
WINDOW_GROUP_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"


def allow_group_limit(spark, n: int) -> None:
    """Let Spark cut each group to its first ``n`` rows before a ranking window.

    With ``rank <= n`` over a window, Spark keeps at most ``n`` rows per group
    in every task before the shuffle, but only for ``n`` up to this setting.
    """
    current = int(spark.conf.get(WINDOW_GROUP_LIMIT, "1000"))
    if n > current:
        spark.conf.set(WINDOW_GROUP_LIMIT, str(n))


def rank_records(flat: DataFrame) -> DataFrame:
    """Adds ``record_rank``, the 1-based rank of a record in its file by line."""
    w = Window.partitionBy("file_name").orderBy("line_no")
    return flat.withColumn("record_rank", F.row_number().over(w).cast("long"))


def cap_per_file(flat: DataFrame, n: int = TRIAL_CAP) -> DataFrame:
    """The first ``n`` records of each file in file order, with their rank.

    Each file moves at most ``n`` rows per task into the ranking window, so a
    file holding a large share of all lines does not load one task with it.
    """
    allow_group_limit(flat.sparkSession, n)
    return rank_records(flat).where(F.col("record_rank") <= n)


def typed_columns(flat: DataFrame) -> DataFrame:
    """Adds the typed ``_created_ts``, ``_event_dt``, the file's date and ``is_bad``."""
    # Timestamps hold microseconds; further digits of a fraction are cut.
    micros = F.regexp_replace("created_at", r"(\.\d{6})\d+", "$1")
    created = F.try_to_timestamp(micros, F.lit(CREATED_AT_FORMAT))
    day = F.try_to_date(F.col("event_date"), EVENT_DATE_FORMAT)
    strict_day = F.when(F.col("event_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), day)
    return flat.select(
        "*", created.alias("_created_ts"), strict_day.alias("_event_dt"),
        file_date(F.col("file_name")).alias("file_date"),
        (created.isNull() | strict_day.isNull()).alias("is_bad"))


def over_budget_dates(typed: DataFrame, budget: int) -> DataFrame:
    """File dates with more than ``budget`` bad records."""
    return (typed.where(F.col("is_bad")).groupBy("file_date")
                 .agg(F.count(F.lit(1)).alias("bad_records"))
                 .where(F.col("bad_records") > budget).select("file_date"))


def typed_rows(typed: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """The good records of ``typed`` with event-table types and ``loaded_at``."""
    stamp = loaded_at if isinstance(loaded_at, Column) else F.lit(utc_instant(loaded_at))
    return typed.where(~F.col("is_bad")).select(
        "file_name", "line_no", "event_id", "event_type", "actor_login", "repo_name",
        "repo_owner", F.col("_created_ts").alias("created_at"),
        F.col("_event_dt").alias("event_date"), "payload", "public",
        stamp.alias("loaded_at"))


def typed_load(flat: DataFrame, loaded_at: dt.datetime | Column,
               budget: int = DEFAULT_BAD_RECORD_BUDGET) -> DataFrame:
    """Good records of the file dates within the bad-record budget.

    A file date with more than ``budget`` bad records returns none of its
    rows. The budget is counted before anything is written.
    """
    typed = typed_columns(flat)
    kept = typed.join(over_budget_dates(typed, budget), "file_date", "left_anti")
    return typed_rows(kept, loaded_at)


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Every line with its outcome: NULL for a loadable record, else the reason."""
    parsed = parse_lines(lines)
    records = parsed.select("file_name", "line_no", "line", "is_blank", "_event",
                            *flat_columns(F.col("_event"), F.col("line")))
    typed = typed_columns(records)
    outcome = (F.when(F.col("is_blank"), F.lit(BLANK))
               .when(F.col("_event").isNull(), F.lit(MALFORMED))
               .when(F.col("is_bad"), F.lit(BAD_TIMESTAMP))
               .when(F.col("_event_dt") != F.col("file_date"), F.lit(OFF_DATE)))
    return typed.withColumn("outcome", outcome).drop("_event")


def ingest_rejects(lines: DataFrame) -> DataFrame:
    """Every line that cannot be loaded, with its reason and exact text."""
    out = line_outcomes(lines).select(
        "file_name", "line_no", F.col("outcome").alias("reason"), "line",
        F.coalesce(F.col("outcome").isin(MALFORMED, BAD_TIMESTAMP, OFF_DATE),
                   F.lit(False)).alias("_reject"))
    return keep_where(out, "_reject")

