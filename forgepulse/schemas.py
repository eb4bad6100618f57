"""Declared schemas of the stored tables and the flat ingest record."""

from __future__ import annotations

from pyspark.sql import types as T

# The day-partitioned event table, in column order.
EVENT_TABLE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("repo_owner", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("payload", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampType()),
])
EVENT_COLUMNS = [f.name for f in EVENT_TABLE.fields]

# Clustering keys of the event table, applied inside each date partition.
EVENT_CLUSTER_KEYS = ["repo_name", "actor_login", "event_type"]

# One flattened archive line, still as text, tagged with its file and line.
FLAT_RECORD = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("repo_owner", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("public", T.BooleanType()),
])
FLAT_COLUMNS = [f.name for f in FLAT_RECORD.fields]

STAGED_COLUMNS = [
    "event_id", "event_type", "actor_login", "actor_login_lower", "repo_name",
    "repo_owner", "repo_owner_parsed", "repo_name_parsed", "created_at",
    "event_date", "event_week", "event_month", "event_hour", "day_of_week",
    "payload", "public", "loaded_at", "is_valid_event", "is_valid_actor",
    "is_valid_repo", "is_ai_agent", "actor_type",
]
