"""forgepulse: Spark jobs for developer-activity events.

The library loads hourly gzip NDJSON archives of public code-hosting events
into a day-partitioned Parquet event table, labels every actor as an AI coding
agent, an automation bot or a human, builds the daily marts (activity,
repository health, AI agent metrics, AI share of activity), answers the
dashboard queries on top of them and runs the declared data-quality checks.

Every step is a DataFrame function built from Spark's own operators, so the
same code runs on a laptop and on a cluster.

Layout:

* ``functions``  Column expressions: actor rules, calendar fields, repository
  name parts, health scores, raw JSON field extraction.
* ``sources``    Reading the event table, the raw archive and the landing
  listing; writing partitioned tables, CSV and NDJSON.
* ``operators``  DataFrame transforms: ingest, staging, marts, dashboards,
  data-quality checks, approximate statistics, the learned actor classifier.
* ``plans``      Whole jobs that take a tables folder and parameters: the daily
  ingest and backfill, the model build, incremental refresh, and one entry
  point per query.
* ``streaming``  Structured Streaming versions of ingest and the AI share.
"""

__version__ = "0.1.0"
