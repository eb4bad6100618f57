"""Shape of the physical plans: pruning, pushdown, no Python in the hot path."""

import datetime as dt
import os

from forgepulse.operators import dashboards, marts, staging
from forgepulse.plans import models
from forgepulse.sources import sinks
from forgepulse.sources.tables import lookup_events, scan_events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_do_not_read_payload_or_run_python(spark, small):
    stg = models.staged(spark, small)
    for df in (marts.daily_stats(stg), marts.repo_health(stg), marts.ai_agent_stats(stg),
               marts.ai_ratio_timeline(stg)):
        text = plan_text(df)
        assert "payload" not in text.split("ReadSchema")[1].split("\n")[0]
        assert not any(node in text for node in PYTHON_NODES)


def test_date_window_reaches_the_scan(spark, small):
    stg = models.staged(spark, small)
    text = plan_text(dashboards.top_contributors(stg, dt.date(2024, 3, 31)))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date" in text
    assert "TakeOrderedAndProject" in text


def test_partition_filters_and_key_pushdown(spark, small, scratch):
    path = os.path.join(scratch, "events")
    sinks.write_clustered(models.events(spark, small), path)
    scanned = scan_events(spark, path, dt.date(2024, 3, 1), dt.date(2024, 3, 2))
    assert "PartitionFilters: [isnotnull(event_date" in plan_text(scanned)
    looked = lookup_events(spark, path, dt.date(2024, 3, 1), dt.date(2024, 3, 2),
                           ["event_id"], repo_name="acme/widgets")
    text = plan_text(looked)
    assert "EqualTo(repo_name,acme/widgets)" in text
    assert "ReadSchema: struct<event_id:string" in text


def test_staging_does_not_shuffle(spark, small):
    text = plan_text(staging.staged_events(models.events(spark, small)))
    assert "Exchange" not in text


def test_few_archive_files_are_spread_before_the_parse(spark, scratch):
    from forgepulse.plans import ingest as ingest_jobs
    from forgepulse.sources import archive
    from . import archive_files as af
    path = af.write_file(os.path.join(scratch, "a"), "2024-01-01-00.json.gz",
                         [af.line("1", "2024-01-01T00:00:00Z")])
    lines = ingest_jobs.spread_for_parse(archive.read_lines_in_order(spark, [path]), 1)
    text = plan_text(ingest_jobs.classify_archive_lines(lines))
    assert "Exchange hashpartitioning(file_name" in text
    assert text.count("parseJson") == 1
