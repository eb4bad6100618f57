"""Publishing all dashboard tiles of a day together."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import dashboards as dash
from forgepulse.operators import marts, staging
from forgepulse.schemas import STAGED_COLUMNS
from forgepulse.session import new_work_folder
from forgepulse.sources import sinks
from forgepulse.sources.tables import DateLike, as_date

# Rows that one CSV file of a tile holds.
ROWS_PER_FILE = 1_000_000
POINTER = "current.json"


def dashboard_tiles(events: DataFrame, as_of: DateLike) -> dict[str, Callable[[], DataFrame]]:
    """Every tile of both dashboards, from one copy of the staged events and the marts on it."""
    spark = events.sparkSession
    work = new_work_folder(spark, "dashboards")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    # Payloads are the bulk of the events and no tile reads them.
    stg = kept(staging.staged_events(events).select(*[c for c in STAGED_COLUMNS if c != "payload"]), "staged_events")
    daily, health, agents, timeline = (kept(build(stg), build.__name__) for build in (
        marts.daily_stats, marts.repo_health, marts.ai_agent_stats, marts.ai_ratio_timeline))
    return {
        "ai_scorecards": lambda: dash.ai_scorecards(agents, daily, as_of),
        "agent_distribution": lambda: dash.agent_distribution(agents, as_of),
        "agent_timeline": lambda: dash.agent_timeline(agents, as_of),
        "top_ai_repos": lambda: dash.top_ai_repos(stg, as_of),
        "ai_adoption": lambda: dash.ai_adoption(timeline),
        "ai_vs_human": lambda: dash.ai_vs_human(timeline, as_of),
        "agent_event_mix": lambda: dash.agent_event_mix(agents, as_of),
        "agent_hour_heatmap": lambda: dash.agent_hour_heatmap(stg, as_of),
        "actor_type_share": lambda: dash.actor_type_share(stg, as_of),
        "event_type_distribution": lambda: dash.event_type_distribution(daily, as_of),
        "top_repos_by_health": lambda: dash.top_repos_by_health(health, as_of),
        "top_contributors": lambda: dash.top_contributors(stg, as_of),
        "daily_activity_trend": lambda: dash.daily_activity_trend(daily, as_of),
        "weekday_hour_heatmap": lambda: dash.weekday_hour_heatmap(stg, as_of),
        "weekday_vs_weekend": lambda: dash.weekday_vs_weekend(daily, as_of),
        "health_trend": lambda: dash.health_trend(health, as_of),
        "filter_options": lambda: dash.filter_options(daily, health, agents),
    }


def publish_dashboards(events: DataFrame, folder: str, as_of: DateLike) -> DataFrame:
    """Write every tile as CSV with a header below ``folder``; rows per tile.

    All tiles show the same state of the events. Each run has a folder of its
    own; ``current.json`` names the latest complete one and changes at once, so
    a reader never mixes the tiles of two runs.
    """
    spark = events.sparkSession
    run = f"{as_date(as_of).isoformat()}-{uuid.uuid4().hex[:8]}"
    work = new_work_folder(spark, "tiles")
    counts = []
    for name, build in dashboard_tiles(events, as_of).items():
        tile = build()
        tile.write.parquet(f"{work}/{name}")
        ready = spark.read.schema(tile.schema).parquet(f"{work}/{name}")
        rows = ready.count()
        sinks.export_csv(ready.coalesce(1 + rows // ROWS_PER_FILE), f"{folder}/{run}/{name}")
        counts.append((name, rows))
    sinks.Storage(spark).write_text(f"{folder}/{POINTER}", json.dumps({"as_of": as_date(as_of).isoformat(), "folder": run}))
    return spark.createDataFrame(counts, "tile string, row_count bigint")


def published_tile(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A tile of the latest complete run."""
    run = json.loads(sinks.Storage(spark).read_text(f"{folder}/{POINTER}"))["folder"]
    return sinks.read_csv(spark, f"{folder}/{run}/{name}", schema)
