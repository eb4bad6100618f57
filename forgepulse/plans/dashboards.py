"""Dashboard queries over the event table of a tables folder.

Each job builds the staging view or the mart it reads from the event table and
applies the dashboard operator. On a cluster the marts published by the model
build can be passed to the operators in ``forgepulse.operators.dashboards``
directly instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators import dashboards as dash
from forgepulse.operators import marts
from forgepulse.plans import models, publish
from forgepulse.plans import sql_statements as rs
from forgepulse.plans.build import read_mart
from forgepulse.session import new_work_folder
from forgepulse.sources.tables import DateLike, lookup_events, table_path

# Dashboards are evaluated as of this date unless told otherwise.
DEFAULT_AS_OF = dt.date(2024, 3, 31)


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.staged(spark, tables_dir)


MART_BUILDERS = {
    "daily_stats": marts.daily_stats,
    "repo_health": marts.repo_health,
    "ai_agent_stats": marts.ai_agent_stats,
}


def _mart(spark: SparkSession, tables_dir: str, name: str, marts_folder: str | None) -> DataFrame:
    """A mart, read from the tables the model build published under
    ``marts_folder`` (scans pruned to the window's dates), or else built from
    the event table."""
    if marts_folder:
        return read_mart(spark, marts_folder, name)
    return MART_BUILDERS[name](_staged(spark, tables_dir))


def _daily_activity(spark: SparkSession, tables_dir: str, marts_folder: str | None) -> DataFrame:
    """The published daily activity mart, or else its figures per event type and
    their sums per day, which need no second pass for whole-day distinct counts."""
    if marts_folder:
        return _mart(spark, tables_dir, "daily_stats", marts_folder)
    by_type = marts.daily_type_metrics(_staged(spark, tables_dir))
    return marts.with_day_sums(by_type.where(F.col("stats_date").isNotNull()))


def publish_dashboards(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                       folder: str | None = None) -> DataFrame:
    """Every tile of both dashboards published together as CSV; rows per tile."""
    return publish.publish_dashboards(models.events(spark, tables_dir), folder or new_work_folder(spark, "published"), as_of)


def top_repos_by_health(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                        days: int = 30, k: int = 10,
                        marts_folder: str | None = None) -> DataFrame:
    """The busiest repositories of the window with their events split by daily health status."""
    repo_health = _mart(spark, tables_dir, "repo_health", marts_folder)
    return dash.top_repos_by_health(repo_health, as_of, days, k)


def top_contributors(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                     days: int = 30, k: int = 20) -> DataFrame:
    """The logins with the most events in the window, bots and agents included."""
    return dash.top_contributors(_staged(spark, tables_dir), as_of, days, k)


TOP_CONTRIBUTORS_SQL = rs.with_staged("""
SELECT actor_login, CAST(count(*) AS BIGINT) AS total_events
FROM staged_events WHERE event_date >= DATE '2024-03-31' - 30
GROUP BY actor_login ORDER BY total_events DESC, actor_login ASC LIMIT 20
""")


def daily_activity_trend(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                         days: int = 90,
                         marts_folder: str | None = None) -> DataFrame:
    """Daily events by event type over the window, with the period's mean daily volume."""
    daily_stats = _daily_activity(spark, tables_dir, marts_folder)
    return dash.daily_activity_trend(daily_stats, as_of, days)


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                         days: int = 30) -> DataFrame:
    """Events by UTC weekday and hour over the window."""
    return dash.weekday_hour_heatmap(_staged(spark, tables_dir), as_of, days)


def _hour_cells(key: str, source: str) -> str:
    cells = ", ".join(
        f"CAST(count_if(event_hour = {h}) AS BIGINT) AS h{h:02d}" for h in range(24))
    return f"SELECT {key}, {cells} FROM {source} GROUP BY {key}"


WEEKDAY_HOUR_HEATMAP_SQL = rs.with_staged(
    _hour_cells("day_of_week", "staged_events WHERE event_date >= DATE '2024-03-31' - 30"))


def weekday_vs_weekend(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                       days: int = 30,
                       marts_folder: str | None = None) -> DataFrame:
    """Weekday and weekend totals over the window and their percentage difference."""
    daily_stats = _daily_activity(spark, tables_dir, marts_folder)
    return dash.weekday_vs_weekend(daily_stats, as_of, days)


def health_trend(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                 days: int = 90,
                 marts_folder: str | None = None) -> DataFrame:
    """Repositories and mean health score per date and health status over the window."""
    repo_health = _mart(spark, tables_dir, "repo_health", marts_folder)
    return dash.health_trend(repo_health, as_of, days)


def event_type_distribution(spark: SparkSession, tables_dir: str,
                            as_of: DateLike = DEFAULT_AS_OF, days: int = 30,
                            marts_folder: str | None = None) -> DataFrame:
    """Total events per event type over the window, largest first."""
    daily_stats = _daily_activity(spark, tables_dir, marts_folder)
    return dash.event_type_distribution(daily_stats, as_of, days)


def filter_options(spark: SparkSession, tables_dir: str,
                   marts_folder: str | None = None) -> DataFrame:
    """The values offered by the dashboard's dropdown controls."""
    if marts_folder:
        names = ("daily_stats", "repo_health", "ai_agent_stats")
        return dash.filter_options(*[_mart(spark, tables_dir, name, marts_folder) for name in names])
    # The marts hold exactly these values, so none has to be built to list them.
    staged = _staged(spark, tables_dir)
    return dash.filter_options(staged.where(F.col("event_date").isNotNull()),
                               marts.repo_events(staged).select(F.col("repo_owner_parsed").alias("repo_owner")),
                               marts.ai_events(staged))


def filtered_dashboard_events(spark: SparkSession, tables_dir: str,
                              start: DateLike = dt.date(2024, 3, 1),
                              end: DateLike = dt.date(2024, 3, 31),
                              actor_types: list[str] | None = None,
                              repos: list[str] | None = None,
                              event_types: list[str] | None = ("PushEvent", "PullRequestEvent"),
                              owners: list[str] | None = ("halcyon-systems",)) -> DataFrame:
    """Staged events under the dashboard's global controls; an empty list means no filter."""
    return dash.apply_controls(_staged(spark, tables_dir), start, end,
                               actor_types=list(actor_types or []), repos=list(repos or []),
                               event_types=list(event_types or []), owners=list(owners or []))


FILTERED_DASHBOARD_EVENTS_SQL = rs.with_staged("""
SELECT * FROM staged_events
WHERE event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
  AND event_type IN ('PushEvent', 'PullRequestEvent')
  AND repo_owner_parsed IN ('halcyon-systems')
""")


def event_lookup(spark: SparkSession, tables_dir: str, start: DateLike | None = dt.date(2024, 3, 25),
                 end: DateLike | None = dt.date(2024, 3, 31),
                 repo_name: str | None = "halcyon-systems/monorepo",
                 actor_login: str | None = "github-actions[bot]",
                 event_type: str | None = None,
                 columns: list[str] | None = ("event_id", "event_type", "created_at", "payload"),
                 ) -> DataFrame:
    """Events between two required dates matching exact key values, only the asked columns."""
    return lookup_events(spark, table_path(tables_dir, models.EVENTS_TABLE), start, end,
                         list(columns) if columns else None, repo_name=repo_name,
                         actor_login=actor_login, event_type=event_type)


EVENT_LOOKUP_SQL = """
SELECT event_id, event_type, created_at, payload FROM loaded_events
WHERE event_date BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
  AND repo_name = 'halcyon-systems/monorepo' AND actor_login = 'github-actions[bot]'
"""


def ai_scorecards(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                  days: int = 30,
                  marts_folder: str | None = None) -> DataFrame:
    """One row of AI score cards over the window: events, families, repo-family-days, share."""
    ai_agent_stats = _mart(spark, tables_dir, "ai_agent_stats", marts_folder)
    return dash.ai_scorecards(ai_agent_stats, _daily_activity(spark, tables_dir, marts_folder), as_of, days)


def agent_distribution(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                       days: int = 30,
                       marts_folder: str | None = None) -> DataFrame:
    """Per AI family over the window: summed events, agent logins and repositories touched."""
    ai_agent_stats = _mart(spark, tables_dir, "ai_agent_stats", marts_folder)
    return dash.agent_distribution(ai_agent_stats, as_of, days)


def agent_timeline(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                   days: int = 30,
                   marts_folder: str | None = None) -> DataFrame:
    """Daily AI events per family over the window with a trailing 7-day mean."""
    ai_agent_stats = _mart(spark, tables_dir, "ai_agent_stats", marts_folder)
    return dash.agent_timeline(ai_agent_stats, as_of, days)


def top_ai_repos(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                 days: int = 30, k: int = 20) -> DataFrame:
    """The repositories with the most AI agent events in the window, with distinct agents."""
    return dash.top_ai_repos(_staged(spark, tables_dir), as_of, days, k)


TOP_AI_REPOS_SQL = rs.with_staged("""
SELECT repo_name, CAST(count(*) AS BIGINT) AS ai_events,
  CAST(count(DISTINCT actor_login) AS BIGINT) AS unique_agents
FROM staged_events WHERE is_ai_agent AND event_date >= DATE '2024-03-31' - 30
GROUP BY repo_name ORDER BY ai_events DESC, repo_name ASC LIMIT 20
""")


def ai_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily AI percentage and selected counts against a constant baseline."""
    return dash.ai_adoption(marts.ai_ratio_timeline(_staged(spark, tables_dir)))


def weekly_ai_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The AI share of activity per Sunday-start week, over the whole table."""
    return dash.weekly_ai_share(_staged(spark, tables_dir))


WEEKLY_AI_SHARE_SQL = rs.with_staged("""
SELECT event_week, CAST(count(*) AS BIGINT) AS total_events,
  CAST(count_if(is_ai_agent) AS BIGINT) AS ai_events,
  CAST(count_if(NOT is_ai_agent) AS BIGINT) AS human_events,
  round(CAST(count_if(is_ai_agent) AS DOUBLE) / nullif(count(*), 0) * 100, 2) AS ai_percentage,
  CAST(count(DISTINCT CASE WHEN is_ai_agent THEN actor_login END) AS BIGINT) AS ai_logins
FROM staged_events GROUP BY event_week ORDER BY event_week
""")


def agent_repo_reach(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                     days: int = 30) -> DataFrame:
    """Distinct repositories each AI family touched in the window, and their share."""
    return dash.agent_repo_reach(_staged(spark, tables_dir), as_of, days)


AGENT_REPO_REACH_SQL = rs.with_staged("""
SELECT actor_type, repos_touched, active_repos,
  CAST(repos_touched AS DOUBLE) / nullif(active_repos, 0) AS reach_share
FROM (SELECT actor_type, CAST(count(DISTINCT repo_name) AS BIGINT) AS repos_touched
      FROM staged_events WHERE is_ai_agent AND event_date >= DATE '2024-03-31' - 30
      GROUP BY actor_type) r,
     (SELECT CAST(count(DISTINCT repo_name) AS BIGINT) AS active_repos
      FROM staged_events WHERE event_date >= DATE '2024-03-31' - 30) a
ORDER BY repos_touched DESC, actor_type ASC
""")


def contributor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and returning logins per week and actor kind, over the whole table."""
    return dash.contributor_retention(_staged(spark, tables_dir))


CONTRIBUTOR_RETENTION_SQL = rs.with_staged("""
SELECT a.event_week, a.actor_kind, CAST(count(*) AS BIGINT) AS active_logins,
  CAST(count(p.actor_login) AS BIGINT) AS returning_logins
FROM active a
LEFT JOIN (SELECT DISTINCT CAST(event_week + 7 AS DATE) AS event_week, actor_login FROM active) p
  ON p.event_week = a.event_week AND p.actor_login = a.actor_login
GROUP BY a.event_week, a.actor_kind ORDER BY a.event_week, a.actor_kind
""", """active AS (SELECT DISTINCT event_week, actor_login,
  CASE WHEN is_ai_agent THEN 'ai_agent' WHEN actor_type <> 'Human' THEN 'bot' ELSE 'human' END AS actor_kind
  FROM staged_events)""")


def monthly_agent_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AI agent activity per month and family, over the whole table."""
    return dash.monthly_agent_adoption(_staged(spark, tables_dir))


MONTHLY_AGENT_ADOPTION_SQL = rs.with_staged("""
SELECT event_month, actor_type, CAST(count(*) AS BIGINT) AS ai_events,
  CAST(count(DISTINCT actor_login) AS BIGINT) AS agent_logins,
  CAST(count(DISTINCT repo_name) AS BIGINT) AS repos_touched
FROM staged_events WHERE is_ai_agent
GROUP BY event_month, actor_type ORDER BY event_month, actor_type
""")


def ai_vs_human(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                days: int = 7) -> DataFrame:
    """AI and other events over the window and the AI share in percent."""
    return dash.ai_vs_human(marts.ai_ratio_timeline(_staged(spark, tables_dir)), as_of, days)


def agent_event_mix(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                    days: int = 30,
                    marts_folder: str | None = None) -> DataFrame:
    """Per AI family: pushes, PRs, comments and stars over the window, and their shares."""
    ai_agent_stats = _mart(spark, tables_dir, "ai_agent_stats", marts_folder)
    return dash.agent_event_mix(ai_agent_stats, as_of, days)


def agent_hour_heatmap(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                       days: int = 30) -> DataFrame:
    """AI agent events by family and UTC hour over the window."""
    return dash.agent_hour_heatmap(_staged(spark, tables_dir), as_of, days)


AGENT_HOUR_HEATMAP_SQL = rs.with_staged(_hour_cells(
    "actor_type", "staged_events WHERE is_ai_agent AND event_date >= DATE '2024-03-31' - 30"))


def actor_type_share(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                     days: int = 7) -> DataFrame:
    """Events per actor type over the window with each type's percentage, busiest first."""
    return dash.actor_type_share(_staged(spark, tables_dir), as_of, days)


ACTOR_TYPE_SHARE_SQL = rs.with_staged("""
SELECT actor_type, CAST(count(*) AS BIGINT) AS events,
  round(count(*) * 100.0::DOUBLE / sum(count(*)) OVER (), 2) AS percentage
FROM staged_events WHERE event_date >= DATE '2024-03-31' - 7
GROUP BY actor_type ORDER BY events DESC, actor_type ASC
""")


def daily_ai_ratio(spark: SparkSession, tables_dir: str, marts_folder: str | None = None) -> DataFrame:
    """AI events over all events per date, blended from the agent and the daily mart."""
    return dash.blend_ai_ratio(_mart(spark, tables_dir, "ai_agent_stats", marts_folder),
                               _daily_activity(spark, tables_dir, marts_folder))


def event_type_shares(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF, days: int = 30,
                      marts_folder: str | None = None) -> DataFrame:
    """Events per event type over the window and each type's share of them all."""
    return dash.share_of_total(event_type_distribution(spark, tables_dir, as_of, days, marts_folder), "total_events")


def event_preview(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    """The first staged events by time and id, for a look at the data."""
    return dash.preview(_staged(spark, tables_dir), rows, ["created_at", "event_id", "loaded_at"])
