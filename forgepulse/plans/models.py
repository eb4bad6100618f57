"""Staging and mart queries over the event table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import marts, staging
from forgepulse.plans import sql_statements as rs
from forgepulse.sources.tables import read_table

EVENTS_TABLE = "loaded_events"


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table of a tables folder."""
    return read_table(spark, tables_dir, EVENTS_TABLE)


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view over the event table of a tables folder."""
    return staging.staged_events(events(spark, tables_dir))


def classify_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct login with its actor type and AI flag."""
    return staging.classify_actors(events(spark, tables_dir))


CLASSIFY_ACTORS_SQL = f"""
SELECT actor_login, {rs.ACTOR_TYPE_CASE} AS actor_type, {rs.IS_AI_AGENT} AS is_ai_agent
FROM (SELECT DISTINCT actor_login FROM loaded_events) logins
"""


def staged_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view."""
    return staged(spark, tables_dir)


STAGED_EVENTS_SQL = rs.with_staged("SELECT * FROM staged_events")


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily activity mart."""
    return marts.daily_stats(staged(spark, tables_dir))


def repo_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository, date and event type: events and distinct contributors."""
    return marts.repo_daily_activity(staged(spark, tables_dir))


def repo_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repository health mart."""
    return marts.repo_health(staged(spark, tables_dir))


def repo_health_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository health per Sunday-start week."""
    return marts.repo_health_weekly(staged(spark, tables_dir))


REPO_HEALTH_WEEKLY_SQL = rs.with_staged("""
SELECT *, CASE WHEN overall_health_score >= 80 THEN 'Healthy' WHEN overall_health_score >= 50 THEN 'Moderate'
    WHEN overall_health_score >= 20 THEN 'At Risk' ELSE 'Critical' END AS health_status
FROM (SELECT *, round(activity_score * 0.4 + diversity_score * 0.3 + consistency_score * 0.3, 2) AS overall_health_score
      FROM (SELECT *, CASE WHEN total_events < 10 THEN 20 WHEN total_events < 50 THEN 40 WHEN total_events < 100 THEN 60
                WHEN total_events < 500 THEN 80 ELSE 100 END AS activity_score,
              CASE WHEN push_events + pr_events + comment_events = 0 THEN 0.0::DOUBLE
                ELSE ((push_events > 0)::INT + (pr_events > 0)::INT + (comment_events > 0)::INT
                      + (watch_events > 0)::INT + (fork_events > 0)::INT) / 5.0::DOUBLE * 100 END AS diversity_score,
              greatest(0, 100 - event_volatility / avg_daily_events * 100) AS consistency_score
            FROM (SELECT week_start, repo_owner, repo_name, repo_owner || '/' || repo_name AS repo_full_name,
                    sum(events) AS total_events, sum(push) AS push_events, sum(pr) AS pr_events, sum(comment) AS comment_events,
                    sum(watch) AS watch_events, sum(fork) AS fork_events, any_value(people) AS unique_contributors,
                    count_if(push > 0) AS days_with_pushes, avg(events) AS avg_daily_events,
                    stddev_samp(events) AS event_volatility, max(events) AS peak_daily_events
                  FROM (SELECT r.*, count(s.event_id) AS events, count_if(s.event_type = 'PushEvent') AS push,
                          count_if(s.event_type = 'PullRequestEvent') AS pr, count_if(s.event_type = 'IssueCommentEvent') AS comment,
                          count_if(s.event_type = 'WatchEvent') AS watch, count_if(s.event_type = 'ForkEvent') AS fork
                        FROM (SELECT * FROM (SELECT event_week AS week_start, repo_owner_parsed AS repo_owner, repo_name_parsed AS repo_name,
                                count(DISTINCT actor_login) AS people FROM staged_events WHERE repo_name_parsed IS NOT NULL GROUP BY ALL) w
                              CROSS JOIN range(7) d(day)) r
                        LEFT JOIN staged_events s ON s.repo_owner_parsed = r.repo_owner AND s.repo_name_parsed = r.repo_name
                          AND s.event_date = r.week_start + CAST(r.day AS INTEGER)
                        GROUP BY ALL) days
                  GROUP BY week_start, repo_owner, repo_name) weeks) scored) rated
""")


def ai_agent_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The AI agent mart."""
    return marts.ai_agent_stats(staged(spark, tables_dir))


def ai_ratio_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily AI share timeline."""
    return marts.ai_ratio_timeline(staged(spark, tables_dir))
