"""The staging view over the event table.

Staging keeps every row with a date and a non-empty event id (repeats and
invalid actors or repositories stay), adds parsed repository parts, UTC
calendar fields, validity flags and the actor classification. It is a single
projection and filter, so it never shuffles and fuses into the scan stage of
whatever is built on top of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions import actors, calendar, repos
from forgepulse.schemas import STAGED_COLUMNS


def present(c: Column) -> Column:
    """Neither NULL nor ``''``; never NULL itself."""
    return F.coalesce(c != "", F.lit(False))


def classify_actor_columns(df: DataFrame, login: str = "actor_login") -> DataFrame:
    """Adds ``is_ai_agent`` and ``actor_type`` from the login rules."""
    return (df.withColumn("is_ai_agent", actors.is_ai_agent(F.col(login)))
              .withColumn("actor_type", actors.actor_type(F.col(login))))


def classify_actors(events: DataFrame) -> DataFrame:
    """One row per distinct login with its label and AI flag."""
    logins = events.select("actor_login").distinct()
    return logins.select(
        "actor_login",
        actors.actor_type(F.col("actor_login")).alias("actor_type"),
        actors.is_ai_agent(F.col("actor_login")).alias("is_ai_agent"),
    )


def valid_events(df: DataFrame) -> DataFrame:
    """Rows with a date and a non-empty event id."""
    return df.where(F.col("event_date").isNotNull() & present(F.col("event_id")))


def staged_events(events: DataFrame) -> DataFrame:
    """The 22-column staging view."""
    login, repo = F.col("actor_login"), F.col("repo_name")
    event_date, created_at = F.col("event_date"), F.col("created_at")
    return valid_events(events).select(
        "event_id", "event_type", "actor_login",
        F.lower(login).alias("actor_login_lower"),
        "repo_name", "repo_owner",
        repos.owner_segment(repo).alias("repo_owner_parsed"),
        repos.name_segment(repo).alias("repo_name_parsed"),
        "created_at", "event_date",
        calendar.week_start_sunday(event_date).alias("event_week"),
        calendar.month_start(event_date).alias("event_month"),
        calendar.utc_hour(created_at).alias("event_hour"),
        calendar.utc_day_of_week(created_at).alias("day_of_week"),
        "payload", "public", "loaded_at",
        present(F.col("event_id")).alias("is_valid_event"),
        present(login).alias("is_valid_actor"),
        present(repo).alias("is_valid_repo"),
        actors.is_ai_agent(login).alias("is_ai_agent"),
        actors.actor_type(login).alias("actor_type"),
    ).select(*STAGED_COLUMNS)
