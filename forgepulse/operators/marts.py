"""The four marts built on the staging view.

Every mart is keyed by date first, so each can be refreshed one date at a
time. Aggregations are plain ``groupBy(...).agg(...)``: Spark runs them as a
map-side partial aggregate, a shuffle on the keys and a final aggregate, so a
hot repository or bot only adds rows to the partial stage, never to one task.
Exact distinct counts are kept exact (``count_distinct``): Spark shuffles them
on the grouping keys plus the counted value, which also spreads a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions import calendar, repos, scores

PUSH, PULL_REQUEST, ISSUE_COMMENT, WATCH, FORK = (
    "PushEvent", "PullRequestEvent", "IssueCommentEvent", "WatchEvent", "ForkEvent")


def _count_when(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


# --------------------------------------------------------------------------
# daily_stats: per date and event type


def daily_type_metrics(stg: DataFrame) -> DataFrame:
    """Twelve measures per date and event type."""
    hour, dow = F.col("event_hour"), F.col("day_of_week")
    return (stg.groupBy(F.col("event_date").alias("stats_date"), "event_type").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("actor_login").alias("unique_actors"),
        F.count_distinct("repo_name").alias("unique_repos"),
        F.count_distinct("repo_owner_parsed").alias("unique_owners"),
        F.min("created_at").alias("first_event_at"),
        F.max("created_at").alias("last_event_at"),
        _count_when(calendar.is_business_hour(hour)).alias("business_hours_events"),
        _count_when(~calendar.is_business_hour(hour)).alias("off_hours_events"),
        _count_when(calendar.is_weekend(dow)).alias("weekend_events"),
        _count_when(~calendar.is_weekend(dow)).alias("weekday_events"),
        _count_when(F.col("public")).alias("public_events"),
        _count_when(~F.col("public")).alias("private_events"),
    ))


def daily_distinct_totals(stg: DataFrame) -> DataFrame:
    """Distinct actors and repositories per date, the only whole-day figures
    that cannot be summed from the per-type rows."""
    return stg.groupBy(F.col("event_date").alias("stats_date")).agg(
        F.count_distinct("actor_login").alias("total_unique_actors"),
        F.count_distinct("repo_name").alias("total_unique_repos"),
    )


def with_day_sums(by_type: DataFrame) -> DataFrame:
    """Adds the day's events and its number of event types to each type row.

    The window runs over the aggregated per-type rows, a handful per date.
    """
    day = Window.partitionBy("stats_date")
    return by_type.select(
        "*", F.sum("total_events").over(day).alias("total_daily_events"),
        F.count("event_type").over(day).alias("event_type_diversity"))


def join_daily_totals(by_type: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the whole-day figures to every event-type row of the day.

    ``totals`` has one row per date. No broadcast hint is given: adaptive
    execution measures the aggregated side at run time and broadcasts it when
    it is small, and falls back to a sort-merge join when it is not.
    """
    return by_type.join(totals, "stats_date", "inner")


def daily_stats(stg: DataFrame) -> DataFrame:
    """The daily activity mart, 22 columns.

    Two passes over staging: one per date and type, and one for the distinct
    actors and repositories of each whole day; the day's event count and its
    number of event types are summed from the per-type rows.
    """
    joined = join_daily_totals(with_day_sums(daily_type_metrics(stg)), daily_distinct_totals(stg))
    return joined.select(
        "stats_date", "event_type", "total_events", "unique_actors", "unique_repos",
        "unique_owners", "first_event_at", "last_event_at", "business_hours_events",
        "off_hours_events", "weekend_events", "weekday_events", "public_events",
        "private_events", "total_daily_events", "total_unique_actors",
        "total_unique_repos", "event_type_diversity",
        F.try_divide(F.col("total_events").cast("double"), F.col("total_daily_events")).alias("event_type_share"),
        F.try_divide(F.col("unique_actors").cast("double"), F.col("total_unique_actors")).alias("actor_concentration"),
        F.try_divide(F.col("business_hours_events").cast("double"), F.col("total_events")).alias("business_hours_ratio"),
        F.try_divide(F.col("weekend_events").cast("double"), F.col("total_events")).alias("weekend_ratio"),
    )


# --------------------------------------------------------------------------
# repo_health: per repository and date


def repo_events(stg: DataFrame) -> DataFrame:
    """Staged rows that have a short repository name."""
    return stg.where(F.col("repo_name_parsed").isNotNull())


def repo_daily_activity(stg: DataFrame) -> DataFrame:
    """Events and distinct contributors per date, repository and event type."""
    return (repo_events(stg)
            .groupBy(F.col("event_date").alias("snapshot_date"),
                     F.col("repo_owner_parsed").alias("repo_owner"),
                     F.col("repo_name_parsed").alias("repo_name"),
                     "event_type")
            .agg(F.count(F.lit(1)).alias("daily_events"),
                 F.count_distinct("actor_login").alias("daily_contributors"))
            .select("snapshot_date", "repo_owner", "repo_name", "event_type",
                    repos.full_name(F.col("repo_owner"), F.col("repo_name")).alias("repo_full_name"),
                    "daily_events", "daily_contributors"))


def _events_of(kind: str) -> Column:
    return F.sum(F.when(F.col("event_type") == kind, F.col("daily_events")).otherwise(F.lit(0)))


def repo_rollup(activity: DataFrame) -> DataFrame:
    """One row per date and repository from the per-type activity."""
    return activity.groupBy("snapshot_date", "repo_owner", "repo_name", "repo_full_name").agg(
        F.sum("daily_events").alias("total_events"),
        _events_of(PUSH).alias("push_events"),
        _events_of(PULL_REQUEST).alias("pr_events"),
        _events_of(ISSUE_COMMENT).alias("comment_events"),
        _events_of(WATCH).alias("watch_events"),
        _events_of(FORK).alias("fork_events"),
        F.sum("daily_contributors").alias("total_contributor_activity"),
        F.avg("daily_events").alias("avg_daily_events"),
        F.stddev_samp("daily_events").alias("event_volatility"),
        F.max("daily_events").alias("peak_daily_events"),
    )


def repo_health(stg: DataFrame) -> DataFrame:
    """The repository health mart, 20 columns."""
    rolled = repo_rollup(repo_daily_activity(stg))
    activity = scores.activity_score(F.col("total_events"))
    diversity = scores.diversity_score(F.col("push_events"), F.col("pr_events"),
                                       F.col("comment_events"), F.col("watch_events"),
                                       F.col("fork_events"))
    consistency = scores.consistency_score(F.col("event_volatility"), F.col("avg_daily_events"))
    scored = rolled.select(
        "*",
        activity.alias("activity_score"),
        diversity.alias("diversity_score"),
        consistency.alias("consistency_score"),
    )
    overall = scores.overall_health_score(F.col("activity_score"), F.col("diversity_score"),
                                          F.col("consistency_score"))
    return scored.withColumn("overall_health_score", overall).select(
        "snapshot_date", "repo_owner", "repo_name", "repo_full_name", "total_events",
        "push_events", "pr_events", "comment_events", "watch_events", "fork_events",
        "total_contributor_activity",
        (F.col("push_events") > 0).cast("long").alias("days_with_pushes"),
        "avg_daily_events", "event_volatility", "peak_daily_events",
        "activity_score", "diversity_score", "consistency_score", "overall_health_score",
        scores.health_status(F.col("overall_health_score")).alias("health_status"),
    )


DAYS_PER_WEEK = 7


def repo_health_weekly(stg: DataFrame) -> DataFrame:
    """Repository health over Sunday-start weeks, 20 columns.

    The scores are those of ``repo_health`` over the week's seven days, so
    consistency compares days, not event types. Days without rows count as 0:
    mean and deviation follow from the sums and squares of the other days.
    """
    repo = ["week_start", "repo_owner", "repo_name"]
    weekly = repo_events(stg).select(F.col("event_week").alias("week_start"), F.col("repo_owner_parsed").alias("repo_owner"),
                                     F.col("repo_name_parsed").alias("repo_name"), "event_date", "event_type", "actor_login")
    kinds = {"push_events": PUSH, "pr_events": PULL_REQUEST, "comment_events": ISSUE_COMMENT, "watch_events": WATCH, "fork_events": FORK}
    days = weekly.groupBy(*repo, "event_date").agg(
        F.count(F.lit(1)).alias("events"), *[_count_when(F.col("event_type") == kind).alias(name) for name, kind in kinds.items()])
    n, total, squares = F.lit(float(DAYS_PER_WEEK)), F.sum("events").cast("double"), F.sum(F.col("events") * F.col("events")).cast("double")
    by_week = days.groupBy(*repo).agg(
        F.sum("events").alias("total_events"), *[F.sum(name).alias(name) for name in kinds],
        F.count_if(F.col("push_events") > 0).alias("days_with_pushes"),
        (total / n).alias("avg_daily_events"),
        # n * squares - total * total is exact in doubles up to 2**53.
        F.sqrt((n * squares - total * total) / (n * (n - 1))).alias("event_volatility"),
        F.max("events").alias("peak_daily_events"))
    people = weekly.groupBy(*repo).agg(F.count_distinct("actor_login").alias("unique_contributors"))
    scored = by_week.join(people, repo).select(
        "*", scores.activity_score(F.col("total_events")).alias("activity_score"),
        scores.diversity_score(*[F.col(name) for name in kinds]).alias("diversity_score"),
        scores.consistency_score(F.col("event_volatility"), F.col("avg_daily_events")).alias("consistency_score"))
    overall = scores.overall_health_score(*[F.col(f"{part}_score") for part in ("activity", "diversity", "consistency")])
    return scored.withColumn("overall_health_score", overall).select(
        *repo, repos.full_name(F.col("repo_owner"), F.col("repo_name")).alias("repo_full_name"), "total_events", *kinds,
        "unique_contributors", "days_with_pushes", "avg_daily_events", "event_volatility", "peak_daily_events",
        "activity_score", "diversity_score", "consistency_score", "overall_health_score",
        scores.health_status(F.col("overall_health_score")).alias("health_status"))


# --------------------------------------------------------------------------
# ai_agent_stats: per date and AI agent family


def ai_events(stg: DataFrame) -> DataFrame:
    """AI agent rows, seven columns, with ``event_date`` as ``stats_date``."""
    return stg.where(F.col("is_ai_agent")).select(
        F.col("event_date").alias("stats_date"), "actor_type", "actor_login",
        "repo_name", "event_type", "created_at", "is_ai_agent")


def ai_agent_stats(stg: DataFrame) -> DataFrame:
    """The AI agent mart, 13 columns."""
    kind = F.col("event_type")
    return (ai_events(stg).groupBy("stats_date", "actor_type").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("actor_login").alias("unique_agents"),
        F.count_distinct("repo_name").alias("repos_touched"),
        _count_when(kind == PUSH).alias("push_events"),
        _count_when(kind == PULL_REQUEST).alias("pr_events"),
        _count_when(kind == ISSUE_COMMENT).alias("comment_events"),
        _count_when(kind == WATCH).alias("star_events"),
        _count_when(kind == FORK).alias("fork_events"),
        F.avg(calendar.utc_hour(F.col("created_at"))).alias("avg_activity_hour"),
    ).select(
        "*",
        F.try_divide(F.col("push_events").cast("double"), F.col("total_events")).alias("push_ratio"),
        F.try_divide(F.col("pr_events").cast("double"), F.col("total_events")).alias("pr_ratio"),
    ))


# --------------------------------------------------------------------------
# ai_ratio_timeline: per date

# Actor types that get their own count column, in column order.
TIMELINE_TYPE_COLUMNS = [
    ("copilot_events", "Copilot"),
    ("claude_events", "Claude"),
    ("cursor_events", "Cursor"),
    ("coderabbit_events", "CodeRabbit"),
    ("lovable_events", "Lovable"),
    ("dependabot_events", "Dependabot"),
    ("cicd_events", "CI/CD Bot"),
    ("other_bot_events", "Other Bot"),
    ("human_only_events", "Human"),
]


def actor_type_counts(stg: DataFrame) -> DataFrame:
    """Per date: all rows, AI rows, other rows and the selected type counts."""
    ai = F.col("is_ai_agent")
    return stg.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        _count_when(ai).alias("ai_events"),
        _count_when(~ai).alias("human_events"),
        *[_count_when(F.col("actor_type") == label).alias(name)
          for name, label in TIMELINE_TYPE_COLUMNS],
    )


def ai_ratio_timeline(stg: DataFrame) -> DataFrame:
    """The AI share timeline, 14 columns, ordered by date."""
    counts = actor_type_counts(stg)
    pct = F.round(F.try_divide(F.col("ai_events").cast("double"), F.col("total_events")) * 100.0, 2)
    return counts.select(
        "event_date", "total_events", "ai_events", "human_events",
        pct.alias("ai_percentage"),
        *[name for name, _ in TIMELINE_TYPE_COLUMNS],
    ).orderBy("event_date")
