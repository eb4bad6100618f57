"""Dashboard queries over the staging view and the marts.

Each function takes the model it reads and the dashboard window. Windows are
``date >= as_of - days`` with no upper bound, as the dashboards define them,
and ``as_of`` is always an argument so results do not depend on the clock.

Scalars that must sit next to every row (a period average, a grand total) come
from a global aggregate, which has exactly one row, joined back through a
broadcast on a constant key; no window without a partition key ever pulls a
whole result into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions import scores
from forgepulse.sources.tables import DateLike, date_lit, last_n_days

HOURS = list(range(24))


def hour_column(h: int) -> str:
    return f"h{h:02d}"


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row DataFrame to every row of ``df``.

    ``one_row`` must come from a global aggregate, so it has exactly one row
    and broadcasting it is always safe.
    """
    key = "__one_row_key"
    return (df.withColumn(key, F.lit(0))
              .join(F.broadcast(one_row.withColumn(key, F.lit(0))), key, "inner")
              .drop(key))


def top_k(df: DataFrame, measure: str, k: int, tie_break: str) -> DataFrame:
    """The ``k`` rows with the largest measure, ties by ``tie_break`` ascending.

    Planned as a bounded top-k (TakeOrderedAndProject): every task keeps only
    its best ``k`` rows before anything moves.
    """
    return df.orderBy(F.col(measure).desc(), F.col(tie_break).asc()).limit(k)


def hour_heatmap(df: DataFrame, key: str, hour: str = "event_hour") -> DataFrame:
    """One row per key with 24 hourly counts h00..h23, zero where empty.

    A single hash aggregate with 24 conditional counts, so empty cells are 0
    rather than the NULLs a pivot would give.
    """
    return df.groupBy(key).agg(*[
        F.count_if(F.coalesce(F.col(hour) == h, F.lit(False))).alias(hour_column(h))
        for h in HOURS
    ])


def share_of_total(df: DataFrame, measure: str, name: str = "share") -> DataFrame:
    """Each row's share of the grand total of ``measure``.

    ``df`` is an aggregated result; the total is a one-row global aggregate
    joined back by broadcast, so no window gathers the rows in one task.
    """
    total = df.agg(F.sum(measure).alias("__total"))
    return with_scalar(df, total).select(
        *df.columns, F.try_divide(F.col(measure).cast("double"), F.col("__total")).alias(name))


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """A few rows; sorted first when an order is given, so the rows are stable."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def moving_average(df: DataFrame, keys: list[str], date_col: str, measure: str,
                   days: int = 7) -> Column:
    """Mean of ``measure`` over the series' rows in the trailing ``days`` dates.

    Missing dates are absent rows, not zeros.
    """
    w = (Window.partitionBy(*keys)
         .orderBy(F.unix_date(F.col(date_col)))
         .rangeBetween(-(days - 1), 0))
    return F.avg(F.col(measure)).over(w)


# --------------------------------------------------------------------------
# General activity


def top_repos_by_health(repo_health: DataFrame, as_of: DateLike, days: int = 30,
                        k: int = 10) -> DataFrame:
    """The ``k`` busiest repositories by full name, events split by daily status."""
    window = last_n_days(repo_health, "snapshot_date", days, as_of)
    busiest = top_k(window.groupBy("repo_full_name").agg(F.sum("total_events").alias("_events")),
                    "_events", k, "repo_full_name").select("repo_full_name")
    # ``busiest`` has at most k rows, so the semi join broadcasts it.
    chosen = window.join(F.broadcast(busiest), "repo_full_name", "left_semi")
    return chosen.groupBy("repo_full_name", "health_status").agg(
        F.sum("total_events").alias("total_events"))


def top_contributors(stg: DataFrame, as_of: DateLike, days: int = 30, k: int = 20) -> DataFrame:
    """The ``k`` logins with most events in the window, bots included."""
    counts = last_n_days(stg, "event_date", days, as_of).groupBy("actor_login").agg(
        F.count(F.lit(1)).alias("total_events"))
    return top_k(counts, "total_events", k, "actor_login")


def daily_activity_trend(daily_stats: DataFrame, as_of: DateLike, days: int = 90) -> DataFrame:
    """Per date and event type, with the mean daily volume of the period."""
    window = last_n_days(daily_stats, "stats_date", days, as_of)
    per_date = window.groupBy("stats_date").agg(F.first("total_daily_events").alias("_day_total"))
    average = per_date.agg(F.avg("_day_total").alias("period_average"))
    rows = window.select("stats_date", "event_type", "total_events", "total_daily_events")
    return with_scalar(rows, average)


def weekday_hour_heatmap(stg: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Events by UTC weekday (1 Sunday) and hour."""
    return hour_heatmap(last_n_days(stg, "event_date", days, as_of), "day_of_week")


def weekday_vs_weekend(daily_stats: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Weekday and weekend totals and the percentage difference."""
    sums = last_n_days(daily_stats, "stats_date", days, as_of).agg(
        F.sum("weekday_events").alias("weekday_events"),
        F.sum("weekend_events").alias("weekend_events"))
    we = F.col("weekend_events")
    pct = F.when(we != 0, (F.col("weekday_events") - we).cast("double") / we * 100.0)
    return sums.select("weekday_events", "weekend_events", pct.alias("pct_difference"))


def health_trend(repo_health: DataFrame, as_of: DateLike, days: int = 90) -> DataFrame:
    """Repositories and mean health score per date and status."""
    return last_n_days(repo_health, "snapshot_date", days, as_of).groupBy(
        "snapshot_date", "health_status").agg(
        F.count(F.lit(1)).alias("repos"),
        F.avg("overall_health_score").alias("avg_health_score"))


def event_type_distribution(daily_stats: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Events per event type in the window, largest first."""
    return (last_n_days(daily_stats, "stats_date", days, as_of)
            .groupBy("event_type").agg(F.sum("total_events").alias("total_events"))
            .orderBy(F.col("total_events").desc(), F.col("event_type").asc()))


def filter_options(daily_stats: DataFrame, repo_health: DataFrame,
                   agent_stats: DataFrame) -> DataFrame:
    """The values of the dashboard's dropdown controls."""
    spark = daily_stats.sparkSession

    def values(df: DataFrame, column: str, control: str) -> DataFrame:
        return (df.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
                  .distinct().select(F.lit(control).alias("control"), "value"))

    statuses = spark.createDataFrame([("health_status", s) for s in scores.HEALTH_STATUSES],
                                     "control string, value string")
    return (values(daily_stats, "event_type", "event_type")
            .unionByName(values(repo_health, "repo_owner", "repo_owner"))
            .unionByName(values(agent_stats, "actor_type", "actor_type"))
            .unionByName(statuses))


def apply_controls(stg: DataFrame, start: DateLike, end: DateLike,
                   actor_types: list[str] | None = None, repos: list[str] | None = None,
                   event_types: list[str] | None = None,
                   owners: list[str] | None = None) -> DataFrame:
    """The dashboard's global controls; an empty list means no filter."""
    df = stg.where(F.col("event_date").between(date_lit(start), date_lit(end)))
    for column, chosen in (("actor_type", actor_types), ("repo_name", repos),
                           ("event_type", event_types), ("repo_owner_parsed", owners)):
        if chosen:
            df = df.where(F.col(column).isin(list(chosen)))
    return df


def apply_health_controls(repo_health: DataFrame, start: DateLike, end: DateLike,
                          owners: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    """The controls of the repository health tiles; an empty list means no filter.

    The result has all columns of ``repo_health`` and can be passed on to
    ``top_repos_by_health`` and ``health_trend``.
    """
    df = repo_health.where(F.col("snapshot_date").between(date_lit(start), date_lit(end)))
    for column, chosen in (("repo_owner", owners), ("health_status", statuses)):
        if chosen:
            df = df.where(F.col(column).isin(list(chosen)))
    return df


# --------------------------------------------------------------------------
# AI agents


def blend_ai_ratio(agent_stats: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Per date: AI events over all events, from the two marts.

    Each side is summed to one row per date first, so the join is one-to-one;
    the AI side is left-joined to the totals and a date without AI rows has 0.
    """
    ai = agent_stats.groupBy("stats_date").agg(F.sum("total_events").alias("ai_events"))
    total = daily_stats.groupBy("stats_date").agg(F.sum("total_events").alias("total_events"))
    joined = total.join(ai, "stats_date", "left").select(
        "stats_date", F.coalesce(F.col("ai_events"), F.lit(0)).cast("long").alias("ai_events"),
        "total_events")
    return joined.withColumn(
        "ai_ratio", F.try_divide(F.col("ai_events").cast("double"), F.col("total_events")))


def ai_scorecards(agent_stats: DataFrame, daily_stats: DataFrame, as_of: DateLike,
                  days: int = 30) -> DataFrame:
    """One row: AI events, families seen, repo-family-days and the AI share."""
    ai = last_n_days(agent_stats, "stats_date", days, as_of).agg(
        F.coalesce(F.sum("total_events"), F.lit(0)).cast("long").alias("ai_events"),
        F.count_distinct("actor_type").alias("ai_agent_types"),
        F.coalesce(F.sum("repos_touched"), F.lit(0)).cast("long").alias("repos_touched"))
    total = last_n_days(daily_stats, "stats_date", days, as_of).agg(
        F.sum("total_events").alias("total_events"))
    joined = with_scalar(ai, total)
    return joined.select("ai_events", "ai_agent_types", "repos_touched", "total_events",
                         F.try_divide(F.col("ai_events").cast("double"),
                                      F.col("total_events")).alias("ai_ratio"))


def agent_distribution(agent_stats: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Per family: summed events, agent logins and repos touched, busiest first."""
    return (last_n_days(agent_stats, "stats_date", days, as_of).groupBy("actor_type").agg(
        F.sum("total_events").alias("total_events"),
        F.sum("unique_agents").alias("unique_agents"),
        F.sum("repos_touched").alias("repos_touched"))
        .orderBy(F.col("total_events").desc(), F.col("actor_type").asc()))


def agent_timeline(agent_stats: DataFrame, as_of: DateLike, days: int = 30,
                   smoothing_days: int = 7) -> DataFrame:
    """Daily events per family with a trailing moving average.

    The average also sees the rows just before the window, so the scan starts
    ``smoothing_days - 1`` dates earlier; that bound is still pushed into the
    partition filter.
    """
    lead_in = last_n_days(agent_stats, "stats_date", days + smoothing_days - 1, as_of)
    smoothed = lead_in.select(
        "stats_date", "actor_type", "total_events",
        moving_average(lead_in, ["actor_type"], "stats_date", "total_events",
                       smoothing_days).alias("moving_avg_7d"))
    return last_n_days(smoothed, "stats_date", days, as_of)


def top_ai_repos(stg: DataFrame, as_of: DateLike, days: int = 30, k: int = 20) -> DataFrame:
    """Repositories with most AI agent events, with distinct agent logins."""
    counts = (last_n_days(stg, "event_date", days, as_of).where(F.col("is_ai_agent"))
              .groupBy("repo_name").agg(F.count(F.lit(1)).alias("ai_events"),
                                        F.count_distinct("actor_login").alias("unique_agents")))
    return top_k(counts, "ai_events", k, "repo_name")


# A constant reference line on the adoption chart, in percent.
ADOPTION_BASELINE_PERCENT = 20.0


def ai_adoption(timeline: DataFrame) -> DataFrame:
    """Daily AI percentage and selected counts against a constant baseline."""
    return timeline.select(
        "event_date", "ai_percentage", "ai_events", "human_events", "copilot_events",
        "claude_events", "cicd_events",
        F.lit(ADOPTION_BASELINE_PERCENT).alias("baseline_percentage"),
    ).orderBy("event_date")


def weekly_ai_share(stg: DataFrame) -> DataFrame:
    """Per Sunday-start week: all events, AI events, other events and the AI percentage."""
    counts = stg.groupBy("event_week").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("is_ai_agent")).alias("ai_events"),
        F.count_if(~F.col("is_ai_agent")).alias("human_events"),
        F.count_distinct(F.when(F.col("is_ai_agent"), F.col("actor_login"))).alias("ai_logins"))
    pct = F.round(F.try_divide(F.col("ai_events").cast("double"), F.col("total_events")) * 100.0, 2)
    return counts.select("event_week", "total_events", "ai_events", "human_events",
                         pct.alias("ai_percentage"), "ai_logins").orderBy("event_week")


def agent_repo_reach(stg: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Per AI family: distinct repositories touched in the window and their
    share of all repositories active in the window.

    Unlike the score cards' summed repo-family-days, a repository counts once.
    """
    window = last_n_days(stg, "event_date", days, as_of)
    reach = (window.where(F.col("is_ai_agent")).groupBy("actor_type")
             .agg(F.count_distinct("repo_name").alias("repos_touched")))
    active = window.agg(F.count_distinct("repo_name").alias("active_repos"))
    share = F.try_divide(F.col("repos_touched").cast("double"), F.col("active_repos"))
    return (with_scalar(reach, active)
            .select("actor_type", "repos_touched", "active_repos", share.alias("reach_share"))
            .orderBy(F.col("repos_touched").desc(), F.col("actor_type").asc()))


def contributor_retention(stg: DataFrame) -> DataFrame:
    """Per Sunday-start week and actor kind (ai_agent, bot, human): active
    logins and those also active the week before.

    The join is an equi-join of distinct (login, week) rows with the same rows
    shifted by one week, so it grows with active logins, never with events.
    """
    kind = (F.when(F.col("is_ai_agent"), F.lit("ai_agent"))
            .when(F.col("actor_type") != "Human", F.lit("bot")).otherwise(F.lit("human")))
    active = stg.select("event_week", "actor_login", kind.alias("actor_kind")).distinct()
    previous = active.select(F.date_add("event_week", 7).alias("event_week"), "actor_login",
                             F.lit(True).alias("_was_active"))
    joined = active.join(previous, ["event_week", "actor_login"], "left")
    return (joined.groupBy("event_week", "actor_kind").agg(
                F.count(F.lit(1)).alias("active_logins"),
                F.count_if(F.coalesce(F.col("_was_active"), F.lit(False))).alias("returning_logins"))
            .orderBy("event_week", "actor_kind"))


def monthly_agent_adoption(stg: DataFrame) -> DataFrame:
    """Per calendar month and AI agent family: events, distinct agent logins and
    distinct repositories, by month."""
    return (stg.where(F.col("is_ai_agent"))
               .groupBy("event_month", "actor_type").agg(
                   F.count(F.lit(1)).alias("ai_events"),
                   F.count_distinct("actor_login").alias("agent_logins"),
                   F.count_distinct("repo_name").alias("repos_touched"))
               .orderBy("event_month", "actor_type"))


def ai_vs_human(timeline: DataFrame, as_of: DateLike, days: int = 7) -> DataFrame:
    """AI and non-AI events in the window and the AI share in percent."""
    sums = last_n_days(timeline, "event_date", days, as_of).agg(
        F.sum("ai_events").alias("ai_events"),
        F.sum("human_events").alias("human_events"),
        F.sum("total_events").alias("_total"))
    ratio = F.round(F.try_divide(F.col("ai_events") * 100.0, F.col("_total")), 2)
    return sums.select("ai_events", "human_events", ratio.alias("ai_ratio"))


def agent_event_mix(agent_stats: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Per family: pushes, PRs, comments and stars, and each one's share of the four."""
    kinds = ["push", "pr", "comment", "star"]
    sums = last_n_days(agent_stats, "stats_date", days, as_of).groupBy("actor_type").agg(
        *[F.sum(f"{k}_events").alias(f"{k}_events") for k in kinds])
    four = sum(F.col(f"{k}_events") for k in kinds)
    return sums.select(
        "actor_type", *[f"{k}_events" for k in kinds],
        *[F.try_divide(F.col(f"{k}_events").cast("double"), four).alias(f"{k}_share")
          for k in kinds])


def agent_hour_heatmap(stg: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """AI agent events by family and UTC hour."""
    ai = last_n_days(stg, "event_date", days, as_of).where(F.col("is_ai_agent"))
    return hour_heatmap(ai, "actor_type")


def actor_type_share(stg: DataFrame, as_of: DateLike, days: int = 7) -> DataFrame:
    """Events per actor type and each type's percentage, busiest first."""
    counts = (last_n_days(stg, "event_date", days, as_of)
              .groupBy("actor_type").agg(F.count(F.lit(1)).alias("events")))
    # At most twelve rows, one per label, so the total is cheap to take from them.
    total = counts.agg(F.sum("events").alias("_all"))
    share = F.round(F.try_divide(F.col("events") * 100.0, F.col("_all")), 2)
    return (with_scalar(counts, total)
            .select("actor_type", "events", share.alias("percentage"))
            .orderBy(F.col("events").desc(), F.col("actor_type").asc()))

