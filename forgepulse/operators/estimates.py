"""Approximate statistics in one bounded-memory pass.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge map-side, so a day with a hot bot or repository costs the same as any
other. The most active repositories use a frequent-items sketch
(``approx_top_k``), whose memory is fixed by the number of tracked items, not
by the number of repositories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.sources.tables import DateLike, last_n_days

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01

# Items tracked by the frequent-items sketch; the count error is a few
# parts in this many of the rows counted.
TRACKED_ITEMS = 10_000


def approx_daily_unique_actors(stg: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per date: estimated distinct actor logins and repository names."""
    return stg.groupBy("event_date").agg(
        F.approx_count_distinct("actor_login", rsd).cast("double").alias("approx_unique_actors"),
        F.approx_count_distinct("repo_name", rsd).cast("double").alias("approx_unique_repos"))


def approx_top_repos(stg: DataFrame, as_of: DateLike, days: int = 30, k: int = 20,
                     tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The ``k`` most active repositories of the window, from one sketch."""
    window = last_n_days(stg, "event_date", days, as_of)
    top = window.agg(F.expr(f"approx_top_k(repo_name, {int(k)}, {int(tracked)})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
               .select(F.col("t.item").alias("repo_name"),
                       F.col("t.count").cast("double").alias("approx_events")))
