"""Influence of repositories in the network of the people who work in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions import actors
from forgepulse.session import new_work_folder

# Share of a node's weight that its neighbours pass on; the rest is spread evenly.
PASSED_ON = 0.85


def _written(rows: DataFrame, name: str) -> DataFrame:
    """The rows stored and read back, so that no step repeats those before it."""
    folder = new_work_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def contributions(stg: DataFrame) -> DataFrame:
    """Each person with each repository they acted in, and the number of links of both."""
    links = (stg.where(F.col("is_valid_actor") & F.col("is_valid_repo") & (F.col("actor_type") == actors.HUMAN_TYPE))
             .select("actor_login", "repo_name").distinct())
    links = _written(links, "contributions")
    for side, name in (("actor_login", "repos"), ("repo_name", "contributors")):
        links = links.join(links.groupBy(side).agg(F.count(F.lit(1)).alias(name)), side)
    return _written(links, "contributions")


def repo_influence(stg: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Scores repositories by the weight that contributors pass on to them.

    Every person and every repository shares 85 % of its score evenly among its
    neighbours and all start with an equal part of the rest. Columns: repo_name,
    contributors and influence. All scores, people's included, add up to 1.

    Each round passes scores from repositories to people and back. Rounds are
    combined by Chebyshev's method, which needs about ten instead of forty. They
    end when no score changes by more than ``tolerance`` of itself. Sums are
    formed in part before each shuffle, so a repository with very many people
    costs no task more than its share; the links of such a repository are split
    by adaptive execution.
    """
    links = contributions(stg)
    repos = links.select("repo_name", "contributors").distinct()
    nodes = repos.count() + links.select("actor_login").distinct().count()
    if not nodes:
        return repos.withColumn("influence", F.lit(0.0))
    even = (1 - PASSED_ON) / nodes
    scores = _written(repos.select("repo_name", F.lit(1.0 / nodes).alias("score"), F.lit(0.0).alias("previous")), "influence")
    reach = PASSED_ON**2
    step, spread, weight = 2 / (2 - reach), reach / (2 - reach), 1.0
    while True:
        people = (links.join(scores, "repo_name").groupBy("actor_login")
                  .agg((even + PASSED_ON * F.sum(F.col("score") / F.col("contributors"))).alias("person_score")))
        passed = (links.join(people, "actor_login").groupBy("repo_name")
                  .agg((even + PASSED_ON * F.sum(F.col("person_score") / F.col("repos"))).alias("passed")))
        change = F.col("passed") - F.col("score")
        mixed = weight * (step * change + F.col("score") - F.col("previous")) + F.col("previous") if weight != 1 else F.col("score") + step * change
        rounds = _written(scores.join(passed, "repo_name").select(
            "repo_name", mixed.alias("score"), F.col("score").alias("previous"), F.abs(change / F.col("passed")).alias("change")), "influence")
        weight = 1 / (1 - spread**2 / 2) if weight == 1 else 1 / (1 - spread**2 * weight / 4)
        scores = rounds.drop("change")
        if rounds.agg(F.max("change")).first()[0] <= tolerance:
            return repos.join(scores, "repo_name").select("repo_name", "contributors", F.col("score").alias("influence"))
