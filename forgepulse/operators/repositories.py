"""What happened in a repository: its pull requests, and people before and after AI agents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.sources.tables import DateLike, date_lit

PULL_REQUEST, REVIEW = "PullRequestEvent", "PullRequestReviewEvent"


def pull_request_history(stg: DataFrame) -> DataFrame:
    """One row per pull request: opening, closing, merge and its reviews.

    Events whose payload has no whole number for the pull request are left
    out. Repeated rows and row order change nothing; what never happened is
    null or 0.
    """
    is_review = F.col("event_type") == REVIEW
    payload = F.try_parse_json("payload")
    number = F.when(is_review, F.try_variant_get(F.col("_payload"), "$.pull_request.number", "variant")).otherwise(
        F.try_variant_get(F.col("_payload"), "$.number", "variant"))
    found = (stg.where(F.col("event_type").isin(PULL_REQUEST, REVIEW))
             .select("repo_name", "event_id", "actor_login", "actor_type", "is_ai_agent", "created_at",
                     is_review.alias("is_review"), payload.alias("_payload"), "event_type")
             .withColumn("_number", number)
             .where(F.schema_of_variant("_number") == "BIGINT")
             .withColumn("pr_number", F.try_variant_get(F.col("_number"), "$", "bigint"))
             .withColumn("action", F.when(~is_review, F.try_variant_get(F.col("_payload"), "$.action", "string")))
             .withColumn("merged", F.try_variant_get(F.col("_payload"), "$.pull_request.merged", "boolean")))
    opened, closed = F.col("action") == "opened", F.col("action") == "closed"
    review = F.col("is_review")
    reviews = lambda by_ai: F.count_distinct(F.when(review & (F.col("is_ai_agent") == by_ai), F.col("event_id")))
    return found.groupBy("repo_name", "pr_number").agg(
        F.min(F.when(opened, F.struct("created_at", "actor_login", "actor_type"))).alias("opening"),
        F.max(F.when(closed, F.col("created_at"))).alias("closed_at"),
        F.min(F.when(closed & F.col("merged"), F.col("created_at"))).alias("merged_at"),
        reviews(True).alias("ai_reviews"), reviews(False).alias("other_reviews"),
        F.min(F.when(review, F.col("created_at"))).alias("first_review_at"),
    ).select("repo_name", "pr_number", F.col("opening.created_at").alias("opened_at"),
             F.col("opening.actor_login").alias("opened_by"), F.col("opening.actor_type").alias("author_type"),
             "closed_at", "merged_at", "ai_reviews", "other_reviews", "first_review_at")


def ai_adoption_effect(stg: DataFrame, start: DateLike, end: DateLike, days: int = 30) -> DataFrame:
    """Human activity in the ``days`` before and after a repository's first AI event.

    The first AI date itself is in neither window. ``start`` and ``end`` bound
    the dates that the table covers and only decide ``fully_covered``.
    """
    valid = stg.where("is_valid_repo")
    first = valid.where("is_ai_agent").groupBy("repo_name").agg(F.min("event_date").alias("first_ai_date"))
    people = (valid.where(F.col("actor_type") == "Human").groupBy("repo_name", "event_date", "actor_login")
              .agg(F.count(F.lit(1)).alias("events")))
    offset = F.date_diff("event_date", "first_ai_date")
    before, after = offset.between(-days, -1), offset.between(1, days)
    events = lambda window: F.coalesce(F.sum(F.when(window, F.col("events"))), F.lit(0)).cast("long")
    covered = ((F.date_sub("first_ai_date", days) >= date_lit(start)) & (F.date_add("first_ai_date", days) <= date_lit(end)))
    return (first.join(people, "repo_name", "left").groupBy("repo_name", "first_ai_date").agg(
        events(before).alias("human_events_before"), events(after).alias("human_events_after"),
        F.count_distinct(F.when(before, F.col("actor_login"))).alias("humans_before"),
        F.count_distinct(F.when(after, F.col("actor_login"))).alias("humans_after"))
        .withColumn("fully_covered", covered))
