"""Approximate statistics and the learned actor classifier over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import actor_model, estimates
from forgepulse.plans import models
from forgepulse.plans.dashboards import DEFAULT_AS_OF
from forgepulse.sources.tables import DateLike, read_table


def approx_daily_unique_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: sketched distinct actor logins and repository names."""
    return estimates.approx_daily_unique_actors(models.staged(spark, tables_dir))


def approx_top_repos(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                     days: int = 30, k: int = 20) -> DataFrame:
    """The most active repositories of the window from one bounded-memory sketch."""
    return estimates.approx_top_repos(models.staged(spark, tables_dir), as_of, days, k)


def learned_bot_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A label and a confidence for every non-empty login, learned from hand labels."""
    features = actor_model.login_features(models.events(spark, tables_dir)).cache()
    labels = read_table(spark, tables_dir, "login_labels")
    model = actor_model.fit(features, labels)
    return actor_model.predict(model, features)


def learned_bot_detector_quality(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated accuracy and per-label recall of the learned classifier."""
    features = actor_model.login_features(models.events(spark, tables_dir)).cache()
    labels = read_table(spark, tables_dir, "login_labels")
    return actor_model.cross_validate(features, labels, folds)


def actor_rule_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins where the learned classifier and the fixed login rules disagree,
    busiest first, for reviewing the rule lists."""
    events = models.events(spark, tables_dir)
    predictions = learned_bot_detector(spark, tables_dir)
    return actor_model.rule_disagreements(predictions, events)
