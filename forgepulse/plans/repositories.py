"""Repository queries over the event table of a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import dashboards, marts, repositories
from forgepulse.plans import models
from forgepulse.sources.tables import DateLike


def pull_request_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who opened each pull request, when it was merged, and who reviewed it."""
    return repositories.pull_request_history(models.staged(spark, tables_dir))


def ai_adoption_effect(spark: SparkSession, tables_dir: str, start: DateLike = dt.date(2024, 1, 1),
                       end: DateLike = dt.date(2024, 3, 31), days: int = 30) -> DataFrame:
    """Human activity around the first AI event of each repository that agents reached."""
    return repositories.ai_adoption_effect(models.staged(spark, tables_dir), start, end, days)


def filtered_repo_health(spark: SparkSession, tables_dir: str, start: DateLike = dt.date(2024, 3, 1),
                         end: DateLike = dt.date(2024, 3, 31), owners: tuple[str, ...] = (),
                         statuses: tuple[str, ...] = ("At Risk", "Critical")) -> DataFrame:
    """Repository health rows of the chosen dates, owners and statuses."""
    return dashboards.apply_health_controls(marts.repo_health(models.staged(spark, tables_dir)), start, end,
                                            owners, statuses)
