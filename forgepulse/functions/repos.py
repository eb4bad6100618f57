"""Repository name parts.

Two rules exist. At ingest, the owner is the text before the first ``/`` and
``''`` when there is none. In staging, the owner is segment 0 of the name
split on ``/`` (the whole name without a ``/``) and the short name is
segment 1, NULL when there is no ``/``; later segments are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ingest_owner(repo_name: Column) -> Column:
    """Text before the first ``/``, ``''`` without one."""
    return F.when(repo_name.contains("/"), F.substring_index(repo_name, "/", 1)).otherwise(F.lit(""))


def owner_segment(repo_name: Column) -> Column:
    """Segment 0: the name up to its first ``/``, or all of it."""
    return F.substring_index(repo_name, "/", 1)


def name_segment(repo_name: Column) -> Column:
    """Segment 1: text between the first and second ``/``; NULL without ``/``."""
    first_two = F.substring_index(repo_name, "/", 2)
    return F.when(repo_name.contains("/"), F.substring_index(first_two, "/", -1))


def full_name(owner: Column, name: Column) -> Column:
    """``owner/name``; NULL when either part is NULL."""
    return F.concat(owner, F.lit("/"), name)
