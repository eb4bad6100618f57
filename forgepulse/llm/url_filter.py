"""Allow and block rules on web addresses, matched by a sorted sweep.

A rule names a host and a path beginning, and fits the host, its subdomains
and every path that begins so. With the host's labels reversed
(``com.example.``) the hosts that a rule fits form one interval of the sorted
order. Addresses are sorted once across the cluster; each task then walks its
range together with the sorted rules and keeps a stack of the nested rules
whose interval is open. No address is compared with a rule outside its stack.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Rules that one sweep holds in memory; longer lists take several sweeps over
# the same sorted rows.
RULES_PER_SWEEP = 200_000


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def start(self) -> str:
        """Where the interval of fitting reversed hosts starts."""
        return ".".join(reversed(self.host.split("."))) + "."


def url_host(url: Column) -> Column:
    """Host after the first ``://``, in lower case; empty for null or other texts."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path from the end of the host to the query or fragment; empty for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class _Sweep:
    """Walks sorted addresses and sorted rules side by side."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._next = 0
        self._open: list[Rule] = []

    def longest(self, key: str, path: str) -> Rule | None:
        """The longest open rule whose path fits; keys must come in sorted order."""
        while self._next < len(self._rules) and self._rules[self._next].start <= key:
            rule = self._rules[self._next]
            self._close(rule.start)
            self._open.append(rule)
            self._next += 1
        self._close(key)
        fitting = [r for r in self._open if path.startswith(r.path)]
        return max(fitting, key=_length, default=None)

    def _close(self, key: str) -> None:
        while self._open and not key.startswith(self._open[-1].start):
            self._open.pop()


def _length(rule: Rule) -> tuple[int, int]:
    return len(rule.host) + len(rule.path), len(rule.host)


def judge_urls(urls: DataFrame, rules: Iterable[Rule], otherwise: str = ALLOW) -> DataFrame:
    """The verdict on each row's ``url``: columns page_id, host, path, rule, verdict.

    The longest fitting rule (host and path together) wins and is returned as
    text; rules of one host and path must agree. Without a fitting rule,
    ``rule`` is null and the verdict is ``otherwise``. Every input row gives one
    row, repeated and null ones too; other columns are ignored.
    """
    unique: dict[tuple[str, str], Rule] = {}
    for rule in map(Rule._make, rules):
        if unique.setdefault((rule.host, rule.path), rule) != rule:
            raise ValueError(f"two verdicts for {rule.host}{rule.path}")
    blocks = list(batched(sorted(unique.values(), key=lambda r: (r.start, r.path)), RULES_PER_SWEEP))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweeps = [_Sweep(block) for block in blocks]
        for rows in batches:
            found = []
            for key, path in zip(rows["key"].to_pylist(), rows["path"].to_pylist()):
                fitting = [r for r in (s.longest(key, path) for s in sweeps) if r]
                found.append(max(fitting, key=_length, default=None))
            yield pa.RecordBatch.from_arrays(
                [rows["page_id"], rows["host"], rows["path"],
                 pa.array([r and r.host + r.path for r in found], pa.string()),
                 pa.array([r.verdict if r else otherwise for r in found], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    host = url_host(F.col("url"))
    page_type = urls.schema["page_id"].dataType.simpleString()
    return (urls.select("page_id", host.alias("host"), url_path(F.col("url")).alias("path"))
            .withColumn("key", F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")))
            .repartitionByRange("key", "path", "page_id").sortWithinPartitions("key", "path")
            .mapInArrow(judged, f"page_id {page_type}, host string, path string, rule string, verdict string"))
