"""Rule-based quality filter whose cutoffs carry a bound on false rejections.

Fixed base rules drop texts that are too short or mostly repeat themselves.
Beyond them, learned rules compare statistics with cutoffs. All rules of a
stratum are tested together, as one rule that rejects what any of them rejects:
first with one lenient cutoff, then step by step with more and stricter ones, in
an order that the good texts have no part in. A step only counts if these prove,
by an exact binomial bound, that it rejects few of them, and the first step
without proof ends the test. Such a fixed sequence needs no correction for
its number of steps; only the strata share the allowed doubt (Bonferroni), so
the guarantee holds for all of them at once. A stratum with too few good
examples to prove anything gets no learned rule.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.text_arrays import IS_SPACE, SpanHashes, text_blocks, windows

REPEAT_WINDOW = 8
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
STATISTICS_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in STATISTICS) + ">"


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item whether it occurs again in its text, and whether it occurred before."""
    order = np.lexsort((np.arange(len(hashes)), hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again, before = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    again[order[:-1]] = same
    before[order[1:]] = same
    return again, before


def text_statistics(texts: pa.Array) -> pa.Array:
    """The statistics of each text, over the whole text; null counts as empty."""
    parts = []
    for block in text_blocks(texts):
        spaces = IS_SPACE[block.data]
        spans = SpanHashes(block.data)
        starts, ends, owner = block.words()
        count = lambda owners: np.bincount(owners, minlength=block.n_texts)

        # Lines that hold a word and equal an earlier line of the text.
        line_start, line_end, line_owner = block.pieces(block.data == 10)
        words_before = np.searchsorted(starts, line_start)
        full = np.searchsorted(starts, line_end) > words_before
        line_owner = line_owner[full]
        _, seen = _repeats(spans.of(line_start[full], line_end[full]), line_owner)

        # Words inside any window that occurs at least twice in the text.
        hashes, first = windows(spans.of(starts, ends), owner, REPEAT_WINDOW)
        again, before = _repeats(hashes, owner[first])
        covered = np.zeros(len(starts) + 1, np.int64)
        repeated = first[again | before]
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + REPEAT_WINDOW, -1)

        letters = (block.data >= 65) & (block.data <= 90)
        parts.append([
            count(owner),
            block.per_text(~spaces & ((block.data & 0xC0) != 0x80)),
            block.per_text(IS_SYMBOL[block.data]),
            count(line_owner[seen]),
            count(owner[np.cumsum(covered[:-1]) > 0]),
            block.per_text(letters),
        ])
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[]] * len(STATISTICS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], STATISTICS)


def statistics(text: Column) -> Column:
    """``text_statistics`` of a text column, as one struct column."""

    @F.arrow_udf(STATISTICS_TYPE)
    def measured(texts: pa.Array) -> pa.Array:
        return text_statistics(texts)

    return measured(text)


def base_failed() -> Column:
    """True for texts under 20 words or with over 30 % of words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Rule:
    """Rejects texts whose statistic, times ``scale``, exceeds a cutoff per ``unit``."""

    statistic: str
    unit: str
    scale: int
    cutoffs: tuple[int, ...]

    def exceeds(self, cutoff: Column | int) -> Column:
        return self.scale * F.col(self.statistic) > cutoff * F.col(self.unit)


# Statistics per hundred words or hundred characters, from strict to lenient.
RULES = (
    Rule("n_symbols", "n_words", 100, (1, 2, 3, 5, 8, 12, 20, 30, 50, 80)),
    Rule("word_chars", "n_words", 100, (600, 700, 800, 1000, 1200, 1500, 2000)),
    Rule("n_dup_lines", "n_words", 1000, (2, 5, 10, 20, 40)),
    Rule("n_repeat_words", "n_words", 100, (2, 5, 10, 15, 20, 25)),
    Rule("n_capitals", "word_chars", 100, (8, 12, 16, 20, 30, 40, 60)),
)


def risk_is_bounded(rejected: int, total: int, risk: float, doubt: float) -> bool:
    """Whether ``rejected`` of ``total`` proves a rejection rate of at most ``risk``.

    Exact one-sided binomial bound: with a rate of ``risk``, seeing so few
    rejections has a probability of at most ``doubt``.
    """
    log_term = lambda k: (math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
                          + k * math.log(risk) + (total - k) * math.log1p(-risk))
    if rejected >= risk * total:
        return False
    return math.fsum(math.exp(log_term(k)) for k in range(rejected + 1)) <= doubt


def steps(n_bad: dict[tuple[Rule, int], int]) -> list[dict[Rule, int]]:
    """Cutoffs from lenient to strict; each step adds a rule or tightens one.

    ``n_bad`` tells how many bad texts each cutoff rejects. The next step is
    the one that rejects most beyond the rule's last cutoff; cutoffs that add
    nothing are left out.
    """
    found: list[dict[Rule, int]] = [{}]
    while True:
        last = found[-1]
        more = []
        for rule in RULES:
            before = n_bad[rule, last[rule]] if rule in last else 0
            cutoff = next((c for c in reversed(rule.cutoffs) if n_bad[rule, c] > before), None)
            if cutoff is not None:
                more.append((n_bad[rule, cutoff] - before, rule, cutoff))
        if not more:
            return found[1:]
        _, rule, cutoff = max(more, key=lambda m: m[0])
        found.append(last | {rule: cutoff})


def rejected(cutoffs: dict[Rule, int]) -> Column:
    """True for texts that exceed any of the cutoffs."""
    return reduce(Column.__or__, [rule.exceeds(cutoff) for rule, cutoff in cutoffs.items()], F.lit(False))


def select_cutoffs(labelled: DataFrame, risk: float = 0.02, doubt: float = 0.05) -> dict[str, dict[Rule, int]]:
    """The cutoffs of each stratum, from labelled text statistics.

    ``labelled`` has the statistics, ``stratum`` and ``quality`` (1 good, 0
    bad); rows with another quality are ignored. Only counts per stratum reach
    Spark's driver. With a probability of at least 1 - ``doubt``, the learned
    rules of every stratum together reject at most a share of ``risk`` of its
    good texts. Among the proven steps, the one whose rejected bad texts
    outnumber the good ones most is taken, the most lenient of equals, and none
    where they do not.
    """
    good, bad = F.col("quality") == 1, F.col("quality") == 0
    labelled = labelled.where(~base_failed())
    single = [(rule, cutoff) for rule in RULES for cutoff in rule.cutoffs]
    n_bad = labelled.agg(*[F.count_if(bad & rule.exceeds(cutoff)) for rule, cutoff in single]).first()
    tried = steps(dict(zip(single, n_bad)))
    counts = labelled.groupBy("stratum").agg(
        F.count_if(good).alias("n_good"),
        *[F.count_if(good & rejected(cutoffs)).alias(f"good_{i}") for i, cutoffs in enumerate(tried)],
        *[F.count_if(bad & rejected(cutoffs)).alias(f"bad_{i}") for i, cutoffs in enumerate(tried)],
    ).collect()
    chosen = {}
    for row in counts:
        best: tuple[int, dict[Rule, int]] = (0, {})
        for i, cutoffs in enumerate(tried):
            if not risk_is_bounded(row[f"good_{i}"], row["n_good"], risk, doubt / len(counts)):
                break
            gain = row[f"bad_{i}"] - row[f"good_{i}"]
            if gain > best[0]:
                best = (gain, cutoffs)
        chosen[row["stratum"]] = best[1]
    return chosen


def kept(cutoffs: dict[str, dict[Rule, int]]) -> Column:
    """True for texts that pass the base rules and the learned rules of their stratum.

    A stratum without labelled texts has no learned rules.
    """
    failed = base_failed()
    for stratum, rules in cutoffs.items():
        failed |= (F.col("stratum") == stratum) & rejected(rules)
    return ~failed
