"""Passages that repeat the same few words over and over, found in texts of any length.

A run is a stretch of consecutive words in which words one period apart are
equal, that no neighbouring word extends, and that holds at least four periods
and six words. Its period is the smallest one. "no no no no no no" is a run of
period 1.

Periods are searched by octave: from 2**k to just under 2**(k + 1). For each
octave the words are cut into overlapping tiles around boundaries 2**(k + 1)
words apart, so every run of the octave holds a boundary in its first part.
The Z-values of a tile's boundary, the number of words that agree on both of
its sides with those one period later, give the run around it. Periods that
fail at the boundary's first two words, nearly all, cost one comparison.

Texts of up to TILE_WORDS words are solved where they are read. Longer ones are
cut into tiles that Spark deals out over the cluster; the fragments found are
shuffled by text and period and stitched where they overlap by a period.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.llm.tables import written
from forgepulse.llm.text_arrays import SpanHashes, TextBlock, text_blocks

MIN_PERIODS = 4
MIN_WORDS = 6
TILE_WORDS = 1 << 16

RUN_LIST = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))

_PRIMES = (2147483647, 2147483629)
_CODES = np.random.default_rng(20240613).integers(1 << 20, 1 << 30, 2)


class WordSums:
    """Tells whether two stretches of words are equal, for many pairs at once."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self._powers, self._sums = [], []
        for prime, base in zip(_PRIMES, _CODES):
            powers = np.ones(1, np.int64)
            step = int(base)
            while len(powers) <= len(codes):
                powers = np.concatenate((powers, powers * step % prime))
                step = step * step % prime
            values = (codes % np.uint64(prime)).astype(np.int64) * powers[:len(codes)] % prime
            self._powers.append(powers)
            self._sums.append(np.concatenate((np.zeros(1, np.int64), np.cumsum(values) % prime)))

    def equal(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the ``n`` words from ``a`` are those from ``b``, where ``a <= b``."""
        same = np.ones(len(a), bool)
        for prime, powers, sums in zip(_PRIMES, self._powers, self._sums):
            first = (sums[a + n] - sums[a]) % prime * powers[b - a] % prime
            same &= first == (sums[b + n] - sums[b]) % prime
        return same

    def agreeing(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on (or before them), up to ``limit``."""
        low, high = np.zeros(len(a), np.int64), limit.copy()
        while (open_ := low < high).any():
            middle = np.where(open_, (low + high + 1) // 2, low)
            shift = middle if back else 0
            same = self.equal(a - shift, b - shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _smallest(words: WordSums, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether no divisor of its period is a period of a stretch too."""
    keep = np.ones(len(period), bool)
    for d in range(1, int(np.sqrt(period.max(initial=0))) + 1):
        at = np.flatnonzero(keep & (period % d == 0) & (period > 1))
        for part in (np.full(len(at), d), period[at] // d):
            shorter = part < period[at]
            a, q = start[at][shorter], part[shorter]
            keep[at[shorter]] &= ~words.equal(a, a + q, end[at][shorter] - a - q)
    return keep


def fragments(codes: np.ndarray, owner: np.ndarray, cut: tuple[bool, bool] = (False, False),
              octaves: tuple[int, int] = (0, 63)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs in some texts back to back: first word, word after the last, and period.

    ``owner`` numbers the text of each word. ``cut`` tells whether the words
    before the first and after the last are elsewhere; a run that reaches such
    an edge is given from a length of 2.5 periods on.
    """
    n = len(codes)
    found = []
    first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if n else np.zeros(0, np.int64)
    bounds = np.append(first, n)
    longest = int(np.diff(bounds).max(initial=0))
    text = np.searchsorted(bounds, np.arange(n), "right") - 1
    words = WordSums(codes)
    for k in range(octaves[0], octaves[1] + 1):
        low, step = 1 << k, 2 << k
        if (5 * low if any(cut) else MIN_PERIODS * low) > longest:
            break
        rows = np.concatenate((codes, np.zeros(-n % step, np.uint64))).reshape(-1, step)
        row, column = np.nonzero(rows[:, low:] == rows[:, :1])
        at, period = row * step, column + low
        near = at + period + 1 < n
        at, period = at[near], period[near]
        near = (text[at] == text[at + period + 1]) & (codes[at + 1] == codes[at + period + 1])
        at, period = at[near], period[near]
        begin, end = bounds[text[at]], bounds[text[at] + 1]
        after = words.agreeing(at, at + period, end - at - period)
        near = after > low
        at, period, begin, after = at[near], period[near], begin[near], after[near]
        before = words.agreeing(at, at + period, at - begin, back=True)
        runs = np.unique(np.stack((at - before, at + period + after, period), axis=1), axis=0)
        start, end, period = runs.T
        open_ = (cut[0] & (start == 0)) | (cut[1] & (end == n))
        enough = np.where(open_, 5 * low, np.maximum(MIN_WORDS, MIN_PERIODS * period))
        runs = runs[end - start >= enough]
        found.append(runs[_smallest(words, *runs.T)])
    return tuple(np.concatenate(found).T) if found else (np.zeros(0, np.int64),) * 3


def _word_codes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, owner = block.words()
    return SpanHashes(block.data).of(starts, ends), owner


def _run_lists(start, end, period, owner_starts, n_texts, text) -> pa.Array:
    """Runs as one list of (start, length, period) per text, by start and period."""
    order = np.lexsort((period, start))
    start, end, period, text = start[order], end[order], period[order], text[order]
    bounds = np.searchsorted(text, np.arange(n_texts + 1))
    values = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - owner_starts[text], end - start, period)],
                                        ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _runs_in_place(tile_words: int):
    """Runs of each text; null for a text of more than ``tile_words`` words."""

    @F.arrow_udf(RUN_LIST)
    def runs(texts: pa.Array) -> pa.Array:
        lists = []
        for block in text_blocks(texts):
            codes, owner = _word_codes(block)
            counts = np.bincount(owner, minlength=block.n_texts)
            long = counts > tile_words
            mine = ~long[owner]
            codes, owner = codes[mine], owner[mine]
            start, end, period = fragments(codes, owner)
            bounds = np.searchsorted(owner, np.arange(block.n_texts))
            made = _run_lists(start, end, period, bounds, block.n_texts, owner[start])
            lists.append(pa.array([None if gone else made[i].as_py() for i, gone in enumerate(long)], made.type) if long.any() else made)
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.struct(
            [(name, pa.int64()) for name in ("start", "length", "period")])))

    # Otherwise filters on the result would move below this call and repeat it.
    return runs.asNondeterministic()


def tiles_of(n_words: int, tile_words: int) -> list[tuple[int, int, int, int]]:
    """Overlapping tiles of a long text: first word, end, first and last octave.

    Short periods share tiles of ``tile_words`` words. Each longer octave has
    tiles 64 times its shortest period, and neighbours share a quarter.
    """
    out = []
    shared = max(0, (tile_words // 64).bit_length() - 1)
    octave = 0
    while MIN_PERIODS << octave <= n_words:
        last = max(octave, shared)
        size = max(tile_words, 64 << last)
        step = size - size // 4
        for at in range(0, max(1, n_words - size // 4), step):
            out.append((at, min(n_words, at + size), octave, last))
        octave = last + 1
    return out


TILE = "struct<first:bigint,before:boolean,after:boolean,low:int,high:int,words:binary>"


def _tiles(tile_words: int):
    """The tiles of each text, with the hashes of their words."""

    @F.arrow_udf(f"array<{TILE}>")
    def tiles(texts: pa.Array) -> pa.Array:
        rows = []
        for block in text_blocks(texts, 1):
            codes, _ = _word_codes(block)
            rows.append([{"first": a, "before": a > 0, "after": b < len(codes), "low": low, "high": high,
                          "words": codes[a:b].tobytes()} for a, b, low, high in tiles_of(len(codes), tile_words)])
        return pa.array(rows, pa.list_(pa.struct([("first", pa.int64()), ("before", pa.bool_()), ("after", pa.bool_()),
                                                  ("low", pa.int32()), ("high", pa.int32()), ("words", pa.binary())])))

    return tiles


@F.arrow_udf(RUN_LIST)
def _runs_of_tile(tiles: pa.Array) -> pa.Array:
    lists = []
    for tile in tiles:
        tile = tile.as_py()
        codes = np.frombuffer(tile["words"], np.uint64)
        start, end, period = fragments(codes, np.zeros(len(codes), np.int64), (tile["before"], tile["after"]), (tile["low"], tile["high"]))
        lists.append(_run_lists(start, end, period, np.array([-tile["first"]]), 1, np.zeros(len(start), np.int64)))
    return pa.concat_arrays(lists)


def stitched(found: DataFrame) -> DataFrame:
    """Whole runs from fragments: columns row, start, length and period.

    Fragments of one text and period belong to one run if they share at least a
    period of words; two different runs never do.
    """
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = (found.withColumn("fresh", F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int"))
              .withColumn("run", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    length = F.max("end") - F.min("start")
    return (joined.groupBy("row", "period", "run").agg(F.min("start").alias("start"), length.alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period")))
            .select("row", "start", "length", "period"))


@F.arrow_udf(T.StringType())
def collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The words of each text joined by one space, with one period left of each run."""
    parts = []
    at = 0
    for block in text_blocks(texts):
        starts, ends, owner = block.words()
        first = np.searchsorted(owner, np.arange(block.n_texts))
        mine = runs.slice(at, block.n_texts)
        at += block.n_texts
        of = np.repeat(np.arange(block.n_texts), np.diff(mine.offsets.to_numpy()))
        start, length, period = (mine.flatten().field(i).to_numpy() for i in range(3))
        dropped = np.zeros(len(starts) + 1, np.int64)
        np.add.at(dropped, first[of] + start + period, 1)
        np.add.at(dropped, first[of] + start + length, -1)
        keep = np.cumsum(dropped[:-1]) == 0
        starts, ends, owner = starts[keep], ends[keep], owner[keep]
        # A space goes before each word but the first of a text, in the place of
        # the white space that is there.
        spaced = np.concatenate(([False], owner[1:] == owner[:-1])) if len(owner) else np.zeros(0, bool)
        data = block.data.copy()
        data[starts[spaced] - 1] = 0x20
        edges = np.zeros(len(data) + 1, np.int8)
        edges[starts - spaced] += 1
        np.subtract.at(edges, ends, 1)
        used = np.cumsum(edges[:-1]) > 0
        bounds = np.concatenate((np.zeros(1, np.int64), np.cumsum(used)))[block.bounds]
        parts.append(pa.Array.from_buffers(pa.large_string(), block.n_texts, [
            None, pa.py_buffer(bounds.astype(np.int64).tobytes()), pa.py_buffer(data[used].tobytes())]))
    return pa.concat_arrays(parts).cast(pa.string()) if parts else pa.array([], pa.string())


def collapse_runs(documents: DataFrame, text: str = "text", tile_words: int = TILE_WORDS) -> DataFrame:
    """Finds the runs of every text and leaves one period of each.

    Returns the documents with all their columns and two more, which replace
    any of the same names: ``runs``, an array of (start, length, period) in
    words by start and period, and ``collapsed``, the remaining words joined
    by one space. A word goes if any run holds it after its first period.

    Words are separated by ASCII white space and compared exactly. Null, empty
    and blank texts have no runs and an empty ``collapsed``. Repeated rows and
    null ids do not matter: each row gives one row. ``tile_words`` only says
    which texts are shared out over the cluster.
    """
    names = [c for c in documents.columns if c not in ("runs", "collapsed")]
    packed = documents.select(F.struct(*names).alias("document"), F.col(text).alias("text"))
    solved = packed.withColumn("found", _runs_in_place(tile_words)(F.col("text")))
    plain = solved.where(F.size("found") == 0).select("document", "text", F.col("found").alias("runs"))

    # Rows are numbered once they are written, so that a repeated task agrees.
    repeating = written(solved.where(F.col("found").isNull() | (F.size("found") > 0))
                        .withColumn("row", F.monotonically_increasing_id()), "repeating-texts")
    whole = repeating.where(F.col("found").isNotNull()).select("row", F.inline("found"))
    tiles = (repeating.where(F.col("found").isNull()).select("row", F.explode(_tiles(tile_words)(F.col("text"))).alias("tile"))
             .repartition("row", "tile.first", "tile.low"))
    parts = tiles.select("row", F.explode(_runs_of_tile(F.col("tile"))).alias("run")).select("row", "run.*")
    runs = stitched(whole.unionByName(parts).withColumn("end", F.col("start") + F.col("length")))
    by_row = runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    rest = repeating.join(by_row, "row", "left").select(
        "document", "text", F.coalesce("runs", F.array().cast(RUN_LIST)).alias("runs"))
    return plain.unionByName(rest).select("document.*", "runs", collapsed(F.col("text"), F.col("runs")).alias("collapsed"))
