"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

All rows are packed into shards of up to SHARD_ROWS vectors. Each shard is an
inverted multi-index: its vectors are cut in half, each half has a codebook fit
on the shard, and a row lies in the cell of its two nearest codes. Anchors come
in blocks of up to BLOCK_ROWS, and every block is searched in every shard.

The score of an anchor with any row of a cell is at most the sum of two
half-scores, each that of a code plus the code's radius times the length of the
anchor's half. A heap walks over the two sorted lists of half-scores and visits
cells from the highest sum down. It stops once no cell left can change the
result, so results are exact: index and codebooks only save work.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.tables import written

SHARD_ROWS = 1 << 16
BLOCK_ROWS = 1 << 12
# Rows that a cell holds on average, and passes over a shard that fit its codebooks.
CELL_ROWS = 512
FIT_PASSES = 4
# Bytes of anchor blocks that every task may hold at once.
BROADCAST_BYTES = 64 << 20
# Components beyond this count as this, so that scores stay exact.
LARGEST = 1 << 21

PACK = "ids binary, labels binary, vectors binary, n int, dimension int"


def _pack(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> dict:
    return {"ids": [ids.tobytes()], "labels": [labels.tobytes()], "vectors": [vectors.astype(np.int32).tobytes()],
            "n": pa.array([len(ids)], pa.int32()), "dimension": pa.array([vectors.shape[1]], pa.int32())}


def _packed(rows: DataFrame, size: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of vec_id, label and vector packed ``size`` at a time within each partition."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            lists = table["vector"].combine_chunks()
            lengths = np.diff(lists.offsets.to_numpy())
            vectors = np.zeros((len(table), lengths.max()), np.int64)
            vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
            made = _pack(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors)
            for name in extra:
                made[name] = pa.ListArray.from_arrays([0, len(table)], table[name].combine_chunks())
            return pa.RecordBatch.from_pydict(made)

        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= size:
                table = pa.Table.from_batches(held)
                yield out(table.slice(0, size))
                held = table.slice(size).to_batches()
        if sum(map(len, held)):
            yield out(pa.Table.from_batches(held))

    types = PACK + "".join(f", {name} array<array<struct<id:bigint,score:bigint>>>" for name in extra)
    return rows.select("vec_id", "label", "vector", *extra).mapInArrow(pack, types)


def _vectors(pack: dict, dimension: int | None = None) -> np.ndarray:
    found = np.frombuffer(pack["vectors"], np.int32).reshape(pack["n"], pack["dimension"]).astype(np.float64)
    return np.pad(found, ((0, 0), (0, (dimension or pack["dimension"]) - pack["dimension"])))


class Shard:
    """Some rows with their inverted multi-index."""

    def __init__(self, pack: dict, dimension: int):
        vectors = _vectors(pack, dimension)
        self.half = dimension // 2
        codes = max(1, round((len(vectors) / CELL_ROWS) ** 0.5))
        self.centres, self.radii, nearest = zip(*(self._codebook(part, codes) for part in (vectors[:, :self.half], vectors[:, self.half:])))
        cell = nearest[0] * codes + nearest[1]
        order = np.argsort(cell, kind="stable")
        self.codes = codes
        self.bounds = np.searchsorted(cell[order], np.arange(codes * codes + 1))
        self.vectors = vectors[order]
        self.ids = np.frombuffer(pack["ids"], np.int64)[order]
        self.labels = np.frombuffer(pack["labels"], np.int64)[order]

    @staticmethod
    def _codebook(part: np.ndarray, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Centres, the distance of each to its farthest row, and every row's centre."""
        centres = part[np.linspace(0, len(part) - 1, codes).astype(int)].copy()
        for _ in range(FIT_PASSES):
            nearest = np.argmin((centres**2).sum(axis=1) - 2 * part @ centres.T, axis=1)
            counts = np.bincount(nearest, minlength=codes)
            sums = np.stack([np.bincount(nearest, column, codes) for column in part.T], axis=1) if part.shape[1] else centres
            centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
        radii = np.zeros(codes)
        np.maximum.at(radii, nearest, np.sqrt(((part - centres[nearest])**2).sum(axis=1)))
        return centres, radii, nearest

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Filled cells with the highest score that a row in them can have, from the highest down."""
        halves = anchor[:self.half], anchor[self.half:]
        scores = [c @ h + r * np.sqrt(h @ h) for c, r, h in zip(self.centres, self.radii, halves)]
        orders = [np.argsort(-s) for s in scores]
        first, second = (s[o].tolist() for s, o in zip(scores, orders))
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            # Cells (i, 0) open the next row; every cell opens its right neighbour.
            if j == 0 and i + 1 < self.codes:
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            if j + 1 < self.codes:
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            cell = orders[0][i] * self.codes + orders[1][j]
            if self.bounds[cell] < self.bounds[cell + 1]:
                # Half a point more than rounding can take away.
                yield 0.5 - bound, slice(self.bounds[cell], self.bounds[cell + 1])

    def best(self, anchor: np.ndarray, wanted, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The first k rows with a score in each window: ids and scores, best first.

        ``wanted(ids, labels)`` tells which rows count. Ties go to the smaller id.
        """
        ids = [np.zeros(0, np.int64)] * len(windows)
        scores = [np.zeros(0)] * len(windows)
        least = np.array([low for low, _ in windows], float)
        for bound, rows in self.cells(anchor):
            if bound < least.min():
                break
            found = self.vectors[rows] @ anchor
            use = (found >= least.min()) & wanted(self.ids[rows], self.labels[rows])
            found, names = found[use], self.ids[rows][use]
            for w, (low, high) in enumerate(windows):
                use = (found >= least[w]) & (found <= high)
                if not use.any():
                    continue
                s, n = np.concatenate((scores[w], found[use])), np.concatenate((ids[w], names[use]))
                order = np.lexsort((n, -s))[:k]
                scores[w], ids[w] = s[order], n[order]
                if len(order) == k:
                    least[w] = max(low, scores[w][-1])
        return list(zip(ids, scores))


def _searched(shards: DataFrame, blocks: DataFrame, search, result: str) -> DataFrame:
    """``search(shard, anchor id, label, vector, extra)`` for every anchor of every block in every shard."""
    small = blocks.agg(F.sum(F.octet_length("vectors"))).first()[0] or 0
    pairs = shards.select(F.struct("*").alias("shard")).crossJoin(
        (F.broadcast(blocks) if small <= BROADCAST_BYTES else blocks).select(F.struct("*").alias("block")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shard = None, None
        for batch in batches:
            for row in batch.to_pylist():
                pack, block = row["shard"], row["block"]
                dimension = max(pack["dimension"], block["dimension"])
                if last != (pack["ids"], dimension):
                    last, shard = (pack["ids"], dimension), Shard(pack, dimension)
                extra = block.get("positives") or [None] * block["n"]
                found = [line for anchor in zip(np.frombuffer(block["ids"], np.int64).tolist(), np.frombuffer(block["labels"], np.int64).tolist(),
                                                _vectors(block, dimension), extra) for line in search(shard, *anchor)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else
                                                 [pa.array([], pa.int64())] * len(names), names)

    names = [part.split()[0] for part in result.split(",")]
    return pairs.mapInArrow(run, result)


def _first(found: DataFrame, keys: list[str], row: str, score: str, k: int) -> DataFrame:
    """The k best rows per key with their rank; each task keeps only k before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels in a window of scores.

    ``rows`` has vec_id, label and embedding. Components become the integers
    floor(scale * x), so that scores, which are inner products, are exact;
    higher scores come first and ties go to the smaller vec_id. An anchor's
    positives are its best ``positives`` other rows of the same label. Negatives
    score from ``window[0]`` to ``window[1]`` percent of the positive.

    Columns: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows with a null id, label or vector or a component that is null, NaN or
    infinite take no part. Of rows with one vec_id, the one with the smallest
    label and then vector counts. Shorter vectors are filled up with zeros;
    components beyond 2 million after scaling count as that. Other columns are
    ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(F.least(F.greatest(scale * x.cast("double"), F.lit(-1e9)), F.lit(1e9)))))
        .cast("long"))
    clean = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
             .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"),
                     F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
             .groupBy("vec_id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
             .select("vec_id", "row.*", "is_anchor"))
    clean = written(clean, "clean-vectors")
    shards = written(_packed(clean, SHARD_ROWS), "vector-shards")
    anchors = clean.where("is_anchor")

    def same_label(shard, anchor_id, label, vector, _):
        (ids, scores), = shard.best(vector, lambda i, l: (l == label) & (i != anchor_id), [(-np.inf, np.inf)], positives)
        return [(anchor_id, i, s) for i, s in zip(ids.tolist(), scores.astype(np.int64).tolist())]

    found = _searched(shards, written(_packed(anchors, BLOCK_ROWS), "anchor-blocks"), same_label,
                      "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = (_first(found, ["anchor_id"], "positive_id", "positive_score", positives).groupBy("anchor_id")
            .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")))
    blocks = written(_packed(anchors.join(best, anchors["vec_id"] == best["anchor_id"]), BLOCK_ROWS, ("positives",)), "anchor-blocks")

    def other_label(shard, anchor_id, label, vector, own):
        windows = [(-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100) for p in own]
        open_ = [w for w, (low, high) in enumerate(windows) if low <= high]
        if not open_:
            return []
        result = shard.best(vector, lambda i, l: l != label, [windows[w] for w in open_], negatives)
        return [(anchor_id, own[w]["id"], own[w]["score"], i, s) for w, (ids, scores) in zip(open_, result)
                for i, s in zip(ids.tolist(), scores.astype(np.int64).tolist())]

    found = _searched(shards, blocks, other_label,
                      "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return _first(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
