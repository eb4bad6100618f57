"""Hard negatives against a search that scores every pair of rows. All vectors are made up for the tests."""

import math
import random

from pyspark.sql import functions as F

from forgepulse.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, row int"


def by_scoring_all(rows, every):
    whole = {}
    for i, label, vector, _ in rows:
        if None in (i, label) or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        whole[i] = min(whole.get(i, row), row)
    found = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, (l, v) in whole.items() if i != anchor)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            found += [(anchor, p, k + 1, i, -positive, -s) for k, (s, i, _) in enumerate(near)]
    return sorted(found)


def mined(spark, rows, every):
    frame = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") % every == 0).collect())


def clustered_rows(n, dimension, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dimension)] for _ in range(6)]
    return [(i, rng.randrange(3), [round(c + rng.gauss(0, 0.3), 1) for c in rng.choice(centres)], 0) for i in range(n)]


def test_equals_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 8)
    rows = clustered_rows(900, 6, 1)
    assert mined(spark, rows, 20) == by_scoring_all(rows, 20)


def test_odd_rows(spark):
    rows = clustered_rows(60, 3, 2)
    rows += rows[:10]                                                   # repeated rows
    rows += [(3, 0, [9.0, 9.0, 9.0], 0), (5, 2, [1.0], 0), (70, 1, [2.0, 1.0], 0)]  # repeated ids, short vectors
    rows += [(None, 1, [1.0] * 3, 0), (71, None, [1.0] * 3, 0), (72, 1, None, 0), (73, 1, [], 0),
             (80, 1, [1.0, None, 1.0], 0), (90, 1, [float("nan")] * 3, 0), (100, 1, [float("inf"), 0.0, 0.0], 0)]
    assert mined(spark, rows, 10) == by_scoring_all(rows, 10)
    assert mined(spark, [], 10) == []
    assert mined(spark, [(0, 1, [1e30], 0), (1, 1, [1.0], 0)], 10) == []


def test_cells_come_by_falling_bound_and_hold_all_rows():
    rows = clustered_rows(400, 6, 3)
    import numpy as np
    vectors = np.array([[math.floor(256 * x) for x in r[2]] for r in rows])
    pack = {name: value[0] if isinstance(value, list) else value[0].as_py() for name, value in
            hard_negatives._pack(np.arange(400), np.zeros(400, np.int64), vectors).items()}
    shard = hard_negatives.Shard(pack, 6)
    shard_cells = list(shard.cells(vectors[0].astype(float)))
    bounds = [bound for bound, _ in shard_cells]
    assert bounds == sorted(bounds, reverse=True)
    assert sum(c.stop - c.start for _, c in shard_cells) == 400
    for bound, rows_ in shard_cells:
        assert (shard.vectors[rows_] @ vectors[0]).max() <= bound
