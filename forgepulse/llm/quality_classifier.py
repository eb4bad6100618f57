"""Learned quality score of texts from hashed word and character n-gram vectors.

Every word and every run of a few characters is hashed to a bucket with a
learned vector. A text is the average of its vectors, and a softmax over that
average gives the score. Vectors and output weights are trained together by
stochastic gradient descent in numpy, on a bounded sample of labelled texts;
scoring then needs one number per bucket and reads each text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.text_arrays import SpanHashes, TextBlock, mix, text_blocks

BUCKET_BITS = 17
DIMENSIONS = 8
GRAM_BYTES = (3, 5)
EPOCHS = 6
RATE = 0.1
# The most labelled texts of each class that training reads.
SAMPLE_PER_CLASS = 1500


def hashed_features(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text of every feature, one kind of feature at a time.

    The kinds are words, pairs of neighbouring words reduced to whether both
    are the same word, and the runs of 3 and of 5 bytes.
    """
    spans = SpanHashes(block.data)
    to_bucket = lambda hashes, kind: (mix(hashes + np.uint64(kind)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    starts, ends, owner = block.words()
    words = spans.of(starts, ends)
    yield to_bucket(words, 1), owner
    neighbours = owner[1:] == owner[:-1]
    same = (words[1:] == words[:-1])[neighbours]
    yield to_bucket(same.astype(np.uint64), 2), owner[1:][neighbours]
    for size in GRAM_BYTES:
        grams = spans.grams(size)
        lengths = np.maximum(np.diff(block.bounds) - size + 1, 0)
        owner = np.repeat(np.arange(block.n_texts), lengths)
        first = np.repeat(block.bounds[:-1] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
        yield to_bucket(grams[first + np.arange(len(owner))], 3), owner


def _feature_lists(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's buckets and their weights; every kind of feature weighs 1."""
    for block in text_blocks(texts):
        kinds = list(hashed_features(block))
        for text in range(block.n_texts):
            weights = np.zeros(1 << BUCKET_BITS, np.float32)
            for buckets, owner in kinds:
                own = buckets[slice(*np.searchsorted(owner, [text, text + 1]))]
                np.add.at(weights, own, np.float32(1 / max(1, len(own))))
            found = np.flatnonzero(weights)
            yield found.astype(np.int32), weights[found]


@dataclass(frozen=True)
class QualityModel:
    """One weight per bucket and a bias: the vectors times the output weights."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good; an empty text has that of the bias."""
        parts = []
        for block in text_blocks(texts):
            logits = np.full(block.n_texts, self.bias)
            for buckets, owner in hashed_features(block):
                counts = np.bincount(owner, minlength=block.n_texts)
                sums = np.bincount(owner, self.weights[buckets], minlength=block.n_texts)
                logits += sums / np.maximum(counts, 1)
            parts.append(1 / (1 + np.exp(-np.clip(logits, -30, 30))))
        return np.concatenate(parts) if parts else np.zeros(0)


def train(buckets: list[np.ndarray], weights: list[np.ndarray], labels: np.ndarray,
          seed: int = 7) -> QualityModel:
    """Fit bucket vectors and a two-class softmax by stochastic gradient descent.

    Steps shrink with the squared gradients a vector has seen (Adagrad), so
    rare features learn as fast as common ones. The result depends only on the
    examples, their order and the seed.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-0.5, 0.5, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    seen = np.full(1 << BUCKET_BITS, 1e-8, np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    output[:, 1] = random.uniform(-1, 1, DIMENSIONS)
    output[:, 0] = -output[:, 1]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(len(labels)):
            own, weight = buckets[i], weights[i]
            hidden = weight @ vectors[own]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            step = weight[:, None] * (output @ error)
            seen[own] += np.square(step).mean(axis=1)
            vectors[own] -= rate * step / np.sqrt(seen[own])[:, None]
            output -= rate * 0.1 * np.outer(hidden, error)
            bias -= rate * 0.1 * error
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(labels: DataFrame, documents: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Train a model from labels (``doc_id``, ``quality`` 0 or 1) and their texts.

    Training reads at most ``per_class`` texts of each class, those whose id has
    the lowest hash; other columns are never used. The ids are chosen before
    any text is read, features are computed where the texts are, and one task
    trains on the bounded sample, so only the model reaches Spark's driver.
    Labels that are null, of another value or without a document are ignored;
    if none is left, every score is 0.5.
    """
    order = F.xxhash64("doc_id")
    by_class = [labels.where(F.col("quality") == c).select("doc_id", F.col("quality").cast("int"))
                .orderBy(order, "doc_id").limit(per_class) for c in (0, 1)]
    chosen = by_class[0].unionAll(by_class[1])

    @F.arrow_udf("buckets array<int>, weights array<float>")
    def features(texts: pa.Array) -> pa.Array:
        found = list(_feature_lists(texts))
        return pa.StructArray.from_arrays(
            [pa.array([b for b, _ in found], pa.list_(pa.int32())),
             pa.array([w for _, w in found], pa.list_(pa.float32()))], ["buckets", "weights"])

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"buckets": [], "weights": [], "quality": []}), *batches])
        model = train(list(rows.buckets), list(rows.weights), rows.quality.to_numpy(np.int64))
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    model = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "quality", features("text").alias("f"))
             .select("doc_id", "quality", "f.buckets", "f.weights")
             .repartition(1).sortWithinPartitions(order, "doc_id")
             .select("buckets", "weights", "quality")
             .mapInPandas(trained, "weights binary, bias double").first())
    if model is None:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(model["weights"], np.float32), model["bias"])


def score(text: Column, model: QualityModel) -> Column:
    """Score (double, 0 to 1) of a text column; null counts as an empty text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return scored(text)
