"""Licence notices in texts: a trained paragraph classifier, confirmed by templates.

Each line, run of lines and paragraph is scored by a logistic regression over its hashed words
and word pairs, with one class per licence family and one for everything else.
The probabilities are calibrated on examples kept out of training. A predicted
family only counts if the paragraph also holds most words of a known notice of
that family, so unusual texts cannot turn into licences by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from forgepulse.llm.license_texts import UNKNOWN, examples, templates
from forgepulse.llm.text_arrays import LOWER, SpanHashes, TextBlock, text_blocks, windows

BUCKET_BITS = 14
MIN_PROBABILITY = 0.5
# Share of a known notice's words that the paragraph must hold.
MIN_COVERAGE = 0.7
# Lines in a row that are classified together; a notice is usually wrapped over
# so many, and the rest of a long paragraph would outweigh it.
RUNS = (2, 3, 4)
NOTICES_TYPE = "array<struct<family:string,line:int,probability:double,coverage:double>>"

# Letters, digits and bytes of other scripts make words; the rest separates them.
_BREAK = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])


@dataclass(frozen=True)
class _Lines:
    """The lines of a block that are not empty, and its words with the line of each."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    number: np.ndarray
    words: np.ndarray
    line: np.ndarray


def _lines(block: TextBlock) -> _Lines:
    data = LOWER[block.data]
    start, end, text = block.pieces(data == 10)
    breaks = np.concatenate((np.zeros(1, np.int64), np.cumsum(data == 10)))
    word_start, word_end, _ = block.pieces(_BREAK[data])
    return _Lines(start, end, text, breaks[start] - breaks[block.bounds[text]], SpanHashes(data).of(word_start, word_end),
                  np.searchsorted(start, word_start, "right") - 1)


def _features(words: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and word pairs with the part (line or paragraph) of each."""
    pairs, first = windows(words, part, 2)
    hashes = np.concatenate((words, pairs))
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate((part, part[first]))


def _paragraphs(lines: _Lines) -> np.ndarray:
    """The paragraph of each line; -1 for lines without a word, which separate paragraphs.

    Comment marks are no words, so a line that holds nothing else also separates.
    """
    paragraph = np.full(len(lines.start), -1)
    filled = np.unique(lines.line)
    text, number = lines.text[filled], lines.number[filled]
    fresh = np.ones(len(filled), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (number[1:] != number[:-1] + 1)
    paragraph[filled] = np.cumsum(fresh) - 1
    return paragraph


def _parts(paragraph: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First and last lines of what is classified: lines, runs of lines and longer paragraphs."""
    every = np.arange(len(paragraph))
    yield every, every
    for size in RUNS:
        first = every[:max(0, len(every) - size + 1)]
        first = first[(paragraph[first] >= 0) & (paragraph[first] == paragraph[first + size - 1])]
        yield first, first + size - 1
    filled = every[paragraph >= 0]
    _, first, size = np.unique(paragraph[filled], return_index=True, return_counts=True)
    long = size > max(RUNS)
    yield filled[first[long]], filled[(first + size - 1)[long]]


def _words_of(lines: _Lines, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words from each first to its last line, and the index of that part."""
    start, end = np.searchsorted(lines.line, first), np.searchsorted(lines.line, last, "right")
    part = np.repeat(np.arange(len(first)), end - start)
    before = np.cumsum(end - start) - (end - start)
    return lines.words[np.arange(len(part)) - before[part] + start[part]], part


@dataclass(frozen=True)
class LicenseModel:
    """Weights per bucket and class, and the temperature that calibrates them."""

    classes: list[str]
    weights: np.ndarray
    temperature: float

    def probabilities(self, buckets: np.ndarray, line: np.ndarray, n_lines: int) -> np.ndarray:
        """Class probabilities of each line; a line without words is of the last class."""
        order = np.argsort(line, kind="stable")
        line, rows = line[order], self.weights[buckets[order]]
        logits = np.zeros((n_lines, len(self.classes)), np.float32)
        logits[:, -1] = 1
        if len(line):
            first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))
            size = np.diff(np.concatenate((first, [len(line)])))
            logits[line[first]] = np.add.reduceat(rows, first) / np.sqrt(size)[:, None]
        logits = np.exp((logits - logits.max(axis=1, keepdims=True)) / self.temperature)
        return logits / logits.sum(axis=1, keepdims=True)


def _fit(classes: list[str], buckets: np.ndarray, line: np.ndarray, labels: np.ndarray, epochs: int = 60) -> np.ndarray:
    """Multinomial logistic regression by full gradient steps (Adagrad)."""
    weights = np.zeros((1 << BUCKET_BITS, len(classes)), np.float32)
    seen = np.full_like(weights, 1e-6)
    scale = 1 / np.sqrt(np.bincount(line, minlength=len(labels)))[line].astype(np.float32)
    for _ in range(epochs):
        error = LicenseModel(classes, weights, 1.0).probabilities(buckets, line, len(labels))
        error[np.arange(len(labels)), labels] -= 1
        step = np.zeros_like(weights)
        np.add.at(step, buckets, error[line] * scale[:, None])
        step += 1e-3 * weights
        seen += step**2
        weights -= 0.3 * step / np.sqrt(seen)
    return weights


@lru_cache(maxsize=1)
def default_model() -> LicenseModel:
    """Train on the known notices; every fifth example only calibrates."""
    labelled = examples()
    classes = sorted({family for _, family in labelled} - {UNKNOWN}) + [UNKNOWN]
    parts = []
    for held_out in (False, True):
        some = [e for i, e in enumerate(labelled) if (i % 5 == 0) == held_out]
        block, = text_blocks(pa.array(["\n".join(text.replace("\n", " ") for text, _ in some)]), 1 << 30)
        lines = _lines(block)
        buckets, line = _features(lines.words, lines.line)
        parts.append((buckets, line, np.array([classes.index(family) for _, family in some])))
    weights = _fit(classes, *parts[0])
    buckets, line, labels = parts[1]

    def loss(temperature: float) -> float:
        chance = LicenseModel(classes, weights, temperature).probabilities(buckets, line, len(labels))
        return -float(np.log(chance[np.arange(len(labels)), labels] + 1e-9).mean())

    return LicenseModel(classes, weights, min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss))


def _words(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


@lru_cache(maxsize=1)
def _template_words() -> dict[str, list[set[str]]]:
    return {family: [_words(text) for text in texts] for family, texts in templates().items()}


def find_notices(texts: pa.Array, model: LicenseModel) -> list[list[dict]]:
    """The licence notices of each text, in line order; null and empty texts have none.

    A notice that is wrapped over several lines of a paragraph counts once, for
    the first of these lines, and only if no line names the family by itself.
    """
    found: list[list[dict]] = []
    for block in text_blocks(texts):
        lines = _lines(block)
        paragraph = _paragraphs(lines)
        notices: list[list[dict]] = [[] for _ in range(block.n_texts)]
        named: set[tuple[int, str]] = set()
        for first, last in _parts(paragraph):
            chance = model.probabilities(*_features(*_words_of(lines, first, last)), len(first))
            likely = (chance[:, :-1].max(axis=1) >= MIN_PROBABILITY) if len(chance) else np.zeros(0, bool)
            for i in np.flatnonzero(likely):
                at, family = first[i], model.classes[int(chance[i, :-1].argmax())]
                if last[i] > at and (paragraph[at], family) in named:
                    continue
                held = _words(block.data[lines.start[at]:lines.end[last[i]]].tobytes().decode("utf-8", "replace"))
                coverage = max(len(known & held) / len(known) for known in _template_words()[family])
                if coverage >= MIN_COVERAGE:
                    named.add((paragraph[at], family))
                    notices[lines.text[at]].append({"family": family, "line": int(lines.number[at]),
                                                    "probability": float(chance[i].max()), "coverage": coverage})
        found += [sorted(some, key=lambda notice: notice["line"]) for some in notices]
    return found


def license_notices(text: Column, model: LicenseModel | None = None) -> Column:
    """Notices of a text column: family, line (from 0), probability and template coverage."""
    model = model or default_model()

    @F.arrow_udf(NOTICES_TYPE)
    def scanned(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("family", pa.string()), ("line", pa.int32()), ("probability", pa.float64()),
                                   ("coverage", pa.float64())]))
        return pa.array(find_notices(texts, model), kind)

    return scanned(text)
