"""Words, lines and hashes of many texts at once, as numpy arrays.

The operators that read whole texts work on Arrow batches. A batch is cut into
blocks of about a quarter of a megabyte of UTF-8, so the arrays stay small whatever the
batch; a text is never cut, so one longer than a block has a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

# Words are separated by space, tab, line feed, vertical tab, form feed and
# carriage return; every other byte belongs to a word.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that any of their bits can pick a bucket."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _base_powers(n: int) -> list[np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return [p[:n] for p in _powers]


class SpanHashes:
    """64-bit hashes of any byte spans of ``data``; equal bytes hash alike."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _base_powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def grams(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes that start at each position."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size:size + n] - self._sums[:n]) * self._inverse[:n])


@dataclass
class TextBlock:
    """Some texts back to back: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per byte over each text."""
        sums = np.zeros(len(self.data) + 1, np.int64 if values.dtype == bool else values.dtype)
        np.cumsum(values, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def pieces(self, is_break: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs without break bytes: starts, ends and the text each is in."""
        inside = ~is_break
        first = np.zeros(len(self.data) + 1, bool)
        first[self.bounds] = True
        starts = np.flatnonzero(inside & (first[:-1] | np.concatenate(([True], is_break[:-1]))))
        ends = np.flatnonzero(inside & (first[1:] | np.concatenate((is_break[1:], [True])))) + 1
        return starts, ends, np.searchsorted(self.bounds, starts, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.pieces(IS_SPACE[self.data])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of a string column in order, in blocks; null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block_bytes, "right")) - 1)
        yield TextBlock(data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at])
        at = end


def windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row within one text, and their first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(_BASE) + hashes[k:k + n])
    first = np.flatnonzero(owner[:n] == owner[size - 1:])
    return total[first], first
