"""Byte-level BPE token ids of whole texts, and the bytes they decode to.

The tiktoken library merges each match of a split pattern on its own, by the
ranks of a local file. Long texts are first cut where the pattern always
starts a new match, so memory and the library's stack stay bounded and the
ids are those of the whole text. Ids decode to raw bytes, never to text, so
ids that end inside a character lose nothing.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

# A lone white-space character between two others: every match ends before it.
_SAFE_CUT = re.compile(r"(?<=\S)[ \n](?=\S)")
# A run of white space that the pattern's lookahead would walk on its stack.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{20000,}")
PIECE_CHARS = 1 << 16


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, read where the job starts and sent to the tasks."""
    return Path(path).read_bytes()


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The library's encoder for the lines ``base64-token rank``."""
    table = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table,
                             special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text into pieces of about ``size`` characters at safe boundaries.

    Where a text has no such boundary, the piece runs on to the next one.
    """
    at = 0
    while len(text) - at > size:
        cut = _SAFE_CUT.search(text, at + size)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def _encode_piece(ranks: bytes, text: str) -> list[int]:
    """Ids of a piece; a very long run of white space is merged as one match."""
    encoder, ids, at = encoding(ranks), [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= 20000 else ():
        ids += encoder.encode_ordinary(text[at:run.start()])
        # Before a word the run's last character is a match of its own, or
        # (a space) the beginning of the next one.
        end = run.end() - (run.end() < len(text))
        ids += encoding(ranks, r"\s+").encode_ordinary(text[run.start():end])
        at = end
    return ids + encoder.encode_ordinary(text[at:])


def encode(ranks: bytes, text: str | None) -> list[int]:
    """Token ids of a whole text, without special tokens; null has none."""
    return [i for piece in safe_pieces(text or "") for i in _encode_piece(ranks, piece)]


def token_ids(text: Column, ranks: bytes) -> Column:
    """A text's token ids and the bytes they decode to, as one struct column.

    ``ids`` is an array of int and ``decoded`` is binary. Null and empty texts
    have no ids and decode to no bytes; rows are independent of each other.
    """

    @F.arrow_udf("ids array<int>, decoded binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder, ids, decoded = encoding(ranks), [], []
        for value in texts.to_pylist():
            found = encode(ranks, value)
            ids.append(np.array(found, np.int32))
            decoded.append(encoder.decode_bytes(found))
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())],
            ["ids", "decoded"])

    return encoded(text)
