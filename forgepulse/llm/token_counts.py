"""Token counts of whole texts under a lower-casing word BPE vocabulary.

Most words of a text are single tokens. Which vocabulary strings encode alone
as exactly one token is proved once, by encoding each of them; words found
there count as one without any merging, and only the rest go through the
library. The vocabulary must drop white space and end words at it, so that
the tokens of a text are those of its words.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

# White space on which every tokenizer ends a word; words holding any rarer
# white space are left to the library.
_WORD = re.compile(r"[^ \t\n\r]+")
# What the fast path does not cover: characters whose lower case or composition
# depends on Unicode's rules, and the beginning of a special token's string.
_UNUSUAL = re.compile(r"[^\t\n\r -~À-ÖØ-öø-įı-ſ]|<\|")
# The vocabulary's own pre-tokens over the remaining characters, in lower case.
_PRE_TOKEN = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-įı-ſ]+|[0-9]|[!-/:-@\[-`{-~]+")
_BYTE_LETTERS = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
KEPT_WORDS = 500_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read where the job starts and sent to the tasks."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=4)
def tokenizer(definition: str) -> Tokenizer:
    """The library's tokenizer, without truncation or padding."""
    loaded = Tokenizer.from_str(definition)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that, as a word of their own, encode as one token.

    Each is checked by encoding it, since a string of the vocabulary may be
    one that no order of merges reaches.
    """
    loaded = tokenizer(definition)
    suffix = getattr(loaded.model, "end_of_word_suffix", None) or ""
    words = {token.removesuffix(suffix) for token in loaded.get_vocab() if token.endswith(suffix)}
    words = sorted(w for w in words if _PRE_TOKEN.fullmatch(w))
    encoded = loaded.encode_batch(words, add_special_tokens=False)
    return frozenset(w for w, e in zip(words, encoded) if len(e.ids) == 1)


class PreTokenCounts(dict):
    """Tokens of each pre-token: one for whole tokens, else merged when first met."""

    def __init__(self, definition: str, whole: frozenset[str]):
        super().__init__()
        self._tokenizer, self._whole = tokenizer(definition), whole

    def by_library(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        if piece in self._whole:
            n = 1
        else:
            # The merges work on one letter per byte; in ASCII these are the same.
            letters = piece if piece.isascii() else _BYTE_LETTERS.pre_tokenize_str(piece)[0][0]
            n = len(self._tokenizer.model.tokenize(letters))
        self[piece] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null and empty texts have none."""
        total, text = 0, text or ""
        if _UNUSUAL.search(text):
            usual = []
            for word in _WORD.findall(text):
                if _UNUSUAL.search(word):
                    total += self.by_library(word)
                else:
                    usual.append(word)
            text = " ".join(usual)
        return total + sum(map(self.__getitem__, _PRE_TOKEN.findall(text.lower())))


def token_count(text: Column, definition: str) -> Column:
    """Number of tokens (long) of a text column, as the library encodes it.

    No begin, end or added special tokens are counted; the strings of special
    tokens inside a text are read as the library does by default.
    """
    whole = whole_tokens(definition)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counter = _counter(definition, whole)
        return pa.array([counter.count(t) for t in texts.to_pylist()], pa.int64())

    return counted(text)


@lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> PreTokenCounts:
    return PreTokenCounts(definition, whole)
