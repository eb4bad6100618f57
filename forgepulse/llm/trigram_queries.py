"""Which trigrams a text must hold for a regular expression to match it.

``trigram_query`` reads a pattern's parse tree and returns alternatives: a set
of trigram sets, one of which every matching text holds completely. It is the
condition an inverted trigram index can answer; whatever it lets through still
has to be verified. Patterns without any mandatory trigram return None.
"""

from __future__ import annotations

from re import _constants as kinds
from re import _parser as parser

# Literal texts that one stretch of a pattern may spell out before it is cut.
MAX_LITERALS = 64

Alternatives = frozenset[frozenset[str]]


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def _spelled(item) -> set[str] | None:
    """The short texts that one parsed item stands for, or None if there are too many."""
    kind, value = item
    if kind is kinds.LITERAL:
        return {chr(value)}
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value) and len(value) <= 8:
        return {chr(v) for _, v in value}
    if kind is kinds.SUBPATTERN:
        return _spelled_sequence(value[3])
    if kind is kinds.BRANCH:
        parts = [_spelled_sequence(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT):
        low, high, inner = value
        once = _spelled_sequence(inner)
        if once is not None and high == 1:
            return once | {""} if low == 0 else once
        if once is not None and low == high <= 4:
            texts = {""}
            for _ in range(low):
                texts = {a + b for a in texts for b in once}
            return texts if len(texts) <= MAX_LITERALS else None
        return None
    return {""} if kind is kinds.AT else None


def _spelled_sequence(items) -> set[str] | None:
    texts = {""}
    for item in items:
        more = _spelled(item)
        if more is None or len(texts) * len(more) > MAX_LITERALS:
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def _fewest(alternatives: Alternatives) -> Alternatives:
    """Without alternatives that ask for all of another one and more."""
    return frozenset(a for a in alternatives if not any(b < a for b in alternatives))


def _both(left: Alternatives | None, right: Alternatives | None) -> Alternatives | None:
    if left is None or right is None:
        return right if left is None else left
    if len(left) * len(right) > MAX_LITERALS:
        return min(left, right, key=len)
    return frozenset(a | b for a in left for b in right)


def _required(texts: set[str]) -> Alternatives | None:
    needed = frozenset(trigrams(text.lower()) for text in texts)
    return None if frozenset() in needed else _fewest(needed)


def _query(items) -> Alternatives | None:
    found, texts = None, {""}
    for item in items:
        more = _spelled(item)
        if more is not None and len(texts) * len(more) <= MAX_LITERALS:
            texts = {a + b for a in texts for b in more}
            continue
        found = _both(found, _required(texts))
        texts = {""} if more is None else more
        if more is None:
            found = _both(found, _inside(item))
    return _both(found, _required(texts))


def _inside(item) -> Alternatives | None:
    """What an item that is not spelled out requires by itself."""
    kind, value = item
    if kind is kinds.SUBPATTERN:
        return _query(value[3])
    if kind is kinds.BRANCH:
        parts = [_query(branch) for branch in value[1]]
        return None if None in parts else _fewest(frozenset().union(*parts))
    if kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[0] > 0:
        return _query(value[2])
    return None


def trigram_query(pattern: str) -> Alternatives | None:
    """Alternatives of lower-case trigrams, or None if the pattern requires none.

    The pattern may use what Python's and Java's syntax share. Letters count
    in lower case, so the answer holds whether or not the pattern minds case.
    """
    return _query(parser.parse(pattern))
