"""The main text of web pages, chosen by boosted trees over their DOM nodes.

Every element and every block of text is a node with features: what its tag
and its class and id words usually hold, how much text and how many links its
subtree has, its depth and its place among its siblings. Boosted trees give the
log-odds that a node holds main text. Choices are then decoded from the root
down the whole tree: leaving out a node leaves out all below it, so no block is
taken from a region that was left out, and the best total decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from forgepulse.llm.boosted_trees import BoostedTrees

# Elements whose text a reader never sees as part of the page. Options may lack
# an end tag, so the lists that hold them are hidden, not the options.
HIDDEN = {"script", "style", "template", "noscript", "textarea", "select", "datalist", "svg", "iframe", "title"}
# Elements that have no end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements inside a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
# Elements that end an open one of the same group when they begin.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}}
TEXT = "#text"
# An element around at least this share of the page's text and one of these tags wraps the
# page. What its own tag and class say against it, as in ``has-sidebar``, does not count.
WRAPPER_SHARE = 0.9
WRAPPED = {"main", "article", "h1"}
# Pages whose nodes go through the trees together.
PAGES_AT_ONCE = 64


@dataclass(eq=False)
class Node:
    """An element, or a block of text directly inside one."""

    tag: str
    parent: Node | None = None
    words: tuple[str, ...] = ()
    text: str = ""
    children: list[Node] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    """Builds nodes as browsers do for the common cases of missing end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#page")
        self._at = self.root
        self._hidden: list[str] = []
        self._line: list[tuple[str, bool]] = []
        self._links = 0
        self.linked: dict[Node, int] = {}

    def handle_starttag(self, tag, attrs):
        if tag in EMPTY:
            self._line.append((" ", False)) if tag in INLINE else self.end_block()
        elif self._hidden or tag in HIDDEN:
            self._hidden.append(tag)
        elif tag in INLINE:
            self._links += tag == "a"
        else:
            self.end_block()
            self._leave({"p"} | CLOSES.get(tag, set()), within=True)
            values = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            words = tuple(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", values).lower()))
            node = Node(tag, self._at, words)
            self._at.children.append(node)
            self._at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self._hidden:
            if tag in self._hidden:
                del self._hidden[len(self._hidden) - 1 - self._hidden[::-1].index(tag):]
        elif tag in INLINE:
            self._links = max(0, self._links - (tag == "a"))
        elif tag not in EMPTY:
            self.end_block()
            self._leave({tag})

    def handle_data(self, data):
        if not self._hidden:
            self._line.append((data, self._links > 0))

    def _leave(self, tags: set[str], within: bool = False) -> None:
        """Close the nearest open element of ``tags``; ``within`` looks no further than a region."""
        node = self._at
        while node.parent:
            if node.tag in tags:
                self._at = node.parent
                return
            if within and node.tag not in ("p", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6"):
                return
            node = node.parent

    def end_block(self) -> None:
        """Put the text gathered since the last block into a node of its own."""
        text = " ".join("".join(t for t, _ in self._line).split())
        if text:
            node = Node(TEXT, self._at, text=text)
            self._at.children.append(node)
            self.linked[node] = sum(len(t) for t, linked in self._line if linked)
            self._links = 0
        self._line = []


@dataclass
class Page:
    """The nodes of a page in page order, parents first, with their features."""

    nodes: list[Node]
    parents: np.ndarray
    features: np.ndarray


def read_page(html: str, holds: Mapping[str, float]) -> Page:
    """Parse a page and describe its nodes; ``holds`` has the log-odds of known words.

    The words are tags (written ``<tag>``) and the words of class and id.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_block()
    nodes, parents, todo = [], [], [(builder.root, -1)]
    while todo:
        node, parent = todo.pop()
        todo += [(child, len(nodes)) for child in reversed(node.children)]
        nodes.append(node)
        parents.append(parent)
    n = len(nodes)
    chars = [len(node.text) for node in nodes]
    linked = [min(len(node.text), builder.linked.get(node, 0)) for node in nodes]
    inner = [1] * n
    wrapped = [int(node.tag in WRAPPED) for node in nodes]
    for i in range(n - 1, 0, -1):
        for sums in (chars, linked, inner, wrapped):
            sums[parents[i]] += sums[i]
    features: list[tuple[float, ...]] = []
    for i, node in enumerate(nodes):
        up = features[parents[i]] if i else (0.0,) * 7
        tag = holds.get(f"<{node.tag}>", 0.0)
        known = [holds[w] for w in node.words if w in holds] or [0.0]
        low, high, size = min(known), max(known), chars[i]
        if node.tag in ("html", "body") or (wrapped[i] and size >= WRAPPER_SHARE * chars[0]):
            tag, low, high = max(0.0, tag), max(0.0, low), max(0.0, high)
        features.append((
            tag, low, high, min(up[3], tag), min(up[4], low), max(up[5], high), up[6] + 1,
            math.log1p(size), size / inner[i], linked[i] / max(1, size), size / max(1, chars[0]),
            len(node.parent.children) if node.parent else 1, len(node.children),
            size / max(1, chars[parents[i]] if i else size)))
    return Page(nodes, np.array(parents), np.array(features))


def chosen_blocks(page: Page, logits: np.ndarray) -> list[str]:
    """The text blocks of the likeliest choice in which no kept node lies in a dropped one."""
    gain = logits.copy()
    for i in range(len(gain) - 1, 0, -1):
        gain[page.parents[i]] += max(0.0, gain[i])
    kept = np.zeros(len(gain), bool)
    for i, parent in enumerate(page.parents):
        kept[i] = gain[i] > 0 and (i == 0 or kept[parent])
    return [node.text for node, keep in zip(page.nodes, kept) if keep and node.text]


@dataclass(frozen=True)
class PageModel:
    """Log-odds of tag and attribute words, and the trees over node features."""

    holds: dict[str, float]
    trees: BoostedTrees

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """Main text of each page: blocks in page order, an empty line between them.

        Character references are decoded and white space inside a block becomes
        one space. Null, empty and text-free pages give an empty text.
        """
        texts: list[str] = []
        for some in batched(pages, PAGES_AT_ONCE):
            read = [read_page(html or "", self.holds) for html in some]
            logits = self.trees.logits(np.concatenate([page.features for page in read]))
            ends = np.cumsum([len(page.nodes) for page in read])
            texts += ["\n\n".join(chosen_blocks(page, own))
                      for page, own in zip(read, np.split(logits, ends[:-1]))]
        return texts


def train(pages: list[tuple[str, set[str]]]) -> PageModel:
    """Fit a model from pages and the texts of their main blocks.

    A node is a positive example if any main block lies in it.
    """
    parsed = [(read_page(html, {}), main) for html, main in pages]
    labels = []
    for page, main in parsed:
        own = np.array([node.text in main for node in page.nodes], float)
        for i in range(len(own) - 1, 0, -1):
            own[page.parents[i]] = max(own[page.parents[i]], own[i])
        labels.append(own)
    counts: dict[str, list[float]] = {}
    for (page, _), own in zip(parsed, labels):
        for node, label in zip(page.nodes, own):
            for word in {f"<{node.tag}>", *node.words}:
                counts.setdefault(word, [0.5, 0.5])[int(label)] += 1
    holds = {word: math.log(yes / no) for word, (no, yes) in counts.items()}
    features = np.concatenate([read_page(html, holds).features for html, _ in pages])
    return PageModel(holds, BoostedTrees().fit(features, np.concatenate(labels)))


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """The model trained on the labelled layouts of ``page_layouts``."""
    from forgepulse.llm.page_layouts import labelled_pages

    return train(labelled_pages())


def main_text(html: Column, model: PageModel | None = None) -> Column:
    """``PageModel.main_texts`` of a column of whole pages; null gives an empty text."""
    model = model or default_model()

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array(model.main_texts(pages.to_pylist()), pa.string())

    return extracted(html)
