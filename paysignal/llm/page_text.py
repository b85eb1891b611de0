"""Extract the main text of web pages with a probabilistic model of the page tree.

A page becomes a tree of its block elements, with each stretch of running text
as a leaf. Every node is either part of the main text or not. Its own features
(tag, words in class and id, length, share of linked text) speak for one or the
other, and so do its parent and children, through potentials between them.
Messages passed up from the leaves and down again combine all of this into the
probability of each node; text above one half is kept.

The weights are fitted to labelled pages by maximum likelihood, using the same
messages. ``labelled_pages`` makes a default set; a caller may pass others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paysignal.llm.common import slices
from paysignal.llm.labelled_pages import CONTENT, OTHER, labelled_pages

# Elements that stand within a line of text, elements without an end tag, and those whose content isn't shown.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("datalist head iframe noscript object script select style svg template textarea title".split())
# An open element that a start tag ends, and the elements beyond which it doesn't look for one.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDS |= {"tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("ul ol dl table html body".split())

SPLIT_NAMES = re.compile(r"[a-z]+|[A-Z][a-z]*")
SENTENCE_END = re.compile(r"[.!?…。]['\"”»)]*\s*\Z")
LENGTHS = (3, 8, 20, 50)


@dataclass
class Node:
    parent: int
    tag: str
    features: list[str]
    label: int
    text: list[str] = field(default_factory=list)
    linked: int = 0


class PageTree(HTMLParser):
    """The block elements and running texts of a page; parents come before children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "page", ["tag page"], 0)]
        self.open: list[tuple[str, int]] = [("page", 0)]  # tags, with the block that each lies in or is
        self.run: int | None = None
        self.links = self.hidden = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag == "hr":
                self.run = None
            elif tag in ("br", "img"):
                self.handle_data(" ")
            return
        if tag not in INLINE:
            self.run = None
            if tag in ENDS:
                self._close(ENDS[tag], SCOPES)
            elif tag not in HIDDEN:
                self._close({"p"}, SCOPES | {"td", "th"})
        block = self.open[-1][1]
        if tag in HIDDEN:
            self.hidden += 1
        elif tag == "a":
            self.links += 1
        elif tag not in INLINE:
            names = {k: v or "" for k, v in attrs if k in ("class", "id", "role", CONTENT, OTHER)}
            parts = {w.lower() for k in ("class", "id", "role") for w in SPLIT_NAMES.findall(names.get(k, ""))}
            label = 1 if CONTENT in names else 0 if OTHER in names else self.nodes[block].label
            self.nodes.append(Node(block, tag, [f"tag {tag}", *(f"name {w}" for w in sorted(parts))], label))
            block = len(self.nodes) - 1
        self.open.append((tag, block))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in EMPTY:
            self.run = None
            self._close({tag}, set())
        elif self.open[-1][0] in INLINE:
            inner = len(self.open)
            while self.open[inner - 1][0] in INLINE and self.open[inner - 1][0] != tag:
                inner -= 1
            if self.open[inner - 1][0] == tag:
                self._cut(inner - 1)

    def _close(self, tags: set[str], scopes: set[str]) -> None:
        """Ends the innermost open element of ``tags``, unless one of ``scopes`` lies within it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self._cut(i)
                return
            if self.open[i][0] in scopes:
                return

    def _cut(self, size: int) -> None:
        for tag, _ in self.open[size:]:
            self.links -= tag == "a"
            self.hidden -= tag in HIDDEN
        del self.open[size:]

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.run is None:
            if data.isspace():
                return
            block = self.open[-1][1]
            self.nodes.append(Node(block, "", [], self.nodes[block].label))
            self.run = len(self.nodes) - 1
        self.nodes[self.run].text.append(data)
        if self.links:
            self.nodes[self.run].linked += len(data)


def text_features(node: Node) -> list[str]:
    text = "".join(node.text)
    words, linked = len(text.split()), node.linked / len(text)
    found = ["text", *(f"words {n}" for n in LENGTHS if words >= n)]
    found += ["linked some"] * (linked > 0) + ["linked most"] * (linked > 0.5)
    return found + ["sentence"] * bool(SENTENCE_END.search(text)) + ["rights"] * ("©" in text)


class Forest:
    """The trees of several pages as arrays, for passing messages level by level."""

    def __init__(self, trees: list[list[Node]], known: dict[str, int]):
        first = np.cumsum([0, *map(len, trees)])
        nodes = [node for tree in trees for node in tree]
        self.parent = np.array([n.parent + at if n.parent >= 0 else -1 for at, t in zip(first.tolist(), trees) for n in t])
        self.is_text = np.array([not n.tag for n in nodes], np.int64)
        self.label = np.array([n.label for n in nodes])
        pairs = [(i, known[f]) for i, n in enumerate(nodes) for f in (n.features or text_features(n)) if f in known]
        self.owner, self.feature = np.array(pairs, np.int64).reshape(-1, 2).T
        depth: list[int] = []
        for parent in self.parent.tolist():
            depth.append(depth[parent] + 1 if parent >= 0 else 0)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])

    def marginals(self, weights: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node's probability of being content, and those of it and its parent being each pair of states.

        ``links`` holds the potentials by kind of child, state of the parent and state of the child.
        """
        belief = np.zeros((len(self.parent), 2))
        belief[:, 1] = np.bincount(self.owner, weights[self.feature], len(self.parent))
        potential = links[self.is_text]
        message = np.zeros_like(belief)
        for level in self.levels[:0:-1]:
            message[level] = np.logaddexp.reduce(potential[level] + belief[level, None, :], axis=2)
            np.add.at(belief, self.parent[level], message[level])
        joint = np.zeros((len(self.parent), 2, 2))
        for level in self.levels[1:]:
            parent = self.parent[level]
            from_parent = (belief[parent] - message[level])[:, :, None] + potential[level]
            both = from_parent + belief[level, None, :]
            joint[level] = np.exp(both - np.logaddexp.reduce(both, axis=(1, 2), keepdims=True))
            belief[level] += np.logaddexp.reduce(from_parent, axis=1)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700))), joint


@dataclass
class PageModel:
    known: dict[str, int]
    weights: np.ndarray
    links: np.ndarray

    def texts(self, pages: list[str | None]) -> list[str]:
        """Each page's main text: white space as single spaces, blocks separated by an empty line."""
        trees = [PageTree(page or "").nodes for page in pages]
        chance = iter(Forest(trees, self.known).marginals(self.weights, self.links)[0].tolist())
        kept = [[n for n, p in zip(tree, chance) if n.text and p > 0.5] for tree in trees]
        return ["\n\n".join(" ".join("".join(n.text).split()) for n in tree) for tree in kept]


def fit(pages: list[str] | None = None, steps: int = 200, rate: float = 0.1, hold: float = 0.1) -> PageModel:
    """Fits the model to pages whose elements are marked as content or other.

    The likelihood has one maximum, approached by gradient steps whose size
    adapts to each weight; ``hold`` draws weights of rare features to zero.
    """
    trees = [PageTree(page).nodes for page in (labelled_pages() if pages is None else pages)]
    names = sorted({f for tree in trees for n in tree for f in (n.features or text_features(n))})
    known = {name: i for i, name in enumerate(names)}
    forest = Forest(trees, known)
    inner = np.concatenate(forest.levels[1:])
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (forest.is_text[inner], forest.label[forest.parent[inner]], forest.label[inner]), 1)
    at = np.zeros(len(names) + 8)
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        chance, joint = forest.marginals(at[:-8], at[-8:].reshape(2, 2, 2))
        expected = np.zeros((2, 2, 2))
        np.add.at(expected, forest.is_text[inner], joint[inner])
        own = np.bincount(forest.feature, (forest.label - chance)[forest.owner], len(names))
        slope = np.concatenate([own, (seen - expected).ravel()]) - hold * at
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        at = at + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return PageModel(known, at[:-8], at[-8:].reshape(2, 2, 2))


def extract(pages: DataFrame, model: PageModel) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page; empty for a null page or one without main text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for batch in slices(large, "html"):
                texts = pa.array(model.texts(batch["html"].to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], names=["page_id", "url", "text"])

    rows = pages.selectExpr("cast(page_id as bigint) page_id", "url", "html")
    return rows.mapInArrow(read, "page_id long, url string, text string")
