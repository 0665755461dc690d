"""Extract the main text of web pages with boosted trees over DOM nodes.

Every element is described by its text and link density, names, depth and
siblings.  Gradient-boosted trees estimate whether it holds main text.  The
decoding then picks the most likely set of elements in which none is kept
below one that is dropped.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .html_layouts import page

#: Made-up pages the model is trained on.
TRAINING_PAGES = 1000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset("script style noscript template head title svg iframe object select textarea button".split())
#: Elements that can stand in a head; any other ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that a start tag ends if they are still open, and where the search for them stops.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
SCOPES = frozenset("ul ol dl table div section article main aside nav header footer form body blockquote".split())

#: Parts of tag, class, id and role names that tell what an element is for.
NAMES = {
    "main": ("article", "content", "post", "entry", "story", "main", "text"),
    "menu": ("nav", "menu", "breadcrumb", "toc", "pagination"),
    "frame": ("header", "masthead", "footer", "copyright", "top", "bottom"),
    "side": ("aside", "sidebar", "widget", "related", "popular", "more"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner"),
    "notice": ("cookie", "notice", "consent", "newsletter", "alert", "popup", "subscribe"),
    "talk": ("comment", "comments", "reply", "replies", "discussion", "responses", "respond"),
    "share": ("share", "social", "tags", "meta", "byline", "form", "search", "login"),
}
#: Elements that a page may nest; deeper ones stand side by side, as in browsers.
DEEPEST = 400
_LEGAL = re.compile(r"\s*(?:©|\(c\)|copyright\b)", re.IGNORECASE)
_NAME_PART = re.compile(r"[a-z]+")


class Node:
    __slots__ = ("tag", "names", "parent", "children", "items", "depth", "main", "chars", "links", "tags", "own")

    def __init__(self, tag: str, names: tuple, parent: Node | None, main: bool):
        self.tag, self.names, self.parent, self.main = tag, names, parent, main
        self.children: list[Node] = []
        self.items: list[Node | str] = []
        self.depth = parent.depth + 1 if parent else 0
        self.chars = self.links = self.tags = self.own = 0


class Tree(HTMLParser):
    """The elements of a page in page order; ``nodes[0]`` is the root."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("root", (), None, True)]
        self.at, self.skipping = self.nodes[0], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.skipping[:1] == ["head"] and (tag == "body" or len(self.skipping) == 1 and tag not in HEAD):
            self.skipping.clear()
        if self.skipping or tag in SKIPPED:
            if tag not in VOID:
                self.skipping.append(tag)
            return
        if tag in VOID:
            self.at.items.append(" ")
            return
        if tag not in INLINE:
            self._end(("p",), SCOPES)
        if tag in HEADINGS and self.at.tag in HEADINGS or self.at.depth >= DEEPEST:
            self.at = self.at.parent
        if tag in ENDS:
            self._end(ENDS[tag], SCOPES - {tag})
        found = dict(attrs)
        named = " ".join(filter(None, (tag, *(found.get(k) for k in ("class", "id", "role"))))).lower()
        parts = set(_NAME_PART.findall(named))
        node = Node(tag, tuple(float(not parts.isdisjoint(words)) for words in NAMES.values()), self.at,
                    "data-main" in found)
        self.at.children.append(node)
        self.at.items.append(node)
        self.nodes.append(node)
        self.at = node

    def _end(self, tags: tuple, stop: frozenset) -> None:
        node = self.at
        while node.parent and node.tag not in stop:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent

    def _is_open(self, tag: str) -> bool:
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        return node.parent is not None

    def handle_endtag(self, tag: str) -> None:
        if self.skipping:
            if tag in self.skipping:
                while self.skipping.pop() != tag:
                    pass
                return
            # The end of an element around a skipped one ends that as well.
            if tag not in ("html", "body") and not self._is_open(tag):
                return
            self.skipping.clear()
        node = self.at
        while node.parent and node.tag != tag:
            if node.tag in SCOPES and tag in INLINE:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if self.skipping == ["head"] and data.strip():
            self.skipping.clear()
        if not self.skipping:
            self.at.items.append(data)


def features(nodes: list[Node]) -> list[list[float]]:
    """One row of numbers per node but the root, in order."""
    for node in reversed(nodes):
        node.own = sum(len(x.strip()) for x in node.items if isinstance(x, str))
        node.chars = node.own + sum(c.chars for c in node.children)
        node.links = node.chars if node.tag == "a" else sum(c.links for c in node.children)
        node.tags = 1 + sum(c.tags for c in node.children)
    total = max(1, nodes[0].chars)
    alike: dict[tuple[int, str], tuple[int, int]] = {}
    for node in nodes[1:]:
        n, chars = alike.get((id(node.parent), node.tag), (0, 0))
        alike[id(node.parent), node.tag] = n + 1, chars + node.chars
    rows, above = [], {id(nodes[0]): (0.0,) * len(NAMES)}
    places = {id(child): i for node in nodes for i, child in enumerate(node.children)}
    for node in nodes[1:]:
        parent = node.parent
        inherited = tuple(map(max, above[id(parent)], node.names))
        above[id(node)] = inherited
        siblings = len(parent.children)
        same, chars = alike[id(parent), node.tag]
        rows.append([*node.names, *above[id(parent)], node.depth, math.log1p(node.chars), math.log1p(node.own),
                     node.links / max(1, node.chars), math.log1p(node.chars / node.tags), node.chars / total,
                     parent.chars / total, parent.links / max(1, parent.chars), math.log1p(same), math.log1p(chars / same),
                     node.chars / max(1, parent.chars), places[id(node)] / siblings, math.log1p(siblings),
                     float(any(isinstance(x, str) and _LEGAL.match(x) for x in node.items[:2])),
                     float(node.tag == "p"), float(node.tag in INLINE), float(node.tag in ("ul", "ol", "li")),
                     float(node.tag in ("h1", "h2", "h3", "h4"))])
    return rows


class Trees:
    """Boosted trees as arrays, to score many nodes at once."""

    def __init__(self, trees: list[tuple[float, list[tuple]]]):
        self.trees = [(weight, *(np.array(c) for c in zip(*rows))) for weight, rows in trees]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        margin, every = np.zeros(len(x)), np.arange(len(x))
        for weight, feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(x), np.int64)
            while (feature[at] >= 0).any():
                inner = feature[at] >= 0
                lower = x[every, np.maximum(feature[at], 0)] <= threshold[at]
                at = np.where(inner, np.where(lower, left[at], right[at]), at)
            margin += weight * value[at]
        return 1 / (1 + np.exp(-2 * margin))


def _rows(node, rows: list) -> int:
    """Append a tree's nodes as (feature, threshold, left, right, value); leaves have feature -1."""
    place = len(rows)
    rows.append(None)
    if node.subtreeDepth() == 0:
        rows[place] = (-1, 0.0, place, place, node.prediction())
    else:
        split = node.split()
        rows[place] = (split.featureIndex(), split.threshold(), _rows(node.leftChild(), rows),
                       _rows(node.rightChild(), rows), 0.0)
    return place


def train(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Boosted trees trained on the elements of ``pages`` made-up pages."""
    rows = []
    for seed in range(pages):
        nodes = Tree(page(seed)).nodes
        rows += [(float(n.main), x) for n, x in zip(nodes[1:], features(nodes))]
    table = pa.table({"label": [r[0] for r in rows], "x": [r[1] for r in rows]})
    data = spark.createDataFrame(table).select("label", array_to_vector("x").alias("features")).coalesce(2)
    model = GBTClassifier(maxIter=25, maxDepth=5, stepSize=0.3, seed=1).fit(data)
    trees = []
    for weight, tree in zip(model.treeWeights, model.trees):
        nodes = []
        _rows(tree._java_obj.rootNode(), nodes)
        trees.append((float(weight), nodes))
    return Trees(trees)


def decode(nodes: list[Node], chances: np.ndarray) -> set[int]:
    """Ids of the kept nodes: the most likely choice with no node kept below a dropped one."""
    chances = np.clip(chances, 1e-6, 1 - 1e-6)
    keep = {id(n): x for n, x in zip(nodes[1:], np.log(chances).tolist())}
    drop = {id(n): x for n, x in zip(nodes[1:], np.log1p(-chances).tolist())}
    for node in reversed(nodes[1:]):
        for child in node.children:
            keep[id(node)] += max(keep[id(child)], drop[id(child)])
            drop[id(node)] += drop[id(child)]
    kept = {id(nodes[0])}
    for node in nodes[1:]:
        if id(node.parent) in kept and keep[id(node)] > drop[id(node)]:
            kept.add(id(node))
    return kept


def blocks(root: Node, kept: set[int]) -> list[str]:
    """Texts of the kept blocks in page order, white space made single spaces."""
    out, text = [], []

    def end() -> None:
        block = " ".join("".join(text).split())
        if block:
            out.append(block)
        text.clear()

    todo = [root]
    while todo:
        item = todo.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            text.append(item)
        elif id(item) in kept:
            if item.tag not in INLINE:
                end()
                todo.append(None)
            todo.extend(reversed(item.items))
    end()
    return out


def main_text(pages: DataFrame, model: Trees, *, id_column: str = "page_id", url_column: str = "url",
              html_column: str = "html") -> DataFrame:
    """The main text of every page, blocks joined by an empty line.

    A NULL, empty or text-free page gives an empty text.  Broken markup is
    read as browsers do where tags end implicitly.  Repeated rows give
    repeated results; other columns are ignored.  One map over the scan.
    """
    def texts(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            out = []
            for start in range(0, len(batch), 64):
                trees = [Tree(h.as_py() or "").nodes for h in batch.column(2).slice(start, 64)]
                rows = [features(nodes) for nodes in trees]
                flat = [row for page_rows in rows for row in page_rows]
                chances = model(np.array(flat)) if flat else np.empty(0)
                at = 0
                for nodes in trees:
                    kept = decode(nodes, chances[at:at + len(nodes) - 1])
                    at += len(nodes) - 1
                    out.append("\n\n".join(blocks(nodes[0], kept)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(out, pa.string()),
                 pa.array([len(t) for t in out], pa.int64())], names=["id", "url", "text", "n_chars"])

    id_type = pages.schema[id_column].dataType.simpleString()
    return (pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"),
                         F.col(html_column).alias("html"))
            .mapInArrow(texts, f"id {id_type}, url string, text string, n_chars long")
            .withColumnRenamed("id", id_column).withColumnRenamed("url", url_column))
