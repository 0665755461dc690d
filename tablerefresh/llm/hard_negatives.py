"""Hard negatives for contrastive training, by an inverted multi-index.

Vectors of a block are cut in half, and each half has a codebook of its own; a
pair of codes is a cell.  A query scores both codebooks once, and a heap visits
cells in the order of the highest score that any of their vectors can have: the
two half scores plus what the cells' radii allow.  The visit ends once no cell
left can change the result, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.scratch import stored
from .vector_parts import Arrays, search_blocks, vector_blocks

#: Vectors of a block, queries searched at a time, and vectors scored between two looks at the bounds.
BLOCK, QUERIES, STEP = 16384, 1024, 1024
#: Codes of each half, and rounds of fitting them.
CODES, ROUNDS = 16, 6


def _codes(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres, each vector's code and each code's radius, by k-means over the whole block."""
    random = np.random.default_rng(len(half))
    centres = half[random.choice(len(half), min(CODES, len(half)), replace=False)]
    squares = (half * half).sum(axis=1)
    for _ in range(ROUNDS):
        code = ((centres * centres).sum(axis=1)[:, None] - 2 * centres @ half.T).argmin(axis=0)
        for c in np.unique(code):
            centres[c] = half[code == c].mean(axis=0)
    apart = np.sqrt(((half - centres[code]) ** 2).sum(axis=1))
    radius = np.zeros(len(centres))
    np.maximum.at(radius, code, apart + 1e-9 * np.sqrt(squares))
    return centres, code, radius


def _indexed(scale: int):
    def index(block: Arrays) -> Arrays:
        vectors = np.floor(scale * block["vectors"])
        middle = vectors.shape[1] // 2
        left, right = _codes(vectors[:, :middle]), _codes(vectors[:, middle:])
        cell = left[1] * len(right[0]) + right[1]
        order = np.argsort(cell, kind="stable")
        ends = np.cumsum(np.bincount(cell, minlength=len(left[0]) * len(right[0])))
        return {"ids": block["ids"][order], "labels": block["tags"][order, 0], "vectors": vectors[order],
                "ends": ends, "left": left[0], "left_radius": left[2], "right": right[0], "right_radius": right[2]}

    return index


def cells_by_bound(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of codes as ``(bound, left code, right code)``, the highest sum of bounds first."""
    a, b = np.argsort(-left), np.argsort(-right)
    high, low = left[a].tolist(), right[b].tolist()
    heap = [(-high[0] - low[0], 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        # The next cell of a row waits behind this one; a row opens when the one before it does.
        if j + 1 < len(low):
            heappush(heap, (-high[i] - low[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(high):
            heappush(heap, (-high[i + 1] - low[0], i + 1, 0))


def visit(block: Arrays, query: np.ndarray, enough: Callable[[float], bool],
          take: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> None:
    """Hand ids, labels and scores to ``take`` until ``enough`` accepts the highest score still possible."""
    middle = len(query) // 2
    halves = []
    for part, name in ((query[:middle], "left"), (query[middle:], "right")):
        length = np.sqrt(part @ part)
        scores = block[name] @ part + length * block[f"{name}_radius"]
        halves.append(scores + 1e-9 * (np.abs(scores) + length) + 1e-6)  # bounds are rounded, scores are not
    codes, ends, vectors = len(block["right"]), block["ends"].tolist(), block["vectors"]
    cells: list[slice] = []
    scores: list[np.ndarray] = []
    held = 0

    def hand_over() -> None:
        take(np.concatenate([block["ids"][c] for c in cells]),
             np.concatenate([block["labels"][c] for c in cells]), np.concatenate(scores))
        cells.clear()
        scores.clear()

    for bound, i, j in cells_by_bound(*halves):
        at = i * codes + j
        cell = slice(ends[at - 1] if at else 0, ends[at])
        if cell.start == cell.stop:
            continue
        if held >= STEP:
            hand_over()
            held = 0
        if not held and enough(bound):
            return
        cells.append(cell)
        scores.append(vectors[cell] @ query)
        held += cell.stop - cell.start
    if cells:
        hand_over()


class Best:
    """The ``k`` highest scores up to ``ceiling``, ties to smaller ids, carried from block to block."""

    def __init__(self, k: int, ceiling: float = np.inf, floor: float = -np.inf):
        self.k, self.ceiling, self.floor = k, ceiling, floor
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.scores[-1] if len(self.scores) == self.k else self.floor
        good = (scores <= self.ceiling) & (scores >= least)
        if good.any():
            ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
            order = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[order], scores[order]

    def certain(self, bound: float) -> bool:
        """Whether nothing that scores ``bound`` or less can change the result."""
        return bound < self.floor or len(self.scores) == self.k and bound < self.scores[-1]


def _found(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _positives(k: int):
    def search(asked: Arrays, blocks: Iterator[Arrays]) -> pa.RecordBatch:
        best = [Best(k) for _ in asked["ids"]]
        for block in blocks:
            for own, label, query, top in zip(asked["ids"], asked["labels"], asked["vectors"], best):
                def take(ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
                    same = (labels == label) & (ids != own)
                    top.add(ids[same], scores[same])
                visit(block, query, top.certain, take)
        return _found([(own, i, s) for own, top in zip(asked["ids"].tolist(), best)
                       for i, s in zip(top.ids.tolist(), top.scores.astype(np.int64).tolist())],
                      ["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(k: int, low: int, high: int):
    def search(asked: Arrays, blocks: Iterator[Arrays]) -> pa.RecordBatch:
        # Of a positive score s, negatives may score from low% to high%; a negative s allows none.
        windows = [[(s, Best(k, high * s // 100, -(-low * s // 100))) for s in scores if s >= 0]
                   for scores in asked["windows"].tolist()]
        for block in blocks:
            for label, query, found in zip(asked["labels"], asked["vectors"], windows):
                def take(ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
                    other = labels != label
                    for _, window in found:
                        window.add(ids[other], scores[other])
                if found:
                    visit(block, query, lambda bound: all(w.certain(bound) for _, w in found), take)
        return _found([(own, s, i, n) for own, found in zip(asked["ids"].tolist(), windows) for s, w in found
                       for i, n in zip(w.ids.tolist(), w.scores.astype(np.int64).tolist())],
                      ["anchor_id", "positive_score", "negative_id", "negative_score"])

    return search


def hard_negatives(vectors: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and each of its closest positives, the hardest negatives.

    A score is the inner product with the anchor, components counting as
    floor(``scale`` * x).  The ``positives`` highest-scoring other rows of an
    anchor's label are its positives; for each, the ``negatives`` highest-scoring
    rows of other labels are returned whose score is ``low`` to ``high`` percent
    of the positive's, which leaves out likely false negatives and easy ones.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; of equal scores the smaller id
    comes first.

    Rows whose id or label is NULL, or whose vector is NULL or holds NULL, NaN or
    infinity, take no part; vectors of different dimension don't meet.  Exact
    repeats of a row count once; an anchor's id names one row.  Empty tables
    give no rows.  Results are exact while scores stay below 2**53.
    """
    label = F.col(label_column).cast("long")

    def rows(df: DataFrame) -> DataFrame:
        return df.filter(label.isNotNull()).select(F.col(id_column).cast("long").alias("id"),
                                                   F.col(vector_column).alias("vector"), F.array(label).alias("tags"))

    def queries(block: Arrays) -> Arrays:
        return {"ids": block["ids"], "vectors": np.floor(scale * block["vectors"]),
                "labels": block["tags"][:, 0], "windows": block["tags"][:, 1:]}

    def first(df: DataFrame, k: int, score: str, other: str, *of: str) -> DataFrame:
        best = Window.partitionBy(*of).orderBy(F.desc(score), other)
        return df.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    cells = vector_blocks(rows(vectors), BLOCK, _indexed(scale), "cells")
    found = search_blocks(cells, vector_blocks(rows(anchors), QUERIES, queries, "anchors"),
                          "anchor_id long, positive_id long, positive_score long", _positives(positives))
    pairs = stored(first(found, positives, "positive_score", "positive_id", "anchor_id").drop("rank"), "positives")
    scores = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    asked = rows(anchors).join(scores, "id").select("id", "vector", F.concat("tags", "scores"))
    found = search_blocks(cells, vector_blocks(asked, QUERIES, queries, "windows"),
                          "anchor_id long, positive_score long, negative_id long, negative_score long",
                          _negatives(negatives, low, high))
    ranked = first(found, negatives, "negative_score", "negative_id", "anchor_id", "positive_score")
    return pairs.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
