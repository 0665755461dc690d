"""Approximate nearest neighbours by robust-pruned directed graphs.

Every block of vectors gets a graph of its own.  A greedy search proposes
neighbours for each vector; of these, pruning drops those that are much closer
to a kept neighbour than to the vector itself, so that the edges that stay lead
in different directions.  Queries walk the graph of every block with a beam of
the best vectors met so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vector_parts import Arrays, search_blocks, vector_blocks

#: Vectors of a graph, and queries that walk it at a time.
BLOCK, QUERIES = 8192, 1024
#: Edges that pruning leaves, edges a vector may hold until it is pruned again, and those never pruned.
DEGREE, ROOM, FIXED = 32, 48, 2
#: An edge goes if a kept neighbour is this many times closer to its end than the vector is.
RELAXED = 1.2
#: Vectors kept in a beam while building and while answering queries.
BUILD_BEAM, QUERY_BEAM = 64, 160
#: Vectors linked at a time, and those that each step of a search looks beyond.
BATCH, STEP = 256, 4


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` closest points that each query meets, and their inner products.

    Rows are unit vectors.  Queries walk the graph side by side: each looks
    beyond its best unexplored points until none in its beam is left.  Places
    that stay empty have the product -inf.
    """
    n = len(queries)
    beam = np.full((n, width), start)
    near = np.full((n, width), -np.inf, np.float32)
    near[:, 0] = queries @ points[start]
    fresh = np.zeros((n, width), bool)
    fresh[:, 0] = True
    met = np.zeros((n, len(points)), bool)
    met[:, start] = True
    first = np.empty((n, len(points)), np.int16)
    going = np.arange(n)
    while len(going):
        rows = going[:, None]
        waiting = np.where(fresh[going], near[going], -np.inf)
        pick = np.argpartition(-waiting, STEP, axis=1)[:, :STEP]
        real = np.take_along_axis(waiting, pick, 1) > -np.inf
        fresh[rows, pick] = False
        ahead = edges[beam[rows, pick]]
        ahead = np.where(real[:, :, None], ahead, -1).reshape(len(going), -1)
        place = np.arange(ahead.shape[1], dtype=np.int16)[None, :]
        first[rows, ahead] = place  # of points named twice, one place stands
        new = (ahead >= 0) & ~met[rows, ahead] & (first[rows, ahead] == place)
        row, column = np.nonzero(new)
        found = ahead[row, column]
        met[going[row], found] = True
        products = np.full(ahead.shape, -np.inf, np.float32)
        products[row, column] = np.einsum("ij,ij->i", points[found], queries[going[row]])
        all_near = np.hstack([near[going], products])
        best = np.argpartition(-all_near, width, axis=1)[:, :width]
        near[going] = np.take_along_axis(all_near, best, 1)
        beam[going] = np.take_along_axis(np.hstack([beam[going], ahead]), best, 1)
        fresh[going] = np.take_along_axis(np.hstack([fresh[going], new]), best, 1)
        going = going[fresh[going].any(axis=1)]
    return beam, near


def pruned(points: np.ndarray, ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most DEGREE diverse candidates for each id, the closest first; -1 fills free places."""
    out = np.full((len(ids), ROOM), -1)
    for at in range(0, len(ids), BATCH):
        own, near = ids[at:at + BATCH], candidates[at:at + BATCH]
        vectors = points[near]
        apart = 2 - 2 * np.einsum("ijk,ik->ij", vectors, points[own])
        apart[(near < 0) | (near == own[:, None])] = np.inf
        between = (2 - 2 * vectors @ vectors.transpose(0, 2, 1)) * RELAXED ** 2
        rows = np.arange(len(own))
        for place in range(DEGREE):
            pick = apart.argmin(axis=1)
            some = apart[rows, pick] < np.inf
            if not some.any():
                break
            out[at + rows[some], place] = near[rows, pick][some]
            apart[between[rows, pick] <= apart] = np.inf
            apart[near == near[rows, pick][:, None]] = np.inf
    return out


def graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of each point (-1 for none) and the point at which searches start.

    The first FIXED edges run through all points in random order and always
    stay, so every point can be reached, also in a dense group of near copies.
    """
    n = len(points)
    random = np.random.default_rng(n)
    start = int((points @ points.mean(axis=0)).argmax())
    edges = np.full((n, FIXED + ROOM), -1)
    for i in range(FIXED):
        order = random.permutation(n)
        edges[order, i] = np.roll(order, 1)
    edges[:, FIXED:FIXED + DEGREE // 2] = random.integers(0, n, (n, DEGREE // 2))
    order = random.permutation(n)
    for at in range(0, n, BATCH):
        new = order[at:at + BATCH]
        met, near = beam_search(points, edges, start, points[new], BUILD_BEAM)
        met = np.where(near > -np.inf, met, -1)
        edges[new, FIXED:] = pruned(points, new, np.hstack([met, edges[new, FIXED:]]))
        # Each edge also leads back; a point without room keeps the diverse ones.
        ends = edges[new, FIXED:]
        back, into = np.repeat(new, ROOM)[ends.ravel() >= 0], ends[ends >= 0]
        while len(into):
            by_end = np.argsort(into, kind="stable")
            back, into = back[by_end], into[by_end]
            ids, starts, counts = np.unique(into, return_index=True, return_counts=True)
            place = np.arange(len(into)) - np.repeat(starts, counts)
            now = place < ROOM
            more = np.full((len(ids), ROOM), -1)
            more[np.repeat(np.arange(len(ids)), counts)[now], place[now]] = back[now]
            both = np.hstack([edges[ids, FIXED:], more])
            full = (both >= 0).sum(axis=1) > ROOM
            free = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)
            edges[ids[~full], FIXED:] = free[~full, :ROOM]
            edges[ids[full], FIXED:] = pruned(points, ids[full], free[full])
            back, into = back[~now], into[~now]
    return edges.astype(np.int32), start


def _length(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors divided by a power of two near their largest component, so that squares stay in range."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _not_zero(block: Arrays) -> Arrays:
    some = block["vectors"].any(axis=1)
    return {name: values[some] for name, values in block.items()}


def _indexed(block: Arrays) -> Arrays:
    """The graph of a block's different vectors; ``ids`` of equal ones stand together, the smallest first."""
    block = _not_zero(block)
    if not len(block["ids"]):
        return block
    vectors, same = np.unique(block["vectors"], axis=0, return_inverse=True)
    same = same.ravel()
    order = np.lexsort((block["ids"], same))
    scaled = _scaled(vectors)
    edges, start = graph((scaled / _length(scaled)[:, None]).astype(np.float32))
    return {"ids": block["ids"][order], "ends": np.cumsum(np.bincount(same)), "vectors": vectors,
            "edges": edges, "start": np.array(start)}


def _walk(k: int, width: int):
    def search(asked: Arrays, blocks: Iterator[Arrays]) -> pa.RecordBatch:
        queries = _scaled(asked["vectors"]) if len(asked["ids"]) else asked["vectors"]
        lengths = _length(queries)
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for block in blocks:
            if not len(block["ids"]) or not len(queries):
                continue
            scaled = _scaled(block["vectors"])
            size = _length(scaled)
            beam, near = beam_search((scaled / size[:, None]).astype(np.float32), block["edges"],
                                     int(block["start"]), (queries / lengths[:, None]).astype(np.float32),
                                     max(width, k + 1, STEP + 1))
            ends = block["ends"]
            starts = np.concatenate([[0], ends[:-1]])
            for i, own in enumerate(asked["ids"]):
                met = beam[i][near[i] > -np.inf]
                scores = (scaled[met] * queries[i]).sum(axis=1) / (size[met] * lengths[i])
                best = np.argsort(-scores, kind="stable")[:k + 1]
                last = scores[best[-1]]  # vectors as near as the last one may have smaller ids
                best = np.flatnonzero(scores >= last)
                # Of equal vectors, no more than k + 1 can be among the k nearest others.
                ids = [block["ids"][starts[m]:min(ends[m], starts[m] + k + 1)] for m in met[best]]
                scores = np.repeat(scores[best], [len(x) for x in ids])
                ids = np.concatenate(ids)
                order = np.lexsort((ids, -scores))
                order = order[ids[order] != own][:k]
                found.append((np.full(len(order), own), ids[order], scores[order]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                          names=["query_id", "vec_id", "score"])

    return search


def similar_vectors(vectors: DataFrame, queries: DataFrame, *, k: int = 5, width: int = QUERY_BEAM,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest cosine that each query finds among all others.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine
    in double precision; of equal ones the smaller id comes first.  The search is
    approximate: a wider beam finds more and takes longer.  Vectors that are
    NULL, zero or hold NULL, NaN or infinity take no part, nor do rows without
    an id; vectors of different dimension don't meet.  A query never finds its
    own id.  Exact repeats of a row count once, and empty tables give no rows.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).cast("long"), F.col(vector_column))

    blocks = vector_blocks(rows(vectors), BLOCK, _indexed, "graphs")
    asked = vector_blocks(rows(queries), QUERIES, _not_zero, "queries")
    found = search_blocks(blocks, asked, "query_id long, vec_id long, score double", _walk(k, width))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
