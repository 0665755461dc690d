"""Exact top-k search over integer vectors by branch and bound.

Vectors are kept in blocks with one row per dimension.  A query adds up inner
products a few dimensions at a time; the length of what is left of both
vectors bounds what a candidate can still gain, and candidates that cannot
reach the query's k-th best score any more are dropped before the next
dimensions are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.scratch import stored

#: Vectors of a block of candidates and of a block of queries.
CANDIDATES, QUERIES = 4096, 512
#: Dimensions added up between two rounds of dropping candidates.
STEP = 16

_BLOCK = "dims int, part long, ids binary, scaled binary"


def _blocks(scale: int, size: int):
    """Pack rows of (id, vector) into blocks of equal dimension."""
    def block(ids: list[int], columns: np.ndarray) -> dict:
        return {"dims": len(columns), "part": hash(ids[0]) & 0x7FFFFFFF, "ids": np.array(ids, "<i8").tobytes(),
                "scaled": np.ascontiguousarray(columns, "<i8").tobytes()}

    schema = pa.schema([("dims", pa.int32()), ("part", pa.int64()), ("ids", pa.binary()), ("scaled", pa.binary())])

    def rows(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[int, tuple[list, list]] = {}
        for batch in found:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                if vec_id is None or not vector.is_valid or vector.values.null_count:
                    continue
                scaled = np.floor(scale * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
                if not (np.abs(scaled) < 2.0 ** 62).all():  # also false for NaN and infinity
                    continue
                ids, vectors = open_blocks.setdefault(len(scaled), ([], []))
                ids.append(vec_id)
                vectors.append(scaled.astype(np.int64))
                if len(ids) == size:
                    yield pa.RecordBatch.from_pylist([block(ids, np.stack(vectors, 1))], schema)
                    del open_blocks[len(scaled)]
        for ids, vectors in open_blocks.values():
            yield pa.RecordBatch.from_pylist([block(ids, np.stack(vectors, 1))], schema)

    return rows


def _rest(columns: np.ndarray) -> np.ndarray:
    """Length of each vector from every STEP-th dimension on; one row per step and a last one of zeros."""
    squares = np.add.reduceat(columns.astype(np.float64) ** 2, range(0, len(columns), STEP), axis=0)
    return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(columns.shape[1])]))


def best_of_block(query: np.ndarray, query_rest: np.ndarray, columns: np.ndarray, rest: np.ndarray,
                  ids: np.ndarray, own: int, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block that may be among the query's k best.

    ``floor`` is a score that k candidates of other blocks already reach.
    """
    alive = np.flatnonzero(ids != own)
    scores = np.zeros(len(alive), columns.dtype)
    for step in range(len(query_rest) - 1):
        dims = slice(step * STEP, (step + 1) * STEP)
        part = columns[dims] if len(alive) == columns.shape[1] else columns[dims][:, alive]
        scores = scores + query[dims] @ part
        gain = rest[step + 1, alive] * query_rest[step + 1]
        gain = gain * (1 + 1e-9) + 1e-6 * (gain > 0)  # bounds are rounded, scores are not
        if len(alive) > k:
            floor = max(floor, float(np.partition(scores - gain, len(alive) - k)[len(alive) - k]))
        keep = scores + gain >= floor
        if not keep.all():
            alive, scores = alive[keep], scores[keep]
    return ids[alive], scores


def _search(k: int):
    def rows(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for dims, ids, scaled, query_ids, queries in zip(*(c.to_pylist() for c in batch.columns)):
                if not dims:
                    continue
                ids, query_ids = np.frombuffer(ids, "<i8"), np.frombuffer(query_ids, "<i8")
                columns = np.frombuffer(scaled, "<i8").reshape(dims, -1)
                queries = np.frombuffer(queries, "<i8").reshape(dims, -1)
                largest = float(np.abs(columns).max()) * float(np.abs(queries).max()) * dims
                if largest < 2.0 ** 52:  # sums stay exact in doubles, which multiply faster
                    columns, queries = columns.astype(np.float64), queries.astype(np.float64)
                rest, query_rest = _rest(columns), _rest(queries)
                out: list[tuple[np.ndarray, ...]] = []
                for i, own in enumerate(query_ids):
                    near, scores = best_of_block(queries[:, i], query_rest[:, i], columns, rest, ids,
                                                 own, k, -np.inf)
                    top = np.lexsort((near, -scores))[:k]
                    out.append((np.full(len(top), own), near[top], scores[top].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                                 names=["query_id", "vec_id", "score"])

    return rows


def top_k(vectors: DataFrame, queries: DataFrame, *, k: int = 10, scale: int = 1024,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Components count as floor(``scale`` * x).  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; of equal scores the smaller id comes
    first.  Vectors that are NULL or hold NULL, NaN or infinity take no part,
    and vectors of different length don't meet.  Rows that repeat an id are
    candidates once each, but a query never finds its own id.

    Every block of candidates meets every block of queries, so memory is
    bounded by two blocks however many vectors there are.
    """
    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return stored(df.select(F.col(id_column).cast("long"), F.col(vector_column))
                      .mapInArrow(_blocks(scale, size), _BLOCK), name)

    candidates = blocks(vectors, CANDIDATES, "vectors")
    asked = blocks(queries, QUERIES, "queries").select(
        "dims", F.col("ids").alias("query_ids"), F.col("scaled").alias("queries"))
    # Each candidate block is a part of its own, to which the query blocks are sent.
    parts = candidates.select("dims", "part").distinct()
    asked = asked.join(parts, "dims")
    found = (candidates.join(asked, ["dims", "part"])
             .select("dims", "ids", "scaled", "query_ids", "queries")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
