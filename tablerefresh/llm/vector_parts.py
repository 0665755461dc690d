"""Vector tables as blocks of bounded size, and the search of query blocks in them.

A block is one row whose ``data`` holds numpy arrays.  Blocks are made by the
tasks that read the vectors, so indexing needs no shuffle and no vector or id
can be hot.  For a search, blocks are dealt into parts; each part meets each
block of queries once, reads the queries first and then one block at a time, so
a task holds two blocks however many vectors there are.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.scratch import stored

Arrays = dict[str, np.ndarray]


def packed(arrays: Arrays) -> bytes:
    """Arrays as bytes."""
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpacked(data: bytes) -> Arrays:
    """The arrays of ``packed``."""
    with np.load(io.BytesIO(data)) as found:
        return dict(found)


def usable(vector: pa.Scalar) -> np.ndarray | None:
    """The components in double precision; None for a vector that is NULL, empty or not finite throughout."""
    if not vector.is_valid or not len(vector.values) or vector.values.null_count:
        return None
    values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
    return values if np.isfinite(values).all() else None


def vector_blocks(rows: DataFrame, size: int, index: Callable[[Arrays], Arrays], name: str) -> DataFrame:
    """Blocks of at most ``size`` vectors of equal dimension, as ``dims``, ``block`` and ``data``.

    ``rows`` has an id, a vector and maybe an array of integers, in this order.
    ``index`` gets arrays ``ids``, ``vectors`` and ``tags``, with a row for each
    vector (shorter tags end in -1), and returns those to keep.  Rows without an
    id or a usable vector are left out, and exact repeats within a block too.
    """
    def block(ids: list, vectors: list, tags: list) -> pa.RecordBatch:
        longest = max(map(len, tags))
        tags = [t + [-1] * (longest - len(t)) for t in tags]
        arrays = {"ids": np.array(ids, np.int64), "vectors": np.stack(vectors),
                  "tags": np.array(tags, np.int64).reshape(len(ids), -1)}
        if len(set(ids)) < len(ids):
            rows = np.hstack([a.reshape(len(ids), -1).view(np.int64) for a in arrays.values()])
            first = np.sort(np.unique(rows, axis=0, return_index=True)[1])
            arrays = {name: a[first] for name, a in arrays.items()}
        data = packed(index(arrays))
        return pa.RecordBatch.from_arrays([pa.array([len(vectors[0])], pa.int32()), pa.array([data], pa.binary())],
                                          names=["dims", "data"])

    def blocks(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list, list]] = {}
        for batch in found:
            tags = batch.column(2).to_pylist() if batch.num_columns > 2 else [[]] * len(batch)
            for vec_id, vector, tag in zip(batch.column(0).to_pylist(), batch.column(1), tags):
                values = usable(vector)
                if vec_id is None or values is None:
                    continue
                held = waiting.setdefault(len(values), ([], [], []))
                for column, value in zip(held, (vec_id, values, tag)):
                    column.append(value)
                if len(held[0]) == size:
                    yield block(*waiting.pop(len(values)))
        for held in waiting.values():
            yield block(*held)

    made = rows.mapInArrow(blocks, "dims int, data binary")
    return stored(made.select("dims", F.xxhash64("data").alias("block"), "data"), name)


def search_blocks(blocks: DataFrame, queries: DataFrame, schema: str,
                  search: Callable[[Arrays, Iterator[Arrays]], pa.RecordBatch]) -> DataFrame:
    """What ``search`` finds for every block of queries in every part of the blocks.

    Both tables come from ``vector_blocks``; blocks of different dimension
    don't meet.  ``search`` gets the arrays of a block of queries and an
    iterator over those of the blocks of a part, and can carry what it has found
    from one block to the next.
    """
    spark = blocks.sparkSession
    # Enough parts to keep all cores busy, and no more than one for every eight blocks beyond that.
    count = blocks.count()
    parts = max(1, min(count, max(2 * spark.sparkContext.defaultParallelism, count // 8)))
    placed = blocks.withColumn("part", F.pmod("block", F.lit(parts)))
    asked = queries.select("dims", F.col("block").alias("asked"), "data")
    # Lists of blocks and parts have a row for thousands of vectors, so they can be sent to every task.
    rows = (placed.join(F.broadcast(asked.drop("data")), "dims")
            .select("part", "asked", F.lit(1).alias("kind"), "data")
            .union(asked.join(F.broadcast(placed.select("dims", "part").distinct()), "dims")
                   .select("part", "asked", F.lit(0), "data")))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((kind.as_py(), data) for batch in batches for kind, data in zip(batch.column(2), batch.column(3)))
        ahead = next(rows, None)

        def part() -> Iterator[Arrays]:
            nonlocal ahead
            ahead = next(rows, None)
            while ahead and ahead[0] == 1:
                yield unpacked(ahead[1].as_py())
                ahead = next(rows, None)

        while ahead:
            yield search(unpacked(ahead[1].as_py()), part())

    return rows.repartition("part", "asked").sortWithinPartitions("part", "asked", "kind").mapInArrow(found, schema)
