"""Word shingles, MinHash signatures and candidate pairs from sorted signatures.

A signature of 128 minima is read as 16 runs of 8, one for each order of an
LSH forest.  In every order the signatures are sorted; texts that agree in the
first values of a run stand next to each other.  Where few texts agree, the
first three values make a region; where many do, a region is walked in
overlapping blocks, whose members agree in more values the denser the region
is.  Within a block, texts are compared by one bit of each of the 128 minima,
and the most similar pairs that hold the block together become candidates: at
most one per text, so that large groups of copies give as many pairs as texts.

These pairs join most copies.  For what they leave apart, ``regions`` and
``close_apart`` find every text that is close to one of another component.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.scratch import stored

ORDERS, DEPTH, FIRST = 16, 8, 3
MINIMA = ORDERS * DEPTH
#: Texts of a region compared with one another at a time.
BLOCK = 1024
#: Texts outside the largest component of a region from which on it is parted.
CROWD = 4 * BLOCK
#: Differing bits of 128 up to which a pair is worth an exact check.  At a
#: similarity of 0.8 a tenth differs, 12.8 on average with a deviation of 3.4.
MAX_BITS = 28

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_UPPER = {c: c + 32 for c in range(65, 91)}
_random = np.random.default_rng(20240229)
_MULTIPLY = _random.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Hashes of words met by this worker; starts afresh when full.
_hashes: dict[str, int] = {}
_REMEMBERED = 150_000


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def word_hashes(words: list[str]) -> np.ndarray:
    """64-bit hashes of the words, A-Z in lower case; the same on every worker."""
    if len(_hashes) > _REMEMBERED:
        _hashes.clear()
    for word in words:
        if word not in _hashes:
            _hashes[word] = xxhash.xxh3_64_intdigest(word.translate(_UPPER))
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    words = _WORD.findall(text) if text else []
    if not words:
        return np.empty(0, np.uint64)
    h = word_hashes(words)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(h.tobytes())], np.uint64)
    runs = h[:len(h) - size + 1] * _PLACE[0]
    for i in range(1, size):
        runs = _mixed(runs) + h[i:len(h) - size + 1 + i] * _PLACE[i]
    return np.unique(_mixed(runs))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 128 minima of a non-empty set, as 32-bit numbers."""
    low = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 256):
        np.minimum(low, (shingles[i:i + 256, None] * _MULTIPLY).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def _spanning_pairs(bits: np.ndarray) -> Iterator[tuple[int, int]]:
    """The closest pairs that connect a block, by Prim's algorithm; pairs too far apart are left out."""
    n = len(bits)
    nearest, best = np.zeros(n, np.int64), np.full(n, 255, np.int64)
    waiting = np.ones(n, bool)
    at = 0
    for _ in range(n - 1):
        waiting[at] = False
        apart = np.bitwise_count(bits ^ bits[at]).sum(axis=1, dtype=np.int64)
        closer = waiting & (apart < best)
        best[closer], nearest[closer] = apart[closer], at
        at = int(np.where(waiting, best, 999).argmin())
        if best[at] <= MAX_BITS:
            yield int(nearest[at]), at


def _neighbours(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of one sorted part of the orders; columns place, bits, id."""
    def table(ids: np.ndarray, a: list, b: list) -> pa.RecordBatch:
        a, b = ids[np.array(a, np.int64)], ids[np.array(b, np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))],
                                          names=["a", "b"])

    def pairs(place: np.ndarray, bits: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        same = (place[1:] == place[:-1]).all(axis=1)
        edges = np.flatnonzero(np.concatenate(([True], ~same, [True])))
        left, right = [], []
        sizes = np.diff(edges)
        two = edges[:-1][sizes == 2]
        close = two[np.bitwise_count(bits[two] ^ bits[two + 1]).sum(axis=1) <= MAX_BITS]
        left.extend(close)
        right.extend(close + 1)
        for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
            for at in range(start, start + max(1, size - BLOCK // 2), BLOCK // 2):
                end = min(at + BLOCK, start + size)
                for a, b in _spanning_pairs(bits[at:end]):
                    left.append(at + a)
                    right.append(at + b)
        return table(ids, left, right)

    held = None
    for batch in found:
        if not len(batch):
            continue
        place = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(len(batch), -1)
        rows = [place[:, :1 + 4 * FIRST],
                np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(len(batch), -1),
                batch.column(2).to_numpy(zero_copy_only=False)]
        if held:
            rows = [np.concatenate(x) for x in zip(held, rows)]
        # The last region may go on in the next batch; of a very large one the last block does.
        first = len(rows[0]) - int((rows[0][::-1] == rows[0][-1]).all(axis=1).argmin() or len(rows[0]))
        if len(rows[0]) - first > 8 * BLOCK:
            yield pairs(*rows)
            held = [x[-BLOCK // 2:] for x in rows]
        else:
            if first:
                yield pairs(*(x[:first] for x in rows))
            held = [x[first:] for x in rows]
    if held:
        yield pairs(*held)


def _region_rows(texts: DataFrame, depth: int) -> DataFrame:
    """Every text in its region of each order: those agree in the first ``depth`` minima."""
    def region(order: Column, depth: int) -> Column:
        return F.xxhash64(order, F.substring(F.col("signature"), order * (4 * DEPTH) + 1, F.lit(4 * depth)))

    orders = F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)),
                         lambda i: F.struct(region(i, depth).alias("region"), region(i, depth - 1).alias("wider")))
    return texts.select(F.explode(orders).alias("at"), "id", "bits", "component").select("at.*", "id", "bits", "component")


def regions(texts: DataFrame) -> DataFrame:
    """Every text in its region of each order: ``region``, ``id``, ``bits`` and ``component``.

    Texts of a region agree in three minima.  If more than CROWD of them stand
    outside its largest component, as texts do that share a long template, the
    region is parted by the next minima, up to eight.  A pair at a similarity of
    0.8 agrees in eight minima of some order in 95% of cases, in three always.
    """
    rows = _region_rows(texts, FIRST)
    done = None
    for depth in range(FIRST + 1, DEPTH + 1):
        crowded = stored(rows.groupBy("region", "component").agg(F.count("*").alias("n"))
                         .groupBy("region").agg((F.sum("n") - F.max("n")).alias("apart"))
                         .filter(F.col("apart") > CROWD).select(F.col("region").alias("wider")), "crowded")
        if crowded.isEmpty():
            break
        calm = rows.drop("wider").join(crowded, F.col("region") == F.col("wider"), "left_anti")
        done = calm if done is None else done.union(calm)
        rows = _region_rows(texts, depth).join(crowded, "wider", "left_semi").select(
            "region", "wider", "id", "bits", "component")
    rows = rows.drop("wider")
    return rows if done is None else done.union(rows)


def _close_apart(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of groups that are close to one of another component."""
    for batch in found:
        out = []
        for ids, components, all_asks, bits in zip(*(c.to_pylist() for c in batch.columns)):
            component, asks = np.array(components), np.array(all_asks)
            bits = np.frombuffer(b"".join(bits), np.uint64).reshape(len(ids), -1)
            close = np.zeros(len(ids), bool)
            for at in np.flatnonzero(asks):
                near = ((np.bitwise_count(bits ^ bits[at]).sum(axis=1) <= MAX_BITS)
                        & (component != component[at]))
                close |= near
                close[at] |= near.any()
            rows = sorted((ids[i], components[i], all_asks[i]) for i in np.flatnonzero(close))
            # The same rows often meet in several orders: a group named by its rows can be dropped once it repeats.
            group = xxhash.xxh3_64_intdigest(repr(rows).encode()) >> 1
            out.extend((group, *row) for row in rows)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_())
        columns = zip(*out) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["group", "id", "component", "asks"])


def close_apart(dealt: DataFrame) -> DataFrame:
    """The rows of ``dealt`` regions that may link two components, without their bits."""
    columns = ["id", "component", "asks", "bits"]
    return (dealt.groupBy("group").agg(F.collect_list(F.struct(*columns)).alias("members"))
            .select(*(F.col(f"members.{c}").alias(c) for c in columns))
            .mapInArrow(_close_apart, "group long, id long, component long, asks boolean").distinct())


def candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` of ids, a < b, that may be similar.

    ``signatures`` has ``id`` (long) and ``signature`` (128 big-endian 32-bit
    minima).  Orders are sorted over all tasks by value, so a region that holds
    a large share of all texts is spread over tasks as well.  A pair parted by
    the edge of a task in one order meets in the others.
    """
    orders = F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda i: F.concat(
        F.unhex(F.lpad(F.hex(i), 2, "0")),
        F.substring(F.col("signature"), i * (4 * DEPTH) + 1, F.lit(4 * DEPTH))))
    rows = signatures.select(F.explode(orders).alias("place"), "bits", "id")
    return (rows.repartitionByRange("place").sortWithinPartitions("place", "id")
            .mapInArrow(_neighbours, "a long, b long").distinct())
