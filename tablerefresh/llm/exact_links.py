"""Exact links within regions: sets of shingles of which any two are compared.

Rows of one region are dealt into groups of bounded size, so that a region with
a large share of all rows is spread over tasks.  In a group, the sets in common
are counted for one row against all others at a time, and linked rows join one
component at once, so a group gives fewer links than it has rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.scratch import stored


def divided_regions(rows: DataFrame, block: int) -> DataFrame:
    """Rows of regions that hold more than one component, dealt into groups.

    ``rows`` has ``region`` (long), ``id``, ``component`` and any other
    columns; ``group`` and ``asks`` replace the region.  Two rows of a region in
    different components meet in a group in which one of them asks.  Rows of a
    region's largest component never ask, so a large component next to a few
    other rows costs no more than its size.  Groups have about twice ``block``
    rows at most.
    """
    divided = (rows.groupBy("region", "component").agg(F.count("*").alias("n"))
               .groupBy("region").agg(F.sum("n").alias("rows"), F.max("n").alias("most"),
                                      F.max_by("component", "n").alias("largest"))
               .filter("rows > most")
               .select("region", "largest", F.ceil(F.col("rows") / block).alias("parts"),
                       F.ceil((F.col("rows") - F.col("most")) / block).alias("asking_parts")))
    # Stored, so that the groups of one region are dealt to different tasks.
    placed = stored(rows.join(divided, "region"), "regions")
    kept = [c for c in rows.columns if c != "region"]
    first = F.lit(0).cast("long")

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        own, others = ("asking_parts", "parts") if asks else ("parts", "asking_parts")
        return rows.select("region", F.pmod(F.xxhash64("id"), F.col(own)).alias(own),
                           F.explode(F.sequence(first, F.col(others) - 1)).alias(others),
                           *kept, F.lit(asks).alias("asks"))

    # In a region of one group, a row that asks is also there for others to find.
    asking = F.col("component") != F.col("largest")
    one = placed.filter("parts = 1").select(F.xxhash64("region", first, first).alias("group"), *kept,
                                            asking.alias("asks"))
    several = placed.filter("parts > 1")
    return one.union(dealt(several, False).unionByName(dealt(several.filter(asking), True))
                     .select(F.xxhash64("region", "parts", "asking_parts").alias("group"), *kept, "asks"))


def _links(percent: int):
    def rows(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            left, right = [], []
            for ids, components, asks, sets in zip(*(c.to_pylist() for c in batch.columns)):
                component = np.array(components)
                sizes = np.array([len(s) // 8 for s in sets])
                starts = np.cumsum(sizes) - sizes
                different, codes = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
                own = np.zeros(len(different), np.int32)
                for at in np.flatnonzero(asks):
                    mine = codes[starts[at]:starts[at] + sizes[at]]
                    own[mine] = 1
                    both = np.add.reduceat(own[codes], starts)
                    own[mine] = 0
                    linked = 100 * both >= percent * (sizes[at] + sizes - both)
                    for other in np.flatnonzero(linked & (component != component[at])):
                        if component[other] != component[at]:
                            left.append(ids[at])
                            right.append(ids[other])
                            component[component == component[other]] = component[at]
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())],
                                             names=["a", "b"])

    return rows, "a long, b long"


def exact_links(dealt: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join all rows of a group with ``percent`` of their union in common.

    ``dealt`` has ``group``, ``id``, ``component`` and ``asks``; ``sets`` has
    ``id`` and ``shingles``, the sorted distinct hashes of a set that isn't empty.
    """
    columns = ["id", "component", "asks", "shingles"]
    return (dealt.join(sets, "id").groupBy("group").agg(F.collect_list(F.struct(*columns)).alias("members"))
            .select(*(F.col(f"members.{c}").alias(c) for c in columns)).mapInArrow(*_links(percent)))
