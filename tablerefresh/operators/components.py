"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import released, stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id that each linked id can reach, as ``(id, component)``.

    ``links`` may repeat, point either way, name an id twice or hold NULLs,
    which link nothing; ids without a link to another id don't appear.

    Alternates two steps until the links stay the same: every id links its
    larger neighbours to its smallest one, then its smaller neighbours and
    itself to the smallest.  The number of links never grows, and long chains
    shorten by a constant factor in each pass.  Smallest neighbours come from a
    partial aggregate and are stored, so that the join with them shuffles both
    sides anew: only then does Spark split an id with very many links over tasks.
    """
    spark = links.sparkSession

    def smallest(edges: DataFrame, of: str, other: str) -> DataFrame:
        return edges.groupBy(F.col(of).alias("hub")).agg(F.min(other).alias("low"))

    def distinct(edges: DataFrame) -> DataFrame:
        return edges.filter("u > v").distinct()

    def state(edges: DataFrame) -> tuple:
        # Equal sums of hashes mean equal sets of links.
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    def contracted(edges: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = stored(smallest(both, "u", "v").select("hub", F.least("hub", "low").alias("low")), "smallest")
        large = stored(distinct(both.filter("v > u").join(low, F.col("u") == F.col("hub"))
                                .select(F.col("v").alias("u"), F.col("low").alias("v"))), "links")
        low = stored(smallest(large, "u", "v"), "smallest")
        small = large.join(low, F.col("u") == F.col("hub"))
        return keep(distinct(small.select(F.col("v").alias("u"), F.col("low").alias("v"))
                             .union(low.select(F.col("hub").alias("u"), F.col("low").alias("v")))), "links")

    with released(spark) as keep_result:
        a, b = F.col(a), F.col(b)
        edges = stored(distinct(links.filter(a.isNotNull() & b.isNotNull())
                                .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))), "links")
        before, now = None, state(edges)
        while before != now:
            with released(spark) as keep:
                edges = contracted(edges, keep)
            before, now = now, state(edges)
        members = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
        return keep_result(members.union(roots), "components")
