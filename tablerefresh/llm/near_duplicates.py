"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents with the same set of shingles are one text from the start, so a text
that a third of all documents copy costs no more than any other.  Different
texts become candidates as neighbours in sorted signature orders (see
``minhash``), every candidate is confirmed on the full sets, and confirmed
links give components.  Texts that could still link two components are then
all compared with one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.scratch import released, stored
from .exact_links import divided_regions, exact_links
from .minhash import BLOCK, candidate_pairs, close_apart, regions, shingle_set, signature

#: Ids sent to every task at most, 16 bytes each; a longer list is joined by a shuffle.
SENT = 4_000_000
#: Texts whose shingles a worker holds at a time.
PIECE = 256
#: A name that no column of a document table has.
OTHER_ID = "_near_duplicates_id"


def _signatures(size: int):
    names = ["id", "n_shingles", "digest", "signature", "bits"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]

    def rows(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            out = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                shingles = shingle_set(text.as_py(), size)
                if len(shingles):
                    minima = signature(shingles)
                    out.append((doc_id.as_py(), len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                                minima.astype(">u4").tobytes(),
                                np.packbits((minima & 1).astype(np.uint8)).tobytes()))
                else:
                    out.append((doc_id.as_py(), 0, None, None, None))
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return rows, "id long, n_shingles long, digest binary, signature binary, bits binary"


def _sets(size: int):
    def rows(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for at in range(0, len(batch), PIECE):  # sets are larger than their texts
                ids, texts = batch.slice(at, PIECE).columns
                sets = [shingle_set(text.as_py(), size).tobytes() for text in texts]
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.binary())], names=["id", "shingles"])

    return rows, "id long, shingles binary"


def _confirmed(percent: int):
    def rows(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return rows, "a long, b long"


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the smallest id of its group of near copies.

    Two documents are linked if their sets of ``shingle_words``-word runs share
    at least ``percent`` of their union; a group is what links connect.
    Returns the id, ``n_shingles`` (size of the set), ``component_id`` and
    ``kept`` (the document's id is that smallest one).  A text with fewer words
    is one shingle; NULL texts and texts without words are linked with nothing.
    Rows without an id are in no group and kept.  Repeated rows give repeated
    results; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    spark = docs.sparkSession

    def shingles(ids: DataFrame) -> DataFrame:
        ids = stored(ids.distinct(), "needed")
        # A short list of ids is sent to the texts, which are large and then stay where they are.
        ids = F.broadcast(ids) if ids.count() <= SENT else ids
        return stored(texts.join(ids, "id", "left_semi").mapInArrow(*_sets(shingle_words))
                      .dropDuplicates(["id"]), "shingles")

    def first_links(distinct: DataFrame) -> DataFrame:
        pairs = stored(candidate_pairs(distinct).filter("a < b"), "candidates")
        sets = shingles(pairs.select(F.col("a").alias("id")).union(pairs.select("b")))
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
        return (pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b")
                .mapInArrow(*_confirmed(percent)))

    def further_links(distinct: DataFrame, groups: DataFrame) -> DataFrame:
        # A text whose candidate was refused, or that stood far from its copies, may still have links.
        labelled = stored(distinct.join(groups, "id", "left")
                          .withColumn("component", F.coalesce("component", "id")), "labels")
        apart = stored(close_apart(divided_regions(regions(labelled), BLOCK)), "apart")
        return exact_links(apart, shingles(apart.select("id")), percent)

    with released(spark) as keep_result:
        with released(spark) as keep:
            signed = stored(texts.mapInArrow(*_signatures(shingle_words)), "signatures")
            distinct = keep(signed.filter("id IS NOT NULL AND digest IS NOT NULL").groupBy("digest").agg(
                F.min("id").alias("id"), F.min_by("signature", "id").alias("signature"),
                F.min_by("bits", "id").alias("bits")), "texts")
            signed = keep(signed.select("id", "n_shingles", "digest"), "digests")
        with released(spark) as keep:
            groups = keep(connected_components(first_links(distinct)), "components")
        with released(spark) as keep:
            more = keep(further_links(distinct, groups), "links")
        if not more.isEmpty():
            groups = connected_components(groups.toDF("a", "b").union(more))
        groups = groups.withColumnRenamed("id", "first")

        first = distinct.select("digest", F.col("id").alias("first")).join(groups, "first", "left").select(
            "digest", F.coalesce("component", "first").alias("component"))
        component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
        return keep_result(
            signed.join(first, "digest", "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")), "groups")


def without_near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns kept.

    Of rows that repeat an id, one stays as well.  Options are those of
    ``near_duplicates``.
    """
    found = near_duplicates(docs, id_column=id_column, **options).select(F.col(id_column).alias(OTHER_ID), "kept")
    same = F.col(f"`{id_column}`") == F.col(OTHER_ID)
    dropped = found.filter("NOT kept").select(OTHER_ID).distinct()
    rest = docs.join(dropped, same, "left_anti")
    repeated = found.filter(f"kept AND {OTHER_ID} IS NOT NULL").groupBy(OTHER_ID).count().filter("count > 1")
    if repeated.isEmpty():
        return rest
    repeated = repeated.select(OTHER_ID)
    return rest.join(repeated, same, "left_anti").union(
        rest.join(repeated, same, "left_semi").dropDuplicates([id_column]))
