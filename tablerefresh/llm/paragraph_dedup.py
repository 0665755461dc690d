"""Find passages that documents share, by MinHash banding of short paragraphs.

A passage may stand anywhere in a line, so texts are cut where their words say
so: before a word pair whose hash is the smallest of its surroundings.  A
passage thus gives the same paragraphs in every document, but for its edges.
Equal paragraphs are linked at once.  Different ones that collide in a band are
all compared by exact Jaccard similarity of their five-word runs, linked paragraphs form components, and neighbouring
paragraphs of a document are put together to passages again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.scratch import stored
from .exact_links import divided_regions, exact_links
from .minhash import _MULTIPLY, _PLACE, _mixed, shingle_set, word_hashes

SHINGLE = 5
#: Words on either side among which the hash before a cut is the smallest.
REACH = 7
#: Colliding paragraphs compared with one another at a time.
BLOCK = 4096

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tuned_bands(similarity: float, recall: float, most: int = 32) -> tuple[int, int]:
    """The bands and values per band that find pairs of ``similarity`` with ``recall``.

    Short paragraphs rarely share five-word runs by chance, so the fewest
    minima that reach the recall are best; among these, longer bands.
    """
    choices = ((bands * rows, -rows, bands, rows) for rows in (1, 2, 3, 4) for bands in range(1, most + 1)
               if 1 - (1 - similarity ** rows) ** bands >= recall)
    _, _, bands, rows = min(choices)
    return bands, rows


def cuts(pairs: np.ndarray) -> np.ndarray:
    """Places whose hash is the smallest within REACH places on both sides."""
    if not len(pairs):
        return np.empty(0, np.int64)
    padded = np.pad(pairs, REACH, constant_values=np.iinfo(np.uint64).max)
    lowest = np.lib.stride_tricks.sliding_window_view(padded, 2 * REACH + 1).min(axis=1)
    return np.flatnonzero(pairs == lowest)


def paragraphs(text: str, bands: int, rows: int) -> tuple[np.ndarray, ...]:
    """Start, end, number of words, digest and band values of the text's paragraphs."""
    spans = [m.span() for m in _WORD.finditer(text)]
    if len(spans) < SHINGLE:
        return ()
    words = word_hashes([text[a:b] for a, b in spans])
    runs = words[:len(words) - SHINGLE + 1] * _PLACE[0]
    for i in range(1, SHINGLE):
        runs = _mixed(runs) + words[i:len(words) - SHINGLE + 1 + i] * _PLACE[i]
    runs = _mixed(runs)
    edges = np.unique(np.concatenate(([0], cuts(_mixed(words[:-1] * _PLACE[8] + words[1:])), [len(words)])))
    first, last = edges[:-1], edges[1:]
    long = last - first >= SHINGLE
    first, last = first[long], last[long]
    if not len(first):
        return ()
    # The runs of a paragraph end with it; reduceat takes every second part.
    parts = np.column_stack([first, last - SHINGLE + 1]).ravel()
    padded = np.append(runs, np.uint64(0))
    digest = np.add.reduceat(padded, parts)[::2]
    values = []
    for band in range(bands):
        value = np.full(len(first), band, np.uint64)
        for i in range(rows):
            keys = np.append(runs * _MULTIPLY[band * rows + i], np.uint64(0))
            value = _mixed(value) + np.minimum.reduceat(keys, parts)[::2]
        values.append(_mixed(value).view(np.int64))
    spans = np.array(spans)
    return spans[first, 0], spans[last - 1, 1], last - first, digest.view(np.int64), *values


def _listed(bands: int, rows: int):
    names = ["paragraph", "doc_id", "place", "start", "end", "words", "digest", *(f"band{i}" for i in range(bands))]

    def listed(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        for batch in found:
            columns = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                cut = paragraphs(text.as_py(), bands, rows)
                if cut:
                    n = len(cut[0])
                    columns.append((np.arange(next_id, next_id + n), np.full(n, doc_id), np.arange(n), *cut))
                    next_id += n
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*columns)], names=names)

    return listed, ", ".join(f"{n} long" for n in names)


def _run_sets(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in found:
        sets = [shingle_set(part.as_py(), SHINGLE).tobytes() for part in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])


def shared_passages(docs: DataFrame, *, percent: int = 80, recall: float = 0.95, min_words: int = 20,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that two or more documents share.

    Returns one row per passage and document: the document's id, ``start`` and
    ``end`` (characters), ``n_words``, ``component_id`` (equal for passages
    whose first paragraphs are linked), ``first_doc_id`` (a document that keeps
    its copy) and ``kept``: each paragraph stays once in the corpus, and
    passages with kept = false can be cut out.  NULL ids and texts take no part; repeated
    rows of one id share nothing with themselves; other columns are ignored.
    """
    bands, rows = tuned_bands(percent / 100, recall)
    texts = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
             .filter("doc_id IS NOT NULL AND text IS NOT NULL"))
    listed = stored(texts.mapInArrow(*_listed(bands, rows)), "paragraphs")

    # Equal paragraphs are linked by their digest; the first of each digest is compared with all it collides with.
    values = [f"band{i}" for i in range(bands)]
    different = stored(listed.groupBy("digest").agg(
        F.min("paragraph").alias("id"), F.count("*").alias("n"),
        F.min_by(F.struct("doc_id", "start", "end", *values), "paragraph").alias("at")), "different")
    colliding = stored(divided_regions(different.select(
        F.explode(F.array(*(F.col(f"at.{v}") for v in values))).alias("region"), "id",
        F.col("id").alias("component")), BLOCK), "collisions")
    needed = different.join(colliding.select("id").distinct(), "id", "left_semi").select("id", "at.*").drop(*values)
    parts = texts.dropDuplicates(["doc_id"]).join(needed, "doc_id").select(
        "id", F.substring("text", F.col("start") + 1, F.col("end") - F.col("start")).alias("part"))
    sets = stored(parts.mapInArrow(_run_sets, "id long, shingles binary"), "parts")
    groups = connected_components(exact_links(colliding, sets, percent))

    linked = (different.join(groups, "id", "left").filter("n > 1 OR component IS NOT NULL")
              .select("digest", F.coalesce("component", "id").alias("component")))
    members = stored(listed.select("paragraph", "doc_id", "place", "start", "end", "words", "digest")
                     .join(linked, "digest").drop("digest"), "members")
    across = (members.groupBy("component").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                               F.min_by("doc_id", "paragraph").alias("first_doc_id"))
              .filter("low < high").select("component", "first_doc_id"))
    shared = members.join(across, "component").withColumn("kept", F.col("paragraph") == F.col("component"))
    in_order = Window.partitionBy("doc_id").orderBy("paragraph")
    starts = F.coalesce((F.col("paragraph") != F.lag("paragraph").over(in_order) + 1)
                        | (F.col("kept") != F.lag("kept").over(in_order)), F.lit(True))
    return (shared.withColumn("passage", F.sum(starts.cast("int")).over(in_order))
            .groupBy("doc_id", "passage").agg(
                F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
                F.min_by("component", "paragraph").alias("component_id"),
                F.min_by("first_doc_id", "paragraph").alias("first_doc_id"), F.first("kept").alias("kept"))
            .filter(F.col("n_words") >= min_words).drop("passage").withColumnRenamed("doc_id", id_column))
