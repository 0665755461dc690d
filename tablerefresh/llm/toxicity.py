"""Score texts for toxicity by a weighted lexicon learned from labelled documents.

Terms are words and beginnings of words, so that inflected forms count.  Texts
are folded first: look-alike letters of other scripts and digits that stand for
letters become the letters they imitate.  An Aho-Corasick automaton finds all
terms in one pass; terms inside exception phrases don't count.  The sum of
weights, relative to the text's length, becomes a score between 0 and 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents from which terms and weights are learned, at most.
SAMPLE = 8000
#: Terms kept, at most: the strongest.
TERMS = 2000
#: Lengths of the beginnings of words that may be terms.
STEMS = range(4, 9)
#: Harmless phrases that hold insulting words, besides those learned from clean documents.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "trash collection")

#: Clean documents in which a phrase must stand to be learned as harmless.
HARMLESS_DOCUMENTS = 5

#: Letters of other scripts and digits, and the Latin letters they look like.
LOOK_ALIKES = str.maketrans(
    "аеорсухіјѕԁһкмтвνοαερικτυ0134578",
    "aeopcyxijsdhkmtbvoaepiktuoieastb")
#: Signs are letters only before others, and an exclamation mark only between them.
SIGNS = str.maketrans("@$!", "asi")
_SIGN = re.compile(r"(?<![@$])[@$]++(?=[^\W\d_])|(?<=[^\W\d_])!(?=[^\W\d_])")
_GAP = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Words in lower case with look-alikes replaced, each with a space before it."""
    text = _SIGN.sub(lambda sign: sign[0].translate(SIGNS), text.lower())
    return " " + _GAP.sub(" ", text.translate(LOOK_ALIKES)).strip() + " "


class Lexicon(NamedTuple):
    weights: dict[str, float]
    slope: float
    offset: float
    exceptions: tuple[str, ...]


def _automaton(weights: dict[str, float], exceptions: Sequence[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in weights.items():
        found.add_word(term, (len(term), weight))
    for phrase in exceptions:
        folded = fold(phrase)
        found.add_word(folded, (len(folded), None))
    found.make_automaton()
    return found


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Sum of the weights of terms outside exceptions over the root of the number of words."""
    if not len(automaton):
        return 0.0
    folded = fold(text)
    matches, spared = [], bytearray(len(folded))
    for end, (length, weight) in automaton.iter(folded):
        if weight is None:
            spared[end - length + 1:end] = b"\1" * (length - 1)
        else:
            matches.append((end - length + 1, weight))
    total = sum(weight for at, weight in matches if not spared[at])
    return total / math.sqrt(max(1, folded.count(" ") - 1))


def _terms(text: str) -> set[str]:
    words = set(fold(text).split())
    return ({f" {w} " for w in words if len(w) > 2}
            | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n})


def _phrases(text: str, weights: dict[str, float]) -> set[str]:
    """Each word that a term matches, with the word before and with the word after it."""
    words = fold(text).split()
    matched = {w for w in set(words) if f" {w} " in weights or any(f" {w[:n]}" in weights for n in STEMS if len(w) > n)}
    return {f"{a} {b}" for a, b in zip(words, words[1:]) if a in matched or b in matched}


def _counted(parts_of: Callable[[str], set[str]]):
    """Count the toxic and the clean documents that hold each part."""
    def rows(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in found:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if label else clean).update(parts_of(text))
        terms = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()),
             pa.array([clean[t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])

    return rows


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve, by Newton steps."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (p - y) + 0.01 * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(beta[0]), float(beta[1])


def learn_lexicon(labelled: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "toxic", sample: int = SAMPLE,
                  exceptions: Sequence[str] = EXCEPTIONS) -> Lexicon:
    """Terms that toxic documents hold far more often than others, with weights.

    ``labelled`` has a text and a label of 0 or 1 per row; rows with a NULL in
    either are left out.  At most ``sample`` documents are used, chosen by a
    hash of their id.  A term counts only if chance does not explain how often
    toxic documents hold it, given the number of terms tried.  Pairs of words
    with a term that clean documents hold, and toxic ones no more often than
    any text, join the ``exceptions``.  Without toxic or without clean documents
    the lexicon is empty.
    """
    chosen = (labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                              F.col(label_column).cast("int").alias("label"))
              .filter("text IS NOT NULL AND label IN (0, 1)")
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample).drop("id").cache())
    docs = {r.label: r["count"] for r in chosen.groupBy("label").count().collect()}
    if len(docs) < 2:
        return Lexicon({}, 1.0, -5.0, tuple(exceptions))
    base = docs[1] / (docs[0] + docs[1])

    def counted(parts_of: Callable[[str], set[str]]) -> DataFrame:
        return (chosen.repartition(chosen.sparkSession.sparkContext.defaultParallelism)
                .mapInArrow(_counted(parts_of), "term string, toxic long, clean long")
                .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))

    counts = counted(_terms).filter("toxic > 2")
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = (F.col("toxic") * F.log(share / base)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0))
    found = (counts.filter(share > base).withColumn("surprise", surprise)
             .filter(F.col("surprise") > 9)
             .orderBy(F.desc("surprise"), F.length("term"), "term").limit(8 * TERMS).collect())
    weights: dict[str, float] = {}
    for row in found:
        term = row.term
        nested = any(term[:n] in weights for n in range(2, len(term) + 1)) or any(
            other.startswith(term) for other in weights)
        if not nested and len(weights) < TERMS:
            weights[term] = (math.log((row.toxic + 0.5) / (docs[1] + 1))
                             - math.log((row.clean + 0.5) / (docs[0] + 1)))

    harmless = (counted(lambda text: _phrases(text, weights))
                .filter((F.col("clean") >= HARMLESS_DOCUMENTS) & (share <= base))
                .orderBy(F.desc("clean"), "term").limit(TERMS).collect())
    exceptions = (*exceptions, *(row.term for row in harmless))

    def measured(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(weights, exceptions)
        for batch in found:
            yield pa.RecordBatch.from_arrays(
                [pa.array([density(t, automaton) for t in batch.column(0).to_pylist()], pa.float64()),
                 batch.column(1)], names=["x", "label"])

    points = chosen.mapInArrow(measured, "x double, label int").collect()
    chosen.unpersist()
    return Lexicon(weights, *_calibrated(np.array([p.x for p in points]), np.array([p.label for p in points])),
                   exceptions)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, *, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of every text.

    A NULL text counts as empty.  Only the text is looked at; repeated rows
    give repeated results.  One map over the scan.
    """
    def scored(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(lexicon.weights, lexicon.exceptions)
        for batch in found:
            x = np.array([density(t.as_py() or "", automaton) for t in batch.column(1)], np.float64)
            score = 1 / (1 + np.exp(-np.clip(lexicon.slope * x + lexicon.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["id", "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(scored, f"id {id_type}, score double")
            .select(F.col("id").alias(id_column), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
