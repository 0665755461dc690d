"""Words grouped by spelling: misspellings are led back to the word they come from.

Words are points in a space of letter counts.  One inserted, deleted or replaced
letter moves a point by at most two in all, so a word's neighbours lie in a
small part of a k-d tree.  The upper splits of the tree deal words to tasks;
within a task the tree goes on for each length, and the order of letters decides
about the words that counts leave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.scratch import stored

#: Counts that describe a word: letters share one if their code points are equal modulo this number.
COUNTS = 32
#: Words of the sample that fits the upper splits, and words that a task is meant to hold.
SAMPLE, PART = 100_000, 4096
#: Words of a leaf, and numbers compared at a time.
LEAF, CHUNK = 32, 1 << 22

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
               letters: str = r"[A-Za-zÀ-ÿ]") -> DataFrame:
    """One row ``(id, word)`` for each run of letters in a text, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text_column), F.lit(f"({letters}+)"))
    return docs.select(F.col(id_column), F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", UPPER, LOWER))


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word holds the letters of each count, and its length in the last column."""
    lengths = np.array([len(w) for w in words], np.int64)
    folded = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % COUNTS
    place = np.repeat(np.arange(len(words)), lengths) * COUNTS + folded
    counts = np.bincount(place, minlength=len(words) * COUNTS).reshape(-1, COUNTS)
    return np.hstack([counts, lengths[:, None]]).astype(np.int32)


Splits = list[tuple[int, int, int, int]]


def upper_splits(points: np.ndarray, parts: int) -> Splits:
    """A k-d tree of at most ``parts`` leaves as ``(dimension, highest value to the left, left, right)``.

    A child below zero, -1 - p, is part p.  Points that are equal stay together.
    """
    nodes: Splits = []
    leaves = 0

    def grow(points: np.ndarray, parts: int) -> int:
        nonlocal leaves
        spread = points.var(axis=0)
        if parts > 1 and spread.any():
            values = points[:, spread.argmax()]
            at = min(int(np.median(values)), int(values.max()) - 1)
            left = values <= at
            share = min(parts - 1, max(1, round(parts * left.mean())))
            node = len(nodes)
            nodes.append((0, 0, 0, 0))
            nodes[node] = (int(spread.argmax()), at, grow(points[left], share), grow(points[~left], parts - share))
            return node
        leaves += 1
        return -leaves

    grow(points, parts)
    return nodes


def parts_in_reach(nodes: Splits, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each part, the points that may have neighbours there and whether each belongs to it.

    Neighbours have the same length, and letter counts at a distance of two at
    most, or are one letter longer, at a distance of one.
    """
    counts, lengths = points[:, :COUNTS], points[:, COUNTS]
    least, most = np.zeros(COUNTS + 1, np.int64), np.full(COUNTS + 1, np.iinfo(np.int32).max)
    waiting = [(0 if nodes else -1, np.arange(len(points)), least, most)]
    while waiting:
        node, who, low, high = waiting.pop()
        near = counts[who]
        apart = (np.maximum(low[:-1] - near, 0) + np.maximum(near - high[:-1], 0)).sum(axis=1)
        longer = low[-1] - lengths[who]  # by how much the shortest word there is longer
        reached = (lengths[who] <= high[-1]) & (longer <= 1) & (apart <= np.where(longer == 1, 1, 2))
        who, home = who[reached], ((apart == 0) & (longer <= 0) & (lengths[who] <= high[-1]))[reached]
        if not len(who):
            continue
        if node < 0:
            yield -1 - node, who, home
            continue
        dim, at, left, right = nodes[node]
        below, above = high.copy(), low.copy()
        below[dim], above[dim] = at, at + 1
        waiting += [(left, who, low, below), (right, who, above, high)]


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of code points differ by one replaced code point, or by one that ``long`` has more."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    n = short.shape[1]
    start = np.cumprod(short == long[:, :n], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    end = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    return start + end >= n


def near_pairs(members: list[str], asked: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of asked words and members that one edit apart, for members of one length.

    Asked words have that length or are one letter shorter.  The tree is built
    on the way down: asked words whose distance to the box around a node's
    members is too large don't follow.
    """
    points, queries = letter_counts(members)[:, :COUNTS], letter_counts(asked)[:, :COUNTS]
    codes, asked_codes = _codes(members), _codes(asked)
    reach = 2 if len(members[0]) == len(asked[0]) else 1
    waiting = [(np.arange(len(members)), np.arange(len(asked)))]
    while waiting:
        inside, who = waiting.pop()
        box = points[inside]
        low, high = box.min(axis=0), box.max(axis=0)
        near = queries[who]
        who = who[(np.maximum(low - near, 0) + np.maximum(near - high, 0)).sum(axis=1) <= reach]
        if not len(who):
            continue
        spread = high - low
        if len(inside) > LEAF and spread.any():
            values = box[:, box.var(axis=0).argmax()]
            at = np.median(values)
            left = values <= at if at < values.max() else values < at
            waiting += [(inside[left], who), (inside[~left], who)]
            continue
        step = max(1, CHUNK // (len(inside) * COUNTS))
        for at in range(0, len(who), step):
            some = who[at:at + step]
            apart = np.abs(queries[some][:, None] - box[None]).sum(axis=2)
            a, b = np.nonzero(apart <= reach)
            a, b = some[a], inside[b]
            rows = max(1, CHUNK // codes.shape[1])
            for i in range(0, len(a), rows):
                found = _one_edit(asked_codes[a[i:i + rows]], codes[b[i:i + rows]])
                yield a[i:i + rows][found], b[i:i + rows][found]


def _neighbours(part: pa.Table) -> pa.Table:
    """Pairs of near words of one part, each once: the shorter or smaller word asks."""
    words, counts = np.array(part["word"].to_pylist(), object), part["n"].to_numpy()
    home, lengths = part["home"].to_numpy(), np.array([len(w) for w in words])
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for length in np.unique(lengths[home]):
        members = np.flatnonzero(home & (lengths == length))
        for asking in (np.flatnonzero(lengths == length), np.flatnonzero(lengths == length - 1)):
            if not len(asking):
                continue
            for a, b in near_pairs(words[members].tolist(), words[asking].tolist()):
                a, b = asking[a], members[b]
                once = (lengths[a] < lengths[b]) | (words[a] < words[b])
                left.append(a[once])
                right.append(b[once])
    a, b = np.concatenate(left), np.concatenate(right)
    return pa.table({"a": pa.array(words[a], pa.string()), "a_n": counts[a],
                     "b": pa.array(words[b], pa.string()), "b_n": counts[b]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced code point.

    ``vocabulary`` has distinct words ``word`` with a number ``n``; returns
    ``a``, ``a_n``, ``b`` and ``b_n``, each pair once.  The upper splits are
    fitted to a sample of about SAMPLE words at most; all words are placed by them.
    """
    count = vocabulary.count()
    parts = -(-count // PART)
    # Words are chosen by hash, so each task sends its share of the sample and no more.
    chosen = vocabulary.filter(F.pmod(F.xxhash64("word"), F.lit(-(-count // SAMPLE) or 1)) == 0)
    sample = [r.word for r in chosen.select("word").collect()]
    nodes = upper_splits(letter_counts(sample), min(parts, max(1, len(sample) // LEAF))) if sample else []

    def placed(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            if len(batch):
                for part, who, home in parts_in_reach(nodes, letter_counts(batch.column(0).to_pylist())):
                    taken = batch.take(pa.array(who))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(who), part)), *taken.columns,
                                                      pa.array(home)], names=["part", "word", "n", "home"])

    dealt = vocabulary.select("word", "n").mapInArrow(placed, "part long, word string, n long, home boolean")
    return dealt.groupBy("part").applyInArrow(_neighbours, "a string, a_n long, b string, b_n long")


def spelling_forms(words: DataFrame, *, word_column: str = "word", min_length: int = 6, min_count: int = 5,
                   times: int = 5) -> DataFrame:
    """Every word with the more frequent word that it is likely to be a spelling of.

    ``words`` has a row for each occurrence.  Words of ``min_length`` code points
    and ``min_count`` occurrences take part.  A word's ``form`` is the most
    frequent word that differs by one code point (of equal ones the first by
    code point), if it is at least ``times`` (2 or more) as frequent; ``root`` is where
    forms lead in the end, the word itself if it has none.  Also returns ``n``,
    the number of occurrences, ``n_near``, that of words one code point away,
    and ``form_n``, the form's occurrences.  NULL words are ignored, and an
    empty table gives no rows.
    """
    vocabulary = stored(words.groupBy(F.col(word_column).alias("word")).agg(F.count("*").alias("n"))
                        .filter((F.length("word") >= min_length) & (F.col("n") >= min_count)), "vocabulary")
    pairs = stored(near_words(vocabulary), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")).alias("near"))
    both = both.union(pairs.select("b", F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("word"))))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    enough = -F.col("best.n") >= times * F.col("n")
    forms = stored(vocabulary.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, -F.col("best.n")).alias("form_n")),
        "forms")

    # Each pass doubles the way that a root has followed, and frequencies grow along it, so few are needed.
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(roots.join(further, "root", "left")
                      .select("word", F.coalesce("further", "root").alias("root"),
                              F.col("further").isNotNull().alias("moved")), "roots")
        roots = step.drop("moved")
        if step.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
