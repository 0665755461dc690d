"""Graph search, hard negatives and spelling forms against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tablerefresh.llm.hard_negatives import hard_negatives
from tablerefresh.llm.spelling import spelling_forms, text_words
from tablerefresh.llm.vector_graph import similar_vectors

VECTORS = "vec_id long, embedding array<double>, label int, part string, score string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: random ones, a dense group, exact copies, and some that can't take part."""
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=12).tolist(), int(rng.integers(3))) for i in range(700)]
    hub = rng.normal(size=12)
    rows += [(i, (hub + 0.01 * rng.normal(size=12)).tolist(), 1) for i in range(700, 1000)]
    rows += [(i, hub.tolist(), i % 2) for i in range(1000, 1040)]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0, 2.0], [1e200] * 12]
    return rows + [(i, v, 1) for i, v in enumerate(odd, 1040)] + [rows[0], (None, hub.tolist(), 1), (1060, hub.tolist(), None)]


def table(spark, rows):
    return spark.createDataFrame([(*r, "a", "b") for r in rows], VECTORS)


def finite(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def test_graph_search_finds_nearly_all_neighbours(spark, vectors):
    df = table(spark, vectors).repartition(3)
    found = {}
    for r in similar_vectors(df, df.filter("vec_id % 20 = 0"), k=5).collect():
        found.setdefault(r.query_id, []).append((r.rank, -r.score, r.vec_id))
    rows = {i: np.array(v) / max(map(abs, v)) for i, v, _ in vectors if i is not None and finite(v) and any(v)}
    hits = total = 0
    for query in [i for i in rows if i % 20 == 0]:
        best = sorted((-float(v @ rows[query] / np.sqrt((v @ v) * (rows[query] @ rows[query]))), i)
                      for i, v in rows.items() if i != query and len(v) == len(rows[query]))[:5]
        got = sorted(found.get(query, []))
        assert len(got) == len(best) and [r for r, _, _ in got] == list(range(1, len(best) + 1))
        assert [g[1:] for g in got] == sorted(g[1:] for g in got)
        hits += sum(g[1] <= best[-1][0] + 1e-12 for g in got)
        total += len(best)
    assert hits >= 0.95 * total
    assert not {None, 1040, 1041, 1042, 1043, 1044, 1045} & {i for got in found.values() for _, _, i in got}


def expected_negatives(rows, is_anchor):
    rows = {i: (np.floor(256 * np.array(v)).astype(int), label)
            for i, v, label in rows if i is not None and label is not None and finite(v) and max(map(abs, v)) < 1e9}
    out = set()
    for a in filter(is_anchor, rows):
        scored = sorted((-int(v @ rows[a][0]), i, label) for i, (v, label) in rows.items()
                        if i != a and len(v) == len(rows[a][0]))
        for s, p, _ in [x for x in scored if x[2] == rows[a][1]][:5]:
            near = [x for x in scored if x[2] != rows[a][1] and -50 * s <= -100 * x[0] <= -95 * s]
            out |= {(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(near[:3], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, vectors):
    rows = [r for r in vectors if r[0] != 1047]
    df = table(spark, rows).repartition(3)
    got = [tuple(r) for r in hard_negatives(df, df.filter("vec_id % 25 = 0")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_negatives(rows, lambda i: i % 25 == 0)


def test_vector_searches_take_empty_tables(spark, vectors):
    df, none = table(spark, vectors[:40]), table(spark, [])
    for a, b in ((df, none), (none, df), (none, none)):
        assert similar_vectors(a, b).count() == 0
        assert hard_negatives(a, b).count() == 0


def edits(word, letters):
    for i in range(len(word) + 1):
        for c in letters:
            yield word[:i] + c + word[i:]
            if i < len(word):
                yield word[:i] + c + word[i + 1:]
        yield word[:i] + word[i + 1:]


def test_spelling_forms_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tablerefresh.llm.spelling.PART", 50)
    rng = random.Random(3)
    letters = "abcdeé"
    counts = Counter({"".join(rng.choice(letters) for _ in range(rng.choice((6, 6, 7, 8)))): 5 * 6 ** rng.randrange(4)
                      for _ in range(900)})
    for word in list(counts)[:300]:  # made-up misspellings
        counts[rng.choice(list(edits(word, letters)))] += rng.choice((2, 5, 9))
    counts["y" * 3000] = 7
    words = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 9)], "word string, n int")
    words = words.selectExpr("explode(array_repeat(word, n)) AS word")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(words).collect()}

    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: {e for e in edits(w, letters) if e in kept and e != w} if len(w) < 99 else set() for w in kept}
    form = {w: min(near[w], key=lambda e: (-kept[e], e), default=None) for w in kept}
    form = {w: f if f and kept[f] >= 5 * kept[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert got == {w: (form[w], root(w), kept[w], len(near[w]), kept.get(form[w])) for w in kept}
    assert sum(len(x) for x in near.values()) > 500 and any(form[f] for f in form.values() if f)


def test_words_of_odd_texts(spark, odd_docs, no_docs):
    assert text_words(no_docs).count() == 0
    assert spelling_forms(text_words(no_docs)).count() == 0
    words = text_words(odd_docs).filter("doc_id IN (2, 3, 4, 6, 8)").collect()
    assert sorted((r.doc_id, len(r.word)) for r in words) == [(6, 30000), (8, 1), (8, 9)]
    assert spelling_forms(text_words(odd_docs), min_count=1).filter("length(word) = 30000").count() == 1
