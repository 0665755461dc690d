"""Near duplicates, shared passages, mixing, vector search, web pages and the pipeline."""

from __future__ import annotations

import time

import numpy as np
import pytest

import corpus_pipeline
from tablerefresh.llm import html_text
from tablerefresh.llm.html_layouts import page
from tablerefresh.llm.mixing import mix_sources, with_copies
from tablerefresh.llm.near_duplicates import near_duplicates, without_near_duplicates
from tablerefresh.llm.paragraph_dedup import shared_passages, tuned_bands
from tablerefresh.llm.vector_search import top_k

from .conftest import prose


def groups_by_brute_force(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = ({tuple(words[k:k + size]) for k in range(len(words) - size + 1)}
                   or ({tuple(words)} if words else set()))
    group = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs):
    texts = {}
    for i in range(0, 120, 4):
        words = prose(i, 100).split()
        texts[i] = " ".join(words)
        texts[i + 1] = " ".join(words[:50] + ["new"] + words[51:])
        texts[i + 2] = " ".join(words[:i % 60 + 30])
    texts |= {200: None, 201: "", 202: "one", 203: "ONE"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=2).collect()}
    assert found == groups_by_brute_force(texts, 2, 80)
    odd = near_duplicates(odd_docs).collect()
    assert len(odd) == 10 and {r.component_id for r in odd if r.doc_id == 7} == {1}
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 8]
    assert near_duplicates(no_docs).count() == 0


def test_all_edited_copies_join_their_original(spark):
    original = prose(500, 100).split()
    texts = {0: " ".join(original)}
    for i in range(1, 300):
        words = list(original)
        for k in np.random.default_rng(i).choice(49, 5, replace=False):
            words[2 * k + 1] = f"edit{i}x{k}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs, shingle_words=2).collect()} == {0}


def test_a_passage_is_found_wherever_it_stands(spark, odd_docs, no_docs):
    passage = prose(77, 70)
    docs = [(i, f"{prose(i, 40 + i)} {passage} {prose(100 + i, 30)}") for i in range(5)]
    docs += [(i, prose(i, 150)) for i in range(10, 20)] + [(30, None), (31, "")]
    found = shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(5))
    texts = dict(docs)
    assert all(texts[r.doc_id][r.start:r.end] in passage for r in found)
    assert sum(r.kept for r in found) == 1
    assert {r.doc_id for r in shared_passages(odd_docs).collect()} == {1, 7}
    assert shared_passages(no_docs).count() == 0
    assert tuned_bands(0.8, 0.95) == (2, 1)


def test_equal_passages_are_found_behind_variants(spark):
    words = prose(600, 70).split()
    docs = []
    for i in range(40):
        variant = [f"edit{i}x{k}" if k % 9 == i % 9 else w for k, w in enumerate(words)]
        docs.append((i, f"{prose(700 + i, 30)} {' '.join(variant)} {prose(800 + i, 30)}"))
    docs += [(i, f"{prose(700 + i, 30)} {' '.join(words)} {prose(800 + i, 30)}") for i in (90, 91)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    assert {90, 91} <= {r.doc_id for r in shared_passages(docs).collect()}


def test_mix_reaches_its_targets(spark, odd_docs, no_docs):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 10 = 1 THEN 'b' ELSE 'a' END AS source",
        "repeat('w ', int(10 + id % 50)) AS text")
    rows = with_copies(docs).select("document.source", "size", "source_size", "target", "copies").collect()
    assert len(rows) == 3000 and all(0 <= r.copies <= 3 for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    total = sum(r.size for r in rows)
    assert abs(sum(t for t, _ in targets.values()) - total) < 1
    assert abs(targets["b"][0] - 3 * targets["b"][1]) < 1  # two shares of six are over its limit
    assert abs(targets[None][0] / targets["a"][0] - 3) < 1e-6
    for source, (target, _) in targets.items():
        assert abs(sum(r.size * r.copies for r in rows if r.source == source) - target) < 60
    mixed = mix_sources(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == mix_sources(odd_docs).count()
    assert mix_sources(no_docs).count() == 0


def test_search_matches_brute_force(spark):
    vectors = np.random.default_rng(5).normal(size=(700, 40)).astype(np.float32)
    vectors[10] = vectors[20]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 40), (1002, [float("nan")] * 40), (1003, [1.0, 2.0]), (1004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = top_k(table, table.filter("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    scaled = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64)
    expected = []
    for q in range(0, 700, 100):
        scores = scaled @ scaled[q]
        near = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        expected += [(q, k + 1, i, scores[i]) for k, i in enumerate(near)]
    assert [tuple(r) for r in found] == expected


@pytest.fixture(scope="module")
def trees(spark):
    return html_text.train(spark)


def extracted(model, html):
    nodes = html_text.Tree(html).nodes
    return "\n\n".join(html_text.blocks(nodes[0], html_text.decode(nodes, model(np.array(html_text.features(nodes))))))


def test_articles_in_containers_that_tell_nothing(trees):
    # A made-up article of twelve paragraphs in layouts without telling tags or names.
    paragraphs = [prose(i, 20 + 3 * i).capitalize() + "." for i in range(12)]
    article = "<h1>A plain title</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs)
    menu = "<ul>" + "".join(f'<li><a href="/{i}">{prose(90 + i, 2)}</a></li>' for i in range(6)) + "</ul>"
    for body in (article, f"<div>{article}</div>", f'<div class="css-7q">{article}</div>', f"{menu}{article}",
                 f"<table><tr><td>{menu}</td><td>{article}</td></tr></table>",
                 f'{menu}<div class="x1"><div class="x2">{article}</div></div><p>© 2024 Example</p>'):
        assert extracted(trees, f"<html><body>{body}</body></html>") == "\n\n".join(["A plain title", *paragraphs])


@pytest.mark.parametrize("layout", ["named", "plain", "hashed", "table"])
def test_main_text_of_unseen_pages(trees, layout):
    right = kept_chars = main_chars = 0
    for seed in range(10 ** 6, 10 ** 6 + 150):
        nodes = html_text.Tree(page(seed, layout)).nodes
        kept = html_text.decode(nodes, trees(np.array(html_text.features(nodes))))
        right += sum(n.own for n in nodes if n.main and id(n) in kept)
        kept_chars += sum(n.own for n in nodes if id(n) in kept)
        main_chars += sum(n.own for n in nodes if n.main)
    assert right > 0.95 * kept_chars and right > 0.95 * main_chars


def test_unclosed_tags_take_linear_time():
    for tag in ("h2", "q", "div", "b"):
        start = time.perf_counter()
        assert len(html_text.Tree(f"<{tag}>x" * 40000).nodes) == 40001
        assert time.perf_counter() - start < 10


def test_main_text_of_pages(spark, trees):
    model = trees
    right = total = 0
    for seed in range(9000, 9060):
        nodes = html_text.Tree(page(seed)).nodes
        kept = html_text.decode(nodes, model(np.array(html_text.features(nodes))))
        assert all(id(n.parent) in kept for n in nodes[1:] if id(n) in kept)
        right += sum((id(n) in kept) == n.main for n in nodes[1:] if n.own)
        total += sum(1 for n in nodes[1:] if n.own)
    assert right > 0.95 * total
    html = ('<body><nav><a href="/">Home</a> <a href="/b">B</a></nav><article><h1>A &amp;  title</h1><p>One <b>bold</b>\n'
            'word and some more text<p>Second<br>line of text, long enough</article><footer>&copy; us</footer>')
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<div" * 3)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.main_text(pages, model).collect()}
    assert found[1] == "A & title\n\nOne bold word and some more text\n\nSecond line of text, long enough"
    assert found[2] == found[3] == ""


def test_pages_with_elements_left_open():
    def text(html):
        return "".join(x for n in html_text.Tree(html).nodes for x in n.items if isinstance(x, str)).split()

    assert text("<html><head><title>T</title><meta charset=utf-8><body><p>Seen</p></body></html>") == ["Seen"]
    assert text("<head><title>T</title><style>x</style><p>Seen") == ["Seen"]
    assert text("<head><title>T</title>Seen") == ["Seen"]
    assert text("<head><title>T</title></head><div><button><b>no</b></div><p>Seen") == ["Seen"]
    assert text("<div><select><option>no<option>no</div><p>Seen") == ["Seen"]
    assert text("<div><svg><g><title>no</title></g>no</svg>Seen</div>") == ["Seen"]


def test_pipeline_stages_keep_the_columns(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, ""), "test")
            assert docs.columns == columns, name
        docs = corpus_pipeline.STAGES[-1][1](spark, docs, "")
        assert "sequence_id" in docs.columns and docs.count() >= 0
