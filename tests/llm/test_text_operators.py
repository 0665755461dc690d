"""Token counts, packing, quality rules, toxicity and personal data."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tablerefresh.llm import quality, toxicity
from tablerefresh.llm.packing import cut_lengths, pack_documents
from tablerefresh.llm.mixing import with_copies
from tablerefresh.llm.surrogates import FAMILY_NAMES, GIVEN_NAMES, replace_personal_data, surrogate_collisions
from tablerefresh.llm.token_counts import token_counts

from .conftest import prose


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole(vocabulary, text):
    return Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_those_of_whole_texts(odd_docs, no_docs, vocabulary):
    texts = sorted((r.text or "") for r in odd_docs.collect())
    found = token_counts(odd_docs, vocabulary, limit=100).collect()
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in found) == sorted(
        (len(t.encode()), len(whole(vocabulary, t)), len(whole(vocabulary, t)) > 100) for t in texts)
    assert token_counts(no_docs, vocabulary).count() == 0


def test_byte_level_vocabulary_counts_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "two  spaces,\n\nand lines "
    found = token_counts(spark.createDataFrame([(1, text)], "doc_id int, text string"), path).first()
    assert found.n_tokens == len(whole(path, text))


def test_every_token_is_packed_once(odd_docs, no_docs, vocabulary):
    docs = odd_docs.dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces = pack_documents(docs, vocabulary, capacity=256).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, list(np.frombuffer(p.ids, "<u4"))))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    for doc_id, text in texts.items():
        assert [i for _, ids in sorted(documents[doc_id]) for i in ids] == whole(vocabulary, text) + [1]
    assert pack_documents(no_docs, vocabulary).count() == 0


@pytest.mark.parametrize("capacity", [1, 7, 2048])
def test_pieces_add_up_and_fill_their_class(capacity):
    for n in range(1, 3 * capacity + 2):
        lengths = list(cut_lengths(n, capacity))
        assert sum(lengths) == n and all(0 < x <= capacity for x in lengths)


def repeated(words, window=8):
    """Brute force: words within runs that occur twice."""
    runs = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
    return len({i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(window)})


@pytest.mark.parametrize("text", ["a b " * 20, prose(5, 80) + " " + prose(5, 30), prose(6, 50), "a b c", ""])
def test_repeated_words_match_brute_force(text):
    assert quality.repeated_window_words(text.split()) == repeated(text.split())


def test_compression_bands(odd_docs, no_docs):
    press = zstandard.ZstdCompressor(level=3)
    assert quality.within_bands(prose(7, 900).encode(), press)[2]
    assert not quality.within_bands(os.urandom(5000), press)[2]
    assert not quality.within_bands(b"same line again and again\n" * 200, press)[2]
    spoiled = prose(8, 1500) + " spam" * 2000
    assert not quality.within_bands(spoiled.encode(), press)[2]
    for size in (5000, 8100, 8192, 20000):  # half of the text repeats, wherever it stands
        half, spam = prose(9, size // 8).encode()[:size // 2], b"spam " * (size // 10)
        for text in (half + spam, spam + half, half[:size // 4] + spam + half[size // 4:]):
            assert not quality.within_bands(text, press)[2]
        assert quality.within_bands(prose(10, size).encode()[:size], press)[2]
    found = quality.quality_rules(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(r.base_failed and not r.kept for r in found if r.doc_id in (2, 3, 4, 6))
    kept = quality.quality_rules(odd_docs, keep_columns=True)
    assert kept.schema == odd_docs.schema and kept.count() == sum(r.kept for r in found)
    assert quality.quality_rules(no_docs).count() == 0


def test_toxicity_is_learned_and_folded(spark, no_docs):
    # Made-up labelled texts: "grobian" marks the toxic ones.
    rows = [(i, prose(i, 30) + (" grobian" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    labelled = spark.createDataFrame(rows + [(900, None, 1), (901, "x", None)], "doc_id int, text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled, exceptions=("grobian street",))
    asked = [(1, prose(999, 30)), (2, prose(998, 20) + " GR0BIАN!"), (3, "on grobian street " + prose(997, 20)),
             (4, None), (5, "")]
    docs = spark.createDataFrame(asked, "doc_id int, text string")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert found == {1: 0, 2: 1, 3: 0, 4: 0, 5: 0}
    empty = toxicity.learn_lexicon(labelled.limit(0))
    assert toxicity.score_toxicity(docs, empty).filter("predicted = 1").count() == 0


def test_surrogates_keep_kind_and_form(spark, odd_docs, no_docs):
    women, families = GIVEN_NAMES[0].replace(" ", "|"), FAMILY_NAMES[0].replace(" ", "|")
    # Made-up personal data.
    data = {"ann.07@mail.example.org": r"[a-z]{3}\.\d\d@mail\.example\.org", "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
            "+1 (555) 010-9999": r"\+1 \(\d{3}\) \d{3}-\d{4}", "10.20.30.40": r"(\d{1,3}\.){3}\d{1,3}",
            "password=0123abcdef": r"password=[0-9a-f]{10}", "Frau Anna Klein": rf"Frau (?:{women}) (?:{families})"}
    docs = spark.createDataFrame([(i, f"See {e}, or {e}; thanks", "k") for i, e in enumerate(data)],
                                 "doc_id int, text string, key string")
    found = {r.doc_id: r.text for r in replace_personal_data(docs, "secret").collect()}
    for i, (entity, form) in enumerate(data.items()):
        match = re.fullmatch(f"See ({form}), or (.*); thanks", found[i])
        assert match and entity not in found[i] and match[1] == match.groups()[-1], found[i]
    digits = [int(d) for d in re.sub(r"\D", "", found[1])][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    same = replace_personal_data(odd_docs, "secret")
    assert same.columns == odd_docs.columns and same.exceptAll(odd_docs).count() == 0
    assert replace_personal_data(no_docs, "secret").count() == 0


def test_a_person_keeps_one_surrogate_in_a_text(spark):
    # Made-up names.
    text = "Dr. Anna Klein came. Dr. Klein left; Klein's car, Anna and Kleinberg stayed."
    docs = spark.createDataFrame([(1, text), (2, "Klein alone, ann@mail.example.org")], "doc_id int, text string")
    rows = {r.doc_id: r for r in replace_personal_data(docs, "secret", count_column="n").collect()}
    match = re.fullmatch(r"Dr\. (\w+) (\w+) came\. Dr\. (\w+) left; (\w+)'s car, (\w+) and Kleinberg stayed\.", rows[1].text)
    first, last, *others = match.groups()
    assert others == [last, last, first] and last != "Klein" and first != "Anna"
    assert rows[1].n == 2 and rows[2].n == 1 and rows[2].text.startswith("Klein alone, ")


def test_surrogates_of_a_small_domain_stay_distinct(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat('at 10.0.', id div 250, '.', id % 250) AS text")
    assert surrogate_collisions(docs, "secret").count() == 0
    assert replace_personal_data(docs, "secret").select("text").distinct().count() == 2000


def test_no_personal_data_stays_readable(spark):
    # Made-up personal data.
    data = ["555-123-4567", "020 7946 0958", "01 23 45 67 89", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000",
            "2001:db8:85a3::8a2e:370:7334", "Dr. O'Brien", "Anna Klein", "Dr. Jean-Luc Picard Dupont", "Mr. Łukasz Wójcik",
            "Dr. Անի Պետրոսյան", "Иван Петров", *(f"Ms. {a}{b}" for a in "AEIOUWZ" for b in "aeioulz")]
    docs = spark.createDataFrame([(i, f"See {e}; thanks") for i, e in enumerate(data)], "doc_id int, text string")
    found = {r.doc_id: r.text[4:-8] for r in replace_personal_data(docs, "secret").collect()}
    assert len(set(found.values())) == len(data)
    for i, original in enumerate(data):
        parts = [p for p in re.split(r"[ -]", original) if len(p) > 1 and p not in ("Dr.", "Mr.", "Ms.")]
        assert found[i] != original and not set(parts) & set(re.split(r"[ -]", found[i])), (original, found[i])
    for i in (3, 4):
        number = found[i].replace(" ", "")
        assert number[:2] == data[i][:2] and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1
    assert surrogate_collisions(docs, "secret").count() == 0


def test_signs_are_letters_only_within_words():
    assert toxicity.fold("Idiot! 1d!ot, $illy @ss; 5$ a$$ets") == " idiot idiot silly ass s assets "
    assert toxicity.fold("$" * 200_000) == "  "


def test_exceptions_are_learned_and_take_linear_time(spark):
    # Made-up labelled texts: "grobian" marks the toxic ones, but for a street of that name.
    rows = [(i, prose(i, 30) + (" grobian" if i % 4 == 0 else " grobian street" if i % 4 == 1 and i < 60 else ""),
             int(i % 4 == 0)) for i in range(400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id int, text string, toxic int"), exceptions=())
    assert "grobian street" in lexicon.exceptions
    automaton = toxicity._automaton(lexicon.weights, lexicon.exceptions)
    assert toxicity.density("grobian street " * 100_000, automaton) == 0 < toxicity.density("you grobian", automaton)


def test_inclusion_rates_match_the_odds(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('w ', IF(id % 2 = 0, 15, 1000)) AS text",
                                        "IF(id % 3 = 0, 'a', 'b') AS source")
    taken = defaultdict(float)
    for seed in range(4):
        for r in with_copies(docs, weights=(1, 5), seed=seed).groupBy("document.source", "size").avg("copies").collect():
            taken[r.source, r.size] += r["avg(copies)"] / 4
    # 15 words have four binary digits, 1000 have ten.
    assert taken["a", 1000] / taken["a", 15] == pytest.approx(10 / 4, rel=0.15)
    for source, n, share in (("a", 500, 1 / 6), ("b", 1000, 5 / 6)):
        words = n * (15 * taken[source, 15] + 1000 * taken[source, 1000])
        assert words == pytest.approx(share * 1500 * 1015, rel=0.01)
