"""Timelines, similar texts, column summaries and keys against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tablerefresh.operators.keys import keys_and_dependencies, with_lone_values
from tablerefresh.operators.places import others_within
from tablerefresh.operators.similar_text import similar_entries, similar_texts
from tablerefresh.operators.timelines import overlaps, previous_of_others


def moment(n):
    return dt.datetime(2023, 1, 1) + dt.timedelta(days=9 * n)


def test_previous_event_of_another_id(spark):
    rng = random.Random(1)
    # Long runs of one id, also over months, and moments that several ids share.
    events = {(rng.choice((1, 1, 1, 2, 3)), rng.choice("ab"), moment(rng.randrange(60))) for _ in range(90)}
    events |= {(4, "c", moment(n)) for n in range(9)} | {(5, "c", moment(0))}
    got = previous_of_others(spark.createDataFrame(sorted(events), "i int, k string, t timestamp_ntz"), "k", "t", "i")
    assert {tuple(r) for r in got.collect()} == {
        (i, k, t, *min(((u, j) for j, l, u in events if l == k and j != i and u < t),
                       key=lambda x: (-x[0].timestamp(), x[1]), default=(None, None))) for i, k, t in events}


def test_overlaps(spark):
    rng = random.Random(2)
    spans = [("ab"[n % 2], a := rng.randrange(50), rng.choice((None, a + 1, a + 3, a + 40))) for n in range(60)]
    spans.append(("c", 1, 2))
    df = spark.createDataFrame([(k, moment(a), b and moment(b)) for k, a, b in spans], "k string, a timestamp_ntz, b timestamp_ntz")
    got = {r.k: tuple(r)[1:] for r in overlaps(df, "k", "a", "b").collect()}
    for key in "abc":
        own = [(a, math.inf if b is None else b) for k, a, b in spans if k == key]
        pairs = sum(p[0] < q[1] and q[0] < p[1] for p, q in itertools.combinations(own, 2))
        peak, at = max((sum(a <= t < b for a, b in own), -t) for t, _ in own)
        assert got[key] == (len(own), pairs, peak, moment(-at))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j: min(left + 1, row[j] + 1, row[j - 1] + (c != b[j - 1])),
                                        initial=i))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_similar_texts(spark, most):
    rng = random.Random(3)
    texts = sorted({"".join(rng.choice("abé🔥") for _ in range(rng.randrange(9))) for _ in range(150)})
    got = similar_texts(spark.createDataFrame([(t,) for t in texts + texts[:9] + [None]], "t string"), "t", most)
    rows = [tuple(r) for r in got.collect()]
    expected = {(a, b, distance(a, b)) for a, b in itertools.combinations(texts, 2) if distance(a, b) <= most}
    assert len(rows) == len(expected) and set(rows) == expected


@pytest.mark.parametrize("crowd, percent", [(2000, 80), (3, 80), (0, 80), (0, 55)])
def test_similar_entries(spark, crowd, percent):
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 1)
    rows = []
    for n in range(240):  # made-up comments: variants of six texts of 1 to 45 words
        words = [f"w{n % 6}x{i}" for i in range((1, 4, 5, 9, 20, 45)[n % 6])]
        words = [w for w in words if rng.random() > 0.08] + [f"extra{rng.randrange(9)}"] * (rng.random() < 0.4)
        rng.shuffle(words)
        rows.append((n % 200, rng.choice("aab"), start + dt.timedelta(hours=rng.randrange(96)), " ".join(words)))
    rows += [(500, "a", start, None), (501, "a", start, " "), (None, "a", start, rows[5][3]), (502, "a", None, rows[5][3])]
    expected = {}
    for (i, k, s, a), (j, m, t, b) in itertools.product(rows[:240], repeat=2):
        a, b = set(a.split()), set(b.split())
        if i < j and k == m and abs(s - t) <= dt.timedelta(hours=24) and a and b and 100 * len(a & b) >= percent * len(a | b):
            expected[i, j] = max(expected.get((i, j), 0), len(a & b) / len(a | b))
    df = spark.createDataFrame(rows * 2, "id int, k string, t timestamp_ntz, s string")
    found = similar_entries(df, "k", "t", "s", "id", percent=percent, crowd=crowd)
    assert {(r.a, r.b): r.similarity for r in found.collect()} == expected and len(expected) > 100


def test_similar_entries_are_not_sent_whole_to_every_task(spark, tmp_path):
    # Made-up comments of 60 words each, in a file whose size says little about the rows made from it.
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit("word"), i + F.col("id") % 7)))
    spark.range(300).select("id", F.lit("c").alias("k"), F.lit(dt.datetime(2024, 3, 1)).cast("timestamp_ntz").alias("t"),
                            words.alias("s")).write.parquet(str(tmp_path / "entries"))
    found = similar_entries(spark.read.parquet(str(tmp_path / "entries")), "k", "t", "s", "id")
    plan = found._jdf.queryExecution().executedPlan().toString()
    sent = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert all("LeftAnti" in line or "LeftSemi" in line for line in sent) and "SortMergeJoin" in plan
    # The words of entries that are near no other aren't sent at all: both sides keep only entries to be compared.
    assert sum("LeftSemi" in line and "[entry" in line for line in plan.splitlines()) == 2


def brute_keys(rows, names):
    """All minimal keys and dependencies, by comparing the groups of every set of columns."""
    rows, found = sorted(set(rows)), []
    for size in range(len(names) + 1):
        for some in itertools.combinations(range(len(names)), size):
            smaller = [f for f in found if set(f[1]) < set(some)]
            groups = {}
            for r in rows:
                groups.setdefault(tuple(r[i] for i in some), []).append(r)
            if len(groups) == len(rows):
                if not any(k == "key" for k, _, _ in smaller):
                    found.append(("key", some, None))
                continue
            for c in set(range(len(names))) - set(some):
                if all(len({r[c] for r in g}) == 1 for g in groups.values()) and not any(f[2] == c for f in smaller):
                    found.append(("dependency", some, c))
    return {(k, tuple(sorted(names[i] for i in some)), c if c is None else names[c]) for k, some, c in found}


@pytest.mark.parametrize("seed", range(3))
def test_keys_and_dependencies(spark, seed):
    rng = random.Random(seed)
    rows = [(a := rng.randrange(4), rng.randrange(5), a % 2, rng.randrange(6), 1, rng.randrange(9)) for _ in range(40)]
    names = ["b", "a", "c c", "d", "e", "f"]
    got = keys_and_dependencies(spark.createDataFrame(rows + rows[:5], names))
    assert len(got) == len(set(map(str, got)))
    assert {(k, tuple(c), d) for k, c, d in got} == brute_keys(rows, names)


def test_keys_tell_odd_values_apart(spark):
    rows = [(1, None, -0.0, [None, 1]), (2, (None, 1), 0.0, [1, None]), (3, (None, None), math.nan, None), (4, (1, None), math.nan, [])]
    df = spark.createDataFrame(rows, "id int, s struct<a: int, b: int>, x double, l array<int>")
    keys = {tuple(c) for k, c, _ in keys_and_dependencies(df) if k == "key"}
    assert keys == {("id",), ("s",), ("l",)}
    assert keys_and_dependencies(df.limit(0)) == keys_and_dependencies(df.limit(1)) == [("key", [], None)]


def test_values_that_only_one_row_has(spark):
    rows = [(1, None, "x"), (2, "a", "x"), (3, "a", None), (3, "b", None), (4, None, None), (5, "c", "y")]
    df = spark.createDataFrame([(n, *map(str, r)) for n, r in enumerate(rows)], "row long, c0 string, c1 string, c2 string")
    flags = {tuple(r["values"]): r.lone for r in with_lone_values(df, 3).collect()}
    assert flags == {tuple(map(str, r)): [[o[c] for o in rows].count(r[c]) == 1 for c in range(3)] for r in rows}
    found = keys_and_dependencies(spark.createDataFrame(rows * 2, "n int, s string, t string"))
    assert {(k, tuple(c), d) for k, c, d in found} == brute_keys([tuple(map(str, r)) for r in rows], ["n", "s", "t"])


def test_places_within_a_kilometre(spark):
    rng = random.Random(7)
    # Made-up places around a pole, on the 180th meridian and in a town; every fifth id has more than one.
    centres = [(89.999, 10.0, 180.0), (-17.0, 180.0, 0.01), (45.0, 7.0, 0.01)]
    places = [(n % 100, lat + rng.uniform(-0.001, 0.001) * (1 if lat > 80 else 10), long + rng.uniform(-spread, spread))
              for n in range(130) for lat, long, spread in [centres[n % 3]]]
    places = [(i, lat, long - 360 if long > 180 else long) for i, lat, long in places] + [(1, 91.0, 0.0), (2, math.nan, 0.0), (None, 1.0, 1.0)]

    def apart(a, b):
        (p, q), (r, s) = ((math.radians(v) for v in x) for x in (a, b))
        flat = [(math.cos(u) * math.cos(v), math.cos(u) * math.sin(v), math.sin(u)) for u, v in ((p, q), (r, s))]
        return 2 * 6371.0088 * math.asin(math.dist(*flat) / 2)

    good = [p for p in places if p[0] is not None and abs(p[1]) <= 90]
    found = others_within(spark.createDataFrame(places * 2, "i int, a double, b double"), "i", "a", "b", 1.0).collect()
    assert sorted(tuple(r) for r in found) == sorted(
        (i, a, b, len({j for j, c, d in good if j != i and apart((a, b), (c, d)) <= 1})) for i, a, b in good)
    assert max(r.nearby for r in found) > 10


@pytest.mark.parametrize("km", [0.5, 700.0, 15000.0])
def test_places_all_over_the_earth(spark, tmp_path, km):
    rng = random.Random(8)
    # Made-up places: the poles, both sides of the 180th meridian, and neighbours half a kilometre away or less.
    places = [(lat, long) for lat in (-90.0, -89.998, -0.0, 60.0, 89.996, 90.0) for long in (-180.0, -179.999, 0.0, 180.0)]
    places += [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(max(-90.0, lat - rng.uniform(0, 0.004)), long) for lat, long in places]
    rows = [(n % 100, lat, long) for n, (lat, long) in enumerate(places)]
    spark.createDataFrame(rows * 2 + [(None, 1.0, 1.0), (1, None, 1.0)], "i int, a double, b double").write.parquet(str(tmp_path / "places"))
    found = others_within(spark.read.parquet(str(tmp_path / "places")), "i", "a", "b", km)

    def apart(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        chord = math.sin((a - c) / 2) ** 2 + math.sin((b - d) / 2) ** 2 * math.cos(a) * math.cos(c)
        return 2 * 6371.0088 * math.asin(math.sqrt(min(chord, 1)))

    assert sorted(map(tuple, found.collect())) == sorted(
        (i, a, b, len({j for j, c, d in rows if j != i and apart(a, b, c, d) <= km})) for i, a, b in rows)
    # Places are listed under several cells, so they may be far more than the size of the file suggests.
    plan = found._jdf.queryExecution().executedPlan().toString()
    compared = [line for line in plan.splitlines() if "Join" in line and "ASIN" in line]
    assert compared and all("SortMergeJoin" in line for line in compared)
