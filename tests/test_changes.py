"""Differences between two states of a table."""

from __future__ import annotations

import re

from tablerefresh.operators.reports import changed_rows


def test_changes_of_keys_with_one_and_many_rows(spark):
    schema = "id int, a string, b double"
    before = spark.createDataFrame([(1, "x", 1.0), (2, "x", None), (3, "x", 1.0), (None, "n", 1.0)]
                                   + [(9, str(i), 2.0) for i in range(500)], schema)
    after = spark.createDataFrame([(1, "x", 1.0), (1, "x", 1.0), (2, "y", 0.0), (4, "x", 1.0), (None, "n", None)]
                                  + [(9, str(i), 2.0) for i in range(501)], schema)
    found = changed_rows(before, after, "id")
    assert {tuple(r[:2]) + (tuple(r[2]),) + tuple(r[3:]) for r in found.collect()} == {
        (1, "unchanged", (), 1, 2), (2, "changed", ("a", "b"), 1, 1), (3, "removed", (), 1, 0),
        (4, "added", (), 0, 1), (9, "changed", ("a",), 500, 501), (None, "changed", ("b",), 1, 1)}
    # Only names are collected for a key, never its rows.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"collect_set\([^\n]*?THEN hashes", plan)
    assert changed_rows(before.select("id"), after.select("id"), "id").filter("change = 'changed'").count() == 0


def test_values_of_single_rows_travel_together(spark):
    rows = [(i, str(i), float(i), i % 3) for i in range(50)]
    before = spark.createDataFrame(rows + [(7, "seven", 7.0, 1)], "id int, a string, b double, c int")
    after = spark.createDataFrame([(i, a, b + (i == 4), c) for i, a, b, c in rows], "id int, a string, b double, c int")
    found = changed_rows(before, after, "id")
    assert {r.id: r.changed_columns for r in found.collect() if r.change == "changed"} == {4: ["b"], 7: ["a"]}
    # Only rows of keys with different rows in one state are unfolded into a row for each value.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Generate posexplode[^\n]*\n(?:[^\n]*Project[^\n]*\n)?[^\n]*Join LeftSemi", plan)
