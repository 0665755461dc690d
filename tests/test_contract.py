"""Contract checks on rows built here, against a brute-force check in Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablerefresh.operators.contract import (ColumnSpec, Contract, apply_type_contract,
                                             contract_violations, load_integral_doubles,
                                             violation_counts)
from tablerefresh.operators.inference import cast_to_derived, derive_contract, storage_sql_type

CONTRACT = Contract([
    ColumnSpec("incident_id", "int", "INTEGER NOT NULL", nullable=False),
    ColumnSpec("parent_id", "int", "INTEGER"),
    ColumnSpec("oms_id", "int", "INTEGER"),
    ColumnSpec("title", "string", "NVARCHAR(3)", max_length=3),
    ColumnSpec("voltage", "double", "DOUBLE", nullable=False),
    ColumnSpec("created", "timestamp_ntz", "TIMESTAMP"),
])

SCHEMA = "event_id bigint, incident_id bigint, parent_id double, oms_id bigint, title string, voltage double, created string, extra string"

INT_MIN, INT_MAX = -2 ** 31, 2 ** 31 - 1

# Each row breaks the rules its event_id suggests; "\U0001F525" is one code point.
ROWS = [
    (1, 1, 1.0, 5, "abc", 1.0, "2024-01-01 00:00:00", "x"),
    (2, None, 1.5, INT_MAX, "abcd", 2.0, None, None),
    (3, 3, float("inf"), INT_MIN, "\U0001F525\U0001F525\U0001F525", float("nan"), "not a time", ""),
    (4, 2 ** 31, 3e9, INT_MAX + 1, "", None, "2024-02-30 00:00:00", None),
    (5, -2 ** 31 - 1, float("nan"), INT_MIN - 1, "\U0001F525\U0001F525\U0001F525\U0001F525", 0.0, None, None),
    (6, 6, -2.0, None, None, float("-inf"), None, None),
    (6, 6, -2.0, None, None, float("-inf"), None, None),
    (7, None, None, None, None, None, None, None),
]


def expected_violations(rows=ROWS):
    """The rule each cell breaks, computed cell by cell."""
    out = []
    for event_id, incident_id, parent_id, oms_id, title, voltage, created, _ in rows:
        def add(column, rule):
            out.append((incident_id, event_id, column, rule))
        if incident_id is None:
            add("incident_id", "not_null")
        elif not INT_MIN <= incident_id <= INT_MAX:
            add("incident_id", "fits_int32")
        if parent_id is not None and not math.isnan(parent_id):
            if math.isinf(parent_id) or parent_id != math.floor(parent_id):
                add("parent_id", "whole_number")
            elif not INT_MIN <= parent_id <= INT_MAX:
                add("parent_id", "fits_int32")
        if oms_id is not None and not INT_MIN <= oms_id <= INT_MAX:
            add("oms_id", "fits_int32")
        if title is not None and len(title) > 3:
            add("title", "max_length")
        if voltage is None or math.isnan(voltage):
            add("voltage", "not_null")
        if created is not None and created in ("not a time", "2024-02-30 00:00:00"):
            add("created", "castable")
    return out


@pytest.fixture(scope="module")
def source(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def test_violations_match_brute_force(source):
    got = contract_violations(source, CONTRACT, ["incident_id", "event_id"])
    assert got.columns == ["incident_id", "event_id", "column_name", "rule"]
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected_violations())


def test_counts_agree_with_the_rows(source):
    got = {(r["column_name"], r["rule"]): r["rows"] for r in violation_counts(source, CONTRACT).collect()}
    want = Counter((c, r) for _, _, c, r in expected_violations())
    assert got == dict(want)


def test_strict_cast_fails_on_a_violation(source):
    projected = source.drop("event_id", "extra")
    with pytest.raises(Exception, match="contract violation"):
        apply_type_contract(projected, CONTRACT).collect()


def test_strict_cast_of_valid_rows(spark):
    good = spark.createDataFrame([(1, 7.0, 3, "ab", 1.5, "2024-01-01 10:00:00")],
                                 "incident_id bigint, parent_id double, oms_id bigint, title string, voltage double, created string")
    out = apply_type_contract(good, CONTRACT)
    assert dict(out.dtypes) == {"incident_id": "int", "parent_id": "int", "oms_id": "int",
                                "title": "string", "voltage": "double", "created": "timestamp_ntz"}
    assert out.schema["title"].metadata["max_length"] == 3
    assert out.schema["incident_id"].metadata["not_null"] is True
    assert out.collect()[0]["parent_id"] == 7


def test_integral_doubles_brute_force(spark):
    rows = [(i, p, s, y) for i, (p, s, y) in enumerate([
        (1.0, 2.0, 1990.0), (None, float("nan"), 2000.0), (0.5, 1.0, 1.0), (1029326.0, None, None),
        (3e9, 1.0, 1.0), (float("inf"), 1.0, 1.0), (-2147483648.0, 2147483647.0, -0.0),
        (2147483648.0, 0.0, 0.0), (1.0, 1.0, 1.0)])] + [(9, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "incident_id bigint, parent_id double, saidi_rank double, install_year double")

    def fine(v):
        return v is None or math.isnan(v) or (not math.isinf(v) and v == math.floor(v) and INT_MIN <= v <= INT_MAX)

    def as_int(v):
        return None if v is None or math.isnan(v) else int(v)

    want = Counter((i, as_int(p), as_int(s), as_int(y)) for i, p, s, y in rows
                   if fine(p) and fine(s) and fine(y))
    got = load_integral_doubles(df, ["parent_id", "saidi_rank", "install_year"], ["incident_id"])
    assert dict(got.dtypes)["parent_id"] == "int"
    assert Counter(tuple(r) for r in got.collect()) == want


def test_storage_types_and_derived_contract(spark):
    df = spark.createDataFrame([], "a boolean, b tinyint, c int, d bigint, e float, f double, "
                                   "g timestamp, h timestamp_ntz, i date, j decimal(12,2), k string, "
                                   "l array<int>, m binary, n struct<x:int>, o interval day to second")
    assert [storage_sql_type(f.dataType) for f in df.schema.fields] == [
        "BOOLEAN", "BIGINT", "BIGINT", "BIGINT", "DOUBLE", "DOUBLE", "TIMESTAMP", "TIMESTAMP",
        "NVARCHAR(5000)", "NVARCHAR(5000)", "NVARCHAR(5000)", "NVARCHAR(5000)", "NVARCHAR(5000)",
        "NVARCHAR(5000)", "BIGINT"]
    derived = derive_contract(df)
    assert [c.spark_type for c in derived.columns][:8] == [
        "boolean", "bigint", "bigint", "bigint", "double", "double", "timestamp_ntz", "timestamp_ntz"]
    assert dict(cast_to_derived(df).dtypes)["o"] == "bigint"


def test_interval_becomes_microseconds(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.timedelta(days=1, seconds=1, microseconds=5),)], "o interval day to second")
    assert cast_to_derived(df).collect()[0][0] == 86_401_000_005


def test_guards_hold_without_ansi_mode(spark):
    """With ANSI mode off Spark casts overflow silently; the guards still fail the job."""
    from tablerefresh.functions.values import coerce_decimal
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        big = spark.createDataFrame([(1, 0.0, 2 ** 31, "a", 1.0, None)],
                                    "incident_id bigint, parent_id double, oms_id bigint, title string, voltage double, created string")
        with pytest.raises(Exception, match="contract violation"):
            apply_type_contract(big, CONTRACT).collect()
        with pytest.raises(Exception, match="out of range"):
            coerce_decimal(spark.createDataFrame([(1e25,)], "x double")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_length_in_utf16_units(spark):
    """An emoji above U+FFFF is one code point but two UTF-16 units."""
    df = spark.createDataFrame([("\U0001F525\U0001F525",), ("abc",)], "title string")
    spec = [ColumnSpec("title", "string", "NVARCHAR(3)", max_length=3)]
    assert contract_violations(df, Contract(spec), ["title"]).count() == 0
    bad = contract_violations(df, Contract(spec, length_unit="utf16_units"), ["title"]).collect()
    assert [(r.title, r.rule) for r in bad] == [("\U0001F525\U0001F525", "max_length")]


def _random_rows(draw_ints, draw_doubles, draw_texts, n):
    return [(i, draw_ints[i], draw_doubles[i], draw_ints[-i - 1], draw_texts[i], 1.0, None, None)
            for i in range(n)]


finite_or_odd = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True),
                          st.integers(-2 ** 33, 2 ** 33).map(float),
                          st.sampled_from([0.5, -0.5, 2147483647.0, 2147483648.0, -2147483649.0]))
int64s = st.one_of(st.none(), st.integers(-2 ** 63, 2 ** 63 - 1),
                   st.sampled_from([INT_MAX, INT_MAX + 1, INT_MIN, INT_MIN - 1]))
texts = st.one_of(st.none(), st.text(max_size=6))


@settings(max_examples=4, deadline=None)
@given(st.lists(int64s, min_size=40, max_size=40), st.lists(finite_or_odd, min_size=40, max_size=40),
       st.lists(texts, min_size=40, max_size=40))
def test_random_rows_match_brute_force(spark, ints, doubles, strings):
    rows = _random_rows(ints, doubles, strings, 40)
    want = Counter(expected_violations(rows))
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter(tuple(r) for r in contract_violations(df, CONTRACT, ["incident_id", "event_id"]).collect())
    assert got == want


def test_a_rule_broken_by_a_third_of_the_rows_is_counted_whole(spark):
    """One hot rule over many partitions: every violating row is listed and counted."""
    n = 6000
    df = spark.range(n).selectExpr(
        "id AS event_id",
        "id AS incident_id",
        "CAST(NULL AS DOUBLE) AS parent_id",
        "CAST(id AS BIGINT) AS oms_id",
        "CASE WHEN id % 3 = 0 THEN 'abcd' ELSE 'ab' END AS title",
        "1.0D AS voltage",
        "CAST(NULL AS STRING) AS created").repartition(24)
    listed = contract_violations(df, CONTRACT, ["incident_id"])
    assert listed.count() == n // 3
    counts = {(r["column_name"], r["rule"]): r["rows"] for r in violation_counts(df, CONTRACT).collect()}
    assert counts == {("title", "max_length"): n // 3}
