"""Value conversions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import decimal
import random
import struct

import numpy
import pytest

from tablerefresh.functions import values

SCHEMA = ("id int, flag boolean, small smallint, ratio double, amount decimal(12,2), "
          "at timestamp_ntz, day date, span interval day to second, note string, "
          "tags array<int>, raw binary, detail struct<code:string,level:int>, f32 float")

ROWS = [
    (1, True, 7, 0.1, decimal.Decimal("12.30"), dt.datetime(2024, 3, 10, 2, 30, 0, 123456),
     dt.date(2024, 2, 29), dt.timedelta(days=1, hours=2, minutes=3, seconds=4, microseconds=500000),
     "", [1, 2], bytearray(b"\x01\xff"), ("A1", 3), 0.1),
    (2, False, -3, 0.1 + 0.2, decimal.Decimal("-0.05"), None, None, None, "NaN", [], bytearray(b""),
     (None, None), float("nan")),
    (3, None, None, float("nan"), None, None, None, None, None, None, None, None, None),
    (4, None, None, 1e-20, None, None, None, None, None, [None, 5], None, ("B2", None), None),
    (5, None, None, -0.0, None, None, None, None, None, None, None, None, None),
    (None, None, None, None, None, None, None, None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_normalize_missing(spark, table):
    inf = spark.createDataFrame([(float("inf"), float("-inf"), 1e25)], "a double, b double, c double")
    assert values.normalize_missing(inf).collect()[0] == (float("inf"), float("-inf"), 1e25)
    out = by_id(values.normalize_missing(table))
    assert out[3]["ratio"] is None and out[2]["f32"] is None
    assert out[1]["note"] == "" and out[2]["note"] == "NaN"
    assert out[1]["ratio"] == 0.1
    assert values.normalize_missing(table).columns == table.columns


def test_coerce_bool_int(table):
    out = values.coerce_bool_int(table)
    types = dict(out.dtypes)
    assert types["id"] == "bigint" and types["small"] == "bigint" and types["flag"] == "boolean"
    rows = by_id(out)
    assert rows[1]["small"] == 7 and rows[1]["flag"] is True and rows[2]["small"] == -3


def test_coerce_temporal_ignores_the_session_zone(spark, table):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = by_id(values.coerce_temporal(table))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[1]["at"] == dt.datetime(2024, 3, 10, 2, 30, 0, 123456)
    assert rows[1]["day"] == dt.date(2024, 2, 29)


def test_coerce_decimal(table):
    out = values.coerce_decimal(table)
    assert dict(out.dtypes)["ratio"] == "decimal(38,18)"
    assert dict(out.dtypes)["amount"] == "decimal(12,2)"
    rows = by_id(out)
    assert rows[1]["ratio"] == decimal.Decimal("0.1")
    assert rows[2]["ratio"] == decimal.Decimal("0.30000000000000004")
    assert rows[4]["ratio"] == 0
    assert rows[3]["ratio"] is None and rows[2]["f32"] is None
    assert rows[1]["f32"] == decimal.Decimal("0.1")
    assert rows[1]["amount"] == decimal.Decimal("12.30")


@pytest.mark.parametrize("bad", [1e25, 1e20, -1e20, float("inf"), float("-inf")])
def test_coerce_decimal_fails_on_values_that_do_not_fit(spark, bad):
    df = spark.createDataFrame([(1.0,), (bad,)], "x double")
    with pytest.raises(Exception, match="out of range"):
        values.coerce_decimal(df).collect()


def test_coerce_decimal_keeps_the_largest_value_that_fits(spark):
    largest = 9.999999999999998e19
    df = spark.createDataFrame([(largest,)], "x double")
    assert values.coerce_decimal(df).collect()[0][0] == decimal.Decimal(repr(largest))


def _digits(text: str) -> str:
    mantissa = text.lower().lstrip("-").split("e")[0].replace(".", "")
    return mantissa.strip("0")


def test_shortest_decimal_against_python(spark):
    """Python's repr is the shortest round-trip text; equally short texts
    that read back as the same double are accepted too."""
    random.seed(7)
    xs = [random.random() * 2 for _ in range(3000)]
    xs += [random.uniform(-1e6, 1e6) for _ in range(3000)]
    xs += [struct.unpack("d", struct.pack("Q", random.getrandbits(63)))[0] for _ in range(20000)]
    xs = [x for x in xs if x == x and 1e-3 <= abs(x) < 1e19]
    xs += [0.1, 0.1 + 0.2, 2.82879384806159e17, 8.051564862026772e18, 123456789012.345]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.selectExpr("x", f"{values.shortest_text_sql('x', df.schema['x'].dataType)} AS s").collect()
    for x, s in got:
        assert float(s) == x, (x, s)
        assert len(_digits(s)) <= len(_digits(repr(x))), (x, s, repr(x))


def test_coerce_decimal_matches_shortest_text_in_every_row(spark):
    """The staged conversion of whole columns against Python's repr, with
    short and 17-digit values, NaN, NULL and negative zero in one frame."""
    random.seed(11)
    xs = [random.random() * 2 for _ in range(2000)]
    xs += [random.uniform(-1e6, 1e6) for _ in range(2000)]
    xs += [round(random.uniform(-1e4, 1e4), 2) for _ in range(2000)]
    xs += [struct.unpack("d", struct.pack("Q", random.getrandbits(63)))[0] for _ in range(8000)]
    xs = [x for x in xs if x == x and (x == 0 or 1e-3 <= abs(x) < 1e19)]
    xs += [0.1, 0.1 + 0.2, -0.0, 2.82879384806159e17, float("nan"), None]
    floats = [struct.unpack("f", struct.pack("f", x))[0] if x is not None and x == x and abs(x) < 1e6 else None
              for x in xs]
    df = spark.createDataFrame([(i, x, f) for i, (x, f) in enumerate(zip(xs, floats))],
                               "i int, x double, f float")
    scale = decimal.Decimal(1).scaleb(-18)
    wide = decimal.Context(prec=60)
    for i, x, f in values.coerce_decimal(df).collect():
        want = xs[i]
        if want is None or want != want:
            assert x is None
        else:
            assert x == decimal.Decimal(repr(want)).quantize(scale, decimal.ROUND_HALF_UP, wide), (want, x)
        if floats[i] is None:
            assert f is None
        else:
            shortest = decimal.Decimal(str(numpy.float32(floats[i])))
            assert f == shortest.quantize(scale, decimal.ROUND_HALF_UP, wide), (floats[i], f)


def test_coerce_decimal_keeps_columns_named_like_its_helpers(spark):
    df = spark.createDataFrame([(0.1, "a", 2.5, 7)],
                               "x double, `_float_0_text` string, `_float_0_value` double, n int")
    out = values.prepare_rows(df)
    assert out.columns == df.columns
    assert out.collect()[0] == (decimal.Decimal("0.1"), "a", decimal.Decimal("2.5"), 7)


def test_stringify_other(table):
    out = values.stringify_other(table)
    types = dict(out.dtypes)
    assert types["tags"] == types["raw"] == types["detail"] == types["span"] == "string"
    rows = by_id(out)
    assert rows[1]["tags"] == "[1,2]" and rows[2]["tags"] == "[]" and rows[4]["tags"] == "[null,5]"
    assert rows[1]["raw"] == "01FF" and rows[2]["raw"] == ""
    assert rows[1]["detail"] == '{"code":"A1","level":3}'
    assert rows[2]["detail"] == "{}" and rows[4]["detail"] == '{"code":"B2"}'
    assert rows[1]["span"] == "INTERVAL '1 02:03:04.5' DAY TO SECOND"
    assert rows[3]["tags"] is None and rows[3]["detail"] is None
    assert rows[1]["ratio"] == 0.1


def test_prepare_rows_keeps_order_and_count(spark, table):
    out = values.prepare_rows(table)
    assert out.columns == table.columns
    assert dict(out.dtypes) == {
        "id": "bigint", "flag": "boolean", "small": "bigint", "ratio": "decimal(38,18)",
        "amount": "decimal(12,2)", "at": "timestamp_ntz", "day": "date", "span": "string",
        "note": "string", "tags": "string", "raw": "string", "detail": "string",
        "f32": "decimal(38,18)"}
    assert out.count() == len(ROWS)
    rows = by_id(out)
    assert rows[1]["flag"] is True and rows[1]["small"] == 7
    assert rows[1]["ratio"] == decimal.Decimal("0.1") and rows[1]["tags"] == "[1,2]"
