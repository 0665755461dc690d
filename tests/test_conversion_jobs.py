"""Value conversions over legacy_extract, against the same conversion done
cell by cell in Python.

The decimal conversion fails on the whole table by design (it holds 1e25
and infinities), so these tests keep the rows whose doubles fit
decimal(38,18) and check every converted cell of those rows.
"""

from __future__ import annotations

import decimal
import json
import math
import os
from collections import Counter

import pytest

from tablerefresh.functions import values
from tablerefresh.operators.inference import cast_to_derived
from tablerefresh.sources.tables import read_table

decimal.getcontext().prec = 80
SCALE = decimal.Decimal(1).scaleb(-18)
FITS = "ratio IS NULL OR isnan(ratio) OR abs(ratio) < 1e20"


def shortest_decimal(x):
    if x is None or math.isnan(x):
        return None
    return decimal.Decimal(repr(x)).quantize(SCALE, rounding=decimal.ROUND_HALF_UP)


def json_struct(d):
    if d is None:
        return None
    return json.dumps({k: v for k, v in d.asDict().items() if v is not None}, separators=(",", ":"))


def json_list(v):
    return None if v is None else json.dumps(v, separators=(",", ":"))


def hex_text(b):
    return None if b is None else bytes(b).hex().upper()


@pytest.fixture(params=["sf0.01", "odd"])
def legacy(request, spark, data_root):
    return read_table(spark, os.path.join(data_root, request.param), "legacy_extract")


def test_prepare_rows_cell_by_cell(legacy):
    fitting = legacy.where(FITS)
    raw = fitting.collect()
    want = Counter(
        (r.id, r.event_date, r.description, r.amount, r.flag, r.small, shortest_decimal(r.ratio),
         r.day, json_list(r.tags), hex_text(r.raw), json_struct(r.detail)) for r in raw)
    got = Counter(tuple(r) for r in values.prepare_rows(fitting).collect())
    assert got == want
    assert sum(want.values()) == len(raw)


def test_whole_table_fails_only_for_values_that_do_not_fit(legacy):
    if legacy.where(f"NOT ({FITS})").count() == 0:
        pytest.skip("every double fits")
    with pytest.raises(Exception, match="out of range"):
        values.prepare_rows(legacy).collect()


def test_derived_storage_values_cell_by_cell(legacy):
    raw = legacy.collect()

    def ratio(x):
        return None if x is None or math.isnan(x) else x

    want = Counter(
        (r.id, r.event_date, r.description, None if r.amount is None else str(r.amount), r.flag,
         r.small, ratio(r.ratio), None if r.day is None else r.day.isoformat(), json_list(r.tags),
         hex_text(r.raw), json_struct(r.detail)) for r in raw)
    got = Counter(tuple(r) for r in cast_to_derived(legacy).collect())
    assert got == want
