"""The wide-row settings: applied only where the session lacks them, scoped
around the library's own writes, and without effect on results."""

from __future__ import annotations

import uuid

import pytest

from tablerefresh.operators.contract import ColumnSpec, Contract
from tablerefresh.plans.refresh import full_refresh
from tablerefresh.session import WIDE_ROW_SETTINGS, tune_session, wide_row_settings
from tablerefresh.sinks.catalog import CatalogTarget

KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def unset(spark):
    """The session without the setting (the command line sets it), restored afterwards."""
    before = spark.conf.get(KEY, None)
    spark.conf.unset(KEY)
    yield spark
    if before is None:
        spark.conf.unset(KEY)
    else:
        spark.conf.set(KEY, before)


def test_tune_session_keeps_a_setting_the_session_holds(unset):
    unset.conf.set(KEY, "20000")
    assert tune_session(unset) == {}
    assert unset.conf.get(KEY) == "20000"


def test_tune_session_applies_what_is_missing(unset):
    assert tune_session(unset) == WIDE_ROW_SETTINGS
    assert unset.conf.get(KEY) == WIDE_ROW_SETTINGS[KEY]


def test_settings_last_for_the_block_only(unset):
    with wide_row_settings(unset):
        assert unset.conf.get(KEY) == WIDE_ROW_SETTINGS[KEY]
    assert unset.conf.get(KEY, None) is None


def test_a_value_set_inside_the_block_stays(unset):
    with wide_row_settings(unset):
        unset.conf.set(KEY, "12000")
    assert unset.conf.get(KEY) == "12000"


def test_a_wide_refresh_loads_the_same_rows_either_way(unset):
    spark = unset
    width = 120
    contract = Contract([ColumnSpec("id", "int", nullable=False)]
                        + [ColumnSpec(f"c{i}", "string", max_length=8) for i in range(width)])
    rows = [(n, *[f"v{n}_{i}" for i in range(width)]) for n in range(20)]
    rows.append((20, *[None] * width))
    schema = "id bigint, " + ", ".join(f"c{i} string" for i in range(width))
    source = spark.createDataFrame(rows, schema)
    loaded = []
    for limit in (None, "8000"):
        if limit:
            spark.conf.set(KEY, limit)
        try:
            target = CatalogTarget(spark, f"wide_{uuid.uuid4().hex[:10]}")
            result = full_refresh(source, target, contract, refreshed_at="2024-02-01 00:00:00",
                                  case="lower")
            loaded.append((result.rows_loaded, sorted(target.read().drop("refresh_date").collect())))
        finally:
            spark.conf.unset(KEY)
    assert loaded[0] == loaded[1]
    assert loaded[0][0] == len(rows)


def test_a_write_leaves_the_session_settings_as_they_were(unset):
    spark = unset
    df = spark.createDataFrame([(1, "a")], "id bigint, note string")
    target = CatalogTarget(spark, f"settings_{uuid.uuid4().hex[:10]}")
    target.publish(df)
    assert spark.conf.get(KEY, None) is None
    spark.conf.set(KEY, "30000")
    target.append(df)
    assert spark.conf.get(KEY) == "30000"
    assert target.read().count() == 2
