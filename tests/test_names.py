"""Column-name renames, normalisation and collisions."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablerefresh.functions.names import (LOWER, UPPER, ColumnNameCollision, name_collisions,
                                          normalize_column_names, normalize_name, rename_columns)
from tablerefresh.functions.stamp import add_refresh_timestamp

# Exact renames of two awkward incident source names.
RENAMES = {"Date/Time": "Date Time", "ILS No.": "ILS No"}


@pytest.mark.parametrize("source, expected", [
    ("Date/Time", "DATE_TIME"),
    ("ILS No.", "ILS_NO"),
    ("date/time", "DATE/TIME"),
    ("Last ODI/UDI", "LAST_ODI/UDI"),
    ("Seq No.", "SEQ_NO."),
    (" a  b", "_A__B"),
    ('a"b', 'A"B'),
    ("Refresh Date", "REFRESH_DATE"),
])
def test_normalize_name(source, expected):
    assert normalize_name(source, RENAMES, UPPER) == expected


def test_lower_case_and_renames_table_form():
    assert normalize_name("occurred_at", {"occurred_at": "date_time"}, LOWER) == "date_time"
    assert normalize_name("Some Name", None, LOWER) == "some_name"


def test_collision_is_refused(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `A_B` int")
    assert name_collisions(df.columns) == {"A_B": ["A_B", "a b"]}
    with pytest.raises(ColumnNameCollision):
        normalize_column_names(df)


def test_awkward_names_survive_a_dataframe(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "`Date/Time` int, `ILS No.` int, `Seq No.` int, `a\"b` int")
    out = normalize_column_names(df, RENAMES)
    assert out.columns == ["DATE_TIME", "ILS_NO", "SEQ_NO.", 'A"B']
    assert out.collect()[0] == (1, 2, 3, 4)


def test_rename_is_exact_and_ignores_absent_names(spark):
    df = spark.createDataFrame([(1, 2)], "`date/time` int, x int")
    assert rename_columns(df, RENAMES).columns == ["date/time", "x"]


def test_stamp_replaces_in_place_and_is_one_value(spark):
    df = spark.range(100).repartition(7).selectExpr("id", "'old' AS REFRESH_DATE", "id AS other")
    out = add_refresh_timestamp(df, "2024-02-01 00:00:00")
    assert out.columns == ["id", "REFRESH_DATE", "other"]
    assert dict(out.schema.fields[1].jsonValue())["type"] == "timestamp_ntz"
    assert out.select("REFRESH_DATE").distinct().count() == 1


names = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=1, max_size=20)


@given(names)
def test_normalisation_is_idempotent(name):
    once = normalize_name(name)
    assert normalize_name(once) == once
    assert " " not in once
