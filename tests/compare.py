"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row


def normalise(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, Row):
        return tuple(sorted((k, normalise(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date, int, str)):
        return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(normalise(x) for x in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str):
    """Run ``sql`` with every Parquet table of the folder as a view; return
    the column names and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            path = os.path.join(tables_dir, f).replace("'", "''")
            con.execute(f'CREATE VIEW "{f[:-8]}" AS SELECT * FROM read_parquet(\'{path}\')')
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same(df, tables_dir: str, sql: str) -> None:
    """The DataFrame holds the same columns and the same bag of rows as the SQL."""
    names, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == names
    got = df.collect()
    assert len(got) == len(expected)
    g, e = bag(got), bag(expected)
    if g != e:
        missing = list((e - g).elements())[:3]
        extra = list((g - e).elements())[:3]
        raise AssertionError(f"rows differ; expected but absent: {missing}; unexpected: {extra}")
