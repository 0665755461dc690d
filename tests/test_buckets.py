"""Refreshes that rewrite changed buckets only, and the history they leave."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from compare import bag
from tablerefresh.plans.incident_jobs import incremental_refresh, incident_history
from tablerefresh.sinks.buckets import BucketTarget

SCHEMA = "id int, `a b` string, x double, refresh_date timestamp_ntz"


def day(n):
    return dt.datetime(2024, 1, n)


@pytest.fixture
def target(spark):
    return BucketTarget(spark, f"items_{uuid.uuid4().hex[:8]}", ["id"], buckets=16, most_loads=3)


def states():
    """Made-up versions: edits, moves of a value between columns, repeats, a removal and a return."""
    first = [(i, f"t{i}", float(i)) for i in range(200)] + [(7, "t7", 7.0)] * 2 + [(None, None, None)]
    second = [r for r in first if r[0] != 5] + [(7, "t7", 7.0), (900, None, 1.0)]
    third = [(i, "new" if i == 11 else a, None if i == 12 else x) for i, a, x in first]
    return [first, second, second, third, [], first]


def test_each_refresh_equals_a_full_one_and_history_keeps_every_version(spark, target):
    for n, rows in enumerate(states(), 1):
        before = target.current()
        df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
        done = target.refresh(df, day(n))
        assert bag(target_rows(spark, target)) == bag([(*r, day(n)) for r in rows])
        assert done.rows == len(rows) and done.buckets_written <= done.buckets
        after = target.current()
        if n in (2, 3):
            kept = [b for b in after.buckets if before.buckets.get(b) == after.buckets[b]]
            assert len(kept) == done.buckets - done.buckets_written and len(kept) >= (12 if n == 2 else 16)
    history = target.history().collect()
    for n, rows in enumerate(states(), 1):
        assert bag(target.as_of(day(n)).collect()) == bag([(*r, day(n)) for r in rows])
        held = [tuple(r[:3]) for r in history if r.valid_from <= day(n) and (r.valid_to is None or day(n) < r.valid_to)
                for _ in range(r.copies)]
        assert bag(held) == bag(rows)
    steady = [r for r in history if r.id == 20]
    assert [(r.valid_from, r.valid_to) for r in sorted(steady, key=lambda r: r.valid_from)] == [
        (day(1), day(5)), (day(6), None)]


def target_rows(spark, target):
    return spark.table(target.name).collect()


def test_refused_refreshes_leave_the_rows(spark, target):
    df = spark.createDataFrame([(1, "x", 1.0, None)], SCHEMA)
    target.refresh(df, day(2))
    with pytest.raises(ValueError, match="already refreshed"):
        target.refresh(df, day(2))
    with pytest.raises(Exception, match="made to fail"):
        target.refresh(df.selectExpr("id", "`a b`", "raise_error('made to fail') AS x", "refresh_date"), day(3))
    assert len(target_rows(spark, target)) == 1 and len(target.versions()) == 1
    with pytest.raises(ValueError, match="no version"):
        target.as_of(day(1))


def test_old_versions_are_forgotten_on_request(spark, target):
    for n in (1, 2, 3):
        target.refresh(spark.createDataFrame([(i, str(n), 0.0, None) for i in range(40)], SCHEMA), day(n))
    assert len(target.forget(day(3))) == 4
    assert [v.refreshed_at for v in target.versions()] == [day(3)] and len(target_rows(spark, target)) == 40


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incident_jobs(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    report = incremental_refresh(spark, tables).collect()
    assert [r.refresh for r in report] == [1, 2, 3] and report[2].rows_written == 0
    assert report[0].rows_written == report[0].rows > 0 and report[1].rows_written <= report[1].rows
    history = incident_history(spark, tables)
    still = history.filter("valid_to IS NULL").selectExpr("sum(copies)").first()[0]
    assert still == report[2].rows
