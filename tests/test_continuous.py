"""Targets that follow a stream of changes."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from compare import bag
from tablerefresh.plans.continuous import apply_changes, follow_changes
from tablerefresh.plans.incident_jobs import continuous_refresh
from tablerefresh.sinks.buckets import BucketTarget

SCHEMA = "id int, `a b` string, at timestamp_ntz"


def hour(n):
    return None if n is None else dt.datetime(2024, 1, 1, n)


def test_a_restart_neither_loses_nor_repeats_rows(spark, tmp_path):
    target = BucketTarget(spark, f"followed_{uuid.uuid4().hex[:8]}", ["id"], buckets=8)
    # Made-up changes: new rows, repeats, a late one, one without a time and one without a key.
    arrivals = [[(1, "old", 1), (2, "x", 1), (2, "x", 1), (None, "y", 1)], [(1, "new", 3), (3, None, None)],
                [(1, "late", 2), (3, "z", 0), (4, "w", 5)]]
    expected = {}
    for rows in arrivals:
        df = spark.createDataFrame([(i, a, hour(n)) for i, a, n in rows], SCHEMA)
        df.write.mode("append").parquet(str(tmp_path / "changes"))
        for i, a, n in rows:
            if i not in expected or (-1 if n is None else n) >= (-1 if expected[i][1] is None else expected[i][1]):
                expected[i] = (a, n)
        changes = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "changes"))
        follow_changes(changes, target, "at", str(tmp_path / "progress")).awaitTermination()
        held = bag([(i, a, hour(n)) for i, (a, n) in expected.items()])
        assert bag(spark.table(target.name).drop("refresh_date").collect()) == held
        # The same changes come again if a run ends before it has noted them.
        assert apply_changes(df, target, "at").rows_written == 0
        assert bag(spark.table(target.name).drop("refresh_date").collect()) == held


def test_incidents_keep_their_last_row(spark, data_root):
    tables = os.path.join(data_root, "odd")
    source = spark.read.parquet(f"{tables}/incident_source.parquet").filter("incident_id IS NOT NULL")
    found = continuous_refresh(spark, tables)
    assert found.count() == source.select("incident_id").distinct().count()
    newest = source.groupBy("incident_id").agg({"modified": "max"})
    assert bag(found.select("incident_id", "modified").collect()) == bag(newest.collect())
