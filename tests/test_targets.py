"""Loads into catalog targets: create, append, reload and all-or-nothing refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest

from tablerefresh.functions.names import ColumnNameCollision
from tablerefresh.operators.contract import ColumnSpec, Contract
from tablerefresh.plans.refresh import full_refresh, refresh_with_rejects
from tablerefresh.sinks.catalog import CatalogTarget, publish_together, purge

CONTRACT = Contract([ColumnSpec("ID", "int", "INTEGER NOT NULL", nullable=False),
                     ColumnSpec("LABEL", "string", "NVARCHAR(3)", max_length=3),
                     ColumnSpec("REFRESH_DATE", "timestamp_ntz", "TIMESTAMP")])

STAMP = "2024-02-01 00:00:00"


def fresh(spark):
    return CatalogTarget(spark, f"t_{uuid.uuid4().hex[:10]}")


def rows(spark, data, schema="ID bigint, LABEL string"):
    return spark.createDataFrame(data, schema)


def three(spark):
    return rows(spark, [(1, "a"), (2, "bb"), (3, "ccc")])


def loaded(target):
    return sorted(tuple(r) for r in target.read().select("ID", "LABEL").collect())


def test_append_creates_an_absent_target(spark):
    t = fresh(spark)
    assert t.append(three(spark)) == 3
    assert loaded(t) == [(1, "a"), (2, "bb"), (3, "ccc")]


def test_empty_append_leaves_the_target_absent(spark):
    t = fresh(spark)
    assert t.append(three(spark).where("ID < 0")) == 0
    assert not t.exists()


def test_create_if_missing_leaves_an_existing_target_alone(spark):
    t = fresh(spark)
    t.append(three(spark))
    assert t.create_if_missing(CONTRACT.struct_type()) is False
    assert len(loaded(t)) == 3


def test_append_matches_columns_by_name(spark):
    t = fresh(spark)
    t.append(three(spark))
    t.append(three(spark).select("LABEL", "ID"))
    assert loaded(t) == sorted([(1, "a"), (2, "bb"), (3, "ccc")] * 2)


@pytest.mark.parametrize("n", [4999, 5000, 5001, 50001])
def test_every_row_lands_once(spark, n):
    t = fresh(spark)
    t.create_if_missing(CONTRACT.struct_type())
    df = spark.range(n).repartition(7).selectExpr("CAST(id AS INT) AS ID", "'x' AS LABEL")
    assert t.append(df) == n
    assert t.read().count() == n and t.read().select("ID").distinct().count() == n


def test_truncate_reload_replaces_rows(spark):
    t = fresh(spark)
    t.append(three(spark))
    assert t.truncate_reload(three(spark).where("ID = 2")) == 1
    assert loaded(t) == [(2, "bb")]


def test_refresh_replaces_and_repeats(spark):
    t = fresh(spark)
    t.append(three(spark).selectExpr("ID", "LABEL", "TIMESTAMP_NTZ '2023-01-01 00:00:00' AS REFRESH_DATE"))
    two = rows(spark, [(7, "x"), (8, "y")])
    for _ in range(2):
        result = full_refresh(two, t, CONTRACT, refreshed_at=STAMP)
        assert result.rows_loaded == 2
    assert loaded(t) == [(7, "x"), (8, "y")]
    assert {str(r[0]) for r in t.read().select("REFRESH_DATE").collect()} == {"2024-02-01 00:00:00"}


def test_refresh_creates_an_absent_target(spark):
    t = fresh(spark)
    full_refresh(rows(spark, [(7, "x"), (8, "y")]), t, CONTRACT, refreshed_at=STAMP)
    assert loaded(t) == [(7, "x"), (8, "y")]
    assert dict(t.read().dtypes) == {"ID": "int", "LABEL": "string", "REFRESH_DATE": "timestamp_ntz"}


def test_refresh_with_no_rows_empties_the_target(spark):
    t = fresh(spark)
    t.append(three(spark))
    result = full_refresh(three(spark).where("ID < 0"), t, CONTRACT, refreshed_at=STAMP)
    assert result.rows_loaded == 0 and t.read().count() == 0
    assert result.report(spark).collect()[0]["rows_loaded"] == 0


def test_refresh_drops_and_reports_unmapped_columns(spark):
    t = fresh(spark)
    src = rows(spark, [(7, "x", "note")], "ID bigint, LABEL string, `Scratch Note` string")
    result = full_refresh(src, t, CONTRACT, refreshed_at=STAMP)
    assert result.dropped_columns == ["SCRATCH_NOTE"]
    assert t.read().columns == ["ID", "LABEL", "REFRESH_DATE"]


@pytest.mark.parametrize("bad", [(None, "ok"), (9, "long")])
def test_failed_refresh_keeps_the_old_rows(spark, bad):
    t = fresh(spark)
    full_refresh(three(spark), t, CONTRACT, refreshed_at=STAMP)
    reader = t.read()
    src = rows(spark, [(10 + i, "z") for i in range(50)] + [bad]).repartition(4)
    with pytest.raises(Exception, match="contract violation"):
        full_refresh(src, t, CONTRACT, refreshed_at="2024-03-01 00:00:00")
    assert loaded(t) == [(1, "a"), (2, "bb"), (3, "ccc")]
    assert reader.count() == 3


def test_refresh_from_an_unreadable_source_keeps_the_old_rows(spark):
    t = fresh(spark)
    full_refresh(three(spark), t, CONTRACT, refreshed_at=STAMP)
    folder = os.path.join(tempfile.mkdtemp(prefix="unreadable-"), "src")
    rows(spark, [(5, "e"), (6, "f")]).write.parquet(folder)
    src = spark.read.parquet(folder)
    part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    # Overwrite one data file with made-up bytes so the source cannot be read.
    with open(os.path.join(folder, part), "wb") as f:
        f.write(b"deliberately corrupted for this test")
    with pytest.raises(Exception):
        full_refresh(src, t, CONTRACT, refreshed_at="2024-03-01 00:00:00")
    assert loaded(t) == [(1, "a"), (2, "bb"), (3, "ccc")]


def test_reader_opened_before_a_refresh_sees_only_old_rows(spark):
    t = fresh(spark)
    full_refresh(three(spark), t, CONTRACT, refreshed_at=STAMP)
    before = t.read()
    full_refresh(rows(spark, [(7, "x")]), t, CONTRACT, refreshed_at="2024-03-01 00:00:00")
    assert sorted(r["ID"] for r in before.collect()) == [1, 2, 3]
    assert [r["ID"] for r in t.read().collect()] == [7]


def test_refresh_refuses_colliding_names(spark):
    t = fresh(spark)
    src = rows(spark, [(1, "a", 2)], "ID bigint, LABEL string, `id` bigint")
    with pytest.raises(ColumnNameCollision):
        full_refresh(src, t, CONTRACT, refreshed_at=STAMP)
    assert not t.exists()


def test_count_does_not_depend_on_partitioning(spark):
    counts = set()
    for parts in (1, 3, 11):
        t = fresh(spark)
        df = spark.range(1234).repartition(parts).selectExpr("id AS ID", "'a' AS LABEL")
        counts.add(full_refresh(df, t, CONTRACT, refreshed_at=STAMP).rows_loaded)
    assert counts == {1234}


def test_two_refreshes_with_one_stamp_equal_one(spark):
    a, b = fresh(spark), fresh(spark)
    src = three(spark)
    full_refresh(src, a, CONTRACT, refreshed_at=STAMP)
    full_refresh(src, b, CONTRACT, refreshed_at=STAMP)
    full_refresh(src, b, CONTRACT, refreshed_at=STAMP)
    assert sorted(map(tuple, a.read().collect())) == sorted(map(tuple, b.read().collect()))


def test_a_plain_table_is_refused_until_adopted(spark):
    name = f"plain_{uuid.uuid4().hex[:8]}"
    three(spark).write.saveAsTable(name)
    t = CatalogTarget(spark, name)
    with pytest.raises(ValueError, match="adopt"):
        t.publish(rows(spark, [(9, "z")]))
    assert len(loaded(t)) == 3
    t.adopt()
    assert len(loaded(t)) == 3
    assert t.publish(rows(spark, [(9, "z")])) == 1
    assert loaded(t) == [(9, "z")]


def test_concurrent_readers_never_see_a_mix_or_a_missing_target(spark):
    import threading
    t = fresh(spark)
    t.publish(spark.range(3000).selectExpr("CAST(id AS INT) AS ID", "'old' AS LABEL"))
    t.publish(spark.range(20000).selectExpr("CAST(id AS INT) AS ID", "'new' AS LABEL"))
    old, new = t.versions()
    errors = []

    def swap():
        try:
            for i in range(150):
                t._point_at(old if i % 2 else new)
        except Exception as exc:
            errors.append(exc)

    writer = threading.Thread(target=swap)
    writer.start()
    seen = []
    while writer.is_alive() or not seen:
        seen.append(sorted(tuple(r) for r in t.read().groupBy("LABEL").count().collect()))
    writer.join()
    assert not errors
    assert all(s in ([("old", 3000)], [("new", 20000)]) for s in seen), seen


def test_a_foreign_view_is_not_overwritten(spark):
    name = f"foreign_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE VIEW {name} AS SELECT 1 AS ID, 'a' AS LABEL")
    with pytest.raises(ValueError, match="did not create"):
        full_refresh(three(spark), CatalogTarget(spark, name), CONTRACT, refreshed_at=STAMP)
    assert spark.table(name).count() == 1


def test_only_a_purge_removes_versions(spark):
    t = fresh(spark)
    t.publish(rows(spark, [(1, "a")]))
    first = t.read()
    for i in (2, 3):
        t.publish(rows(spark, [(i, "a")]))
    assert [r.ID for r in first.collect()] == [1]
    assert len(t.versions()) == 3
    assert not [v for v in purge(spark, dt.timedelta(days=1)) if t.name in v]
    purge(spark, dt.timedelta(0))
    assert len(t.versions()) == 1 and loaded(t) == [(3, "a")]


def test_a_purge_removes_trial_targets(spark):
    t = CatalogTarget(spark, f"t_{uuid.uuid4().hex[:10]}", trial=True)
    t.publish(three(spark))
    purge(spark, dt.timedelta(0))
    assert not t.exists() and not t.versions()


def test_long_text_loads_without_a_contract(spark):
    t = fresh(spark)
    full_refresh(rows(spark, [(1, "x" * 5001)]), t)
    assert len(t.read().first().LABEL) == 5001


def test_rejected_rows_are_kept_with_reasons(spark):
    t, rejects = fresh(spark), fresh(spark)
    source = rows(spark, [(1, "ok"), (None, "long text"), (None, "long text"), (2 ** 40, "b"), (2, None)])
    result = refresh_with_rejects(source, t, rejects, CONTRACT, refreshed_at=STAMP)
    assert result.rows_loaded == 2 and loaded(t) == [(1, "ok"), (2, None)]
    reasons = sorted(sorted(r.rule for r in row.rejected_for) for row in rejects.read().collect())
    assert reasons == [["fits_int32"], ["max_length", "not_null"], ["max_length", "not_null"]]


def test_refresh_by_table_name(spark):
    name = f"t_{uuid.uuid4().hex[:10]}"
    assert full_refresh(three(spark), name, CONTRACT, refreshed_at=STAMP).rows_loaded == 3
    assert spark.table(name).count() == 3


def test_a_source_the_contract_does_not_know_reports_every_dropped_column(spark, data_root):
    from tablerefresh.sources.tables import read_table
    tables = os.path.join(data_root, "sf0.001")
    source = read_table(spark, tables, "legacy_extract")
    contract = Contract.from_table(read_table(spark, tables, "column_contract"))
    target = CatalogTarget(spark, f"unmapped_{uuid.uuid4().hex[:8]}")
    result = full_refresh(source, target, contract, None, "2024-02-01 00:00:00", "lower")
    assert result.dropped_columns == [c.lower() for c in source.columns]
    assert len(result.dropped_columns) == 11
    assert target.read().columns == ["refresh_date"]
    assert result.rows_loaded == source.count() == target.read().count()


def test_targets_switch_together_or_not_at_all(spark):
    a, b = CatalogTarget(spark, f"together_a_{uuid.uuid4().hex[:8]}"), CatalogTarget(spark, f"together_b_{uuid.uuid4().hex[:8]}")
    assert publish_together((a, spark.range(3)), (b, spark.range(2))) == [3, 2]
    with pytest.raises(Exception, match="made to fail"):
        publish_together((a, spark.range(9)), (b, spark.range(1).selectExpr("raise_error('made to fail') AS id")))
    assert (a.read().count(), b.read().count()) == (3, 2) and len(a.versions()) == 1
