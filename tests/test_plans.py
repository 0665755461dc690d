"""Physical plans: one stage, no shuffle, no Python, pruned scans."""

from __future__ import annotations

import os

import pytest

from tablerefresh.functions.names import LOWER, renames_from_table
from tablerefresh.operators.contract import Contract, contract_violations
from tablerefresh.plans import incident_jobs
from tablerefresh.plans.refresh import plan_refresh
from tablerefresh.sources.tables import read_table


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def refresh_frame(spark, tables):
    contract = Contract.from_table(read_table(spark, tables, "column_contract"))
    renames = renames_from_table(read_table(spark, tables, "column_renames"))
    plan = plan_refresh(read_table(spark, tables, "incident_source"), contract, renames,
                        "2024-02-01 00:00:00", LOWER)
    return plan.frame


def test_refresh_is_one_stage_without_python(spark, tables, capsys):
    text = plan_text(refresh_frame(spark, tables), capsys)
    assert "Exchange" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "* Project" in text  # the star marks whole-stage code generation


def test_refresh_prunes_unmapped_columns_from_the_scan(spark, tables, capsys):
    text = plan_text(refresh_frame(spark, tables), capsys)
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema
    assert all("scratch_note" not in line and "modified" not in line for line in read_schema)


def test_violations_need_no_shuffle(spark, tables, capsys):
    df = incident_jobs.contract_violations(spark, tables)
    assert "Exchange" not in plan_text(df, capsys)


def test_violation_summary_aggregates_before_the_shuffle(spark, tables, capsys):
    text = plan_text(incident_jobs.violation_summary(spark, tables), capsys)
    assert text.count("HashAggregate") >= 2


def test_filtered_load_reads_only_its_columns(spark, tables, capsys):
    df = incident_jobs.integral_double_to_int(spark, tables)
    text = plan_text(df, capsys)
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert all("comments" not in line for line in read_schema)


def test_violation_rows_are_independent_of_partitioning(spark, tables):
    contract = Contract.from_table(read_table(spark, tables, "column_contract"))
    checked = incident_jobs.project_to_contract_job(spark, tables)
    one = contract_violations(checked.coalesce(1), contract, ["incident_id", "event_id"])
    many = contract_violations(checked.repartition(13), contract, ["incident_id", "event_id"])
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)
