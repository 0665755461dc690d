"""The command line, run in the test's own Spark session."""

from __future__ import annotations

import json
import os
import uuid

from tablerefresh.__main__ import main
from tablerefresh.session import WIDE_ROW_SETTINGS


def test_refresh_and_violations(spark, data_root, capsys):
    tables = os.path.join(data_root, "sf0.001")
    target = f"cli_{uuid.uuid4().hex[:8]}"
    assert main(["refresh", "--source-table", os.path.join(tables, "incident_snapshot.parquet"),
                 "--contract", os.path.join(tables, "column_contract.parquet"), "--case", "lower",
                 "--stamp", "2024-02-01 00:00:00", "--target", target]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["rows_loaded"] == spark.read.parquet(
        os.path.join(tables, "incident_snapshot.parquet")).count()
    assert spark.table(target).count() == report["rows_loaded"]

    assert main(["violations", "--source-table", os.path.join(tables, "incident_source.parquet"),
                 "--contract", os.path.join(tables, "column_contract.parquet"),
                 "--renames", os.path.join(tables, "column_renames.parquet"), "--case", "lower"]) == 0
    lines = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines()]
    assert lines and all(set(x) == {"column_name", "rule", "rows"} for x in lines)
    for key, value in WIDE_ROW_SETTINGS.items():
        assert spark.conf.get(key) == value
