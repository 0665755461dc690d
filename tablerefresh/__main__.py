"""Command line: refresh a catalog table from a source, or report on a source.

Run with ``python -m tablerefresh`` where PySpark starts the session, or
hand this file to ``spark-submit`` with the package on ``--py-files``::

    spark-submit --py-files tablerefresh.zip tablerefresh/__main__.py refresh \\
        --source-jdbc-url jdbc:sqlserver://host:1433;databaseName=ops \\
        --source-table dbo.incidents --partition-column incident_id --partitions 64 \\
        --jdbc-option user=etl --jdbc-option password=... \\
        --contract meta.column_contract --renames meta.column_renames \\
        --case lower --target analytics.incidents

The refresh prints its one-row report as JSON.  ``violations`` prints the
count of contract violations per column and rule instead of loading.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from tablerefresh.functions.names import LOWER, UPPER, normalize_column_names, renames_from_table
from tablerefresh.functions.stamp import (REFRESH_COLUMN_LOWER, REFRESH_COLUMN_UPPER,
                                          add_refresh_timestamp)
from tablerefresh.functions.values import normalize_missing
from tablerefresh.operators.contract import Contract, project_to_contract, violation_counts
from tablerefresh.plans.refresh import full_refresh
from tablerefresh.session import tune_session
from tablerefresh.sinks.catalog import CatalogTarget
from tablerefresh.sources.jdbc import jdbc_chunked_scan, jdbc_table_scan, source_relation


def _table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A catalog table by name, or Parquet files by path (anything with a '/')."""
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def _source(spark: SparkSession, args) -> DataFrame:
    if args.source_jdbc_url:
        schema, _, table = args.source_table.rpartition(".")
        relation = source_relation(schema or None, table)
        options = dict(o.split("=", 1) for o in args.jdbc_option)
        if args.partition_column:
            return jdbc_chunked_scan(spark, args.source_jdbc_url, relation, column=args.partition_column,
                                     num_partitions=args.partitions, properties=options)
        logging.getLogger(__name__).warning("one task reads the whole of %s; --partition-column splits it", relation)
        return jdbc_table_scan(spark, args.source_jdbc_url, relation, options)
    return _table(spark, args.source_table)


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="tablerefresh")
    p.add_argument("command", choices=["refresh", "violations"])
    p.add_argument("--source-table", required=True, help="table name, Parquet path or schema.table over JDBC")
    p.add_argument("--source-jdbc-url")
    p.add_argument("--jdbc-option", action="append", default=[], help="key=value, repeatable")
    p.add_argument("--partition-column")
    p.add_argument("--partitions", type=int, default=8)
    p.add_argument("--contract", help="contract table name or Parquet path; derived when absent")
    p.add_argument("--renames", help="renames table name or Parquet path")
    p.add_argument("--case", choices=[UPPER, LOWER], default=UPPER)
    p.add_argument("--on-unmapped", choices=["drop", "keep", "error"], default="drop")
    p.add_argument("--stamp", help="refresh time, ISO format; now when absent")
    p.add_argument("--target", help="catalog table to refresh")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("tablerefresh").getOrCreate()
    tune_session(spark)
    source = _source(spark, args)
    contract = Contract.from_table(_table(spark, args.contract)) if args.contract else None
    renames = renames_from_table(_table(spark, args.renames)) if args.renames else None
    if args.command == "violations":
        if contract is None:
            raise SystemExit("violations needs --contract")
        stamp_column = REFRESH_COLUMN_LOWER if args.case == LOWER else REFRESH_COLUMN_UPPER
        named = normalize_column_names(source, renames, args.case)
        checked = normalize_missing(project_to_contract(
            add_refresh_timestamp(named, args.stamp, stamp_column), contract))
        for row in violation_counts(checked, contract).orderBy("column_name", "rule").collect():
            print(json.dumps(row.asDict()))
        return 0
    if not args.target:
        raise SystemExit("refresh needs --target")
    result = full_refresh(source, CatalogTarget(spark, args.target), contract, renames, args.stamp,
                          args.case, args.on_unmapped)
    print(json.dumps({"rows_loaded": result.rows_loaded,
                      "refreshed_at": result.refreshed_at.isoformat(sep=" "),
                      "dropped_columns": result.dropped_columns}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
