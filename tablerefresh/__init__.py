"""Distributed, schema-checked table refreshes on Spark.

Read a relational table or any DataFrame, normalise its column names and
values, stamp it with the time of the load, check and cast it against a
declared contract, and append it to or replace a Spark catalog table or a
JDBC table, so that a failed refresh leaves the previous rows in place.
"""

from tablerefresh.functions.names import (LOWER, UPPER, ColumnNameCollision, name_collisions,
                                          normalize_column_names, rename_columns, renames_from_table)
from tablerefresh.functions.stamp import add_refresh_timestamp
from tablerefresh.functions.values import (coerce_bool_int, coerce_decimal, coerce_temporal,
                                           normalize_missing, prepare_rows, stringify_other)
from tablerefresh.operators.contract import (ColumnSpec, Contract, apply_type_contract,
                                             contract_violations, load_integral_doubles,
                                             project_to_contract, violation_counts)
from tablerefresh.operators.inference import cast_to_derived, derive_contract, storage_sql_type
from tablerefresh.plans.refresh import RefreshResult, full_refresh, plan_refresh
from tablerefresh.session import WIDE_ROW_SETTINGS, tune_session
from tablerefresh.sinks.catalog import CatalogTarget
from tablerefresh.sinks.jdbc import JdbcTarget
from tablerefresh.sources.jdbc import jdbc_chunked_scan, jdbc_table_scan

__all__ = [
    "LOWER", "UPPER", "ColumnNameCollision", "name_collisions", "normalize_column_names",
    "rename_columns", "renames_from_table", "add_refresh_timestamp", "coerce_bool_int",
    "coerce_decimal", "coerce_temporal", "normalize_missing", "prepare_rows", "stringify_other",
    "ColumnSpec", "Contract", "apply_type_contract", "contract_violations",
    "load_integral_doubles", "project_to_contract", "violation_counts", "cast_to_derived",
    "derive_contract", "storage_sql_type", "RefreshResult", "full_refresh", "plan_refresh",
    "CatalogTarget", "JdbcTarget", "jdbc_chunked_scan", "jdbc_table_scan",
    "WIDE_ROW_SETTINGS", "tune_session",
]
