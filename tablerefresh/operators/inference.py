"""Storage types for a source that comes without a contract.

The rule picks a relational type from a column's own Spark type:
boolean gives ``BOOLEAN``; any integer type ``BIGINT``; float or double
``DOUBLE``; a timestamp ``TIMESTAMP``; a day-time interval ``BIGINT``
(microseconds); everything else (decimals, dates, strings, arrays, maps,
structs, binary) ``NVARCHAR(5000)``.  ``derive_contract`` turns that rule
into a :class:`Contract`, and ``cast_to_derived`` converts a table to it in
one ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablerefresh.functions.values import (FLOATING_TYPES, INTEGRAL_TYPES, missing_to_null_sql,
                                           project, to_text_sql)
from tablerefresh.operators.contract import ColumnSpec, Contract

# Length of the text type chosen for columns of no other storage type.
TEXT_LENGTH = 5000


def storage_sql_type(dtype: T.DataType) -> str:
    """Relational storage type for a Spark type."""
    if isinstance(dtype, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dtype, INTEGRAL_TYPES):
        return "BIGINT"
    if isinstance(dtype, FLOATING_TYPES):
        return "DOUBLE"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(dtype, T.DayTimeIntervalType):
        return "BIGINT"
    return f"NVARCHAR({TEXT_LENGTH})"


_SPARK_FOR_SQL = {"BOOLEAN": "boolean", "BIGINT": "bigint", "DOUBLE": "double",
                  "TIMESTAMP": "timestamp_ntz"}


def derive_contract(df: DataFrame, limit_text: bool = False) -> Contract:
    """A contract for ``df`` from its own column types; every column nullable.

    ``limit_text`` is for targets that declare text columns with a length.
    Catalog tables store text of any length."""
    specs = []
    for field in df.schema.fields:
        sql_type = storage_sql_type(field.dataType)
        spark_type = _SPARK_FOR_SQL.get(sql_type, "string")
        specs.append(ColumnSpec(name=field.name, spark_type=spark_type, sql_type=sql_type,
                                max_length=TEXT_LENGTH if limit_text and spark_type == "string" else None))
    return Contract(specs)


def interval_micros_sql(e: str) -> str:
    """A day-time interval as a count of microseconds."""
    return f"CAST(CAST(CAST({e} AS INTERVAL DAY TO SECOND) AS DECIMAL(26,6)) * 1000000 AS BIGINT)"


def storage_value_sql(e: str, dtype: T.DataType) -> str:
    """A value converted to the storage type ``storage_sql_type`` picks for it."""
    if isinstance(dtype, (T.BooleanType, T.TimestampNTZType, T.StringType)):
        return e
    if isinstance(dtype, INTEGRAL_TYPES):
        return f"CAST({e} AS BIGINT)"
    if isinstance(dtype, FLOATING_TYPES):
        return f"CAST({missing_to_null_sql(e, dtype)} AS DOUBLE)"
    if isinstance(dtype, T.TimestampType):
        return f"CAST({e} AS TIMESTAMP_NTZ)"
    if isinstance(dtype, T.DayTimeIntervalType):
        return interval_micros_sql(e)
    return to_text_sql(e, dtype)


def cast_to_derived(df: DataFrame) -> DataFrame:
    """Convert every column to its derived storage type, in one ``selectExpr``."""
    return project(df, lambda e, t, n: storage_value_sql(e, t))
