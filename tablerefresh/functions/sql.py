"""Helpers for writing Spark SQL expression text.

Wide tables are converted with one ``selectExpr`` of SQL expressions: the
expressions are parsed and analysed on the JVM in one call, where building
the same expressions column by column from Python costs a round trip per
function call.
"""

from __future__ import annotations

from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def type_name(dtype: T.DataType) -> str:
    """The SQL name of a data type, for ``CAST(... AS <type>)``."""
    if isinstance(dtype, T.StructType):
        fields = ", ".join(f"{quote(f.name)}: {type_name(f.dataType)}" for f in dtype.fields)
        return f"STRUCT<{fields}>"
    if isinstance(dtype, T.ArrayType):
        return f"ARRAY<{type_name(dtype.elementType)}>"
    if isinstance(dtype, T.MapType):
        return f"MAP<{type_name(dtype.keyType)}, {type_name(dtype.valueType)}>"
    return dtype.simpleString()
