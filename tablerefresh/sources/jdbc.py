"""Reading a source table or view over JDBC.

A plain JDBC read is one query on one connection, so it is one Spark
partition; rows stream through it in ``fetchsize`` pieces, which bounds
memory the way a chunked read does.  For parallelism, a chunked scan
splits the read on a numeric, date or timestamp column into
``num_partitions`` range queries (the bounds only set the stride; rows
outside them still go to the first and last partitions), or on explicit
predicates.  Each partition is its own query, so a source that changes
during the read is not read as one snapshot; splitting is therefore opt-in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Rows fetched per round trip; bounds the memory a read task holds.
DEFAULT_FETCH_SIZE = 50_000


def quote_identifier(name: str, quote_char: str = '"') -> str:
    """Quote an identifier, doubling the quote character inside it."""
    close = "]" if quote_char == "[" else quote_char
    return quote_char + name.replace(close, close + close) + close


def source_relation(schema: str | None, table: str, quote_char: str = '"') -> str:
    """``schema.table`` with both parts quoted, for the ``dbtable`` option."""
    parts = ([schema] if schema else []) + [table]
    return ".".join(quote_identifier(p, quote_char) for p in parts)


def _reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None,
            fetch_size: int):
    r = (spark.read.format("jdbc").option("url", url)
         .option("fetchsize", fetch_size).option("preferTimestampNTZ", "true"))
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def jdbc_table_scan(spark: SparkSession, url: str, relation: str,
                    properties: Mapping[str, str] | None = None,
                    fetch_size: int = DEFAULT_FETCH_SIZE) -> DataFrame:
    """Every row and column of a table or view, read in one query.

    Timestamps without a zone come back as ``timestamp_ntz``.  Filters and
    column selections applied later are pushed into the query.
    """
    return _reader(spark, url, properties, fetch_size).option("dbtable", relation).load()


def partition_bounds(spark: SparkSession, url: str, relation: str, column: str,
                     properties: Mapping[str, str] | None = None):
    """Smallest and largest value of ``column``, asked of the database."""
    q = quote_identifier(column)
    row = (_reader(spark, url, properties, 1)
           .option("query", f"SELECT MIN({q}) AS lo, MAX({q}) AS hi FROM {relation}")
           .load().first())
    return row["lo"], row["hi"]


def jdbc_chunked_scan(spark: SparkSession, url: str, relation: str,
                      column: str | None = None, num_partitions: int = 8,
                      lower_bound=None, upper_bound=None,
                      predicates: Sequence[str] | None = None,
                      properties: Mapping[str, str] | None = None,
                      fetch_size: int = DEFAULT_FETCH_SIZE) -> DataFrame:
    """The same rows as :func:`jdbc_table_scan`, read by several tasks at once.

    Give either ``column`` (bounds are looked up when not given) or
    ``predicates``, one per partition, which together must cover every row
    exactly once.
    """
    if predicates:
        props = dict(properties or {})
        props.setdefault("fetchsize", str(fetch_size))
        props.setdefault("preferTimestampNTZ", "true")
        return spark.read.jdbc(url, relation, predicates=list(predicates), properties=props)
    if column is None:
        raise ValueError("a chunked scan needs a column or predicates; jdbc_table_scan reads in one task")
    if lower_bound is None or upper_bound is None:
        lo, hi = partition_bounds(spark, url, relation, column, properties)
        if lo is None:
            return jdbc_table_scan(spark, url, relation, properties, fetch_size)
        lower_bound = lo if lower_bound is None else lower_bound
        upper_bound = hi if upper_bound is None else upper_bound
    return (_reader(spark, url, properties, fetch_size).option("dbtable", relation)
            .option("partitionColumn", column).option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound)).option("numPartitions", num_partitions)
            .load())
