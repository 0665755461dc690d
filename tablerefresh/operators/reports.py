"""Reports a load shows before and after writing.

Reports about columns (names, types, coverage) are built from schemas,
which Spark already keeps on the driver; their size is the number of
columns, never the number of rows.  Reports about values (non-NULL counts,
previews) are Spark jobs over the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerefresh.functions.names import UPPER, name_collisions, normalize_name
from tablerefresh.functions.sql import quote, string_literal
from tablerefresh.operators.contract import Contract
from tablerefresh.operators.inference import storage_sql_type
from tablerefresh.operators.scratch import stored

SOURCE_COLUMN_TYPES = ("position int, source_name string, column_name string, "
                       "spark_type string, in_contract boolean")
TARGET_SCHEMA = "position int, column_name string, spark_type string, max_length int, nullable boolean"
COVERAGE = "source_table string, column_name string, supplied boolean"
COLLISIONS = "normalised_name string, source_names array<string>"
INFERRED = "position int, column_name string, sql_type string"
UNMAPPED = "column_name string, non_null_rows bigint"


def source_column_types(df: DataFrame, contract: Contract,
                        renames: Mapping[str, str] | None = None,
                        case: str = UPPER) -> DataFrame:
    """Each source column in order: its name as read and as normalised, its
    Spark type, and whether the contract knows the normalised name."""
    rows = []
    for i, field in enumerate(df.schema.fields, start=1):
        name = normalize_name(field.name, renames, case)
        rows.append((i, field.name, name, field.dataType.simpleString(), name in contract))
    return df.sparkSession.createDataFrame(rows, SOURCE_COLUMN_TYPES)


def target_table_schema(planned: DataFrame, contract: Contract) -> DataFrame:
    """The definition of the table a load of ``planned`` creates, one row per
    column in frame order, with type, length and nullability from the contract."""
    rows = []
    for i, name in enumerate(planned.columns, start=1):
        spec = contract[name]
        rows.append((i, name, spec.spark_type,
                     None if spec.max_length is None else int(spec.max_length), spec.nullable))
    return planned.sparkSession.createDataFrame(rows, TARGET_SCHEMA)


def contract_column_coverage(spark: SparkSession, sources: Mapping[str, Sequence[str]],
                             contract: Contract) -> DataFrame:
    """For each source and contract column, whether the source supplies it.

    ``sources`` maps a source name to its column names as a load would
    write them (after renames, normalisation and the added stamp).
    """
    rows = []
    for source, names in sources.items():
        present = set(names)
        rows.extend((source, c, c in present) for c in contract.names)
    return spark.createDataFrame(rows, COVERAGE)


def column_name_collisions(df: DataFrame, renames: Mapping[str, str] | None = None,
                           case: str = UPPER) -> DataFrame:
    """Normalised names that two or more source columns share, with those columns."""
    found = name_collisions(df.columns, renames, case)
    rows = [(k, v) for k, v in sorted(found.items())]
    return df.sparkSession.createDataFrame(rows, COLLISIONS)


def inferred_types(df: DataFrame, case: str = UPPER) -> DataFrame:
    """Storage type derived for each column from its own Spark type, in order."""
    rows = [(i, normalize_name(f.name, None, case), storage_sql_type(f.dataType))
            for i, f in enumerate(df.schema.fields, start=1)]
    return df.sparkSession.createDataFrame(rows, INFERRED)


def unmapped_column_report(df: DataFrame, contract: Contract) -> DataFrame:
    """Columns the contract does not know, with their non-NULL row counts.

    This is what projecting to the contract would drop.  One global
    aggregate: each task counts its rows and only one partial row per
    task is exchanged, whatever the data's skew.
    """
    extra = [c for c in df.columns if c not in contract]
    if not extra:
        return df.sparkSession.createDataFrame([], UNMAPPED)
    counts = df.selectExpr(*[f"count({quote(c)}) AS __c{i}" for i, c in enumerate(extra)])
    pairs = ", ".join(f"named_struct('column_name', {string_literal(c)}, 'non_null_rows', __c{i})"
                      for i, c in enumerate(extra))
    return counts.selectExpr(f"inline(array({pairs}))")


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order.

    Ordered by ``order_by`` and then every other column, NULLs last, so
    ties cannot change the result.  The first column of ``order_by`` alone
    decides which rows can be among them, so only those are read in full.
    """
    first = list(order_by or [])
    sortable = {f.name for f in df.schema.fields if not isinstance(f.dataType, T.MapType)}
    keys = [c for c in first + [c for c in df.columns if c not in first] if c in sortable]
    order = [F.col(quote(c)).asc_nulls_last() for c in keys]
    if first and first[0] in sortable and n > 0:
        lowest = df.select(F.col(quote(first[0])).alias("k")).orderBy(F.col("k").asc_nulls_last()).limit(n).collect()
        if len(lowest) == n and lowest[-1].k is not None:
            df = df.filter(F.col(quote(first[0])) <= F.lit(lowest[-1].k))
    return df.orderBy(*order).limit(n)


def changed_rows(before: DataFrame, after: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """How the rows of each ``key`` differ between two states of a table.

    Columns: the key, ``change`` (added, removed, changed or unchanged),
    ``changed_columns`` (sorted; those whose set of distinct values
    differs), ``rows_before`` and ``rows_after``.  NULL is a value like any
    other.  Values travel as 64-bit hashes, one list for each key and state.
    Only where the rows of a key differ within a state are they counted by key,
    column and hash, so a key with very many rows is spread over tasks.
    """
    compared = sorted(c for c in before.columns if c in after.columns and c != key and c not in ignore)
    names = F.array(*(F.lit(c) for c in compared)).cast("array<string>")

    def side(df: DataFrame, new: bool) -> DataFrame:
        hashes = F.array(*(F.xxhash64(quote(c), F.col(quote(c)).isNull()) for c in compared)).cast("array<bigint>")
        return df.select(F.col(quote(key)).alias("key"), F.lit(new).alias("new"), hashes.alias("hashes"))

    rows = stored(side(before, False).union(side(after, True)), "row-hashes")
    old, new = ~F.col("new"), F.col("new")

    def varied(state: Column) -> Column:
        row = F.when(state, F.col("row"))
        return F.min(row) != F.max(row)

    both = (F.col("rows_before") > 0) & (F.col("rows_after") > 0)
    keys = stored(
        rows.withColumn("row", F.xxhash64("hashes")).groupBy("key").agg(
            F.count_if(old).alias("rows_before"), F.count_if(new).alias("rows_after"),
            F.min(F.when(old, F.col("hashes"))).alias("old"), F.min(F.when(new, F.col("hashes"))).alias("new"),
            (varied(old) | varied(new)).alias("varied"))
        .select("key", "rows_before", "rows_after", (both & F.col("varied")).alias("varied"),
                F.when(both & ~F.col("varied"), F.filter(
                    names, lambda _, i: F.get("old", i) != F.get("new", i))).alias("differing")), "changed-keys")
    several = stored(keys.filter("varied").select(F.col("key").alias("several")), "varied-keys")
    values = (rows.join(several, F.col("key").eqNullSafe(F.col("several")), "left_semi")
              .select("key", "new", F.posexplode("hashes").alias("place", "hash"))
              .groupBy("key", "place", "hash").agg(F.bool_or(old).alias("old"), F.bool_or(new).alias("new")))
    found = (values.filter("NOT (old AND new)").groupBy(F.col("key").alias("several"))
             .agg(F.array_sort(F.collect_set(F.get(names, F.col("place")))).alias("found")))
    change = (F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed")
              .when(F.size("changed_columns") > 0, "changed").otherwise("unchanged"))
    return (keys.join(found, F.col("key").eqNullSafe(F.col("several")), "left")
            .withColumn("changed_columns", F.coalesce("differing", "found", F.array().cast("array<string>")))
            .select(F.col("key").alias(key), change.alias("change"), "changed_columns", "rows_before", "rows_after"))
