"""Keys and dependencies between the columns of a table that nobody has described."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerefresh.functions.sql import quote
from tablerefresh.operators.scratch import released, stored

#: Column sets counted in one pass over the table.
TOGETHER = 150

Columns = frozenset[int]


def _digests(df: DataFrame) -> DataFrame:
    """Each column as two hashes of its content, over distinct rows."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    columns = []
    for i, field in enumerate(df.schema.fields):
        value = F.col(quote(field.name))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0).cast(field.dataType)  # -0.0 becomes 0.0
        text = F.to_json(F.struct(value.alias("v")), options)
        columns.append(F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text)).alias(f"c{i}"))
    return df.select(*columns).distinct()


def with_lone_values(rows: DataFrame, width: int) -> DataFrame:
    """The values ``c0``, ``c1`` ... of each ``row`` as a list, and for each whether no other row has it in that column."""
    values = F.array(*(f"c{c}" for c in range(width)))
    lone = (rows.select("row", F.posexplode(values).alias("place", "value")).groupBy("place", "value")
            .agg(F.count("*").alias("rows"), F.min("row").alias("row")).filter("rows = 1")
            .groupBy("row").agg(F.collect_list("place").alias("places")))
    flags = F.array(*(F.coalesce(F.array_contains("places", c), F.lit(False)) for c in range(width)))
    # There may be as many rows with such a value as there are rows, so they aren't sent whole to every task.
    return rows.join(lone.hint("merge"), "row", "left").select(values.alias("values"), flags.alias("lone"))


def _distinct_counts(rows: DataFrame, total: int, sets: Iterable[Columns]) -> dict[Columns, int]:
    """How many different values each set of columns has in ``total`` rows.

    A row with a lone value in one column of a set repeats no other row there,
    so only the remaining rows are grouped, to count those that repeat another.
    """
    sets, counts = list(sets), {}
    for at in range(0, len(sets), TOGETHER):
        some = sets[at:at + TOGETHER]
        listed = F.array(*(F.array(*(F.lit(c) for c in sorted(columns))) for columns in some))
        own = F.transform("columns", lambda c: F.get("values", c))
        groups = (rows.select("*", F.posexplode(listed).alias("place", "columns"))
                  .filter(~F.exists("columns", lambda c: F.get("lone", c)))
                  .groupBy("place", F.xxhash64(F.lit(0), own).alias("h0"), F.xxhash64(F.lit(1), own).alias("h1")).count())
        found = groups.groupBy("place").agg(F.sum(F.col("count") - 1).alias("repeats")).collect()
        repeats = {r.place: r.repeats for r in found}
        counts.update({columns: total - repeats.get(i, 0) for i, columns in enumerate(some)})
    return counts


def keys_and_dependencies(df: DataFrame) -> list[tuple[str, list[str], str | None]]:
    """Minimal keys and minimal dependencies as ``(kind, columns, determined column)``.

    Exact repeats of a row count as one; NULL equals NULL and NaN equals NaN.
    Sets are searched by size.  One that contains a key, or a column that the
    rest of the set determines, can't be minimal and isn't followed further;
    others are told by their numbers of different values: a key has as many as
    there are rows, and a set determines a column if adding it gives no more.
    A table with at most one row has the empty set as its key.
    """
    names = df.columns
    with released(df.sparkSession):
        rows = stored(_digests(df).withColumn("row", F.monotonically_increasing_id()), "digests")
        total = rows.count()
        if total <= 1:
            return [("key", [], None)]
        rows = stored(with_lone_values(rows, len(names)), "lone-values")
        found: list[tuple[str, Columns, int | None]] = []
        determined: dict[int, list[Columns]] = {c: [] for c in range(len(names))}
        free: dict[Columns, int] = {frozenset(): 1}  # sets of this size without a superfluous column, and no keys
        while free:
            wider = {columns | {c} for columns in free for c in range(len(names)) if c not in columns}
            counts = _distinct_counts(rows, total, wider)
            for columns, n in free.items():
                for c in set(range(len(names))) - columns:
                    if counts[columns | {c}] == n and not any(d < columns for d in determined[c]):
                        determined[c].append(columns)
                        found.append(("dependency", columns, c))
            next_free = {}
            for columns, n in counts.items():
                parts = [frozenset(p) for p in combinations(columns, len(columns) - 1)]
                if all(p in free and free[p] < n for p in parts):
                    if n == total:
                        found.append(("key", columns, None))
                    else:
                        next_free[columns] = n
            free = next_free
    return [(kind, sorted(names[c] for c in columns), None if c is None else names[c]) for kind, columns, c in found]
