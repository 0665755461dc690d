"""Questions about rows in time order, answered for keys of any size.

A window over a whole key sorts all its rows in one task.  Here every key is cut
into periods: windows run within a period, and a second one over the ends of
the periods, of which a key has few, carries over what came before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD = "month"


def running_totals(rows: DataFrame, key: str, order: str, totals: Sequence[str], period: Column | None = None) -> DataFrame:
    """``rows`` with ``<name>_so_far``: the sum of each total over all rows of the key up to this one.

    Each key has one row for each value of ``order``.  That is a time, or else
    ``period`` cuts its values into ranges in the same order.
    """
    rows = rows.withColumn("_period", F.trunc(order, PERIOD) if period is None else period)
    periods = rows.groupBy(key, "_period").agg(*(F.sum(t).alias(f"_{t}") for t in totals))
    earlier = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    periods = periods.select(F.col(key).alias("_key"), F.col("_period").alias("_of"),
                             *(F.coalesce(F.sum(f"_{t}").over(earlier), F.lit(0)).alias(f"_{t}") for t in totals))
    within = Window.partitionBy(key, "_period").orderBy(order)
    return (rows.select("*", *(F.sum(t).over(within).alias(f"{t}_so_far") for t in totals))
            .join(periods, (F.col(key) == F.col("_key")) & F.col("_period").eqNullSafe(F.col("_of")))
            .select(*[c for c in rows.columns if c != "_period"],
                    *((F.col(f"{t}_so_far") + F.col(f"_{t}")).alias(f"{t}_so_far") for t in totals)))


def _other(time: Column, first: Column, other: Column, than: Column) -> Column:
    """The latest event of another id than ``than``: the first one of a moment, or the other one kept with it."""
    return F.when(first != than, F.struct(time.alias("time"), first.alias("id"))).otherwise(other)


def _with_others(rows: DataFrame, *keys: str) -> DataFrame:
    """Fill ``other``, the latest event up to a row whose id isn't the row's ``first``."""
    order = Window.partitionBy(*keys).orderBy("time")
    before = F.when(F.lag("first").over(order) != F.col("first"),
                    F.struct(F.lag("time").over(order).alias("time"), F.lag("first").over(order).alias("id")))
    # Along a run of moments with one id, the event before the run stays the latest other one.
    return (rows.withColumn("_own", F.coalesce("other", before))
            .withColumn("other", F.last("_own", ignorenulls=True).over(order)).drop("_own"))


def previous_of_others(events: DataFrame, key: str, time: str, id_column: str) -> DataFrame:
    """For each distinct event, the latest earlier one of the same key that has another id.

    Adds ``previous_time`` and ``previous_id``, NULL if there is none; of several
    events at that moment the smallest id counts.  No column may hold NULL.
    """
    events = events.select(F.col(id_column).alias("id"), F.col(key).alias("key"), F.col(time).alias("time")).distinct()
    # Two ids of a moment tell everyone who else was there; partial limits keep crowded moments small.
    by_id = Window.partitionBy("key", "time").orderBy("id")
    moments = (events.withColumn("place", F.row_number().over(by_id)).filter("place <= 2").groupBy("key", "time")
               .agg(F.min("id").alias("first"), F.max(F.when(F.col("place") == 2, F.col("id"))).alias("second"))
               .select("key", F.trunc("time", PERIOD).alias("period"), "time", "first",
                       F.when(F.col("second").isNotNull(), F.struct("time", F.col("second").alias("id"))).alias("other")))
    moments = _with_others(moments, "key", "period")

    ends = moments.groupBy("key", "period").agg(F.max_by(F.struct("time", "first", "other"), "time").alias("end"))
    ends = _with_others(ends.select("key", "period", "end.*"), "key")
    by_period = Window.partitionBy("key").orderBy("period")
    carried = ends.select(F.col("key").alias("of_key"), F.col("period").alias("of_period"),
                          F.lag(F.struct("time", "first", "other")).over(by_period).alias("carried"))

    in_period = Window.partitionBy("key", "period").orderBy("time")
    last = F.lag(F.struct("time", "first", "other")).over(in_period)
    before = (moments.select("key", "period", F.col("time").alias("at"), last.alias("last"))
              .join(carried, (F.col("key") == F.col("of_key")) & (F.col("period") == F.col("of_period")))
              .select(F.col("key").alias("of"), "at", "last", "carried"))
    rows = events.join(before, (F.col("key") == F.col("of")) & (F.col("time") == F.col("at")))

    def found(state: str) -> Column:
        return _other(F.col(f"{state}.time"), F.col(f"{state}.first"), F.col(f"{state}.other"), F.col("id"))

    found = F.coalesce(found("last"), found("carried"))
    return rows.select(F.col("id").alias(id_column), F.col("key").alias(key), F.col("time").alias(time),
                       found["time"].alias("previous_time"), found["id"].alias("previous_id"))


def overlaps(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per key: ``intervals``, ``overlapping_pairs``, ``peak_open`` and ``peak_at``, its earliest moment.

    Intervals hold their start but not their end; without an end they stay open.
    Each has a start before its end.  No pair is built: at each start, all that
    are still open overlap with the new ones.
    """
    starts = intervals.select(key, F.col(start).alias("time"), F.lit(1).alias("started"), F.lit(0).alias("ended"))
    ends = intervals.filter(F.col(end).isNotNull()).select(key, F.col(end), F.lit(0), F.lit(1))
    moments = starts.union(ends).groupBy(key, "time").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    at = running_totals(moments, key, "time", ["started", "ended"]).withColumn(
        "open", F.col("started_so_far") - F.col("ended_so_far"))
    new = F.col("started")
    pairs = new * (F.col("open") - new) + F.floor(new * (new - 1) / 2)
    peak = F.min(F.struct((-F.col("open")).alias("open"), "time"))
    return (at.groupBy(key).agg(F.sum("started").alias("intervals"), F.sum(pairs).alias("overlapping_pairs"), peak.alias("peak"))
            .select(key, "intervals", "overlapping_pairs", (-F.col("peak.open")).alias("peak_open"),
                    F.col("peak.time").alias("peak_at")))


def exact_quantiles(values: DataFrame, key: str, value: str, count: str, percents: Sequence[int]) -> DataFrame:
    """Per key, ``p<percent>``: the smallest value that at least so many percent of its values don't exceed.

    ``values`` has one row for each key and non-negative value, with how often it
    occurs.  Values are ranked in ranges that double in width, each cut into 64,
    so that a key with most of all values is ranked by many tasks.
    """
    size = F.floor(F.log2(F.col(value) + 1))
    period = F.floor((size + (F.col(value) + 1) / F.pow(2.0, size) - 1) * 64)
    ranked = running_totals(values, key, value, [count], period)
    totals = values.groupBy(F.col(key).alias("_of")).agg(F.sum(count).alias("_total"))
    enough = [F.min(F.when(F.col(f"{count}_so_far") * 100 >= F.col("_total") * p, F.col(value))).alias(f"p{p}") for p in percents]
    return ranked.join(totals, F.col(key) == F.col("_of")).groupBy(key).agg(*enough)
