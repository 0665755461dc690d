"""Keep a target up to date from a stream of changed rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablerefresh.functions.sql import quote
from tablerefresh.operators.scratch import released, stored
from tablerefresh.sinks.buckets import BucketRefresh, BucketTarget


def newest_rows(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """The row of each key with the largest ``order``; NULL is the smallest.

    Of different rows with the same order one stays, always the same one.  A
    partial aggregate keeps one row for each key and task, so a key with very
    many changes costs no more than others.
    """
    columns = [F.col(quote(c)) for c in rows.columns]
    nulls = F.concat_ws("", *(c.isNull().cast("string") for c in columns))
    place = F.struct(F.col(quote(order)), F.xxhash64(*columns, nulls))
    return (rows.groupBy(*(F.col(quote(k)).alias(f"_key{i}") for i, k in enumerate(key)))
            .agg(F.max_by(F.struct(*columns), place).alias("_row")).select("_row.*"))


def apply_changes(changes: DataFrame, target: BucketTarget, order: str) -> BucketRefresh:
    """Let ``target`` hold the newest row of each of its keys, from its own rows and ``changes``.

    Applying the same changes again alters no row.  Only buckets with a
    changed row are written, and readers see all changes or none.
    """
    spark = changes.sparkSession
    rows, last = changes.drop(target.stamp_column), target.current()
    if last:
        rows = rows.unionByName(spark.table(target.name).drop(target.stamp_column))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = max(now, last.refreshed_at + dt.timedelta(microseconds=1)) if last else now
    with released(spark):
        return target.refresh(stored(newest_rows(rows, target.key, order), "newest"), stamp)


def follow_changes(changes: DataFrame, target: BucketTarget, order: str, checkpoint: str,
                   every: str | None = None) -> StreamingQuery:
    """Apply a stream of changed rows to ``target``.

    Without ``every`` (such as ``"5 minutes"``) the query takes what has arrived
    and ends.  ``checkpoint`` is a shared folder that remembers what was taken.
    After a failure the last rows may come a second time, which alters nothing,
    so none is lost or repeated.  Late rows don't replace newer ones, however
    late they come, so no watermark is needed.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (changes.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
            .foreachBatch(lambda batch, _: apply_changes(batch, target, order) and None).start())
