"""Catalog targets of which a refresh rewrites only what changed, with their history.

A full reload of a large table mostly writes rows that are there already.
Here rows are dealt into buckets by the hash of their key.  A refresh computes
a digest of each bucket and writes only buckets whose digest differs; all
others keep their files.  The target is a view over the tables of all loads
that still hold a current bucket, and one ``ALTER VIEW`` switches it, so
readers see the old rows or the new ones.

What each load changed is kept in a small table of its own, so the target can
be read as of any earlier refresh, and the time during which each row was there
follows without comparing whole versions.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerefresh.functions.sql import quote, string_literal
from tablerefresh.functions.stamp import resolve_stamp
from tablerefresh.session import wide_row_settings

BUCKET = "_bucket"
_STATE = "state"


@dataclass(frozen=True)
class Bucket:
    """One bucket of a version: the load that wrote it, its rows and their digest."""
    load: str
    rows: int
    digest: str


@dataclass(frozen=True)
class Version:
    """The target after one refresh."""
    table: str
    refreshed_at: dt.datetime
    buckets: dict[int, Bucket]


@dataclass(frozen=True)
class BucketRefresh:
    """What a refresh did: rows of the target, and rows and buckets that it wrote."""
    rows: int
    rows_written: int
    buckets: int
    buckets_written: int
    refreshed_at: dt.datetime


def _identifier(name: str) -> str:
    return ".".join(quote(part) for part in name.split("."))


def _row_hash(columns: Sequence[str], seed: int) -> Column:
    # A hash passes over NULLs, so their places are hashed as well.
    parts = [x for c in columns for x in (F.col(quote(c)), F.col(quote(c)).isNull())]
    return F.xxhash64(F.lit(seed), *parts)


class BucketTarget:
    """A catalog table, e.g. ``analytics.incidents``, refreshed bucket by bucket."""

    def __init__(self, spark: SparkSession, name: str, key: Sequence[str], *, buckets: int = 256,
                 stamp_column: str = "refresh_date", most_loads: int = 20, file_format: str = "parquet"):
        """``key`` places rows in buckets; it may repeat.  ``buckets`` holds for all refreshes of a target.

        ``stamp_column`` is the time of the refresh, equal on all rows: it is
        kept once for each version, not in the rows.  A view over more than
        ``most_loads`` loads is slow to plan, so a refresh then also rewrites
        what the oldest load still holds.
        """
        self.spark, self.name, self.key, self.buckets = spark, name, list(key), buckets
        self.stamp_column, self.most_loads, self.file_format = stamp_column, most_loads, file_format

    # -- versions -------------------------------------------------------
    def _tables(self, kind: str) -> list[str]:
        database, _, name = self.name.rpartition(".")
        where = f"IN {_identifier(database)} " if database else ""
        start = f"{name}__{kind}_".lower()
        found = self.spark.sql(f"SHOW TABLES {where}LIKE '*__{kind}_*'").collect()
        return sorted(f"{database}.{r.tableName}" if database else r.tableName
                      for r in found if r.tableName.lower().startswith(start))

    def _new_table(self, kind: str) -> str:
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        return f"{self.name}__{kind}_{now}_{uuid.uuid4().hex[:8]}"

    def _version(self, table: str) -> Version:
        rows = self.spark.table(_identifier(table)).collect()  # at most one row for each bucket, and the stamp
        return Version(table, next(r.refreshed_at for r in rows if r.bucket is None),
                       {r.bucket: Bucket(r.load, r.rows, r.digest) for r in rows if r.bucket is not None})

    def current(self) -> Version | None:
        """The version that readers see now, or None if there is no target."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_identifier(self.name)}").collect()
        text = next((r["data_type"] for r in rows if r["col_name"] == "View Text"), "")
        version = re.match(r"SELECT /\* version (\S+) \*/", text)
        if not version:
            raise ValueError(f"{self.name} is not a target refreshed by buckets")
        return self._version(version[1])

    def versions(self) -> list[Version]:
        """All versions that readers have seen and that were not forgotten, the oldest first."""
        current = self.current()
        # A refresh that failed before the switch leaves a state that was never seen; later ones are newer.
        found = [self._version(t) for t in self._tables(_STATE)] if current else []
        seen = [v for v in found if v.refreshed_at < current.refreshed_at] if current else []
        latest = {v.refreshed_at: v for v in seen}
        return [latest[s] for s in sorted(latest)] + ([current] if current else [])

    def _query(self, version: Version, columns: Sequence[str]) -> str:
        stamp = f"TIMESTAMP_NTZ {string_literal(str(version.refreshed_at))}"
        listed = ", ".join(f"{stamp} AS {quote(c)}" if c == self.stamp_column else quote(c) for c in columns)
        held: dict[str, list[int]] = {}
        for number, bucket in sorted(version.buckets.items()):
            held.setdefault(bucket.load, []).append(number)
        return " UNION ALL ".join(f"SELECT {listed} FROM {_identifier(load)} WHERE {BUCKET} IN ({', '.join(map(str, ns))})"
                                  for load, ns in held.items())

    # -- refresh --------------------------------------------------------
    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(*(quote(c) for c in self.key)), F.lit(self.buckets)).cast("int"))

    def refresh(self, df: DataFrame, refreshed_at: dt.datetime | str | None = None) -> BucketRefresh:
        """Let the target hold the rows of ``df``; write only buckets that differ.

        ``df`` is read twice, for digests and for the rows to write, so it must
        not change in between: if it does, the refresh fails and readers keep
        the rows they had.  The stamp must be later than that of the last refresh.
        """
        stamp = resolve_stamp(refreshed_at)
        before = self.current()
        if before and stamp <= before.refreshed_at:
            raise ValueError(f"{self.name} was already refreshed at {before.refreshed_at}")
        columns = df.columns if self.stamp_column in df.columns else [*df.columns, self.stamp_column]
        placed = self._placed(df.drop(self.stamp_column))
        if before and self.spark.table(self.name).columns != columns:
            before = Version(before.table, before.refreshed_at, {})  # other columns: every bucket is new
        values = [c for c in placed.columns if c != BUCKET]
        digests = [F.sum(_row_hash(values, seed).cast("decimal(38,0)")).cast("string") for seed in (0, 1)]
        load = self._new_table("load")
        with wide_row_settings(self.spark):
            found = {r[BUCKET]: Bucket(load, r.rows, r.digest) for r in placed.groupBy(BUCKET).agg(
                F.count("*").alias("rows"), F.concat_ws(" ", *digests).alias("digest")).collect()}
            old = before.buckets if before else {}
            same = {n for n, b in found.items() if n in old and (old[n].rows, old[n].digest) == (b.rows, b.digest)}
            loads = sorted({old[n].load for n in same})
            if len(loads) >= self.most_loads:
                same = {n for n in same if old[n].load != loads[0]}
            written = sorted(set(found) - same)
            if written or not found:
                # Rebalancing gives each bucket few files and splits a bucket that is much larger than others.
                (placed.filter(F.col(BUCKET).isin(written)).hint("rebalance", F.col(BUCKET))
                 .write.format(self.file_format).partitionBy(BUCKET).saveAsTable(load))
                counts = self.spark.table(_identifier(load)).groupBy(BUCKET).count().collect()
                if {r[BUCKET]: r["count"] for r in counts} != {n: found[n].rows for n in written}:
                    self.spark.sql(f"DROP TABLE {_identifier(load)}")
                    raise ValueError(f"the source of {self.name} changed while it was read")
        version = Version(self._new_table(_STATE), stamp, {n: old[n] if n in same else b for n, b in found.items()})
        self._switch(version, columns, load)
        rows = {n: b.rows for n, b in found.items()}
        return BucketRefresh(sum(rows.values()), sum(rows[n] for n in written), len(found), len(written), stamp)

    def _switch(self, version: Version, columns: Sequence[str], load: str) -> None:
        rows = [(n, b.load, b.rows, b.digest, None) for n, b in version.buckets.items()]
        self.spark.createDataFrame(
            [*rows, (None, None, None, None, version.refreshed_at)],
            "bucket int, load string, rows long, digest string, refreshed_at timestamp_ntz",
        ).coalesce(1).write.format(self.file_format).saveAsTable(version.table)
        empty = Version(version.table, version.refreshed_at, {-1: Bucket(load, 0, "")})
        query = self._query(version if version.buckets else empty, columns)
        query = query.replace("SELECT ", f"SELECT /* version {version.table} */ ", 1)
        known = self.spark.catalog.tableExists(self.name)
        self.spark.sql(f"{'ALTER' if known else 'CREATE'} VIEW {_identifier(self.name)} AS {query}")

    # -- history --------------------------------------------------------
    def as_of(self, when: dt.datetime) -> DataFrame:
        """The target as the last refresh up to ``when`` left it."""
        versions = [v for v in self.versions() if v.refreshed_at <= when]
        if not versions:
            raise ValueError(f"{self.name} has no version as early as {when}")
        columns = self.spark.table(self.name).columns
        if not versions[-1].buckets:
            return self.spark.table(self.name).limit(0)
        return self.spark.sql(self._query(versions[-1], columns))

    def history(self) -> DataFrame:
        """Every row that the target held, with the time during which it did.

        Adds ``copies`` (how often the row was there), ``valid_from`` (the
        refresh that brought it) and ``valid_to`` (the one that removed it or
        changed the number of copies; NULL if it is still there).  A bucket that
        a refresh left alone is read once, however many versions hold it.
        """
        versions = self.versions()
        columns = [c for c in self.spark.table(self.name).columns if c != self.stamp_column]
        spans: dict[tuple[str, int], list[int]] = {}
        for place, version in enumerate(versions):
            for number, bucket in version.buckets.items():
                spans.setdefault((bucket.load, number), [place, place])[1] = place
        listed = self.spark.createDataFrame([(*k, *v) for k, v in spans.items()],
                                            "load string, number int, since int, until int")
        loads = [self.spark.table(_identifier(load)).select(F.lit(load).alias("_load"), BUCKET, *map(quote, columns))
                 for load in sorted({load for load, _ in spans})]
        if not loads:
            return self.spark.table(self.name).drop(self.stamp_column).limit(0).selectExpr(
                "*", "0L AS copies", "CAST(NULL AS TIMESTAMP_NTZ) AS valid_from", "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to")
        rows = loads[0]
        for more in loads[1:]:
            rows = rows.unionByName(more)
        own = [F.col(quote(c)) for c in columns]
        # One row for each bucket and load: small next to the rows that it describes.
        held = (rows.join(F.broadcast(listed), (F.col("_load") == F.col("load")) & (F.col(BUCKET) == F.col("number")))
                .groupBy(*own, "since", "until").agg(F.count("*").alias("copies"))
                .withColumn("_one", _row_hash(columns, 0)).withColumn("_two", _row_hash(columns, 1)))
        in_time = Window.partitionBy("_one", "_two").orderBy("since")
        goes_on = (F.lag("until").over(in_time) + 1 == F.col("since")) & (F.lag("copies").over(in_time) == F.col("copies"))
        spell = F.sum(F.when(goes_on, 0).otherwise(1)).over(in_time)
        stamps = F.array(*(F.lit(v.refreshed_at).cast("timestamp_ntz") for v in versions))
        return (held.withColumn("_spell", spell).groupBy(*own, "copies", "_spell")
                .agg(F.min("since").alias("since"), F.max("until").alias("until"))
                .select(*own, "copies", F.get(stamps, F.col("since")).alias("valid_from"),
                        F.get(stamps, F.col("until") + 1).alias("valid_to")))

    def forget(self, before: dt.datetime) -> list[str]:
        """Drop versions refreshed before ``before`` and loads that no other version holds.

        The current version stays.  Choose a time that no reader's query goes
        back to, and run it while no refresh runs.  Returns the dropped tables.
        """
        current = self.current()
        if current is None:
            return []
        kept = [v for v in self.versions() if v.refreshed_at >= before or v.table == current.table]
        needed = {b.load for v in kept for b in v.buckets.values()} | {v.table for v in kept}
        if not current.buckets:
            needed |= set(self._tables("load")[-1:])  # an empty target still reads its columns from a load
        dropped = [t for kind in (_STATE, "load") for t in self._tables(kind)
                   if t.lower() not in {n.lower() for n in needed}]
        for table in dropped:
            self.spark.sql(f"DROP TABLE {_identifier(table)}")
        return dropped
