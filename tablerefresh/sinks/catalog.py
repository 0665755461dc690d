"""Spark catalog tables as refresh targets, with all-or-nothing publishing.

An ``INSERT OVERWRITE`` deletes the old files before the new ones are
written, so a failure part way leaves an empty table.  A refresh here
therefore writes each new snapshot as its own *version* table and then
points the target - a view - at it with ``ALTER VIEW``, which replaces the
view's definition in place.  A reader sees the old version or the new one,
never a mix, an empty table or no table.  No refresh deletes a version,
because someone may still read it; :func:`purge` does so on request.

Appends go straight into the current version.  A file write becomes
visible only at job commit, so a failed append adds nothing.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablerefresh.functions.sql import quote, string_literal, type_name
from tablerefresh.session import wide_row_settings
from tablerefresh.sinks.metrics import counted, observed_rows

# View property that marks a target made here; its value says for what.
MADE_FOR = "tablerefresh.target"
LASTING, TRIAL = "lasting", "trial"

_VERSION = re.compile(r"__v(\d{20})_[0-9a-f]{8}$")


def _sql_identifier(name: str) -> str:
    return ".".join(quote(part) for part in name.split("."))


def _version_name(target: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{target}__v{stamp}_{uuid.uuid4().hex[:8]}"


class CatalogTarget:
    """A target table in the session catalog, e.g. ``analytics.incidents``."""

    def __init__(self, spark: SparkSession, name: str, file_format: str = "parquet",
                 trial: bool = False):
        """:func:`purge` removes a ``trial`` target altogether once it is old."""
        self.spark = spark
        self.name = name
        self.file_format = file_format
        self.trial = trial

    # -- lookup ---------------------------------------------------------
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _view_properties(self) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {_sql_identifier(self.name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def is_versioned(self) -> bool:
        return (self.exists() and self.spark.catalog.getTable(self.name).tableType == "VIEW"
                and MADE_FOR in self._view_properties())

    def current_table(self) -> str | None:
        """The table holding the target's rows now, or None if it is absent."""
        if not self.exists():
            return None
        if self.spark.catalog.getTable(self.name).tableType != "VIEW":
            return self.name
        if not self.is_versioned():
            raise ValueError(f"{self.name} is a view this library did not create")
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_sql_identifier(self.name)}").collect()
        text = next(r["data_type"] for r in rows if r["col_name"] == "View Text")
        return text.partition(" FROM ")[2].replace("`", "")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    # -- versions -------------------------------------------------------
    def _write_version(self, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` as a new version table; return its name and row count."""
        version = _version_name(self.name)
        observed, observation = counted(df)
        try:
            with wide_row_settings(self.spark):
                observed.write.format(self.file_format).saveAsTable(version)
        except Exception:
            self._drop(version)
            raise
        return version, observed_rows(observation)

    def _drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {_sql_identifier(table)}")

    def _point_at(self, version: str) -> None:
        """Let the target read ``version`` from now on; one change in the catalog."""
        query = f"SELECT * FROM {_sql_identifier(version)}"
        if self.exists():
            self.spark.sql(f"ALTER VIEW {_sql_identifier(self.name)} AS {query}")
        else:
            made_for = string_literal(TRIAL if self.trial else LASTING)
            self.spark.sql(f"CREATE VIEW {_sql_identifier(self.name)} "
                           f"TBLPROPERTIES ({string_literal(MADE_FOR)} = {made_for}) AS {query}")

    # -- operations -----------------------------------------------------
    def create_if_missing(self, schema: T.StructType) -> bool:
        """Create an empty target of ``schema`` unless one exists; True if created."""
        if self.exists():
            return False
        version = _version_name(self.name)
        self.spark.createDataFrame([], schema).write.format(self.file_format).saveAsTable(version)
        self._point_at(version)
        return True

    def _aligned(self, df: DataFrame, table: str) -> DataFrame:
        """``df`` with the columns of ``table``, matched by name.

        Columns the table has and ``df`` lacks are filled with NULL; a column
        the table lacks is an error, as an insert naming it would be.
        """
        fields = self.spark.table(_sql_identifier(table)).schema.fields
        known = {f.name for f in fields}
        extra = [c for c in df.columns if c not in known]
        if extra:
            raise ValueError(f"{self.name} has no columns {extra}")
        types = {f.name: f.dataType for f in df.schema.fields}
        exprs = []
        for f in fields:
            if types.get(f.name) == f.dataType:
                exprs.append(quote(f.name))
            else:
                source = quote(f.name) if f.name in types else "NULL"
                exprs.append(f"CAST({source} AS {type_name(f.dataType)}) AS {quote(f.name)}")
        return df.selectExpr(*exprs)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` by column name, creating the target first if absent.

        An empty frame leaves an absent target absent.  Returns rows written.
        """
        table = self.current_table()
        if table is None:
            version, rows = self._write_version(df)
            if rows == 0:
                self._drop(version)
                return 0
            self._point_at(version)
            return rows
        observed, observation = counted(self._aligned(df, table))
        with wide_row_settings(self.spark):
            observed.write.insertInto(table)
        return observed_rows(observation)

    def truncate_reload(self, df: DataFrame) -> int:
        """Replace all rows in place, keeping the table definition.

        Not atomic: a failure part way can leave the table empty.  Use
        :meth:`publish` when readers must never see that.
        """
        table = self.current_table()
        if table is None:
            return self.publish(df)
        observed, observation = counted(self._aligned(df, table))
        with wide_row_settings(self.spark):
            observed.write.insertInto(table, overwrite=True)
        return observed_rows(observation)

    def publish(self, df: DataFrame) -> int:
        """Replace the target's rows all at once; on any error keep the old rows.

        Returns the number of rows the target holds afterwards.
        """
        return publish_together((self, df))[0]

    def _check_versioned(self) -> None:
        if self.exists() and not self.is_versioned():
            if self.spark.catalog.getTable(self.name).tableType == "VIEW":
                raise ValueError(f"{self.name} is a view this library did not create")
            raise ValueError(f"{self.name} is a plain table, whose rows can't be replaced all at once; "
                             "call adopt() first to make it a versioned target")

    def adopt(self) -> None:
        """Turn a plain table into a versioned target with the same rows.

        The table is renamed and a view takes its name; between these two
        steps readers find no table, so adopt while nobody reads.
        """
        if not self.exists() or self.spark.catalog.getTable(self.name).tableType == "VIEW":
            raise ValueError(f"{self.name} is not a plain table")
        version = _version_name(self.name)
        self.spark.sql(f"ALTER TABLE {_sql_identifier(self.name)} RENAME TO {_sql_identifier(version)}")
        try:
            self._point_at(version)
        except Exception:
            self.spark.sql(f"ALTER TABLE {_sql_identifier(version)} RENAME TO {_sql_identifier(self.name)}")
            raise

    def versions(self) -> Sequence[str]:
        """All version tables of the target in the catalog, oldest first."""
        database, _, name = self.name.rpartition(".")
        return [v for v in _versions(self.spark, database or None)
                if _VERSION.sub("", v.rpartition(".")[2]) == name.lower()]


def publish_together(*loads: tuple[CatalogTarget, DataFrame]) -> list[int]:
    """Replace the rows of several targets once all of them are written.

    If a write fails, every target keeps its old rows.  Returns the rows that
    each target holds afterwards.
    """
    for target, _ in loads:
        target._check_versioned()
    written: list[tuple[CatalogTarget, str, int]] = []
    switched = 0
    try:
        for target, df in loads:
            written.append((target, *target._write_version(df)))
        for target, version, _ in written:
            target._point_at(version)
            switched += 1
    except Exception:
        for target, version, _ in written[switched:]:
            target._drop(version)
        raise
    return [rows for _, _, rows in written]


def _versions(spark: SparkSession, database: str | None) -> list[str]:
    where = f"IN {_sql_identifier(database)} " if database else ""
    rows = spark.sql(f"SHOW TABLES {where}LIKE '*__v*'").collect()
    found = [r["tableName"] for r in rows if _VERSION.search(r["tableName"])]
    return [f"{database}.{n}" if database else n for n in sorted(found, key=lambda n: _VERSION.search(n)[1])]


def purge(spark: SparkSession, older_than: dt.timedelta, database: str | None = None) -> list[str]:
    """Drop versions made longer ago than ``older_than`` that no target reads now.

    Finds the versions of every target of the database in the catalog, also
    those that other processes made, and removes old trial targets as a
    whole.  Choose an age that no reader's query lasts.  Returns what was
    dropped.
    """
    limit = (dt.datetime.now(dt.timezone.utc) - older_than).strftime("%Y%m%d%H%M%S%f")
    dropped = []
    for version in _versions(spark, database):
        if _VERSION.search(version)[1] >= limit:
            continue
        target = CatalogTarget(spark, _VERSION.sub("", version))
        current = target.current_table() if target.is_versioned() else None
        if current is not None and current.rpartition(".")[2].lower() == version.rpartition(".")[2].lower():
            if target._view_properties()[MADE_FOR] != TRIAL:
                continue
            spark.sql(f"DROP VIEW {_sql_identifier(target.name)}")
            dropped.append(target.name)
        target._drop(version)
        dropped.append(version)
    return dropped
