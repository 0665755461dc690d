"""Relational tables reached over JDBC as refresh targets.

Spark's JDBC writer inserts each partition over its own connection and
commits it alone, so a plain overwrite is not all-or-nothing.  For that,
:meth:`JdbcTarget.publish` writes the rows in parallel into a staging
table, checks the staged row count, and then moves them into the target
with ``DELETE`` and ``INSERT ... SELECT`` in one transaction on a
connection the caller supplies (any DB-API connection factory).  The rows
travel from the executors to the database and never through the driver;
the driver only sends those few statements.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tablerefresh.operators.contract import Contract
from tablerefresh.operators.inference import storage_sql_type
from tablerefresh.session import wide_row_settings
from tablerefresh.sinks.metrics import counted, observed_rows

log = logging.getLogger(__name__)

# Rows per insert statement batch.
DEFAULT_BATCH_SIZE = 5000

# URL prefixes of databases whose Spark dialect truncates safely; for the
# others Spark's overwrite would drop and recreate the table.
TRUNCATE_SAFE_PREFIXES = ("jdbc:sqlserver:", "jdbc:derby:", "jdbc:postgresql:", "jdbc:mysql:",
                          "jdbc:mariadb:", "jdbc:db2:", "jdbc:oracle:", "jdbc:h2:",
                          "jdbc:teradata:", "jdbc:snowflake:")


def quote_identifier(name: str) -> str:
    """Double-quote an SQL identifier, doubling any quote inside it."""
    return '"' + name.replace('"', '""') + '"'


def quote_table(table: str) -> str:
    """Quote a ``schema.table`` name part by part."""
    return ".".join(quote_identifier(p) for p in table.split("."))


def column_ddl(contract: Contract) -> str:
    """Column definitions of a ``CREATE TABLE`` from a contract."""
    parts = []
    for c in contract.columns:
        sql_type = c.sql_type or storage_sql_type(c.data_type)
        if not c.nullable and "NOT NULL" not in sql_type.upper():
            sql_type += " NOT NULL"
        parts.append(f"{quote_identifier(c.name)} {sql_type}")
    return ", ".join(parts)


class JdbcTarget:
    """A table in a relational database.

    ``connect`` returns a new DB-API connection to the same database; it is
    needed for DDL, truncation and all-or-nothing publishing.
    """

    def __init__(self, spark: SparkSession, url: str, table: str,
                 properties: Mapping[str, str] | None = None,
                 connect: Callable[[], object] | None = None,
                 batch_size: int = DEFAULT_BATCH_SIZE):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.connect = connect
        self.batch_size = batch_size

    # -- helpers --------------------------------------------------------
    def _require_connection(self):
        if self.connect is None:
            raise ValueError("this operation needs a connection factory (connect=...)")
        return self.connect()

    def _execute(self, statements: list[str]) -> None:
        """Run statements in one transaction; roll back and re-raise on error."""
        conn = self._require_connection()
        try:
            cur = conn.cursor()
            try:
                for sql in statements:
                    cur.execute(sql)
            finally:
                cur.close()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def _writer(self, df: DataFrame, mode: str, table: str | None = None):
        w = df.write.mode(mode).format("jdbc").option("url", self.url) \
            .option("dbtable", table or self.table).option("batchsize", self.batch_size)
        for k, v in self.properties.items():
            w = w.option(k, v)
        return w

    def _save(self, writer) -> None:
        """Run a write with the wide-row settings (see tablerefresh.session)."""
        with wide_row_settings(self.spark):
            writer.save()

    def read(self) -> DataFrame:
        r = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table) \
            .option("preferTimestampNTZ", "true")
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r.load()

    # -- operations -----------------------------------------------------
    def exists(self) -> bool:
        """True if the table exists, asked of the database itself."""
        conn = self._require_connection()
        try:
            cur = conn.cursor()
            try:
                cur.execute(f"SELECT 1 FROM {quote_table(self.table)} WHERE 1 = 0")
                return True
            except Exception:
                return False
            finally:
                cur.close()
        finally:
            try:
                conn.rollback()
            finally:
                conn.close()

    def create_if_missing(self, contract: Contract) -> bool:
        """Create the table from the contract's DDL types unless it exists."""
        if self.exists():
            return False
        self._execute([f"CREATE TABLE {quote_table(self.table)} ({column_ddl(contract)})"])
        return True

    def append(self, df: DataFrame, contract: Contract | None = None) -> int:
        """Append by column name in batches; an empty frame creates nothing."""
        if self.connect is not None and not self.exists():
            if df.isEmpty():
                return 0
            if contract is not None:
                self.create_if_missing(contract)
        observed, observation = counted(df)
        self._save(self._writer(observed, "append"))
        return observed_rows(observation)

    def truncate_reload(self, df: DataFrame) -> int:
        """Empty the table, keeping its definition, then load ``df``.

        Not atomic: readers can see an empty or partly loaded table.
        """
        observed, observation = counted(df)
        if self.url.startswith(TRUNCATE_SAFE_PREFIXES):
            self._save(self._writer(observed, "overwrite").option("truncate", "true"))
        else:
            self._execute([f"TRUNCATE TABLE {quote_table(self.table)}"])
            self._save(self._writer(observed, "append"))
        return observed_rows(observation)

    def publish(self, df: DataFrame, contract: Contract | None = None, replace: bool = True) -> int:
        """Load ``df`` all at once: the target shows every new row or none.

        With ``replace`` the old rows go in the same transaction.  Returns
        the number of rows loaded.
        """
        if self.connect is None:
            raise ValueError("publish needs a connection factory (connect=...)")
        supplied = contract and Contract([contract[c] for c in df.columns if c in contract], contract.length_unit)
        staging = f"{self.table}__stg_{uuid.uuid4().hex[:12]}"
        observed, observation = counted(df)
        made = False
        try:
            # One quoted name throughout: a database may fold unquoted names to another case.
            if supplied:
                self._execute([f"CREATE TABLE {quote_table(staging)} ({column_ddl(supplied)})"])
                made = True
            self._save(self._writer(observed, "append", quote_table(staging)))
            made = True
            rows = observed_rows(observation)
            staged = self._staged_count(staging)
            if staged != rows:
                raise RuntimeError(f"staging holds {staged} rows but {rows} were written; "
                                   "a retried task may have inserted a partition twice")
            if supplied:
                self.create_if_missing(supplied)
            cols = ", ".join(quote_identifier(c) for c in df.columns)
            statements = []
            if replace:
                statements.append(f"DELETE FROM {quote_table(self.table)}")
            statements.append(f"INSERT INTO {quote_table(self.table)} ({cols}) "
                              f"SELECT {cols} FROM {quote_table(staging)}")
            self._execute(statements)
        finally:
            self._drop_staging(staging, made)
        return rows

    def _drop_staging(self, staging: str, made: bool) -> None:
        """Drop the staging table of this load; a failure is logged, not raised."""
        try:
            self._execute([f"DROP TABLE {quote_table(staging)}"])
        except Exception as error:
            log.log(logging.WARNING if made else logging.INFO, "staging table %s was not dropped: %s", staging, error)

    def _staged_count(self, staging: str) -> int:
        r = self.spark.read.format("jdbc").option("url", self.url) \
            .option("query", f"SELECT COUNT(*) AS n FROM {quote_table(staging)}")
        for k, v in self.properties.items():
            r = r.option(k, v)
        return int(r.load().first()[0])

