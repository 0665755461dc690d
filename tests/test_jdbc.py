"""Statement text for relational targets and sources (no database is started)."""

from __future__ import annotations

import pytest

from tablerefresh.operators.contract import ColumnSpec, Contract
from tablerefresh.sinks.jdbc import column_ddl, quote_identifier, quote_table
from tablerefresh.sources.jdbc import source_relation


def test_identifiers_are_quoted_and_escaped():
    assert quote_identifier('a"b') == '"a""b"'
    assert quote_table("SCHEMA.TABLE") == '"SCHEMA"."TABLE"'
    assert source_relation("dbo", "view]x", "[") == "[dbo].[view]]x]"
    assert source_relation(None, "t") == '"t"'


def test_ddl_from_a_contract():
    contract = Contract([
        ColumnSpec("INCIDENT_ID", "int", "INTEGER NOT NULL", nullable=False),
        ColumnSpec("ADI/ATI", "string", "NVARCHAR(50)", max_length=50),
        ColumnSpec("EVENT_ID", "int", "INTEGER", nullable=False),
        ColumnSpec("FLAG", "boolean"),
    ])
    assert column_ddl(contract) == ('"INCIDENT_ID" INTEGER NOT NULL, "ADI/ATI" NVARCHAR(50), '
                                    '"EVENT_ID" INTEGER NOT NULL, "FLAG" BOOLEAN')


class FakeConnection:
    """A made-up DB-API connection (its own cursor) that records statements
    for the test; a SELECT naming ``missing`` fails as for an absent table."""

    def __init__(self, log):
        self.log = log

    def cursor(self):
        return self

    def execute(self, sql):
        self.log.append(sql)
        if ("missing" in sql and sql.startswith("SELECT")) or "FAIL" in sql:
            raise RuntimeError("no such table")

    def close(self):
        self.log.append("close")

    def commit(self):
        self.log.append("commit")

    def rollback(self):
        self.log.append("rollback")


def target(table):
    from tablerefresh.sinks.jdbc import JdbcTarget
    log = []
    return JdbcTarget(None, "jdbc:sap://host:30015", table, connect=lambda: FakeConnection(log)), log


def test_create_if_missing_sends_ddl_once():
    contract = Contract([ColumnSpec("ID", "int", "INTEGER NOT NULL", nullable=False)])
    t, log = target("S.missing")
    assert t.create_if_missing(contract) is True
    assert 'CREATE TABLE "S"."missing" ("ID" INTEGER NOT NULL)' in log
    assert log[-2:] == ["commit", "close"]
    t, log = target("S.present")
    assert t.create_if_missing(contract) is False
    assert not any(s.startswith("CREATE") for s in log if isinstance(s, str))


def test_statements_run_in_one_transaction_and_roll_back():

    t, log = target("S.T")
    with pytest.raises(RuntimeError):
        t._execute(["DELETE FROM x", "INSERT FAIL"])
    assert log[:2] == ["DELETE FROM x", "INSERT FAIL"]
    assert "rollback" in log and "commit" not in log
