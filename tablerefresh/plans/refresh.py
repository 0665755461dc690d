"""The full refresh: replace a target with a renamed, stamped, checked copy
of a source.

The whole refresh is one lazy plan - scan, project, cast - written by one
job with no shuffle.  Rows go from the source through the executors to the
target and never into Python.  The order of the steps:

1. exact renames, spaces to ``_`` and a letter case, refusing collisions;
2. the refresh stamp, one ``timestamp_ntz`` literal for the whole run;
3. projection to the contract (or, without one, a contract derived from
   the source's own column types), which also prunes the scan;
4. NaN to NULL, then the contract's casts, each guarded by its rules, so a
   row that breaks the contract fails the job instead of loading;
5. an all-or-nothing publish that counts rows while writing.

If any step fails the target keeps its previous rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tablerefresh.functions.names import LOWER, UPPER, normalize_column_names
from tablerefresh.functions.stamp import (REFRESH_COLUMN_LOWER, REFRESH_COLUMN_UPPER,
                                          add_refresh_timestamp, resolve_stamp, stamp_sql)
from tablerefresh.operators.contract import (Contract, apply_type_contract, missing_columns,
                                             project_to_contract, unmapped_columns, with_reasons)
from tablerefresh.operators.inference import cast_to_derived, derive_contract
from tablerefresh.operators.scratch import released, stored
from tablerefresh.session import wide_row_settings
from tablerefresh.sinks.catalog import CatalogTarget, publish_together

log = logging.getLogger(__name__)

REPORT_SCHEMA = "rows_loaded bigint, refreshed_at timestamp_ntz"


@dataclass
class RefreshPlan:
    """A refresh ready to write: the typed frame and what shaped it."""

    frame: DataFrame
    contract: Contract
    refreshed_at: dt.datetime
    dropped_columns: list[str] = field(default_factory=list)
    missing_columns: list[str] = field(default_factory=list)


@dataclass
class RefreshResult:
    """What a finished refresh did."""

    rows_loaded: int
    refreshed_at: dt.datetime
    dropped_columns: list[str] = field(default_factory=list)

    def report(self, spark: SparkSession) -> DataFrame:
        """One row: ``rows_loaded`` and ``refreshed_at``."""
        return spark.createDataFrame([(self.rows_loaded,)], "rows_loaded bigint") \
            .selectExpr("rows_loaded", f"{stamp_sql(self.refreshed_at)} AS refreshed_at")


def stamp_column_for(case: str) -> str:
    return REFRESH_COLUMN_LOWER if case == LOWER else REFRESH_COLUMN_UPPER


def plan_refresh(source: DataFrame, contract: Contract | None = None,
                 renames: Mapping[str, str] | None = None,
                 refreshed_at: dt.datetime | str | None = None, case: str = UPPER,
                 on_unmapped: str = "drop", strict: bool = True,
                 limit_text: bool = False) -> RefreshPlan:
    """Build the refresh plan without running it.

    ``limit_text`` makes a derived contract check the text length it declares."""
    stamp = resolve_stamp(refreshed_at)
    named = normalize_column_names(source, renames, case)
    stamped = add_refresh_timestamp(named, stamp, stamp_column_for(case))
    if contract is None:
        contract = derive_contract(stamped, limit_text)
        frame = apply_type_contract(cast_to_derived(stamped), contract, strict)
        return RefreshPlan(frame, contract, stamp)
    dropped = unmapped_columns(stamped, contract) if on_unmapped != "keep" else []
    missing = missing_columns(stamped, contract)
    projected = project_to_contract(stamped, contract, on_unmapped)
    frame = apply_type_contract(projected, contract, strict)
    return RefreshPlan(frame, contract, stamp, dropped, missing)


def full_refresh(source: DataFrame, target, contract: Contract | None = None,
                 renames: Mapping[str, str] | None = None,
                 refreshed_at: dt.datetime | str | None = None, case: str = UPPER,
                 on_unmapped: str = "drop", strict: bool = True) -> RefreshResult:
    """Replace ``target`` with the refreshed ``source``; return a report.

    ``target`` is a :class:`~tablerefresh.sinks.catalog.CatalogTarget`, a
    :class:`~tablerefresh.sinks.jdbc.JdbcTarget`, or the name of a catalog
    table.  A first refresh creates it.  Columns the contract does not know are dropped and reported
    (``on_unmapped="keep"`` keeps them, ``"error"`` refuses the load).
    """
    if isinstance(target, str):
        target = CatalogTarget(source.sparkSession, target)
    plan = plan_refresh(source, contract, renames, refreshed_at, case, on_unmapped, strict,
                        limit_text=hasattr(target, "url"))
    if plan.dropped_columns:
        log.warning("columns not in the contract are not loaded: %s", plan.dropped_columns)
    if plan.missing_columns:
        log.info("contract columns the source does not supply: %s", plan.missing_columns)
    if hasattr(target, "url"):
        rows = target.publish(plan.frame, contract=plan.contract)
    else:
        rows = target.publish(plan.frame)
    log.info("refresh loaded %d rows stamped %s", rows, plan.refreshed_at)
    return RefreshResult(rows, plan.refreshed_at, plan.dropped_columns)


# Column of a rejects table that says which rules a row breaks, and in which columns.
REASONS = "rejected_for"


def refresh_with_rejects(source: DataFrame, target: CatalogTarget, rejects: CatalogTarget, contract: Contract,
                         renames: Mapping[str, str] | None = None,
                         refreshed_at: dt.datetime | str | None = None, case: str = UPPER) -> RefreshResult:
    """Replace ``target`` with the source's valid rows and ``rejects`` with all others.

    Rejected rows keep their values as read and get the column
    ``rejected_for``, an array of (column_name, rule).  Nothing is cut,
    rounded or repaired.  The source is read once: the checked rows go to
    the shared scratch folder, from which both tables are written.
    """
    stamp = resolve_stamp(refreshed_at)
    stamped = add_refresh_timestamp(normalize_column_names(source, renames, case), stamp, stamp_column_for(case))
    dropped = unmapped_columns(stamped, contract)
    if dropped:
        log.warning("columns not in the contract are not loaded: %s", dropped)
    with wide_row_settings(source.sparkSession), released(source.sparkSession):
        checked = stored(with_reasons(project_to_contract(stamped, contract), contract, REASONS), "checked")
        valid = checked.where(f"{REASONS} IS NULL").drop(REASONS)
        loaded, rejected = publish_together((target, apply_type_contract(valid, contract, strict=False)),
                                            (rejects, checked.where(f"{REASONS} IS NOT NULL")))
    log.info("refresh loaded %d rows and rejected %d", loaded, rejected)
    return RefreshResult(loaded, stamp, dropped)
