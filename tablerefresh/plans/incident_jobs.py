"""Jobs over the underground-equipment incident tables.

Every job takes a SparkSession and the folder holding the tables as
``<name>.parquet`` files, and returns a DataFrame:

* ``incident_source``: the operational relation as the source hands it over;
* ``incident_snapshot``: the target as a previous refresh left it;
* ``legacy_extract``: an older extract that comes without a contract;
* ``column_contract``: the target's columns, types, lengths and nullability;
* ``column_renames``: exact renames of source names to target names.

Target names are lower case, so names are normalised to lower case here.
Jobs that write a target use the catalog table named by ``target``, else
one named after the job (a new one each call where the job must start from
no table), and return what the target holds afterwards, read back.  Jobs stamp their loads with
``REPRODUCIBLE_STAMP`` unless given another time, so a rerun writes the
same rows.  Jobs that return wide checked or converted rows apply the
wide-row settings of :mod:`tablerefresh.session` to the session, unless it
holds its own.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerefresh.functions import names, stamp, values
from tablerefresh.functions.names import LOWER
from tablerefresh.functions.sql import string_literal
from tablerefresh.functions.stamp import REFRESH_COLUMN_LOWER
from tablerefresh.operators import contract as contract_ops
from tablerefresh.operators import reports
from tablerefresh.operators.contract import Contract
from tablerefresh.operators.scratch import released, scratch_folder, stored
from tablerefresh.plans import refresh
from tablerefresh.plans.continuous import follow_changes
from tablerefresh.session import tune_session, wide_row_settings
from tablerefresh.sinks.buckets import BucketTarget
from tablerefresh.sinks.catalog import CatalogTarget
from tablerefresh.sources.tables import read_table

log = logging.getLogger(__name__)

# Stamp of every load these jobs make unless the caller gives one.
REPRODUCIBLE_STAMP = dt.datetime(2024, 2, 1)

SOURCE = "incident_source"
SNAPSHOT = "incident_snapshot"
LEGACY = "legacy_extract"
CONTRACT = "column_contract"
RENAMES = "column_renames"

# The identifying columns reported with each contract violation.
ID_COLUMNS = ("incident_id", "event_id")

# Integer contract columns the source delivers as doubles.
DOUBLE_HELD_INTEGERS = ("parent_id", "saidi_rank", "install_year")


def _contract(spark: SparkSession, tables: str) -> Contract:
    return Contract.from_table(read_table(spark, tables, CONTRACT))


def _renames(spark: SparkSession, tables: str) -> dict[str, str]:
    return names.renames_from_table(read_table(spark, tables, RENAMES))


def _transformed_source(spark: SparkSession, tables: str,
                        refreshed_at=REPRODUCIBLE_STAMP) -> DataFrame:
    """incident_source renamed, normalised and stamped."""
    named = names.normalize_column_names(read_table(spark, tables, SOURCE), _renames(spark, tables), LOWER)
    return stamp.add_refresh_timestamp(named, refreshed_at, REFRESH_COLUMN_LOWER)


def _target(spark: SparkSession, name: str | None, default: str, fresh: bool = False) -> CatalogTarget:
    """The target named by the caller, else one named after the job (a new
    one each call where the job must start from no table; ``purge`` removes
    those once they are old)."""
    if name:
        return CatalogTarget(spark, name)
    if fresh:
        return CatalogTarget(spark, f"{default}_{uuid.uuid4().hex[:10]}", trial=True)
    return CatalogTarget(spark, default)


# -- names and types ------------------------------------------------------

def source_column_types(spark: SparkSession, tables: str) -> DataFrame:
    """Each incident_source column with its normalised name and type."""
    return reports.source_column_types(read_table(spark, tables, SOURCE), _contract(spark, tables),
                                       _renames(spark, tables), LOWER)


def column_name_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """incident_source columns whose names collide once normalised."""
    return reports.column_name_collisions(read_table(spark, tables, SOURCE),
                                          _renames(spark, tables), LOWER)


def rename_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    """incident_source with the exact renames applied and nothing else."""
    return names.rename_columns(read_table(spark, tables, SOURCE), _renames(spark, tables))


def normalize_column_names_job(spark: SparkSession, tables: str) -> DataFrame:
    """incident_source with renamed, normalised (lower-case) names."""
    return names.normalize_column_names(read_table(spark, tables, SOURCE), _renames(spark, tables), LOWER)


def add_refresh_timestamp_job(spark: SparkSession, tables: str,
                              refreshed_at=REPRODUCIBLE_STAMP) -> DataFrame:
    """incident_source renamed, normalised and stamped with refresh_date."""
    return _transformed_source(spark, tables, refreshed_at)


def project_to_contract_job(spark: SparkSession, tables: str,
                            refreshed_at=REPRODUCIBLE_STAMP) -> DataFrame:
    """The transformed incident_source cut to the contract's columns."""
    return contract_ops.project_to_contract(_transformed_source(spark, tables, refreshed_at),
                                            _contract(spark, tables))


def widen_to_inferred_types(spark: SparkSession, tables: str) -> DataFrame:
    """Storage types derived for legacy_extract from its own column types."""
    return reports.inferred_types(read_table(spark, tables, LEGACY), LOWER)


def contract_column_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Which contract columns incident_source and legacy_extract supply."""
    renames = _renames(spark, tables)
    sources = {}
    for name in (SOURCE, LEGACY):
        named = names.normalize_column_names(read_table(spark, tables, name), renames, LOWER)
        sources[name] = stamp.add_refresh_timestamp(named, REPRODUCIBLE_STAMP, REFRESH_COLUMN_LOWER).columns
    return reports.contract_column_coverage(spark, sources, _contract(spark, tables))


def target_table_schema(spark: SparkSession, tables: str) -> DataFrame:
    """The definition of the target a first refresh of incident_source creates."""
    contract = _contract(spark, tables)
    plan = refresh.plan_refresh(read_table(spark, tables, SOURCE), contract,
                                _renames(spark, tables), REPRODUCIBLE_STAMP, LOWER)
    return reports.target_table_schema(plan.frame, contract)


def unmapped_column_report(spark: SparkSession, tables: str) -> DataFrame:
    """incident_source columns the contract lacks, with their non-NULL counts."""
    named = names.normalize_column_names(read_table(spark, tables, SOURCE), _renames(spark, tables), LOWER)
    return reports.unmapped_column_report(named, _contract(spark, tables))


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    """First five rows of the transformed incident_source by incident id."""
    return reports.preview_rows(_transformed_source(spark, tables), 5, ["incident_id"])


# -- contract checks -------------------------------------------------------

def _checked_source(spark: SparkSession, tables: str) -> tuple[DataFrame, Contract]:
    tune_session(spark)
    contract = _contract(spark, tables)
    projected = contract_ops.project_to_contract(_transformed_source(spark, tables), contract)
    return values.normalize_missing(projected), contract


def contract_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Every cell of the transformed incident_source that breaks the contract."""
    checked, contract = _checked_source(spark, tables)
    return contract_ops.contract_violations(checked, contract, ID_COLUMNS)


def violation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rows breaking each contract rule, per column, over all of incident_source."""
    checked, contract = _checked_source(spark, tables)
    return contract_ops.violation_counts(checked, contract)


def integral_double_to_int(spark: SparkSession, tables: str) -> DataFrame:
    """Integer columns held as doubles, loaded as int; rows with fractions refused."""
    src = read_table(spark, tables, SOURCE)
    return contract_ops.load_integral_doubles(src, DOUBLE_HELD_INTEGERS, keep=["incident_id"])


def apply_type_contract_job(spark: SparkSession, tables: str) -> DataFrame:
    """incident_snapshot cast to the contract, every cast guarded by its rules."""
    tune_session(spark)
    return contract_ops.apply_type_contract(read_table(spark, tables, SNAPSHOT),
                                            _contract(spark, tables))


# -- value conversions -----------------------------------------------------

def normalize_missing(spark: SparkSession, tables: str) -> DataFrame:
    """legacy_extract with NaN turned into NULL."""
    return values.normalize_missing(read_table(spark, tables, LEGACY))


def coerce_bool_int(spark: SparkSession, tables: str) -> DataFrame:
    """legacy_extract with integers widened to bigint and booleans kept."""
    return values.coerce_bool_int(read_table(spark, tables, LEGACY))


def coerce_temporal(spark: SparkSession, tables: str) -> DataFrame:
    """legacy_extract with timestamps and dates passed through unshifted."""
    return values.coerce_temporal(read_table(spark, tables, LEGACY))


def coerce_decimal(spark: SparkSession, tables: str) -> DataFrame:
    """legacy_extract with doubles as the decimals they print as.

    Fails when a double does not fit decimal(38,18).
    """
    tune_session(spark)
    return values.coerce_decimal(read_table(spark, tables, LEGACY))


def stringify_other(spark: SparkSession, tables: str) -> DataFrame:
    """legacy_extract with arrays, structs and binary turned into text."""
    return values.stringify_other(read_table(spark, tables, LEGACY))


def prepare_rows(spark: SparkSession, tables: str) -> DataFrame:
    """legacy_extract with every value conversion applied in one pass."""
    tune_session(spark)
    return values.prepare_rows(read_table(spark, tables, LEGACY))


# -- loads -----------------------------------------------------------------

def refresh_report(spark: SparkSession, tables: str, refreshed_at=REPRODUCIBLE_STAMP,
                   target: str | None = None) -> DataFrame:
    """Refresh a target from incident_snapshot; report rows loaded and stamp."""
    result = refresh.full_refresh(read_table(spark, tables, SNAPSHOT),
                                  _target(spark, target, "refresh_report_target"),
                                  _contract(spark, tables), None, refreshed_at, LOWER)
    return result.report(spark)


def full_refresh(spark: SparkSession, tables: str, refreshed_at=REPRODUCIBLE_STAMP,
                 target: str | None = None) -> DataFrame:
    """Refresh a target from incident_snapshot and read the target back."""
    sink = _target(spark, target, "full_refresh_target")
    refresh.full_refresh(read_table(spark, tables, SNAPSHOT), sink, _contract(spark, tables),
                         _renames(spark, tables), refreshed_at, LOWER)
    return sink.read()


def derived_contract_refresh(spark: SparkSession, tables: str,
                             refreshed_at=REPRODUCIBLE_STAMP,
                             target: str | None = None) -> DataFrame:
    """Refresh a target from legacy_extract with types derived from its own."""
    sink = _target(spark, target, "derived_contract_refresh_target")
    refresh.full_refresh(read_table(spark, tables, LEGACY), sink, None, None, refreshed_at, LOWER)
    return sink.read()


def wholly_unmapped_refresh(spark: SparkSession, tables: str,
                            refreshed_at=REPRODUCIBLE_STAMP,
                            target: str | None = None) -> DataFrame:
    """Refresh the incident target from legacy_extract, whose columns it lacks.

    Only the stamp survives the projection; the dropped columns are
    reported in the log and in the refresh result.
    """
    sink = _target(spark, target, "wholly_unmapped_refresh_target")
    refresh.full_refresh(read_table(spark, tables, LEGACY), sink, _contract(spark, tables),
                         None, refreshed_at, LOWER)
    return sink.read()


def _recent_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """incident_snapshot with the incidents that were entered since its refresh.

    Only valid rows of incident_source count; they replace the snapshot's rows
    of the same incident.
    """
    contract = _contract(spark, tables)
    snapshot = contract_ops.apply_type_contract(read_table(spark, tables, SNAPSHOT), contract)
    last = snapshot.agg(F.max(REFRESH_COLUMN_LOWER)).first()[0]
    source = contract_ops.project_to_contract(_transformed_source(spark, tables, last), contract)
    checked = contract_ops.with_reasons(source.filter(F.col("created") > F.lit(last)), contract)
    recent = contract_ops.apply_type_contract(checked.filter("reasons IS NULL").drop("reasons"), contract, strict=False)
    older = snapshot.join(recent.select("incident_id").distinct(), "incident_id", "left_anti")
    return older.unionByName(recent, allowMissingColumns=True).select(*snapshot.columns)


def _refreshed_by_buckets(spark: SparkSession, tables: str, target: str | None) -> tuple[BucketTarget, list]:
    sink = BucketTarget(spark, target or f"incidents_{uuid.uuid4().hex[:10]}", ["incident_id"], buckets=64)
    snapshot = contract_ops.apply_type_contract(read_table(spark, tables, SNAPSHOT), _contract(spark, tables))
    with wide_row_settings(spark), released(spark):
        # A refresh reads its rows for digests and again to write them, so checked rows are stored first.
        recent = stored(_recent_incidents(spark, tables), "recent")
        return sink, [sink.refresh(rows, REPRODUCIBLE_STAMP + dt.timedelta(days=day))
                      for day, rows in enumerate((snapshot, recent, recent))]


def incremental_refresh(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """What three refreshes in a row write: a first load, one with recent incidents, one without a change."""
    _, done = _refreshed_by_buckets(spark, tables, target)
    return spark.createDataFrame(
        [(n, d.refreshed_at, d.rows, d.rows_written, d.buckets, d.buckets_written) for n, d in enumerate(done, 1)],
        "refresh int, refreshed_at timestamp_ntz, rows long, rows_written long, buckets int, buckets_written int")


def incident_history(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Every incident row that the target held over these refreshes, and from when until when."""
    sink, _ = _refreshed_by_buckets(spark, tables, target)
    return sink.history()


def continuous_refresh(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """A target that follows the files of incident_source as a stream: the last modified row of each incident.

    Rows without an incident number can't be matched with later ones and are left out.
    """
    sink = BucketTarget(spark, target or f"incidents_{uuid.uuid4().hex[:10]}", ["incident_id"], buckets=64)
    # A pattern, since a stream takes a plain path for a folder, and the table may be a single file.
    changes = (spark.readStream.schema(read_table(spark, tables, SOURCE).schema)
               .parquet(f"{tables}/incident_source.parque[t]").filter("incident_id IS NOT NULL"))
    checkpoint = f"{scratch_folder(spark)}/continuous-refresh-{uuid.uuid4().hex}"
    follow_changes(changes, sink, "modified", checkpoint).awaitTermination()
    return spark.table(sink.name)


def load_row_count(spark: SparkSession, tables: str,
                   target: str | None = None) -> DataFrame:
    """Rows a load of incident_source reads and writes, counted by the write."""
    frame = _transformed_source(spark, tables)
    rows = _target(spark, target, "load_row_count_target").publish(frame)
    return spark.createDataFrame([(rows,)], "rows_read bigint")


def create_table_if_missing(spark: SparkSession, tables: str,
                            target: str | None = None) -> DataFrame:
    """Create a target from the contract, load incident_snapshot, create again
    (which leaves it alone) and read it back."""
    contract = _contract(spark, tables)
    sink = _target(spark, target, "create_table_if_missing_target", fresh=True)
    sink.create_if_missing(contract.struct_type())
    sink.append(contract_ops.apply_type_contract(read_table(spark, tables, SNAPSHOT), contract))
    sink.create_if_missing(contract.struct_type())
    return sink.read()


def batched_append(spark: SparkSession, tables: str,
                   target: str | None = None) -> DataFrame:
    """Append incident_snapshot twice to a new target, by column name; the
    first append creates it.  The target holds every row twice."""
    contract = _contract(spark, tables)
    snapshot = contract_ops.apply_type_contract(read_table(spark, tables, SNAPSHOT), contract)
    sink = _target(spark, target, "batched_append_target", fresh=True)
    sink.append(snapshot)
    sink.append(snapshot.selectExpr(*[names.quote(c) for c in reversed(snapshot.columns)]))
    return sink.read()


def truncate_reload(spark: SparkSession, tables: str,
                    target: str | None = None) -> DataFrame:
    """Load incident_snapshot, then empty the target in place and load it again."""
    contract = _contract(spark, tables)
    snapshot = contract_ops.apply_type_contract(read_table(spark, tables, SNAPSHOT), contract)
    sink = _target(spark, target, "truncate_reload_target")
    sink.publish(snapshot)
    sink.truncate_reload(snapshot)
    return sink.read()


def transactional_load(spark: SparkSession, tables: str,
                       refreshed_at=REPRODUCIBLE_STAMP,
                       target: str | None = None) -> DataFrame:
    """Refresh from incident_snapshot, then attempt a refresh from
    incident_source, which breaks the contract; the target keeps the rows of
    the first refresh."""
    contract = _contract(spark, tables)
    sink = _target(spark, target, "transactional_load_target")
    refresh.full_refresh(read_table(spark, tables, SNAPSHOT), sink, contract, None, refreshed_at, LOWER)
    try:
        refresh.full_refresh(read_table(spark, tables, SOURCE), sink, contract,
                             _renames(spark, tables), refreshed_at, LOWER)
    except Exception as exc:
        if not contract_ops.is_contract_violation(exc):
            raise
        log.info("refresh from %s failed and left the target as it was: %s", SOURCE, exc)
    return sink.read()


def refresh_reader_isolation(spark: SparkSession, tables: str,
                             target: str | None = None) -> DataFrame:
    """What readers of a target see around a failed and a successful refresh.

    The target is first refreshed from incident_snapshot.  A reader opened
    then is kept while a refresh from incident_source is attempted (it
    breaks the contract, so it fails) and while a second refresh from
    incident_snapshot, with a later stamp, succeeds.  For each reader the
    result counts rows per refresh stamp: one stamp per reader means no
    mix, and a count equal to the snapshot's means no empty or partial table.
    """
    contract = _contract(spark, tables)
    renames = _renames(spark, tables)
    sink = _target(spark, target, "refresh_reader_isolation_target")
    first, second = REPRODUCIBLE_STAMP - dt.timedelta(days=1), REPRODUCIBLE_STAMP
    refresh.full_refresh(read_table(spark, tables, SNAPSHOT), sink, contract, None, first, LOWER)
    opened_before = sink.read()
    try:
        refresh.full_refresh(read_table(spark, tables, SOURCE), sink, contract, renames, second, LOWER)
        outcome = "succeeded"
    except Exception as exc:
        if not contract_ops.is_contract_violation(exc):
            raise
        log.info("refresh from %s failed: %s", SOURCE, exc)
        outcome = "failed"
    after_failed = sink.read()
    refresh.full_refresh(read_table(spark, tables, SNAPSHOT), sink, contract, None, second, LOWER)
    after_second = sink.read()

    def seen(df: DataFrame, reader: str, refresh_outcome: str) -> DataFrame:
        return (df.groupBy(REFRESH_COLUMN_LOWER).count()
                  .selectExpr(f"{string_literal(reader)} AS reader",
                              f"{string_literal(refresh_outcome)} AS refresh",
                              f"{REFRESH_COLUMN_LOWER} AS refresh_date", "count AS rows"))

    return (seen(opened_before, "opened_before_both", "source_" + outcome)
            .unionByName(seen(after_failed, "opened_after_source_refresh", "source_" + outcome))
            .unionByName(seen(after_second, "opened_after_snapshot_refresh", "snapshot_succeeded")))


def refresh_with_rejects(spark: SparkSession, tables: str, refreshed_at=REPRODUCIBLE_STAMP,
                         target: str | None = None) -> DataFrame:
    """Load the valid rows of incident_source, set the others aside with reasons,
    and count both, and the rows that break each rule."""
    sink = _target(spark, target, "refresh_with_rejects_target")
    rejects = CatalogTarget(spark, f"{sink.name}_rejects")
    result = refresh.refresh_with_rejects(read_table(spark, tables, SOURCE), sink, rejects,
                                          _contract(spark, tables), _renames(spark, tables), refreshed_at, LOWER)
    rules = (contract_ops.NOT_NULL, contract_ops.WHOLE_NUMBER, "fits_int32", contract_ops.MAX_LENGTH)
    breaks = [F.count_if(F.array_contains(f"{refresh.REASONS}.rule", rule)).alias(rule) for rule in rules]
    loaded = F.lit(result.rows_loaded).cast("long")
    return rejects.read().agg(F.count("*").alias("rows_rejected"), *breaks).select(
        (loaded + F.col("rows_rejected")).alias("rows_read"), loaded.alias("rows_loaded"), "rows_rejected", *rules)


def supplied_columns_refresh(spark: SparkSession, tables: str, refreshed_at=REPRODUCIBLE_STAMP,
                             target: str | None = None) -> DataFrame:
    """First refresh from legacy_extract: the new target gets the contract
    columns it supplies, and no others."""
    sink = _target(spark, target, "supplied_columns_target", fresh=True)
    rejects = CatalogTarget(spark, f"{sink.name}_rejects", trial=True)
    refresh.refresh_with_rejects(
        read_table(spark, tables, LEGACY), sink, rejects, _contract(spark, tables),
        {"id": "incident_id", "event_date": "date_time", "description": "comments"}, refreshed_at, LOWER)
    return sink.read()


def refresh_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Which incidents a refresh from incident_source adds to, removes from or
    alters in incident_snapshot, and in which columns."""
    contract = _contract(spark, tables)
    source = contract_ops.project_to_contract(_transformed_source(spark, tables), contract)
    valid = contract_ops.with_reasons(source, contract, refresh.REASONS).where(
        f"{refresh.REASONS} IS NULL").drop(refresh.REASONS)
    after = contract_ops.apply_type_contract(valid, contract, strict=False)
    before = contract_ops.apply_type_contract(read_table(spark, tables, SNAPSHOT), contract, strict=False)
    return reports.changed_rows(before, after, "incident_id", ignore=[REFRESH_COLUMN_LOWER])
