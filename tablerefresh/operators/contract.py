"""The target's type contract and everything that checks or applies it.

A contract is a list of target columns with their Spark type, relational
DDL type, maximum string length and nullability.  It describes columns,
not rows, so it lives on the driver like any schema; a contract table is
read once per load with a bounded read.

Spark accepts ``NOT NULL`` and ``varchar(n)`` declarations on file tables
without enforcing them, so the rules are checked here with explicit
predicates.  For each target column one rule expression names the first
rule its cell breaks, in this order (a cell breaks at most one rule):

* ``not_null``: a required column is NULL (NaN counts as NULL);
* ``whole_number``: an integer column holds a fraction or an infinity;
* ``fits_int8`` / ``fits_int16`` / ``fits_int32`` / ``fits_int64``: an
  integer column holds a value outside the range of its type;
* ``fits_decimal``: a number does not fit the declared decimal;
* ``castable``: text does not parse as the declared type;
* ``max_length``: text is longer than the declared number of Unicode code
  points (an emoji above U+FFFF counts once).

The same expressions serve three jobs without a second scan each: listing
bad cells, counting them, and guarding the casts of a load with
``raise_error`` so that checking and loading share one pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablerefresh.functions.sql import quote, string_literal, type_name
from tablerefresh.functions.values import FLOATING_TYPES, INTEGRAL_TYPES, missing_to_null_sql

# How the error of a row that breaks the contract begins.
VIOLATION = "contract violation in column"

# Rule names, in the order a cell is tested.
NOT_NULL = "not_null"
WHOLE_NUMBER = "whole_number"
FITS_DECIMAL = "fits_decimal"
FITS_FLOAT = "fits_float"
CASTABLE = "castable"
MAX_LENGTH = "max_length"

_SIMPLE_TYPES: dict[str, T.DataType] = {
    "boolean": T.BooleanType(), "tinyint": T.ByteType(), "byte": T.ByteType(),
    "smallint": T.ShortType(), "short": T.ShortType(), "int": T.IntegerType(),
    "integer": T.IntegerType(), "bigint": T.LongType(), "long": T.LongType(),
    "float": T.FloatType(), "real": T.FloatType(), "double": T.DoubleType(),
    "string": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "timestamp_ltz": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(),
}

# Value range of each integer type, as (bits, min, max).
_INT_RANGES = {
    T.ByteType: (8, -(2 ** 7), 2 ** 7 - 1),
    T.ShortType: (16, -(2 ** 15), 2 ** 15 - 1),
    T.IntegerType: (32, -(2 ** 31), 2 ** 31 - 1),
    T.LongType: (64, -(2 ** 63), 2 ** 63 - 1),
}
_INT_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def parse_spark_type(name: str) -> T.DataType:
    """Parse a simple Spark SQL type name such as ``int`` or ``decimal(12,2)``."""
    text = name.strip().lower()
    if text in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[text]
    m = re.fullmatch(r"decimal\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)", text)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    if text in ("decimal", "numeric"):
        return T.DecimalType(10, 0)
    if hasattr(T.DataType, "fromDDL"):
        return T.DataType.fromDDL(name)
    raise ValueError(f"unknown Spark type {name!r}")


@dataclass(frozen=True)
class ColumnSpec:
    """One target column of a contract."""

    name: str
    spark_type: str
    sql_type: str | None = None
    max_length: int | None = None
    nullable: bool = True

    @property
    def data_type(self) -> T.DataType:
        return parse_spark_type(self.spark_type)

    def metadata(self) -> dict:
        meta: dict = {}
        if self.max_length is not None:
            meta["max_length"] = int(self.max_length)
        if self.sql_type:
            meta["sql_type"] = self.sql_type
        if not self.nullable:
            meta["not_null"] = True
        return meta


# How string lengths are counted: Unicode code points (an emoji above
# U+FFFF counts once) or UTF-16 code units (it counts twice), as databases
# that store UTF-16 text count them.
CODE_POINTS = "code_points"
UTF16_UNITS = "utf16_units"


class Contract:
    """An ordered set of target columns, looked up by exact name.

    ``length_unit`` says how ``max_length`` counts characters.
    """

    def __init__(self, columns: Iterable[ColumnSpec], length_unit: str = CODE_POINTS):
        if length_unit not in (CODE_POINTS, UTF16_UNITS):
            raise ValueError(f"length_unit must be {CODE_POINTS!r} or {UTF16_UNITS!r}")
        self.length_unit = length_unit
        self.columns: tuple[ColumnSpec, ...] = tuple(columns)
        self._by_name = {c.name: c for c in self.columns}
        if len(self._by_name) != len(self.columns):
            raise ValueError("a contract names a column twice")

    def __contains__(self, name: str) -> bool:
        return name in self._by_name

    def __getitem__(self, name: str) -> ColumnSpec:
        return self._by_name[name]

    def __len__(self) -> int:
        return len(self.columns)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @classmethod
    def from_table(cls, contract_df: DataFrame, length_unit: str = CODE_POINTS,
                   columns: Sequence[str] | None = None) -> Contract:
        """Read a contract table: ``column_name``, ``spark_type`` and optionally
        ``position``, ``sql_type``, ``max_length``, ``nullable``.

        With ``columns``, only the rows of these columns are read."""
        cols = set(contract_df.columns)
        wanted = [c for c in ("position", "column_name", "sql_type", "spark_type",
                              "max_length", "nullable") if c in cols]
        if columns is not None:
            contract_df = contract_df.where(contract_df["column_name"].isin(list(columns)))
        rows = contract_df.select(*wanted).collect()
        if "position" in cols:
            rows = sorted(rows, key=lambda r: r["position"])
        specs = []
        for r in rows:
            d = r.asDict()
            specs.append(ColumnSpec(
                name=d["column_name"],
                spark_type=d["spark_type"],
                sql_type=d.get("sql_type"),
                max_length=d.get("max_length"),
                nullable=True if d.get("nullable") is None else bool(d["nullable"]),
            ))
        return cls(specs, length_unit)

    def struct_type(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type, c.nullable, c.metadata())
                             for c in self.columns])

    def with_metadata(self, df: DataFrame) -> DataFrame:
        """``df`` with each contract column's length, DDL type and nullability
        recorded in its field metadata (NULLs stay allowed at this level)."""
        fields = []
        for f in df.schema.fields:
            meta = self[f.name].metadata() if f.name in self else f.metadata
            fields.append(T.StructField(f.name, f.dataType, True, meta))
        return df.to(T.StructType(fields))


def unmapped_columns(df: DataFrame, contract: Contract) -> list[str]:
    """Columns of ``df`` the contract does not know, in frame order."""
    return [c for c in df.columns if c not in contract]


def missing_columns(df: DataFrame, contract: Contract) -> list[str]:
    """Contract columns ``df`` does not supply, in contract order."""
    present = set(df.columns)
    return [c for c in contract.names if c not in present]


def project_to_contract(df: DataFrame, contract: Contract, on_unmapped: str = "drop") -> DataFrame:
    """Keep the columns the contract knows, in frame order.

    Absent contract columns are not added.  ``on_unmapped`` says what to do
    with the others: ``"drop"`` them, ``"keep"`` them, or raise (``"error"``).
    Dropping them here also prunes them from the scan.
    """
    extra = unmapped_columns(df, contract)
    if on_unmapped == "keep":
        return df
    if on_unmapped == "error" and extra:
        raise ValueError(f"columns not in the contract: {extra}")
    if on_unmapped not in ("drop", "error"):
        raise ValueError(f"on_unmapped must be 'drop', 'keep' or 'error', not {on_unmapped!r}")
    return df.selectExpr(*[quote(c) for c in df.columns if c in contract])


def _int_rule_name(target: T.DataType) -> str:
    return f"fits_int{_INT_RANGES[type(target)][0]}"


def _narrower_int(source: T.DataType, target: T.DataType) -> bool:
    return _INT_ORDER.index(type(source)) > _INT_ORDER.index(type(target))


def column_rules(e: str, source: T.DataType, spec: ColumnSpec,
                 length_unit: str = CODE_POINTS) -> list[tuple[str, str]]:
    """The rules a column can break, as (rule, SQL condition) in testing order.

    ``e`` is the column's SQL expression with NaN already turned into NULL.
    Tested in order, the first true condition names the rule the cell
    breaks.
    """
    target = spec.data_type
    rules: list[tuple[str, str]] = []
    if not spec.nullable:
        rules.append((NOT_NULL, f"{e} IS NULL"))
    castable = (CASTABLE, f"{e} IS NOT NULL AND try_cast({e} AS {type_name(target)}) IS NULL")
    if isinstance(target, INTEGRAL_TYPES):
        _, lo, hi = _INT_RANGES[type(target)]
        out_of_range = f"{e} < {lo} OR {e} > {hi}"
        if isinstance(source, FLOATING_TYPES):
            # As a double, the largest 64-bit integer rounds up to 2^63, which doesn't fit.
            out_of_range = f"{e} < {lo} OR {e} >= {float(hi + 1)!r}D"
        if isinstance(source, FLOATING_TYPES + (T.DecimalType,)):
            # x % 1 is NaN for an infinity, and NaN differs from 0.
            rules.append((WHOLE_NUMBER, f"{e} % 1 <> 0"))
            rules.append((_int_rule_name(target), out_of_range))
        elif isinstance(source, INTEGRAL_TYPES) and _narrower_int(source, target):
            rules.append((_int_rule_name(target), out_of_range))
        elif isinstance(source, T.StringType):
            rules.append(castable)
    elif isinstance(target, T.DecimalType):
        if isinstance(source, T.StringType):
            rules.append(castable)
        elif isinstance(source, FLOATING_TYPES + INTEGRAL_TYPES + (T.DecimalType,)):
            rules.append((FITS_DECIMAL, castable[1]))
    elif isinstance(target, (T.DoubleType, T.FloatType, T.BooleanType, T.DateType,
                             T.TimestampType, T.TimestampNTZType)):
        if isinstance(source, T.StringType):
            rules.append(castable)
        elif isinstance(target, T.FloatType) and isinstance(source, T.DoubleType):
            infinite = "DOUBLE('Infinity')"
            rules.append((FITS_FLOAT, f"abs(CAST({e} AS FLOAT)) = {infinite} AND abs({e}) <> {infinite}"))
    elif isinstance(target, T.StringType) and spec.max_length is not None:
        text = e if isinstance(source, T.StringType) else f"CAST({e} AS STRING)"
        n = int(spec.max_length)
        length = (f"length({text})" if length_unit == CODE_POINTS
                  else f"octet_length(encode({text}, 'UTF-16BE')) div 2")
        # A text has no more characters (or UTF-16 units) than UTF-8 bytes, and
        # its byte length is known without reading it, so only texts longer
        # than n bytes are counted.
        rules.append((MAX_LENGTH, f"octet_length({text}) > {n} AND {length} > {n}"))
    return rules


def rule_sql(rules: list[tuple[str, str]]) -> str | None:
    """SQL naming the first rule a cell breaks, or NULL; None without rules."""
    if not rules:
        return None
    whens = " ".join(f"WHEN {cond} THEN {string_literal(rule)}" for rule, cond in rules)
    return f"CASE {whens} END"


def _checked_columns(df: DataFrame, contract: Contract):
    """(name, NaN-free SQL expression, source type, spec) per contract column of df."""
    out = []
    for field in df.schema.fields:
        if field.name in contract:
            e = missing_to_null_sql(quote(field.name), field.dataType)
            out.append((field.name, e, field.dataType, contract[field.name]))
    return out


def _broken_rules(df: DataFrame, contract: Contract) -> tuple[list[str], list[str]]:
    """SQL arrays of each column's broken rule, and the conditions that break one."""
    entries = []
    conditions = []
    for name, e, source, spec in _checked_columns(df, contract):
        rules = column_rules(e, source, spec, contract.length_unit)
        if not rules:
            continue
        whens = " ".join(
            f"WHEN {cond} THEN array(named_struct('column_name', {string_literal(name)}, "
            f"'rule', {string_literal(rule)}))" for rule, cond in rules)
        entries.append(f"CASE {whens} ELSE array() END")
        conditions.extend(f"({cond})" for _, cond in rules)
    return entries, conditions


def with_reasons(df: DataFrame, contract: Contract, column: str = "reasons") -> DataFrame:
    """``df`` with an array of (column_name, rule) that each row breaks; NULL for a valid row."""
    entries, conditions = _broken_rules(df, contract)
    if not entries:
        return df.selectExpr("*", f"CAST(NULL AS ARRAY<STRUCT<column_name: STRING, rule: STRING>>) AS {quote(column)}")
    return df.selectExpr("*", f"CASE WHEN {' OR '.join(conditions)} THEN "
                              f"flatten(array({', '.join(entries)})) END AS {quote(column)}")


def is_contract_violation(error: Exception) -> bool:
    """Whether a failed load was stopped by a value that breaks the contract."""
    return VIOLATION in str(error)


def contract_violations(df: DataFrame, contract: Contract,
                        keep: Sequence[str] = ()) -> DataFrame:
    """Every cell that breaks the contract: the ``keep`` columns as read, then
    ``column_name`` and ``rule``; one row per source row and broken rule.

    One pass with no shuffle, all in generated code.  Every row is first
    tested with one boolean predicate, so rows that break nothing - most
    rows of a healthy source - cost no allocation.  For the others each
    column adds an empty array, or a one-element array naming the rule its
    cell breaks, and the concatenation is unfolded into rows.
    """
    entries, conditions = _broken_rules(df, contract)
    kept = [quote(k) for k in keep]
    if not entries:
        schema = df.selectExpr(*kept).schema.add("column_name", "string").add("rule", "string")
        return df.sparkSession.createDataFrame([], schema)
    broken = f"inline(flatten(array({', '.join(entries)})))"
    return df.where(" OR ".join(conditions)).selectExpr(*kept, broken)


def violation_counts(df: DataFrame, contract: Contract) -> DataFrame:
    """Rows breaking each (column_name, rule), pairs without a break left out.

    Counts the rows of :func:`contract_violations`, so the two always agree.
    Each task pre-aggregates its own violations, so it sends at most one
    row per pair that occurs in it: a rule broken by a third of all rows
    costs no more shuffle than one broken once, and rows without
    violations are dropped before any exchange.
    """
    violations = contract_violations(df, contract)
    return violations.groupBy("column_name", "rule").count().withColumnRenamed("count", "rows")


def apply_type_contract(df: DataFrame, contract: Contract, strict: bool = True) -> DataFrame:
    """Give each contract column its declared type; other columns stay.

    With ``strict`` every cast is guarded by the column's rules through
    ``raise_error``, so a load that breaks the contract fails instead of
    storing NULLs, truncated text or wrapped numbers; the check costs no
    extra scan.  NaN becomes NULL first, so NaN in a required column fails.
    The contract's length and nullability go into the field metadata.
    """
    exprs = []
    for field in df.schema.fields:
        q = quote(field.name)
        if field.name not in contract:
            exprs.append(q)
            continue
        spec = contract[field.name]
        e = missing_to_null_sql(q, field.dataType)
        target = spec.data_type
        cast = e if field.dataType == target else f"CAST({e} AS {type_name(target)})"
        rules = column_rules(e, field.dataType, spec, contract.length_unit) if strict else []
        if rules:
            whens = " ".join(
                f"WHEN {cond} THEN raise_error(concat("
                f"{string_literal(f'{VIOLATION} {field.name}: {rule} (value ')}, "
                f"coalesce(CAST({e} AS STRING), 'NULL'), ')'))"
                for rule, cond in rules)
            cast = f"CASE {whens} ELSE {cast} END"
        exprs.append(q if cast == q else f"{cast} AS {q}")
    return contract.with_metadata(df.selectExpr(*exprs))


def load_integral_doubles(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                          target: str = "int") -> DataFrame:
    """Integer columns that arrive as floating point, loaded as integers.

    Keeps the rows in which every listed column is NULL, NaN or a whole
    number within the range of ``target``; NaN becomes NULL.  Rows holding a
    fraction, an infinity or an out-of-range value are left out, never
    rounded.  ``keep`` columns pass through as read, first.
    """
    target_type = parse_spark_type(target)
    _, lo, hi = _INT_RANGES[type(target_type)]
    types = {f.name: f.dataType for f in df.schema.fields}
    conditions = []
    values = []
    for name in columns:
        e = missing_to_null_sql(quote(name), types[name])
        conditions.append(f"({e} IS NULL OR ({e} % 1 = 0 AND {e} >= {lo} AND {e} < {float(hi + 1)!r}D))")
        values.append(f"CAST({e} AS {type_name(target_type)}) AS {quote(name)}")
    return df.where(" AND ".join(conditions)).selectExpr(*[quote(k) for k in keep], *values)
