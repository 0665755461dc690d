"""Value conversions a load applies before writing, as whole-column expressions.

Each conversion is chosen from a column's Spark type, so a whole table is
converted by projections of SQL expressions in one stage (one
``selectExpr``, or four stacked ones when floats become decimals); there is
no Python UDF and no per-row Python.  The conversions, in the order a cell
is tested:

* missing: NULL stays NULL and floating-point NaN becomes NULL; the empty
  string, the text ``'NaN'`` and infinities are values and stay;
* booleans stay booleans (they are tested before integers, so ``true`` is
  never ``1``); integers of any width become 64-bit integers;
* timestamps and dates pass through as microsecond wall-clock values;
* decimals stay; a float or double becomes the decimal its shortest
  round-trip text denotes, so ``0.1`` is exactly ``0.1``;
* anything else a relational target cannot store becomes text: arrays,
  maps and structs as JSON, binary as upper-case hex, intervals in Spark's
  interval literal form.

The ``*_sql`` functions return SQL expression text for one column, so
callers can combine conversions and checks in a single projection.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablerefresh.functions.sql import quote, string_literal

# Default target decimal for converted floating-point values.
DEFAULT_PRECISION = 38
DEFAULT_SCALE = 18

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)
NESTED_TYPES = (T.ArrayType, T.MapType, T.StructType)
INTERVAL_TYPES = (T.DayTimeIntervalType, T.YearMonthIntervalType)


def is_time_of_day(dtype: T.DataType) -> bool:
    return dtype.typeName() == "time"


def missing_to_null_sql(e: str, dtype: T.DataType) -> str:
    """NaN becomes NULL; every other value, infinities included, stays."""
    if isinstance(dtype, T.FloatType):
        return f"nanvl({e}, CAST(NULL AS FLOAT))"
    if isinstance(dtype, T.DoubleType):
        return f"nanvl({e}, CAST(NULL AS DOUBLE))"
    return e


def _significant_digits_sql(text: str) -> str:
    """Number of significant digits in a number's text (sign and exponent ignored)."""
    digits = f"replace(regexp_extract({text}, '^-?([0-9.]+)', 1), '.', '')"
    return f"length(regexp_replace(regexp_replace({digits}, '^0+', ''), '0+$', ''))"


def float_parts_sql(x: str) -> dict[str, str]:
    """SQL for the pieces of a float or double that :func:`shortest_text_sql`
    reads, keyed ``text`` (Spark's own text), ``digits`` (the first 18
    significant digits of the exact value) and ``exponent``."""
    wide = f"format_string('%.17e', {x})"
    return {"text": f"CAST({x} AS STRING)",
            "digits": f"regexp_replace(substring_index({wide}, 'e', 1), '[-.]', '')",
            "exponent": f"CAST(substring_index({wide}, 'e', -1) AS INT)"}


def digit_range(dtype: T.DataType) -> tuple[int, int]:
    """Significant digits up to which a text is unique in value, and the most a
    round-tripping text needs, for a float or a double."""
    return (6, 9) if isinstance(dtype, T.FloatType) else (15, 17)


# The pieces of one candidate length p, as returned by candidate_sql.
CANDIDATE_KEYS = ("down", "rest", "down_text", "up_text", "down_ok", "up_ok")


def candidate_sql(x: str, dtype: T.DataType, p: int, digits: str, exponent: str) -> dict[str, str]:
    """The two texts of ``p`` significant digits around ``x`` and whether each
    reads back as ``x``: ``down`` and ``rest`` split the exact digits at
    ``p``; ``down_text`` and ``up_text`` are the value rounded down and up."""
    back = "FLOAT" if isinstance(dtype, T.FloatType) else "DOUBLE"
    sign = f"CASE WHEN {x} < 0 THEN '-' ELSE '' END"
    down = f"CAST(substring({digits}, 1, {p}) AS BIGINT)"
    shift = f"CAST({exponent} - {p - 1} AS STRING)"
    down_text = f"concat({sign}, CAST({down} AS STRING), 'E', {shift})"
    up_text = f"concat({sign}, CAST({down} + 1 AS STRING), 'E', {shift})"
    return {"down": down, "rest": f"substring({digits}, {p + 1}, {18 - p})",
            "down_text": down_text, "up_text": up_text,
            "down_ok": f"CAST({down_text} AS {back}) = {x}", "up_ok": f"CAST({up_text} AS {back}) = {x}"}


def shortest_text_sql(x: str, dtype: T.DataType, parts: dict[str, str] | None = None) -> str:
    """Shortest decimal text that reads back as the same float or double.

    Spark's own ``CAST(x AS STRING)`` uses the JVM's ``toString``, which
    before Java 19 sometimes prints a digit too many.  Up to 15 significant
    digits (6 for a float) a round-tripping text is unique in value, so
    such output is kept.  Longer output is replaced by the shorter of the
    two neighbouring candidates at 15, 16 or 17 digits (6 to 9 for floats)
    that reads back as the same value, choosing the nearer, or the even one
    on an exact tie.  Everything stays on the JVM.

    ``parts`` names columns already holding :func:`float_parts_sql` of
    ``x`` and, optionally, ``short``: whether ``text`` has at most 15
    significant digits (6 for a float).  Each piece is read many times, so
    computing them once in projections below saves formatting the value
    again for every use.
    """
    safe, most = digit_range(dtype)
    parts = parts or float_parts_sql(x)
    text, digits, exponent = parts["text"], parts["digits"], parts["exponent"]
    short = parts.get("short") or f"{_significant_digits_sql(text)} <= {safe}"
    picks = []
    for p in range(safe, most + 1):
        c = candidate_sql(x, dtype, p, digits, exponent)
        down, rest, down_text, up_text, down_ok, up_ok = (
            parts.get(f"{key}_{p}", c[key]) for key in CANDIDATE_KEYS)
        half = string_literal("5" + "0" * (18 - p - 1))
        nearer = (f"CASE WHEN {rest} > {half} THEN {up_text} WHEN {rest} < {half} THEN {down_text} "
                  f"WHEN {down} % 2 = 0 THEN {down_text} ELSE {up_text} END")
        picks.append(f"CASE WHEN {down_ok} AND {up_ok} THEN {nearer} "
                     f"WHEN {down_ok} THEN {down_text} WHEN {up_ok} THEN {up_text} END")
    return f"CASE WHEN {short} THEN {text} ELSE coalesce({', '.join(picks)}, {text}) END"


def float_to_decimal_sql(e: str, dtype: T.DataType, name: str,
                         precision: int = DEFAULT_PRECISION, scale: int = DEFAULT_SCALE,
                         parts: dict[str, str] | None = None) -> str:
    """The decimal a float or double prints as; NaN gives NULL.

    A value that does not fit ``decimal(precision, scale)`` (infinite, or of
    absolute value ``10 ** (precision - scale)`` or more) fails the job
    instead of becoming NULL or a rounded number.  Digits beyond ``scale``
    are rounded, so ``1e-20`` gives 0.  With ``parts`` (see
    :func:`shortest_text_sql`), ``e`` must already have NaN turned into NULL.
    """
    x = e if parts else missing_to_null_sql(e, dtype)
    target = f"DECIMAL({precision},{scale})"
    message = string_literal(f"value out of range for decimal({precision},{scale}) in column {name}: ")
    return (f"CASE WHEN {x} IS NULL THEN CAST(NULL AS {target}) "
            f"WHEN abs({x}) >= 1.0E{precision - scale} "
            f"THEN raise_error(concat({message}, CAST({x} AS STRING))) "
            f"ELSE CAST({shortest_text_sql(x, dtype, parts)} AS {target}) END")


def to_text_sql(e: str, dtype: T.DataType) -> str:
    """Text form of a value the target cannot store as it is."""
    if isinstance(dtype, NESTED_TYPES):
        return f"to_json({e}, map('ignoreNullFields', 'true'))"
    if isinstance(dtype, T.BinaryType):
        return f"hex({e})"
    if is_time_of_day(dtype):
        return f"date_format({e}, 'HH:mm:ss.SSSSSS')"
    return f"CAST({e} AS STRING)"


def prepare_value_sql(e: str, dtype: T.DataType, name: str,
                      precision: int = DEFAULT_PRECISION, scale: int = DEFAULT_SCALE) -> str:
    """All conversions for one column, chosen by its type in the order above."""
    if isinstance(dtype, (T.BooleanType, T.StringType, T.DateType, T.TimestampNTZType,
                          T.DecimalType, T.NullType)):
        return e
    if isinstance(dtype, T.TimestampType):
        return f"CAST({e} AS TIMESTAMP_NTZ)"
    if isinstance(dtype, INTEGRAL_TYPES):
        return f"CAST({e} AS BIGINT)"
    if isinstance(dtype, FLOATING_TYPES):
        return float_to_decimal_sql(e, dtype, name, precision, scale)
    return to_text_sql(e, dtype)


def project(df: DataFrame, convert: Callable[[str, T.DataType, str], str]) -> DataFrame:
    """Apply ``convert(expression, type, name)`` to every column in one ``selectExpr``."""
    exprs = []
    for field in df.schema.fields:
        q = quote(field.name)
        sql = convert(q, field.dataType, field.name)
        exprs.append(q if sql == q else f"{sql} AS {q}")
    return df.selectExpr(*exprs)


def _convert_floats(df: DataFrame, convert: Callable[[str, T.DataType, str], str],
                    precision: int, scale: int) -> DataFrame:
    """Floats and doubles to decimal, every other column by ``convert``.

    Four projections in one stage, each piece computed once per value:
    the first takes each float's NaN-free value, its text, whether that
    text is already short enough, and only if it is not, the value's exact
    digits (formatting them costs more than all the rest); the second splits
    those into digits and exponent; the third builds the candidate texts of
    15, 16 and 17 digits (6 to 9 for a float) and tests whether each reads
    back as the value; the last picks among them and casts.  Spark keeps
    the projections apart, as merging them would repeat the pieces.
    """
    taken = set(df.columns)
    first, second, third, last = [], [], [], []
    for i, field in enumerate(df.schema.fields):
        q = quote(field.name)
        if not isinstance(field.dataType, FLOATING_TYPES):
            first.append(q)
            second.append(q)
            third.append(q)
            sql = convert(q, field.dataType, field.name)
            last.append(q if sql == q else f"{sql} AS {q}")
            continue
        prefix = f"_float_{i}"
        while any(c.startswith(prefix) for c in taken):
            prefix += "_"
        names = {k: quote(f"{prefix}_{k}") for k in ("value", "text", "short", "wide", "digits", "exponent")}
        x = missing_to_null_sql(q, field.dataType)
        is_float = isinstance(field.dataType, T.FloatType)
        safe, back = (6, "FLOAT") if is_float else (15, "DOUBLE")
        short = f"{_significant_digits_sql(f'CAST({x} AS STRING)')} <= {safe}"
        # NULL and infinities have no digits; the last projection handles them.
        no_digits = f"{x} IS NULL OR abs({x}) = CAST('Infinity' AS {back}) OR {short}"
        first += [f"{x} AS {names['value']}", f"CAST({x} AS STRING) AS {names['text']}",
                  f"{short} AS {names['short']}",
                  f"CASE WHEN {no_digits} THEN NULL ELSE format_string('%.17e', {x}) END "
                  f"AS {names['wide']}"]
        second += [names[k] for k in ("value", "text", "short")]
        second += [f"regexp_replace(substring_index({names['wide']}, 'e', 1), '[-.]', '') AS {names['digits']}",
                   f"CAST(substring_index({names['wide']}, 'e', -1) AS INT) AS {names['exponent']}"]
        parts = {k: names[k] for k in ("text", "short", "digits", "exponent")}
        third += [names[k] for k in ("value", "text", "short", "digits", "exponent")]
        for p in range(safe, digit_range(field.dataType)[1] + 1):
            pieces = candidate_sql(names["value"], field.dataType, p, names["digits"], names["exponent"])
            for key in CANDIDATE_KEYS:
                parts[f"{key}_{p}"] = quote(f"{prefix}_{key}_{p}")
                third.append(f"{pieces[key]} AS {parts[f'{key}_{p}']}")
        last.append(f"{float_to_decimal_sql(names['value'], field.dataType, field.name, precision, scale, parts)} "
                    f"AS {q}")
    return df.selectExpr(*first).selectExpr(*second).selectExpr(*third).selectExpr(*last)


def normalize_missing(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in float and double columns; nothing else changes."""
    return project(df, lambda e, t, n: missing_to_null_sql(e, t))


def coerce_bool_int(df: DataFrame) -> DataFrame:
    """Booleans stay; integers of any width become bigint; other columns stay."""
    return project(df, lambda e, t, n: f"CAST({e} AS BIGINT)" if isinstance(t, INTEGRAL_TYPES) else e)


def coerce_temporal(df: DataFrame) -> DataFrame:
    """Timestamps become zone-free microsecond timestamps; dates stay.

    A zoned timestamp is read as wall-clock time in the session zone (run
    loads in a UTC session to keep it unshifted); ``timestamp_ntz`` and
    ``date`` pass through untouched; a time of day becomes
    ``HH:mm:ss.SSSSSS`` text.
    """
    def convert(e, t, n):
        if isinstance(t, T.TimestampType):
            return f"CAST({e} AS TIMESTAMP_NTZ)"
        if is_time_of_day(t):
            return to_text_sql(e, t)
        return e
    return project(df, convert)


def coerce_decimal(df: DataFrame, precision: int = DEFAULT_PRECISION,
                   scale: int = DEFAULT_SCALE) -> DataFrame:
    """Floats and doubles become the decimal they print as; decimals stay."""
    return _convert_floats(df, lambda e, t, n: e, precision, scale)


def stringify_other(df: DataFrame) -> DataFrame:
    """Arrays, maps, structs, binary, intervals and times of day become text."""
    def convert(e, t, n):
        if isinstance(t, NESTED_TYPES + (T.BinaryType,) + INTERVAL_TYPES) or is_time_of_day(t):
            return to_text_sql(e, t)
        return e
    return project(df, convert)


def prepare_rows(df: DataFrame, precision: int = DEFAULT_PRECISION,
                 scale: int = DEFAULT_SCALE) -> DataFrame:
    """Convert every cell in one pass, keeping row count and column order."""
    return _convert_floats(df, lambda e, t, n: prepare_value_sql(e, t, n, precision, scale),
                           precision, scale)
