"""The refresh stamp: one ``timestamp_ntz`` literal per load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tablerefresh.functions.sql import quote, string_literal

REFRESH_COLUMN_UPPER = "REFRESH_DATE"
REFRESH_COLUMN_LOWER = "refresh_date"


def resolve_stamp(refreshed_at: dt.datetime | dt.date | str | None = None) -> dt.datetime:
    """Return the stamp to use: the caller's, or the local wall-clock time now.

    The clock is read once, so every row and every partition of a load gets
    the same value.
    """
    if refreshed_at is None:
        return dt.datetime.now()
    if isinstance(refreshed_at, str):
        return dt.datetime.fromisoformat(refreshed_at)
    if isinstance(refreshed_at, dt.datetime):
        return refreshed_at.replace(tzinfo=None) if refreshed_at.tzinfo else refreshed_at
    return dt.datetime.combine(refreshed_at, dt.time())


def stamp_sql(refreshed_at: dt.datetime) -> str:
    """The stamp as SQL text: a ``timestamp_ntz`` literal of the wall-clock value.

    Built from text rather than from a Python datetime so that neither the
    Python process zone nor the session zone can shift it.
    """
    text = refreshed_at.isoformat(sep=" ", timespec="microseconds")
    return f"CAST({string_literal(text)} AS TIMESTAMP_NTZ)"


def add_refresh_timestamp(df: DataFrame, refreshed_at: dt.datetime | str | None = None,
                          column: str = REFRESH_COLUMN_UPPER) -> DataFrame:
    """Set ``column`` on every row to the stamp, replacing a column of that name.

    A replaced column keeps its position; a new one goes last.
    """
    stamp = stamp_sql(resolve_stamp(refreshed_at)) + f" AS {quote(column)}"
    if column in df.columns:
        return df.selectExpr(*[stamp if c == column else quote(c) for c in df.columns])
    return df.selectExpr(*[quote(c) for c in df.columns], stamp)
