"""Column-name handling: exact renames, normalisation and collision checks.

Names are plan metadata, so this module works on the driver with the
column list of a DataFrame; no row data is touched.  Renaming is done with
``DataFrame.toDF`` so that names holding spaces, dots or slashes never go
through Spark's name parser, and so that renames stay case-sensitive
(``withColumnsRenamed`` is not).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tablerefresh.functions.sql import quote

# Letter case applied after spaces become underscores.
UPPER = "upper"
LOWER = "lower"


class ColumnNameCollision(ValueError):
    """Two or more source columns map to one target name."""


def renames_from_table(renames_df: DataFrame, source_col: str = "source_name",
                       target_col: str = "target_name",
                       columns: Sequence[str] | None = None) -> dict[str, str]:
    """Read a renames table (one row per source name) into a mapping.

    With ``columns``, the names of a frame, only their renames are read.
    """
    if columns is not None:
        renames_df = renames_df.where(renames_df[source_col].isin(list(columns)))
    rows = renames_df.select(source_col, target_col).collect()
    mapping: dict[str, str] = {}
    for source, target in rows:
        if source in mapping and mapping[source] != target:
            raise ValueError(f"source name {source!r} is renamed twice")
        mapping[source] = target
    return mapping


def normalize_name(name: str, renames: Mapping[str, str] | None = None,
                   case: str = UPPER) -> str:
    """Rename exactly (case-sensitive), turn each space into '_', change case.

    No trimming or collapsing happens, and other punctuation ('/', '.') stays.
    """
    renamed = (renames or {}).get(name, name)
    spaced = renamed.replace(" ", "_")
    if case == UPPER:
        return spaced.upper()
    if case == LOWER:
        return spaced.lower()
    raise ValueError(f"case must be {UPPER!r} or {LOWER!r}, not {case!r}")


def normalized_names(names: Iterable[str], renames: Mapping[str, str] | None = None,
                     case: str = UPPER) -> list[str]:
    """Normalise a list of names, keeping their order."""
    return [normalize_name(n, renames, case) for n in names]


def name_collisions(names: Iterable[str], renames: Mapping[str, str] | None = None,
                    case: str = UPPER) -> dict[str, list[str]]:
    """Map each normalised name shared by two or more columns to those columns.

    The source names are sorted by code point.
    """
    groups: dict[str, list[str]] = {}
    for name in names:
        groups.setdefault(normalize_name(name, renames, case), []).append(name)
    return {k: sorted(v) for k, v in groups.items() if len(v) > 1}


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Apply exact, case-sensitive renames; names not present are ignored."""
    return df.toDF(*[renames.get(c, c) for c in df.columns])


def normalize_column_names(df: DataFrame, renames: Mapping[str, str] | None = None,
                           case: str = UPPER) -> DataFrame:
    """Rename, then spaces to '_' and change case; refuse colliding names."""
    collisions = name_collisions(df.columns, renames, case)
    if collisions:
        detail = "; ".join(f"{k} <- {v}" for k, v in sorted(collisions.items()))
        raise ColumnNameCollision(f"columns collide after normalisation: {detail}")
    return df.toDF(*normalized_names(df.columns, renames, case))
