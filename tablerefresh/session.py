"""Session settings for checking and casting wide rows.

A refresh checks and casts every column of a wide table (96 columns for
the incident target, often hundreds elsewhere) in one projection, and the
violation scan tests all of them in one filter.  Whole-stage code
generation puts such a projection into one Java method, and a row of many
columns cannot be handed between operators in smaller methods.  The JVM
does not compile methods over 8,000 bytes of bytecode to machine code; it
interprets them, which made the checked projection two to three times
slower than the scan it reads.

With ``spark.sql.codegen.hugeMethodLimit`` at 8000, Spark runs only such
stages as separately generated expressions (split into small, compiled
methods); every other stage keeps whole-stage code generation.  The
setting changes how a plan runs, never what it returns.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings for plans over wide rows: the largest generated method, in
# bytes of bytecode, that the JVM still compiles to machine code.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def tune_session(spark: SparkSession) -> dict[str, str]:
    """Apply each wide-row setting the session has not set itself.

    Settings the session already holds are left alone.  Returns the
    settings applied.
    """
    applied = {}
    for key, value in WIDE_ROW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            applied[key] = value
    return applied


@contextmanager
def wide_row_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the wide-row settings the session lacks for the duration of a
    block (the library's own writes), then unset them again, unless
    something else set them to another value meanwhile."""
    applied = tune_session(spark)
    try:
        yield
    finally:
        for key, value in applied.items():
            if spark.conf.get(key, None) == value:
                spark.conf.unset(key)
