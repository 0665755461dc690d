"""Intermediate tables in a folder that the driver and every executor share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: Folders written since the innermost ``released`` block began; None outside of one.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one in local mode if none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tablerefresh-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the scratch folder and read back.

    Later jobs read the table instead of repeating the work, also after an
    executor is lost, and Spark knows its size when it plans joins.  The table
    goes at the end of the ``released`` block around it; outside of one it stays
    until the scratch folder is cleared, since lazy results may read it.
    """
    folder = f"{scratch_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    made = _made.get()
    if made is not None:
        made.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def released(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A block at whose end the tables that it stored are deleted.

    Yields a form of ``stored`` for results that outlive the block; they belong
    to the next ``released`` block further out, if there is one.
    """
    outer, made = _made.get(), []

    def kept(df: DataFrame, name: str) -> DataFrame:
        inner = _made.set(outer)
        try:
            return stored(df, name)
        finally:
            _made.reset(inner)

    before = _made.set(made)
    try:
        yield kept
    finally:
        _made.reset(before)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
