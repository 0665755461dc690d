"""Row counts taken from the write itself, with no second read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

ROWS = "rows"


def counted(df: DataFrame, name: str | None = None) -> tuple[DataFrame, Observation]:
    """Attach a row counter to ``df``.

    The count is an observed metric: it is computed by the tasks of
    whatever action consumes the returned frame (a table write, say) and
    read afterwards with :func:`observed_rows`.  It is counted once per
    output partition, so it holds for any number of partitions or batches.
    """
    observation = Observation(name or f"rows_{uuid.uuid4().hex[:12]}")
    return df.observe(observation, F.count(F.lit(1)).alias(ROWS)), observation


def observed_rows(observation: Observation) -> int:
    """Rows counted by the action that consumed a :func:`counted` frame."""
    value = observation.get.get(ROWS)
    if value is None:
        raise RuntimeError("the write reported no row count")
    return int(value)
