"""Reading tables stored as Parquet files in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(directory: str, name: str) -> str:
    """Path of table ``name`` stored as ``<directory>/<name>.parquet``."""
    return os.path.join(directory, f"{name}.parquet")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and column choices reach the scan."""
    return spark.read.parquet(table_path(directory, name))
