"""Rows that every operator must take: NULLs, empty and long texts, repeats, clashing names."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, source string, id long, size string, kept string"


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_library(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


def prose(seed: int, n: int) -> str:
    """``n`` made-up words."""
    import random
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(1, prose(1, 60)), (2, None), (3, ""), (4, " \n\t "), (5, prose(2, 9000)), (6, "x" * 30000),
            (7, prose(1, 60)), (7, prose(1, 60)), (8, "\x1c é \U0001F600 <|endoftext|>"), (None, prose(3, 40))]
    return spark.createDataFrame([(i, t, None if i == 5 else "a", 0, "s", "k") for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
