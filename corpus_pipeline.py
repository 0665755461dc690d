"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables)`` and
returns a DataFrame, which ``run`` writes to the shared scratch folder and
reads back for the next step, so a lost executor never repeats earlier steps.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablerefresh.llm.jobs import default_tokenizer, surrogate_key
from tablerefresh.llm.mixing import mix_sources
from tablerefresh.llm.near_duplicates import without_near_duplicates
from tablerefresh.llm.packing import pack_documents
from tablerefresh.llm.quality import quality_rules
from tablerefresh.llm.surrogates import replace_personal_data
from tablerefresh.operators.scratch import stored


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the word statistics and compression bands."""
    return quality_rules(docs, keep_columns=True)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies (five-word runs, 80% in common)."""
    return without_near_duplicates(docs)


def anonymous_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return replace_personal_data(docs, surrogate_key())


def mixed_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of the documents in sequences of 2048."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", anonymous_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents.parquet`` in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
