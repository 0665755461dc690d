"""Number of tokens of each document."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import count_tokens


def token_counts(docs: DataFrame, tokenizer: str, *, limit: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every worker
    can read.  Only lengths leave the Arrow function, never token ids.  A NULL
    text counts as empty; repeated rows and ids give repeated results; other
    columns are ignored.  One map over the scan, without a shuffle.
    """
    def lengths(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = count_tokens(tokenizer)
        for batch in found:
            n = [count(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"),
                       F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(lengths, f"id {id_type}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
