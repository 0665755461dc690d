"""The text, page and vector operators applied to whole tables.

Each job takes ``(spark, tables)``, where ``tables`` is the folder that holds
``documents.parquet``, ``pages.parquet``, ``embeddings.parquet`` and
``labels.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .html_text import main_text, train
from .mixing import with_copies
from .near_duplicates import near_duplicates
from .packing import pack_documents
from .quality import quality_rules
from .paragraph_dedup import shared_passages
from .surrogates import replace_personal_data, surrogate_collisions
from .token_counts import token_counts
from .toxicity import SAMPLE, learn_lexicon, score_toxicity
from .vector_graph import similar_vectors
from .vector_search import top_k


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def default_tokenizer() -> str:
    """The vocabulary that counts and packs documents, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def surrogate_key() -> str:
    """The secret that surrogates depend on: SURROGATE_KEY, or a fixed one for trials."""
    return os.environ.get("SURROGATE_KEY", "trial")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts(read(spark, tables, "documents"), default_tokenizer())


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in training sequences, with a checksum of its ids."""
    return pack_documents(read(spark, tables, "documents"), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word statistics of every document and the verdict of the quality rules."""
    return quality_rules(read(spark, tables, "documents"))


def documents_without_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    Stops if a surrogate would stand for two different originals.
    """
    docs = read(spark, tables, "documents")
    key = surrogate_key()
    clash = surrogate_collisions(docs, key).first()
    if clash:
        raise ValueError(f"{clash.originals} originals share a surrogate of kind {clash.kind}")
    return replace_personal_data(docs.select("doc_id", "text"), key, count_column="replacements")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's target."""
    mixed = with_copies(read(spark, tables, "documents"))
    return mixed.select("document.doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies", "document.source")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word runs."""
    return near_duplicates(read(spark, tables, "documents"), shingle_words=2, percent=80)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read(spark, tables, "embeddings")
    return top_k(vectors, vectors.filter("vec_id % 100 = 0"))


def similar_vectors_by_graph(spark: SparkSession, tables: str) -> DataFrame:
    """The five most similar vectors that every fiftieth vector finds among all others."""
    vectors = read(spark, tables, "embeddings")
    return similar_vectors(vectors, vectors.filter("vec_id % 50 = 0"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score of every document; a fifth of the documents is held out of learning."""
    docs = read(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read(spark, tables, "labels").filter(~held_out & F.col("toxic").isNotNull())
    # The labels of at most SAMPLE documents are joined, so this side stays small.
    labels = (labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    lexicon = learn_lexicon(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    return score_toxicity(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read(spark, tables, "pages"), train(spark))


def shared_document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that documents share, and which copies can be cut out."""
    return shared_passages(read(spark, tables, "documents"))
