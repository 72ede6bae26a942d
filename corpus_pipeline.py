"""Preparing a corpus for training: from raw documents to packed token sequences.

Each stage works on all that its predecessor kept.  All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.llm.jaccard_join import keep_one_of_each
from refinery.llm.language_id import keep_identified
from refinery.llm.packing import pack_documents
from refinery.llm.quality import keep_good
from refinery.llm.queries import WORD_VOCABULARY, vocabulary_path
from refinery.llm.secrets import redact_secrets
from refinery.llm.storage import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_identified(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality, as the table of labels marks it."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in sequences of 2048 tokens, next to their lexical neighbours."""
    return pack_documents(docs, vocabulary_path(WORD_VOCABULARY, None))


STAGES = [
    ("language identification", identify_language),
    ("quality classifier", filter_quality),
    ("near-duplicate join", drop_near_duplicates),
    ("secret scan", hide_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
