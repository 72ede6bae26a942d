"""The corpus operators applied to the tables of a folder.

Each function takes the session and a folder with the Parquet tables, applies
one operator to the whole table it is meant for, and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import (
    best_two_fit, bpe, centroids, chat, hamming_search, hard_negatives, jaccard_join, language_id, pivot_search,
    quality, secrets, sharding,
)

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str, folder: str | None) -> str:
    """Path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Dialogues rendered from the view of every participant, with loss spans."""
    return chat.chat_perspectives(_table(spark, folder, "conversations"))


def slot_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents placed into eight shards of near-equal bytes through virtual slots."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def secret_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, each distinct text scanned once."""
    return secrets.scan_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors of every hundredth one, through multi-index hashing."""
    return hamming_search.nearest_neighbours(_table(spark, folder, "embeddings"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Five highest inner products of every fiftieth vector, exactly."""
    return pivot_search.highest_products(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with calibrated rejection."""
    return language_id.identify_languages(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from attention over its passages."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary_path(BYTE_VOCABULARY, tokenizers)
    return bpe.encode_documents(_table(spark, folder, "documents"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents, from an exact Jaccard join on word shingles."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector by exact k-means, with the inertia of its cluster and of all."""
    assigned, clusters = centroids.cluster_vectors(_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    inertia = clusters.agg(F.sum("inertia").alias("inertia"))
    about = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), digest.alias("centroid_sha256"))
    return assigned.join(F.broadcast(about.crossJoin(inertia)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def tight_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Documents packed into as few sequences of 2048 tokens as the best-two-fit rule needs."""
    path = vocabulary_path(WORD_VOCABULARY, tokenizers)
    return best_two_fit.pack_tightly(_table(spark, folder, "documents"), path).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
