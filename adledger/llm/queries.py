"""Each preparation step over a folder of tables; every function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    kneser_ney,
    merkle,
    mixing,
    packing,
    quality,
    secret_scan,
    sharding,
    source_divergence,
    toxicity,
    warc,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    return jaccard_join.jaccard_components(table(spark, folder, "documents"), width=3, percent=90)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes of each document."""
    return mixing.mixing_plan(table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in token sequences of equal length, related texts together."""
    return packing.packed_sequences(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard for every document, with nearly equal bytes in each."""
    return sharding.byte_sharding(table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, and the one of them that stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.judged_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of word pairs."""
    return kneser_ney.held_out_scores(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back."""
    return warc.archive_round_trip(table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality.judged_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point almost the same way."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in each document, and where they stand."""
    return secret_scan.secret_report(table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for each document, tried on texts that were tampered with."""
    return merkle.tamper_check(table(spark, folder, "documents"))


def vocabulary_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary is from the others of its language, and its typical terms."""
    return source_divergence.divergence(table(spark, folder, "documents"))
