"""From raw documents to training sequences.

Poor texts go first, then copies and near copies; what is left is mixed to the
sources' target weights and packed. Every stage reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.llm import exact_dedup, jaccard_join, mixing, packing, quality
from adledger.llm.staging import Staging


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return jaccard_join.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.packed_sequences(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``; returns the packed pieces."""
    docs, staging = spark.read.parquet(f"{folder}/documents.parquet"), Staging(spark, "pipeline")
    for name, stage in STAGES:
        docs = staging.keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
