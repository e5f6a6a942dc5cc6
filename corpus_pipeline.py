"""Prepares the documents table for training: filter, deduplicate, redact, mix and tokenize.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Its result is written as Parquet and read again
as the next stage's docs, so every stage works on exactly what the one before kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopsieve.llm import byte_bpe, mixing, near_copies, quality_forest, secrets
from shopsieve.llm.storage import checkpoint_folder


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the rules or the isolation forest reject."""
    forest = quality_forest.fit_quality_forest(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_forest.keep_good_documents(docs, forest)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return near_copies.drop_near_copies(docs, words_each=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts a mark in place of every secret."""
    return secrets.redact_secrets(docs, secrets.fit_secret_network(secrets.label_findings(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source gets its share."""
    return mixing.draw_mix(docs, mixing.quality_weight(spark.read.parquet(f"{tables_dir}/labels.parquet")))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document drawn: doc_id and ids."""
    return byte_bpe.encode_documents(spark, docs).select("doc_id", "ids")


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder. Results between stages go to the session's shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
