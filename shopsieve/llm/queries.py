"""Corpus jobs over the tables of a folder: each takes (spark, tables_dir) and covers every row of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopsieve.llm import (
    byte_bpe, mixing, near_copies, personal_data, quality_forest, repeat_removal, secrets, shards, simhash, whitening)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether rules and isolation forest keep it."""
    docs = _table(spark, tables_dir, "documents")
    forest = quality_forest.fit_quality_forest(docs, _table(spark, tables_dir, "labels"))
    return quality_forest.judge_documents(docs, forest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def plan_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard (of 40, near equal in bytes) and slot of every document; equal texts share a shard."""
    return shards.assign_shards(_table(spark, tables_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return byte_bpe.token_digests(spark, _table(spark, tables_dir, "documents"))


def fingerprint_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited version of it and with the next document."""
    return simhash.compare_neighbours(_table(spark, tables_dir, "documents"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document by four-word shingles at a similarity of 80 %."""
    return near_copies.group_near_copies(_table(spark, tables_dir, "documents"), words_each=4, percent=80)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weight takes of every document."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.quality_weight(_table(spark, tables_dir, "labels")))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: fixed patterns, and what a network trained on their findings adds."""
    docs = _table(spark, tables_dir, "documents")
    return secrets.scan_documents(docs, secrets.fit_secret_network(secrets.label_findings(docs)))


def cut_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the words of 20-word passages that occur earlier."""
    cut = repeat_removal.cut_repeated_words(_table(spark, tables_dir, "documents"), 20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def cut_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once."""
    cut = repeat_removal.cut_repeated_bytes(_table(spark, tables_dir, "documents"), 400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct ones, each scaled to variance one."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", whitening.whole_steps(F.col("embedding")).alias("x"))
    return whitening.whiten(vectors, whitening.fit_whitening(vectors, components=4))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: fixed patterns, and what a field trained on their findings adds."""
    docs = _table(spark, tables_dir, "documents")
    return personal_data.scan_documents(docs, personal_data.fit_field(docs))
