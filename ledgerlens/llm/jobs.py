"""The corpus operators over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm import (
    line_dedup, minhash, mixing, nearest, quality, sharding, simhash, subwords, token_counts, url_filter,
)

# Host, path, action.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the mix of all sources."""
    drawn = mixing.draw_copies(_documents(spark, folder))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def counted_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = _documents(spark, folder).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def judged_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return _documents(spark, folder).select("doc_id", quality.quality(F.col("text")).alias("q")).select("doc_id", "q.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest.nearest(vectors, F.col("vec_id") % 50 == 0, k=5)


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_filter.filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, folder), width=3, distance=2)


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by its shared five-word shingles."""
    return minhash.near_duplicates(_documents(spark, folder), width=5, percent=85)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 24 shards of nearly equal bytes."""
    placed = sharding.assign_shards(_documents(spark, folder), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier one has in much the same words."""
    return line_dedup.drop_repeated_lines(_documents(spark, folder))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two different segmentations of every document."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subwords.sample_segmentations(_documents(spark, folder), file, k=2)
