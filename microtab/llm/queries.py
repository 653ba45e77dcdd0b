"""The corpus operators applied to whole stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.llm import decontamination, lines, mixing, nearest, pages, personal_data, quality, sharding, simhash, tokens, toxicity
from microtab.sources.tables import read_table


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document."""
    return quality.quality_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document among 40 shards."""
    return sharding.shard_layout(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.fingerprint_report(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontamination.overlap_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return pages.main_texts(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data.personal_data_report(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document and of its lines."""
    return tokens.token_counts(read_table(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    return lines.line_report(read_table(spark, data_dir, "documents"))
