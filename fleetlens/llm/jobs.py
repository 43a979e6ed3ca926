"""Corpus jobs over a folder of tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (decontaminate, katz, line_dedup, mixing, near_dedup, packing, quality_model, quality_rules,
                           sharding)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text figures and the rules' joint verdict on it."""
    return quality_rules.rule_report(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the share of the item that is there."""
    return decontaminate.find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate component: 85 % of three-word shingles in common."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents with the first line that says the same."""
    return line_dedup.repeated_lines(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document goes in sequences of 4,096 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_path())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by the additive model, learned from the labels."""
    return quality_model.scored(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, so that no shard's texts exceed its byte limit."""
    return sharding.shard_report(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability under a Katz model that every seventh document is held out from."""
    return katz.scored(table(spark, data_dir, "documents"), F.coalesce(quality_model.remainder(7) == 2, F.lit(False)))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix whose sources weigh 1, 2, 3 in turn."""
    plan = mixing.mixture(table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
