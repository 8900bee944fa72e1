"""Prepares a text corpus for training: from raw documents to token shards.

Each stage takes all documents that the one before it kept:

- quality: drops texts that compress like the labelled bad examples;
- near_duplicates: keeps one document of each group of near copies;
- decontamination: drops documents with passages of the benchmark;
- mixing: brings the sources to their target weights;
- tokens: writes the token ids and describes each document in the shards.

``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serprank.llm import compression, decontamination, mixing, near_duplicates, tokens
from serprank.llm.tables import stored, table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return compression.good_documents(docs, table(spark, sf_dir, "labels"))


def near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.distinct_documents(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.clean_documents(docs, table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return tokens.encoded_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicate),
    ("decontamination", decontaminated),
    ("mixing", mixed),
    ("tokens", token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
