"""Turn a table of raw documents into token ids: the stages of the corpus pipeline, in order.

Each stage works on everything that the one before kept. All but the last return
documents in their table's own columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm import bpe, decontaminate, langid, passages, simhash
from tickwise.llm.frames import materialize
from tickwise.llm.queries import RANK_FILE


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return langid.drop_unidentified(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def substring_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave passages that documents share only where they stand first."""
    return passages.drop_repeated_passages(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of what is left: doc_id, n_tokens, token_ids."""
    return bpe.encode(docs, bpe.ship_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
