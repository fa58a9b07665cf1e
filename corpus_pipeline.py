"""From raw documents to encoded training text, in stages.

Each stage gets the documents that the stage before it kept, as a stored table.
Run it with ``run(spark, root)``, where ``root`` holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import bpe_automaton, line_quality, mixing, ngram_join
from orderlake.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop poor documents and the poor lines of the others."""
    return line_quality.keep_clean_texts(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents by source weight, some of them twice, in random order."""
    return mixing.mixed_texts(docs)


def encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document."""
    return bpe_automaton.encode_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; returns (doc_id, ids)."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
