"""Turn raw documents into the shards of a training corpus.

Each stage takes what the one before it kept: low-quality documents go, one
document of each group of near duplicates stays, documents that hold a
benchmark item go, sources are repeated or thinned to their weights, and the
result is dealt into shards that all have the same mixture.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_leaks
from tillroll.llm.mixing import mix
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.quality import drop_low_quality
from tillroll.llm.sharding import shard_documents
from tillroll.session import checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin the sources to their weights."""
    return mix(docs)


def into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into shards, adding ``shard`` and ``slot``."""
    return shard_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark leaks", keep_clean),
    ("mixture", mix_sources),
    ("shards", into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    Each stage's result is written as Parquet under the checkpoint folder and
    read again, so that a lost executor costs no more than the current stage.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
