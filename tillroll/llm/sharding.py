"""Deal documents into shards that all have the mixture of the whole.

Each source is shuffled by a seeded hash, and a row's rank in it becomes a
fraction of the source. Sorted by that fraction, the sources interleave in
proportion everywhere, and equal cuts of the sorted rows are the shards.
Both ranks are counted over range-partitioned rows without their texts, so a
source with most of the rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rows import broadcast_if_small, packed, unpacked
from tillroll.operators.ranking import exact_rank
from tillroll.session import reliable_checkpoint

SHARDS = 40
SEED = 29


def deal(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``source`` and ``order``, a seeded random number.

    Shards are numbered from 0 and differ by one row at most; slots number
    the rows of a shard from 0. Null is a source like any other.
    """
    ranked = exact_rank(rows, [F.col("source"), F.col("order"), *_others(rows)], "place")
    sources = ranked.groupBy(F.col("source").alias("of")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    ranked = ranked.join(broadcast_if_small(reliable_checkpoint(sources)), F.col("source").eqNullSafe(F.col("of")))
    share = (F.col("place") - F.col("first") + 0.5) / F.col("rows")
    ranked = ranked.withColumn("share", share).drop("of", "first", "rows")
    dealt = exact_rank(ranked, [F.col("share"), F.col("order"), F.col("place")], "position", total="rows")
    at = F.col("position") - 1
    shard = F.expr(f"(position - 1) * {shards} div rows")
    first = F.expr(f"(shard * rows + {shards - 1}) div {shards}")
    return dealt.withColumn("shard", shard.cast("int")).withColumn("slot", at - first).drop("place", "share", "position", "rows")


def _others(rows: DataFrame) -> list[Column]:
    """The remaining columns, so that the order of rows is total."""
    return [F.col(name) for name in rows.columns if name not in ("source", "order")]


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` and ``slot`` to documents with a ``source``; see ``deal``.

    Texts move once: the shards are dealt to hashes of the rows, and each row
    meets its hash again. Repeated rows get different slots.
    """
    every = [F.col(f"`{name}`") for name in docs.columns]
    key = F.struct(F.xxhash64(F.lit(seed), *every).alias("a"), F.xxhash64(F.lit(seed + 1), *every).alias("b"))
    light = docs.select("source", key.alias("key")).select("source", F.col("key.a").alias("order"), "key")
    dealt = deal(light, shards).select("key", "shard", "slot")
    rows = packed(docs, key=key).dropDuplicates(["key"])
    return unpacked(rows.join(dealt, "key"), F.col("shard"), F.col("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents of the data folder into 40 shards with equal numbers of rows.

    One row per document: ``doc_id``, ``size`` (bytes of the text, plus 16),
    ``text_crc32``, ``law`` (``rows``: shards differ by one row at most),
    ``shard``, ``slot`` (its place in the shard) and ``grown_shard``, which is
    null: one more shard would move rows between all of them.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = docs.select(
        "doc_id",
        "source",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.lit(SEED), "doc_id", "text").alias("order"),
    )
    return deal(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
