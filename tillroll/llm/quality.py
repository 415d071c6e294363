"""Score documents for quality by boosted trees over statistics of their texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import words
from tillroll.llm.boosting import Forest, fit_forest

# Labelled documents that a model is fitted to, at most.
TRAINING_DOCUMENTS = 20_000
ACCEPTED = 0.7

# Kinds of bytes; what is in none of them counts as a symbol.
_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:'\"()-?", "line": b"\n", "space": b" \t\r"}
_LETTERS = b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_KIND = np.full(256, len(_KINDS) + 1)
for _number, _bytes in enumerate([_LETTERS, *_KINDS.values()]):
    _KIND[list(_bytes)] = _number
STATISTICS = ("bytes", "words", *_KINDS, "symbol", "word_bytes", "long_words", "distinct_words", "repeats", "common_share")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all zero for a text without characters."""
    data, bounds = words.text_bytes(texts)
    hashes, word_bounds = words.word_hashes(texts)
    size, count = np.diff(bounds), np.diff(word_bounds)
    texts_count = len(size)
    owner = np.repeat(np.arange(texts_count), size)
    kinds = np.bincount(owner * 7 + _KIND[data], minlength=7 * texts_count).reshape(-1, 7)
    per_byte = kinds / np.maximum(size, 1)[:, None]
    letters = kinds[:, 0] + kinds[:, 1] + kinds[:, 2]
    _, copies, distinct_bounds = words.counted(hashes, word_bounds)
    distinct = np.diff(distinct_bounds)
    most = np.zeros(texts_count)
    filled = distinct > 0
    if filled.any():
        most[filled] = np.maximum.reduceat(copies, distinct_bounds[:-1][filled])
    word_owner = np.repeat(np.arange(texts_count), count)
    same = np.zeros(len(hashes))
    same[1:] = (hashes[1:] == hashes[:-1]) & (word_owner[1:] == word_owner[:-1])
    longest = _longest_run(data, bounds)
    some = np.maximum(count, 1)
    return np.column_stack(
        [
            np.log1p(size),
            np.log1p(count),
            per_byte[:, 1:],
            letters / some,
            longest,
            # Texts repeat more words the longer they are.
            distinct / some**0.8,
            np.bincount(word_owner, same, texts_count) / some,
            most / some,
        ]
    )


def _longest_run(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of each text's bytes in runs of 15 or more without white space."""
    starts, ends = words.spans(data > 32, bounds)
    length = ends - starts
    owner = np.searchsorted(bounds, starts, "right") - 1
    return np.bincount(owner, length * (length >= 15), len(bounds) - 1) / np.maximum(np.diff(bounds), 1)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    """``text_statistics`` as a column of arrays."""
    rows = [row for run in words.runs(texts) for row in text_statistics(run).tolist()]
    return pa.array(rows, pa.list_(pa.float64()))


def quality_score(model: Forest) -> Callable[[Column | str], Column]:
    """A column function: the model's score of a text, from 0 to 1. Null counts as empty."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(text_statistics(run)) for run in words.runs(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Forest:
    """Fit a model to the ``quality`` (0 or 1) of labelled documents.

    Takes at most ``most`` documents (``doc_id``, ``text``), chosen by a hash
    of their id among all of ``labels`` (``doc_id``, ``quality``). Labels
    without id or quality are left out; of several for one document the
    larger counts. Without any label the model scores every text 0.5.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # The sample has at most ``most`` rows, so it can be broadcast and its statistics collected.
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    chosen = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "quality", statistics("text").alias("row"))
    rows = chosen.groupBy("doc_id").agg(F.min(F.struct("row", "quality")).alias("r")).orderBy("doc_id").select("r.*").collect()
    features = np.array([row["row"] for row in rows], float).reshape(-1, len(STATISTICS))
    return fit_forest(features, np.array([row["quality"] for row in rows], float))


def held_out() -> Column:
    """True for the quarter of documents that no model learns from; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that a model fitted to ``labels`` scores at ``ACCEPTED`` or more.

    Null and empty texts are scored like any other. Where the labels can't
    tell good documents from bad ones (there are none, or all are equal),
    every document stays.
    """
    model = fit_quality(docs, labels.filter(~held_out()))
    if not len(model.roots):
        return docs
    return docs.filter(quality_score(model)("text") >= ACCEPTED)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(docs, labels.filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
