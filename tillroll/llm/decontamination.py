"""Find benchmark items inside documents, and drop the documents that hold one.

An item is short and a document may be long, so their similarity says little.
What counts is containment: the share of the item's five-word shingles that
the document has. An item's MinHash signature is therefore its smallest
shingle hashes, as many as its size asks for: with ``n`` shingles, a document
that holds a share ``c`` of them must hold one of any ``n - ceil(c * n) + 1``,
so no document is missed. Items are partitioned by size, and each partition
has its own upper bound on signature hashes, so most shingles of a document
are passed over without a search. Every candidate is then verified on all
shingles of the item.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import words

CONTAINMENT = 0.8

# Benchmark texts sent to the tasks at once, in characters. A larger benchmark
# is searched in several blocks, each in the same pass over the documents.
BLOCK_CHARS = 32 << 20

_LEAK = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("containment", T.DoubleType()),
        T.StructField("item_shingles", T.IntegerType()),
    ]
)
_LEAK_ARROW = pa.struct([("item_id", pa.int64()), ("containment", pa.float64()), ("item_shingles", pa.int32())])


class SizePartition(NamedTuple):
    """Signatures of the items with similar numbers of shingles."""

    limit: np.uint64  # the largest hash in any signature
    hashes: np.ndarray  # signature hashes in ascending order
    items: np.ndarray  # and the item that each belongs to


class ItemIndex(NamedTuple):
    """A block of benchmark items, ready for the search.

    Items with fewer words than a shingle are in ``phrases``: by their number
    of words, the hash of each and its id.
    """

    ids: np.ndarray
    shingles: list[np.ndarray]
    partitions: list[SizePartition]
    phrases: dict[int, tuple[np.ndarray, np.ndarray]]


def index_items(ids: list[int], texts: list[str], containment: float = CONTAINMENT) -> ItemIndex:
    """Build the signatures of benchmark items, partitioned by powers of two of their size."""
    hashes, bounds = words.word_hashes(pa.array(texts, pa.string()))
    known = np.diff(bounds) >= words.SHINGLE_WORDS
    phrases = {}
    for size in range(1, words.SHINGLE_WORDS):
        short = np.flatnonzero(np.diff(bounds) == size)
        if len(short):
            runs, places = words.shingles(hashes, bounds, size)
            phrases[size] = runs[places[short]], np.array(ids, np.int64)[short]
    shingles, _, bounds = words.counted(*words.shingles(hashes, bounds))
    sets = [shingles[bounds[i] : bounds[i + 1]] for i in np.flatnonzero(known)]
    sizes = np.array([len(item) for item in sets], int)
    signatures = [item[: len(item) - _needed(len(item), containment) + 1] for item in sets]
    partitions = []
    for power in np.unique(np.log2(np.maximum(sizes, 1)).astype(int)):
        members = np.flatnonzero(np.log2(sizes).astype(int) == power)
        joined = np.concatenate([signatures[i] for i in members])
        owner = np.repeat(members, [len(signatures[i]) for i in members])
        order = np.argsort(joined, kind="stable")
        partitions.append(SizePartition(joined[order[-1]], joined[order], owner[order]))
    return ItemIndex(np.array(ids, np.int64)[known], sets, partitions, phrases)


def _needed(shingles: int, containment: float) -> int:
    """The fewest common shingles that reach ``containment``."""
    return max(1, int(np.ceil(containment * shingles - 1e-9)))


def find_items(document: np.ndarray, index: ItemIndex, containment: float = CONTAINMENT) -> list[tuple[int, float, int]]:
    """Items held by a document, given as its distinct shingles in ascending order."""
    candidates: set[int] = set()
    for partition in index.partitions:
        low = document[: np.searchsorted(document, partition.limit, "right")]
        # Both sides are sorted: look the shorter one up in the longer.
        at = np.searchsorted(low, partition.hashes)
        hit = at < len(low)
        hit[hit] = low[at[hit]] == partition.hashes[hit]
        candidates.update(partition.items[hit].tolist())
    found = []
    for item in sorted(candidates):
        wanted = index.shingles[item]
        at = np.searchsorted(document, wanted)
        common = int((document[np.minimum(at, len(document) - 1)] == wanted).sum())
        if common >= _needed(len(wanted), containment):
            found.append((int(index.ids[item]), common / len(wanted), len(wanted)))
    return found


def find_phrases(texts: pa.Array, index: ItemIndex) -> list[tuple[int, tuple[int, float, int]]]:
    """Items of a few words that stand in a text as a whole, each with the number of the text."""
    if not index.phrases:
        return []
    hashes, bounds = words.word_hashes(texts)
    found = []
    for size, (phrases, ids) in index.phrases.items():
        runs, places = words.shingles(hashes, bounds, size)
        for at in np.flatnonzero(np.isin(runs, phrases)):
            found += [(int(np.searchsorted(places, at, "right")) - 1, (int(item), 1.0, 0)) for item in ids[phrases == runs[at]]]
    return list(dict.fromkeys(found))


def leaks_in(index: ItemIndex, containment: float = CONTAINMENT) -> Callable[[Column | str], Column]:
    """A column function: the items of ``index`` that a text holds, as an array of structs."""

    @F.arrow_udf(T.ArrayType(_LEAK))
    def leaks(texts: pa.Array) -> pa.Array:
        out: list[list[tuple[int, float, int]]] = []
        for run in words.runs(texts):
            shingles, _, bounds = words.counted_shingles(run)
            found = [find_items(shingles[a:b], index, containment) for a, b in zip(bounds[:-1], bounds[1:])]
            for text, leak in find_phrases(run, index):
                found[text].append(leak)
            out += found
        rows = [[dict(zip(("item_id", "containment", "item_shingles"), leak)) for leak in row] for row in out]
        return pa.array(rows, pa.list_(_LEAK_ARROW))

    return leaks


def _searches(benchmark: DataFrame, containment: float) -> list[Callable[[Column | str], Column]]:
    """One column function for each block of the benchmark (``item_id``, ``text``)."""
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    searches = []
    for block in range(blocks):
        # A block is bounded by BLOCK_CHARS, so the driver and each task can hold it.
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if rows:
            searches.append(leaks_in(index_items([-1 if r[0] is None else r[0] for r in rows], [r[1] for r in rows], containment), containment))
    return searches


def find_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) held by documents (``doc_id``, ``text``).

    Returns one row per document and item at a containment of ``containment``
    or more: ``doc_id``, ``item_id``, ``containment`` and ``item_shingles``.
    An item of fewer than five words is held by a document that has these
    words in a row.
    Documents without words hold nothing; a repeated row is reported again, a
    repeated item once per row; a missing ``item_id`` counts as -1.
    """
    searches = _searches(benchmark, containment)
    leaks = F.concat(*[search("text") for search in searches]) if searches else F.array().cast(T.ArrayType(_LEAK))
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Drop the documents that hold a benchmark item; the others keep all their columns.

    Items of fewer than five words are common phrases and no proof that a
    document leaks the benchmark, so they drop none.
    """
    for search in _searches(benchmark, containment):
        docs = docs.filter(~F.exists(search("text"), lambda leak: leak["item_shingles"] > 0))
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document of the data folder holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
