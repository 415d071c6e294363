"""Frequent itemsets and association rules over baskets.

Baskets are dealt to blocks, and each block is mined by a task of its own
(Savasere et al., 1995). An itemset that is frequent overall is frequent in
one block at least, so all blocks together find every candidate; a second pass
counts the candidates in every block. A block holds the same number of baskets
however many there are, so the work grows with them and no faster, and no task
ever holds more than a block.

Rules are derived from the itemsets with DataFrame operations: every
non-empty proper subset of an itemset is a bit mask, each mask picks the
antecedent and consequent, and both sides are looked up in the itemsets by
an equi-join on the sorted item array. Every subset of a frequent set is
frequent, so the inner joins lose nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import reliable_checkpoint

ITEMSET_SCHEMA = T.StructType(
    [
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("freq", T.LongType()),
        T.StructField("support", T.DoubleType()),
    ]
)

# Baskets per block.
BLOCK_BASKETS = 100_000

# Baskets of a block that must hold an itemset, at least. With fewer, chance
# alone would make very many candidates.
BLOCK_COUNT = 50

# Products of a block of that many baskets; with more, blocks are smaller.
BLOCK_ITEMS = 10_000

# Itemsets counted at once in a block.
COUNTED_SETS = 1024

# Bit masks are 64-bit integers; larger itemsets cannot be split this way.
MAX_SPLIT_SIZE = 62


def min_count(min_support: float, n: int) -> int:
    """Smallest basket count c with c / n >= min_support, compared as the
    ratio itself (7 of 100 baskets meet 0.07)."""
    c = max(1, math.ceil(min_support * n))
    while c > 1 and (c - 1) / n >= min_support:
        c -= 1
    while c / n < min_support:
        c += 1
    return c


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = 0.02,
    n: int | None = None,
    num_partitions: int | None = None,
    names: pa.Array | None = None,
) -> DataFrame:
    """Every itemset in at least ``min_support`` of the baskets, of any size.

    ``baskets`` has an ``items`` array of distinct items per basket; ``n`` is
    the basket count (counted when not given). Returns sorted ``items``,
    ``freq`` and ``support = freq / n``.

    With ``names``, the baskets are those of
    :class:`~tillroll.operators.baskets.NumberedBaskets`, and ``n`` is their
    ``total``.

    ``num_partitions`` is the number of blocks that are mined apart, by
    default one per ``BLOCK_BASKETS`` baskets. There are fewer if a block would
    need less than ``BLOCK_COUNT`` baskets with an itemset.
    """
    if n is None:
        n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], ITEMSET_SCHEMA)
    whole = baskets.select(F.lit("").alias("name"), "items", *(["invoice"] if names is not None else []))
    found = _itemsets_within(whole, {"": (n, min_count(min_support, n))}, num_partitions, names)
    return found.select("items", "freq", "support")


def _itemsets_within(
    baskets: DataFrame, limits: dict[str, tuple[int, int]], blocks: int | None = None, texts: pa.Array | None = None
) -> DataFrame:
    """Frequent itemsets of the baskets (``name``, ``items``) of each name.

    ``limits`` has the number of baskets of each name, and how many of them
    must hold an itemset. Other names are left out. With ``texts``, items are
    places in them, and rows with the same ``invoice`` are one basket.
    """
    spark = baskets.sparkSession
    parts = {
        name: max(1, min(blocks or math.ceil(n / BLOCK_BASKETS), count // BLOCK_COUNT))
        for name, (n, count) in limits.items()
    }
    rows = [{"name": name, "n": n, "least": count, "blocks": parts[name]} for name, (n, count) in limits.items()]
    kinds = pa.schema({"name": pa.string(), "n": pa.int64(), "least": pa.int64(), "blocks": pa.int32()})
    limit = F.broadcast(spark.createDataFrame(pa.Table.from_pylist(rows, kinds)))
    if texts is None:
        # Few items are frequent: no more than a basket has on average, divided by the support.
        placed = baskets.join(limit, "name").select("name", "least", F.explode("items").alias("item"))
        items = placed.groupBy("name", "least", "item").count().filter("count >= least")
        texts = pa.array(sorted(row.item for row in items.select("item").distinct().collect()), pa.string())
        baskets = _numbered(baskets.select("name", "items"), texts)

    dealt = _dealt(baskets.join(limit, "name"))

    def candidates(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        name = key[0].as_py()
        sets = _frequent(*_item_bits(table), math.ceil(limits[name][1] / parts[name]))
        return pa.table({"name": pa.array([name] * len(sets), pa.string()), "items": pa.array(sets, pa.list_(pa.int32()))})

    sets = dealt.groupBy("name", "block").applyInArrow(candidates, "name string, items array<int>").distinct()
    found = _counted(dealt, sets.join(limit, "name")).join(limit, "name").filter("freq >= least")
    found = found.select("name", "items", "freq", (F.col("freq") / F.col("n")).alias("support"))
    # The itemsets feed several joins; materialise them once so the mining
    # runs a single time and survives executor loss.
    return reliable_checkpoint(
        found.mapInArrow(lambda batches: _renamed(batches, texts.take), "name string, items array<string>, freq long, support double")
    )


def set_counts(baskets: DataFrame, sets: DataFrame) -> tuple[DataFrame, int]:
    """How many of the baskets (``items``) hold each of the distinct ``sets`` (sorted ``items``, not empty).

    Returns ``items`` and ``freq``, and the number of baskets, which are read once.
    """
    # The products that the sets name.
    names = sets.select(F.explode("items").alias("item")).distinct().collect()
    texts = pa.array(sorted(row.item for row in names), pa.string())
    numbered = _numbered(baskets.select(F.lit("").alias("name"), "items"), texts)
    n = numbered.count()
    # A block has a bit for each product and basket.
    blocks = F.lit(math.ceil(max(1, n) / BLOCK_BASKETS * max(1, len(texts) / BLOCK_ITEMS))).alias("blocks")
    wanted = _numbered(sets.select(F.lit("").alias("name"), "items"), texts)
    found = _counted(_dealt(numbered.select("*", blocks)), wanted.select("*", blocks))
    return found.select("items", "freq").mapInArrow(lambda batches: _renamed(batches, texts.take), "items array<string>, freq long"), n


def _numbered(baskets: DataFrame, texts: pa.Array) -> DataFrame:
    """Baskets (``name``, ``items``) with each item's place in ``texts`` in its stead, and without other items."""
    return reliable_checkpoint(
        baskets.mapInArrow(
            lambda batches: _renamed(batches, lambda items: pc.index_in(items, value_set=texts)), "name string, items array<int>"
        )
    )


def _dealt(baskets: DataFrame) -> DataFrame:
    """Deal stored baskets to ``blocks`` blocks of about the same size.

    Each row is a basket, unless there is an ``invoice``.
    """
    basket = F.col("invoice") if "invoice" in baskets.columns else F.monotonically_increasing_id()
    dealt = baskets.select("name", "blocks", basket.alias("basket"), "items")
    return dealt.select("name", F.pmod(F.xxhash64("basket"), "blocks").cast("int").alias("block"), "basket", "items")


def _counted(dealt: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``freq`` to the ``sets`` (``name``, ``items``, ``blocks``): how many baskets of all blocks hold them."""

    def counts(key: tuple[pa.Scalar, ...], table: pa.Table, sets: pa.Table) -> pa.Table:
        return sets.select(["name", "items"]).append_column("held", pa.array(_held(*_item_bits(table), sets["items"]), pa.int64()))

    sets = sets.select("name", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "items")
    held = dealt.groupBy("name", "block").cogroup(sets.groupBy("name", "block"))
    held = held.applyInArrow(counts, "name string, items array<int>, held long")
    return held.groupBy("name", "items").agg(F.sum("held").alias("freq"))


def _renamed(batches: Iterable[pa.RecordBatch], rename: Callable[[pa.Array], pa.Array]) -> Iterator[pa.RecordBatch]:
    """Put other values in the lists ``items``, without those that become null."""
    for batch in batches:
        lists = batch["items"]
        values = rename(lists.flatten())
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
        sizes = np.bincount(owner[values.is_valid().to_numpy(zero_copy_only=False)], minlength=len(lists))
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        at = batch.schema.get_field_index("items")
        yield batch.set_column(at, "items", pa.ListArray.from_arrays(offsets, values.drop_null()))


def _item_bits(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The items of a block in ascending order, and for each one bit per basket: whether it holds the item."""
    lists = table["items"].combine_chunks()
    basket = np.repeat(table["basket"].combine_chunks().dictionary_encode().indices, lists.value_lengths()).astype(np.int64)
    items, row = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    bits = np.zeros((len(items), len(lists) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (row, basket // 64), np.uint64(1) << (basket % 64).astype(np.uint64))
    return items, bits


def _frequent(items: np.ndarray, bits: np.ndarray, least: int) -> list[list[int]]:
    """Itemsets that ``least`` baskets hold, each grown from the one without its last item."""
    found = []

    def grow(start: list[int], items: np.ndarray, bits: np.ndarray) -> None:
        often = np.bitwise_count(bits).sum(axis=1) >= least
        items, bits = items[often], bits[often]
        for at, item in enumerate(items.tolist()):
            found.append([*start, item])
            if at + 1 < len(items):
                grow(found[-1], items[at + 1 :], bits[at + 1 :] & bits[at])

    grow([], items, bits)
    return found


def _held(items: np.ndarray, bits: np.ndarray, sets: pa.ChunkedArray) -> np.ndarray:
    """How many baskets hold each of the ``sets``."""
    sets = sets.combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    # An item that no basket holds has a row without bits, the last one.
    bits = np.vstack([bits, np.zeros_like(bits, shape=(1, bits.shape[1]))])
    values = sets.flatten().to_numpy()
    row = np.searchsorted(items, values)
    row[~np.isin(values, items)] = len(items)
    held = np.zeros(len(sets), np.int64)
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        for some in np.split(same, range(COUNTED_SETS, len(same), COUNTED_SETS)):
            both = bits[row[starts[some]]]
            for at in range(1, size):
                both &= bits[row[starts[some] + at]]
            held[some] = np.bitwise_count(both).sum(axis=1)
    return held


def association_rules(itemsets: DataFrame) -> DataFrame:
    """All rules A -> Z minus A of every frequent itemset Z with two or more
    items, before any filter.

    support = s(Z), confidence = s(Z) / s(A), lift = confidence / s(C):
    supports are divided, not counts. A set of k items gives 2^k - 2 rules.
    """
    sets = itemsets.select("items", "support")
    multi = sets.filter(F.size("items") >= 2)
    largest = multi.agg(F.max(F.size("items"))).first()[0]
    if largest is not None and largest > MAX_SPLIT_SIZE:
        raise ValueError(f"an itemset has more than {MAX_SPLIT_SIZE} items; its rules cannot be enumerated")
    masks = F.expr("explode(sequence(1L, shiftleft(1L, size(items)) - 2L))")
    splits = multi.select("items", "support", masks.alias("mask"))
    splits = splits.select(
        F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1L) = 1L)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1L) = 0L)").alias("consequents"),
        "support",
    )
    ante = sets.select(F.col("items").alias("antecedents"), F.col("support").alias("_s_a"))
    cons = sets.select(F.col("items").alias("consequents"), F.col("support").alias("_s_c"))
    rules = splits.join(ante, "antecedents").join(cons, "consequents")
    confidence = F.col("support") / F.col("_s_a")
    return rules.select(
        "antecedents",
        "consequents",
        "support",
        confidence.alias("confidence"),
        (confidence / F.col("_s_c")).alias("lift"),
    )


def filter_rules(rules: DataFrame, min_lift: float = 1.0, min_confidence: float = 0.5) -> DataFrame:
    """Keep rules with lift >= min_lift (inclusive) and confidence >
    min_confidence (strict)."""
    return rules.filter((F.col("lift") >= min_lift) & (F.col("confidence") > min_confidence))


def mine_rules(
    baskets: DataFrame,
    min_support: float = 0.02,
    min_lift: float = 1.0,
    min_confidence: float = 0.5,
    n: int | None = None,
    names: pa.Array | None = None,
) -> DataFrame:
    """Itemsets, rules and filters in one call."""
    itemsets = frequent_itemsets(baskets, min_support, n, names=names)
    return filter_rules(association_rules(itemsets), min_lift, min_confidence)


def mine_rules_within(
    baskets: DataFrame,
    group: str,
    min_support: float = 0.02,
    least: int = 10,
    min_lift: float = 1.0,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Rules within the baskets (``group``, ``items``) of each group.

    An itemset is frequent when ``min_support`` of its group's baskets hold it,
    and ``least`` of them at least; groups with fewer baskets have no rules.
    All groups are mined together. ``group`` should have few values, such as
    countries.
    """
    # One row per group.
    sizes = dict(baskets.groupBy(group).count().filter(F.col("count") >= least).collect())
    limits = {name: (n, max(least, min_count(min_support, n))) for name, n in sizes.items()}
    itemsets = _itemsets_within(baskets.select(F.col(group).alias("name"), "items"), limits)
    # Items are marked with their group, so that no rule looks up an itemset of another one.
    mark = F.concat(F.hex("name"), F.lit(":"))
    itemsets = itemsets.select(F.transform("items", lambda item: F.concat(mark, item)).alias("items"), "support")
    rules = filter_rules(association_rules(itemsets), min_lift, min_confidence)

    def plain(side: str) -> Column:
        return F.transform(side, lambda item: F.substring(item, F.instr(item, ":") + 1, F.length(item))).alias(side)

    name = F.unhex(F.substring_index(F.get("antecedents", F.lit(0)), ":", 1)).cast("string")
    return rules.select(name.alias(group), plain("antecedents"), plain("consequents"), "support", "confidence", "lift")
