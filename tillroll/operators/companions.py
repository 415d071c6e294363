"""Products that belong together: offers for every product, and bundles of linked ones.

Association rules cover only products that a fixed share of all baskets hold.
The offers here are estimates instead: what baskets with a product also hold,
leaning towards what baskets hold in general while little is known about it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.components import components
from tillroll.operators.ranking import exact_rank
from tillroll.session import reliable_checkpoint

# A basket's weight is this over its number of products, as a whole number, so
# that sums do not depend on their order. A small basket says more about what
# goes together than a large one.
BASKET_WEIGHT = 1_000_000

# Lines of the baskets whose pairs one task sums.
PART_LINES = 4_000_000

# Pairs of products summed at once in a task.
SUMMED_PAIRS = 2_000_000


def companions(sold: DataFrame, k: int = 10, doubt: float = 50.0) -> DataFrame:
    """The ``k`` products to offer with every product of ``sold`` (``invoice``, ``item``).

    Returns ``item``, ``rank``, ``product`` and ``score``: the estimated share
    of the baskets with the item that also hold the product, by weight. The
    share of the product in general counts as much as ``doubt`` baskets of one
    product. A product without an invoice gets the most common ones. There are
    fewer offers only if fewer other products exist.

    Pairs are summed within parts of the baskets, and only the sums are
    shuffled; there are no more of them in a part than pairs of products.
    """
    named = exact_rank(sold.groupBy("item").agg(F.count("invoice").alias("lines")), [F.col("item")], "number")
    names = named.select("item", "number")
    lines, last = named.agg(F.sum("lines"), F.max("number")).first()
    numbered = sold.filter("invoice IS NOT NULL").join(names, "item").select("invoice", "number")
    parts = numbered.repartition(math.ceil((lines or 1) / PART_LINES), "invoice")
    pairs = parts.mapInArrow(lambda batches: _pair_weights(batches, (last or 0) + 1), "a long, b long, together long")
    pairs = reliable_checkpoint(pairs.groupBy("a", "b").agg(F.sum("together").alias("together")))
    ways = F.array_distinct(F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    pairs = pairs.select(F.explode(ways).alias("pair"), "together").select("pair.*", "together")
    stats = _shares(names, pairs)

    # Products that never met the item rank by their general share, so the first k + 1 of these are enough.
    common = [row.number for row in stats.orderBy(F.desc("share"), "number").limit(k + 1).collect()]
    common = F.array(*map(F.lit, common)).cast("array<bigint>")
    fallback = names.select(F.col("number").alias("a"), F.explode(common).alias("b"), F.lit(0).cast("bigint").alias("together"))
    offers = pairs.unionByName(fallback).filter("a != b").groupBy("a", "b").agg(F.sum("together").alias("together"))

    offers = offers.join(stats.select(F.col("number").alias("a"), "item", "weight"), "a")
    offers = offers.join(stats.select(F.col("number").alias("b"), F.col("item").alias("product"), "share"), "b")
    prior = doubt * BASKET_WEIGHT
    offers = offers.withColumn("score", (F.col("together") + prior * F.col("share")) / (F.col("weight") + prior))
    best = Window.partitionBy("a").orderBy(F.desc("score"), F.desc("share"), "b")
    ranked = offers.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("item", F.col("rank").cast("int"), "product", "score")


def _pair_weights(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """For products ``a`` <= ``b``, the weight of the baskets that hold both; ``a`` = ``b`` gives the product's own.

    The lines (``invoice``, ``number``) are all those of their invoices, and numbers are below ``width``.
    """
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    basket = table["invoice"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    held = np.sort(basket * width + table["number"].to_numpy())
    basket, item = np.divmod(held[np.diff(held, prepend=-1) > 0], width)
    sizes = np.bincount(basket)
    weight = (BASKET_WEIGHT // sizes)[basket]
    # How many products of the basket come after each one.
    later = np.cumsum(sizes)[basket] - np.arange(len(basket)) - 1
    by_item = np.argsort(item, kind="stable")
    rows = max(1, SUMMED_PAIRS // width)
    for first in range(0, width, rows):
        own = by_item[slice(*np.searchsorted(item, [first, first + rows], sorter=by_item))]
        if not len(own):
            continue
        own = own[np.argsort(-later[own], kind="stable")]
        row, added, left = (item[own] - first) * width, weight[own], -later[own]
        sums = np.zeros(rows * width, np.int64)
        for step in range(1 - left[0]):
            some = np.searchsorted(left, -step, side="right")
            np.add.at(sums, row[:some] + item[own[:some] + step], added[:some])
        met = np.flatnonzero(sums)
        yield pa.record_batch({"a": met // width + first, "b": met % width, "together": sums[met]})


def _shares(names: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per product: the ``weight`` of its baskets, and its ``share`` of what lies beside other products."""
    same = F.col("a") == F.col("b")
    sums = pairs.groupBy(F.col("a").alias("number")).agg(
        F.sum(F.when(same, F.col("together"))).alias("weight"), F.sum(F.when(~same, F.col("together"))).alias("beside")
    )
    total = pairs.filter(same).agg(F.sum("together")).first()[0] or 1
    share = F.coalesce("beside", F.lit(0)) / F.lit(total)
    return reliable_checkpoint(names.join(sums, "number", "left").select("number", "item", F.coalesce("weight", F.lit(0)).alias("weight"), share.alias("share")))


def bundles(rules: DataFrame, baskets: DataFrame, names: pa.Array | None = None) -> DataFrame:
    """Groups of products that ``rules`` between two single products tie together.

    ``rules`` has ``antecedents`` and ``consequents``, ``baskets`` one row
    per ``invoice`` with its distinct ``items``. Returns each bundle's sorted
    ``items`` with the number of baskets that hold all of them (``complete``)
    and all but one (``one_missing``). With ``names``, the baskets are
    those of :class:`~tillroll.operators.baskets.NumberedBaskets`.
    """
    single = rules.filter((F.size("antecedents") == 1) & (F.size("consequents") == 1))
    links = single.select(F.col("antecedents")[0].alias("a"), F.col("consequents")[0].alias("b"))
    members = reliable_checkpoint(components(links))
    groups = members.groupBy("root").agg(F.array_sort(F.collect_list("node")).alias("items"))
    # One row per basket and bundle that it holds some of.
    held = baskets.select("invoice", F.explode("items").alias("item"))
    sought = members.select(F.col("node").alias("item"), "root")
    if names is not None:
        places = pa.table({"node": names, "item": pa.array(range(len(names)), pa.int32())})
        sought = members.join(members.sparkSession.createDataFrame(places), "node").select("item", "root")
    # Only products that rules name are sought, so baskets can stay where they are.
    held = held.join(F.broadcast(sought), "item").groupBy("invoice", "root").agg(F.count_distinct("item").alias("held"))
    held = held.groupBy("root", "held").agg(F.count("*").alias("baskets"))
    missing = F.size("items") - F.col("held")
    counts = [F.coalesce(F.sum(F.when(missing == n, F.col("baskets"))), F.lit(0)).cast("bigint").alias(name) for n, name in enumerate(("complete", "one_missing"))]
    return groups.join(held, "root", "left").groupBy("items").agg(*counts)
