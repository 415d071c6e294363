"""Invoice baskets: the distinct product descriptions of each invoice."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import reliable_checkpoint


class NumberedBaskets(NamedTuple):
    """Baskets with numbers for the items that may be frequent, and without the others."""

    # ``invoice`` and ``items``, each as its place in ``names``. An invoice may
    # have several rows, and an item may come more than once.
    rows: DataFrame
    # In code-point order.
    names: pa.Array
    # Number of all baskets, also of those that have none of these items and no row.
    total: int


def basket_lines(lines: DataFrame, basket: str = "invoice", item: str = "description") -> DataFrame:
    """Lines that can join a basket: a basket key and an item, both non-null."""
    return (
        lines.select(F.col(basket).alias("invoice"), F.col(item).alias("item"))
        .filter(F.col("invoice").isNotNull() & F.col("item").isNotNull())
    )


def basket_items(lines: DataFrame, basket: str = "invoice", item: str = "description") -> DataFrame:
    """Item presence per basket as distinct (invoice, item) pairs.

    The item is the exact stored text: untrimmed and case-sensitive.
    """
    return basket_lines(lines, basket, item).distinct()


def baskets_within(lines: DataFrame, group: str) -> DataFrame:
    """Baskets as in :func:`baskets`, one for each invoice and ``group`` it occurs in."""
    kept = lines.filter(F.col(group).isNotNull() & F.col("invoice").isNotNull() & F.col("description").isNotNull())
    return kept.groupBy(group, "invoice").agg(F.array_sort(F.collect_set("description")).alias("items"))


def baskets(lines: DataFrame, basket: str = "invoice", item: str = "description") -> DataFrame:
    """One row per invoice with its distinct items sorted in code-point order.

    ``collect_set`` de-duplicates map-side, so even an invoice holding a large
    share of the lines sends at most one set per task, bounded by the
    catalogue, to the final aggregation.
    """
    return (
        basket_lines(lines, basket, item)
        .groupBy("invoice")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )


def numbered_baskets(lines: DataFrame, min_support: float, basket: str = "invoice", item: str = "description") -> NumberedBaskets:
    """Baskets as in :func:`baskets`, for finding what at least ``min_support`` of them hold.

    An item is in no more baskets than it has lines, so items with too few
    lines are left out where they are. The others, no more than a basket has
    lines on average divided by the support, get numbers. No line is moved:
    neighbouring lines of an invoice share a row.
    """
    kept = basket_lines(lines, basket, item)
    # One pass over the lines for both counts; those of invoices have no item.
    sizes = kept.groupingSets([["invoice"], ["item"]], "invoice", "item").agg(F.count("*").alias("lines"))
    sizes = reliable_checkpoint(sizes.groupBy("item").agg(F.count("*").alias("invoices"), F.sum("lines").alias("lines")))
    invoices = sizes.filter("item IS NULL").first()
    total = invoices["invoices"] if invoices else 0
    often = sizes.filter(F.col("item").isNotNull() & (F.col("lines") / F.lit(max(1, total)) >= min_support))
    names = pa.array(sorted(row["item"] for row in often.select("item").collect()), pa.string())
    numbers = kept.sparkSession.createDataFrame(pa.table({"item": names, "number": pa.array(range(len(names)), pa.int32())}))
    numbered = kept.join(F.broadcast(numbers), "item").select("invoice", "number")
    return NumberedBaskets(reliable_checkpoint(numbered.mapInArrow(_neighbours, "invoice string, items array<int>")), names, total)


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the numbers of successive lines (``invoice``, ``number``) of an invoice in one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        invoice = batch["invoice"]
        other = pc.not_equal(invoice[1:], invoice[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, other))
        items = pa.ListArray.from_arrays(pa.array(np.append(starts, len(invoice)), pa.int32()), batch["number"])
        yield pa.record_batch({"invoice": invoice.take(pa.array(starts)), "items": items})


def holding(owners: DataFrame, sets: DataFrame) -> DataFrame:
    """Pair every owner (``items`` and other columns) with each of the distinct ``sets``
    (``wanted``, not empty) whose items it all has.

    An owner meets a set only by the set's rarest item, so common items cost
    nothing; its whole list is fetched only for the sets that it meets.
    """
    owners = reliable_checkpoint(owners.withColumn("_owner", F.monotonically_increasing_id()))
    held = owners.select("_owner", F.explode(F.array_distinct("items")).alias("item"))
    parts = sets.select("wanted", F.explode("wanted").alias("item")).join(held.groupBy("item").count(), "item", "left")
    rarest = parts.groupBy("wanted").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "item")).getField("item").alias("item"))
    met = held.join(rarest, "item").groupBy("_owner").agg(F.collect_list("wanted").alias("sets"))
    met = owners.join(met, "_owner").drop("_owner")
    met = met.withColumn("sets", F.filter("sets", lambda wanted: F.size(F.array_except(wanted, "items")) == 0))
    return met.withColumn("wanted", F.explode("sets")).drop("sets")
