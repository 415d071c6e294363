"""Match returned units to the purchases they came from, first in, first out.

Returns always take the oldest units that a customer still has, so the units
returned so far are the first ones bought. How many they are follows from
running sums alone: with ``S`` units returned and ``P`` bought up to a day,
the matched units are ``S + min(0, min(P - S))`` over all days so far, as what
can't be matched on one day never is. No return is walked through its
purchases, and a purchase needs one look at the units bought before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import line_revenue, null_if_nan
from tillroll.operators.cleaning import has_customer, is_cancellation, with_invoice_date

KEYS = ["customer_id", "stockcode"]

# Numbers of 64 bits that tell which products may have been returned, sent to every task.
FILTER_WORDS = 1 << 20


def returned_lines(raw: DataFrame) -> DataFrame:
    """Units that customers sent back: cancelled lines with a quantity below zero, by date."""
    rows = with_invoice_date(raw.filter(has_customer() & is_cancellation() & (F.col("quantity") < 0)))
    return rows.select(*KEYS, "invoice_date", (-F.col("quantity")).alias("units"))


def _with_hint(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``_maybe`` to ``rows``: false only where ``keys`` lacks the customer and stock code.

    Every key sets the bit at its hash. However many keys there are, the bits
    fit every task, so most rows are told apart without being moved.
    """
    place = F.pmod(F.xxhash64(*KEYS), F.lit(64 * FILTER_WORDS))
    word, bit = F.shiftright(place, 6).alias("_word"), place.bitwiseAND(63).cast("int").alias("_bit")
    bits = keys.select(word, bit).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    hinted = rows.select("*", word, bit).join(F.broadcast(bits), "_word", "left")
    return hinted.withColumn("_maybe", F.coalesce(F.getbit("_bits", "_bit") == 1, F.lit(False))).drop("_word", "_bit", "_bits")


def matched_returns(lines: DataFrame, returned: DataFrame) -> DataFrame:
    """Units returned per customer, stock code and date that have a purchase behind them.

    ``lines`` are clean lines and ``returned`` comes from ``returned_lines``.
    Returns ``returned`` and ``matched`` units for every date with returns.
    Undated lines and lines without a stock code never match.
    """
    bought = lines.select(*KEYS, "invoice_date", F.col("quantity").alias("bought"), F.lit(0).cast("bigint").alias("returned"))
    sent = returned.select(*KEYS, "invoice_date", F.lit(0).cast("bigint").alias("bought"), F.col("units").alias("returned"))
    # Products that were never returned need no running sums.
    bought = _with_hint(bought, sent).filter("_maybe").drop("_maybe")
    rows = bought.join(sent.select(*KEYS).distinct(), KEYS, "left_semi").unionByName(sent)
    days = rows.dropna(subset=[*KEYS, "invoice_date"]).groupBy(*KEYS, "invoice_date").agg(F.sum("bought").alias("bought"), F.sum("returned").alias("returned"))
    so_far = Window.partitionBy(*KEYS).orderBy("invoice_date")
    days = days.withColumn("sent", F.sum("returned").over(so_far)).withColumn("spare", F.sum("bought").over(so_far) - F.col("sent"))
    days = days.withColumn("total", F.col("sent") + F.least(F.lit(0), F.min("spare").over(so_far)))
    matched = F.col("total") - F.coalesce(F.lag("total").over(so_far), F.lit(0))
    return days.withColumn("matched", matched).filter("returned > 0").select(*KEYS, "invoice_date", "returned", "matched")


def net_of_returns(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``returned_quantity`` and ``net_revenue`` to clean lines, by the ``matches`` of ``matched_returns``.

    Lines of one date give back units in order of invoice, price, quantity,
    description and country. Lines of products without a match stay where they are.
    """
    totals = matches.groupBy(*KEYS).agg(F.sum("matched").alias("_matched")).filter("_matched > 0")
    hinted = _with_hint(lines, totals)
    kept = hinted.filter("NOT _maybe").select(*lines.columns, F.lit(0).cast("bigint").alias("returned_quantity"))
    order = [F.asc_nulls_first(name) for name in ("invoice_date", "invoice", "price", "quantity", "description", "country")]
    earlier = Window.partitionBy(*KEYS).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    dated = F.when(F.col("invoice_date").isNotNull(), F.col("quantity")).otherwise(0)
    rows = hinted.filter("_maybe").join(totals, KEYS, "left").withColumn("_before", F.coalesce(F.sum(dated).over(earlier), F.lit(0)))
    taken = F.least(dated, F.greatest(F.lit(0), F.coalesce("_matched", F.lit(0)) - F.col("_before"))).cast("bigint")
    rows = kept.unionByName(rows.select(*lines.columns, taken.alias("returned_quantity")))
    left = F.col("quantity") - F.col("returned_quantity")
    revenue = F.coalesce(line_revenue(left, "price").cast("double"), left * null_if_nan("price"))
    return rows.withColumn("net_revenue", revenue)
