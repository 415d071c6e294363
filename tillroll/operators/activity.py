"""Customers and sales by day: active customers of any span, unusual days, and what is bought next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import strip_text
from tillroll.operators.rfm import dated_customer_lines
from tillroll.session import reliable_checkpoint

# Logarithm of a sketch's size. The error of a count has a standard deviation of 0.8%.
SKETCH_SIZE = 14


def day_of(timestamp: str = "invoice_date") -> Column:
    return F.col(timestamp).cast("date")


def every_day(days: DataFrame) -> DataFrame:
    """All calendar ``day``s from the first to the last of a table; none for an empty one."""
    bounds = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
    return bounds.select(F.explode(F.sequence("first", "last")).alias("day"))


def daily_customers(lines: DataFrame) -> DataFrame:
    """One sketch of the customers of each ``day`` with sales; sketches of several days can be merged."""
    return dated_customer_lines(lines).groupBy(day_of().alias("day")).agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def active_customers(daily: DataFrame, spans: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Distinct ``customers`` in the ``days`` up to and including every ``day``, from the sketches of ``daily_customers``."""
    calendar = every_day(daily)
    ends = F.explode(F.array(*[F.struct(F.lit(days).alias("days"), F.sequence(F.lit(0), F.lit(days - 1)).alias("later")) for days in spans]))
    met = daily.select("day", "customers", ends.alias("span")).select("day", "customers", "span.days", F.explode("span.later").alias("later"))
    counts = met.groupBy(F.date_add("day", F.col("later")).alias("day"), "days").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))
    wanted = calendar.select("day", F.explode(F.array(*[F.lit(days) for days in spans])).alias("days"))
    return wanted.join(counts, ["day", "days"], "left").select("day", "days", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


def _median(values: Column) -> Column:
    """Median of an array with an even number of values."""
    ordered, half = F.array_sort(values), (F.size(values) / 2).cast("int")
    return (F.get(ordered, half - 1) + F.get(ordered, half)) / 2


def unusual_days(lines: DataFrame, weeks: int = 8, limit: float = 7) -> DataFrame:
    """Days on which a country's number of lines is far from that of the same weekday in the ``weeks`` before.

    ``weeks`` is even. A day is far off if it differs from their median by
    more than ``limit`` times their median difference from it. Days without
    sales count too; the first weeks can't be judged.
    """
    dated = lines.filter(F.col("invoice_date").isNotNull() & F.col("country").isNotNull())
    counts = reliable_checkpoint(dated.groupBy("country", day_of().alias("day")).agg(F.count("*").alias("lines")))
    # One row per country and day: the lines are counted by now.
    grid = counts.select("country").distinct().join(F.broadcast(every_day(counts)))
    rows = grid.join(counts, ["country", "day"], "left").withColumn("lines", F.coalesce("lines", F.lit(0)).cast("bigint"))
    before = Window.partitionBy("country", F.weekday("day")).orderBy("day").rowsBetween(-weeks, -1)
    rows = rows.withColumn("past", F.collect_list("lines").over(before)).filter(F.size("past") == weeks)
    rows = rows.withColumn("usual_lines", _median(F.col("past")))
    rows = rows.withColumn("spread", _median(F.transform("past", lambda count: F.abs(count - F.col("usual_lines")))))
    far = (F.col("spread") > 0) & (F.abs(F.col("lines") - F.col("usual_lines")) > limit * F.col("spread"))
    return rows.filter(far).select("country", "day", "lines", "usual_lines", "spread")


def _only(values: str, known: list[str]) -> Column:
    return F.filter(values, lambda value: value.isin(known))


def next_purchases(lines: DataFrame, percent: int = 2) -> DataFrame:
    """Products that customers buy on the invoice after one with a given product.

    A step is an invoice and the same customer's next one. Pairs found in at
    least ``percent`` of 100 steps with a lift of 1 or more are returned:
    ``product``, ``next_product``, ``support``, ``confidence`` and ``lift``.
    Only products that are frequent by themselves are paired, within each
    step's row.
    """
    rows = dated_customer_lines(lines).filter("invoice IS NOT NULL").withColumn("product", strip_text("description")).filter("product != ''")
    visits = rows.groupBy("customer_id", "invoice").agg(F.max("invoice_date").alias("at"), F.collect_set("product").alias("product"))
    order = Window.partitionBy("customer_id").orderBy("at", "invoice")
    steps = visits.select("product", F.lead("product").over(order).alias("next_product")).filter("next_product IS NOT NULL")
    steps = reliable_checkpoint(steps)
    total = steps.count()
    pairs, counts = steps, {}
    for side, n in (("product", "n_first"), ("next_product", "n_next")):
        often = steps.select(F.explode(side).alias(side)).groupBy(side).agg(F.count("*").alias(n)).filter(F.col(n) * 100 >= percent * total)
        counts[side] = often = reliable_checkpoint(often)
        # Few products are frequent: no more than an invoice has on average, divided by the share.
        pairs = pairs.withColumn(side, _only(side, [row[side] for row in often.collect()]))
    pairs = pairs.select(F.explode("product").alias("product"), "next_product").select("product", F.explode("next_product").alias("next_product"))
    pairs = pairs.groupBy("product", "next_product").agg(F.count("*").alias("n")).filter(F.col("n") * 100 >= percent * total)
    for side, often in counts.items():
        pairs = pairs.join(often, side)
    kept = pairs.filter(F.col("n") * total >= F.col("n_first") * F.col("n_next"))
    return kept.select(
        "product",
        "next_product",
        (F.col("n") / total).alias("support"),
        (F.col("n") / F.col("n_first")).alias("confidence"),
        (F.col("n") * total / (F.col("n_first") * F.col("n_next"))).alias("lift"),
    )
