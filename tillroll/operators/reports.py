"""Country reports over clean lines: headline figures, products, segment mix.

All figures are plain aggregations: Spark runs them as partial (map-side)
aggregates followed by one shuffle on the grouping key, so a country or
product holding a large share of the lines is pre-aggregated before it
moves. Top-k per group uses ``row_number`` over the already aggregated
(country, product) rows, whose size is bounded by the catalogue, not the
number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import canonical_id, exact_sum, money, safe_ratio
from tillroll.session import reliable_checkpoint

SEGMENTS = ("Champions", "Loyal", "At Risk", "Hibernating")


def for_country(lines: DataFrame, country: str | None) -> DataFrame:
    """Lines of one country, compared exactly; ``None`` keeps every line."""
    if country is None:
        return lines
    return lines.filter(F.col("country") == F.lit(country))


def _kpi_aggs(approx_rsd: float | None = None) -> list[Column]:
    revenue = exact_sum("total_revenue")
    if approx_rsd is None:
        customers = F.count_distinct("customer_id")
        invoices = F.count_distinct("invoice")
    else:
        customers = F.approx_count_distinct("customer_id", approx_rsd)
        invoices = F.approx_count_distinct("invoice", approx_rsd)
    return [
        F.coalesce(revenue, F.lit(0.0)).alias("total_revenue"),
        customers.cast("bigint").alias("total_customers"),
        invoices.alias("_invoices"),
    ]


def _finish_kpis(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        "total_revenue",
        "total_customers",
        safe_ratio("total_revenue", "_invoices").alias("avg_order_value"),
    )


def kpis(lines: DataFrame, country: str | None = None) -> DataFrame:
    """One row: revenue, distinct customers, revenue per distinct invoice.

    An empty selection gives one row of zeros.
    """
    return _finish_kpis(for_country(lines, country).agg(*_kpi_aggs()), [])


def kpis_by_country(lines: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Headline figures for every non-null country in one aggregation.

    With ``approx_rsd`` the distinct counts use HyperLogLog++ sketches with that
    relative standard deviation, which merge map-side instead of shuffling
    every distinct key.
    """
    grouped = lines.filter(F.col("country").isNotNull()).groupBy("country").agg(*_kpi_aggs(approx_rsd))
    return _finish_kpis(grouped, ["country"])


def countries(lines: DataFrame) -> DataFrame:
    """Distinct non-null countries, ascending, for the report selector."""
    return lines.select("country").filter(F.col("country").isNotNull()).distinct().orderBy("country")


def product_revenue(lines: DataFrame, country: str | None = None) -> DataFrame:
    """Per stock code: greatest description and exact revenue."""
    return (
        for_country(lines, country)
        .groupBy("stockcode")
        .agg(F.max("description").alias("description"), exact_sum("total_revenue").alias("revenue"))
    )


def top_products(lines: DataFrame, country: str | None = None, limit: int = 10) -> DataFrame:
    """The ``limit`` stock codes with the most revenue, ties by stock code."""
    return product_revenue(lines, country).orderBy(
        F.col("revenue").desc_nulls_last(), F.col("stockcode").asc_nulls_last()
    ).limit(limit)


def top_products_by_country(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Top products of every country in one pass, with their rank."""
    per_code = (
        lines.filter(F.col("country").isNotNull())
        .groupBy("country", "stockcode")
        .agg(F.max("description").alias("description"), exact_sum("total_revenue").alias("revenue"))
    )
    w = Window.partitionBy("country").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("stockcode").asc_nulls_last()
    )
    return (
        per_code.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= limit)
        .select("country", "rank", "stockcode", "description", "revenue")
    )


def country_customers(lines: DataFrame, country: str) -> DataFrame:
    """Distinct canonical customer ids with a line in ``country``."""
    return (
        for_country(lines, country)
        .select(canonical_id("customer_id").alias("customer_id"))
        .filter(F.col("customer_id").isNotNull())
        .distinct()
    )


def customer_countries(lines: DataFrame) -> DataFrame:
    """Distinct (country, canonical customer id) pairs of the lines."""
    return (
        lines.select("country", canonical_id("customer_id").alias("customer_id"))
        .filter(F.col("country").isNotNull() & F.col("customer_id").isNotNull())
        .distinct()
    )


def segments_in_country(segments: DataFrame, lines: DataFrame, country: str | None) -> DataFrame:
    """Global segment rows of the customers who bought in ``country``.

    Scores are not recomputed within the country. ``None`` keeps everyone.
    """
    if country is None:
        return segments
    return segments.join(country_customers(lines, country), "customer_id", "left_semi")


def segment_mix(segments: DataFrame) -> DataFrame:
    """Customers per segment and each segment's share of the total."""
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    total = counts.select(F.sum("customers")).scalar()
    return counts.select("segment", "customers", (F.col("customers") / total).alias("share")).orderBy(
        F.col("customers").desc(), F.col("segment").asc()
    )


def segment_mix_by_country(segments: DataFrame, lines: DataFrame) -> DataFrame:
    """Segment mix of every country, from the global segments."""
    pairs = customer_countries(lines)
    joined = pairs.join(segments.select("customer_id", "segment"), "customer_id")
    counts = joined.groupBy("country", "segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("country"))
    return counts.select("country", "segment", "customers", (F.col("customers") / total).alias("share"))


def _segment_counts(mix: DataFrame, keys: list[str]) -> DataFrame:
    cols = {"Champions": "champions", "Loyal": "loyal", "At Risk": "at_risk", "Hibernating": "hibernating"}
    pivoted = mix.groupBy(*keys).pivot("segment", list(SEGMENTS)).agg(F.sum("customers"))
    return pivoted.select(
        *keys, *[F.coalesce(F.col(f"`{s}`"), F.lit(0)).cast("bigint").alias(cols[s]) for s in SEGMENTS]
    )


def country_rollup(lines: DataFrame) -> DataFrame:
    """Compact per-country aggregates of the clean lines.

    Three kinds of rows, told apart by ``kind``: per (country, stockcode) the
    greatest description and exact revenue; per (country, customer_id) one
    row; per (country, invoice) one row. Every country figure, overall figure
    and top product can be derived from these rows, whose count is bounded by
    the distinct keys rather than by the lines. Each kind reads only its own
    columns, and lines are aggregated before they are moved or sorted.
    """
    # Few descriptions are left to compare once their revenue is added up.
    sold = lines.groupBy("country", "stockcode", "description").agg(F.sum(money("total_revenue")).alias("revenue"))
    products = sold.groupBy("country", "stockcode").agg(F.max("description").alias("description"), F.sum("revenue").alias("revenue"))
    rollup = products.withColumn("kind", F.lit("product"))
    for kind, key in (("customer", "customer_id"), ("invoice", "invoice")):
        keys = lines.select("country", key).distinct().withColumn("kind", F.lit(kind))
        rollup = rollup.unionByName(keys, allowMissingColumns=True)
    return rollup


def country_overview(lines: DataFrame, segments: DataFrame, all_label: str = "All") -> DataFrame:
    """One row per country plus an overall row: headline figures, segment
    counts and the top stock code.

    :func:`country_rollup` is stored, and all figures come from it. The overall row is told apart by a flag, so a
    country may bear its label.
    """
    rollup = reliable_checkpoint(country_rollup(lines))
    products = rollup.filter(F.col("kind") == "product")
    customers = rollup.filter((F.col("kind") == "customer") & F.col("customer_id").isNotNull())

    # A country has one row for each of its customers and invoices; only the overall figures need distinct counts.
    revenue = F.sum("revenue").alias("_revenue")
    figures = rollup.filter(F.col("country").isNotNull()).groupBy("country", F.lit(0).alias("_overall")).agg(
        revenue, F.count("customer_id").alias("total_customers"), F.count("invoice").alias("_invoices")
    )
    overall = rollup.groupBy(F.lit(all_label).alias("country"), F.lit(1).alias("_overall")).agg(
        revenue, F.count_distinct("customer_id").alias("total_customers"), F.count_distinct("invoice").alias("_invoices")
    )
    figures = figures.unionByName(overall)
    kpi = figures.select(
        "country",
        "_overall",
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        safe_ratio(F.col("_revenue").cast("double"), F.col("_invoices")).alias("avg_order_value"),
    )

    ids = customers.filter(F.col("country").isNotNull()).select(
        "country", canonical_id("customer_id").alias("customer_id")
    ).distinct()
    seg_pairs = ids.join(segments.select("customer_id", "segment"), "customer_id")
    seg_country = _segment_counts(seg_pairs.groupBy("country", "segment").agg(F.count(F.lit(1)).alias("customers")), ["country"])
    seg_country = seg_country.withColumn("_overall", F.lit(0))
    seg_all = _segment_counts(
        segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers")).withColumn("country", F.lit(all_label)),
        ["country"],
    ).withColumn("_overall", F.lit(1))
    seg = seg_country.unionByName(seg_all)

    order = [F.col("revenue").desc_nulls_last(), F.col("stockcode").asc_nulls_last()]
    per_code = products.filter(F.col("country").isNotNull()).select("country", "stockcode", "revenue")
    first = per_code.withColumn("_rank", F.row_number().over(Window.partitionBy("country").orderBy(*order)))
    top_country = first.filter(F.col("_rank") == 1).select(
        "country", F.lit(0).alias("_overall"), F.col("stockcode").alias("top_stockcode")
    )
    overall_codes = products.groupBy("stockcode").agg(F.sum("revenue").alias("revenue"))
    top_all = overall_codes.orderBy(*order).limit(1).select(
        F.lit(all_label).alias("country"), F.lit(1).alias("_overall"), F.col("stockcode").alias("top_stockcode")
    )
    top = top_country.unionByName(top_all)

    out = kpi.join(seg, ["country", "_overall"], "left").join(top, ["country", "_overall"], "left")
    return out.select(
        "country",
        "total_revenue",
        "total_customers",
        "avg_order_value",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("champions", "loyal", "at_risk", "hibernating")],
        "top_stockcode",
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Per invoice: line count, exact revenue, customer, latest date, countries."""
    return (
        lines.filter(F.col("invoice").isNotNull())
        .groupBy("invoice")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            exact_sum("total_revenue").alias("revenue"),
            canonical_id(F.max("customer_id")).alias("customer_id"),
            F.max("invoice_date").alias("invoice_date"),
            F.count_distinct("country").alias("countries"),
        )
    )


def customers_multi_country(lines: DataFrame) -> DataFrame:
    """Customers whose lines carry two or more distinct countries."""
    return (
        lines.withColumn("customer_id", canonical_id("customer_id"))
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.array_sort(F.collect_set("country")).alias("countries"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter(F.size("countries") >= 2)
    )
