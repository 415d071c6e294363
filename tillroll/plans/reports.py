"""Country report jobs: headline figures, top products, customers and
segment mix, as the report screens show them for one country or all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import count_text, pounds_text
from tillroll.operators import reports as ops
from tillroll.plans.cleaning import CLEAN_LINES_SQL
from tillroll.plans.common import DEFAULT_COUNTRY, clean_lines
from tillroll.plans.segments import segments_for

COUNTRIES_SQL = CLEAN_LINES_SQL + "SELECT DISTINCT country FROM clean WHERE country IS NOT NULL"

_KPI_SELECT = """
SELECT coalesce(CAST(sum(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE), 0) AS total_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
       coalesce(CAST(sum(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE)
                / nullif(count(DISTINCT invoice), 0), 0) AS avg_order_value
"""

KPIS_ALL_SQL = CLEAN_LINES_SQL + _KPI_SELECT + "FROM clean"

KPIS_COUNTRY_SQL = CLEAN_LINES_SQL + _KPI_SELECT + "FROM clean WHERE country = 'Germany'"

KPIS_BY_COUNTRY_SQL = CLEAN_LINES_SQL + """
SELECT country,
       CAST(sum(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE) AS total_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
       coalesce(CAST(sum(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE)
                / nullif(count(DISTINCT invoice), 0), 0) AS avg_order_value
FROM clean WHERE country IS NOT NULL GROUP BY country
"""

KPIS_FORMATTED_SQL = CLEAN_LINES_SQL + """
, figures AS (
  SELECT country,
         CAST(sum(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE) AS revenue,
         count(DISTINCT customer_id) AS customers,
         coalesce(CAST(sum(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE)
                  / nullif(count(DISTINCT invoice), 0), 0) AS aov
  FROM clean WHERE country IS NOT NULL GROUP BY country
  UNION ALL
  SELECT 'All',
         coalesce(CAST(sum(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE), 0),
         count(DISTINCT customer_id),
         coalesce(CAST(sum(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE)
                  / nullif(count(DISTINCT invoice), 0), 0)
  FROM clean
)
SELECT country, '£' || format('{:,.2f}', revenue) AS revenue_text,
       format('{:,}', customers) AS customers_text,
       '£' || format('{:,.2f}', aov) AS aov_text
FROM figures
"""

PRODUCT_REVENUE_SQL = CLEAN_LINES_SQL + """
SELECT stockcode, max(description) AS description,
       CAST(sum(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE) AS revenue
FROM clean GROUP BY stockcode
"""

TOP_PRODUCTS_SQL = PRODUCT_REVENUE_SQL.replace("GROUP BY stockcode", """GROUP BY stockcode
ORDER BY revenue DESC NULLS LAST, stockcode ASC NULLS LAST LIMIT 10""")

TOP_PRODUCTS_COUNTRY_SQL = TOP_PRODUCTS_SQL.replace(
    "FROM clean GROUP BY", "FROM clean WHERE country = 'Germany' GROUP BY"
)

TOP_PRODUCTS_BY_COUNTRY_SQL = CLEAN_LINES_SQL + """
SELECT country, CAST(rank AS INTEGER) AS rank, stockcode, description, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY country
                               ORDER BY revenue DESC NULLS LAST, stockcode ASC NULLS LAST) AS rank
  FROM (
    SELECT country, stockcode, max(description) AS description,
           CAST(sum(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE) AS revenue
    FROM clean WHERE country IS NOT NULL GROUP BY country, stockcode
  )
) WHERE rank <= 10
"""

COUNTRY_CUSTOMERS_SQL = CLEAN_LINES_SQL + """
SELECT DISTINCT TRY_CAST(trunc(customer_id) AS BIGINT)::VARCHAR AS customer_id
FROM clean WHERE country = 'Germany'
"""

INVOICE_TOTALS_SQL = CLEAN_LINES_SQL + """
SELECT invoice, count(*) AS lines,
       CAST(sum(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE) AS revenue,
       TRY_CAST(trunc(max(customer_id)) AS BIGINT)::VARCHAR AS customer_id,
       max(invoice_date) AS invoice_date,
       count(DISTINCT country) AS countries
FROM clean WHERE invoice IS NOT NULL GROUP BY invoice
"""

CUSTOMERS_MULTI_COUNTRY_SQL = CLEAN_LINES_SQL + """
SELECT TRY_CAST(trunc(customer_id) AS BIGINT)::VARCHAR AS customer_id,
       list_sort(list_distinct(list(country))) AS countries,
       count(*) AS lines
FROM clean GROUP BY 1
HAVING count(DISTINCT country) >= 2
"""


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with clean sales."""
    return ops.countries(clean_lines(spark, data_dir))


def kpis_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over all clean sales."""
    return ops.kpis(clean_lines(spark, data_dir))


def kpis_country(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Headline figures of one country; zeros for a country with no sales."""
    return ops.kpis(clean_lines(spark, data_dir), country)


def kpis_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every country at once."""
    return ops.kpis_by_country(clean_lines(spark, data_dir))


def kpis_by_country_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Headline figures of every country with sketched distinct counts."""
    return ops.kpis_by_country(clean_lines(spark, data_dir), approx_rsd=rsd)


def kpis_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures as report text, per country and for 'All'."""
    lines = clean_lines(spark, data_dir)
    figures = ops.kpis_by_country(lines).unionByName(
        ops.kpis(lines).select(F.lit("All").alias("country"), "*")
    )
    return _as_text(figures)


def kpis_formatted_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over all clean sales as report text, for the report header."""
    return _as_text(ops.kpis(clean_lines(spark, data_dir)).select(F.lit("All").alias("country"), "*"))


def _as_text(figures: DataFrame) -> DataFrame:
    return figures.select(
        "country",
        pounds_text("total_revenue").alias("revenue_text"),
        count_text("total_customers").alias("customers_text"),
        pounds_text("avg_order_value").alias("aov_text"),
    )


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and label of every stock code."""
    return ops.product_revenue(clean_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Top stock codes by revenue over all clean sales."""
    return ops.top_products(clean_lines(spark, data_dir), None, limit)


def top_products_country(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY, limit: int = 10
) -> DataFrame:
    """Top stock codes by revenue in one country."""
    return ops.top_products(clean_lines(spark, data_dir), country, limit)


def top_products_by_country(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Top stock codes of every country, ranked."""
    return ops.top_products_by_country(clean_lines(spark, data_dir), limit)


def country_customers(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Canonical ids of the customers who bought in one country."""
    return ops.country_customers(clean_lines(spark, data_dir), country)


def segments_in_country(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Global segment rows of one country's customers."""
    lines = clean_lines(spark, data_dir)
    return ops.segments_in_country(segments_for(lines), lines, country)


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share per segment over the whole customer base."""
    return ops.segment_mix(segments_for(clean_lines(spark, data_dir)))


def segment_mix_country(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Segment mix among one country's customers."""
    lines = clean_lines(spark, data_dir)
    return ops.segment_mix(ops.segments_in_country(segments_for(lines), lines, country))


def segment_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment mix of every country at once."""
    lines = clean_lines(spark, data_dir)
    return ops.segment_mix_by_country(segments_for(lines), lines)


def country_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per country and one for all sales."""
    lines = clean_lines(spark, data_dir)
    return ops.country_overview(lines, segments_for(lines))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and size of every clean invoice."""
    return ops.invoice_totals(clean_lines(spark, data_dir))


def customers_multi_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought under more than one country."""
    return ops.customers_multi_country(clean_lines(spark, data_dir))
