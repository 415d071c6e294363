"""Cleaning jobs over a data folder holding the two yearly sheets.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that the
batch flow stores also write their output as a committed table. The SQL
constants state the same results in DuckDB's dialect over the sheet tables,
and the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import canonical_id, parse_local_time
from tillroll.operators import cleaning as ops
from tillroll.plans.common import clean_lines, raw_lines, store_root
from tillroll.sources.tables import read_table, write_table

# Raw lines of both sheets, by column name.
RAW_LINES_SQL = """
WITH raw AS (
  SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country
  FROM sheet_2009_2010
  UNION ALL
  SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country
  FROM sheet_2010_2011
)
"""

# Clean lines: customer, not cancelled, positive, parsed date, exact revenue.
CLEAN_LINES_SQL = RAW_LINES_SQL + """
, clean AS (
  SELECT invoice, stockcode, description, quantity,
         CASE WHEN regexp_full_match(invoicedate,
                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(invoicedate, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
         price, customer_id, country,
         coalesce(CAST(CAST(quantity AS DECIMAL(20,0)) * TRY_CAST(price AS DECIMAL(18,4)) AS DOUBLE),
                  quantity * price) AS total_revenue
  FROM raw
  WHERE customer_id IS NOT NULL AND NOT (customer_id)::VARCHAR IN ('nan', '-nan')
    AND NOT coalesce(starts_with(invoice, 'C'), false)
    AND quantity > 0 AND price > 0 AND NOT (price)::VARCHAR IN ('nan', '-nan')
)
"""

CLEAN_TRANSACTIONS_SQL = CLEAN_LINES_SQL + "SELECT * FROM clean"

DROP_ANONYMOUS_SQL = RAW_LINES_SQL + """
SELECT * FROM raw WHERE customer_id IS NOT NULL AND NOT (customer_id)::VARCHAR IN ('nan', '-nan')
"""

DROP_CANCELLATIONS_SQL = RAW_LINES_SQL + """
SELECT * FROM raw WHERE NOT coalesce(starts_with(invoice, 'C'), false)
"""

KEEP_POSITIVE_SQL = RAW_LINES_SQL + """
SELECT * FROM raw WHERE quantity > 0 AND price > 0 AND NOT (price)::VARCHAR IN ('nan', '-nan')
"""

WITH_REVENUE_SQL = RAW_LINES_SQL + """
SELECT * EXCLUDE (p), coalesce(CAST(CAST(quantity AS DECIMAL(20,0)) * TRY_CAST(p AS DECIMAL(18,4)) AS DOUBLE), quantity * p)
         AS total_revenue
FROM (SELECT *, CASE WHEN (price)::VARCHAR IN ('nan', '-nan') THEN NULL ELSE price END AS p FROM raw)
"""

PARSE_TIMESTAMPS_SQL = RAW_LINES_SQL + """
SELECT DISTINCT invoicedate AS raw_text,
       CASE WHEN regexp_full_match(invoicedate,
              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(invoicedate, '%Y-%m-%d %H:%M:%S') END AS invoice_date
FROM raw WHERE invoicedate IS NOT NULL
"""

CANONICAL_IDS_SQL = RAW_LINES_SQL + """
SELECT DISTINCT customer_id, TRY_CAST(trunc(customer_id) AS BIGINT)::VARCHAR AS customer_id_text
FROM raw WHERE customer_id IS NOT NULL AND NOT (customer_id)::VARCHAR IN ('nan', '-nan')
"""

CLEANING_REJECTS_SQL = RAW_LINES_SQL + """
SELECT * FROM (
  SELECT *, CASE
      WHEN customer_id IS NULL OR (customer_id)::VARCHAR IN ('nan', '-nan') THEN 'no_customer'
      WHEN coalesce(starts_with(invoice, 'C'), false) THEN 'cancelled'
      WHEN NOT coalesce(quantity > 0 AND price > 0 AND NOT (price)::VARCHAR IN ('nan', '-nan'), false) THEN 'non_positive'
    END AS reason
  FROM raw
) WHERE reason IS NOT NULL
"""

PREVIEW_CLEAN_SQL = CLEAN_LINES_SQL + """
SELECT * FROM clean
ORDER BY invoice_date ASC NULLS LAST, invoice ASC NULLS LAST, stockcode ASC NULLS LAST,
         description ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST,
         customer_id ASC NULLS LAST, country ASC NULLS LAST, total_revenue ASC NULLS LAST
LIMIT 5
"""


def clean_transactions(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Clean both sheets, store the clean table (replacing earlier contents)
    and return it as stored."""
    target = f"{store_root(spark, data_dir, store_dir)}/clean_data"
    write_table(clean_lines(spark, data_dir), target)
    return read_table(spark, target)


def drop_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that name a customer."""
    return ops.drop_anonymous(raw_lines(spark, data_dir))


def drop_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that are not cancellations."""
    return ops.drop_cancellations(raw_lines(spark, data_dir))


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with positive quantity and price."""
    return ops.keep_positive(raw_lines(spark, data_dir))


def with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its exact revenue."""
    return ops.with_revenue(raw_lines(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text of both sheets and the timestamp it parses to."""
    texts = raw_lines(spark, data_dir).select(F.col("invoicedate").alias("raw_text"))
    texts = texts.filter(F.col("raw_text").isNotNull()).distinct()
    return texts.select("raw_text", parse_local_time("raw_text").alias("invoice_date"))


def canonical_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct customer number and its canonical text id."""
    ids = raw_lines(spark, data_dir).select("customer_id")
    ids = ids.filter(ops.has_customer()).distinct()
    return ids.select("customer_id", canonical_id("customer_id").alias("customer_id_text"))


def cleaning_rejects(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the lines cleaning drops, with their reason, as a quarantine
    table and return it as stored."""
    target = f"{store_root(spark, data_dir, store_dir)}/quarantine"
    write_table(ops.cleaning_rejects(raw_lines(spark, data_dir)), target)
    return read_table(spark, target)


def preview_clean(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean lines in a stable order: date, invoice, code,
    description, quantity and price, then the remaining columns, so the
    preview is the same however the lines are partitioned."""
    order = [
        F.col(c).asc_nulls_last()
        for c in (
            "invoice_date",
            "invoice",
            "stockcode",
            "description",
            "quantity",
            "price",
            "customer_id",
            "country",
            "total_revenue",
        )
    ]
    return clean_lines(spark, data_dir).orderBy(*order).limit(n)
