"""Customer segmentation jobs: RFM metrics, ranks, scores and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import canonical_id
from tillroll.operators import rfm as ops
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans.cleaning import CLEAN_LINES_SQL
from tillroll.plans.common import clean_lines, store_root
from tillroll.session import reliable_checkpoint
from tillroll.sources.sheets import SHEET_TABLES, read_sheets
from tillroll.sources.tables import read_csv, write_csv

# Segment table as stored in CSV; ids are read as text and made canonical.
SEGMENTS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("recency_days", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("segment", T.StringType()),
    ]
)

# Per-customer metrics, exact ranks with id tie-break, scores and segments.
RFM_SQL = CLEAN_LINES_SQL + """
, dated AS (
  SELECT TRY_CAST(trunc(customer_id) AS BIGINT)::VARCHAR AS customer_id, invoice, invoice_date,
         total_revenue
  FROM clean WHERE invoice_date IS NOT NULL
)
, metrics AS (
  SELECT customer_id,
         CAST((epoch_us((SELECT max(invoice_date) FROM dated)) - epoch_us(max(invoice_date)))
              // 86400000000 AS BIGINT) AS recency_days,
         count(DISTINCT invoice) AS frequency,
         sum(CAST(total_revenue AS DECIMAL(38,4))) AS m_exact
  FROM dated GROUP BY customer_id
)
, ranks AS (
  SELECT *,
         row_number() OVER (ORDER BY recency_days, customer_id) AS r_rank,
         row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
         row_number() OVER (ORDER BY m_exact, customer_id) AS m_rank,
         count(*) OVER () AS n
  FROM metrics
)
, scores AS (
  SELECT customer_id, recency_days, frequency, CAST(m_exact AS DOUBLE) AS monetary,
         r_rank, f_rank, m_rank, n,
         CAST(6 - CASE WHEN n <= 1 THEN 1
                       ELSE greatest(1, (5 * (r_rank - 1) + n - 2) // (n - 1)) END AS INTEGER)
           AS r_score,
         CAST(CASE WHEN n <= 1 THEN 1
                   ELSE greatest(1, (5 * (f_rank - 1) + n - 2) // (n - 1)) END AS INTEGER)
           AS f_score,
         CAST(CASE WHEN n <= 1 THEN 1
                   ELSE greatest(1, (5 * (m_rank - 1) + n - 2) // (n - 1)) END AS INTEGER)
           AS m_score
  FROM ranks
)
, segments AS (
  SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
         CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
              WHEN r_score >= 4 THEN 'Loyal'
              WHEN f_score >= 4 THEN 'At Risk'
              ELSE 'Hibernating' END AS segment
  FROM scores
)
"""

# Per-customer purchase metrics over both sheets, as kept by the merge and
# streaming jobs.
CUSTOMER_ACTIVITY_SQL = CLEAN_LINES_SQL + """
SELECT TRY_CAST(trunc(customer_id) AS BIGINT)::VARCHAR AS customer_id,
       max(invoice_date) AS last_purchase,
       count(DISTINCT invoice) AS frequency,
       CAST(sum(CAST(total_revenue AS DECIMAL(38,4))) AS DOUBLE) AS monetary
FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1
"""

RFM_ANCHOR_SQL = CLEAN_LINES_SQL + """
SELECT max(invoice_date) AS anchor FROM clean WHERE invoice_date IS NOT NULL
"""

RFM_METRICS_SQL = RFM_SQL + "SELECT customer_id, recency_days, frequency, CAST(m_exact AS DOUBLE) AS monetary FROM metrics"

RFM_RANKS_SQL = RFM_SQL + "SELECT customer_id, r_rank, f_rank, m_rank, n FROM ranks"

RFM_SCORES_SQL = RFM_SQL + """
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score FROM scores
"""

RFM_SEGMENTS_SQL = RFM_SQL + "SELECT * FROM segments"

SEGMENT_MIX_SQL = RFM_SQL + """
SELECT segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM segments GROUP BY segment
"""

_COUNTRY_IDS = """
, in_country AS (
  SELECT DISTINCT country, TRY_CAST(trunc(customer_id) AS BIGINT)::VARCHAR AS customer_id
  FROM clean WHERE country IS NOT NULL
)
"""

SEGMENTS_IN_COUNTRY_SQL = RFM_SQL + _COUNTRY_IDS + """
SELECT s.* FROM segments s
WHERE s.customer_id IN (SELECT customer_id FROM in_country WHERE country = 'Germany')
"""

SEGMENT_MIX_COUNTRY_SQL = RFM_SQL + _COUNTRY_IDS + """
SELECT segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM segments
WHERE customer_id IN (SELECT customer_id FROM in_country WHERE country = 'Germany')
GROUP BY segment
"""

SEGMENT_MIX_BY_COUNTRY_SQL = RFM_SQL + _COUNTRY_IDS + """
SELECT c.country, s.segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY c.country) AS share
FROM in_country c JOIN segments s ON s.customer_id = c.customer_id
GROUP BY c.country, s.segment
"""

# Customers by the month of their first purchase, followed over later months.
COHORT_RETENTION_SQL = CLEAN_LINES_SQL + """
, months AS (
  SELECT TRY_CAST(trunc(customer_id) AS BIGINT)::VARCHAR AS customer_id, date_trunc('month', invoice_date)::DATE AS month,
         sum(CAST(total_revenue AS DECIMAL(38,4))) AS revenue
  FROM clean WHERE invoice_date IS NOT NULL GROUP BY ALL
)
, cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months)
, sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS customers,
       count(*) / any_value(size) AS retention, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""


def segments_for(lines: DataFrame) -> DataFrame:
    """Segments of the customers in the given clean lines."""
    return ops.rfm_segments(lines)


def rfm_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest dated clean purchase."""
    return ops.anchor(clean_lines(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return ops.rfm_metrics(clean_lines(spark, data_dir))


def rfm_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ascending rank of every customer by each metric."""
    ranked = ops.rfm_ranks(ops.rfm_metrics(clean_lines(spark, data_dir), keep_exact=True))
    return ranked.select("customer_id", "r_rank", "f_rank", "m_rank", F.col("n").cast("bigint"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores of every customer."""
    return ops.rfm_scores(clean_lines(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Segment every customer and store the table as CSV in export order."""
    target = f"{store_root(spark, data_dir, store_dir)}/customer_segments"
    segments = ops.rfm_segments(clean_lines(spark, data_dir))
    write_csv(ops.order_segments(segments), target)
    return load_segments(spark, target)


def load_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored segments CSV; ids become canonical text ('13085.0' -> '13085').

    A missing table reads as an empty one.
    """
    table = read_csv(spark, path, SEGMENTS_CSV_SCHEMA, missing_ok=True)
    if table is None:
        return spark.createDataFrame([], SEGMENTS_CSV_SCHEMA)
    return table.withColumn("customer_id", canonical_id(F.col("customer_id").try_cast("double")))


def segments_csv_roundtrip(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the segments as CSV and load them back as the reports do."""
    return rfm_segments(spark, data_dir, store_dir)


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores from approximate rank boundaries, with no global sort."""
    return ops.rfm_scores_approx(reliable_checkpoint(ops.rfm_metrics(clean_lines(spark, data_dir))))


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose segment changed from the first sheet to both, to win back or reward.

    Each segmentation has its own anchor and ranks. Customers without lines in
    the first sheet have no earlier segment and are left out.
    """
    earlier = clean_transactions(read_sheets(spark, data_dir, tag="sheet").filter(F.col("sheet") == SHEET_TABLES[0]))
    before = ops.rfm_segments(earlier).select("customer_id", F.col("segment").alias("earlier_segment"))
    after = ops.rfm_segments(clean_lines(spark, data_dir)).select("customer_id", F.col("segment").alias("later_segment"))
    return before.join(after, "customer_id").filter("earlier_segment != later_segment")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers still buy in later months, and for how much."""
    return ops.cohort_retention(clean_lines(spark, data_dir))
