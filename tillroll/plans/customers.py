"""Jobs that follow customers over time: returns, churn, activity, next purchases and offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import money, strip_text
from tillroll.operators import activity, churn, returns
from tillroll.operators.companions import companions
from tillroll.operators.rfm import dated_customer_lines
from tillroll.plans.cleaning import CLEAN_LINES_SQL
from tillroll.plans.common import clean_lines, raw_lines, store_root
from tillroll.session import reliable_checkpoint
from tillroll.sources.tables import read_table, write_table

_DATED_SQL = CLEAN_LINES_SQL + """
, dated AS (
  SELECT *, TRY_CAST(trunc(customer_id) AS BIGINT)::VARCHAR AS customer, invoice_date::DATE AS day
  FROM clean WHERE invoice_date IS NOT NULL
)
"""

# Lines per country and day against the same weekday of the eight weeks before.
UNUSUAL_SALES_DAYS_SQL = _DATED_SQL + """
, counts AS (SELECT country, day, count(*) AS lines FROM dated WHERE country IS NOT NULL GROUP BY ALL)
, days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counts)
, grid AS (
  SELECT c.country, d.day, coalesce(n.lines, 0) AS lines
  FROM (SELECT DISTINCT country FROM counts) c CROSS JOIN days d
  LEFT JOIN counts n ON n.country = c.country AND n.day = d.day
)
, past AS (
  SELECT a.country, a.day, any_value(a.lines) AS lines, list(b.lines) AS before, median(b.lines) AS usual_lines
  FROM grid a JOIN grid b ON a.country = b.country AND date_diff('day', b.day, a.day) IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY a.country, a.day HAVING count(*) = 8
)
, judged AS (
  SELECT country, day, lines, usual_lines, (SELECT median(abs(x - usual_lines)) FROM (SELECT unnest(before) AS x)) AS spread FROM past
)
SELECT * FROM judged WHERE spread > 0 AND abs(lines - usual_lines) > 7 * spread
"""

# Pairs of products on an invoice and on the customer's next one.
NEXT_PURCHASES_SQL = _DATED_SQL + """
, items AS (
  SELECT customer, invoice, trim(description) AS product, max(invoice_date) AS bought
  FROM dated WHERE invoice IS NOT NULL AND trim(description) != '' GROUP BY ALL
)
, visits AS (SELECT customer, invoice, max(bought) AS bought FROM items GROUP BY ALL)
, steps AS (
  SELECT * FROM (SELECT customer, invoice, lead(invoice) OVER (PARTITION BY customer ORDER BY bought, invoice) AS following FROM visits)
  WHERE following IS NOT NULL
)
, total AS (SELECT count(*) AS steps FROM steps)
, a AS (SELECT s.*, product FROM steps s JOIN items i ON i.customer = s.customer AND i.invoice = s.invoice)
, b AS (SELECT s.customer, s.invoice, product AS next_product FROM steps s JOIN items i ON i.customer = s.customer AND i.invoice = s.following)
, na AS (SELECT product, count(*) AS n FROM a GROUP BY 1)
, nb AS (SELECT next_product, count(*) AS n FROM b GROUP BY 1)
, pairs AS (
  SELECT product, next_product, count(*) AS n FROM a JOIN b ON a.customer = b.customer AND a.invoice = b.invoice
  GROUP BY ALL HAVING count(*) * 50 >= (SELECT steps FROM total)
)
SELECT product, next_product, p.n / steps AS support, p.n / na.n AS confidence, p.n * steps / (na.n * nb.n) AS lift
FROM pairs p JOIN na USING (product) JOIN nb USING (next_product) CROSS JOIN total
WHERE p.n * steps >= na.n * nb.n
"""


def net_transactions(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Clean lines net of returned units, stored as a table.

    Returned units that match no purchase are stored beside it, as
    ``unmatched_returns``.
    """
    root = store_root(spark, data_dir, store_dir)
    lines = clean_lines(spark, data_dir)
    matches = reliable_checkpoint(returns.matched_returns(lines, returns.returned_lines(raw_lines(spark, data_dir))))
    unmatched = matches.select(*returns.KEYS, "invoice_date", (F.col("returned") - F.col("matched")).alias("units")).filter("units > 0")
    write_table(unmatched, f"{root}/unmatched_returns")
    write_table(returns.net_of_returns(lines.drop("total_revenue"), matches), f"{root}/net_transactions")
    columns = "invoice stockcode description quantity invoice_date price customer_id country returned_quantity net_revenue".split()
    return read_table(spark, f"{root}/net_transactions").select(*columns)


def _purchases(spark: SparkSession, data_dir: str, days: int) -> tuple[DataFrame, Column, Column]:
    """Revenue per customer and time of purchase, the time of the latest purchase, and the time ``days`` before it."""
    dated = dated_customer_lines(clean_lines(spark, data_dir))
    purchases = dated.groupBy("customer_id", F.col("invoice_date").alias("day")).agg(F.sum(money("total_revenue")).alias("revenue"))
    purchases = reliable_checkpoint(purchases)
    now = F.lit(purchases.agg(F.max("day")).first()[0]).cast("timestamp_ntz")
    return purchases, now, now - F.expr(f"INTERVAL '{days * 24}' HOUR")


def churn_scores(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Chance of every customer to buy nothing in the next ``days``, now and one period ago.

    The earlier scores come with what happened since, as a backtest.
    """
    purchases, now, earlier = _purchases(spark, data_dir, days)
    before = churn.with_outcome(churn.churn_probability(purchases, earlier, days), purchases, earlier, days)
    after = churn.churn_probability(purchases, now, days).withColumn("churned", F.lit(None).cast("boolean"))
    columns = ["as_of", "customer_id", "churned", "churn_probability"]
    return before.withColumn("as_of", earlier).select(*columns).unionByName(after.withColumn("as_of", now).select(*columns))


def customer_value(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """What every customer will spend in the next ``days``, now and one period ago.

    The earlier estimates come with what was spent since, as a backtest.
    """
    purchases, now, earlier = _purchases(spark, data_dir, days)
    spent = churn.purchases_after(purchases, earlier, days).groupBy("customer_id").agg(F.sum("revenue").cast("double").alias("spent"))
    before = churn.expected_revenue(purchases, earlier, days).join(spent, "customer_id", "left")
    before = before.withColumn("later_revenue", F.coalesce("spent", F.lit(0.0))).withColumn("as_of", earlier)
    after = churn.expected_revenue(purchases, now, days).withColumn("later_revenue", F.lit(None).cast("double")).withColumn("as_of", now)
    columns = ["as_of", "customer_id", "later_revenue", "expected_revenue"]
    return before.select(*columns).unionByName(after.select(*columns))


def active_customers(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Distinct customers of the last 7, 30 and 90 days, for every day, from stored daily summaries."""
    path = f"{store_root(spark, data_dir, store_dir)}/daily_customers"
    write_table(activity.daily_customers(clean_lines(spark, data_dir)), path)
    return activity.active_customers(read_table(spark, path))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a country's sales are missing, doubled or otherwise far from usual."""
    return activity.unusual_days(clean_lines(spark, data_dir))


def next_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers buy on the invoice after the one with a given product."""
    return activity.next_purchases(clean_lines(spark, data_dir))


def recommend_any_product(spark: SparkSession, data_dir: str, days: int = 90, k: int = 10) -> DataFrame:
    """The ``k`` products to offer with every product sold, now and ``days`` ago.

    The earlier offers are learned from the lines up to then only, so that
    later baskets can judge them.
    """
    lines = dated_customer_lines(clean_lines(spark, data_dir))
    sold = lines.select("invoice", strip_text("description").alias("item"), "invoice_date")
    # Blank items stay until the latest time is known, so that the lines are read once.
    sold = sold.groupBy("invoice", "item").agg(F.min("invoice_date").alias("since"), F.max("invoice_date").alias("until"))
    sold = reliable_checkpoint(sold)
    now = F.lit(sold.agg(F.max("until")).first()[0]).cast("timestamp_ntz")
    sold = sold.filter("item != ''")
    times = (now - F.expr(f"INTERVAL '{days * 24}' HOUR"), now)
    earlier, latest = (companions(sold.filter(F.col("since") <= time), k).withColumn("as_of", time) for time in times)
    return earlier.unionByName(latest).select("as_of", "item", "rank", "product", "score")
