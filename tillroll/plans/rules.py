"""Jobs over the published rule sheet: loading, the product catalogue,
recommendations and the rule scatter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import parse_itemset
from tillroll.operators import recommend as ops
from tillroll.operators.baskets import baskets
from tillroll.plans.cleaning import CLEAN_LINES_SQL
from tillroll.plans.common import clean_lines
from tillroll.sources.rules import read_rule_sheet

RULE_SHEET = "rule_exports"

# Rule sheet with numbers coerced and both item lists parsed.
LOADED_RULES_SQL = r"""
WITH loaded AS (
  SELECT antecedents, consequents,
         CASE WHEN (try_cast(support AS DOUBLE))::VARCHAR IN ('nan', '-nan') THEN NULL
              ELSE try_cast(support AS DOUBLE) END AS support,
         CASE WHEN (try_cast(confidence AS DOUBLE))::VARCHAR IN ('nan', '-nan') THEN NULL
              ELSE try_cast(confidence AS DOUBLE) END AS confidence,
         CASE WHEN (try_cast(lift AS DOUBLE))::VARCHAR IN ('nan', '-nan') THEN NULL
              ELSE try_cast(lift AS DOUBLE) END AS lift,
         coalesce(list_filter(list_transform(string_split(antecedents, ','),
             lambda x: regexp_replace(x, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')),
             lambda x: x <> ''), []) AS antecedent_items,
         coalesce(list_filter(list_transform(string_split(consequents, ','),
             lambda x: regexp_replace(x, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')),
             lambda x: x <> ''), []) AS consequent_items
  FROM rule_exports
)
, products AS (
  SELECT DISTINCT product FROM (
    SELECT unnest(antecedent_items) AS product FROM loaded
    UNION ALL SELECT unnest(consequent_items) FROM loaded)
)
, picked AS (
  SELECT * FROM loaded WHERE list_contains(antecedent_items, (SELECT min(product) FROM products))
)
"""

LOAD_RULES_SQL = LOADED_RULES_SQL + "SELECT * FROM loaded"

RULE_PRODUCTS_SQL = LOADED_RULES_SQL + "SELECT product FROM products"

RULES_FOR_PRODUCT_SQL = LOADED_RULES_SQL + "SELECT * FROM picked"

RECOMMEND_SQL = LOADED_RULES_SQL + """
SELECT CAST(rank AS INTEGER) AS rank, product, best_support, best_confidence, best_lift FROM (
  SELECT *, row_number() OVER (ORDER BY best_lift DESC NULLS LAST,
                                        best_confidence DESC NULLS LAST, product) AS rank
  FROM (
    SELECT product, max(support) AS best_support, max(confidence) AS best_confidence,
           max(lift) AS best_lift
    FROM (SELECT unnest(consequent_items) AS product, support, confidence, lift FROM picked)
    GROUP BY product
  )
) WHERE rank <= 10
"""

RECOMMEND_ALL_SQL = LOADED_RULES_SQL + """
, pairs AS (
  SELECT item, unnest(consequent_items) AS product, support, confidence, lift
  FROM (SELECT unnest(list_distinct(antecedent_items)) AS item, consequent_items,
               support, confidence, lift FROM loaded)
)
SELECT item, CAST(rank AS INTEGER) AS rank, product, best_support, best_confidence, best_lift FROM (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY best_lift DESC NULLS LAST,
                                        best_confidence DESC NULLS LAST, product) AS rank
  FROM (
    SELECT item, product, max(support) AS best_support, max(confidence) AS best_confidence,
           max(lift) AS best_lift
    FROM pairs GROUP BY item, product
  )
) WHERE rank <= 10
"""

RULE_STRENGTH_SQL = LOADED_RULES_SQL + """
SELECT support, confidence, lift, greatest(coalesce(lift, 0), 0) * 3 AS weight,
       coalesce(antecedents, 'nan') || ' -> ' || coalesce(consequents, 'nan') AS label
FROM loaded
"""

PARSE_ITEMSETS_SQL = r"""
SELECT text,
       coalesce(list_filter(list_transform(string_split(text, ','),
           lambda x: regexp_replace(x, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')),
           lambda x: x <> ''), []) AS items
FROM (SELECT antecedents AS text FROM rule_exports UNION SELECT consequents FROM rule_exports)
WHERE text IS NOT NULL
"""

# Published rules with their support, confidence and lift in the clean baskets.
PUBLISHED_RULES_CHECK_SQL = CLEAN_LINES_SQL + ", loaded AS (" + LOAD_RULES_SQL + r""")
, baskets AS (
  SELECT invoice, flatten(list(list_transform(string_split(description, ','),
           lambda x: regexp_replace(x, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')))) AS items
  FROM clean WHERE invoice IS NOT NULL AND description IS NOT NULL GROUP BY invoice
)
, sides AS (
  SELECT DISTINCT unnest([antecedent_items, consequent_items, list_concat(antecedent_items, consequent_items)]) AS side FROM loaded
)
, shares AS (
  SELECT side, count(invoice) / (SELECT count(*) FROM baskets) AS share
  FROM sides LEFT JOIN baskets ON list_has_all(items, side) GROUP BY side
)
, measured AS (
  SELECT l.*, len(antecedent_items) > 0 AND len(consequent_items) > 0 AS filled, a.share AS a, c.share AS c, b.share AS b
  FROM loaded l
  JOIN shares a ON a.side = antecedent_items
  JOIN shares c ON c.side = consequent_items
  JOIN shares b ON b.side = list_concat(antecedent_items, consequent_items)
)
SELECT antecedent_items, consequent_items, support, confidence, lift,
       CASE WHEN filled THEN b END AS current_support,
       CASE WHEN filled THEN b / nullif(a, 0) END AS current_confidence,
       CASE WHEN filled THEN b / nullif(a, 0) / nullif(c, 0) END AS current_lift
FROM measured
"""


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rule_sheet(spark, f"{data_dir.rstrip('/')}/{RULE_SHEET}.parquet")


def first_product(rules: DataFrame):
    """The smallest catalogue name in code-point order, as a scalar column."""
    return ops.rule_products(rules).select(F.min("product")).scalar()


def load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published rule sheet with numbers and item lists parsed."""
    return _rules(spark, data_dir)


def parse_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct item-list text of the rule sheet and its parsed items."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/{RULE_SHEET}.parquet")
    return ops.itemset_texts(table).select("text", parse_itemset("text").alias("items"))


def rule_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product catalogue of the recommendation screen."""
    return ops.rule_products(_rules(spark, data_dir))


def rules_for_product(spark: SparkSession, data_dir: str, product: str | None = None) -> DataFrame:
    """Rules whose antecedent holds ``product`` (default: first catalogue name)."""
    rules = _rules(spark, data_dir)
    return ops.rules_for_product(rules, product if product is not None else first_product(rules))


def recommend(spark: SparkSession, data_dir: str, product: str | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` products bought with ``product`` (default: first catalogue name)."""
    rules = _rules(spark, data_dir)
    return ops.recommend(rules, product if product is not None else first_product(rules), k)


def recommend_all(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` recommendations of every catalogue product."""
    return ops.recommend_all_products(_rules(spark, data_dir), k)


def rule_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, confidence, lift, marker weight and label of every rule."""
    return ops.rule_strength(_rules(spark, data_dir))


def published_rules_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rules beside their current metrics, to find those that sales no longer support."""
    return ops.check_rules(_rules(spark, data_dir), baskets(clean_lines(spark, data_dir)))
