"""Market-basket jobs: baskets, frequent itemsets, association rules and
the rule export used for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import canonical_id, strip_text
from tillroll.operators import baskets as basket_ops
from tillroll.operators import mining as ops
from tillroll.operators.companions import bundles
from tillroll.operators.recommend import customer_offers, recommend_all_products, trimmed_rules
from tillroll.operators.rfm import rfm_segments
from tillroll.plans.cleaning import CLEAN_LINES_SQL
from tillroll.plans.common import clean_lines, store_root
from tillroll.plans.segments import RFM_SEGMENTS_SQL
from tillroll.session import reliable_checkpoint
from tillroll.sources.rules import load_rules_csv, rules_csv_frame
from tillroll.sources.tables import write_csv

DEFAULT_SUPPORT = 0.02
DEFAULT_LIFT = 1.0
DEFAULT_CONFIDENCE = 0.5

BASKETS_SQL = CLEAN_LINES_SQL + """
SELECT invoice, list_sort(list_distinct(list(description))) AS items
FROM clean WHERE invoice IS NOT NULL AND description IS NOT NULL GROUP BY invoice
"""

BASKET_ITEMS_SQL = CLEAN_LINES_SQL + """
SELECT DISTINCT invoice, description AS item
FROM clean WHERE invoice IS NOT NULL AND description IS NOT NULL
"""

# Level-wise enumeration (Apriori): the baskets holding each frequent set are
# extended by a larger frequent item of the same basket, and the new sets that
# enough baskets hold are kept, until none is left.
ITEMSETS_CTE = """
, pairs AS (
  SELECT DISTINCT invoice, description AS item
  FROM clean WHERE invoice IS NOT NULL AND description IS NOT NULL
)
, n AS (SELECT count(DISTINCT invoice)::DOUBLE AS n FROM pairs)
, known AS (
  SELECT invoice, item FROM pairs
  WHERE item IN (SELECT item FROM pairs GROUP BY item HAVING count(*) / (SELECT n FROM n) >= {support})
)
, held AS (
  SELECT [item] AS items, invoice FROM known
  UNION ALL
  SELECT items, invoice FROM (
    SELECT list_append(h.items, k.item) AS items, h.invoice, count(*) OVER (PARTITION BY list_append(h.items, k.item)) AS freq
    FROM held h JOIN known k ON k.invoice = h.invoice AND k.item > h.items[-1]
  ) WHERE freq / (SELECT n FROM n) >= {support}
)
, itemsets AS (
  SELECT items, count(*) AS freq, count(*) / (SELECT n FROM n) AS support FROM held GROUP BY items
)
"""


def itemsets_cte(support: float) -> str:
    """SQL common table expressions ending in ``itemsets`` (items, freq,
    support) for the given support, on top of the clean lines."""
    return CLEAN_LINES_SQL.replace("WITH", "WITH RECURSIVE", 1) + ITEMSETS_CTE.replace("{support}", repr(support))


FREQUENT_ITEMSETS_SQL = itemsets_cte(DEFAULT_SUPPORT) + "SELECT * FROM itemsets"

RULES_CTE = """
, splits AS (
  SELECT z.items, z.support, m AS mask FROM itemsets z,
         range(1, (1 << len(z.items)) - 1) t(m)
  WHERE len(z.items) >= 2
)
, rules AS (
  SELECT list_filter(s.items, lambda x, i: ((s.mask >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(s.items, lambda x, i: ((s.mask >> (i - 1)) & 1) = 0) AS consequents,
         s.support
  FROM splits s
)
, scored AS (
  SELECT r.antecedents, r.consequents, r.support,
         r.support / a.support AS confidence,
         r.support / a.support / c.support AS lift
  FROM rules r
  JOIN itemsets a ON a.items = r.antecedents
  JOIN itemsets c ON c.items = r.consequents
)
"""

ASSOCIATION_RULES_SQL = (
    itemsets_cte(DEFAULT_SUPPORT) + RULES_CTE + "SELECT * FROM scored"
)

BASKET_RULES_SQL = (
    itemsets_cte(DEFAULT_SUPPORT)
    + RULES_CTE
    + "SELECT * FROM scored WHERE lift >= 1 AND confidence > 0.5"
)

# Products joined by rules between two single ones, with the baskets that hold
# all of them or all but one.
PRODUCT_BUNDLES_SQL = (
    itemsets_cte(DEFAULT_SUPPORT)
    + RULES_CTE
    + """
, links AS (
  SELECT antecedents[1] AS a, consequents[1] AS b FROM scored
  WHERE lift >= 1 AND confidence > 0.5 AND len(antecedents) = 1 AND len(consequents) = 1
)
, reached AS (
  SELECT a, b FROM links UNION SELECT b, a FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) l ON r.b = l.a
)
, bundles AS (SELECT DISTINCT items FROM (SELECT list_sort(list(b)) AS items FROM reached GROUP BY a))
, met AS (
  SELECT items, invoice, count(*) AS n
  FROM (SELECT items, unnest(items) AS item FROM bundles) JOIN pairs USING (item) GROUP BY ALL
)
SELECT items, count(*) FILTER (n = len(items)) AS complete, count(*) FILTER (n = len(items) - 1) AS one_missing
FROM met GROUP BY items
"""
)

_STRIP = r"""regexp_replace({x}, '^[\s\v\p{{Z}}\x{{1c}}-\x{{1f}}\x{{85}}]+|[\s\v\p{{Z}}\x{{1c}}-\x{{1f}}\x{{85}}]+$', '', 'g')"""

# Mined rules written as ', '-joined text and parsed back the lossy way.
RULES_CSV_ROUNDTRIP_SQL = (
    itemsets_cte(DEFAULT_SUPPORT)
    + RULES_CTE
    + """
, kept AS (
  SELECT array_to_string(list_sort(antecedents), ', ') AS antecedents,
         array_to_string(list_sort(consequents), ', ') AS consequents,
         support, confidence, lift
  FROM scored WHERE lift >= 1 AND confidence > 0.5
)
SELECT antecedents, consequents, support, confidence, lift,
       list_filter(list_transform(string_split(antecedents, ','), lambda x: """
    + _STRIP.format(x="x")
    + """), lambda x: x <> '') AS antecedent_items,
       list_filter(list_transform(string_split(consequents, ','), lambda x: """
    + _STRIP.format(x="x")
    + """), lambda x: x <> '') AS consequent_items
FROM kept
"""
)

# Top ten products bought with every trimmed antecedent item of the mined rules.
BOUGHT_TOGETHER_SQL = (
    itemsets_cte(DEFAULT_SUPPORT)
    + RULES_CTE
    + """
, trimmed AS (
  SELECT list_transform(antecedents, lambda x: """
    + _STRIP.format(x="x")
    + """) AS a,
         list_transform(consequents, lambda x: """
    + _STRIP.format(x="x")
    + """) AS c,
         support, confidence, lift
  FROM scored WHERE lift >= 1 AND confidence > 0.5
)
, candidates AS (
  SELECT item, unnest(c) AS product, support, confidence, lift
  FROM (SELECT unnest(list_distinct(a)) AS item, c, support, confidence, lift FROM trimmed)
)
SELECT item, CAST(rank AS INTEGER) AS rank, product, best_support, best_confidence, best_lift FROM (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY best_lift DESC NULLS LAST,
                                        best_confidence DESC NULLS LAST, product) AS rank
  FROM (
    SELECT item, product, max(support) AS best_support, max(confidence) AS best_confidence,
           max(lift) AS best_lift
    FROM candidates GROUP BY item, product
  )
) WHERE rank <= 10
"""
)

BASKET_RULES_LOW_SUPPORT_SQL = (
    itemsets_cte(0.005)
    + RULES_CTE
    + "SELECT * FROM scored WHERE lift >= 1 AND confidence > 0.3"
)

# Rules as above within each country: itemsets need a share of 0.02 of the
# country's baskets, and ten of them.
COUNTRY_RULES_SQL = CLEAN_LINES_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, pairs AS (
  SELECT DISTINCT country, invoice, description AS item
  FROM clean WHERE country IS NOT NULL AND invoice IS NOT NULL AND description IS NOT NULL
)
, n AS (SELECT country, count(DISTINCT invoice)::DOUBLE AS n FROM pairs GROUP BY country)
, known AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY country, item) AS freq FROM pairs) JOIN n USING (country)
  WHERE freq / n >= 0.02 AND freq >= 10
)
, held AS (
  SELECT country, [item] AS items, invoice FROM known
  UNION ALL
  SELECT country, items, invoice FROM (
    SELECT k.country, list_append(h.items, k.item) AS items, k.invoice, k.n,
           count(*) OVER (PARTITION BY k.country, list_append(h.items, k.item)) AS freq
    FROM held h JOIN known k ON k.country = h.country AND k.invoice = h.invoice AND k.item > h.items[-1]
  ) WHERE freq / n >= 0.02 AND freq >= 10
)
, itemsets AS (
  SELECT country, items, count(*) / any_value(n) AS support FROM held JOIN n USING (country) GROUP BY country, items
)
, splits AS (
  SELECT country, support,
         list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequents
  FROM itemsets, range(1, (1 << len(items)) - 1) t(m) WHERE len(items) >= 2
)
SELECT s.country, s.antecedents, s.consequents, s.support,
       s.support / a.support AS confidence, s.support / a.support / c.support AS lift
FROM splits s
JOIN itemsets a ON a.country = s.country AND a.items = s.antecedents
JOIN itemsets c ON c.country = s.country AND c.items = s.consequents
WHERE s.support / a.support > 0.5 AND s.support / a.support / c.support >= 1
"""

# Top ten products per customer from the rules whose antecedents they bought.
CAMPAIGN_OFFERS_SQL = CLEAN_LINES_SQL + ", mined AS (" + BASKET_RULES_SQL + "), segments AS (" + RFM_SEGMENTS_SQL + r""")
, rules AS (
  SELECT list_transform(antecedents, lambda x: regexp_replace(x, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS antecedents,
         list_transform(consequents, lambda x: regexp_replace(x, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS consequents,
         confidence, lift
  FROM mined
)
, bought AS (
  SELECT TRY_CAST(trunc(customer_id) AS BIGINT)::VARCHAR AS customer_id,
         list(DISTINCT regexp_replace(description, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS items
  FROM clean WHERE description IS NOT NULL GROUP BY 1
)
, offers AS (
  SELECT customer_id, product, max(confidence) AS best_confidence, max(lift) AS best_lift
  FROM (SELECT customer_id, items, unnest(consequents) AS product, confidence, lift
        FROM bought JOIN rules ON list_has_all(items, antecedents))
  WHERE NOT list_contains(items, product) GROUP BY ALL
)
SELECT customer_id, segment, CAST(rank AS INTEGER) AS rank, product, best_confidence, best_lift
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY best_lift DESC, best_confidence DESC, product) AS rank FROM offers)
LEFT JOIN segments USING (customer_id) WHERE rank <= 10
"""


def require_baskets(found: bool) -> None:
    """Fail when there is nothing to mine."""
    if not found:
        raise ValueError("no clean lines with an invoice and a description: nothing to mine")


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket of distinct descriptions per clean invoice."""
    out = basket_ops.baskets(clean_lines(spark, data_dir))
    require_baskets(not out.isEmpty())
    return out


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (invoice, item) pairs of the clean lines."""
    return basket_ops.basket_items(clean_lines(spark, data_dir))


def mined_itemsets(lines: DataFrame, min_support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Itemsets in at least ``min_support`` of the baskets of ``lines``."""
    found = basket_ops.numbered_baskets(lines, min_support)
    return ops.frequent_itemsets(found.rows, min_support, found.total, names=found.names)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Itemsets in at least ``min_support`` of the baskets."""
    return mined_itemsets(clean_lines(spark, data_dir), min_support)


def frequent_itemsets_approx(spark: SparkSession, data_dir: str, min_support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Itemsets for callers that would accept estimates: mined from all baskets, so the supports are exact."""
    return mined_itemsets(clean_lines(spark, data_dir), min_support)


def association_rules(spark: SparkSession, data_dir: str, min_support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Every rule of the frequent itemsets, unfiltered."""
    return ops.association_rules(mined_itemsets(clean_lines(spark, data_dir), min_support))


def mined_rules(
    lines: DataFrame,
    min_support: float = DEFAULT_SUPPORT,
    min_lift: float = DEFAULT_LIFT,
    min_confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Filtered rules over the baskets of ``lines``; fails on empty input."""
    found = basket_ops.numbered_baskets(lines, min_support)
    require_baskets(found.total > 0)
    return ops.mine_rules(found.rows, min_support, min_lift, min_confidence, found.total, found.names)


def basket_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_SUPPORT,
    min_lift: float = DEFAULT_LIFT,
    min_confidence: float = DEFAULT_CONFIDENCE,
    store_dir: str | None = None,
) -> DataFrame:
    """Mine rules at the given thresholds and store them as CSV for the
    recommendation screens; returns the rules with item arrays."""
    # The rules are both stored and returned.
    rules = reliable_checkpoint(mined_rules(clean_lines(spark, data_dir), min_support, min_lift, min_confidence))
    write_csv(rules_csv_frame(rules), f"{store_root(spark, data_dir, store_dir)}/market_basket_rules")
    return rules


def basket_rules_low_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules at support 0.005 and confidence above 0.3, for rarer pairs."""
    return mined_rules(clean_lines(spark, data_dir), 0.005, 1.0, 0.3)


def basket_rules_by_country_min_count(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_SUPPORT, min_count: int = 10
) -> DataFrame:
    """Rules within each country's baskets, from itemsets that at least
    ``min_count`` of them hold, for the country screens."""
    baskets = reliable_checkpoint(basket_ops.baskets_within(clean_lines(spark, data_dir), "country"))
    return ops.mine_rules_within(baskets, "country", min_support, min_count, DEFAULT_LIFT, DEFAULT_CONFIDENCE)


def rules_csv_roundtrip(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the mined rules as CSV and read them back as the screens do."""
    rules = mined_rules(clean_lines(spark, data_dir))
    target = f"{store_root(spark, data_dir, store_dir)}/market_basket_rules"
    write_csv(rules_csv_frame(rules), target)
    return load_rules_csv(spark, target)


def bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` products bought with every antecedent item of the mined rules."""
    rules = trimmed_rules(mined_rules(clean_lines(spark, data_dir)))
    return recommend_all_products(rules, k)


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the mined rules tie together, and the baskets that hold a whole bundle or lack one item."""
    found = basket_ops.numbered_baskets(clean_lines(spark, data_dir), DEFAULT_SUPPORT)
    rules = ops.mine_rules(found.rows, DEFAULT_SUPPORT, DEFAULT_LIFT, DEFAULT_CONFIDENCE, found.total, found.names)
    return bundles(rules, found.rows, found.names)


def campaign_offers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` products to offer each customer, with their segment for targeting."""
    lines = clean_lines(spark, data_dir)
    named = lines.select(canonical_id("customer_id").alias("customer_id"), strip_text("description").alias("item")).dropna()
    rules = reliable_checkpoint(trimmed_rules(mined_rules(lines)))
    # Only products that rules name decide what is offered.
    products = rules.select(F.explode(F.concat("antecedent_items", "consequent_items")).alias("item")).distinct()
    named = named.join(F.broadcast(products), "item", "left_semi")
    purchases = reliable_checkpoint(named.groupBy("customer_id").agg(F.collect_set("item").alias("items")))
    segments = rfm_segments(lines).select("customer_id", "segment")
    return customer_offers(purchases, rules, k).join(segments, "customer_id", "left").select(
        "customer_id", "segment", "rank", "product", "best_confidence", "best_lift"
    )
