"""'Bought together' recommendations from association rules.

A rule matches a product when the product is any member of its antecedent.
Each consequent item of the matching rules is a candidate; its best support,
confidence and lift are maxima taken independently over those rules. For
every product at once, the rules are exploded to (product, candidate) pairs
and aggregated; the top-k window then runs over aggregated pairs, bounded by
the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import lift_weight, parse_itemset, rule_label, strip_text
from tillroll.operators.baskets import holding
from tillroll.operators.mining import set_counts
from tillroll.session import reliable_checkpoint

RECOMMEND_COLUMNS = ("product", "best_support", "best_confidence", "best_lift")


def _rank_order():
    return [
        F.col("best_lift").desc_nulls_last(),
        F.col("best_confidence").desc_nulls_last(),
        F.col("product").asc(),
    ]


def rule_products(rules: DataFrame) -> DataFrame:
    """Distinct product names of both sides of loaded rules, ascending."""
    both = F.concat(F.col("antecedent_items"), F.col("consequent_items"))
    return rules.select(F.explode(both).alias("product")).distinct().orderBy("product")


def rules_for_product(rules: DataFrame, product) -> DataFrame:
    """Loaded rules whose antecedent items contain ``product`` (a value or a
    Column)."""
    value = product if not isinstance(product, str) else F.lit(product)
    return rules.filter(F.array_contains("antecedent_items", value))


def recommend(rules: DataFrame, product, k: int = 10) -> DataFrame:
    """Top ``k`` candidates bought with ``product``, ranked by best lift, then
    best confidence, then name."""
    value = product if not isinstance(product, str) else F.lit(product)
    every = recommend_all_products(rules_for_product(rules, value), k)
    return every.filter(F.col("item") == value).select("rank", *RECOMMEND_COLUMNS)


def recommend_all_products(
    rules: DataFrame,
    k: int = 10,
    antecedents: str = "antecedent_items",
    consequents: str = "consequent_items",
) -> DataFrame:
    """Top ``k`` candidates for every antecedent product in one pass."""
    pairs = rules.select(
        F.explode(F.array_distinct(F.col(antecedents))).alias("item"),
        F.col(consequents).alias("_cons"),
        "support",
        "confidence",
        "lift",
    ).select("item", F.explode("_cons").alias("product"), "support", "confidence", "lift")
    best = pairs.groupBy("item", "product").agg(
        F.max("support").alias("best_support"),
        F.max("confidence").alias("best_confidence"),
        F.max("lift").alias("best_lift"),
    )
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*_rank_order())))
    return ranked.filter(F.col("rank") <= k).select("item", F.col("rank").cast("int"), *RECOMMEND_COLUMNS)


def trimmed_rules(rules: DataFrame) -> DataFrame:
    """Mined rules with every item stripped of surrounding white space, in the
    loaded-rules layout."""
    return rules.select(
        F.transform("antecedents", strip_text).alias("antecedent_items"),
        F.transform("consequents", strip_text).alias("consequent_items"),
        "support",
        "confidence",
        "lift",
    )


def rule_strength(rules: DataFrame, factor: float = 3.0) -> DataFrame:
    """Per loaded rule: the three metrics, a marker weight and a text label."""
    return rules.select(
        "support",
        "confidence",
        "lift",
        lift_weight("lift", factor).alias("weight"),
        rule_label("antecedents", "consequents").alias("label"),
    )


def itemset_texts(rules_table: DataFrame) -> DataFrame:
    """Distinct non-null item-list texts of either side of a rule table."""
    texts = rules_table.select(F.col("antecedents").alias("text")).unionByName(
        rules_table.select(F.col("consequents").alias("text"))
    )
    return texts.filter(F.col("text").isNotNull()).distinct()


def check_rules(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Measure loaded rules against ``baskets`` (``items``).

    Basket items are read as item lists, like the rules. Adds the current
    support, confidence and lift; they are null for a rule with an empty side,
    and where a side that they divide by is in no basket.
    """
    items = F.array_distinct(F.flatten(F.transform("items", parse_itemset)))
    sides = {"a": F.col("antecedent_items"), "c": F.col("consequent_items"), "both": F.concat("antecedent_items", "consequent_items")}
    rules = rules.select("*", *[F.array_sort(F.array_distinct(side)).alias(f"_{name}") for name, side in sides.items()])
    wanted = rules.select(F.explode(F.array(*[f"_{name}" for name in sides])).alias("items")).filter(F.size("items") > 0)
    held, total = set_counts(baskets.select(items.alias("items")), wanted.distinct())
    held = reliable_checkpoint(held)
    for name in sides:
        share = (F.coalesce("freq", F.lit(0)) / F.lit(float(total or 1))).alias(f"_s_{name}")
        rules = rules.join(held.withColumnRenamed("items", f"_{name}"), f"_{name}", "left").select(rules["*"], share)
    full = (F.size("_a") > 0) & (F.size("_c") > 0)
    confidence = F.when(full, F.try_divide("_s_both", "_s_a"))
    return rules.select(
        "antecedent_items",
        "consequent_items",
        "support",
        "confidence",
        "lift",
        F.when(full, F.col("_s_both")).alias("current_support"),
        confidence.alias("current_confidence"),
        F.try_divide(confidence, F.col("_s_c")).alias("current_lift"),
    )


def customer_offers(purchases: DataFrame, rules: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products for each customer, from the rules whose antecedents they all bought.

    ``purchases`` has ``customer_id`` and ``items``, ``rules`` the layout of
    :func:`trimmed_rules`. Nobody is offered what they bought.
    """
    rules = rules.withColumn("wanted", F.array_sort(F.array_distinct("antecedent_items")))
    applying = holding(purchases, rules.select("wanted").distinct()).join(rules, "wanted")
    offers = applying.select(
        "customer_id", F.explode(F.array_except("consequent_items", "items")).alias("product"), "confidence", "lift"
    )
    best = offers.groupBy("customer_id", "product").agg(
        F.max("confidence").alias("best_confidence"), F.max("lift").alias("best_lift")
    )
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("customer_id").orderBy(*_rank_order())))
    return ranked.filter(F.col("rank") <= k).select("customer_id", F.col("rank").cast("int"), "product", "best_confidence", "best_lift")
