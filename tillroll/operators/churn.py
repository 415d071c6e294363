"""How likely each customer is to buy nothing for a while, and what each will spend.

Both models look back from a point in time: they learn from what customers had
bought one period earlier and what they did since, and are applied to what
customers have bought by now. So they never see lines after that point.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("recency", "frequency", "tenure", "overdue", "spend")


def history(purchases: DataFrame, as_of: Column) -> DataFrame:
    """What customers had bought by ``as_of``: one row each.

    ``purchases`` has ``customer_id``, ``day`` (a timestamp) and ``revenue``,
    one row per customer and time of purchase. Returns the number of purchases
    (``times``), ``revenue``, and the days since the last and first purchase
    (``idle``, ``tenure``).
    """
    idle, tenure = (F.timestamp_diff("HOUR", edge("day"), as_of) / 24 for edge in (F.max, F.min))
    rows = purchases.filter(F.col("day") <= as_of).groupBy("customer_id")
    return rows.agg(idle.alias("idle"), tenure.alias("tenure"), F.count("*").alias("times"), F.sum("revenue").cast("double").alias("revenue"))


def customer_state(purchases: DataFrame, as_of: Column) -> DataFrame:
    """The history of each customer as ``FEATURES`` on a logarithmic scale."""
    # Overdue: the time since the last purchase against the customer's usual gap.
    gap = (F.col("tenure") - F.col("idle")) / F.greatest(F.col("times") - 1, F.lit(1))
    values = (F.col("idle"), F.col("times"), F.col("tenure"), F.col("idle") / (gap + 7), F.col("revenue"))
    columns = [F.log1p(F.greatest(value, F.lit(0.0))).alias(name) for name, value in zip(FEATURES, values)]
    return history(purchases, as_of).select("customer_id", *columns)


def purchases_after(purchases: DataFrame, as_of: Column, days: int) -> DataFrame:
    """Purchases in the ``days`` after ``as_of``."""
    return purchases.filter((F.col("day") > as_of) & (F.col("day") <= as_of + F.expr(f"INTERVAL '{days * 24}' HOUR")))


def with_outcome(state: DataFrame, purchases: DataFrame, as_of: Column, days: int) -> DataFrame:
    """Add ``churned``: whether a customer has no purchase in the ``days`` after ``as_of``."""
    came = purchases_after(purchases, as_of, days).select("customer_id").distinct().withColumn("came", F.lit(True))
    return state.join(came, "customer_id", "left").withColumn("churned", F.col("came").isNull()).drop("came")


def churn_probability(purchases: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """``customer_id`` and ``churn_probability``: the chance of no purchase in the ``days`` after ``as_of``.

    Learned from the same customers one period earlier. Without any customer
    at that time, nothing is known and every probability is one half.
    """
    before = as_of - F.expr(f"INTERVAL '{days * 24}' HOUR")
    past = with_outcome(customer_state(purchases, before), purchases.filter(F.col("day") <= as_of), before, days)
    now = customer_state(purchases, as_of)
    outcomes = past.groupBy("churned").count().collect()
    if len(outcomes) < 2:
        share = 0.5 if not outcomes else float(outcomes[0]["churned"])
        return now.select("customer_id", F.lit(share).alias("churn_probability"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learner = LogisticRegression(labelCol="label", regParam=0.001, maxIter=50)
    model = learner.fit(rows.transform(past).select("features", F.col("churned").cast("double").alias("label")))
    scored = model.transform(rows.transform(now))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def with_pace(rows: DataFrame, days: int) -> DataFrame:
    """Add ``pace``, what a customer spends in ``days`` on average so far, and ``kind``: customers with a similar history."""
    pace = F.col("revenue") / F.greatest(F.col("tenure"), F.lit(1.0)) * days
    kind = F.struct(F.floor(F.log2(F.col("idle") / 7 + 1)).alias("idle"), F.least(F.floor(F.log2("times")), F.lit(4)).alias("times"))
    return rows.withColumn("pace", pace).withColumn("kind", kind)


def expected_revenue(purchases: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """``customer_id`` and ``expected_revenue`` of the ``days`` after ``as_of``.

    A customer is expected to go on at the own pace, times the share of it
    that customers with a similar number of purchases and time since the last
    one kept up a period earlier. Kinds with few customers lean towards the
    share of all. Without any earlier customer the pace itself is expected.
    """
    before = as_of - F.expr(f"INTERVAL '{days * 24}' HOUR")
    later = purchases_after(purchases.filter(F.col("day") <= as_of), before, days)
    later = later.groupBy("customer_id").agg(F.sum("revenue").cast("double").alias("later"))
    past = with_pace(history(purchases, before), days).join(later, "customer_id", "left")
    # One row per kind, of which there are a few dozen.
    kinds = past.groupBy("kind").agg(F.sum("pace").alias("pace"), F.coalesce(F.sum("later"), F.lit(0.0)).alias("later"), F.count("*").alias("n"))
    total = kinds.agg(F.sum("pace").alias("pace"), F.sum("later").alias("later"), F.sum("n").alias("n")).first()
    overall = total["later"] / total["pace"] if total["pace"] else 1.0
    lean = 10 * total["pace"] / total["n"] if total["pace"] else 1.0
    kinds = kinds.select("kind", ((F.col("later") + lean * overall) / (F.col("pace") + lean)).alias("kept"))
    now = with_pace(history(purchases, as_of), days).join(F.broadcast(kinds), "kind", "left")
    return now.select("customer_id", (F.col("pace") * F.coalesce("kept", F.lit(overall))).alias("expected_revenue"))
