"""Recency, frequency and monetary scoring of customers.

Plan shape: one aggregation of the dated clean lines by customer (partial
aggregation map-side, one shuffle on the customer key), then a search for the
limits of the quintile buckets, which ranks only customers near a limit. The
anchor time is a scalar subquery, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import canonical_id, money, whole_days
from tillroll.operators.cleaning import require_columns
from tillroll.operators.ranking import exact_rank
from tillroll.session import reliable_checkpoint

SEGMENT_COLUMNS = (
    "customer_id",
    "recency_days",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "segment",
)

REQUIRED_FOR_RFM = ("customer_id", "invoice", "total_revenue", "invoice_date")


def drop_undated(lines: DataFrame) -> DataFrame:
    """Drop lines whose date could not be parsed; only RFM needs a date."""
    return lines.filter(F.col("invoice_date").isNotNull())


def dated_customer_lines(lines: DataFrame) -> DataFrame:
    """Clean lines that count for RFM: a customer and a date, id as text."""
    require_columns(lines, REQUIRED_FOR_RFM, "clean lines")
    with_id = drop_undated(lines).withColumn("customer_id", canonical_id("customer_id"))
    return with_id.filter(F.col("customer_id").isNotNull())


def anchor(lines: DataFrame) -> DataFrame:
    """One row: the latest dated clean purchase, the anchor time for recency."""
    return lines.filter(F.col("invoice_date").isNotNull()).agg(F.max("invoice_date").alias("anchor"))


def customer_activity(lines: DataFrame) -> DataFrame:
    """Per canonical customer: latest date, distinct invoices, exact spend.

    Keeps the spend as an exact decimal (``_monetary``) for ranking.
    """
    dated = dated_customer_lines(lines)
    return dated.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum(money("total_revenue")).alias("_monetary"),
    )


def rfm_metrics(lines: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Recency in whole days before the anchor, frequency and monetary value.

    The customers are stored first, so that the anchor is taken from them and
    not from another pass over the lines.
    """
    activity = reliable_checkpoint(customer_activity(lines))
    latest = activity.select(F.max("last_purchase")).scalar()
    out = activity.select(
        "customer_id",
        whole_days("last_purchase", latest).cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("_monetary").cast("double").alias("monetary"),
        "_monetary",
    )
    return out if keep_exact else out.drop("_monetary")


def rfm_ranks(metrics: DataFrame) -> DataFrame:
    """Ascending rank of every customer by each metric, ties by customer id.

    ``metrics`` must carry ``_monetary`` (see ``rfm_metrics(keep_exact=True)``)
    or ``monetary``. Adds ``r_rank``, ``f_rank``, ``m_rank`` and ``n``.
    """
    money_col = "_monetary" if "_monetary" in metrics.columns else "monetary"
    cid = F.col("customer_id").asc()
    ranked = exact_rank(metrics, [F.col("recency_days").asc(), cid], "r_rank")
    ranked = exact_rank(ranked, [F.col("frequency").asc(), cid], "f_rank")
    return exact_rank(ranked, [F.col(money_col).asc(), cid], "m_rank", total="n")


def last_rank(bucket: int, n: int) -> int:
    """Largest rank among ``n`` customers that falls in quintile ``bucket`` or a lower one."""
    return n if n <= 1 else min(n, ((bucket + 1) * (n - 1) - n + 1) // 5 + 1)


def quintile_limits(metrics: DataFrame, names: tuple[str, ...], accuracy: int = 10_000) -> dict[str, list[tuple]]:
    """The last value and customer id of each metric's quintile buckets 1 to 4, in ascending order.

    ``percentile_approx`` brackets each limit between two values. Only the
    customers in a bracket are ranked, all brackets in one sort; the others
    are counted. A bucket without customers has no limit (None).
    """
    n = metrics.count()
    ranks = [last_rank(bucket, n) for bucket in range(1, 5)]
    wanted = [(name, at) for name in names for at in range(4) if n and ranks[at] > 0]
    limits = {name: [None] * 4 for name in names}
    # An approximate percentile is off by up to 1 / accuracy of the customers.
    for margin in (2 / accuracy, 1.0):
        if not wanted:
            break
        places = [(rank - 0.5) / n + off for rank in ranks for off in (-margin, margin)] if n else []
        shares = [min(max(place, 0.0), 1.0) for place in places]
        found = metrics.agg(*[F.percentile_approx(F.col(name).cast("decimal(38,4)"), shares, accuracy).alias(name) for name in names]).first()
        brackets = [(F.col(name).cast("decimal(38,4)"), F.lit(found[name][2 * at]), F.lit(found[name][2 * at + 1])) for name, at in wanted]
        below = metrics.agg(*[F.count_if(value < low).alias(f"_{i}") for i, (value, low, _) in enumerate(brackets)]).first()
        inside = [F.when(value.between(low, high), F.struct(F.lit(i).alias("number"), value.alias("value"))) for i, (value, low, high) in enumerate(brackets)]
        unsure = metrics.select("customer_id", F.explode(F.array_compact(F.array(*inside))).alias("in")).select("customer_id", "in.*")
        placed = exact_rank(unsure, [F.col("number"), F.col("value"), F.col("customer_id")], "place")
        sizes = {row["number"]: row["count"] for row in placed.groupBy("number").count().collect()}
        places, start, missed = {}, 0, []
        for i, (name, at) in enumerate(wanted):
            inner = ranks[at] - below[i]
            if 0 < inner <= sizes.get(i, 0):
                places[start + inner] = name, at
            else:
                missed.append((name, at))
            start += sizes.get(i, 0)
        # One row per limit.
        for row in placed.filter(F.col("place").isin(list(places))).collect():
            name, at = places[row["place"]]
            limits[name][at] = row["value"], row["customer_id"]
        wanted = missed
    return limits


def quintile_of(name: str, limits: list[tuple]) -> Column:
    """The bucket from 1 to 5 of a customer's metric, by the limits of the buckets."""
    value, bucket = F.col(name).cast("decimal(38,4)"), F.lit(1)
    for limit in limits:
        above = F.lit(True) if limit is None else (value > limit[0]) | ((value == limit[0]) & (F.col("customer_id") > limit[1]))
        bucket = bucket + above.cast("int")
    return bucket


def with_segment(scores: DataFrame, high: int = 4) -> DataFrame:
    """Label each customer from the R and F scores; M plays no part."""
    r_high = F.col("r_score") >= high
    f_high = F.col("f_score") >= high
    segment = (
        F.when(r_high & f_high, F.lit("Champions"))
        .when(r_high, F.lit("Loyal"))
        .when(f_high, F.lit("At Risk"))
        .otherwise(F.lit("Hibernating"))
    )
    return scores.withColumn("segment", segment)


def quintile_scores(metrics: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for the metrics of customers; recency is inverted, so that recent customers have a 5.

    The buckets are those of ``rfm_ranks``, but only customers near a limit are ranked.
    """
    spend = "_monetary" if "_monetary" in metrics.columns else "monetary"
    limits = quintile_limits(metrics, ("recency_days", "frequency", spend))
    return metrics.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        (F.lit(6) - quintile_of("recency_days", limits["recency_days"])).alias("r_score"),
        quintile_of("frequency", limits["frequency"]).alias("f_score"),
        quintile_of(spend, limits[spend]).alias("m_score"),
    )


def rfm_scores(lines: DataFrame) -> DataFrame:
    """RFM metrics and quintile scores of every customer with a dated line."""
    return quintile_scores(rfm_metrics(lines, keep_exact=True))


def rfm_segments(lines: DataFrame) -> DataFrame:
    """RFM scores plus the segment label."""
    return with_segment(rfm_scores(lines)).select(*SEGMENT_COLUMNS)


def order_segments(segments: DataFrame) -> DataFrame:
    """Export order: segment, then R, F, M descending, then customer id."""
    return segments.orderBy(
        F.col("segment").asc(),
        F.col("r_score").desc(),
        F.col("f_score").desc(),
        F.col("m_score").desc(),
        F.col("customer_id").asc(),
    )


def rfm_scores_approx(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quintile scores from approximate ranks, without a global sort.

    ``percentile_approx`` finds each metric's values at the bucket boundaries
    over all customers, within 1 / ``accuracy`` of the customer count. Where
    customers share a boundary's value, the same is done for their ids, which
    break ties. Three aggregations give one row each; every customer is then
    scored by comparison with it.
    """
    names = ("recency_days", "frequency", "monetary")
    # Digits as a fraction sort like the id's text.
    rows = metrics.select("customer_id", *names, F.rpad("customer_id", 15, "0").try_cast("double").alias("_id"))
    n = rows.count()
    ranks = [last_rank(bucket, n) for bucket in range(1, 5)]
    shares = [min(max(rank - 0.5, 0.0) / max(n, 1), 1.0) for rank in ranks]
    values = rows.agg(*[F.percentile_approx(name, shares, accuracy).alias(name) for name in names]).first()
    limits = [(name, at, values[name][at]) for name in names for at in range(4) if n and ranks[at] > 0]
    if limits:
        sizes = [
            F.struct(F.count_if(F.col(name) < value), F.count_if(F.col(name) == value)).alias(f"{name}_{at}")
            for name, at, value in limits
        ]
        sizes = rows.agg(*sizes).first()
        ties = []
        for name, at, value in limits:
            below, equal = sizes[f"{name}_{at}"]
            share = min(max(ranks[at] - below - 0.5, 0.0) / max(equal, 1), 1.0)
            ties.append(F.percentile_approx(F.when(F.col(name) == value, F.col("_id")), share, accuracy).alias(f"{name}_{at}"))
        ids = rows.agg(*ties).first()

    def score(name: str) -> Column:
        above = F.lit(1)
        for bucket in range(4):
            if not n or ranks[bucket] <= 0:
                above = above + 1
                continue
            value, last = values[name][bucket], ids[f"{name}_{bucket}"]
            within = (F.col(name) < value) | ((F.col(name) == value) & (F.col("_id") <= last))
            above = above + F.when(within, 0).otherwise(1)
        return above.cast("int")

    return rows.select(
        "customer_id",
        *names,
        (F.lit(6) - score("recency_days")).cast("int").alias("r_score"),
        score("frequency").alias("f_score"),
        score("monetary").alias("m_score"),
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Follow the customers of each first-purchase month over the later months.

    One row per ``cohort_month`` and ``months_later`` with sales: the cohort's
    ``customers`` who bought, their share of the cohort (``retention``) and
    their ``revenue``. The lines are reduced to one row per customer and month
    before anything else is looked up.
    """
    month = F.trunc(F.col("invoice_date").cast("date"), "month").alias("month")
    months = dated_customer_lines(lines).groupBy("customer_id", month).agg(F.sum(money("total_revenue")).alias("revenue"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    cohorts = months.groupBy("cohort_month", later).agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    # All of a cohort buys in its first month, which is the largest count.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month", "months_later", "customers", (F.col("customers") / size).alias("retention"), F.col("revenue").cast("double")
    )
