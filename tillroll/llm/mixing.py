"""Mix documents so that each source gets its share of the words.

Sources are filled like vessels of different width: each gets words in
proportion to its weight, but none more than a fixed number of repetitions of
itself. What a full source can't take is shared by the others, again by
weight, until no source is over its limit. A source's whole repetitions take
all of its documents, and the rest takes documents in a seeded order until
the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.llm.rows import broadcast_if_small, packed, unpacked
from tillroll.operators.ranking import exact_rank
from tillroll.session import reliable_checkpoint

MOST_REPETITIONS = 3
SEED = 17
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def weigh_in_turn(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the rows of ``sources`` (``source``) the ``weights`` in turn, in code-point order, null last."""
    ranked = exact_rank(sources, [F.col("source").asc_nulls_last()], "place")
    turn = (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")
    return ranked.select("source", F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"))


def fill_targets(sources: DataFrame, most: float = MOST_REPETITIONS) -> DataFrame:
    """Add ``target``, the words each source should give, to ``sources`` (``source_size``, ``weight``).

    The targets add up to all words, shared by weight, with none above
    ``most`` times its source's size. Each round sets the level, in words per
    unit of weight, that the sources below their limit need to take the rest.
    """
    limit = F.col("source_size") * F.lit(float(most))
    level, last = 0.0, -1.0
    while level > last:
        full = F.col("weight") * F.lit(level) > limit
        total, taken, free = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        last, level = level, max(level, ((total or 0) - (taken or 0.0)) / free) if free else level
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit).cast("double"))


def _order(seed: int) -> Column:
    """A document's place in the seeded order of its source."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _slice() -> Column:
    """One of 1024 slices that a source's documents fall into, in seeded order."""
    return F.shiftright("order", 54)


def _match(sources: DataFrame) -> tuple[DataFrame, Column]:
    """Join on ``source``, null being a source like any other."""
    return sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """The documents without their texts: id, source, place in the order, and words."""
    return reliable_checkpoint(
        docs.select("doc_id", "source", _order(seed).alias("order"), word_count(F.col("text")).alias("size"))
    )


def plan_mix(sized: DataFrame, weights: DataFrame | None = None, most: int = MOST_REPETITIONS) -> DataFrame:
    """What the mix takes of each source.

    ``weights`` (``source``, ``weight``) defaults to ``weigh_in_turn``; a
    source without a weight gives nothing. Returns ``source``,
    ``source_size``, ``target``, ``whole`` (repetitions of all its documents),
    ``last`` (documents up to this place in the order are taken once more) and
    ``swapped`` (the place of one document for which the opposite holds).
    """
    slices = reliable_checkpoint(sized.groupBy("source", _slice().alias("slice")).agg(F.sum("size").alias("words")))
    sources = reliable_checkpoint(slices.groupBy("source").agg(F.sum("words").alias("source_size")))
    weights, same = _match(weigh_in_turn(sources.select("source")) if weights is None else weights)
    sources = reliable_checkpoint(sources.join(weights, same, "left").drop("of").fillna(0.0, ["weight"]))
    times = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    sources = fill_targets(sources, most).withColumn("whole", F.floor(times + 1e-9).cast("int"))
    rest = F.col("target") - F.col("source_size") * F.col("whole")
    sources = reliable_checkpoint(sources.withColumn("rest", rest))

    # Find the slice in which the rest is met, then the document within it.
    before = F.sum("words").over(W.partitionBy("source").orderBy("slice")) - F.col("words")
    other, same = _match(sources.select("source", "rest"))
    met = slices.withColumn("before", before).join(other, same).filter("before < rest AND rest <= before + words")
    met = broadcast_if_small(reliable_checkpoint(met.select("of", "slice", "before", "rest")))
    near = sized.join(met, same & (_slice() == F.col("slice")))
    near = near.withColumn("after", F.col("before") + F.sum("size").over(W.partitionBy("source").orderBy("order")))
    taken = F.max(F.when(F.col("after") - F.col("size") / 2 <= F.col("rest"), F.struct("order", "after")))
    last = near.groupBy("source").agg(
        F.coalesce(taken, F.struct((F.min("order") - 1).alias("order"), F.min("before").alias("after"))).alias("last"),
    )
    other, same = _match(last)
    gap = F.coalesce(F.col("rest") - F.col("last.after"), F.lit(0.0))
    sources = reliable_checkpoint(
        sources.join(other, same, "left").select(
            "source", "source_size", "target", "whole", F.col("last.order").alias("last"), gap.alias("gap")
        )
    )

    # One more document taken or left out brings the source closest to its target.
    other, same = _match(sources.select("source", "last", "gap").filter("gap != 0"))
    change = F.when(F.col("order") <= F.col("last"), -F.col("size")).otherwise(F.col("size"))
    off = F.abs(F.col("gap") - change)
    swaps = sized.join(broadcast_if_small(other), same).filter(off < F.abs("gap"))
    swaps = swaps.groupBy("source").agg(F.min(F.struct(off.alias("off"), "order")).getField("order").alias("swapped"))
    other, same = _match(swaps)
    return reliable_checkpoint(sources.join(other, same, "left").drop("of", "gap"))


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's plan and ``copies`` to rows with ``source`` and ``order``."""
    other, same = _match(plan)
    once_more = F.coalesce((F.col("order") <= F.col("last")) != F.col("order").eqNullSafe(F.col("swapped")), F.lit(False))
    return rows.join(broadcast_if_small(other), same).withColumn("copies", F.col("whole") + once_more.cast("int"))


def mix(docs: DataFrame, weights: DataFrame | None = None, most: int = MOST_REPETITIONS, seed: int = SEED) -> DataFrame:
    """Repeat and drop documents (``doc_id``, ``text``, ``source``) to meet their sources' shares.

    A document comes out as many times as its source's plan says, with all its
    columns. The choice depends on the rows and the seed alone, so reruns
    agree. Repeated rows are taken together, and a source whose texts have no
    words gives nothing.
    """
    plan = plan_mix(_sized(docs, seed), weights, most)
    rows = _with_copies(packed(docs, source=F.col("source"), order=_order(seed)), plan).filter("copies > 0")
    return unpacked(rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes of each one.

    Sources weigh 5, 2 and 1 in turn, and none gives over three times its
    words. One row per document: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` (its source's) and ``taken``, its words in the
    mix with repetitions.
    """
    sized = _sized(spark.read.parquet(f"{data_dir}/documents.parquet"), SEED)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return _with_copies(sized, plan_mix(sized)).select("doc_id", "size", "source_size", "target", taken)
