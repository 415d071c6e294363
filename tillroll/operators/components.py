"""Connected components of a link table, for links that outgrow one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import reliable_checkpoint


def components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (``a``, ``b``) the smallest node of its component.

    Returns (``node``, ``root``), one row per node that has a link. Alternates
    two steps until nothing changes: link all larger neighbours of a node to
    its smallest one, then do the same with the smaller neighbours. The links
    shrink to stars around the smallest nodes in a few rounds, whatever the
    diameter. No node's neighbours are ever gathered: minima are aggregated
    before the shuffle and joined back, where Spark splits a crowded node.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links, known = reliable_checkpoint(links.distinct()), None
    while (state := _state(links)) != known:
        known = state
        links = reliable_checkpoint(_link_smaller(_link_larger(links)))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """Equal for equal link tables; one row, whatever their size."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    # Every row has u > v here, so a node's smallest neighbour is the minimum.
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
