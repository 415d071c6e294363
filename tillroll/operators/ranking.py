"""Exact global ranking without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the full ordering key
(``orderBy``), each row takes its position inside its partition from
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower 33), and the result is checkpointed so partition membership is
fixed. The rank is the row's position plus the row count of all earlier
partitions; those offsets form a table with one row per partition, so
collecting and broadcasting it is bounded by the partition count, not by
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import reliable_checkpoint

_POSITION_BITS = 33


def exact_rank(df: DataFrame, order: list[Column], name: str, total: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the rank to
    be deterministic. Returns all columns of ``df`` plus ``name``, and with
    ``total`` also the row count in a column of that name.
    """
    tagged = df.orderBy(*order).withColumn("_tag", F.monotonically_increasing_id())
    tagged = reliable_checkpoint(tagged)
    part = F.shiftright(F.col("_tag"), _POSITION_BITS)
    position = F.col("_tag").bitwiseAND((1 << _POSITION_BITS) - 1)
    # One row per partition: the sizes are bounded by the partition count.
    sizes = sorted(tuple(r) for r in tagged.groupBy(part.alias("_part")).count().collect())
    running, offsets_rows = 0, []
    for index, size in sizes:
        offsets_rows.append((index, running))
        running += size
    offsets = df.sparkSession.createDataFrame(offsets_rows, "_part long, _offset long")
    ranked = tagged.withColumn("_part", part).withColumn("_pos", position)
    ranked = ranked.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")).drop(
        "_tag", "_part", "_pos", "_offset"
    )
    return ranked if total is None else ranked.withColumn(total, F.lit(running).cast("bigint"))
