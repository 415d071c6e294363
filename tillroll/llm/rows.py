"""Row handling shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """Keep each row whole in one struct column ``row``, next to new columns.

    An operator's working columns then never clash with the caller's own.
    Use ``unpacked`` to get the rows back.
    """
    return docs.select(F.struct("*").alias("row"), *[column.alias(name) for name, column in columns.items()])


def unpacked(rows: DataFrame, *more: Column) -> DataFrame:
    """The original rows, followed by ``more`` columns.

    A new column replaces one of the same name in the original row.
    """
    names = {rows.select(column).columns[0].lower() for column in more}
    kept = [name for name in rows.schema["row"].dataType.names if name.lower() not in names]
    return rows.select(*[F.col("row").getField(name).alias(name) for name in kept], *more)


# Rows of a per-source table that every task may hold.
BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Ask for a broadcast of a stored ``table`` of at most ``most`` rows; else leave the join to Spark."""
    return F.broadcast(table) if table.count() <= most else table


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it many times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(items: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each of ``items``, what ``step`` makes of ``zero`` and all items before it.

    Appending to an array copies it. So the items are cut into blocks, as many
    as a block has items, and only short arrays are appended to.
    """
    width = F.ceil(F.sqrt(F.size(items))).cast("int")
    none = F.array(zero)

    def collect(values: Column, start: Column, after: Callable[[Column, Column], Column]) -> Column:
        first = F.struct(start.alias("now"), F.slice(none, 1, 0).alias("before"))
        return F.aggregate(
            values,
            first,
            lambda state, value: F.struct(after(state["now"], value).alias("now"), F.concat(state["before"], F.array(state["now"])).alias("before")),
            lambda state: state["before"],
        )

    def within(blocks: Column) -> Column:
        starts = collect(blocks, zero, lambda now, block: F.aggregate(block, now, step))
        return F.flatten(F.zip_with(blocks, starts, lambda block, start: collect(block, start, step)))

    cut = F.transform(F.sequence(F.lit(1), F.size(items), width), lambda at: F.slice(items, at, width))
    return F.when(F.size(items) > 0, let(cut, within)).otherwise(F.slice(none, 1, 0))
