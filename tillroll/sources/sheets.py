"""Invoice-line sheets: header normalisation and union by column name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import normalize_name

# The eight columns of an invoice-line sheet, in output order, with the types
# the raw table keeps.
LINE_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("invoice", T.StringType()),
    ("stockcode", T.StringType()),
    ("description", T.StringType()),
    ("quantity", T.LongType()),
    ("invoicedate", T.StringType()),
    ("price", T.DoubleType()),
    ("customer_id", T.DoubleType()),
    ("country", T.StringType()),
)
LINE_NAMES = tuple(name for name, _ in LINE_COLUMNS)

# Names of the two yearly sheets, as tables and as workbook sheet names.
SHEET_TABLES = ("sheet_2009_2010", "sheet_2010_2011")
WORKBOOK_SHEETS = ("Year 2009-2010", "Year 2010-2011")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name.

    Fails when two headers normalise to the same name, since matching by name
    would then be ambiguous.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(
                f"headers {seen[name]!r} and {original!r} both normalise to {name!r}"
            )
        seen[name] = original
    return df.toDF(*names)


def conform_lines(df: DataFrame, columns=LINE_COLUMNS) -> DataFrame:
    """Select the line columns by name in output order.

    A missing column becomes typed NULLs; other columns are dropped.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(name) if name in present else F.lit(None).cast(dtype)).alias(name)
            for name, dtype in columns
        ]
    )


def read_sheet(spark: SparkSession, *path: str) -> DataFrame:
    """One sheet table, in one or more files, with normalised headers, conformed to the line columns."""
    return conform_lines(normalize_headers(spark.read.parquet(*path)))


def union_sheets(frames: Mapping[str, DataFrame], tag: str | None = None) -> DataFrame:
    """Union all rows by normalised column name; duplicates are kept.

    With ``tag``, each row carries the name of the frame it came from in a
    column of that name.
    """
    parts = []
    for name, frame in frames.items():
        part = conform_lines(normalize_headers(frame))
        if tag is not None:
            part = part.withColumn(tag, F.lit(name))
        parts.append(part)
    if not parts:
        raise ValueError("no sheets to union")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def sheet_paths(data_dir: str) -> dict[str, str]:
    """Paths of the two yearly sheet tables inside a data folder."""
    return {name: f"{data_dir.rstrip('/')}/{name}.parquet" for name in SHEET_TABLES}


def sheet_headers(spark: SparkSession, data_dir: str) -> set[str]:
    """Normalised headers that at least one of the yearly sheets has."""
    return {normalize_name(name) for path in sheet_paths(data_dir).values() for name in spark.read.parquet(path).columns}


def read_sheets(spark: SparkSession, data_dir: str, tag: str | None = None) -> DataFrame:
    """Both yearly sheets of a data folder as one raw invoice-line table."""
    frames = {name: spark.read.parquet(path) for name, path in sheet_paths(data_dir).items()}
    return union_sheets(frames, tag=tag)


# Copies of one line that are written by the same task.
LINE_COPIES = 100_000

# Groups of days by their hash, so that no text in the date column makes them too many to send to every task.
DAY_GROUPS = 65_536


def merge_sheets(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two sheets of line columns without counting shared lines twice.

    A line comes out as often as in the sheet that has it more often, so lines
    repeated within a sheet stay repeated. Nulls are equal, and so are NaNs.

    Only lines of days that both sheets have are compared; the others are not
    moved.
    """
    both = first.withColumn("_second", F.lit(False)).unionByName(second.withColumn("_second", F.lit(True)))
    day = F.substring(F.col("invoicedate").cast("string"), 1, 10)
    both = both.withColumn("_day", F.pmod(F.xxhash64(day), F.lit(DAY_GROUPS)))
    days = both.groupBy("_day").agg(F.bool_or("_second").alias("_any"), F.bool_and("_second").alias("_all"))
    shared = F.broadcast(days.filter("_any AND NOT _all").select("_day"))
    apart = both.join(shared, "_day", "left_anti").select(*LINE_NAMES)

    copies = F.greatest(F.count_if("_second"), F.count_if(~F.col("_second")))
    lines = both.join(shared, "_day", "left_semi").groupBy(*LINE_NAMES).agg(copies.alias("_copies"))
    # A line with very many copies is dealt to several tasks.
    lines = lines.withColumn("_part", F.explode(F.sequence(F.lit(0), F.expr(f"(_copies - 1) div {LINE_COPIES}"))))
    lines = lines.repartition(*LINE_NAMES, "_part")
    rest = F.least(F.col("_copies") - F.col("_part") * LINE_COPIES, F.lit(LINE_COPIES))
    return apart.unionByName(lines.select(*LINE_NAMES, F.explode(F.sequence(F.lit(1), rest)).alias("_copy")).drop("_copy"))
