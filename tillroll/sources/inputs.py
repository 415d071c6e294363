"""Which input files a stored result was made from.

A result that is kept up to date from new files must start again when files it
has used are replaced or removed, or their lines would count twice or stay
for ever.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import read_table, write_table


def input_files(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """The files under ``paths``, each by a stamp of its path, size and time of change."""
    rows = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime").collect()
    return {f"{row['path']} {row['length']} {row['modificationTime'].isoformat()}": row["path"] for row in rows}


def result_folder(spark: SparkSession, root: str, stamps: set[str]) -> str:
    """The folder under ``root`` of the result that goes on with files of these ``stamps``.

    As long as files are only added, it stays the same. Once a file that it
    was made from is gone or has changed, it is a new one.
    """
    used: DataFrame | None = read_table(spark, f"{root}/inputs", missing_ok=True)
    # One short row per file.
    known = {row["stamp"]: row["folder"] for row in used.collect()} if used is not None else {}
    goes_on = bool(known) and known.keys() <= stamps
    folder = next(iter(known.values())) if goes_on else uuid.uuid4().hex
    if not goes_on or known.keys() != stamps:
        write_table(spark.createDataFrame([(stamp, folder) for stamp in stamps], "stamp string, folder string"), f"{root}/inputs")
    return f"{root}/{folder}"
