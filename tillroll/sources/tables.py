"""Stored tables that are replaced as a whole.

A stored table is a folder. Every write lands in a new version folder
``<table>/versions/<version>``; only when the data is complete is a commit
entry written under ``<table>/commits/<version>``. Readers take the newest
committed version. A run stopped half-way therefore leaves the previous
complete copy visible, and a rerun simply commits a new one. Nothing is ever
deleted, so a table path handed in by a caller is never removed; pruning old
versions is left to the operator's retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Options that make Spark's CSV writer and reader keep fields exactly:
# surrounding spaces stay, quotes are escaped by doubling.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _root(path: str) -> str:
    return path.rstrip("/")


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new committed version of the table at ``path``.

    Returns the folder of the version written.
    """
    version = _new_version()
    target = f"{_root(path)}/versions/{version}"
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    commit = df.sparkSession.createDataFrame([(version,)], "version string")
    commit.coalesce(1).write.format("text").save(f"{_root(path)}/commits/{version}")
    return target


def no_such_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version, or None if there is none."""
    try:
        commits = spark.read.format("text").option("recursiveFileLookup", "true").load(f"{_root(path)}/commits")
    except AnalysisException as error:
        if not no_such_path(error):
            raise
        return None
    row = commits.agg(F.max("value").alias("v")).first()
    if row is None or row["v"] is None:
        return None
    return f"{_root(path)}/versions/{row['v']}"


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema=None,
    options: dict[str, str] | None = None,
    missing_ok: bool = False,
) -> DataFrame | None:
    """The newest committed version of a stored table.

    A table that was never committed raises, or gives None with ``missing_ok``.
    """
    target = latest_version(spark, path)
    if target is None:
        if missing_ok:
            return None
        raise FileNotFoundError(f"no committed table at {path}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(target)


def write_csv(df: DataFrame, path: str) -> str:
    """Store ``df`` as a CSV table with a header, keeping fields exactly."""
    return write_table(df, path, fmt="csv", options=CSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, schema, missing_ok: bool = False, line_breaks: bool = False
) -> DataFrame | None:
    """Read a CSV table stored by :func:`write_csv` with an explicit schema.

    Set ``line_breaks`` if fields may contain them; such files are not split.
    """
    options = {**CSV_OPTIONS, "multiLine": str(line_breaks).lower()}
    return read_table(spark, path, fmt="csv", schema=schema, options=options, missing_ok=missing_ok)
