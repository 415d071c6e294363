"""Invoice-line streams.

Each yearly sheet is read as a file stream (new files under its path are
picked up as they land) and conformed to the standard line columns, so the
two sheets, whose columns are ordered differently, union by name. Rows are
cleaned with the same column expressions as the batch jobs; a damaged cell
becomes NULL and never fails a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_transactions
from tillroll.sources.sheets import SHEET_TABLES, conform_lines, normalize_headers

# Bytes of new files of a sheet that one micro-batch takes, at most; one file at least.
BATCH_BYTES = 1 << 40


def _stream_path(data_dir: str, name: str) -> str:
    # A one-alternative glob selects exactly this file or folder; file streams
    # need a folder or a glob, not a bare file path.
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def sheet_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None) -> DataFrame:
    """One sheet table of ``data_dir`` as a stream of raw lines."""
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    stream = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES)
        .parquet(_stream_path(data_dir, name))
    )
    return conform_lines(normalize_headers(stream))


def raw_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both yearly sheets as one stream of raw lines."""
    streams = [sheet_stream(spark, data_dir, name) for name in SHEET_TABLES]
    out = streams[0]
    for other in streams[1:]:
        out = out.unionByName(other)
    return out


def clean_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both yearly sheets as one stream of clean lines."""
    return clean_transactions(raw_line_stream(spark, data_dir))
