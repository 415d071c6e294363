"""Shared inputs of the jobs: the raw and clean lines of a data folder, and
where stored outputs go."""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import REQUIRED_FOR_CLEANING, clean_transactions, require_columns
from tillroll.sources.sheets import read_sheets, sheet_headers

# Report parameter used when a job selects one country.
DEFAULT_COUNTRY = "Germany"


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both yearly sheets of ``data_dir`` as raw invoice lines."""
    return read_sheets(spark, data_dir)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean invoice lines of both yearly sheets of ``data_dir``.

    Fails when neither sheet has one of the columns that cleaning needs.
    """
    require_sheet_columns(spark, data_dir)
    return clean_transactions(raw_lines(spark, data_dir))


def require_sheet_columns(spark: SparkSession, data_dir: str) -> None:
    """Fail when a column that cleaning needs is in neither yearly sheet."""
    present = sheet_headers(spark, data_dir)
    dated = {"invoice_date"} if "invoicedate" in present else set()
    require_columns(present | dated, REQUIRED_FOR_CLEANING, "the yearly sheets")


def store_root(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> str:
    """Folder for stored outputs of the jobs over ``data_dir``.

    By default a folder of its own for each data folder, under the session's
    warehouse directory, the shared location a cluster configures for tables.
    A job that runs again finds and replaces its earlier outputs there.
    """
    if store_dir:
        return store_dir.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/tillroll/{md5(data_dir.rstrip('/').encode()).hexdigest()}"
