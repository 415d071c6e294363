"""Loading jobs: the yearly sheets or a folder of workbooks into the raw
table, the load audit, per-stage row counts and the full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning as clean_ops
from tillroll.operators import mining as mining_ops
from tillroll.operators import rfm as rfm_ops
from tillroll.operators.baskets import numbered_baskets
from tillroll.plans.cleaning import CLEAN_LINES_SQL, RAW_LINES_SQL
from tillroll.plans.common import raw_lines, require_sheet_columns, store_root
from tillroll.plans.mining import (
    RULES_CTE,
    DEFAULT_CONFIDENCE,
    DEFAULT_LIFT,
    DEFAULT_SUPPORT,
    itemsets_cte,
    mined_rules,
)
from tillroll.plans.segments import RFM_SQL, load_segments
from tillroll.session import reliable_checkpoint
from tillroll.sources.rules import load_rules_csv, rules_csv_frame
from tillroll.sources.sheets import merge_sheets, read_sheet, read_sheets, sheet_paths
from tillroll.sources.tables import read_table, write_csv, write_table
from tillroll.sources.workbooks import read_workbooks, workbook_headers

INGEST_SHEETS_SQL = RAW_LINES_SQL + "SELECT * FROM raw"

UNION_SHEETS_SQL = """
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
       'sheet_2009_2010' AS source_sheet FROM sheet_2009_2010
UNION ALL
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
       'sheet_2010_2011' AS source_sheet FROM sheet_2010_2011
"""

RECONCILE_LOAD_SQL = RAW_LINES_SQL + """
SELECT count(*) AS source_rows, count(*) AS stored_rows,
       least(count(*), 5) AS sample_rows, true AS ok FROM raw
"""

# Every stage of the batch flow in one statement: cleaning, then segments and
# mined rules over the clean lines.
_PIPELINE_SQL = (
    itemsets_cte(DEFAULT_SUPPORT) + RULES_CTE + RFM_SQL[len(CLEAN_LINES_SQL):]
)

STAGE_COUNTS_SQL = _PIPELINE_SQL + """
SELECT 'raw_lines' AS stage, count(*) AS row_count FROM raw
UNION ALL SELECT 'clean_lines', count(*) FROM clean
UNION ALL SELECT 'customers', count(*) FROM segments
UNION ALL SELECT 'baskets', count(DISTINCT invoice) FROM pairs
UNION ALL SELECT 'frequent_itemsets', count(*) FROM itemsets
UNION ALL SELECT 'rules', count(*) FROM scored WHERE lift >= 1 AND confidence > 0.5
UNION ALL SELECT 'no_customer', count(*) FROM raw
  WHERE customer_id IS NULL OR (customer_id)::VARCHAR IN ('nan', '-nan')
UNION ALL SELECT 'cancelled', count(*) FROM raw WHERE coalesce(starts_with(invoice, 'C'), false)
UNION ALL SELECT 'non_positive', count(*) FROM raw
  WHERE NOT coalesce(quantity > 0 AND price > 0 AND NOT (price)::VARCHAR IN ('nan', '-nan'), false)
"""

FULL_REFRESH_SQL = _PIPELINE_SQL + """
SELECT 'raw_data' AS output, count(*) AS rows FROM raw
UNION ALL SELECT 'clean_data', count(*) FROM clean
UNION ALL SELECT 'customer_segments', count(*) FROM segments
UNION ALL SELECT 'market_basket_rules', count(*) FROM scored WHERE lift >= 1 AND confidence > 0.5
"""

# Lines of both sheets, each as often as in the sheet that has more of it.
MERGED_SHEETS_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY invoice, stockcode, description, quantity, invoicedate, price, customer_id, country) AS copy
  FROM (SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country FROM sheet_2009_2010)
  UNION
  SELECT *, row_number() OVER (PARTITION BY invoice, stockcode, description, quantity, invoicedate, price, customer_id, country)
  FROM (SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country FROM sheet_2010_2011)
)
SELECT * EXCLUDE (copy) FROM numbered
"""

AUDIT_SCHEMA = "source_rows bigint, stored_rows bigint, sample_rows bigint, ok boolean"


def reconcile(source: DataFrame, stored: DataFrame, sample_size: int = 5) -> DataFrame:
    """One audit row comparing a stored load with its source.

    ``ok`` holds when the row counts agree and a read-back sample has
    min(sample_size, rows) rows; a small load is valid.
    """
    source_rows = source.count()
    stored_rows = stored.count()
    sample_rows = len(stored.limit(sample_size).collect())
    ok = stored_rows == source_rows and sample_rows == min(sample_size, source_rows)
    return source.sparkSession.createDataFrame([(source_rows, stored_rows, sample_rows, ok)], AUDIT_SCHEMA)


def store_raw(raw: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Store raw lines as a new committed table; returns it and the audit."""
    write_table(raw, target)
    stored = read_table(raw.sparkSession, target)
    audit = reconcile(raw, stored)
    if not audit.first()["ok"]:
        raise RuntimeError(f"stored raw table at {target} does not match its source")
    return stored, audit


def ingest_sheets(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load both yearly sheets into the stored raw table and return it."""
    stored, _ = store_raw(read_sheets(spark, data_dir), f"{store_root(spark, data_dir, store_dir)}/raw_data")
    return stored


def merge_overlapping_sheets(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store both yearly sheets as one raw table that holds the lines of shared days once."""
    merged = merge_sheets(*[read_sheet(spark, path) for path in sheet_paths(data_dir).values()])
    target = f"{store_root(spark, data_dir, store_dir)}/merged_data"
    write_table(merged, target)
    return read_table(spark, target)


def union_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of both sheets, each tagged with its source sheet."""
    return read_sheets(spark, data_dir, tag="source_sheet")


def reconcile_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the raw table, then audit it against the sheets."""
    _, audit = store_raw(read_sheets(spark, data_dir), f"{store_root(spark, data_dir, store_dir)}/raw_data")
    return audit


def _workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/workbooks.parquet")


def workbook_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Decode the workbook folder into raw lines, store and audit them."""
    decoded = reliable_checkpoint(read_workbooks(_workbooks(spark, data_dir)))
    stored, _ = store_raw(decoded, f"{store_root(spark, data_dir, store_dir)}/raw_data")
    return stored


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header cell of the workbooks' yearly sheets and its normalised name."""
    return workbook_headers(_workbooks(spark, data_dir))


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "stage string, row_count bigint")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every batch stage and of each cleaning rule's rejects."""
    raw = raw_lines(spark, data_dir)
    filters = clean_ops.stage_filter_counts(raw).first()
    # Cleaning is cheaper than storing all columns of the clean lines; each stage reads only those it needs.
    clean = clean_ops.clean_transactions(raw)
    segments = rfm_ops.rfm_segments(clean)
    found = numbered_baskets(clean, DEFAULT_SUPPORT)
    itemsets = mining_ops.frequent_itemsets(found.rows, DEFAULT_SUPPORT, found.total, names=found.names)
    rules = mining_ops.filter_rules(mining_ops.association_rules(itemsets), DEFAULT_LIFT, DEFAULT_CONFIDENCE)
    counts = [
        ("raw_lines", filters["raw_lines"]),
        ("clean_lines", filters["clean_lines"]),
        ("customers", segments.count()),
        ("baskets", found.total),
        ("frequent_itemsets", itemsets.count()),
        ("rules", rules.count()),
        ("no_customer", filters["no_customer"]),
        ("cancelled", filters["cancelled"]),
        ("non_positive", filters["non_positive"]),
    ]
    return _counts_frame(spark, counts)


def full_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run ingest, cleaning, segmentation and rule mining in order, storing
    each output; report the stored row counts.

    Each stage reads the stored output of the one before, so a stage that
    fails stores nothing for itself or later stages, and a rerun commits a
    fresh complete set of outputs.
    """
    require_sheet_columns(spark, data_dir)
    root = store_root(spark, data_dir, store_dir)
    raw, _ = store_raw(read_sheets(spark, data_dir), f"{root}/raw_data")

    write_table(clean_ops.clean_transactions(raw), f"{root}/clean_data")
    clean = read_table(spark, f"{root}/clean_data")

    write_csv(rfm_ops.order_segments(rfm_ops.rfm_segments(clean)), f"{root}/customer_segments")

    write_csv(rules_csv_frame(mined_rules(clean)), f"{root}/market_basket_rules")

    counts = [
        ("raw_data", raw.count()),
        ("clean_data", clean.count()),
        ("customer_segments", load_segments(spark, f"{root}/customer_segments").count()),
        ("market_basket_rules", load_rules_csv(spark, f"{root}/market_basket_rules").count()),
    ]
    return spark.createDataFrame(counts, "output string, rows bigint")
