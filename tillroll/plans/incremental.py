"""Per-customer purchase metrics maintained by merging batches of lines.

The store holds, per committed version, the full metrics table (one row per
customer) and the (customer, invoice) pairs that version added. A merge
finds the batch's pairs not seen before with an anti-join against the
earlier pair folders, adds their count to each customer's frequency, and
folds the batch's latest date and exact spend into the metrics with a full
outer join. A manifest written last commits the version and names every
merged batch and pair folder. A batch already named in the manifest is
skipped, so merging it again changes nothing, and a merge stopped before
its manifest leaves the previous version in force.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import money
from tillroll.operators.cleaning import clean_transactions
from tillroll.operators.rfm import dated_customer_lines
from tillroll.plans.common import store_root
from tillroll.sources.inputs import input_files, result_folder
from tillroll.sources.sheets import SHEET_TABLES, read_sheet, sheet_paths
from tillroll.sources.tables import no_such_path

METRICS_SCHEMA = "customer_id string, last_purchase timestamp_ntz, frequency bigint, monetary decimal(38,4)"
MANIFEST_SCHEMA = "version string, batches array<string>, pair_folders array<string>"


def _manifest(spark: SparkSession, store: str):
    try:
        manifests = (
            spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").json(f"{store}/manifests")
        )
    except AnalysisException as error:
        if not no_such_path(error):
            raise
        return None
    return manifests.orderBy(F.col("version").desc()).first()


def current_metrics(spark: SparkSession, store: str) -> DataFrame:
    """The committed metrics table (exact spend as decimal), empty if none."""
    manifest = _manifest(spark, store)
    if manifest is None:
        return spark.createDataFrame([], METRICS_SCHEMA)
    return spark.read.parquet(f"{store}/metrics/{manifest['version']}")


def merged_batches(spark: SparkSession, store: str) -> set[str]:
    """The ids of all batches in the store."""
    manifest = _manifest(spark, store)
    return set(manifest["batches"]) if manifest else set()


def merge_batch(spark: SparkSession, store: str, lines: DataFrame, *batch_ids: str) -> DataFrame:
    """Merge one batch of clean lines into the metrics store; returns the
    committed metrics after the merge. A batch made of several parts has an
    id for each, and is skipped if the store has them all."""
    manifest = _manifest(spark, store)
    batches = list(manifest["batches"]) if manifest else []
    folders = list(manifest["pair_folders"]) if manifest else []
    if set(batch_ids) <= set(batches):
        return current_metrics(spark, store)

    dated = dated_customer_lines(lines)
    pairs = dated.filter(F.col("invoice").isNotNull()).select("customer_id", "invoice").distinct()
    if folders:
        seen = spark.read.parquet(*[f"{store}/pairs/{v}" for v in folders])
        pairs = pairs.join(seen, ["customer_id", "invoice"], "left_anti")

    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    pairs.write.parquet(f"{store}/pairs/{version}")
    new_pairs = spark.read.parquet(f"{store}/pairs/{version}")

    delta = dated.groupBy("customer_id").agg(
        F.max("invoice_date").alias("d_last"),
        F.sum(money("total_revenue")).alias("d_money"),
    )
    added = new_pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("d_freq"))
    change = delta.join(added, "customer_id", "full")
    merged = current_metrics(spark, store).join(change, "customer_id", "full").select(
        "customer_id",
        F.greatest("last_purchase", "d_last").alias("last_purchase"),
        (F.coalesce("frequency", F.lit(0)) + F.coalesce("d_freq", F.lit(0))).cast("bigint").alias("frequency"),
        (F.coalesce("monetary", F.lit(0)) + F.coalesce("d_money", F.lit(0))).cast("decimal(38,4)").alias("monetary"),
    )
    merged.write.parquet(f"{store}/metrics/{version}")

    record = spark.createDataFrame([(version, batches + list(batch_ids), folders + [version])], MANIFEST_SCHEMA)
    record.coalesce(1).write.json(f"{store}/manifests/{version}")
    return current_metrics(spark, store)


def rfm_metrics_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the clean lines of each yearly sheet, in order, into the stored
    per-customer metrics; returns the stored table.

    Later calls go on with the same table, in ``store_dir`` or by default
    the data folder's own store: they merge the files that are new. If files
    merged earlier were replaced or removed, the table is built anew.
    """
    paths = sheet_paths(data_dir)
    files = {name: input_files(spark, [paths[name]]) for name in SHEET_TABLES}
    root = f"{store_root(spark, data_dir, store_dir)}/customer_metrics"
    store = result_folder(spark, root, {stamp for stamps in files.values() for stamp in stamps})
    for stamps in files.values():
        merged = merged_batches(spark, store)
        fresh = {stamp: path for stamp, path in stamps.items() if stamp not in merged}
        if fresh:
            merge_batch(spark, store, clean_transactions(read_sheet(spark, *fresh.values())), *fresh)
    return current_metrics(spark, store).select(
        "customer_id", "last_purchase", "frequency", F.col("monetary").cast("double").alias("monetary")
    )
