"""Streaming jobs over the yearly sheets.

Each job reads both sheets as streams, cleans the lines as the batch jobs
do and keeps a stored result up to date. No row is dropped for lateness, so
no watermark is set; state is keyed by product, country, customer or
invoice. Every job runs with an available-now trigger: it processes all
input present, stops, and can be run again later to pick up new files; a
rerun after a stop resumes from its checkpoint in ``store_dir``, by default
the data folder's own store. Where files that a stream has read were replaced or
removed, it starts again from the files present. Each returns its stored result as it stands after the run (see :mod:`tillroll.streaming.state`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import canonical_id, money, safe_ratio
from tillroll.plans.common import store_root
from tillroll.sources.inputs import input_files, result_folder
from tillroll.sources.sheets import sheet_paths
from tillroll.streaming.sources import clean_line_stream
from tillroll.streaming.state import append_log, resolve, run_until_drained


def _root(spark: SparkSession, data_dir: str, store_dir: str | None, name: str) -> str:
    """Folder of a stream's state and result; a new one once sheet files that it has read were replaced or removed."""
    files = input_files(spark, list(sheet_paths(data_dir).values()))
    return result_folder(spark, f"{store_root(spark, data_dir, store_dir)}/{name}", set(files))


def _start(frame: DataFrame, mode: str, sink, checkpoint: str):
    writer = (
        frame.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    writer = writer.foreachBatch(sink) if callable(sink) else sink(writer)
    return writer.start()


def _drain(*queries) -> None:
    for query in queries:
        run_until_drained(query)


def clean_lines_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append every kept line to the clean table as it arrives.

    The Parquet file sink commits each batch in its own log, so a restart
    neither loses nor repeats rows; the result is read through that log.
    """
    root = _root(spark, data_dir, store_dir, "clean_stream")
    table = f"{root}/table"
    query = (
        clean_line_stream(spark, data_dir)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return spark.read.parquet(table)


def product_revenue_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep revenue and label per stock code up to date."""
    root = _root(spark, data_dir, store_dir, "product_revenue_stream")
    running = clean_line_stream(spark, data_dir).groupBy("stockcode").agg(
        F.max("description").alias("description"),
        F.sum(money("total_revenue")).alias("revenue"),
    )
    query = _start(running, "update", append_log(f"{root}/log"), f"{root}/checkpoint")
    _drain(query)
    schema = T.StructType(
        [
            T.StructField("stockcode", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("revenue", T.DecimalType(38, 4)),
        ]
    )
    current = resolve(spark, root, schema, ["stockcode"])
    return current.select("stockcode", "description", F.col("revenue").cast("double").alias("revenue"))


def kpis_by_country_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep per-country revenue, distinct customers and distinct invoices
    up to date.

    The stream keeps revenue per country, customer and invoice, from which
    all figures follow exactly however many batches an invoice comes in.
    """
    root = _root(spark, data_dir, store_dir, "country_invoices_stream")
    keys = ["country", "customer", "invoice"]
    lines = clean_line_stream(spark, data_dir).filter(F.col("country").isNotNull())
    lines = lines.withColumn("customer", F.col("customer_id").cast("string"))
    running = lines.groupBy(*keys).agg(F.sum(money("total_revenue")).alias("revenue"))
    _drain(_start(running, "update", append_log(f"{root}/log"), f"{root}/checkpoint"))
    schema = T.StructType([*[T.StructField(key, T.StringType()) for key in keys], T.StructField("revenue", T.DecimalType(38, 4))])
    current = resolve(spark, root, schema, keys).groupBy("country").agg(
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.count_distinct("customer").alias("total_customers"),
        F.count_distinct("invoice").alias("invoices"),
    )
    return current.select(
        "country", "total_revenue", "total_customers", safe_ratio("total_revenue", "invoices").alias("avg_order_value")
    )


def rfm_metrics_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep each customer's last purchase, distinct invoices and spend up to
    date from the dated clean lines, by way of the same figures per invoice."""
    root = _root(spark, data_dir, store_dir, "customer_invoices_stream")
    keys = ["customer_id", "invoice"]
    dated = (
        clean_line_stream(spark, data_dir)
        .withColumn("customer_id", canonical_id("customer_id"))
        .filter(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    )
    running = dated.groupBy(*keys).agg(
        F.max("invoice_date").alias("last_purchase"),
        F.sum(money("total_revenue")).alias("monetary"),
    )
    _drain(_start(running, "update", append_log(f"{root}/log"), f"{root}/checkpoint"))
    schema = T.StructType(
        [
            *[T.StructField(key, T.StringType()) for key in keys],
            T.StructField("last_purchase", T.TimestampNTZType()),
            T.StructField("monetary", T.DecimalType(38, 4)),
        ]
    )
    return resolve(spark, root, schema, keys).groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        # One row per invoice.
        F.count("invoice").alias("frequency"),
        F.sum("monetary").cast("double").alias("monetary"),
    )


def baskets_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Grow each invoice's basket of distinct descriptions as lines arrive."""
    root = _root(spark, data_dir, store_dir, "baskets_stream")
    lines = clean_line_stream(spark, data_dir).filter(
        F.col("invoice").isNotNull() & F.col("description").isNotNull()
    )
    running = lines.groupBy("invoice").agg(F.collect_set("description").alias("items"))
    query = _start(running, "update", append_log(f"{root}/log"), f"{root}/checkpoint")
    _drain(query)
    schema = T.StructType(
        [T.StructField("invoice", T.StringType()), T.StructField("items", T.ArrayType(T.StringType()))]
    )
    current = resolve(spark, root, schema, ["invoice"])
    return current.select("invoice", F.array_sort("items").alias("items"))
