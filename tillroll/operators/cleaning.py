"""Cleaning of raw invoice lines.

Every operator here is a narrow transformation (filters and projections), so
the whole cleaning step fuses into the Parquet scan as one stage with no
shuffle, and the filters on the scanned columns are pushed to the reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import (
    is_missing,
    line_revenue,
    null_if_nan,
    parse_local_time,
    starts_with,
)

CANCEL_PREFIX = "C"

CLEAN_COLUMNS = (
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
    "total_revenue",
)

REQUIRED_FOR_CLEANING = ("customer_id", "invoice", "quantity", "price", "invoice_date")


def require_columns(present: DataFrame | set[str], columns, what: str = "input") -> None:
    """Fail with a clear message when a table or set of names lacks any of ``columns``."""
    names = present if isinstance(present, set) else present.columns
    missing = [c for c in columns if c not in names]
    if missing:
        raise KeyError(f"{what} lacks required column(s): {', '.join(missing)}")


def has_customer(customer: Column | str = "customer_id") -> Column:
    """A line names a customer: the id is neither NULL nor NaN."""
    return ~F.coalesce(is_missing(customer), F.lit(True))


def is_cancellation(invoice: Column | str = "invoice", prefix: str = CANCEL_PREFIX) -> Column:
    """Invoice text starts with the (case-sensitive) cancellation prefix."""
    return starts_with(invoice, prefix)


def is_positive(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Quantity and price both above zero; NULL or NaN fails.

    Written as plain conjuncts so the comparisons reach the Parquet reader
    and prune row groups; a NULL side makes the whole test NULL, which a
    filter drops.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q > 0) & (p > 0) & ~F.isnan(p)


def is_clean(prefix: str = CANCEL_PREFIX) -> Column:
    """A raw line passes every cleaning rule."""
    return has_customer() & ~is_cancellation("invoice", prefix) & is_positive()


def drop_anonymous(df: DataFrame) -> DataFrame:
    """Keep lines that name a customer."""
    return df.filter(has_customer())


def drop_cancellations(df: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Drop lines whose invoice text starts with ``prefix``; NULL invoices stay."""
    return df.filter(~is_cancellation("invoice", prefix))


def keep_positive(df: DataFrame) -> DataFrame:
    """Keep lines with quantity > 0 and price > 0."""
    return df.filter(is_positive())


def with_revenue(df: DataFrame, name: str = "total_revenue") -> DataFrame:
    """Add exact line revenue, quantity x price, as a double.

    Prices beyond the range of exact decimals are multiplied as doubles.
    """
    exact = line_revenue("quantity", "price").cast("double")
    return df.withColumn(name, F.coalesce(exact, F.col("quantity") * null_if_nan("price")))


def with_invoice_date(df: DataFrame) -> DataFrame:
    """Name the date column ``invoice_date`` and make it a zone-less timestamp.

    ``invoicedate`` is renamed only when ``invoice_date`` is absent. Text is
    parsed leniently (bad text gives NULL); timestamps are kept as local time.
    """
    if "invoice_date" not in df.columns and "invoicedate" in df.columns:
        df = df.withColumnRenamed("invoicedate", "invoice_date")
    if "invoice_date" not in df.columns:
        return df
    dtype = df.schema["invoice_date"].dataType
    if isinstance(dtype, T.StringType):
        parsed = parse_local_time("invoice_date")
    else:
        parsed = F.col("invoice_date").cast("timestamp_ntz")
    return df.withColumn("invoice_date", parsed)


def clean_transactions(raw: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Clean raw lines: drop guest, cancelled and non-positive lines, parse
    dates and add line revenue.

    Repeated lines stay repeated and cancellations are not netted off. Lines
    whose date cannot be parsed stay, with a NULL date. Columns beyond the
    standard ones pass through after them.
    """
    if "invoice_date" not in raw.columns and "invoicedate" in raw.columns:
        raw = raw.withColumnRenamed("invoicedate", "invoice_date")
    require_columns(raw, REQUIRED_FOR_CLEANING, "raw lines")
    kept = raw.filter(is_clean(prefix))
    out = with_revenue(with_invoice_date(kept))
    extras = [c for c in out.columns if c not in CLEAN_COLUMNS]
    present = [c for c in CLEAN_COLUMNS if c in out.columns]
    return out.select(*present, *extras)


def reject_reason(prefix: str = CANCEL_PREFIX) -> Column:
    """First cleaning rule a raw line fails, or NULL if it is kept."""
    return (
        F.when(~has_customer(), F.lit("no_customer"))
        .when(is_cancellation("invoice", prefix), F.lit("cancelled"))
        .when(~F.coalesce(is_positive(), F.lit(False)), F.lit("non_positive"))
    )


def cleaning_rejects(raw: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Raw lines that cleaning drops, each with the first rule it fails."""
    return raw.withColumn("reason", reject_reason(prefix)).filter(F.col("reason").isNotNull())


def stage_filter_counts(raw: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Raw row count, clean row count and, independently, the rows each cleaning rule rejects.

    One pass over the raw lines; the rule counts overlap.
    """
    return raw.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(is_clean(prefix)).alias("clean_lines"),
        F.count_if(~has_customer()).alias("no_customer"),
        F.count_if(is_cancellation("invoice", prefix)).alias("cancelled"),
        F.count_if(~F.coalesce(is_positive(), F.lit(False))).alias("non_positive"),
    )
