"""Association rules as text: the published rule sheet and rule CSV files.

On disk each side of a rule is its items joined by ', '. Reading splits at
every comma and strips the parts, so a product name that contains a comma
becomes two items and surrounding spaces are lost; inside the jobs rules
keep item arrays and only the file boundary uses text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import itemset_text, parse_itemset, to_number
from tillroll.operators.cleaning import require_columns
from tillroll.sources.tables import read_csv

RULE_TEXT_COLUMNS = ("antecedents", "consequents", "support", "confidence", "lift")

RULES_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RULE_TEXT_COLUMNS])

LOADED_RULES_SCHEMA = T.StructType(
    [
        T.StructField("antecedents", T.StringType()),
        T.StructField("consequents", T.StringType()),
        T.StructField("support", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("lift", T.DoubleType()),
        T.StructField("antecedent_items", T.ArrayType(T.StringType())),
        T.StructField("consequent_items", T.ArrayType(T.StringType())),
    ]
)


def load_rules(table: DataFrame) -> DataFrame:
    """Coerce a rule table held as text: numbers parsed leniently, both item
    lists parsed into arrays. Every row is kept, repeats included."""
    require_columns(table, RULE_TEXT_COLUMNS, "rule table")
    return table.select(
        F.col("antecedents").cast("string").alias("antecedents"),
        F.col("consequents").cast("string").alias("consequents"),
        to_number("support").alias("support"),
        to_number("confidence").alias("confidence"),
        to_number("lift").alias("lift"),
        parse_itemset("antecedents").alias("antecedent_items"),
        parse_itemset("consequents").alias("consequent_items"),
    )


def read_rule_sheet(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    """The published rule sheet (Parquet) as loaded rules; a missing file gives
    an empty table."""
    try:
        table = spark.read.parquet(path)
    except Exception as err:  # a missing path surfaces as an analysis error
        if missing_ok and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], LOADED_RULES_SCHEMA)
        raise
    return load_rules(table)


def rules_csv_frame(rules: DataFrame) -> DataFrame:
    """Mined rules (item arrays) in their CSV layout: sorted, ', '-joined text."""
    return rules.select(
        itemset_text("antecedents").alias("antecedents"),
        itemset_text("consequents").alias("consequents"),
        "support",
        "confidence",
        "lift",
    )


def load_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored rule CSV as loaded rules; a missing table gives an empty one."""
    table = read_csv(spark, path, RULES_TEXT_SCHEMA, missing_ok=True, line_breaks=True)
    if table is None:
        return spark.createDataFrame([], LOADED_RULES_SCHEMA)
    return load_rules(table)
