"""Stored results of stateful streams.

Running state lives in Spark's state store, checkpointed with the query. Each
micro-batch appends the rows it changed to a log folder partitioned by batch
id. When a batch is replayed after a failure it appends the very same rows
again, so readers that take the newest batch per key see every batch exactly
once.

After a run the resolved result is stored as a snapshot that records the
last batch it covers; the next read takes the snapshot plus only the log
partitions of later batches, so reading never rescans the whole history.
Nothing is rewritten or deleted per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.tables import no_such_path, read_table, write_table


def append_log(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows, tagged with
    the batch id, to the log at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").partitionBy("batch_id").parquet(path)

    return write


def read_log(spark: SparkSession, path: str, schema: T.StructType, after: int | None = None) -> DataFrame:
    """Rows of a log, optionally only of batches after ``after``; empty when
    nothing has been written yet."""
    fields = list(schema.fields) + [T.StructField("batch_id", T.LongType())]
    full = T.StructType(fields)
    try:
        log = spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if not no_such_path(error):
            raise
        return spark.createDataFrame([], full)
    return log if after is None else log.filter(F.col("batch_id") > F.lit(after))


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest batch for every key."""
    values = F.struct(*[name for name in log.columns if name not in (*keys, "batch_id")])
    return log.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("_newest")).select(*keys, "_newest.*")


def resolve(spark: SparkSession, root: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Current result of a stream's log at ``root``: the newest row per key.

    Starts from the stored snapshot, if any, and reads only later batches;
    then stores the result as the new snapshot and returns it as stored.
    """
    snapshot = read_table(spark, f"{root}/snapshot", missing_ok=True)
    upto = None
    if snapshot is not None:
        upto = snapshot.agg(F.max("batch_id")).first()[0]
    log = read_log(spark, f"{root}/log", schema, after=upto)
    newest = log.agg(F.max("batch_id")).first()[0]
    if newest is None and snapshot is not None:
        return snapshot.drop("batch_id")
    current = latest_per_key(log if snapshot is None else snapshot.unionByName(log), keys)
    mark = newest if newest is not None else -1
    write_table(current.withColumn("batch_id", F.lit(mark).cast("bigint")), f"{root}/snapshot")
    return read_table(spark, f"{root}/snapshot").drop("batch_id")


def run_until_drained(query) -> None:
    """Block until an available-now query has processed all input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
