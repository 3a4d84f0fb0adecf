"""Append-only, replay-safe sinks for ``foreachBatch``.

A micro-batch appends its rows tagged with the batch id. After a stop, the stream replays an
uncommitted batch with the same id and the same input, so a replay appends rows identical to
those of the first attempt; readers take the latest batch's row per key, for which identical
copies are the same answer. Nothing is ever deleted or overwritten, and a write cut off midway
leaves only Spark's hidden temporary files, which readers skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def append_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Append one micro-batch's rows, tagged with its batch id."""
    w = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(table_dir)


def read_log(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """All appended rows with their batch id (empty when nothing was written yet)."""
    try:
        return spark.read.parquet(table_dir)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0).cast("bigint"))
        raise


def read_latest(spark: SparkSession, table_dir: str, keys: list[str], schema) -> DataFrame:
    """The current table of an upsert log: for each key, its row from the latest batch."""
    log = read_log(spark, table_dir, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN)).alias("v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def read_file_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows committed by a streaming file sink (its metadata log decides which files count)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise
