"""Writing result tables without deleting anything.

Every write goes into a folder that does not exist yet (``mode("errorifexists")``). Tables that
change over time - the published tables, the current-postings table - are versioned: each
version is a new folder, and a small append-only log next to it records the versions that were
completed. Readers take the latest logged version, so a write cut off midway is never read and
is simply redone by the next run.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.postings import LATEST_COLUMNS, clean_postings, merge_latest
from ..schemas import JOB_POSTINGS
from ..session import new_run_dir

VERSION_LOG = "_versions"


def new_version_id() -> str:
    """Sortable, unique id of one write: UTC time to the microsecond plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` into the new folder ``path`` and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_result(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a job's table into a fresh folder of this run under the checkpoint root."""
    return write_table(df, os.path.join(new_run_dir(spark, "tables"), name))


def append_record(spark: SparkSession, log_dir: str, record: dict) -> None:
    """Append one JSON record to a small log folder."""
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string").coalesce(1).write.mode("append").text(log_dir)


def latest_record(spark: SparkSession, log_dir: str) -> dict | None:
    """The record with the greatest ``version`` in a log folder, or None when there is none."""
    try:
        log = spark.read.text(log_dir)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise
    version = F.get_json_object(F.col("value"), "$.version")
    rows = log.filter(version.isNotNull()).orderBy(version.desc()).limit(1).collect()
    return json.loads(rows[0]["value"]) if rows else None


class CurrentPostings:
    """A table holding the latest version of every posting link, updated by merging raw batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        latest = latest_record(self.spark, os.path.join(self.path, VERSION_LOG))
        if latest is None:
            empty = self.spark.createDataFrame([], JOB_POSTINGS)
            return clean_postings(empty, keep_processed_time=True).select(LATEST_COLUMNS)
        return self.spark.read.parquet(latest["data"])

    def merge(self, raw_batch: DataFrame) -> DataFrame:
        """Merge a raw postings batch: a stored row is replaced only by a later version of its link."""
        version = new_version_id()
        data = os.path.join(self.path, f"v={version}")
        merge_latest(self.read(), raw_batch).write.mode("errorifexists").parquet(data)
        append_record(self.spark, os.path.join(self.path, VERSION_LOG), {"version": version, "data": data})
        return self.read()
