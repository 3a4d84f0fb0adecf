"""Session settings and the shared work folder.

Durable intermediate data (streaming checkpoints, sink tables, published tables of a job run)
goes under the folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a fresh folder of its own, as tests do; a cluster session without it is
refused, because a machine-local folder does not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "jobsignal", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions that lack one."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder; jobs keep durable state there")
    root = tempfile.mkdtemp(prefix="jobsignal-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), job, uuid.uuid4().hex)


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written once to a fresh folder under the checkpoint root and read back, so Spark plans with
    its measured size and a lost executor costs a re-read."""
    path = new_run_dir(df.sparkSession, what)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
