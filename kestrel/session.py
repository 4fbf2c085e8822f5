"""Session settings and shared storage locations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for; callers that build their own session can apply them with
# `tune(spark)` (before starting streams: a stream keeps the state store it was started with).
# AQE re-plans joins and coalesces shuffle partitions at runtime, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # stream de-duplication keeps every key seen; RocksDB keeps that state off the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "kestrel", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests; on a cluster, use the cluster's own session."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.session.timeZone", "UTC"))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def tune(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Outputs, checkpoints and stream state go below it, so they survive the loss of any executor.
    Only when the setting is absent (a local run) a fresh temporary folder is taken and registered
    as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    d = conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share; "
                         "a temporary folder of one machine can't hold the results of a cluster")
    d = tempfile.mkdtemp(prefix="kestrel-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df, label: str = "stage"):
    """Write `df` once as a Parquet table in a fresh folder below the shared folder and return a
    DataFrame reading it.  Used where several steps read the same intermediate result: the
    lineage is cut (a lost executor does not recompute the upstream plan) and, unlike an eager
    `checkpoint()`, the input is computed only once.  Staged folders are scratch data of the run."""
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def numbered(df, label: str = "numbered"):
    """`df` as a staged table with a key for every row: row (all columns of `df` in one struct, so that
    their names can't clash with others) and _row (unique, and the same whenever the table is read)."""
    return stage(df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("_row")), label)
