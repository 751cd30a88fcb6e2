"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Runtime SQL settings the jobs apply; all are standard Spark options.
# Broadcasts are decided from measured sizes only: the planner's estimate
# for Parquet comes from compressed file bytes and can be far too small, so
# estimate-based broadcast is off, and adaptive execution converts a join to
# a broadcast once the shuffle output of one side has been measured below
# its threshold. Skewed partitions of sort-merge joins are split, and plan
# text is capped.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Partitions of a table are the folders found at its location.
    "spark.sql.hive.manageFilesourcePartitions": "false",
    # The plans join and union shared sub-plans many times; their full text,
    # which Spark renders for every execution, can outgrow the driver heap.
    "spark.sql.maxPlanStringLength": "100000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` to the session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables, staging data and stream checkpoints go below it, so that
    every executor of a cluster sees them. The setting must be present.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work root for one run of a job."""
    configure(spark)
    return f"{work_root(spark)}/landmerge/{job}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, factor: int = 2) -> DataFrame:
    """Spread a scan of which some task would read more than twice its share.

    Large inputs come in many file splits and pass through unchanged. A small
    file is one split, and of a large table a filter may leave rows in a few
    splits only; such rows are redistributed round-robin, so the CPU-bound steps
    after it (record parsing) use every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    held = df.select(F.spark_partition_id().alias("split")).groupBy("split").count()
    rows, most = held.agg(F.sum("count"), F.max("count")).first()
    return df.repartition(cores * factor) if rows and most * cores > 2 * rows else df
