"""Table storage: whole snapshots in Parquet, files by key, and catalog lifecycle.

A table state is written to a new folder; Spark's committer drops a
``_SUCCESS`` marker only once every file is in place, so a reader that takes
the newest marked folder never sees a partial state.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def snapshot_name(version: int) -> str:
    return f"v={version:020d}"


def write_snapshot(df: DataFrame, table_root: str, version: int | None = None) -> str:
    """Write ``df`` as a new whole state of the table at ``table_root``."""
    version = time.time_ns() if version is None else version
    path = f"{table_root.rstrip('/')}/{snapshot_name(version)}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_by_key(df: DataFrame, path: str, buckets: int, key: str, folders: Sequence[str] = (), **options: str) -> None:
    """Write ``df`` to ``path`` in files that each hold rows of one hash bucket of ``key``, below ``folders``."""
    name = f"landmerge_written_{uuid.uuid4().hex}"
    writer = df.write.options(**options).option("path", path).bucketBy(buckets, key).sortBy(key)
    (writer.partitionBy(*folders) if folders else writer).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")  # the files stay


def read_by_key(spark: SparkSession, path: str, schema: StructType, buckets: int, key: str, folders: Sequence[str]) -> DataFrame:
    """Read what :func:`write_by_key` wrote; joins, aggregates and windows on ``key`` need not shuffle it."""
    name = f"landmerge_read_{uuid.uuid4().hex}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(folders)}) "
              f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def create_table(spark: SparkSession, name: str, schema: StructType, comment: str = "",
                 location: str | None = None) -> bool:
    """Create a Parquet table from a declared schema unless it exists.

    Creates the namespace first. Returns True when the table was created.
    Errors other than an existing table propagate.
    """
    parts = name.split(".")
    if len(parts) > 1:
        ns = ".".join(parts[:-1])
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
    if spark.catalog.tableExists(name):
        return False
    opts = {"path": location} if location else {}
    spark.catalog.createTable(name, source="parquet", schema=schema, description=comment or None, **opts)
    return True


def drop_namespace(spark: SparkSession, name: str) -> bool:
    """Drop a namespace with all its tables; absence is fine.

    Returns True when the namespace existed.
    """
    existed = spark.catalog.databaseExists(name)
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
    return existed
