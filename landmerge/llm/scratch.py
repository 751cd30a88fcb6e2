"""Intermediate tables of one run, written to the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from landmerge.session import work_root


class Scratch:
    """Parquet tables below ``spark.checkpoint.dir`` that belong to one run.

    Writing a table cuts lineage: later steps read files that every executor
    reaches, so a lost executor costs a re-read and not a recomputation.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{work_root(spark)}/llm/{job}-{uuid.uuid4().hex[:12]}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and read it back."""
        where = f"{self.path}/{name}"
        df.write.parquet(where)
        self._made.add(where)
        return self.spark.read.schema(df.schema).parquet(where)

    def drop(self, *names: str) -> None:
        """Delete tables that :meth:`save` wrote in this run and nothing reads any more."""
        for name in names:
            where = f"{self.path}/{name}"
            if where not in self._made:
                raise ValueError(f"{name} was not written by this run")
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(where)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._made.remove(where)
