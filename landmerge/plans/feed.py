"""The feed: arrivals, the files they name, and what those files hold.

A :class:`Feed` ties the decoded event log to the object lines. Records are
parsed once per object version (a generation named by several arrivals is
parsed once) and can be staged to Parquet so that the later steps, which read
them several times, neither re-parse nor depend on a long lineage.
"""

from __future__ import annotations

import logging
import uuid
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.functions.names import ROUTE_LOAD
from landmerge.schema import DATA_COLUMNS, EXPECTED_HEADER, KEY
from landmerge.sources.lines import BROADCAST_VERSIONS, first_lines, lines_of, parse_lines

_log = logging.getLogger(__name__)


class Feed:
    """Arrivals plus the content of the object versions they name.

    ``decoded`` is the output of :func:`landmerge.sources.arrivals.decode_arrivals`;
    ``object_lines`` has ``generation, line_no, line``. Where :attr:`records` have
    been stored by an earlier feed, they can be given in its place.
    """

    def __init__(self, decoded: DataFrame, object_lines: DataFrame | None, staging_dir: str | None = None,
                 records: DataFrame | None = None):
        self.decoded = decoded
        if records is not None:
            self.records = records
        self.object_lines = object_lines
        self.staging_dir = staging_dir
        self._staged_paths: list[str] = []
        self._staged_tables: list[str] = []
        self._kept: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Store an intermediate result that is read several times, until :meth:`release`.

        With a staging folder it is written there: later plans then start from
        a file scan and stay short, and a lost executor loses nothing. Without
        one it is persisted.
        """
        if self.staging_dir is None:
            self._kept.append(df.persist())
            return self._kept[-1]
        path = f"{self.staging_dir}/kept-{len(self._staged_paths)}"
        df.write.parquet(path)
        self._staged_paths.append(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def keep_by_key(self, df: DataFrame) -> DataFrame:
        """As :meth:`keep`, dealt into buckets by ``order_id``.

        Spark reads the buckets as partitions, so later joins, aggregates and
        windows on the key do not shuffle these rows again.
        """
        if self.staging_dir is None:
            return self.keep(df)
        path = f"{self.staging_dir}/kept-{len(self._staged_paths)}"
        name = f"landmerge_staged_{uuid.uuid4().hex}"
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._staged_paths.append(path)
        self._staged_tables.append(name)
        df.write.format("parquet").bucketBy(buckets, KEY).sortBy(KEY).option("path", path).saveAsTable(name)
        return df.sparkSession.table(name)

    def keep_small(self, df: DataFrame) -> DataFrame:
        """As :meth:`keep`, for one side of a join: broadcast unless it has very many rows.

        The other side is then joined where it lies. Shuffled by version or
        arrival, a file with a large share of all records would end in one task.
        """
        kept = self.keep(df)
        return F.broadcast(kept) if kept.count() <= BROADCAST_VERSIONS else kept

    # -- arrivals -----------------------------------------------------------
    @cached_property
    def loadable(self) -> DataFrame:
        """Arrivals routed ``load``: ``seq, generation, received_at, uri, bucket, name``."""
        return self.decoded.where(F.col("route") == ROUTE_LOAD).select(
            "seq", "generation", "received_at", "uri", "bucket", "name", "time_created"
        )

    @cached_property
    def _lines_and_count(self):
        return lines_of(self.object_lines, self.loadable.select("generation"))

    @property
    def lines(self) -> DataFrame:
        """Lines of the versions named by loadable arrivals."""
        return self._lines_and_count[0]

    # -- records ------------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        """Every record of every loadable version, checked and typed.

        When a staging folder is given, the parsed records are written there
        once and read back, which cuts the lineage and spares re-parsing;
        otherwise they are persisted until :meth:`release`.
        """
        parsed = parse_lines(self.lines, self._lines_and_count[1])
        # Raw text is kept for bad records only, which the quarantine needs.
        parsed = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        if self.staging_dir is None:
            # Without a staging folder the records are persisted instead. Either
            # way later filters (good records, bad records) read materialised
            # rows: pushed through the parsing projections, a filter on the
            # reason would repeat the field split for every field it inspects.
            self._kept.append(parsed.persist())
            return self._kept[-1]
        path = f"{self.staging_dir}/records"
        parsed.write.mode("overwrite").parquet(path)
        self._staged_paths.append(path)
        return parsed.sparkSession.read.parquet(path)

    @cached_property
    def version_stats(self) -> DataFrame:
        """Per version: ``rows_read``, ``bad_rows`` and ``first_bad_line``."""
        bad = F.col("reason").isNotNull()
        return self.records.groupBy("generation").agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(bad).alias("bad_rows"),
            F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
        )

    @cached_property
    def validation(self) -> DataFrame:
        """One row per loadable arrival with its file's record counts.

        A version without lines (zero bytes, or no content at all) reads as
        zero records and is valid.
        """
        v = self.loadable.join(self.version_stats, "generation", "left")
        return self.keep(v.select(
            "seq",
            "generation",
            "received_at",
            "uri",
            F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
            F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
            (F.coalesce("bad_rows", F.lit(0)) == 0).alias("valid"),
            F.col("first_bad_line"),
        ))

    @cached_property
    def valid_arrivals(self) -> DataFrame:
        """Loadable arrivals whose file has no bad record."""
        return self.validation.where("valid").select("seq", "generation", "received_at", "uri")

    @cached_property
    def good(self) -> DataFrame:
        """Good records per version: ``generation, line_no`` and the seven fields."""
        return self.records.where(F.col("reason").isNull()).select(
            "generation", "line_no", *DATA_COLUMNS
        )

    @cached_property
    def version_keys(self) -> DataFrame:
        """Per version and key: occurrences ``m`` and the key's last record ``last``.

        ``last`` holds the six non-key fields of the record with the greatest
        ``line_no``. Records are dealt out by key alone, so a version holding a
        large share of all lines is split over many tasks.
        """
        vals = F.struct(*[F.col(c) for c in DATA_COLUMNS[1:]])
        buckets = int(self.good.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return self.keep_by_key(self.good.repartition(buckets, KEY).groupBy("order_id", "generation").agg(
            F.count(F.lit(1)).alias("m"),
            F.max_by(vals, "line_no").alias("last"),
        ))

    def typed_scan(self) -> DataFrame:
        """Good records of every loadable arrival, one copy per arrival."""
        return self.loadable.select("seq", "generation").join(self.good, "generation").select(
            "seq", "line_no", *DATA_COLUMNS
        )

    def staged_source(self) -> DataFrame:
        """Good records of every valid file, stamped with their lineage."""
        return self.valid_arrivals.join(self.good, "generation").select(
            "seq",
            "line_no",
            *DATA_COLUMNS,
            F.col("received_at").alias("loaded_at"),
            F.col("uri").alias("source_file"),
        )

    def quarantine(self) -> DataFrame:
        """Every bad record of every loadable arrival, with its reason."""
        bad = self.records.where(F.col("reason").isNotNull()).select(
            "generation", "line_no", "line", "reason"
        )
        return self.loadable.select("seq", "generation", "uri").join(bad, "generation").select(
            "seq", F.col("uri").alias("source_file"), "line_no", "line", "reason"
        )

    def header_check(self) -> DataFrame:
        """Classify the first line of each loadable arrival's file."""
        from landmerge.functions.csv_record import parse_records, strip_one_cr

        heads = first_lines(self.lines).select(
            "generation", strip_one_cr(F.col("first_line")).alias("first_line")
        )
        heads = parse_records(heads, "first_line", ["generation", "first_line"]).select(
            "generation", "first_line", "reason"
        )
        no_bom = F.regexp_replace("first_line", r"^\uFEFF", "")
        status = (
            F.when(F.col("first_line").isNull(), F.lit("none"))
            .when(no_bom == F.lit(EXPECTED_HEADER), F.lit("expected"))
            .when(F.col("reason").isNull(), F.lit("data"))
            .otherwise(F.lit("other"))
        )
        return (
            self.loadable.select("seq", "generation")
            .join(heads, "generation", "left")
            .select("seq", "first_line", status.alias("header_status"))
        )

    def repeated_keys_in_files(self, target: DataFrame) -> DataFrame:
        """Keys found in more than one good record of a loadable arrival's file."""
        rep = self.good.groupBy("generation", "order_id").agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(F.struct(*DATA_COLUMNS)).alias("versions"),
        ).where(F.col("occurrences") > 1)
        in_target = target.select("order_id").distinct().withColumn("in_current_orders", F.lit(True))
        return (
            self.loadable.select("seq", "generation")
            .join(rep, "generation")
            .join(in_target, "order_id", "left")
            .select(
                "seq",
                "order_id",
                F.col("occurrences").cast("bigint").alias("occurrences"),
                (F.col("versions") == 1).alias("identical"),
                F.coalesce("in_current_orders", F.lit(False)).alias("in_current_orders"),
            )
        )

    def release(self) -> None:
        """Drop staged records written by this feed, on success or failure.

        A delete that fails is logged: it must not hide the load's own outcome.
        """
        for df in self._kept:
            df.unpersist()
        self._kept.clear()
        if not self._staged_paths:
            return
        spark = self.decoded.sparkSession
        for name in self._staged_tables:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._staged_tables.clear()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for p in self._staged_paths:
            try:
                path = jvm.org.apache.hadoop.fs.Path(p)
                path.getFileSystem(conf).delete(path, True)
            except Exception:
                _log.warning("could not delete staged records at %s", p, exc_info=True)
        self._staged_paths.clear()


def version_diffs(feed: Feed) -> DataFrame:
    """For each object name uploaded in several versions, the records each
    version added or removed compared with the version before it.

    Records are a version's good records as seven typed fields, compared as
    multisets with nulls equal. Both versions' record counts go into one
    signed aggregate (old counts negative, new positive), so no record is
    joined against another and a large version is spread over many tasks.
    """
    from landmerge.functions.running import lag_within

    versions = feed.loadable.select("bucket", "name", "generation").distinct()
    pairs = lag_within(versions, ["bucket", "name"], "generation", [], prefix="old_").select(
        "bucket", "name", "old_generation", F.col("generation").alias("new_generation"),
    ).where(F.col("old_generation").isNotNull())
    counts = feed.good.groupBy("generation", *DATA_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    old = pairs.join(counts.withColumnRenamed("generation", "old_generation"), "old_generation").select(
        "name", "old_generation", "new_generation", *DATA_COLUMNS, (-F.col("c")).alias("delta")
    )
    new = pairs.join(counts.withColumnRenamed("generation", "new_generation"), "new_generation").select(
        "name", "old_generation", "new_generation", *DATA_COLUMNS, F.col("c").alias("delta")
    )
    net = (
        old.unionByName(new)
        .groupBy("name", "old_generation", "new_generation", *DATA_COLUMNS)
        .agg(F.sum("delta").alias("delta"))
        .where(F.col("delta") != 0)
    )
    return net.select(
        "name",
        "old_generation",
        "new_generation",
        F.when(F.col("delta") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *DATA_COLUMNS,
        F.explode(F.array_repeat(F.lit(1), F.abs("delta").cast("int"))).alias("_"),
    ).drop("_")
