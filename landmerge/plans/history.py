"""The write history the target does not keep.

Every accepted arrival writes each key it carries: it inserts the key's
records when the table lacks the key, or rewrites every table row holding
it. :class:`History` derives those writes from an :class:`IngestPlan`, with
the values each rewrite replaced, and the reports built on them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.functions.running import lag_by_key, lag_within, running_agg, running_sum
from landmerge.plans.ingest import IngestPlan
from landmerge.schema import LINEAGE_COLUMNS, NON_KEY_DATA_COLUMNS, TARGET_COLUMNS

_VALUE_COLUMNS = NON_KEY_DATA_COLUMNS


class History:
    def __init__(self, plan: IngestPlan):
        self.plan = plan

    @cached_property
    def writes(self) -> DataFrame:
        return self.plan.actions

    def change_log(self) -> DataFrame:
        """``seq, order_id, action, rows`` for every write."""
        return self.writes.select("seq", "order_id", "action", "rows")

    @property
    def replaced(self) -> DataFrame:
        """For each rewrite, the values it replaced, with a row weight.

        Columns: ``seq, order_id``, ``new_*`` and ``old_*`` for the six
        non-key fields, and ``weight``, the number of table rows that held
        those old values. The old values come from the key's previous write;
        for a key's first rewrite they are the starting table's rows, or the
        records a repeated insert added.
        """
        old = [f"old_{c}" for c in _VALUE_COLUMNS]
        new_vals = [F.col("row").getField(c).alias(f"new_{c}") for c in _VALUE_COLUMNS]
        w = self.writes.select(
            "seq", "order_id", "action", "rows", "row", "in_target", "first_seq", "m_first", "generation"
        )

        def rewrites(writes):
            found = lag_by_key(writes, "order_id", "seq", ["row", "generation"], self.plan.busy_keys)
            return found.where(F.col("action") == "update")

        inserted_all = ~F.col("in_target") & (F.col("m_first") > 1)
        spread = inserted_all & (F.col("prev_seq") == F.col("first_seq"))
        # First rewrite of a key the starting table holds: its rows, one by one.
        # Otherwise every row holding the key carries the previous write's record.
        first = F.col("prev_seq").isNull()
        upd = rewrites(w).where(first | ~spread)
        held = self.plan.target.select(F.col("order_id").alias("held_id"), *[F.col(c).alias(f"old_{c}") for c in _VALUE_COLUMNS])
        usual = upd.join(held, first & (F.col("order_id") == F.col("held_id")), "left").select(
            "seq",
            "order_id",
            *new_vals,
            *[F.when(first, F.col(f"old_{c}")).otherwise(F.col("prev_row").getField(c)).alias(f"old_{c}") for c in _VALUE_COLUMNS],
            F.when(first, F.lit(1)).otherwise(F.col("rows")).alias("weight"),
        )
        # First rewrite of a key inserted several times by one file: those records.
        good = self.plan.feed.good.select(
            F.col("generation").alias("prev_generation"),
            "order_id",
            *[F.col(c).alias(f"old_{c}") for c in _VALUE_COLUMNS],
        )
        from_spread = (
            self.plan.feed.keep_small(rewrites(w.where(inserted_all)).where(spread))
            .join(good, ["prev_generation", "order_id"])
            .select("seq", "order_id", *new_vals, *old, F.lit(1).alias("weight"))
        )
        return usual.unionByName(from_spread)

    def merge_counts(self) -> DataFrame:
        """Per loaded arrival: records, rows updated, unchanged, inserted, and table size after."""
        w = self.writes
        per_seq = w.groupBy("seq").agg(
            F.sum(F.when(F.col("action") == "update", F.col("rows"))).alias("updated"),
            F.sum(F.when(F.col("action") == "insert", F.col("rows"))).alias("inserted"),
        )
        same = F.lit(True)
        for c in _VALUE_COLUMNS:
            same = same & F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))
        unchanged = self.replaced.groupBy("seq").agg(F.sum(F.when(same, F.col("weight"))).alias("unchanged"))
        acc = self.plan.accepted.select("seq").join(
            self.plan.feed.validation.select("seq", "rows_read"), "seq"
        )
        counts = (
            acc.join(per_seq, "seq", "left")
            .join(unchanged, "seq", "left")
            .select(
                "seq",
                "rows_read",
                F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
                F.coalesce("unchanged", F.lit(0)).cast("bigint").alias("unchanged"),
                F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            )
        )
        start = self.plan.target.agg(F.count(F.lit(1)).alias("n")).first()["n"]
        grown = running_sum(counts, "seq", "inserted", "_grown")
        return grown.select(
            "seq", "rows_read", "updated", "unchanged", "inserted",
            (F.lit(start) + F.col("_grown")).cast("bigint").alias("total_rows"),
        )

    def column_changes(self) -> DataFrame:
        """Per loaded arrival and column: values changed and values blanked to null."""
        r = self.replaced

        def total(condition):
            return F.sum(F.when(condition, F.col("weight")).otherwise(0)).cast("bigint")

        per_seq = r.groupBy("seq").agg(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                total(~F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))).alias("changed"),
                total(F.col(f"old_{c}").isNotNull() & F.col(f"new_{c}").isNull()).alias("to_null"),
            )
            for c in _VALUE_COLUMNS
        ]).alias("columns"))
        return per_seq.select("seq", F.explode("columns").alias("c")).select("seq", "c.*").where(F.col("changed") > 0)

    def older_date_overwrites(self) -> DataFrame:
        """Rewrites that replaced a stored order date with an earlier one."""
        r = self.replaced.where(
            F.col("old_order_date").isNotNull()
            & F.col("new_order_date").isNotNull()
            & (F.col("new_order_date") < F.col("old_order_date"))
        )
        return r.select(
            "seq",
            "order_id",
            F.col("old_order_date").alias("old_date"),
            F.col("new_order_date").alias("new_date"),
            F.explode(F.array_repeat(F.lit(1), F.col("weight").cast("int"))).alias("_"),
        ).drop("_")

    def surviving_rows(self) -> DataFrame:
        """Per loaded arrival: rows it wrote and rows the final table still owes it."""
        written = self.writes.groupBy("seq").agg(F.sum("rows").alias("rows_written"))
        ks = self.plan.key_stats.join(self.plan.target_key_counts, "order_id", "left")
        owed = ks.groupBy(F.col("last_seq").alias("seq")).agg(
            F.sum(F.coalesce("n0", "m_first")).alias("rows_surviving")
        )
        return (
            self.plan.accepted.select("seq", F.col("uri").alias("source_file"))
            .join(written, "seq", "left")
            .join(owed, "seq", "left")
            .select(
                "seq",
                "source_file",
                F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
                F.coalesce("rows_surviving", F.lit(0)).cast("bigint").alias("rows_surviving"),
            )
        )

    def superseded_files(self, final: DataFrame) -> DataFrame:
        """Source files present before or written since that no final row carries."""
        before = (
            self.plan.target.where(F.col("source_file").isNotNull())
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows_before"))
        )
        # A loaded file without records wrote nothing.
        wrote = self.plan.accepted.join(self.plan.writes.select("seq").distinct(), "seq", "left_semi")
        loads = wrote.groupBy(F.col("uri").alias("source_file")).agg(
            F.count(F.lit(1)).alias("loads")
        )
        carried = final.select("source_file").where(F.col("source_file").isNotNull()).distinct()
        return (
            before.join(loads, "source_file", "full")
            .join(carried, "source_file", "left_anti")
            .select(
                "source_file",
                F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
                F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"),
            )
        )

    def _rows_written(self, writes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
        """Every table row that ``writes`` wrote: ``seq, action``, the nine columns and ``extra``."""
        spread = (F.col("action") == "insert") & (F.col("m") > 1)
        row_cols = [F.col("row").getField(c).alias(c) for c in NON_KEY_DATA_COLUMNS]
        lineage = [F.col("row").getField(c).alias(c) for c in LINEAGE_COLUMNS]
        copies = writes.where(~spread).select(
            "seq", "action", "order_id", *row_cols, *lineage, *extra,
            F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("rows"))).alias("_"),
        ).drop("_")
        # A repeated new key was inserted as read, record by record.
        records = self.plan.feed.keep_small(
            writes.where(spread).select("seq", "action", "generation", "order_id", *lineage, *extra)).join(
            self.plan.feed.good, ["generation", "order_id"])
        columns = ["seq", "action", *TARGET_COLUMNS, *extra]
        return copies.select(*columns).unionByName(records.select(*columns))

    def audit_trail(self, keys: Sequence[str]) -> DataFrame:
        """Every row the feed wrote for ``keys``, in load order, lineage included."""
        return self._rows_written(self.writes.where(F.col("order_id").isin(list(dict.fromkeys(keys)))))

    def versions(self) -> DataFrame:
        """Every version of every table row: ``valid_from, valid_to`` and the nine columns.

        A version is in the table from the arrival ``valid_from`` (null: from the
        start) until just before ``valid_to`` (null: it still is).
        """
        following = lag_by_key(
            self.writes.withColumn("back", -F.col("seq")), "order_id", "back", ["seq"], self.plan.busy_keys, "next_")
        written = self._rows_written(following.withColumn("valid_to", F.col("next_seq")), ["valid_to"])
        first = self.plan.key_stats.select("order_id", F.col("first_seq").alias("valid_to"))
        before = self.plan.target.join(first, "order_id", "left").withColumn("valid_from", F.lit(None).cast("bigint"))
        columns = ["valid_from", "valid_to", *TARGET_COLUMNS]
        return before.select(*columns).unionByName(written.withColumnRenamed("seq", "valid_from").select(*columns))


def write_versions(versions: DataFrame, folder: str) -> None:
    """Store row versions so that a read as of one arrival skips most files.

    Versions are in order of their end, so files whose versions had all ended by
    then are never opened; those still valid stand together at the end. The key
    parts versions with the same span, such as rows that were never rewritten.
    """
    order = [F.col("valid_to").asc_nulls_last(), F.col("valid_from").asc_nulls_first(), F.col("order_id").asc()]
    versions.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)


def as_of(versions: DataFrame, seq: int) -> DataFrame:
    """The table right after the arrival ``seq``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= seq)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > seq))).select(*TARGET_COLUMNS)


def with_feed_flag(final_dups: DataFrame, target: DataFrame) -> DataFrame:
    """Mark duplicate keys that the starting table did not hold."""
    held = target.select("order_id").distinct().withColumn("_held", F.lit(True))
    return final_dups.join(held, "order_id", "left").select(
        "order_id", "rows", "versions", F.col("_held").isNull().alias("from_feed")
    )


_NEVER = 2**62  # an end time after every arrival: the rows are never rewritten


def summary_after_each(plan: IngestPlan) -> DataFrame:
    """The load summary of the table right after each arrival.

    Every row version lives from the arrival that wrote it (or the start)
    until its key's next write: starting rows until their key's first
    accepted write, written rows until the key's next write. Sweeping those
    lifetimes in arrival order gives, per arrival:

    * ``total_rows``: the start count plus the running sum of inserts;
    * ``files_loaded``: the running sum of source files appearing (their live
      row count rising from 0) and disappearing (falling to 0);
    * ``latest_load``: the latest arrival so far that wrote rows (load times
      rise with ``seq``), or the greatest starting load time still alive;
    * ``earliest_load``: the oldest arrival with a live row, found from the
      disjoint spans in which each arrival is the oldest one alive, or the
      least starting load time still alive.

    All sweeps are range-partitioned running aggregates, and per-key steps
    are spread over key and ``seq`` ranges, so no step runs in one task.
    """
    spark = plan.target.sparkSession
    arrivals = plan.feed.decoded.select("seq")
    w = plan.actions.select("seq", "order_id", "action", "rows")
    nxt = lag_by_key(w.withColumn("_neg", -F.col("seq")), "order_id", "_neg", ["seq"], plan.busy_keys, "next_")
    writes = plan.feed.keep(nxt.select("seq", "action", "rows", F.coalesce("next_seq", F.lit(_NEVER)).alias("end")))
    lineage = plan.feed.keep_small(plan.accepted.select("seq", F.col("uri").alias("src"), F.col("received_at").alias("la")))
    first = plan.key_stats.select("order_id", "first_seq")
    start_rows = plan.feed.keep(plan.target.join(first, "order_id", "left").select(
        F.col("source_file").alias("src"), F.col("loaded_at").alias("la"),
        F.coalesce("first_seq", F.lit(_NEVER)).alias("end"),
    ))
    t0 = arrivals.agg(F.min("seq")).first()[0]
    t0 = (t0 or 0) - 1
    start_count = plan.target.count()

    # total_rows
    inserted = writes.where(F.col("action") == "insert").groupBy("seq").agg(F.sum("rows").alias("ins"))
    per_arrival = arrivals.join(inserted, "seq", "left").select("seq", F.coalesce("ins", F.lit(0)).alias("ins"))
    totals = running_sum(per_arrival, "seq", "ins", "grown").select(
        "seq", (F.lit(start_count) + F.col("grown")).cast("bigint").alias("total_rows")
    )

    # files_loaded
    of_files = writes.join(lineage.where(F.col("src").isNotNull()), "seq")
    deltas = (
        of_files.select("src", F.col("seq").alias("t"), F.col("rows").alias("d"))
        .unionByName(of_files.where(F.col("end") < _NEVER).select("src", F.col("end").alias("t"), (-F.col("rows")).alias("d")))
        .unionByName(start_rows.where(F.col("src").isNotNull()).select("src", F.lit(t0).alias("t"), F.lit(1).alias("d")))
        .unionByName(start_rows.where(F.col("src").isNotNull() & (F.col("end") < _NEVER))
                     .select("src", F.col("end").alias("t"), F.lit(-1).alias("d")))
        .groupBy("src", "t").agg(F.sum("d").alias("d"))
    )
    g = running_agg(deltas, ["src", "t"], "d", "g", "sum")
    base = g.groupBy("src").agg(F.min_by(F.col("g") - F.col("d"), "t").alias("base"))
    live = g.join(base, "src").select("t", "d", (F.col("g") - F.col("base")).alias("after"))
    flips = live.select(
        "t",
        (F.when((F.col("after") - F.col("d") == 0) & (F.col("after") > 0), 1)
         .when((F.col("after") - F.col("d") > 0) & (F.col("after") == 0), -1)
         .otherwise(0)).alias("flip"),
    ).groupBy("t").agg(F.sum("flip").alias("flip"))
    timeline = arrivals.select(F.col("seq").alias("t")).unionByName(spark.range(1).select(F.lit(t0).alias("t")))
    files = running_sum(
        timeline.join(flips, "t", "left").select("t", F.coalesce("flip", F.lit(0)).alias("flip")),
        "t", "flip", "files_loaded",
    ).select(F.col("t").alias("seq"), "files_loaded")

    # latest_load and earliest_load from the feed
    wrote = writes.groupBy("seq").agg(F.max("end").alias("end")).join(lineage.select("seq", "la"), "seq")
    latest_feed = running_agg(
        arrivals.join(wrote.select("seq", "la"), "seq", "left"), ["seq"], "la", "latest_feed", "max"
    ).select("seq", "latest_feed")
    # A span starts once every earlier writing arrival's rows are gone.
    prev_end = lag_within(wrote.withColumn("_k", F.lit(0)), ["_k"], "seq", [], prefix="p_")
    pe = running_agg(
        prev_end.join(wrote.select(F.col("seq").alias("p_seq"), F.col("end").alias("p_end")), "p_seq", "left")
        .select("seq", "p_end"),
        ["seq"], "p_end", "pe", "max",
    )
    valid = pe.join(wrote, "seq").select(
        "seq", "la", "end", F.greatest(F.col("seq"), F.coalesce("pe", F.col("seq"))).alias("eff")
    ).where(F.col("eff") < F.col("end"))
    marks = valid.select(F.col("eff").alias("t"), F.lit(0).alias("kind"), F.col("seq").alias("s")).unionByName(
        arrivals.select(F.col("seq").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("s"))
    )
    owner = running_agg(marks, ["t", "kind"], "s", "owner", "max").where(F.col("kind") == 1)
    earliest_feed = owner.join(
        valid.select(F.col("seq").alias("owner"), F.col("la").alias("owner_la"), F.col("end").alias("owner_end")),
        "owner", "left",
    ).select(F.col("t").alias("seq"), F.when(F.col("t") < F.col("owner_end"), F.col("owner_la")).alias("earliest_feed"))

    # starting rows still alive after t: suffix max and min over their end
    ends = start_rows.where(F.col("la").isNotNull()).groupBy("end").agg(
        F.max("la").alias("mx"), F.min("la").alias("mn")
    )
    suffix = ends.select((-F.col("end")).alias("o"), F.lit(0).alias("kind"), "mx", "mn").unionByName(
        arrivals.select((-F.col("seq")).alias("o"), F.lit(1).alias("kind"),
                        F.lit(None).cast("timestamp").alias("mx"), F.lit(None).cast("timestamp").alias("mn"))
    )
    # Order by -time with arrivals first at equal time, so an end at t does not count for t.
    suffix = suffix.withColumn("kind", 1 - F.col("kind"))
    smax = running_agg(suffix, ["o", "kind"], "mx", "co_max", "max")
    smin = running_agg(suffix, ["o", "kind"], "mn", "co_min", "min")
    co = smax.where(F.col("kind") == 0).select((-F.col("o")).alias("seq"), "co_max").join(
        smin.where(F.col("kind") == 0).select((-F.col("o")).alias("seq"), "co_min"), "seq"
    )

    return (
        totals.join(files, "seq").join(latest_feed, "seq").join(earliest_feed, "seq").join(co, "seq")
        .select(
            "seq",
            "total_rows",
            F.col("files_loaded").cast("bigint").alias("files_loaded"),
            F.least("earliest_feed", "co_min").alias("earliest_load"),
            F.greatest("latest_feed", "co_max").alias("latest_load"),
        )
    )
