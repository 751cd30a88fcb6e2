"""Apply a run of arrivals to a keyed table in one set-based plan.

Loading files one at a time, each merged by key into the table the earlier
files left, is the behaviour to reproduce. Doing that literally costs one
full-table rewrite per file. Instead this module derives, per key, what the
sequence of merges leaves behind:

* Target rows whose key no accepted file carries stay as they are.
* A key that the target already holds (``n`` rows) ends as ``n`` copies of
  the last accepted file's record for it, with that file's lineage.
* A new key is inserted by the first accepted file that carries it, once per
  occurrence (``m`` rows); if later files rewrite it, it ends as ``m`` copies
  of the last one's record.

All of this is expressed with aggregates per key (``min``, ``max_by``, counts).
The records are dealt into buckets by key once and stored so; every later step
on keys works bucket by bucket and shuffles only rows of the target.

Which files are accepted depends on order in one way only. Under the ``sql``
duplicate policy, a file whose repeated key matches a row of the table *at
that moment* is rejected, and whether the key is there depends on whether an
earlier file that carried it was itself accepted. That is resolved by a short
fixpoint over the few files that repeat a key: each round decides every file
whose earlier occurrences are all decided, so the earliest open file is always
decided and the loop ends; the number of rounds is the longest chain of such
files, not the number of files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landmerge.functions.names import ROUTE_HIDDEN, ROUTE_LOAD, ROUTE_SKIP
from landmerge.plans.feed import Feed
from landmerge.schema import NON_KEY_DATA_COLUMNS, TARGET_COLUMNS
from landmerge.sources.lines import BROADCAST_VERSIONS

POLICIES = ("sql", "last", "error")

_ROW_FIELDS = NON_KEY_DATA_COLUMNS + ["loaded_at", "source_file"]

# A key with more writes than this is spread over several tasks.
MANY_WRITES = 100_000

# The fixpoint's state is checkpointed every this many rounds.
_CUT_EVERY = 8


@dataclass
class IngestOptions:
    """How repeated keys in one file are treated.

    * ``sql``: a repeated key that matches a table row rejects the file; a
      repeated new key is inserted once per occurrence.
    * ``last``: each file keeps its last record per key; nothing is rejected
      for repeats.
    * ``error``: any repeated key, or a key matching several table rows,
      rejects the file.
    """

    policy: str = "sql"

    def __post_init__(self):
        if self.policy not in POLICIES:
            raise ValueError(f"unknown duplicate policy {self.policy!r}; use one of {POLICIES}")


class IngestPlan:
    """The outcome of applying ``feed``'s arrivals, in ``seq`` order, to ``target``."""

    def __init__(self, feed: Feed, target: DataFrame, options: IngestOptions | None = None):
        self.feed = feed
        self.target = target.select(*TARGET_COLUMNS)
        self.options = options or IngestOptions()

    # -- target facts -------------------------------------------------------
    @cached_property
    def target_key_counts(self) -> DataFrame:
        """Rows in the starting table per key that it holds and some file carries: ``order_id, n0``."""
        # Hashing the files' keys spares a sort of the whole table.
        carried = self.target.join(self.feed.version_keys.select("order_id").hint("shuffle_hash"), "order_id", "left_semi")
        return self.feed.keep_by_key(carried.groupBy("order_id").agg(F.count(F.lit(1)).alias("n0")))

    # -- acceptance ----------------------------------------------------------
    @cached_property
    def rejected_for_duplicates(self) -> DataFrame:
        """``seq`` of valid arrivals rejected by the duplicate-key rule."""
        policy = self.options.policy
        valid = self.feed.valid_arrivals.select("seq", "generation")
        vk = self.feed.version_keys
        if policy == "last":
            return valid.select("seq").limit(0)
        if policy == "error":
            repeated_versions = vk.where(F.col("m") > 1).select("generation")
            multi_keys = self.target_key_counts.where(F.col("n0") > 1).select("order_id")
            multi_versions = vk.join(multi_keys, "order_id", "left_semi").select("generation")
            bad_versions = repeated_versions.unionByName(multi_versions).distinct()
            return valid.join(bad_versions, "generation", "left_semi").select("seq")
        return self._resolve_sql_rejections(valid, vk)

    def _resolve_sql_rejections(self, valid: DataFrame, vk: DataFrame) -> DataFrame:
        keep = self._small
        repeated = vk.where(F.col("m") > 1).select("generation", "order_id")
        # (arrival, repeated key) pairs: one per key a risky file repeats.
        risky_keys = keep(valid.join(repeated, "generation").select("seq", "order_id"))
        if risky_keys.isEmpty():
            return valid.select("seq").limit(0)
        # A repeated key already in the starting table rejects the file outright.
        in_target = risky_keys.join(self.target_key_counts, "order_id", "left_semi").select("seq").distinct()
        # Every valid arrival carrying a key that some risky file repeats.
        watched = risky_keys.select("order_id").distinct()
        occurrences = keep(
            valid.join(vk.select("generation", "order_id").join(watched, "order_id", "left_semi"), "generation")
            .select("seq", "order_id")
        )
        status = keep(
            risky_keys.select("seq").distinct()
            .join(in_target.withColumn("rej", F.lit(True)), "seq", "left")
            .select("seq", F.when(F.col("rej"), F.lit("rejected")).otherwise(F.lit("open")).alias("state"))
        )
        rounds = 0
        # Each round settles at least the earliest open file, so the loop ends.
        while not status.where(F.col("state") == "open").isEmpty():
            occ = occurrences.join(status, "seq", "left").select(
                "seq", "order_id", F.coalesce("state", F.lit("accepted")).alias("state")
            )
            per_key = occ.groupBy("order_id").agg(
                F.min(F.when(F.col("state") == "accepted", F.col("seq"))).alias("first_accepted"),
                F.min(F.when(F.col("state") == "open", F.col("seq"))).alias("first_open"),
            )
            open_keys = risky_keys.join(status.where(F.col("state") == "open"), "seq", "left_semi")
            verdict = (
                open_keys.join(per_key, "order_id", "left")
                .groupBy("seq")
                .agg(
                    F.max(F.col("first_accepted") < F.col("seq")).alias("any_present"),
                    F.min(F.col("first_open") >= F.col("seq")).alias("all_decided"),
                )
                .select(
                    "seq",
                    F.when(F.col("any_present"), F.lit("rejected"))
                    .when(F.col("all_decided"), F.lit("accepted"))
                    .alias("new_state"),
                )
            )
            status = keep(
                status.join(verdict, "seq", "left").select(
                    "seq",
                    F.when(F.col("state") == "open", F.coalesce("new_state", F.lit("open")))
                    .otherwise(F.col("state"))
                    .alias("state"),
                ),
                cut=(rounds + 1) % _CUT_EVERY == 0,
            )
            rounds += 1
        self.resolution_rounds = rounds
        return status.where(F.col("state") == "rejected").select("seq")

    def _small(self, df: DataFrame, cut: bool = False) -> DataFrame:
        """Materialise a small intermediate of the fixpoint.

        Without a staging folder it is persisted, and every few rounds the
        state is checkpointed, so that the plan does not grow with the rounds.
        """
        if cut and self.feed.staging_dir is None:
            return df.checkpoint(eager=True)
        kept = self.feed.keep(df)
        if self.feed.staging_dir is None:
            kept.count()
        return kept

    @cached_property
    def accepted(self) -> DataFrame:
        """Arrivals whose file is merged: ``seq, generation, received_at, uri``."""
        return self.feed.keep(self.feed.valid_arrivals.join(self.rejected_for_duplicates, "seq", "left_anti"))

    # -- writes -------------------------------------------------------------
    @cached_property
    def writes(self) -> DataFrame:
        """One row per accepted arrival and key it carries.

        ``m`` is the key's number of records in the file (1 under ``last``);
        ``row`` holds the record's non-key fields and the arrival's lineage.
        """
        vk = self.feed.version_keys
        m = F.lit(1).cast("bigint") if self.options.policy == "last" else F.col("m")
        few = self.accepted.count() <= BROADCAST_VERSIONS
        found = (F.broadcast(self.accepted) if few else self.accepted).join(vk, "generation").select(
            "seq",
            "generation",
            "order_id",
            m.alias("m"),
            F.struct(
                *[F.col("last").getField(c).alias(c) for c in NON_KEY_DATA_COLUMNS],
                F.col("received_at").alias("loaded_at"),
                F.col("uri").alias("source_file"),
            ).alias("row"),
        )
        # A join of very many files deals the records out by file; that is done once.
        return found if few else self.feed.keep_by_key(found)

    def of_keys(self, wanted: Column) -> IngestPlan:
        """This plan for the keys that meet ``wanted``; which files are accepted still depends on all keys."""
        part = IngestPlan(self.feed, self.target.where(wanted), self.options)
        part.accepted = self.accepted
        part.writes = self.writes.where(wanted)
        return part

    @property
    def written_keys(self) -> DataFrame:
        """Per key written by the feed: first and last write and what they hold."""
        return self._per_key(self.writes)

    @staticmethod
    def _per_key(writes: DataFrame) -> DataFrame:
        return writes.groupBy("order_id").agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min_by("m", "seq").alias("m_first"),
            F.min_by("generation", "seq").alias("first_generation"),
            F.count(F.lit(1)).alias("n_writes"),
            F.max_by("row", "seq").alias("last_row"),
        )

    @cached_property
    def key_stats(self) -> DataFrame:
        """:attr:`written_keys` without the records' values, stored for several readers."""
        return self.feed.keep_by_key(self.written_keys.drop("last_row"))

    @cached_property
    def busy_keys(self) -> list[str]:
        """Keys that very many files write, which are too much for one task."""
        return [r.order_id for r in self.key_stats.where(F.col("n_writes") > MANY_WRITES).select("order_id").collect()]

    @cached_property
    def actions(self) -> DataFrame:
        """Each write with its action and the table rows it touches.

        This is not stored: all it is made from lies dealt out by key, so deriving
        it again moves no rows, and each reader reads only the columns it needs.

        ``action`` is ``insert`` when the key is absent from the table just
        before the write (``rows`` = its ``m`` records), else ``update``
        (``rows`` = the table rows holding the key).
        """
        ks = self.key_stats.select("order_id", "first_seq", "m_first")
        w = self.writes.join(ks.hint("shuffle_hash"), "order_id").join(
            self.target_key_counts.hint("shuffle_hash"), "order_id", "left")
        present = F.col("n0").isNotNull() | (F.col("seq") > F.col("first_seq"))
        held = F.coalesce(F.col("n0"), F.col("m_first"))
        return w.select(
            "seq",
            "generation",
            "order_id",
            "m",
            "row",
            F.when(present, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
            F.when(present, held).otherwise(F.col("m")).cast("bigint").alias("rows"),
            F.col("n0").isNotNull().alias("in_target"),
            "first_seq",
            "m_first",
        )

    # -- results ------------------------------------------------------------
    def untouched_rows(self) -> DataFrame:
        """Rows of the starting table whose keys no accepted file carries."""
        return self.target.join(self.written_keys.select("order_id"), "order_id", "left_anti").select(*TARGET_COLUMNS)

    def changed_rows(self) -> list[DataFrame]:
        """All rows that the table then has of the keys that accepted files carry.

        ``added`` tells rows by which the table grows from those that replace one.
        The first frame, with nearly all rows, stays dealt out by key.
        """
        counts = self.target_key_counts.hint("shuffle_hash")
        ks = self.written_keys.join(counts, "order_id", "left")
        new = F.col("n0").isNull()
        # A new key written once by a file that repeats it: every record, as read.
        spread = new & (F.col("n_writes") == 1) & (F.col("m_first") > 1)
        # Few keys are repeated in a file, so only their writes are looked at for this.
        repeated = self.feed.keep_small(self.writes.where(F.col("m") > 1).select("order_id").distinct())
        of_repeated = self._per_key(self.writes.join(repeated, "order_id", "left_semi")).join(counts, "order_id", "left")
        inserted_all = self.feed.good.join(
            self.feed.keep_small(of_repeated.where(spread).select(
                F.col("first_generation").alias("generation"),
                "order_id",
                F.col("last_row").getField("loaded_at").alias("loaded_at"),
                F.col("last_row").getField("source_file").alias("source_file"),
            )),
            ["generation", "order_id"],
        )
        # Any other key: copies of its last written record, as many as it had or was first given.
        copied = ks.where(~spread).select(
            "order_id",
            F.explode(F.sequence(F.lit(1).cast("bigint"), F.coalesce("n0", "m_first"))).alias("copy"),
            "last_row",
            new.alias("added"),
        ).select("order_id", *[F.col("last_row").getField(c).alias(c) for c in _ROW_FIELDS], "added")
        return [copied.select(*TARGET_COLUMNS, "added"), inserted_all.select(*TARGET_COLUMNS, F.lit(True).alias("added"))]

    def final_rows(self) -> list[DataFrame]:
        """:meth:`final_table` in frames, of which those with nearly all rows stay dealt out by key."""
        return [self.untouched_rows(), *(rows.drop("added") for rows in self.changed_rows())]

    def final_table(self) -> DataFrame:
        """The table after every accepted arrival, one row per table row."""
        return reduce(DataFrame.unionByName, self.final_rows())

    def load_report(self) -> DataFrame:
        """One outcome per arrival: ``seq, source_file, status, rows_read, bad_rows, reason``."""
        d = self.feed.decoded.select("seq", "uri", "route")
        v = self.feed.validation.select("seq", "rows_read", "bad_rows")
        rej = self.rejected_for_duplicates.withColumn("dup", F.lit(True))
        r = d.join(v, "seq", "left").join(rej, "seq", "left")
        route = F.col("route")
        status = (
            F.when(route == ROUTE_SKIP, F.lit("skipped"))
            .when(route == ROUTE_HIDDEN, F.lit("failed"))
            .when(F.col("bad_rows") > 0, F.lit("failed"))
            .when(F.col("dup"), F.lit("failed"))
            .otherwise(F.lit("loaded"))
        )
        reason = (
            F.when(route == ROUTE_SKIP, F.lit("not_csv"))
            .when(route == ROUTE_HIDDEN, F.lit("hidden_name"))
            .when(F.col("bad_rows") > 0, F.lit("bad_record"))
            .when(F.col("dup"), F.lit("duplicate_key"))
        )
        read = route == ROUTE_LOAD
        return r.select(
            "seq",
            F.col("uri").alias("source_file"),
            status.alias("status"),
            F.when(read, F.col("rows_read")).alias("rows_read"),
            F.when(read, F.col("bad_rows")).alias("bad_rows"),
            reason.alias("reason"),
        )
