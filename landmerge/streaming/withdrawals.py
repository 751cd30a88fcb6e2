"""Keep the target free of files that their senders delete.

Deletion events stream in beside arrivals. A deleted object version is
withdrawn for good: arrivals of it that come later are left out, and what it
has already written is undone. The table then is what it would be without that
file, so orders get back the values it replaced, and a file that was rejected
only because of it loads after all.

An undo decides anew which files are accepted, since one file's verdict can
change that of others, but rewrites only the key buckets of files whose
outcome changed. It starts from the table's first rows and the records of
every applied file, which are kept beside the table, so no file is parsed
twice. Its commit also names the versions withdrawn; a replayed deletion
finds them there and does nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.plans.feed import Feed
from landmerge.plans.ingest import IngestOptions, IngestPlan
from landmerge.plans.lasting import LOAD_REPORT, apply_new
from landmerge.sources.arrivals import decode_arrivals
from landmerge.sources.keyed_table import KeyedTable
from landmerge.streaming.ingest_stream import StreamIngest

DELETED = "object.deleted"

# Journals of the table: applied arrivals, the records of their files, and withdrawn versions.
ARRIVALS, RECORDS, WITHDRAWN = "applied_arrivals", "records", "withdrawn"

_OUTCOME = ("source_file", "status", "rows_read", "bad_rows", "reason")


class WithdrawingIngest(StreamIngest):
    """The continuous upsert of arrivals less deleted files; its stream holds both kinds of events."""

    def __init__(self, table: KeyedTable, object_lines: DataFrame, **how):
        super().__init__(table, object_lines, **how)
        self.first_rows = KeyedTable(table.spark, f"{table.root}/first_rows")

    def create(self, initial: DataFrame, buckets: int) -> None:
        self.first_rows.create(initial, buckets)
        super().create(self.first_rows.read(), buckets)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for so_far in self.commit_by_commit(batch):
                self.withdraw(decode_arrivals(so_far.where(F.col("event_type") == DELETED)).select("generation"))
                arrivals = decode_arrivals(so_far.where(F.col("event_type") != DELETED))
                apply_new(self.table, self._standing(arrivals), self.object_lines, self.policy, journals=self._to_keep)
                self.table.drop_replaced()
        finally:
            batch.unpersist()

    def _standing(self, arrivals: DataFrame) -> DataFrame:
        """``arrivals`` without those of withdrawn versions."""
        withdrawn = self.table.journal(WITHDRAWN)
        return arrivals if withdrawn is None else arrivals.join(withdrawn, "generation", "left_anti").select(*arrivals.columns)

    def _to_keep(self, plan: IngestPlan) -> dict[str, DataFrame]:
        """What an undo needs of newly applied arrivals: their events, and the records of files not seen before."""
        known, records = self.table.journal(RECORDS), plan.feed.records
        if known is not None:
            again = plan.feed.keep_small(plan.feed.loadable.select("generation").distinct().join(known, "generation", "left_semi"))
            records = records.join(again, "generation", "left_anti").select(*records.columns)
        return {ARRIVALS: plan.feed.decoded, RECORDS: records}

    def withdraw(self, generations: DataFrame) -> None:
        """Withdraw object versions, and undo what they have written, in one commit."""
        applied = self.table.journal(ARRIVALS)
        feed = Feed(generations if applied is None else self._standing(applied.drop("part")), None,
                    f"{self.table.root}/staging/{uuid.uuid4().hex[:12]}",
                    None if applied is None else self.table.journal(RECORDS).drop("part"))
        try:
            new = feed.keep(self._standing(generations.where("generation is not null").distinct()))
            if new.isEmpty():
                return
            notes = self.table.head().notes
            undone = None if applied is None else feed.keep(feed.decoded.join(new, "generation", "left_semi"))
            if undone is None or undone.isEmpty():
                self.table.update(None, [], notes, {WITHDRAWN: new})
                return
            feed.decoded = feed.decoded.join(new, "generation", "left_anti")
            plan = IngestPlan(feed, self.first_rows.read(), IngestOptions(policy=self.policy))
            outcomes = plan.load_report().unionByName(undone.select(
                "seq", F.col("uri").alias("source_file"), F.lit("withdrawn").alias("status")), allowMissingColumns=True)
            before = standing_report(self.table).select("seq", F.col("status").alias("old_status"))
            changed = feed.keep(outcomes.join(before, "seq").where("status <> old_status"))
            rewritten = changed.where("'loaded' in (status, old_status)").join(applied, "seq").select("generation").distinct()
            touched = self.table.buckets_of(feed.version_keys.join(rewritten, "generation", "left_semi"))
            rows = plan.of_keys(self.table.bucket_of(self.table.head().buckets).isin(touched)).final_rows()
            self.table.update(rows, touched, notes, {WITHDRAWN: new, LOAD_REPORT: changed.drop("old_status")})
        finally:
            feed.release()


def standing_report(table: KeyedTable) -> DataFrame:
    """The outcome of every applied arrival as it stands now; those of deleted files are ``withdrawn``."""
    outcome = F.struct(*_OUTCOME)
    versions = F.broadcast(table.commits().select("part", "version"))
    return table.journal(LOAD_REPORT).join(versions, "part").groupBy("seq").agg(
        F.max_by(outcome, "version").alias("last")).select("seq", "last.*")
