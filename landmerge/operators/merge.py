"""Keyed upsert of one stamped source into a target, built from joins.

``MERGE INTO`` needs a table format with row-level writes; plain Parquet
has none, so the merge is the union of three join branches:

* updated: target rows whose key the source carries, taking all of the
  source row's non-key columns, nulls included (an identical row still
  counts as updated and gets the new lineage);
* inserted: source rows whose key the target lacks, repeats included;
* untouched: target rows whose key the source does not carry.

The merged table takes updated and untouched rows from one left join, so the
target's rows are shuffled once; only its keys are read again, for the inserts.

Keys compare exactly, with no trimming or case folding.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.schema import KEY, TARGET_COLUMNS


@dataclass
class MergeBranches:
    updated: DataFrame
    inserted: DataFrame
    untouched: DataFrame
    kept: DataFrame  # updated and untouched rows together

    def result(self) -> DataFrame:
        return self.kept.unionByName(self.inserted)


def merge_branches(target: DataFrame, source: DataFrame, key: str = KEY) -> MergeBranches:
    """The three branches of a keyed merge of ``source`` into ``target``.

    ``source`` has the target's columns. It must not repeat a key the target
    holds; the ingest rejects such files beforehand.
    """
    t = target.select(*TARGET_COLUMNS)
    s = source.select(*TARGET_COLUMNS)
    src_keys = s.select(key).distinct()
    updated = t.select(key).join(s, key, "inner").select(*TARGET_COLUMNS)
    inserted = s.join(t.select(key).distinct(), key, "left_anti").select(*TARGET_COLUMNS)
    untouched = t.join(src_keys, key, "left_anti").select(*TARGET_COLUMNS)
    others = [c for c in TARGET_COLUMNS if c != key]
    merged = t.join(s.select(key, F.struct(*others).alias("new")), key, "left")
    kept = merged.select(
        key, *[F.when(F.col("new").isNotNull(), F.col("new").getField(c)).otherwise(F.col(c)).alias(c) for c in others]
    ).select(*TARGET_COLUMNS)
    return MergeBranches(updated, inserted, untouched, kept)
