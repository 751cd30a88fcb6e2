"""Splitting labelled documents, and bounded samples of them to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Whether a document is kept for testing: a fifth, by the CRC-32 of ``doc_id``
    as text. A null id counts as an empty text and is held out."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of documents that may be learned from.

    Null labels are left out; of repeated labels the greatest counts.
    """
    return labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull()).where(~held_out()).groupBy("doc_id").agg(
        F.max((F.col(column) > 0).cast("int")).alias("label"))


def first_in_hash_order(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of ``ids``, the same ones for the same input."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``text`` and the columns of ``ids`` but ``doc_id``; ``ids`` must be bounded."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(ids), "doc_id").drop("doc_id")
