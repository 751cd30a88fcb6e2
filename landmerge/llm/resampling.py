"""Choosing documents that resemble a target collection, by importance weights.

A text's features are its runs of one to three words, hashed into buckets. A
bucket's gain is the log ratio of its share of the target's features to its
share of all documents' features, as a whole number of thousandths. A
document's weight is the sum of its features' gains, and random noise added to
the weights turns "take the best" into a draw without replacement.

Counts and gains are stored bit-sliced: plane i of a document has a bit for
each bucket, set where bit i of the bucket's count is set. ANDing such a plane
with a plane of the gains and counting the bits left gives the products of one
pair of powers of two for all buckets at once, so the sums are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.llm.scratch import Scratch

BUCKETS = 10_000
_LANES = -(-BUCKETS // 64) * 64  # buckets with padding to whole 64-bit words
_WORDS = _LANES // 64

# Bytes of words as they are, A-Z in lower case, all others a space.
_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

_BYTES_AT_ONCE = 1 << 20
_PLANES_AT_ONCE = 512


def bucket_counts(text: bytes) -> tuple[np.ndarray, int]:
    """Features per bucket of a UTF-8 text, and its number of words.

    Long texts are read in stretches that share their border words.
    """
    folded = text.translate(_FOLDED)
    counts = np.zeros(_LANES, dtype=np.int64)
    number, at, before = 0, 0, []
    while at < len(folded):
        end = folded.find(b" ", at + _BYTES_AT_ONCE)
        end = len(folded) if end < 0 else end
        words = before + folded[at:end].split()
        old = len(before)
        joined = [b" " + w for w in words]
        ones = list(map(crc32, words))
        twos = list(map(crc32, joined[1:], ones))
        threes = list(map(crc32, joined[2:], twos))
        hashes = np.array(ones[old:] + twos[max(0, old - 1):] + threes, dtype=np.int64)
        counts += np.bincount(hashes % BUCKETS, minlength=_LANES)
        number += len(words) - old
        at, before = end, words[-2:]
    return counts, number


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Plane i in row i: bit i of each number of a vector, 64 numbers a word."""
    planes = [np.packbits(numbers >> i & 1, bitorder="little") for i in range(int(numbers.max()).bit_length())]
    return np.array(planes, dtype=np.uint8).reshape(-1, _LANES // 8).view("<u8")


def sliced_features(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_features, planes`` of every row of ``docs``; a null text has no words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                counted = [bucket_counts(t.as_py()) for t in batch.column(1)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([n for _, n in counted], pa.int64()),
                    pa.array([int(c.sum()) for c, _ in counted], pa.int64()),
                    pa.array([bit_planes(c).tobytes() for c, _ in counted], pa.binary()),
                ], ["doc_id", "n_words", "n_features", "planes"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")).mapInArrow(
        scan, "doc_id bigint, n_words bigint, n_features bigint, planes binary")


def _stacked(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Planes of several documents at a time, with each plane's document and power of two."""
    own, power, rows, held = [], [], [], 0
    for doc, value in enumerate(column):
        planes = np.frombuffer(value.as_py(), dtype="<u8").reshape(-1, _WORDS)
        own += [doc] * len(planes)
        power += range(len(planes))
        rows.append(planes)
        held += len(planes)
        if held >= _PLANES_AT_ONCE:
            yield np.concatenate(rows), np.array(own), np.array(power)
            own, power, rows, held = [], [], [], 0
    if held:
        yield np.concatenate(rows), np.array(own), np.array(power)


def _totals(features: DataFrame) -> np.ndarray:
    """Features per bucket over all documents: one number a bucket, whatever the number of documents."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(_LANES, dtype=np.int64)
        for batch in batches:
            for planes, _, power in _stacked(batch.column(0)):
                for p in np.unique(power):
                    bits = np.unpackbits(planes[power == p].view(np.uint8), axis=1, bitorder="little")
                    sums += bits.sum(axis=0, dtype=np.int64) << int(p)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["bucket", "n"])

    rows = features.select("planes").mapInArrow(add, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(_LANES, dtype=np.int64)
    for r in rows.collect():
        totals[r.bucket] = r.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed shares, rounded down, for each bucket."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    gains = np.zeros(_LANES, dtype=np.int64)
    for b in range(BUCKETS):
        ratio = float(int(target[b]) + 1) * all_corpus / (float(int(corpus[b]) + 1) * all_target)
        gains[b] = math.floor(1000 * math.log(ratio))
    return gains


def _weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``features`` with ``weight``, the sum of the gains of a document's features, in place of the planes."""
    signed = [(sign << i, plane) for sign, part in ((1, np.maximum(gains, 0)), (-1, np.maximum(-gains, 0)))
              for i, plane in enumerate(bit_planes(part))]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = np.zeros(len(batch), dtype=np.int64)
            for planes, own, power in _stacked(batch.column(3)):
                of_plane = np.zeros(len(planes), dtype=np.int64)
                for factor, gain in signed:
                    of_plane += factor * np.bitwise_count(planes & gain).sum(axis=1, dtype=np.int64)
                np.add.at(weight, own, of_plane << power)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return features.select("doc_id", "n_words", "n_features", "planes").mapInArrow(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def _noise(seed: int):
    """Gumbel noise in thousandths, drawn from a hash of the document's id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / F.lit(float(2**32)))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, those like ``target`` first.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; further
    columns are ignored. Returns ``doc_id, n_features, weight, score, rank`` for
    every row of ``docs``: the drawn ones are ranked from 1 by falling score,
    ties by rising ``doc_id``; the rank of others is null. Null and empty texts
    have no features and weight 0. Rows that repeat an id share their noise and
    count one by one; a null id sorts first among equals. Without documents the
    result is empty; without target texts its shares are even.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    features = scratch.save(sliced_features(docs), "features")
    of_target = _totals(sliced_features(target.select(F.lit(0).alias("doc_id"), "text")))
    weighed = _weights(features, bucket_gains(_totals(features), of_target))
    eligible = F.col("n_words") >= least_words
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc()]
    ranked = scratch.save(
        weighed.withColumns({"score": F.col("weight") + _noise(seed), "eligible": eligible})
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("doc_id", "n_features", "weight", "score", "eligible", F.monotonically_increasing_id().alias("row")),
        "ranked")
    scratch.drop("features")
    # A row's number holds its partition above bit 33 and its place there below.
    part = F.shiftright("row", 33)
    sizes = ranked.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("eligible").alias("eligible"))
    first, before, able = [], 0, 0
    for r in sizes.orderBy("part").collect():  # one row for each partition
        first.append((r.part, before))
        before, able = before + r.n, able + r.eligible
    firsts = docs.sparkSession.createDataFrame(first, "part bigint, first bigint")
    rank = F.col("first") + F.col("row").bitwiseAND((1 << 33) - 1) + 1
    return ranked.withColumn("part", part).join(F.broadcast(firsts), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= able * percent // 100, rank).alias("rank"))
