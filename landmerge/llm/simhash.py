"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint has 64 bits; a bit is set when it is set in over half of the
hashes of the text's word shingles. Two fingerprints that differ in few bits
agree on most of their bytes, so they meet in a bucket of fingerprints that
share all but as many bytes. Inside buckets the bits are stored in vertical
planes, 64 fingerprints a word, and distances are added up by bitwise counters
for 64 pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.llm.components import connected_components
from landmerge.llm.scratch import Scratch

_HASHES_AT_ONCE = 65_536
_ROWS_AT_ONCE = 200_000


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text.

    A-Z are lower-cased and words end at ASCII white space. Every run of
    ``shingle_words`` words counts, repeats included; a shorter text is one
    shingle, and a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs], dtype="<u8")
    set_in = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        some = hashes[at:at + _HASHES_AT_ONCE]
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer; a null text is empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id bigint, bits bigint")


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit b of 64 fingerprints a word, for each b; with a word of padding."""
    words = len(prints) // 64 + 2
    bits = np.zeros((words * 64, 64), dtype=np.uint8)
    bits[:len(prints)] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T).view("<u8")


def _pack(flags: np.ndarray, words: int) -> np.ndarray:
    out = np.zeros(words * 64, dtype=bool)
    out[:len(flags)] = flags
    return np.packbits(out, bitorder="little").view("<u8")


def close_pairs(prints: np.ndarray, bucket: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of one bucket whose fingerprints differ in at most ``most_bits`` bits.

    Rows of a bucket stand together. For each distance between rows, all
    pairs of that distance are compared at once: 64 a word, one bit plane after
    the other. The counters start so that they overflow just when a pair has
    too many differing bits. A word is abandoned once all its pairs have.
    """
    planes = _planes(prints)
    words = planes.shape[1] - 1
    counter_bits = max(1, most_bits.bit_length())
    start = (1 << counter_bits) - 1 - most_bits
    full = np.uint64(2**64 - 1)
    apart = 1
    while apart < len(prints):
        same = bucket[:-apart] == bucket[apart:]
        if not same.any():
            return
        wanted = _pack(same, words)
        at = np.flatnonzero(wanted)
        wanted = wanted[at]
        skip, shift = divmod(apart, 64)
        counters = [np.full(len(at), full if start >> i & 1 else 0, dtype=np.uint64) for i in range(counter_bits)]
        over = np.zeros(len(at), dtype=np.uint64)
        for b, plane in enumerate(planes):
            other = plane[np.minimum(at + skip, words)] >> np.uint64(shift)
            if shift:
                other = other | plane[np.minimum(at + skip + 1, words)] << np.uint64(64 - shift)
            carry = plane[at] ^ other
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            over |= carry
            if b % 8 == 7:
                open_ = (wanted & ~over) != 0
                if not open_.all():
                    at, wanted, over = at[open_], wanted[open_], over[open_]
                    counters = [c[open_] for c in counters]
                    if not len(at):
                        break
        if len(at):
            near = np.unpackbits((wanted & ~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            word, lane = np.nonzero(near)
            first = at[word] * 64 + lane
            yield first, first + apart
        apart += 1


def spanning_links(prints: np.ndarray, bucket: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs that connect all that :func:`close_pairs` connects, fewer than there are rows."""
    parent = np.arange(len(prints))
    left, right = [], []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in close_pairs(prints, bucket, most_bits):
        for i, j in zip(a.tolist(), b.tolist()) if len(a) < 64 else _unconnected(parent, a, b):
            ri, rj = root(i), root(j)
            if ri != rj:
                parent[max(ri, rj)] = min(ri, rj)
                left.append(i)
                right.append(j)
    return prints[np.array(left, dtype=np.int64)], prints[np.array(right, dtype=np.int64)]


def _unconnected(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
    while (parent[parent] != parent).any():
        parent[:] = parent[parent]
    new = parent[a] != parent[b]
    return zip(a[new].tolist(), b[new].tolist())


def links_between(prints: DataFrame, most_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``most_bits`` bits.

    ``prints`` has distinct ``bits``. A pair within the distance shares at least
    ``8 - most_bits`` whole bytes, so it meets in the bucket of those bytes. With
    2 bits a bucket has at most 65,536 members, however many documents there are.
    """
    masks = []
    for free in combinations(range(8), most_bits):
        mask = 2**64 - 1 - sum(255 << 8 * i for i in free)
        masks.append(mask - 2**64 if mask >= 2**63 else mask)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            mask, shared, bits = (np.concatenate(c) for c in zip(*parts))
            new = np.r_[True, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])]
            bucket = np.cumsum(new)
            several = np.bincount(bucket)[bucket] > 1
            a, b = spanning_links(bits[several].view(np.uint64), bucket[several], most_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        waiting: list[tuple[np.ndarray, ...]] = []
        rows = 0
        for batch in batches:
            part = tuple(c.to_numpy() for c in batch.columns)
            if not len(part[0]):
                continue
            waiting.append(part)
            rows += len(part[0])
            if rows < _ROWS_AT_ONCE:
                continue
            # All but the last bucket, which may go on in the next batch.
            mask, shared, bits = (np.concatenate(c) for c in zip(*waiting))
            last = int(np.argmax((mask == mask[-1]) & (shared == shared[-1])))
            if last:
                yield links([(mask[:last], shared[:last], bits[:last])])
            waiting = [(mask[last:], shared[last:], bits[last:])]
            rows = len(mask) - last
        if waiting:
            yield links(waiting)

    return (
        prints.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])))
        .select(F.col("pos").alias("mask"), F.col("col").alias("shared"), "bits")
        .repartition("mask", "shared").sortWithinPartitions("mask", "shared", "bits")
        .mapInArrow(compare, "a bigint, b bigint")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, most_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``most_bits`` bits; ``component_id`` is the least id that links reach. Only
    distinct fingerprints are compared. One row for each row of ``docs``; null
    texts are empty, empty texts link like any others, and a null id is the
    component's id only where all its ids are null.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    of_doc = scratch.save(fingerprints(docs, shingle_words), "fingerprints")
    distinct = scratch.save(of_doc.groupBy("bits").agg(F.min("doc_id").alias("least_id")), "distinct")
    links = scratch.save(links_between(distinct, most_bits), "links")
    roots = scratch.save(connected_components(links, scratch), "roots")
    rooted = distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "least_id", F.coalesce("root", "bits").alias("root"))
    least = scratch.save(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "components")
    of_print = scratch.save(rooted.join(least, "root").select("bits", "component_id"), "of_fingerprint")
    return of_doc.join(of_print, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, most_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the least id.

    Rows that repeat both id and text are one document. In a group without ids
    all rows with different texts stay.
    """
    groups = near_duplicates(docs, shingle_words, most_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns])
