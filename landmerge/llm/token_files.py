"""Token ids in flat files, with constant-time access by document key.

Documents lie in ascending ``doc_id`` order over numbered shards. A shard is
two files: ``.ids`` holds nothing but token ids, little-endian, 2 or 4 bytes
each; ``.idx`` is a NumPy archive with a minimal perfect hash that maps each
document key to one slot, and per slot a 32-bit fingerprint of the key and the
place of its ids. A key that is not in the shard is told by its fingerprint.
The manifest (one row a shard) names the files that count; a task that is run
again writes files of its own.

A repeated ``doc_id`` is told apart by its occurrence, from 0. Null ids come
first and are a key of their own.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landmerge.llm.tokens import encoder

_MANIFEST = "shard int, docs bigint, n_tokens bigint, ids_file string, index_file string"
_LEVELS = 32
_ROOM = 2  # bits per key in each level of the hash


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finalizer: a bijection on 64-bit integers that scatters them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def document_keys(doc_ids: np.ndarray, null: np.ndarray, occurrence: np.ndarray) -> np.ndarray:
    """64-bit keys of documents: id, whether it is null, and which of its repeats."""
    which = occurrence.astype(np.uint64) * np.uint64(2) + null.astype(np.uint64)
    return _mix(doc_ids.astype(np.int64).view(np.uint64) + _mix(which))


class PerfectHash:
    """A minimal perfect hash over distinct keys, in levels of single bits.

    At each level a key hashes to one bit. Keys alone on their bit are placed;
    the others go to the next level. A key's slot is the number of set bits
    before its own.
    """

    def __init__(self, levels: list[np.ndarray], rest: np.ndarray):
        self.levels, self.rest = levels, rest
        placed = np.cumsum([0, *(int(b.sum()) for b in levels)])
        self._before = [first + np.cumsum(b) - b for first, b in zip(placed, levels)]
        self._placed = int(placed[-1])

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (_mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys) and len(levels) < _LEVELS:
            size = max(8, _ROOM * len(keys))
            bit = cls._bit(keys, len(levels), size)
            alone = np.bincount(bit, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[bit]]
        return cls(levels, np.sort(keys))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """A slot for each key; a key that was never placed gets any slot, or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            bit = self._bit(keys[open_], level, len(bits))
            hit = bits[bit]
            out[open_[hit]] = self._before[level][bit[hit]]
            open_ = open_[~hit]
        if len(self.rest) and len(open_):
            at = np.minimum(np.searchsorted(self.rest, keys[open_]), len(self.rest) - 1)
            same = self.rest[at] == keys[open_]
            out[open_[same]] = self._placed + at[same]
        return out


def _occurrences(doc_ids: np.ndarray, null: np.ndarray) -> np.ndarray:
    """For documents in file order, how many with the same id stand before each."""
    at = np.arange(len(doc_ids))
    new = np.ones(len(doc_ids), dtype=bool)
    new[1:] = (doc_ids[1:] != doc_ids[:-1]) | (null[1:] != null[:-1])
    return at - np.maximum.accumulate(np.where(new, at, 0))


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


class TokenShard:
    """One shard, opened for reading."""

    def __init__(self, folder: str, ids_file: str, index_file: str):
        store, root = _store(folder)
        with store.open_input_stream(f"{root}/{index_file}") as f:
            index = np.load(io.BytesIO(f.read()))
        self.dtype = np.dtype(str(index["dtype"]))
        self.doc_ids, self.null = index["doc_ids"], index["null"]
        ends = np.cumsum(index["level_sizes"])
        bits = np.unpackbits(index["levels"], count=int(ends[-1]) if len(ends) else 0).astype(bool)
        self._hash = PerfectHash(np.split(bits, ends[:-1]) if len(ends) else [], index["rest"])
        self._prints, self._start, self._length = index["fingerprints"], index["start"], index["length"]
        self._ids = store.open_input_file(f"{root}/{ids_file}")

    def places(self, doc_ids: np.ndarray, null: np.ndarray, occurrence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of ids of each key; a number of -1 for keys not in the shard."""
        keys = document_keys(doc_ids, null, occurrence)
        slot = self._hash.slots(keys)
        found = (slot >= 0) & (self._prints[slot] == (_mix(keys) >> np.uint64(32)).astype(np.uint32))
        return np.where(found, self._start[slot], 0), np.where(found, self._length[slot], -1)

    def read(self, start: int, length: int) -> np.ndarray:
        width = self.dtype.itemsize
        return np.frombuffer(self._ids.read_at(length * width, start * width), dtype=self.dtype)

    def read_in_order(self, start: np.ndarray, length: np.ndarray, ids_at_once: int = 4 << 20) -> Iterator[np.ndarray]:
        """The ids of documents that follow one another in the file, many documents a request."""
        end = start + length
        at = 0
        while at < len(start):
            upto = max(at + 1, int(np.searchsorted(end, start[at] + ids_at_once, side="right")))
            block = self.read(int(start[at]), int(end[upto - 1] - start[at]))
            yield from np.split(block, end[at:upto - 1] - start[at])
            at = upto

    def ids_of(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray | None:
        """The ids of one document, or None when the shard does not hold it."""
        start, length = self.places(np.array([doc_id or 0]), np.array([doc_id is None]), np.array([occurrence]))
        return None if length[0] < 0 else self.read(int(start[0]), int(length[0]))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode whole texts and write them to ``folder``, a shard per task.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty, and each
    document ends with ``end_id``. Returns the manifest, one row a shard; it is
    evaluated lazily, so write it before using it more than once.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        enc = encoder(tokenizer_file)
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex[:8]}"
        end = np.array([end_id], dtype=enc.dtype).tobytes()
        doc_ids, null, length = [], [], []
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            while batch is not None:
                doc_ids.append(batch.column(0).fill_null(0).to_numpy())
                null.append(batch.column(0).is_null().to_numpy(zero_copy_only=False))
                for text in batch.column(1):
                    ids = enc.encode(text.as_py() or "") + end
                    out.write(ids)
                    length.append(len(ids) // enc.dtype.itemsize)
                batch = next(batches, None)
        doc_ids, null, length = np.concatenate(doc_ids), np.concatenate(null), np.array(length, dtype=np.int64)
        occurrence = _occurrences(doc_ids, null)
        keys = document_keys(doc_ids, null, occurrence)
        hashed = PerfectHash.build(keys)
        slot = hashed.slots(keys)
        order = np.argsort(slot)
        archive = io.BytesIO()
        np.savez(
            archive, dtype=enc.dtype.str, doc_ids=doc_ids, null=null,
            levels=np.packbits(np.concatenate(hashed.levels)), level_sizes=[len(b) for b in hashed.levels],
            rest=hashed.rest, fingerprints=(_mix(keys) >> np.uint64(32)).astype(np.uint32)[order],
            start=(np.cumsum(length) - length)[order], length=length[order])
        with store.open_output_stream(f"{root}/{name}.idx") as out:
            out.write(archive.getvalue())
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int32()), "docs": [len(length)], "n_tokens": [int(length.sum())],
            "ids_file": [f"{name}.ids"], "index_file": [f"{name}.idx"]})

    text = F.col("text").cast("string")
    return (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(write, _MANIFEST)
    )


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """One row a document, read back through each shard's index.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id; ``ids_crc32`` is the CRC-32 of its ids as little-endian
    32-bit integers. ``manifest`` must be a written table.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(folder, row["ids_file"], row["index_file"])
                start, length = shard.places(shard.doc_ids, shard.null, _occurrences(shard.doc_ids, shard.null))
                crc = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in shard.read_in_order(start, length)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(shard.doc_ids, pa.int64(), mask=shard.null), "start": row["start"] + start,
                    "n_tokens": length, "ids_crc32": pa.array(crc, pa.int64())})

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    return (
        manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .repartition(max(1, manifest.count()))  # a task a shard: by a given number, as few rows would be put together
        .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    )
