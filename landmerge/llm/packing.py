"""Packing documents into training sequences of a fixed number of tokens.

Hierarchical best fit. Every task packs its own pieces by best fit, longest
first, and closes the nearly full sequences. The underfull ones become items
of the next round, where fewer tasks merge them by best fit again, until one
task's worth is left or a round no longer saves sequences. A task holds a
bounded number of items, and only underfull sequences move between tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.llm.scratch import Scratch
from landmerge.llm.tokens import encoder

_PIECE_ARROW = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                          ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64())])
_ITEMS = ("tokens int, pieces array<struct<doc_id:bigint,piece:int,start:bigint,length:bigint,"
          "ids_crc32:bigint,offset:bigint>>")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize whole texts and cut the longer ones into pieces of ``capacity``.

    ``docs`` needs ``doc_id`` (bigint) and ``text``. A null text is empty, so
    every row yields at least the end token. Repeated rows are packed as often
    as they occur. Returns ``tokens`` and ``pieces``, one piece a row.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(enc.encode(text.as_py() or ""), dtype=enc.dtype).astype("<u4")
                ids = np.append(ids, np.array([end_id], dtype="<u4"))
                for n, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, n, start, len(part), zlib.crc32(part.tobytes()), 0))
            columns = [pa.array(c, t.type) for c, t in zip(zip(*rows), _PIECE_ARROW)] if rows else \
                [pa.array([], t.type) for t in _PIECE_ARROW]
            pieces = pa.StructArray.from_arrays(columns, fields=list(_PIECE_ARROW))
            one_each = pa.array(np.arange(len(rows) + 1), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [columns[3].cast(pa.int32()), pa.ListArray.from_arrays(one_each, pieces)], ["tokens", "pieces"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, _ITEMS)


def best_fit(tokens: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number of every item, and the tokens in every sequence.

    Longest items first, each into the fullest sequence that still has room.
    """
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has room r
    filled: list[int] = []
    home = np.empty(len(tokens), dtype=np.int64)
    for item in np.argsort(-tokens, kind="stable").tolist():
        need = int(tokens[item])
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(filled)
            filled.append(0)
        home[item] = at
        filled[at] += need
        room -= need
        if room:
            with_room[room].append(at)
            rooms |= 1 << room
    return home, np.array(filled, dtype=np.int64)


def _pack_task(capacity: int, full_from: int, number: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = list(batches)
        if not items:
            return
        table = pa.Table.from_batches(items).combine_chunks()
        home, filled = best_fit(table["tokens"].to_numpy(), capacity)
        order = np.argsort(home, kind="stable")
        lists = table["pieces"].combine_chunks().take(pa.array(order))
        sizes = lists.value_lengths().to_numpy()
        members = lists.flatten()
        of = np.repeat(home[order], sizes)
        length = members.field("length").to_numpy()
        before = np.cumsum(length) - length
        heads = np.searchsorted(of, np.arange(len(filled) + 1))
        offset = before - before[heads[:-1]][of]
        pieces = pa.StructArray.from_arrays(
            [*(members.field(f.name) for f in list(_PIECE_ARROW)[:-1]), pa.array(offset, pa.int64())],
            fields=list(_PIECE_ARROW))
        task = (number << 56) | (TaskContext.get().partitionId() << 32)
        out = pa.Table.from_arrays([
            pa.array(filled, pa.int32()), pa.ListArray.from_arrays(pa.array(heads, pa.int32()), pieces),
            pa.array(task + np.arange(len(filled)), pa.int64()), pa.array(filled < full_from),
        ], ["tokens", "pieces", "sequence_id", "underfull"])
        yield from out.to_batches(max_chunksize=10_000)

    return pack


def pack_sequences(items: DataFrame, capacity: int = 2048, slack: int = 4, items_per_task: int = 50_000,
                   least_saving: float = 0.001) -> DataFrame:
    """Pack the pieces of :func:`token_pieces` into sequences of ``capacity``.

    A sequence is closed when at most ``slack`` tokens are free. Rounds go on
    while more than one task's worth of underfull sequences is left and the
    last round saved at least the share ``least_saving`` of them; a task never
    gets more than about ``items_per_task`` items. Returns one row a piece: its
    document, place in the document, sequence and offset there.
    """
    spark = items.sparkSession
    scratch = Scratch(spark, "packing")
    waiting = scratch.save(items, "items")
    count = waiting.count()
    closed = []
    number = 0
    while True:
        tasks = max(1, -(-count // items_per_task))
        packed = scratch.save(
            waiting.select("tokens", "pieces").repartition(tasks)
            .mapInArrow(_pack_task(capacity, capacity - slack, number),
                        _ITEMS + ", sequence_id bigint, underfull boolean"),
            f"round{number}")
        left = packed.where("underfull").count()
        if tasks == 1 or left > (1 - least_saving) * count:
            closed.append(packed)
            break
        closed.append(packed.where("not underfull"))
        waiting, count, number = packed.where("underfull"), left, number + 1
    done = closed[0]
    for more in closed[1:]:
        done = done.unionByName(more)
    return done.select("sequence_id", F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset")
