"""A weighted prefix tree of conversations.

Conversations that start alike share work: the tokens of a common prefix need
to be computed once. Every distinct sequence of first turns is a node of the
tree. Identical conversations are first collapsed into one weighted sequence,
so a conversation that was copied a million times is followed once. Sequences
that are a proper prefix of another are found by an anti-join; the others are
the leaves. Each sequence then adds its weight to the nodes on its path.

A node is known by a 128-bit hash: the exclusive or of hashes of its turns and
their places. Such a hash can be put together from blocks of turns, so neither
a very long conversation nor one turn that most conversations share has to be
handled by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landmerge.llm.scratch import Scratch

_NODE = ["depth", "x", "y"]
_BLOCK_BITS = 12  # places, turn numbers or ids in one block: 4096


def _running(rows: DataFrame, key: str, block: Column, order: list[Column], backwards: bool = False,
             sums: dict[str, Column] | None = None, xors: dict[str, Column] | None = None) -> DataFrame:
    """Add running sums and exclusive ors over the rows of each key, block by block.

    ``block`` must rise (fall, if ``backwards``) along ``order``.
    """
    sums, xors = sums or {}, xors or {}
    aggregates = {**{n: F.sum(c) for n, c in sums.items()}, **{n: F.bit_xor(c) for n, c in xors.items()}}
    earlier = F.col("block").desc() if backwards else F.col("block").asc()
    rows = rows.withColumn("block", block)
    blocks = rows.groupBy(key, "block").agg(*[a.alias(n) for n, a in aggregates.items()])
    before = Window.partitionBy(key).orderBy(earlier).rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        F.col(key).alias("of_key"), F.col("block").alias("of_block"), F.count("*").over(before).alias("earlier"),
        *[F.sum(n).over(before).alias(f"{n}_before") for n in sums],
        *[F.bit_xor(n).over(before).alias(f"{n}_before") for n in xors]).where("earlier > 0")
    inside = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select("*", *[a.over(inside).alias(f"{n}_inside") for n, a in aggregates.items()])
    whole = local.join(carried, F.col(key).eqNullSafe(F.col("of_key")) & (F.col("block") == F.col("of_block")), "left")
    kept = [c for c in rows.columns if c != "block"]
    carry = {n: F.coalesce(f"{n}_before", F.lit(0)) for n in aggregates}
    return whole.select(*kept, *[(carry[n] + F.col(f"{n}_inside")).alias(n) for n in sums],
                        *[carry[n].bitwiseXOR(F.col(f"{n}_inside")).alias(n) for n in xors])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``position``: 1, 2, 3... in the order of ``turn`` in each conversation.

    A null turn comes first. Turns of one number follow each other by role,
    then text. A null role or text is empty; columns other than ``conv_id, turn,
    role, text`` are left out.
    """
    turns = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    block = F.coalesce(F.shiftright("turn", _BLOCK_BITS), F.lit(-2**62))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return _running(turns, "conv_id", block, order, sums={"position": F.lit(1)})


def _ends(finals: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, in rising order.

    Ids are joined in blocks first; a task then reads a node's blocks one after
    the other and holds one of them at a time.
    """
    blocks = finals.where(F.col("conv_id").isNotNull()).groupBy(*_NODE, F.shiftright("conv_id", _BLOCK_BITS).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, done = None, None, []
        for batch in batches:
            for *at, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if at == node:
                    running.update(b",")
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = at, hashlib.sha256()
                running.update(ids.encode())
            if done:
                yield _rows(done)
                done = []
        if node:
            yield _rows([(*node, running.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*_NODE, "ends_sha256"])

    return blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").select(*_NODE, "ids").mapInArrow(
        digest, "depth bigint, x bigint, y bigint, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``, ordered as in
    :func:`numbered_turns`. ``conversations`` may list further ``conv_id``
    values: conversations without turns, which end at the root. Returns

    * ``conv_id``, the least conversation that starts with these turns, and ``depth``, their number;
    * ``parent_conv_id``, the ``conv_id`` of the node one turn up (null at the root);
    * ``n_convs``, conversations that start so; ``n_children``; ``n_leaves``, the childless nodes at or below this one;
    * ``saved_tokens``: over this node and all below, the characters of the last turn for each conversation but the first;
    * ``ends_sha256``, the SHA-256 of the comma-joined ids of conversations that end here.

    Turns without a ``conv_id`` form one conversation, which counts but adds
    no id. Repeated rows are repeated turns. Without conversations there is no
    node at all. Further columns of ``turns`` are ignored.
    """
    scratch = Scratch(turns.sparkSession, "prefix-tree")
    ids = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text")
    # From here on a turn is two hashes and a length.
    placed = scratch.save(numbered_turns(ids).select(
        "conv_id", F.col("position").alias("depth"), F.char_length("text").cast("bigint").alias("length"),
        *[F.xxhash64(F.lit(name), "position", "role", "text").alias(f"own_{name}") for name in "xy"]), "turns")
    block = F.shiftright("depth", _BLOCK_BITS)
    paths = scratch.save(_running(placed, "conv_id", block, [F.col("depth")], xors={n: F.col(f"own_{n}") for n in "xy"}), "paths")

    known = ids.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.select(F.col("conv_id").cast("bigint")))
    last = paths.select("conv_id", F.struct(*_NODE).alias("last")).union(
        known.distinct().select("conv_id", F.struct(*[F.lit(0).cast("bigint").alias(c) for c in _NODE])))
    finals = scratch.save(last.groupBy("conv_id").agg(F.max("last").alias("last")).select("conv_id", "last.*"), "finals")

    # Identical conversations become one sequence, followed along the path of the least of them.
    sequences = scratch.save(finals.groupBy(*_NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id")), "sequences")
    of_sequence = sequences.select(F.col("conv_id").alias("kept_id"), "weight", F.col("depth").alias("n_turns"))
    steps = paths.join(of_sequence, F.col("conv_id").eqNullSafe(F.col("kept_id"))).select(
        "conv_id", "weight", "n_turns", *_NODE, "length", *[F.col(n).bitwiseXOR(F.col(f"own_{n}")).alias(f"up_{n}") for n in "xy"])
    none = F.lit(0).cast("bigint")
    roots = sequences.select("conv_id", "weight", F.col("depth").alias("n_turns"), *[none.alias(c) for c in (*_NODE, "length", "up_x", "up_y")])
    steps = scratch.save(steps.union(roots), "steps")
    inner = steps.where("depth < n_turns").select(*_NODE).distinct()
    leaves = sequences.join(inner, _NODE, "left_anti").select(F.col("conv_id").alias("leaf_id"), F.lit(1).alias("leaf"))

    nodes = scratch.save(steps.groupBy(*_NODE).agg(
        F.sum("weight").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        *[F.max(c).alias(c) for c in ("length", "up_x", "up_y")]), "nodes")
    # A node's savings stand on the path of its least conversation; summed from
    # the end of each path, they reach every node above exactly once.
    saving = nodes.select(F.col("conv_id").alias("saver"), F.col("depth").alias("at"),
                          ((F.col("n_convs") - 1) * F.col("length")).alias("saving")).where("saving > 0")
    along = steps.join(saving, F.col("conv_id").eqNullSafe(F.col("saver")) & (F.col("depth") == F.col("at")), "left")
    along = _running(along.select("conv_id", *_NODE, F.coalesce("saving", F.lit(0)).alias("saving")), "conv_id", block,
                     [F.col("depth").desc()], backwards=True, sums={"below": F.col("saving")})
    below = along.join(leaves, F.col("conv_id").eqNullSafe(F.col("leaf_id")), "left").groupBy(*_NODE).agg(
        F.sum("below").alias("saved_tokens"), F.count("leaf").alias("n_leaves"))

    above = [(F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, ["depth", "up_x", "up_y"], "left").join(below, _NODE).join(children, _NODE, "left")
        .join(_ends(finals), _NODE, "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )
