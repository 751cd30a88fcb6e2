"""Assigning documents to shards by a weighted hash tree.

The tree has regions, racks in regions and shards in racks. A key starts at
the root and at each level goes to the child that wins a weighted draw: every
child's draw is a hash of the key and the child's name, scaled by its weight.
A child's draw does not depend on its siblings, so when the weight of one
subtree changes, keys move only into or out of that subtree. All steps are
built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landmerge.llm.scratch import Scratch


@dataclass(frozen=True)
class Shard:
    """A shard's number, place in the tree and weight (its share of the keys)."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, regions: int = 2, racks: int = 2) -> list[Shard]:
    """Shards 0 to ``shards - 1`` dealt over ``regions`` regions of ``racks`` racks."""
    return [Shard(i, f"region{i % regions}", f"rack{i // regions % racks}") for i in range(shards)]


def grown(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a new region of its own.

    As its region has no other shard, the rows that the new region draws all
    go to the new shard, and no other row moves.
    """
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"added{number}", "rack0", weight)]


def _draw(key: Column, name: str, weight: float) -> Column:
    # -ln(u) / weight is exponential with rate `weight`; the least of several
    # such draws is a child's with a chance in proportion to its weight.
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(1)) / F.lit(float(2**53 + 1))
    return -F.log(u) / F.lit(float(weight))


def _winner(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The value of the child with the least draw; ties go to the first name."""
    if len(children) == 1:
        return children[0][2]
    children = sorted(children, key=lambda c: c[0])
    draws = [F.struct(_draw(key, name, weight).alias("draw"), F.lit(i).alias("child"))
             for i, (name, weight, _) in enumerate(children)]
    child = F.least(*draws)["child"]
    return F.coalesce(*[F.when(child == i, value) for i, (_, _, value) in enumerate(children)])


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to."""
    tree = [s for s in tree if s.weight > 0]
    if not tree:
        raise ValueError("the tree has no shard with a weight above zero")

    def descend(shards: list[Shard], levels: list[str], path: str) -> Column:
        if not levels:
            return F.lit(shards[0].number)
        groups: dict[str, list[Shard]] = {}
        for s in shards:
            groups.setdefault(str(getattr(s, levels[0])), []).append(s)
        return _winner(key, [(f"{path}/{name}", sum(s.weight for s in own), descend(own, levels[1:], f"{path}/{name}"))
                             for name, own in groups.items()])

    return descend(tree, ["region", "rack", "number"], "").cast("int")


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Place every row in a shard, with a gapless slot from 0 in each shard.

    ``docs`` needs ``doc_id``, which alone decides the shard (null is a key
    like any other), and ``text``, whose UTF-8 bytes plus 1 are the row's size.
    Rows that repeat an id share a shard and get slots of their own. Slots are
    counted per task first, so no task numbers a whole shard. ``grown_shard``
    is the shard after one more has been added to the tree.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    placed = Scratch(docs.sparkSession, "sharding").save(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            shard_of(key, tree).alias("shard"),
            shard_of(key, grown(tree)).alias("grown_shard"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row"),
        ), "placed")
    # Blocks of rows of one task, small enough to be numbered by one task each.
    block = F.shiftright(F.col("row").bitwiseAND((1 << 33) - 1), 16)
    placed = placed.withColumn("block", block)
    before = Window.partitionBy("shard").orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part", "block").count().select(
        "shard", "part", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "part", "block").orderBy("row")
    return (
        placed.withColumn("in_block", F.row_number().over(inside) - 1)
        .join(counts, ["shard", "part", "block"])
        .select("doc_id", "size", "text_crc32", "shard",
                (F.col("first") + F.col("in_block")).alias("slot"), "grown_shard")
    )
