"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The least node reachable from every linked node: columns ``node``, ``root``.

    ``links`` has columns ``a`` and ``b`` of one type, without nulls. Each round
    hooks all neighbours of a node to the least one, first the larger
    neighbours, then the smaller ones, until every component is a star around
    its least node; the number of rounds grows with the logarithm of the
    longest path. The least neighbours are written before the join that uses
    them, so that a node with very many links is joined in several tasks.
    """
    links = scratch.save(_downward(links.select("a", "b")), "links0")
    size = _digest(links)
    number = 0
    while True:
        both = links.union(links.select("b", "a"))
        least = scratch.save(both.groupBy("a").agg(F.min("b").alias("least")), f"least{number}a")
        hooked = both.join(least, "a").where("b > a").select("b", F.least("a", "least"))
        middle = scratch.save(_downward(hooked.toDF("a", "b")), f"middle{number}")
        least = scratch.save(middle.groupBy("a").agg(F.min("b").alias("least")), f"least{number}b")
        hooked = middle.join(least, "a").select("b", "least").union(least)
        after = scratch.save(_downward(hooked.toDF("a", "b")), f"links{number + 1}")
        scratch.drop(f"least{number}a", f"middle{number}", f"least{number}b")
        links, before, size, number = after, size, _digest(after), number + 1
        scratch.drop(f"links{number - 1}")
        if size == before:
            break
    stars = links.toDF("node", "root")
    return stars.union(stars.select("root", "root").distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(links: DataFrame) -> tuple:
    """Number of links and a hash of the set."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
