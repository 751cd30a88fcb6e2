"""Find orders that the loads got wrong or missed, and put them right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.functions.names import ROUTE_LOAD
from landmerge.plans.ingest import IngestPlan
from landmerge.schema import NON_KEY_DATA_COLUMNS, TARGET_COLUMNS
from landmerge.session import spread
from landmerge.sources.lines import parse_lines


def set_back_orders(plan: IngestPlan) -> DataFrame:
    """Orders that a late delivery left with an older file's values, as the newest file has them.

    The last write of a key is the one the table keeps; the newest is that of
    the greatest object version. Where the last one is older and differs in a
    data column, the newest's row is returned with the ``seq`` of both. Both
    are found in one aggregate that combines before the shuffle.
    """
    write = F.struct("seq", "generation", "row")
    both = plan.writes.groupBy("order_id").agg(
        F.max_by(write, "seq").alias("last"), F.max_by(write, F.struct("generation", "seq")).alias("newest"))
    same = F.lit(True)
    for c in NON_KEY_DATA_COLUMNS:
        same = same & F.col(f"last.row.{c}").eqNullSafe(F.col(f"newest.row.{c}"))
    return both.where((F.col("last.generation") < F.col("newest.generation")) & ~same).select(
        "order_id", "newest.row.*", F.col("last.seq").alias("last_seq"), F.col("newest.seq").alias("newest_seq"))


def repaired(table: DataFrame, set_back: DataFrame) -> DataFrame:
    """``table`` with the rows of :func:`set_back_orders` in place of those of the same orders."""
    others = [c for c in TARGET_COLUMNS if c != "order_id"]
    new = set_back.select("order_id", F.struct(*others).alias("new"))
    return table.join(new, "order_id", "left").select(
        "order_id", *[F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)).alias(c) for c in others]
    ).select(*TARGET_COLUMNS)


def missing_orders(plan: IngestPlan) -> DataFrame:
    """Orders that some stored file version carries and the final table lacks.

    Each such version counts once for its order: as ``missed`` when no arrival
    names it, ``unread`` when arrivals name it but none is to be loaded, and
    ``rejected`` when all that are to be loaded failed. ``last_generation`` is
    the newest version that carries the order.
    """
    outcomes = plan.feed.decoded.select("seq", "generation", "route").join(plan.load_report().select("seq", "status"), "seq")
    versions = plan.feed.keep_small(outcomes.groupBy("generation").agg(
        F.max(F.col("route") == ROUTE_LOAD).alias("read"), F.max(F.col("status") == "loaded").alias("loaded")))
    # Keys of loaded versions are in the table, so only the other versions are parsed.
    lines = spread(plan.feed.object_lines).join(versions.where("loaded"), "generation", "left_anti")
    carried = parse_lines(lines).where("reason is null").select("generation", "order_id").distinct()
    known = plan.target.select("order_id").union(plan.key_stats.select("order_id"))
    left = carried.join(known, "order_id", "left_anti").join(versions, "generation", "left")
    return left.groupBy("order_id").agg(
        F.count_if(F.col("read").isNull()).alias("missed"),
        F.count_if(~F.col("read")).alias("unread"),
        F.count_if(F.col("read")).alias("rejected"),
        F.max("generation").alias("last_generation"))
