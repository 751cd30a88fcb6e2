"""Running totals in a global order, computed without a single-task window.

A window ordered over a whole table runs in one task. Here the rows are
range-partitioned on the order column, each block is summed on its own,
the per-block totals (one row per partition, so their size is bounded by
the partition count) give every block its offset, and the block-local
running total plus that offset is the global one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, order_col: str, value_col: str, out_col: str,
                blocks: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows with ``order_col`` at
    most this row's (``order_col`` must be unique)."""
    spark = df.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, order_col)
        .withColumn("_blk", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_blk").agg(F.sum(value_col).alias("_blk_sum"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", F.coalesce(F.sum("_blk_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(F.broadcast(offsets), "_blk")
        .withColumn(out_col, (F.col("_offset") + F.sum(value_col).over(inside)).cast("bigint"))
        .drop("_blk", "_offset")
    )


_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def running_agg(df: DataFrame, order_cols: list[str], value_col: str, out_col: str, fn: str = "sum",
                blocks: int | None = None) -> DataFrame:
    """Add ``out_col``: ``fn`` (sum, max or min) of ``value_col`` over all rows up
    to and including this one in ``order_cols`` order (a unique order), in
    range-partitioned blocks as :func:`running_sum` does. Nulls are ignored."""
    agg = _AGGS[fn]
    spark = df.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .withColumn("_blk", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_blk").agg(agg(value_col).alias("_blk_v"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", agg("_blk_v").over(before).alias("_offset"))
    inside = Window.partitionBy("_blk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = agg(value_col).over(inside)
    if fn == "sum":
        combined = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(local, F.lit(0))
    elif fn == "max":
        combined = F.greatest(F.col("_offset"), local)
    else:
        combined = F.least(F.col("_offset"), local)
    return ranged.join(F.broadcast(offsets), "_blk").withColumn(out_col, combined).drop("_blk", "_offset")


def _buckets(df: DataFrame, order_col: str, buckets: int):
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return F.lit(0).cast("bigint")
    width = max(1, (hi - lo) // buckets + 1)
    return F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("bigint")


def lag_within(df: DataFrame, keys: list[str], order_col: str, values: list[str],
               prefix: str = "prev_", buckets: int = 1024) -> DataFrame:
    """Add ``prefix + v`` for each of ``values`` (and ``order_col``): the values of
    the previous row with the same ``keys`` in ``order_col`` order, else null.

    A window over one key would hold every row of that key in one task. Here
    rows are windowed per key and range bucket of ``order_col``, so a key that
    owns a large share of rows is spread over up to ``buckets`` tasks; the
    last row of each (key, bucket) is carried to the next bucket with a
    window over at most ``buckets`` rows per key. ``order_col`` must be
    unique within a key.
    """
    cols = [order_col] + [v for v in values if v != order_col]
    b = _buckets(df, order_col, buckets)
    inner = Window.partitionBy(*keys, "_b").orderBy(order_col)
    x = df.withColumn("_b", b).select(
        "*", *[F.lag(c).over(inner).alias(f"{prefix}{c}") for c in cols]
    )
    last = x.groupBy(*keys, "_b").agg(F.max_by(F.struct(*cols), order_col).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_b")
    carry = (
        last.select(*keys, "_b", F.lag("_last").over(across).alias("_carry"))
        .where(F.col("_carry").isNotNull())
    )
    first_in_bucket = F.col(f"{prefix}{order_col}").isNull()
    joined = x.join(carry, [*keys, "_b"], "left")
    return joined.select(
        *[c for c in x.columns if c != "_b" and not c.startswith(prefix)],
        *[
            F.when(first_in_bucket, F.col("_carry").getField(c)).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
            for c in cols
        ],
    )


def lag_by_key(df: DataFrame, key: str, order_col: str, values: list[str], busy: list,
               prefix: str = "prev_") -> DataFrame:
    """:func:`lag_within` for a key most of whose values have few rows.

    Only the rows of the keys in ``busy`` are split by ranges of ``order_col``;
    the others take one window, which rows stored by key need no shuffle for.
    """
    cols = [order_col] + [v for v in values if v != order_col]
    each = Window.partitionBy(key).orderBy(order_col)
    few = df.where(~F.col(key).isin(busy)) if busy else df
    found = few.select("*", *[F.lag(c).over(each).alias(f"{prefix}{c}") for c in cols])
    return found.unionByName(lag_within(df.where(F.col(key).isin(busy)), [key], order_col, values, prefix)) if busy else found


def running_max_before(df: DataFrame, keys: list[str], order_col: str, value: str, out_col: str,
                       buckets: int = 1024) -> DataFrame:
    """Add ``out_col``: the greatest ``value`` among earlier rows (by ``order_col``)
    with the same ``keys``, else null. Spread over key and range bucket as in
    :func:`lag_within`."""
    b = _buckets(df, order_col, buckets)
    inner = Window.partitionBy(*keys, "_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    x = df.withColumn("_b", b).withColumn("_in", F.max(value).over(inner))
    per_bucket = x.groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    across = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_b", F.max("_bmax").over(across).alias("_carry")).where(
        F.col("_carry").isNotNull()
    )
    out = x.join(carry, [*keys, "_b"], "left")
    return out.select(
        *[c for c in df.columns],
        F.greatest(F.col("_in"), F.col("_carry")).alias(out_col),
    )
