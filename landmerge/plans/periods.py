"""What changed in the table over runs of arrivals and over days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.functions.names import utc_day
from landmerge.functions.running import running_sum
from landmerge.plans.history import History
from landmerge.plans.ingest import IngestPlan


def touched_keys(plan: IngestPlan, arrivals_per_run: int = 20) -> DataFrame:
    """Per run of consecutive arrivals, how many of the table's keys it rewrites and adds.

    A key is new in the run of its first write, unless the table began with it;
    in every other run that writes it, it is touched. So the size of the table
    before each run follows from sums, without replaying the runs.
    """
    numbered = running_sum(plan.feed.decoded.select("seq", F.lit(1).alias("one")), "seq", "one", "number")
    runs = plan.feed.keep_small(numbered.select("seq", F.expr(f"(number - 1) div {int(arrivals_per_run)}").alias("batch")))
    writes = plan.writes.select("seq", "order_id").join(runs, "seq").select("batch", "order_id").distinct()
    added = plan.key_stats.join(plan.target_key_counts, "order_id", "left_anti").select("order_id", F.col("first_seq").alias("seq"))
    added = added.join(runs, "seq").groupBy("batch").agg(F.count("*").alias("new_keys"))
    written = writes.groupBy("batch").agg(F.count("*").alias("written"))
    per_run = runs.groupBy("batch").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")).join(
        written, "batch", "left").join(added, "batch", "left").fillna(0, ["written", "new_keys"])
    start = plan.target.select("order_id").distinct().count()
    grown = running_sum(per_run, "batch", "new_keys", "grown")
    table_keys, touched = F.lit(start) + F.col("grown") - F.col("new_keys"), F.col("written") - F.col("new_keys")
    return grown.select(
        "batch", "first_seq", "last_seq", table_keys.alias("table_keys"), touched.alias("touched_keys"), "new_keys",
        F.when(table_keys > 0, touched / table_keys).alias("touched_share"))


def sales_at_each_close(plan: IngestPlan) -> DataFrame:
    """Orders and revenue per order month as the table had them at every day's close.

    A day closes after its last arrival. Row versions are first summed by month
    and by the closes between which they were in the table; only these sums,
    whose number depends on the calendar and not on the data, are then laid out
    over the closes.
    """
    days = plan.feed.keep_small(plan.feed.decoded.select("seq", utc_day(F.col("received_at")).alias("day")))
    closes = sorted(r.day for r in days.select("day").distinct().collect())
    if not closes:
        return plan.target.select(F.lit(None).cast("date").alias("close_day"), F.trunc("order_date", "month").alias("order_month"),
                                  F.lit(0).cast("bigint").alias("orders"), F.lit(0.0).alias("revenue")).limit(0)
    versions = History(plan).versions().select(
        "valid_from", "valid_to", F.trunc("order_date", "month").alias("order_month"),
        (F.col("quantity") * F.col("unit_price")).alias("amount"))
    begin, end = (days.select(F.col("seq").alias(f"valid_{side}"), F.col("day").alias(side)) for side in ("from", "to"))
    by_day = versions.join(begin, "valid_from", "left").join(end, "valid_to", "left").groupBy("from", "to", "order_month").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    shown = F.filter(F.array(*[F.lit(d) for d in closes]), lambda d: (
        (F.col("from").isNull() | (d >= F.col("from"))) & (F.col("to").isNull() | (d < F.col("to")))))
    return by_day.select(F.explode(shown).alias("close_day"), "order_month", "orders", "revenue").groupBy(
        "close_day", "order_month").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
