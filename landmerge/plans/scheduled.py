"""The ingest as a daily batch job on one lasting table, with a log of its days.

Each run applies what has arrived since the run before and closes all whole
days up to a given one. The log's rows are committed together with the table,
so a run that is started again, after success or a crash, neither applies an
arrival twice nor logs a day twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landmerge.functions.names import utc_day
from landmerge.plans.ingest import IngestPlan
from landmerge.plans.lasting import apply_new
from landmerge.sources.arrivals import decode_arrivals
from landmerge.sources.keyed_table import Commit, KeyedTable

RUN_LOG = "run_log"


def run_until(table: KeyedTable, arrivals: DataFrame, object_lines: DataFrame, last_day: date, policy: str = "sql") -> Commit | None:
    """Apply all new arrivals received up to the end of ``last_day`` (UTC) in one commit."""
    due = decode_arrivals(arrivals.where(utc_day(F.col("received_at")) <= F.lit(last_day)))
    rows_before = table.head().total_rows
    return apply_new(table, due, object_lines, policy, journals=lambda plan: {RUN_LOG: day_log(plan, rows_before)})


def day_log(plan: IngestPlan, rows_before: int) -> DataFrame:
    """What the arrivals of each day did to a table that had ``rows_before`` rows before the first of them."""
    written = plan.actions.groupBy("seq").agg(*[
        F.sum(F.when(F.col("action") == action, F.col("rows"))).alias(name) for action, name in (("update", "updated"), ("insert", "inserted"))])
    per_arrival = plan.feed.decoded.select("seq", utc_day(F.col("received_at")).alias("run_day")).join(
        plan.load_report().select("seq", "status"), "seq").join(written, "seq", "left")
    days = per_arrival.groupBy("run_day").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("loaded", "skipped", "failed")],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("updated", "inserted")])
    so_far = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return days.withColumn("total_rows", F.lit(rows_before) + F.sum("inserted").over(so_far))


def run_log(table: KeyedTable) -> DataFrame:
    """One row for every closed day."""
    return table.journal(RUN_LOG).drop("part")
