"""Rollups of the per-arrival load report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.functions.names import top_folder, utc_day


def _n(status: str):
    return F.count_if(F.col("status") == status).cast("bigint")


def load_report_summary(report: DataFrame) -> DataFrame:
    """Arrivals and rows per outcome and reason."""
    return report.groupBy("status", "reason").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.sum("rows_read").alias("rows_read"),
        F.sum("bad_rows").alias("bad_rows"),
    )


def daily_load_volume(report: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per UTC day of delivery: arrivals, outcomes and records loaded."""
    r = report.join(decoded.select("seq", "received_at"), "seq")
    loaded_rows = F.when(F.col("status") == "loaded", F.col("rows_read"))
    return r.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        _n("loaded").alias("loaded"),
        _n("failed").alias("failed"),
        _n("skipped").alias("skipped"),
        F.coalesce(F.sum(loaded_rows), F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def failures_by_prefix(report: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per top-level folder of the landing area: arrivals, outcomes, bad rows."""
    r = report.join(decoded.select("seq", "name"), "seq")
    return r.groupBy(top_folder(F.col("name")).alias("prefix")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        _n("loaded").alias("loaded"),
        _n("failed").alias("failed"),
        _n("skipped").alias("skipped"),
        F.coalesce(F.sum("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows"),
    )


def customer_share(plan) -> DataFrame:
    """Per loaded arrival, how many of its records are from the dominant customer.

    That is the lower-cased e-mail on the most records of all loaded arrivals,
    the first by code point on a tie. Records are counted per version and
    e-mail before arrivals are joined, so a large file is not gathered.
    """
    per_email = plan.feed.keep(
        plan.feed.good.groupBy("generation", F.lower("customer_email").alias("email")).agg(F.count("*").alias("n")))
    loaded = plan.accepted.select("seq", "generation", F.col("uri").alias("source_file"))
    top = (
        loaded.join(per_email.where("email is not null"), "generation").groupBy("email").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "email").limit(1).select("email").first()
    )
    customer = F.lit(top.email if top else None).cast("string")
    per_file = per_email.groupBy("generation").agg(
        F.sum("n").alias("rows_read"), F.sum(F.when(F.col("email") == customer, F.col("n"))).alias("customer_rows"))
    rows, own = F.coalesce("rows_read", F.lit(0)), F.coalesce("customer_rows", F.lit(0))
    return loaded.join(per_file, "generation", "left").select(
        "seq", "source_file", customer.alias("customer_email"), rows.alias("rows_read"), own.alias("customer_rows"),
        F.when(rows > 0, own / rows).alias("share"))
