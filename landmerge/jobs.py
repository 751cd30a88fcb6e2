"""Runnable jobs over a folder of Parquet tables.

Every job takes a Spark session and the folder that holds ``arrivals``,
``object_lines`` and ``current_orders`` (``<folder>/<name>.parquet``), and
returns a DataFrame. Jobs that must write (the target, landing files, stream
state) write below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landmerge.plans.feed import Feed
from landmerge.plans.ingest import IngestOptions, IngestPlan
from landmerge.session import new_run_dir, read_table
from landmerge.sources.arrivals import decode_arrivals
from landmerge.schema import TARGET_COLUMNS
from landmerge.sources.tables import write_snapshot

_log = logging.getLogger(__name__)

BULK_EXPORT_NAME = "backfill/2025-02/full_order_export.csv"


def tables(spark: SparkSession, folder: str):
    """The three tables of the feed: arrivals, object lines, current target."""
    return (
        read_table(spark, folder, "arrivals"),
        read_table(spark, folder, "object_lines"),
        read_table(spark, folder, "current_orders"),
    )


def feed_of(spark: SparkSession, folder: str, staging_dir: str | None = None, arrivals=None, object_lines=None) -> Feed:
    """The feed of ``folder``; frames that are given stand in for its tables."""
    a, lines, _ = tables(spark, folder)
    return Feed(decode_arrivals(a if arrivals is None else arrivals), lines if object_lines is None else object_lines, staging_dir)


def plan_of(spark: SparkSession, folder: str, policy: str = "sql", staging_dir: str | None = None,
            arrivals=None, object_lines=None, target=None) -> IngestPlan:
    feed = feed_of(spark, folder, staging_dir, arrivals, object_lines)
    target = read_table(spark, folder, "current_orders") if target is None else target
    return IngestPlan(feed, target, IngestOptions(policy=policy))


@contextmanager
def staged_plan(spark: SparkSession, folder: str, job: str, policy: str = "sql", **tables_given):
    """An :class:`IngestPlan` whose parsed records are staged under a fresh run
    folder; the staging is released on exit, on success and on failure."""
    run = new_run_dir(spark, job)
    plan = plan_of(spark, folder, policy, staging_dir=f"{run}/staging", **tables_given)
    plan.run_dir = run
    try:
        yield plan
    finally:
        plan.feed.release()


def materialised(spark: SparkSession, job: str, build, **kw) -> DataFrame:
    """Run ``build(plan)`` over a staged plan, write its result whole, release
    the staging, and return the written result."""
    with staged_plan(spark, kw.pop("folder"), job, **kw) as plan:
        path = write_snapshot(build(plan), f"{plan.run_dir}/result")
    return spark.read.parquet(path)


# -- ingest ------------------------------------------------------------------
def ingest_with_report(spark: SparkSession, folder: str, policy: str = "sql", arrivals=None,
                       job="ingest") -> tuple[DataFrame, DataFrame, int]:
    """Apply the arrivals and write the new table state whole, with its load report.

    Returns the table, the report (an outcome and reason per arrival) and the
    table's row count. Parsed records are staged under a fresh run folder and
    released once both are written, on success and on failure.
    """
    with staged_plan(spark, folder, job, policy, arrivals=arrivals) as plan:
        table = spark.read.parquet(write_snapshot(plan.final_table(), f"{plan.run_dir}/orders"))
        report = spark.read.parquet(write_snapshot(plan.load_report(), f"{plan.run_dir}/load_report"))
    rows = table.count()
    _log.info("%s: the table has %d rows; outcomes are in %s/load_report", job, rows, plan.run_dir)
    return table, report, rows


def run_ingest(spark: SparkSession, folder: str, policy: str = "sql", arrivals=None, job="ingest") -> DataFrame:
    """The table of :func:`ingest_with_report`."""
    return ingest_with_report(spark, folder, policy, arrivals, job)[0]


def ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrival applied in delivery order; the final target table."""
    return run_ingest(spark, folder, "sql", job="ingest_files")


def ingest_policy_last(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`ingest_files`, each file reduced to its last record per key."""
    return run_ingest(spark, folder, "last", job="ingest_policy_last")


def ingest_policy_error(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`ingest_files`, rejecting any file with a repeated or ambiguous key."""
    return run_ingest(spark, folder, "error", job="ingest_policy_error")


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome per arrival, as the ingest applies them."""
    return materialised(spark, "load_report", lambda p: p.load_report(), folder=folder)


def one_arrival(spark: SparkSession, folder: str, seq: int | None = None) -> DataFrame:
    """The arrival ``seq``, by default the first one of the bulk export."""
    if seq is None:
        return bulk_export_arrival(spark, folder)
    return read_table(spark, folder, "arrivals").where(F.col("seq") == F.lit(seq))


def bulk_export_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """The first arrival of the bulk export object, the largest single file."""
    a = read_table(spark, folder, "arrivals")
    d = decode_arrivals(a).where(F.col("name") == BULK_EXPORT_NAME)
    first = d.agg(F.min("seq").alias("seq"))
    return a.join(first, "seq", "left_semi")


def ingest_one_arrival(spark: SparkSession, folder: str, seq: int | None = None) -> DataFrame:
    """The table after the arrival ``seq`` alone (by default the bulk export's first delivery)."""
    return run_ingest(spark, folder, "sql", arrivals=one_arrival(spark, folder, seq), job="ingest_one_arrival")


# -- arrivals and the store ---------------------------------------------------
def _decoded(spark, folder):
    return decode_arrivals(read_table(spark, folder, "arrivals"))


def decode_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrival's payload as typed fields, with the object URI."""
    return _decoded(spark, folder).select(
        "seq", "bucket", "name", "content_type", "size", "generation", "time_created", "uri"
    )


def route_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load, skip or hidden, for every arrival, from the name alone."""
    return _decoded(spark, folder).select("seq", "name", "route")


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.events import repeated_deliveries as f

    return f(_decoded(spark, folder))


def reuploaded_objects(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.events import reuploaded_objects as f

    return f(_decoded(spark, folder))


def stale_generation_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.events import stale_generation_arrivals as f

    return f(_decoded(spark, folder))


def missed_objects(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.events import missed_objects as f

    return f(_decoded(spark, folder), read_table(spark, folder, "object_lines"))


def late_arrivals(spark: SparkSession, folder: str, hours: float = 1.0) -> DataFrame:
    from landmerge.operators.events import late_arrivals as f

    return f(_decoded(spark, folder), hours=hours)


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.events import arrival_lag_quantiles as f

    return f(_decoded(spark, folder))


# -- files: validation and staging -------------------------------------------
def validate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per loadable arrival: records, bad records, verdict, first bad line."""
    return materialised(spark, "validate_files", lambda p: p.feed.validation.select(
        "seq", "generation", "rows_read", "bad_rows", "valid", "first_bad_line"
    ), folder=folder)


def typed_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Good records of every loadable file, typed by position."""
    return materialised(spark, "typed_csv_scan", lambda p: p.feed.typed_scan(), folder=folder)


def staged_source(spark: SparkSession, folder: str) -> DataFrame:
    """Stamped rows of every valid file, as they will enter the target."""
    return materialised(spark, "staged_source", lambda p: p.feed.staged_source(), folder=folder)


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Bad records with the first check they fail, written apart from the target."""
    return materialised(spark, "quarantine", lambda p: p.feed.quarantine(), folder=folder)


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    """What each loadable file's skipped first line was."""
    return materialised(spark, "header_check", lambda p: p.feed.header_check(), folder=folder)


def duplicate_keys_in_files(spark: SparkSession, folder: str) -> DataFrame:
    """Keys repeated within one file, and whether the target already holds them."""
    return materialised(spark, "duplicate_keys_in_files", lambda p: p.feed.repeated_keys_in_files(p.target),
                        folder=folder)


def approx_feed_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Exact staged row count and estimated distinct keys across valid files."""
    return materialised(spark, "approx_feed_distinct_keys", lambda p: p.feed.staged_source().agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("order_id", 0.01).alias("distinct_keys"),
    ), folder=folder)


def approx_records_per_file_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of records per loadable file, and the exact maximum."""
    ps = [0.5, 0.9, 0.99, 0.999]

    def build(plan):
        v = plan.feed.validation
        agg = v.agg(F.percentile_approx("rows_read", ps, 100_000).alias("q"), F.max("rows_read").alias("max_rows"))
        return agg.select(
            F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("rows_read")))
            .alias("z"),
            "max_rows",
        ).select(F.col("z.p").alias("p"), F.col("z.rows_read").cast("bigint").alias("rows_read"), "max_rows")

    return materialised(spark, "records_per_file_quantiles", build, folder=folder)


# -- one file into the target -------------------------------------------------
def _bulk_generation_source(plan):
    """The stamped source of a single-arrival plan; empty when it is rejected."""
    source = plan.feed.staged_source().join(plan.accepted.select("seq"), "seq", "left_semi")
    return source.select(*TARGET_COLUMNS)


def _branch_job(spark, folder, job, pick):
    from landmerge.operators.merge import merge_branches

    return materialised(
        spark, job, lambda p: pick(merge_branches(p.target, _bulk_generation_source(p))),
        folder=folder, arrivals=bulk_export_arrival(spark, folder),
    )


def upsert_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the bulk export into the target and write the result as one new state."""
    return _branch_job(spark, folder, "upsert_generation", lambda b: b.result())


def upsert_updated(spark: SparkSession, folder: str) -> DataFrame:
    return _branch_job(spark, folder, "upsert_updated", lambda b: b.updated)


def upsert_inserted(spark: SparkSession, folder: str) -> DataFrame:
    return _branch_job(spark, folder, "upsert_inserted", lambda b: b.inserted)


def upsert_untouched(spark: SparkSession, folder: str) -> DataFrame:
    return _branch_job(spark, folder, "upsert_untouched", lambda b: b.untouched)


# -- the target as it stands -----------------------------------------------------
def _current(spark, folder):
    return read_table(spark, folder, "current_orders")


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.reports import load_summary as f

    return f(_current(spark, folder))


def approx_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.reports import approx_load_summary as f

    return f(_current(spark, folder))


def file_profile(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.reports import file_profile as f

    return f(_current(spark, folder))


def preview_first_keys(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.reports import preview

    return preview(_current(spark, folder), n=5)


# Keys looked up by the key_lookup job: present, absent, and variants that
# differ only in case or a trailing space.
LOOKUP_KEYS = ["ORD-0000000001", "ORD-0000000002", "ORD-0000000003", "ord-0000000001",
               "ORD-0000000001 ", "ORD-0050000000", "ORD-9999999999"]


def key_lookup(spark: SparkSession, folder: str, keys: Sequence[str] = LOOKUP_KEYS) -> DataFrame:
    from landmerge.operators.reports import lookup

    return lookup(_current(spark, folder), keys)


def largest_source_file(table: DataFrame) -> str | None:
    """The source file that owns the most rows (ties by name)."""
    top = (
        table.where(F.col("source_file").isNotNull())
        .groupBy("source_file").count()
        .orderBy(F.desc("count"), "source_file")
        .first()
    )
    return top["source_file"] if top else None


def rows_from_file(spark: SparkSession, folder: str, source_file: str | None = None) -> DataFrame:
    """Rows last written by ``source_file``, by default the file that owns the most rows."""
    from landmerge.operators.reports import rows_from_file as f

    t = _current(spark, folder)
    return f(t, largest_source_file(t) or "" if source_file is None else source_file)


def target_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.reports import duplicate_keys

    return duplicate_keys(_current(spark, folder))


def key_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.reports import key_variant_groups as f

    return f(_current(spark, folder))


# -- after the whole feed ----------------------------------------------------------
def load_summary_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.reports import load_summary as f

    return f(ingest_files(spark, folder))


def file_profile_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.reports import file_profile as f

    return f(ingest_files(spark, folder))


def final_duplicate_keys_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.reports import duplicate_keys
    from landmerge.plans.history import with_feed_flag

    return with_feed_flag(duplicate_keys(ingest_files(spark, folder)), _current(spark, folder))


def load_report_summary(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.outcomes import load_report_summary as f

    return f(load_report(spark, folder))


def daily_load_volume(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.outcomes import daily_load_volume as f

    return materialised(spark, "daily_load_volume", lambda p: f(p.load_report(), p.feed.decoded), folder=folder)


def failures_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    from landmerge.operators.outcomes import failures_by_prefix as f

    return materialised(spark, "failures_by_prefix", lambda p: f(p.load_report(), p.feed.decoded), folder=folder)


# -- write history ------------------------------------------------------------------
def _history_job(spark, folder, job, build):
    from landmerge.plans.history import History

    return materialised(spark, job, lambda p: build(History(p)), folder=folder)


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    return _history_job(spark, folder, "change_log", lambda h: h.change_log())


def merge_counts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return _history_job(spark, folder, "merge_counts", lambda h: h.merge_counts())


def update_column_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _history_job(spark, folder, "column_changes", lambda h: h.column_changes())


def older_date_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    return _history_job(spark, folder, "older_dates", lambda h: h.older_date_overwrites())


def surviving_rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return _history_job(spark, folder, "surviving_rows", lambda h: h.surviving_rows())


def superseded_files(spark: SparkSession, folder: str) -> DataFrame:
    return _history_job(spark, folder, "superseded", lambda h: h.superseded_files(h.plan.final_table()))


def most_written_keys(history, n: int = 5) -> list[str]:
    """The ``n`` keys the feed writes most often (ties by key)."""
    top = history.plan.key_stats.select("order_id", "n_writes").orderBy(F.desc("n_writes"), "order_id").limit(n).collect()
    return [r["order_id"] for r in top]


def key_audit_trail(spark: SparkSession, folder: str, keys: Sequence[str] | None = None) -> DataFrame:
    """The write history of ``keys``, by default those that the feed writes most often."""
    return _history_job(spark, folder, "audit_trail", lambda h: h.audit_trail(most_written_keys(h) if keys is None else keys))


def table_as_of(spark: SparkSession, folder: str, seq: int | None = None) -> DataFrame:
    """The target as it stood after ``seq``, by default the bulk export's first arrival."""
    a = read_table(spark, folder, "arrivals")
    cut = bulk_export_arrival(spark, folder).agg(F.max("seq")).first()[0] if seq is None else seq
    upto = a.where(F.col("seq") <= F.lit(cut)) if cut is not None else a
    return run_ingest(spark, folder, "sql", arrivals=upto, job="table_as_of")


# -- landing files and teardown ----------------------------------------------------
def write_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV object version named by an arrival, laid out byte for byte as a file."""
    from landmerge.sources.landing import encoded_name, write_files

    root = f"{new_run_dir(spark, 'landing')}/landing"
    d = _decoded(spark, folder).where(F.lower("name").endswith(".csv"))
    versions = d.groupBy("generation").agg(F.min_by("name", "seq").alias("name"))
    files = versions.select(
        F.col("generation").alias("file_id"),
        "name",
        F.concat(F.lit("g"), F.col("generation").cast("string"), F.lit("/"), encoded_name(F.col("name"))).alias("path"),
    )
    lines = read_table(spark, folder, "object_lines").select(
        F.col("generation").alias("file_id"), "line_no", "line"
    ).join(files.select("file_id"), "file_id", "left_semi")
    written = write_files(files, lines, root)
    return files.join(written, "path").select(
        F.col("file_id").alias("generation"), "name", "path", "n_lines", "n_bytes"
    )


def drop_namespace(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a namespace holding the target, then tear it down with all its tables.

    Returns one row per step: the namespace, whether it existed, the tables
    and rows it held, and whether it or the table's files exist afterwards.
    The table is managed, so its files go with it. Dropping an absent
    namespace is not an error.
    """
    from landmerge.schema import target_schema
    from landmerge.sources.tables import create_table, path_exists
    from landmerge.sources.tables import drop_namespace as drop

    run = new_run_dir(spark, "namespace")
    ns = "landmerge_" + run.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{run}/warehouse'")
    create_table(spark, f"{ns}.orders", target_schema(), "Current orders, one row per order")
    _current(spark, folder).select(*TARGET_COLUMNS).write.mode("append").insertInto(f"{ns}.orders")
    steps = []
    for attempt in ("drop", "drop again"):
        tables_held = len(spark.catalog.listTables(ns)) if spark.catalog.databaseExists(ns) else 0
        rows = spark.table(f"{ns}.orders").count() if tables_held else 0
        existed = drop(spark, ns)
        steps.append((attempt, ns, existed, tables_held, rows, spark.catalog.databaseExists(ns),
                      path_exists(spark, f"{run}/warehouse/orders")))
    schema = ("step string, namespace string, existed boolean, tables bigint, rows bigint, "
              "exists_after boolean, files_after boolean")
    return spark.createDataFrame(steps, schema)


def reupload_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Records added or removed by each new version of a re-uploaded object."""
    from landmerge.plans.feed import version_diffs

    return materialised(spark, "reupload_diff", lambda p: version_diffs(p.feed), folder=folder)


def load_summary_after_each_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """The load summary of the table right after each arrival of the event log."""
    from landmerge.plans.history import summary_after_each

    return materialised(spark, "summary_after_each", summary_after_each, folder=folder)


def region_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored region values with their trimmed, lower-case form and row count."""
    from landmerge.operators.reports import normalised_region

    counts = _current(spark, folder).groupBy("region").agg(F.count("*").alias("rows"))
    return counts.select("region", normalised_region("region").alias("norm_region"), "rows")


def bulk_customer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded file, the share of records from the feed's most frequent customer."""
    from landmerge.operators.outcomes import customer_share

    return materialised(spark, "bulk_customer_share", customer_share, folder=folder)


# -- history, corrections and periods -----------------------------------------------
def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every order, with the arrivals between which the target held it."""
    from landmerge.plans.history import History, write_versions

    with staged_plan(spark, folder, "order_history") as plan:
        path = f"{plan.run_dir}/order_history"
        write_versions(History(plan).versions(), path)
    return spark.read.parquet(path)


def unite_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order after the ingest, mistyped variants of its key united, written apart from the target."""
    from landmerge.operators.reports import unite_orders as f
    from landmerge.sources.keyed_table import KeyedTable

    with staged_plan(spark, folder, "unite_orders") as plan:
        target = KeyedTable(spark, f"{plan.run_dir}/target")
        target.create(plan.final_rows(), int(spark.conf.get("spark.sql.shuffle.partitions")))
        write_snapshot(plan.load_report(), f"{plan.run_dir}/load_report")
        return spark.read.parquet(write_snapshot(f(target.read()), f"{plan.run_dir}/united"))


def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that an uploaded file carries and the target lacks, and why."""
    from landmerge.plans.corrections import missing_orders

    return materialised(spark, "reconcile_orders", missing_orders, folder=folder)


def restore_newest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that a late delivery set back, as restored; the repaired target is written beside them."""
    from landmerge.plans.corrections import repaired, set_back_orders

    with staged_plan(spark, folder, "restore_newest_orders") as plan:
        found = spark.read.parquet(write_snapshot(set_back_orders(plan), f"{plan.run_dir}/set_back"))
        write_snapshot(repaired(plan.final_table(), found), f"{plan.run_dir}/orders")
    return found


def touched_key_share(spark: SparkSession, folder: str, arrivals_per_run: int = 20) -> DataFrame:
    """Per run of arrivals, the share of the target's keys it rewrites."""
    from landmerge.plans.periods import touched_keys

    return materialised(spark, "touched_key_share", lambda p: touched_keys(p, arrivals_per_run), folder=folder)


def reported_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each order month's sales as the target had them at every day's close."""
    from landmerge.plans.periods import sales_at_each_close

    return materialised(spark, "reported_sales", sales_at_each_close, folder=folder)


# The sender of bulk orders, who asked to be forgotten.
FORGOTTEN = ("purchasing@bulkbuyer.example.com",)


def forget_customers(spark: SparkSession, folder: str, addresses: Iterable[str] = FORGOTTEN) -> DataFrame:
    """The table after an ingest from which the customers' addresses were erased beforehand.

    Erased copies of all stored lines and of the target are written and take
    their places, so that no later load or replay brings an address back.
    """
    from landmerge.functions.erasure import erase

    run = new_run_dir(spark, "forget_customers")
    _, lines, current = tables(spark, folder)
    texts = ["order_id", "product_name", "customer_email", "region"]
    lines = spark.read.parquet(write_snapshot(erase(lines, ["line"], addresses), f"{run}/object_lines"))
    current = spark.read.parquet(write_snapshot(erase(current, texts, addresses), f"{run}/current_orders"))
    return materialised(spark, "forget_customers", lambda p: p.final_table(), folder=folder, object_lines=lines, target=current)


def scheduled_ingest(spark: SparkSession, folder: str, days_per_run: int = 31) -> DataFrame:
    """The log of a daily batch ingest into one lasting table, caught up in runs of several days."""
    from landmerge.functions.names import utc_day
    from landmerge.plans.scheduled import run_log, run_until
    from landmerge.sources.keyed_table import KeyedTable

    arrivals, lines, current = tables(spark, folder)
    table = KeyedTable(spark, f"{new_run_dir(spark, 'scheduled_ingest')}/table")
    table.create(current, int(spark.conf.get("spark.sql.shuffle.partitions")))
    days = sorted(r.day for r in arrivals.select(utc_day(F.col("received_at")).alias("day")).distinct().collect())
    for last in days[days_per_run - 1::days_per_run] + days[-1:]:
        run_until(table, arrivals, lines, last)
    return run_log(table)
