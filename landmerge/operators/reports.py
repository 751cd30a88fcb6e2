"""Inspection queries over a target table.

These answer what the loader's checks ask after each upload: how big the
table is, which files its rows came from, what a few keys hold. They
describe surviving rows, not load history: a file whose rows were all
rewritten later no longer appears.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.schema import KEY, NON_KEY_DATA_COLUMNS, TARGET_COLUMNS

PREVIEW_COLUMNS = ["order_id", "product_name", "quantity", "unit_price", "region", "source_file"]


def load_summary(table: DataFrame) -> DataFrame:
    """One row: ``total_rows, files_loaded, earliest_load, latest_load`` (exact)."""
    return table.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("source_file").alias("files_loaded"),
        F.min("loaded_at").alias("earliest_load"),
        F.max("loaded_at").alias("latest_load"),
    )


def approx_load_summary(table: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """:func:`load_summary` with the distinct file count estimated.

    A HyperLogLog++ sketch (relative standard deviation ``rsd``) counts
    files in the same pass as the exact row count and load range. When the
    estimate suggests fewer than about ``exact_below`` files, the count is
    recomputed exactly, which is cheap at that size.
    """
    est = table.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct("source_file", rsd).alias("files_loaded"),
        F.min("loaded_at").alias("earliest_load"),
        F.max("loaded_at").alias("latest_load"),
    )
    guess = est.select("files_loaded").first()[0]
    if guess < 2 * exact_below:
        return load_summary(table)
    return est


def file_profile(table: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Per ``source_file``: ``row_count, min_date, max_date``, in file order, nulls first."""
    return (
        table.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(date_col).alias("min_date"),
            F.max(date_col).alias("max_date"),
        )
        .orderBy(F.col("source_file").asc_nulls_first())
    )


def preview(table: DataFrame, key: str = "order_id", columns: Sequence[str] = PREVIEW_COLUMNS,
            n: int = 5) -> DataFrame:
    """The first ``n`` rows by key; planned as a top-k, not a full sort."""
    return table.select(*columns).orderBy(F.col(key).asc_nulls_first()).limit(n)


def lookup(table: DataFrame, keys: Sequence[str], key: str = "order_id",
           columns: Sequence[str] = PREVIEW_COLUMNS) -> DataFrame:
    """Rows whose key equals one of ``keys`` exactly, in key order.

    The list is pushed to the scan as an ``IN`` filter; a key repeated in the
    list still returns each row once.
    """
    wanted = list(dict.fromkeys(keys))
    return table.where(F.col(key).isin(wanted)).select(*columns).orderBy(key)


def rows_from_file(table: DataFrame, source_file: str) -> DataFrame:
    """Every row whose last write came from ``source_file``."""
    return table.where(F.col("source_file") == F.lit(source_file)).select(*TARGET_COLUMNS)


def duplicate_keys(table: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys held by more than one row: ``rows`` and ``versions`` (distinct rows)."""
    per_row = table.groupBy(*TARGET_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
        .select(key, F.col("rows").cast("bigint").alias("rows"), F.col("versions").cast("bigint").alias("versions"))
    )


def normalised_key(key):
    """A key with surrounding spaces removed and ASCII letters upper-cased."""
    return F.translate(F.btrim(key, F.lit(" ")), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def normalised_region(region):
    """A region without surrounding spaces, in lower case."""
    return F.lower(F.trim(region))


def unite_orders(table: DataFrame) -> DataFrame:
    """One row per normalised key: the latest of its rows, and how many ``rows`` it unites.

    The latest row is the greatest in ``loaded_at``, then ``source_file``, then
    the other columns in turn, nulls lowest. Its nulls are not filled from others.
    Where ``table`` is dealt out by key, only rows with a mistyped key are shuffled.
    """
    ranked = ["loaded_at", "source_file", *NON_KEY_DATA_COLUMNS]

    def latest(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy(KEY).agg(F.count("*").alias(f"{prefix}_rows"), F.max(F.struct(*ranked)).alias(f"{prefix}_latest"))

    normal = F.col(KEY).eqNullSafe(normalised_key(F.col(KEY)))
    mistyped = table.where(~normal).withColumn(KEY, normalised_key(F.col(KEY)))
    united = latest(table.where(normal), "normal").join(latest(mistyped, "mistyped"), KEY, "full").select(
        KEY, (F.coalesce("normal_rows", F.lit(0)) + F.coalesce("mistyped_rows", F.lit(0))).alias("rows"),
        F.greatest("normal_latest", "mistyped_latest").alias("latest"))
    return united.select(KEY, "rows", *[F.col("latest")[c].alias(c) for c in TARGET_COLUMNS if c != KEY])


def key_variant_groups(table: DataFrame, key: str = "order_id") -> DataFrame:
    """Normalised keys reached by two or more distinct original keys."""
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return (
        per_key.groupBy(normalised_key(F.col(key)).alias("norm_key"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("c").alias("rows"))
        .where(F.col("variants") > 1)
        .select("norm_key", F.col("variants").cast("bigint"), F.col("rows").cast("bigint"))
    )


# Reference SQL (DuckDB dialect) over a table named current_orders, stating
# what the queries above return; the test suite compares the two.
LOAD_SUMMARY_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT source_file) AS files_loaded,
       min(loaded_at) AS earliest_load, max(loaded_at) AS latest_load
FROM current_orders
"""

FILE_PROFILE_SQL = """
SELECT source_file, count(*) AS row_count, min(order_date) AS min_date, max(order_date) AS max_date
FROM current_orders GROUP BY source_file ORDER BY source_file NULLS FIRST
"""

PREVIEW_FIRST_KEYS_SQL = """
SELECT order_id, product_name, quantity, unit_price, region, source_file
FROM current_orders ORDER BY order_id LIMIT 5
"""

KEY_LOOKUP_SQL = """
SELECT order_id, product_name, quantity, unit_price, region, source_file
FROM current_orders
WHERE order_id IN ('ORD-0000000001', 'ORD-0000000002', 'ORD-0000000003', 'ord-0000000001',
                   'ORD-0000000001 ', 'ORD-0050000000', 'ORD-9999999999')
ORDER BY order_id
"""

ROWS_FROM_LARGEST_FILE_SQL = """
WITH top AS (
  SELECT source_file FROM current_orders WHERE source_file IS NOT NULL
  GROUP BY source_file ORDER BY count(*) DESC, source_file LIMIT 1
)
SELECT c.* FROM current_orders c JOIN top USING (source_file)
"""

DUPLICATE_KEYS_SQL = """
SELECT order_id, sum(c)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT order_id, product_name, quantity, unit_price, order_date, customer_email, region,
             loaded_at, source_file, count(*) AS c
      FROM current_orders GROUP BY ALL)
GROUP BY order_id HAVING sum(c) > 1
"""

KEY_VARIANT_GROUPS_SQL = """
SELECT translate(trim(order_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS norm_key,
       count(DISTINCT order_id)::BIGINT AS variants, count(*)::BIGINT AS rows
FROM current_orders GROUP BY 1 HAVING count(DISTINCT order_id) > 1
"""
