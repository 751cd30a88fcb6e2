"""Reports over the arrival event log and the store's object versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.functions.names import ROUTE_LOAD, utc_day
from landmerge.functions.running import running_max_before


def repeated_deliveries(decoded: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with first and last ``seq``."""
    return (
        decoded.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min_by("name", "seq").alias("name"),
        )
        .where(F.col("deliveries") > 1)
    )


def reuploaded_objects(decoded: DataFrame) -> DataFrame:
    """Object names whose arrivals name more than one distinct version."""
    versions = decoded.select("bucket", "name", "generation").distinct()
    return (
        versions.groupBy("bucket", "name")
        .agg(
            F.count(F.lit(1)).alias("generations"),
            F.min("generation").alias("first_generation"),
            F.max("generation").alias("last_generation"),
        )
        .where(F.col("generations") > 1)
    )


def stale_generation_arrivals(decoded: DataFrame) -> DataFrame:
    """Loadable arrivals naming an older version than one already applied.

    The newest version seen before each arrival is a running maximum per
    object name, spread over ranges of ``seq`` so that a name delivered
    very often does not gather in one task.
    """
    load = decoded.where(F.col("route") == ROUTE_LOAD).select("seq", "bucket", "name", "generation")
    seen = running_max_before(load, ["bucket", "name"], "seq", "generation", "newest_seen")
    return seen.where(F.col("generation") < F.col("newest_seen")).select("seq", "name", "generation", "newest_seen")


def missed_objects(decoded: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Versions with content that no arrival names: ``generation, n_lines``.

    Lines are counted before the join, so a row per version is shuffled and not one per line.
    """
    named = decoded.select("generation").where(F.col("generation").isNotNull()).distinct()
    counted = object_lines.groupBy("generation").agg(F.count(F.lit(1)).alias("n_lines"))
    return counted.join(named, "generation", "left_anti")


def lag_micros(decoded: DataFrame):
    return F.unix_micros("received_at") - F.unix_micros("time_created")


def late_arrivals(decoded: DataFrame, hours: float = 1.0) -> DataFrame:
    """Arrivals delivered more than ``hours`` after their object was created."""
    lag = lag_micros(decoded)
    return decoded.where(lag > F.lit(int(hours * 3_600_000_000))).select(
        "seq",
        "name",
        "time_created",
        "received_at",
        F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


def arrival_lag_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of delivery: count, approximate p50 and p99 lag, exact max lag."""
    lag = (lag_micros(decoded) / F.lit(1e6)).alias("lag")
    d = decoded.select(utc_day(F.col("received_at")).alias("day"), lag)
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    return (
        d.groupBy("day")
        .agg(F.count(F.lit(1)).alias("arrivals"), q.alias("q"), F.max("lag").alias("max_lag"))
        .select(
            "day",
            "arrivals",
            F.col("q")[0].alias("p50_lag"),
            F.col("q")[1].alias("p99_lag"),
            "max_lag",
        )
    )


# Reference SQL (DuckDB dialect) over a table named arrivals (and
# object_lines), stating what the queries above return.
_DECODED_CTE = """
WITH d AS (
  SELECT seq, received_at, event_id,
         payload ->> '$.bucket' AS bucket, payload ->> '$.name' AS name,
         coalesce(payload ->> '$.contentType', 'unknown') AS content_type,
         coalesce(payload ->> '$.size', 'unknown') AS size,
         CAST(payload ->> '$.generation' AS BIGINT) AS generation,
         CAST(payload ->> '$.timeCreated' AS TIMESTAMPTZ) AS time_created
  FROM arrivals
)
"""

DECODE_ARRIVALS_SQL = _DECODED_CTE + """
SELECT seq, bucket, name, content_type, size, generation, time_created,
       'gs://' || bucket || '/' || name AS uri
FROM d
"""

ROUTE_ARRIVALS_SQL = _DECODED_CTE + """
SELECT seq, name,
       CASE WHEN NOT suffix(lower(name), '.csv') THEN 'skip'
            WHEN regexp_matches(name, '(^|/)[_.][^/]*$') THEN 'hidden'
            ELSE 'load' END AS route
FROM d
"""

REPEATED_DELIVERIES_SQL = _DECODED_CTE + """
SELECT event_id, count(*)::BIGINT AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
       min(name) AS name
FROM d GROUP BY event_id HAVING count(*) > 1
"""

REUPLOADED_OBJECTS_SQL = _DECODED_CTE + """
SELECT bucket, name, count(DISTINCT generation)::BIGINT AS generations,
       min(generation) AS first_generation, max(generation) AS last_generation
FROM d GROUP BY bucket, name HAVING count(DISTINCT generation) > 1
"""

STALE_GENERATION_ARRIVALS_SQL = _DECODED_CTE + """
, l AS (
  SELECT seq, bucket, name, generation,
         max(generation) OVER (PARTITION BY bucket, name ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
  FROM d
  WHERE suffix(lower(name), '.csv') AND NOT regexp_matches(name, '(^|/)[_.][^/]*$')
)
SELECT seq, name, generation, newest_seen FROM l WHERE generation < newest_seen
"""

MISSED_OBJECTS_SQL = _DECODED_CTE + """
SELECT generation, count(*)::BIGINT AS n_lines FROM object_lines
WHERE generation NOT IN (SELECT generation FROM d WHERE generation IS NOT NULL)
GROUP BY generation
"""

LATE_ARRIVALS_SQL = _DECODED_CTE + """
SELECT seq, name, time_created, received_at,
       floor((epoch_us(received_at) - epoch_us(time_created)) / 1000000)::BIGINT AS lag_seconds
FROM d WHERE epoch_us(received_at) - epoch_us(time_created) > 3600000000
"""
