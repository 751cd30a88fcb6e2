"""Queries whose result plain SQL states, against DuckDB over the same tables."""

import collections
import datetime as dt
import math

import duckdb
import pytest

from conftest import data_dir
from landmerge import jobs
from landmerge.sql import ALL

SPARK_JOBS = {
    "load_summary": jobs.load_summary,
    "file_profile": jobs.file_profile,
    "preview_first_keys": jobs.preview_first_keys,
    "key_lookup": jobs.key_lookup,
    "rows_from_file": jobs.rows_from_file,
    "target_duplicate_keys": jobs.target_duplicate_keys,
    "key_variant_groups": jobs.key_variant_groups,
    "decode_arrivals": jobs.decode_arrivals_job,
    "route_arrivals": jobs.route_arrivals_job,
    "repeated_deliveries": jobs.repeated_deliveries,
    "reuploaded_objects": jobs.reuploaded_objects,
    "stale_generation_arrivals": jobs.stale_generation_arrivals,
    "missed_objects": jobs.missed_objects,
    "late_arrivals": jobs.late_arrivals,
}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("arrivals", "object_lines", "current_orders"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("name", sorted(SPARK_JOBS))
@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_query_matches_sql(spark, name, tables):
    folder = data_dir(tables)
    got = [tuple(norm(v) for v in r) for r in SPARK_JOBS[name](spark, folder).collect()]
    exp = duck(folder, ALL[name])
    if name in ("file_profile", "key_lookup"):
        assert [r[0] for r in got] == [r[0] for r in exp]
    assert collections.Counter(got) == collections.Counter(exp)
