"""Running totals and per-key lags against plain Python, with one hot key
that spans many ranges (values are made up for the test)."""

import random

from pyspark.sql import functions as F

from landmerge.functions.running import lag_by_key, lag_within, running_agg, running_max_before, running_sum


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 40)}"
        out.append((key, i * 3 + rnd.randint(0, 2), rnd.choice([None, rnd.randint(-50, 50)])))
    return out


def test_lag_within_matches_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r.k, r.t): (r.prev_t, r.prev_v) for r in lag_within(df, ["k"], "t", ["v"], buckets=8).collect()}
    last = {}
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        assert got[(k, t)] == last.get(k, (None, None))
        last[k] = (t, v)


def test_running_max_before_matches_python(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r.k, r.t): r.m for r in running_max_before(df, ["k"], "t", "v", "m", buckets=8).collect()}
    best = {}
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        assert got[(k, t)] == best.get(k)
        if v is not None:
            best[k] = v if best.get(k) is None else max(best[k], v)


def test_running_aggregates_match_python(spark):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, "k string, t long, v long")
    s = {r.t: r.s for r in running_sum(df.fillna(0, ["v"]), "t", "v", "s", blocks=5).collect()}
    mx = {r.t: r.m for r in running_agg(df, ["t"], "v", "m", "max", blocks=5).collect()}
    mn = {r.t: r.m for r in running_agg(df, ["k", "t"], "v", "m", "min", blocks=5).collect()}
    acc, top = 0, None
    for _, t, v in sorted(rows, key=lambda r: r[1]):
        acc += v or 0
        if v is not None:
            top = v if top is None else max(top, v)
        assert s[t] == acc and mx[t] == top
    low = None
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        if v is not None:
            low = v if low is None else min(low, v)
        assert mn[t] == low


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string, t long, v long")
    assert lag_within(df, ["k"], "t", ["v"]).count() == 0
    assert running_sum(df, "t", "v", "s").where(F.lit(True)).count() == 0


def test_lag_by_key_splits_only_busy_keys(spark):
    rows = [(k, i, f"{k}{i}") for k, n in (("a", 50), ("b", 3), ("c", 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, i bigint, v string")
    want = {(k, i, v, i - 1 if i else None, f"{k}{i - 1}" if i else None) for k, i, v in rows}
    for busy in ([], ["a"], ["a", "b", "c"]):
        got = lag_by_key(df, "k", "i", ["v"], busy).select("k", "i", "v", "prev_i", "prev_v").collect()
        assert len(got) == len(rows) and {tuple(r) for r in got} == want
