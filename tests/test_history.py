"""Write-history reports against the one-file-at-a-time simulation."""

import collections

import pytest

from conftest import data_dir
from landmerge import jobs
from landmerge.plans.history import write_versions
from sequential_oracle import simulate

VALUE_COLS = ["product_name", "quantity", "unit_price", "order_date", "customer_email", "region"]


def history(spark, folder):
    a, lines, co = jobs.tables(spark, folder)
    writes, sizes = [], {}
    arr = [(r.seq, r.received_at, r.payload) for r in a.collect()]
    current = [tuple(r) for r in co.collect()]
    table, report = simulate(arr, [tuple(r) for r in lines.collect()], current, writes=writes, sizes=sizes)
    return writes, sizes, report, table, current


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


def test_change_log(spark, folder):
    writes, *_ = history(spark, folder)
    exp = collections.Counter()
    for seq, action, _, new in writes:
        exp[(seq, new[0], action)] += 1
    got = {(r.seq, r.order_id, r.action): r.rows for r in jobs.change_log(spark, folder).collect()}
    assert got == dict(exp)


def test_merge_counts(spark, folder):
    writes, sizes, report, *_ = history(spark, folder)
    got = {r.seq: tuple(r)[1:] for r in jobs.merge_counts_per_file(spark, folder).collect()}
    exp = {}
    for seq, v in report.items():
        if v[1] != "loaded":
            continue
        w = [x for x in writes if x[0] == seq]
        upd = [x for x in w if x[1] == "update"]
        same = sum(1 for _, _, old, new in upd if list(old[:7]) == list(new[:7]))
        exp[seq] = (v[2], len(upd), same, len(w) - len(upd), sizes[seq])
    assert got == exp


def test_column_changes_and_older_dates(spark, folder):
    writes, *_ = history(spark, folder)
    exp = collections.defaultdict(lambda: [0, 0])
    older = collections.Counter()
    for seq, action, old, new in writes:
        if action != "update":
            continue
        for i, c in enumerate(VALUE_COLS, start=1):
            if old[i] != new[i]:
                exp[(seq, c)][0] += 1
                if new[i] is None:
                    exp[(seq, c)][1] += 1
        if old[4] is not None and new[4] is not None and new[4] < old[4]:
            older[(seq, new[0], old[4], new[4])] += 1
    got = {(r.seq, r.column_name): [r.changed, r.to_null] for r in jobs.update_column_changes(spark, folder).collect()}
    assert got == dict(exp)
    got_older = collections.Counter(tuple(r) for r in jobs.older_date_overwrites(spark, folder).collect())
    assert got_older == older


def test_surviving_and_superseded(spark, folder):
    writes, _, report, table, current = history(spark, folder)
    loaded = {s for s, v in report.items() if v[1] == "loaded"}
    written = collections.Counter(w[0] for w in writes)
    # The final table's rows owe their last write to the latest write of their key.
    last = {}
    for seq, _, _, new in writes:
        last[new[0]] = seq
    n_final = collections.Counter(r[0] for r in table)
    owed = collections.Counter()
    for k, s in last.items():
        owed[s] += n_final[k]
    got = {r.seq: (r.rows_written, r.rows_surviving) for r in jobs.surviving_rows_per_file(spark, folder).collect()}
    assert got == {s: (written[s], owed[s]) for s in loaded}
    carried = {r[8] for r in table}
    before = collections.Counter(r[8] for r in current if r[8] is not None)
    loads = collections.Counter(report[s][0] for s in loaded if written[s])
    exp = {f: (before[f], loads[f]) for f in set(before) | set(loads) if f not in carried}
    got = {r.source_file: (r.rows_before, r.loads) for r in jobs.superseded_files(spark, folder).collect()}
    assert got == exp


def test_audit_trail(spark, folder):
    writes, *_ = history(spark, folder)
    got = collections.Counter(tuple(r) for r in jobs.key_audit_trail(spark, folder).collect())
    keys = {r[2] for r in got}
    assert keys
    exp = collections.Counter((seq, action, *new) for seq, action, _, new in writes if new[0] in keys)
    assert got == exp


def test_reupload_diff(spark, folder):
    import json

    from sequential_oracle import records_of, route, typed

    a, lines, _ = jobs.tables(spark, folder)
    by_gen = collections.defaultdict(list)
    for g, n, l in (tuple(r) for r in lines.collect()):
        by_gen[g].append((n, l))
    versions = collections.defaultdict(set)
    for r in a.collect():
        p = json.loads(r.payload)
        if route(p["name"]) == "load":
            versions[(p["bucket"], p["name"])].add(int(p["generation"]))
    exp = collections.Counter()
    for (_, name), gens in versions.items():
        gens = sorted(gens)
        for old, new in zip(gens, gens[1:]):
            co = collections.Counter(tuple(typed(v)) for _, v in records_of(by_gen.get(old, []))[0])
            cn = collections.Counter(tuple(typed(v)) for _, v in records_of(by_gen.get(new, []))[0])
            for rec, n in (cn - co).items():
                exp[(name, old, new, "added", *rec)] += n
            for rec, n in (co - cn).items():
                exp[(name, old, new, "removed", *rec)] += n
    got = collections.Counter(tuple(r) for r in jobs.reupload_diff(spark, folder).collect())
    assert got == exp


def test_summary_after_each_arrival(spark, folder):
    import datetime as dt

    a, lines, co = jobs.tables(spark, folder)
    summaries = {}
    simulate([(r.seq, r.received_at, r.payload) for r in a.collect()], [tuple(r) for r in lines.collect()],
             [tuple(r) for r in co.collect()], summaries=summaries)
    utc = lambda v: v.astimezone(dt.timezone.utc) if v is not None else None
    got = {r.seq: (r.total_rows, r.files_loaded, utc(r.earliest_load), utc(r.latest_load))
           for r in jobs.load_summary_after_each_arrival(spark, folder).collect()}
    exp = {s: (v[0], v[1], utc(v[2]), utc(v[3])) for s, v in summaries.items()}
    assert got == exp


def test_rows_never_rewritten_are_stored_in_several_files(spark, tmp_path):
    versions = spark.range(20_000).selectExpr("cast(null as bigint) valid_from", "cast(null as bigint) valid_to", "cast(id as string) order_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_versions(versions, str(tmp_path / "versions"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    sizes = [r["count"] for r in spark.read.parquet(str(tmp_path / "versions")).groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 10_000
