"""The loader end to end: the three-file scenario, edge cases, and the
set-based plan against a literal one-file-at-a-time simulation."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feeds import HEADER, FeedBuilder, uri
from landmerge import jobs
from landmerge.plans.history import History
from sequential_oracle import simulate


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def oracle(spark, folder, policy="sql", upto=None):
    a, lines, co = jobs.tables(spark, folder)
    arr = [(r.seq, r.received_at, r.payload) for r in a.collect()]
    return simulate(arr, [tuple(r) for r in lines.collect()], [tuple(r) for r in co.collect()], policy, upto)


def day(d):
    return f"2025-01-{d:02d}"


def three_files():
    """Three uploads shaped like the loader's own check: 10 new rows, 5 new
    rows, then 3 updates and 2 new rows (names and values are made up)."""
    f = FeedBuilder()
    one = [HEADER] + [f"ORD-{1001 + i},Item {i},{i % 5 + 1},{10 + i}.50,{day(15 + i // 2)},c{i}@example.com,"
                      f"{['north', 'south', 'east'][i % 3]}" for i in range(10)]
    two = [HEADER] + [f"ORD-{1011 + i},Item {10 + i},{i + 1},{20 + i}.25,{day(20 + i // 2)},d{i}@example.com,west"
                      for i in range(5)]
    three = [HEADER,
             f"ORD-1002,Item 1 v2,9,99.00,{day(15)},c1@example.com,west",
             f"ORD-1005,Item 4 v2,9,99.00,{day(17)},c4@example.com,west",
             f"ORD-1008,Item 7 v2,9,99.00,{day(18)},c7@example.com,south",
             f"ORD-1016,Item 16,1,5.00,{day(23)},e1@example.com,north",
             f"ORD-1017,Item 17,2,6.00,{day(23)},e2@example.com,north"]
    f.upload("sales_1.csv", one)
    f.upload("sales_2.csv", two)
    f.upload("sales_3.csv", three)
    return f


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory):
    return three_files().write(spark, str(tmp_path_factory.mktemp("three")))


def test_three_file_totals_after_each_upload(spark, scenario):
    from landmerge.operators.reports import file_profile, load_summary

    a = jobs.tables(spark, scenario)[0]
    seqs = sorted(r.seq for r in a.collect())
    expected_rows = [10, 15, 17]
    for n, seq in enumerate(seqs):
        upto = a.where(a.seq <= seq)
        t = jobs.run_ingest(spark, scenario, arrivals=upto)
        s = load_summary(t).first()
        assert s.total_rows == expected_rows[n]
        assert s.files_loaded == n + 1
    prof = [tuple(r) for r in file_profile(t).collect()]
    assert prof == [
        (uri("sales_1.csv"), 7, dt.date(2025, 1, 15), dt.date(2025, 1, 19)),
        (uri("sales_2.csv"), 5, dt.date(2025, 1, 20), dt.date(2025, 1, 22)),
        (uri("sales_3.csv"), 5, dt.date(2025, 1, 15), dt.date(2025, 1, 23)),
    ]


def test_preview_and_lookup(spark, scenario):
    from landmerge.operators.reports import lookup, preview

    a = jobs.tables(spark, scenario)[0]
    first = a.where(a.seq == min(r.seq for r in a.collect()))
    t1 = jobs.run_ingest(spark, scenario, arrivals=first)
    assert [r.order_id for r in preview(t1).collect()] == [f"ORD-{k}" for k in range(1001, 1006)]
    t = jobs.ingest_files(spark, scenario)
    got = lookup(t, ["ORD-1008", "ORD-1002", "ORD-1005", "ORD-1016", "ORD-1017", "ORD-1002"]).collect()
    assert [r.order_id for r in got] == ["ORD-1002", "ORD-1005", "ORD-1008", "ORD-1016", "ORD-1017"]
    assert all(r.source_file == uri("sales_3.csv") for r in got)
    assert [r.region for r in got][:2] == ["west", "west"]
    assert got[0].product_name == "Item 1 v2" and got[0].quantity == 9 and got[0].unit_price == 99.0


def edge_feed():
    """Uploads covering the loader's edge cases; all values are made up."""
    f = FeedBuilder()
    good = lambda k, v="a": f"ORD-{k},{v},1,1.00,2025-01-10,x@example.com,north"
    f.upload("in/a.csv", [HEADER, good(1), good(2), good(3)])
    f.upload("in/B.CSV", ["﻿" + HEADER, good(4) + "\r", "", good(5, '"comma, inside"')])
    f.upload("in/bad.csv", [HEADER, good(6), "ORD-7,x,1,1.00,2025-02-30,x,north"])
    f.upload("in/after_bad.csv", [HEADER, good(8)])
    f.upload("in/notes.txt", ["hello"])
    f.upload("in/x.csv.gz", None)
    f.upload("in/dir/", None)
    f.upload("in/_hidden.csv", [HEADER, good(9)])
    f.upload("in/empty.csv", None)
    f.upload("in/header_only.csv", [HEADER])
    f.upload("in/no_header.csv", [good(10), good(11)])
    f.upload("in/rep_new.csv", [HEADER, good(20, "p"), good(20, "q")])
    f.upload("in/rep_new_again.csv", [HEADER, good(20, "r"), good(20, "s")])
    f.upload("in/single_update.csv", [HEADER, good(20, "t"), good(1, "u")])
    f.upload("in/rep_in_target.csv", [HEADER, good(900), good(900)])
    f.upload("in/variants.csv", [HEADER, good(1, "v").replace("ORD-1,", "ord-1,"),
                                 good(2, "w").replace("ORD-2,", "ORD-2 ,")])
    g = f.upload("in/again.csv", [HEADER, good(3, "first")])
    f.deliver("in/again.csv", g)
    f.upload("in/again.csv", [HEADER, good(3, "second"), good(30, "second")])
    f.deliver("in/again.csv", g)  # a late event for the older version
    f.upload("in/weird name [1] + 'x' #%;é.csv", [HEADER, good(40, "w")])
    f.upload("in/nulls.csv", [HEADER, "ORD-2,,,,,,"])
    f.upload("in/chain_a.csv", [HEADER, good(50, "a1"), good(50, "a2"), good(51, "a")])
    f.upload("in/chain_b.csv", [HEADER, good(51, "b1"), good(51, "b2")])
    f.upload("in/chain_c.csv", [HEADER, good(52, "c1"), good(52, "c2")])
    f.upload("in/chain_d.csv", [HEADER, good(52, "d1"), good(50, "d")])
    return f


TARGET = [
    ("ORD-900", "t", 1, 1.0, dt.date(2024, 5, 1), "t@example.com", "east",
     dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc), "gs://test-landing/old.csv"),
    ("ORD-2", "t2", 1, 1.0, dt.date(2024, 5, 1), None, "east",
     dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc), "gs://test-landing/old.csv"),
    ("ORD-2", "t2b", 2, 1.0, dt.date(2024, 5, 1), None, "east",
     dt.datetime(2024, 5, 3, tzinfo=dt.timezone.utc), "gs://test-landing/old2.csv"),
]


@pytest.fixture(scope="module")
def edges(spark, tmp_path_factory):
    return edge_feed().write(spark, str(tmp_path_factory.mktemp("edges")), TARGET)


@pytest.mark.parametrize("policy", ["sql", "last", "error"])
def test_edge_feed_matches_sequential(spark, edges, policy):
    got = rows(jobs.run_ingest(spark, edges, policy))
    exp_rows, _ = oracle(spark, edges, policy)
    assert got == collections.Counter(exp_rows)


def test_edge_feed_report(spark, edges):
    rep = {r.seq: tuple(r)[1:] for r in jobs.load_report(spark, edges).collect()}
    _, exp = oracle(spark, edges)
    assert rep == exp
    by_name = {v[0].rsplit("/", 1)[-1]: v for v in rep.values()}
    assert by_name["bad.csv"][1:] == ("failed", 2, 1, "bad_record")
    assert by_name["after_bad.csv"][1] == "loaded"
    assert by_name["_hidden.csv"][1:] == ("failed", None, None, "hidden_name")
    assert by_name["notes.txt"][1:] == ("skipped", None, None, "not_csv")
    assert by_name["empty.csv"][1:] == ("loaded", 0, 0, None)
    assert by_name["header_only.csv"][1:] == ("loaded", 0, 0, None)
    assert by_name["rep_in_target.csv"][-1] == "duplicate_key"
    assert by_name["rep_new_again.csv"][-1] == "duplicate_key"
    assert by_name["chain_b.csv"][-1] == "duplicate_key"
    assert by_name["chain_c.csv"][1] == "loaded"


def test_table_as_of_every_point(spark, edges):
    a = jobs.tables(spark, edges)[0]
    seqs = sorted(r.seq for r in a.collect())
    for cut in [seqs[0] - 1, seqs[len(seqs) // 2], seqs[-1] + 5]:
        got = rows(jobs.run_ingest(spark, edges, arrivals=a.where(a.seq <= cut)))
        exp_rows, _ = oracle(spark, edges, upto=cut)
        assert got == collections.Counter(exp_rows), cut


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
@pytest.mark.parametrize("policy", ["sql", "last", "error"])
def test_given_tables_match_sequential(spark, name, policy):
    folder = data_dir(name)
    got = rows(jobs.run_ingest(spark, folder, policy))
    exp_rows, exp_rep = oracle(spark, folder, policy)
    assert got == collections.Counter(exp_rows)
    if policy == "sql":
        rep = {r.seq: tuple(r)[1:] for r in jobs.load_report(spark, folder).collect()}
        assert rep == exp_rep


def test_reapplying_last_file_changes_only_lineage_time(spark, edges):
    a = jobs.tables(spark, edges)[0]
    last = a.orderBy(a.seq.desc()).first()
    import json

    from feeds import T0

    extra = [(last.seq + 1, last.received_at + dt.timedelta(minutes=1), "ev-re", "object.finalized", last.payload)]
    both = a.unionByName(spark.createDataFrame(extra, a.schema))
    once = rows(jobs.run_ingest(spark, edges, arrivals=a))
    twice = rows(jobs.run_ingest(spark, edges, arrivals=both))
    strip = lambda c: collections.Counter({k[:7] + (k[8],): v for k, v in c.items()})
    assert strip(once) == strip(twice)
    assert json.loads(last.payload)["name"] and T0


def test_records_are_shuffled_once_by_key(spark, tmp_path):
    """Joined by version, the records of one large file would meet in one task."""
    folder = edge_feed().write(spark, str(tmp_path), TARGET)
    with jobs.staged_plan(spark, folder, "shuffled_once") as plan:
        per_key = plan.writes.groupBy("order_id").count()
        assert "Exchange hashpartitioning" not in per_key._jdf.queryExecution().executedPlan().toString()
        assert per_key.count() > 0


def test_records_of_very_many_files_are_joined_once(spark, tmp_path, monkeypatch):
    """A list of files too long to broadcast is joined with a shuffle, which later steps must not repeat."""
    folder = edge_feed().write(spark, str(tmp_path), TARGET)
    expected = rows(jobs.change_log(spark, folder))
    monkeypatch.setattr("landmerge.plans.ingest.BROADCAST_VERSIONS", 0)
    assert rows(jobs.change_log(spark, folder)) == expected
    with jobs.staged_plan(spark, folder, "joined_once") as plan:
        assert "Exchange" not in plan.writes._jdf.queryExecution().executedPlan().toString()


def test_history_reports_store_values_once(spark, tmp_path):
    """Values are stored as read and per key and file; reports derive the rest without storing copies."""
    folder = edge_feed().write(spark, str(tmp_path), TARGET)
    with jobs.staged_plan(spark, folder, "values_once") as plan:
        def with_values():
            return sum("product_name" in spark.read.parquet(p).schema.simpleString() for p in plan.feed._staged_paths)

        history = History(plan)
        assert history.change_log().count() > 0 and history.surviving_rows().count() > 0
        assert with_values() == 2
        assert history.column_changes().count() > 0
        assert with_values() == 3  # and the few rewrites of keys that one file inserted several times


def test_rows_left_in_one_split_are_spread(spark):
    from landmerge.session import spread

    rows = spark.range(0, 16_000, 1, 16)
    few = spread(rows.where("id < 1000"))
    assert few.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(r.id for r in few.collect()) == list(range(1000))
    assert spread(rows) is rows


def test_writes_find_their_keys_by_hashing(spark, edges):
    plan = jobs.plan_of(spark, edges)
    for made in (plan.target_key_counts, plan.actions):
        made.count()
    text = plan.actions._jdf.queryExecution().sparkPlan().toString()
    assert text.count("ShuffledHashJoin") >= 2
    plan.feed.release()
