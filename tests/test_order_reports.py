"""History, corrections and period reports against plain-Python readings of what each one means."""

import collections
import datetime as dt
import json
import re

import pytest
from conftest import data_dir
from sequential_oracle import records_of, route, simulate
from test_ingest import TARGET, edge_feed

from landmerge import jobs
from landmerge.plans.history import as_of


class Feed:
    """A folder's tables in memory, and what loading them one file at a time does."""

    def __init__(self, spark, folder):
        self.folder = folder
        a, lines, target = jobs.tables(spark, folder)
        self.arrivals = sorted((r.seq, r.received_at, r.payload) for r in a.collect())
        self.lines = [tuple(r) for r in lines.collect()]
        self.target = [tuple(r) for r in target.collect()]
        self.generation = {seq: int(json.loads(p)["generation"]) for seq, _, p in self.arrivals}
        self.writes = []
        self.table, self.report = simulate(self.arrivals, self.lines, self.target, writes=self.writes)

    def versions(self):
        """(valid_from, valid_to, row) of every row version."""
        begun, spans = {}, []
        for seq, _, old, new in self.writes:
            if old is not None:
                spans.append((begun.pop(id(old))[0] if id(old) in begun else None, seq, tuple(old)))
            begun[id(new)] = (seq, tuple(new))
        spans += [(seq, None, row) for seq, row in begun.values()]
        untouched = collections.Counter(self.table) - collections.Counter(row for _, row in begun.values())
        return spans + [(None, None, row) for row in untouched.elements()]


@pytest.fixture(scope="module", params=["edges", "odd"])
def feed(request, spark, tmp_path_factory):
    if request.param == "odd":
        return Feed(spark, data_dir("odd"))
    return Feed(spark, edge_feed().write(spark, str(tmp_path_factory.mktemp("edges")), TARGET))


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def close_to(got, want):
    """Rows equal by key, the last column up to rounding."""
    got, want = ({r[:-1]: r[-1] for r in side} for side in (got, want))
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == (None if value is None else pytest.approx(value, rel=1e-9, abs=1e-6)), key


def sales(table_rows, group):
    orders, amounts = collections.Counter(), collections.defaultdict(list)
    for row in table_rows:
        orders[group(row)] += 1
        if row[2] is not None and row[3] is not None:
            amounts[group(row)].append(row[2] * row[3])
    return [(*g, n, sum(amounts[g]) if g in amounts else None) for g, n in orders.items()]


def test_history_holds_every_past_state(spark, feed):
    history = jobs.order_history(spark, feed.folder).cache()
    assert rows(history) == collections.Counter((a, b, *row) for a, b, row in feed.versions())
    seqs = [s for s, *_ in feed.arrivals]
    for seq in (seqs[0] - 1, seqs[len(seqs) // 3], seqs[-1]):
        state, _ = simulate(feed.arrivals, feed.lines, feed.target, upto=seq)
        assert rows(as_of(history, seq)) == collections.Counter(state)
    history.unpersist()


def test_united_orders(spark, feed):
    groups = collections.defaultdict(list)
    for row in feed.table:
        groups["".join(c.upper() if c.isascii() else c for c in row[0].strip(" "))].append(row)

    def rank(row):
        return [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in (row[7], row[8], *row[1:7])]

    want = collections.Counter((key, len(own), *max(own, key=rank)[1:]) for key, own in groups.items())
    assert rows(jobs.unite_orders(spark, feed.folder)) == want


def test_missing_orders_are_explained(spark, feed):
    content, named = collections.defaultdict(list), collections.defaultdict(list)
    for generation, number, line in feed.lines:
        content[generation].append((number, line))
    for seq, _, payload in feed.arrivals:
        named[feed.generation[seq]].append((route(json.loads(payload)["name"]), feed.report[seq][1]))
    held, found = {row[0] for row in feed.table}, collections.defaultdict(lambda: [0, 0, 0, 0])
    for generation, lines in content.items():
        for key in {values[0] for _, values in records_of(lines)[0]} - held:
            uses = named.get(generation)
            found[key][0 if not uses else 2 if any(r == "load" for r, _ in uses) else 1] += 1
            found[key][3] = max(found[key][3], generation)
    assert rows(jobs.reconcile_orders(spark, feed.folder)) == collections.Counter((k, *v) for k, v in found.items())


def test_orders_set_back_are_restored(spark, feed):
    last, newest = {}, {}
    for seq, _, _, new in feed.writes:
        last[new[0]] = (feed.generation[seq], seq, tuple(new))
        if new[0] not in newest or (feed.generation[seq], seq) >= newest[new[0]][:2]:
            newest[new[0]] = (feed.generation[seq], seq, tuple(new))
    want = collections.Counter(
        (*newest[k][2], last[k][1], newest[k][1]) for k in last
        if last[k][0] < newest[k][0] and last[k][2][1:7] != newest[k][2][1:7])
    assert rows(jobs.restore_newest_orders(spark, feed.folder)) == want


@pytest.mark.parametrize("per_run", [1, 20, 10_000])
def test_touched_keys(spark, feed, per_run):
    written = collections.defaultdict(set)
    for seq, _, _, new in feed.writes:
        written[seq].add(new[0])
    held, want = {row[0] for row in feed.target}, []
    for batch, at in enumerate(range(0, len(feed.arrivals), per_run)):
        run = [seq for seq, *_ in feed.arrivals[at:at + per_run]]
        keys = set().union(*(written[s] for s in run))
        touched = len(keys & held)
        want.append((batch, run[0], run[-1], len(held), touched, len(keys - held), touched / len(held) if held else None))
        held |= keys
    assert rows(jobs.touched_key_share(spark, feed.folder, per_run)) == collections.Counter(want)


def test_sales_at_each_close(spark, feed):
    versions, want = feed.versions(), []
    closes = {at.date(): seq for seq, at, _ in feed.arrivals}
    for day, close in closes.items():
        held = [row for a, b, row in versions if (a is None or a <= close) and (b is None or b > close)]
        want += [(day, *r) for r in sales(held, lambda row: (row[4] and row[4].replace(day=1),))]
    close_to([tuple(r) for r in jobs.reported_sales(spark, feed.folder).collect()], want)


def test_forgotten_customers(spark, feed):
    addresses = ["Purchasing@bulkbuyer.example.com", "T@example.com", "", "not an address"]
    wanted = {a.lower() for a in addresses}

    def erase(text):
        return text and re.sub(r"[A-Za-z0-9._%+@\-]+", lambda w: "erased" if w[0].lower() in wanted else w[0], text)

    lines = [(g, n, erase(line)) for g, n, line in feed.lines]
    target = [(erase(r[0]), erase(r[1]), *r[2:5], erase(r[5]), erase(r[6]), *r[7:]) for r in feed.target]
    want, report = simulate(feed.arrivals, lines, target)
    assert rows(jobs.forget_customers(spark, feed.folder, addresses)) == collections.Counter(want)
    assert report == feed.report


@pytest.mark.parametrize("days_per_run", [1_000, 40])
def test_scheduled_runs_log_every_day(spark, feed, days_per_run):
    log = {}
    for seq, at, _ in feed.arrivals:
        day = log.setdefault(at.date(), [seq, seq, 0, 0, 0, 0, 0])
        day[1] = seq
        day[2 + ["loaded", "skipped", "failed"].index(feed.report[seq][1])] += 1
    days = {seq: at.date() for seq, at, _ in feed.arrivals}
    for seq, action, *_ in feed.writes:
        log[days[seq]][5 + ["update", "insert"].index(action)] += 1
    total, want = len(feed.target), []
    for day, counts in sorted(log.items()):
        total += counts[6]
        want.append((day, *counts, total))
    assert rows(jobs.scheduled_ingest(spark, feed.folder, days_per_run)) == collections.Counter(want)


