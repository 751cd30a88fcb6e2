"""A literal, one-file-at-a-time statement of the loader, in plain Python.

It keeps the table as a list of rows and applies each arrival in ``seq``
order exactly as the contract reads: route, check, reject, merge. Tests use
it as the brute-force version of the set-based Spark plan.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from csv_oracle import check

COLS = ["order_id", "product_name", "quantity", "unit_price", "order_date", "customer_email", "region",
        "loaded_at", "source_file"]


def route(name: str) -> str:
    if not name.lower().endswith(".csv"):
        return "skip"
    base = name.rsplit("/", 1)[-1]
    return "hidden" if base.startswith(("_", ".")) else "load"


def records_of(lines):
    """Good records and bad count of one version's lines [(line_no, line)]."""
    lines = sorted(lines)
    good, bad = [], 0
    for line_no, line in lines[1:]:
        t = line[:-1] if line.endswith("\r") else line
        if t == "":
            continue
        reason, vals = check(t)
        if reason:
            bad += 1
        else:
            good.append((line_no, vals))
    return good, bad


def typed(vals):
    import datetime as dt

    q = int(vals[2]) if vals[2] is not None else None
    p = float(vals[3]) if vals[3] is not None else None
    d = None
    if vals[4] is not None:
        y, m, dd = vals[4].split("-")
        d = dt.date(int(y), int(m), int(dd))
    return [vals[0], vals[1], q, p, d, vals[5], vals[6]]


def summary(table):
    """(total_rows, files_loaded, earliest_load, latest_load) of a table."""
    loads = [r[7] for r in table if r[7] is not None]
    return (len(table), len({r[8] for r in table if r[8] is not None}),
            min(loads) if loads else None, max(loads) if loads else None)


def simulate(arrivals, object_lines, current, policy="sql", upto=None, writes=None, sizes=None,
             summaries=None):
    """arrivals: [(seq, received_at, payload)], object_lines: [(gen, line_no, line)],
    current: list of 9-tuples. Returns (table rows, report dict seq -> tuple).
    ``writes`` (a list) receives (seq, action, old row, new row) per table row
    written; ``sizes`` (a dict) the table size after each loaded arrival."""
    by_gen = defaultdict(list)
    for g, n, l in object_lines:
        by_gen[g].append((n, l))
    parsed = {}
    table = [list(r) for r in current]
    report = {}
    for seq, received_at, payload in sorted(arrivals, key=lambda a: a[0]):
        if upto is not None and seq > upto:
            break
        if summaries is not None:
            summaries[seq] = None
        p = json.loads(payload)
        name, uri = p["name"], f"gs://{p['bucket']}/{p['name']}"
        r = route(name)
        if r == "skip":
            report[seq] = (uri, "skipped", None, None, "not_csv")
            continue
        if r == "hidden":
            report[seq] = (uri, "failed", None, None, "hidden_name")
            continue
        g = int(p["generation"])
        if g not in parsed:
            parsed[g] = records_of(by_gen.get(g, []))
        good, bad = parsed[g]
        if bad:
            report[seq] = (uri, "failed", len(good) + bad, bad, "bad_record")
            continue
        recs = [typed(v) for _, v in good]
        if policy == "last":
            last = {}
            for rec in recs:
                last[rec[0]] = rec
            recs = list(last.values())
        counts = Counter(rec[0] for rec in recs)
        held = Counter(row[0] for row in table)
        if policy == "sql" and any(c > 1 and held[k] > 0 for k, c in counts.items()):
            report[seq] = (uri, "failed", len(good), 0, "duplicate_key")
            continue
        if policy == "error" and any(c > 1 or held[k] > 1 for k, c in counts.items()):
            report[seq] = (uri, "failed", len(good), 0, "duplicate_key")
            continue
        src = {rec[0]: rec for rec in recs}
        new_table = []
        for row in table:
            if row[0] in src:
                new = src[row[0]][:7] + [received_at, uri]
                new_table.append(new)
                if writes is not None:
                    writes.append((seq, "update", row, new))
            else:
                new_table.append(row)
        for rec in recs:
            if held[rec[0]] == 0:
                new = rec[:7] + [received_at, uri]
                new_table.append(new)
                if writes is not None:
                    writes.append((seq, "insert", None, new))
        table = new_table
        report[seq] = (uri, "loaded", len(good), 0, None)
        if sizes is not None:
            sizes[seq] = len(table)
        if summaries is not None:
            summaries[seq] = summary(table)
    if summaries is not None:
        last = summary(current)
        for seq in sorted(summaries):
            if summaries[seq] is None:
                summaries[seq] = last
            last = summaries[seq]
    return [tuple(r) for r in table], report
