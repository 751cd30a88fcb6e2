"""A plain-Python statement of the CSV record contract, used to check the
Spark expressions record by record. It scans characters one at a time, which
is independent of the regular expressions the library uses."""

from __future__ import annotations

import datetime as dt


def split_fields(text: str):
    fields, cur, in_quotes = [], [], False
    for ch in text:
        if ch == '"':
            in_quotes = not in_quotes
            cur.append(ch)
        elif ch == "," and not in_quotes:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields, in_quotes


def _wholly_quoted(f: str) -> bool:
    if len(f) < 2 or f[0] != '"' or f[-1] != '"':
        return False
    inner = f[1:-1]
    i = 0
    while i < len(inner):
        if inner[i] == '"':
            if i + 1 < len(inner) and inner[i + 1] == '"':
                i += 2
                continue
            return False
        i += 1
    return True


def _digits(s: str) -> bool:
    return len(s) > 0 and all("0" <= c <= "9" for c in s)


def _is_int(s: str) -> bool:
    body = s[1:] if s[:1] in "+-" and s else s
    if not _digits(body):
        return False
    return -(2**63) <= int(s) <= 2**63 - 1


def _is_price(s: str) -> bool:
    body = s[1:] if s[:1] in "+-" and s else s
    mant, exp = body, None
    for e in "eE":
        if e in body:
            mant, exp = body.split(e, 1)
            break
    if exp is not None:
        eb = exp[1:] if exp[:1] in "+-" and exp else exp
        if not _digits(eb):
            return False
    if "." in mant:
        a, b = mant.split(".", 1)
        return _digits(a) and _digits(b)
    return _digits(mant)


def _date(s: str):
    parts = s.split("-")
    if len(parts) != 3:
        return None
    y, m, d = parts
    if not (len(y) == 4 and _digits(y) and 1 <= len(m) <= 2 and _digits(m) and 1 <= len(d) <= 2 and _digits(d)):
        return None
    try:
        return dt.date(int(y), int(m), int(d)) if int(y) > 0 else "year0"
    except ValueError:
        return None


def check(text: str):
    """Return (reason, fields) for one record; fields are the unquoted texts."""
    fields, open_quote = split_fields(text)
    if open_quote or not all('"' not in f or _wholly_quoted(f) for f in fields):
        return "quoting", None
    if len(fields) != 7:
        return "field_count", None
    vals = []
    for f in fields:
        if f.startswith('"'):
            f = f[1:-1].replace('""', '"')
        vals.append(f if f != "" else None)
    if vals[0] is None:
        return "missing_key", None
    if vals[2] is not None and not _is_int(vals[2]):
        return "bad_quantity", None
    if vals[3] is not None and not _is_price(vals[3]):
        return "bad_price", None
    if vals[4] is not None and _date(vals[4]) is None:
        return "bad_date", None
    return None, vals
