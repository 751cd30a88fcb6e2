"""The CSV record checks, against a character-scanning statement of the contract."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from csv_oracle import check
from landmerge.functions.csv_record import parse_records

CASES = [
    ("ORD-1,Lamp,2,9.99,2025-01-15,a@example.com,north", None),
    ('ORD-1,"Lamp, large",2,9.99,2025-01-15,a@example.com,north', None),
    ('ORD-1,"Mirror 12""",2,9.99,2025-01-15,a@example.com,north', None),
    ('ORD-1,"  padded ",2,9.99,2025-01-15,a@example.com,north', None),
    ("ORD-1,,,,,,", None),
    ('ORD-1,"",2,9.99,2025-1-5,,', None),
    ("ORD-1,Lamp,+2,-9.5e2,2024-02-29,a@example.com,north", None),
    ("ORD-1,Lamp,2,9.99,2025-01-15,a@example.com", "field_count"),
    ("ORD-1,Lamp,2,9.99,2025-01-15,a@example.com,north,extra", "field_count"),
    ('ORD-1,"Lamp,2,9.99,2025-01-15,a@example.com,north', "quoting"),
    ('ORD-1,La"mp,2,9.99,2025-01-15,a@example.com,north', "quoting"),
    ('ORD-1,"La"mp",2,9.99,2025-01-15,a@example.com,"north"', "quoting"),
    ('continued part of a field",2,9.99,2025-01-15,a@example.com,north', "quoting"),
    (",Lamp,2,9.99,2025-01-15,a@example.com,north", "missing_key"),
    ('"",Lamp,2,9.99,2025-01-15,a@example.com,north', "missing_key"),
    ("ORD-1,Lamp, 2,9.99,2025-01-15,a@example.com,north", "bad_quantity"),
    ("ORD-1,Lamp,2.0,9.99,2025-01-15,a@example.com,north", "bad_quantity"),
    ("ORD-1,Lamp,9223372036854775808,9.99,2025-01-15,a@example.com,north", "bad_quantity"),
    ("ORD-1,Lamp,1e2,9.99,2025-01-15,a@example.com,north", "bad_quantity"),
    ("ORD-1,Lamp,2,12.50 EUR,2025-01-15,a@example.com,north", "bad_price"),
    ("ORD-1,Lamp,2,NaN,2025-01-15,a@example.com,north", "bad_price"),
    ("ORD-1,Lamp,2,.5,2025-01-15,a@example.com,north", "bad_price"),
    ("ORD-1,Lamp,2,9.99,2025-02-30,a@example.com,north", "bad_date"),
    ("ORD-1,Lamp,2,9.99,02/14/2025,a@example.com,north", "bad_date"),
    ("ORD-1,Lamp,2,9.99,2025-01-02 junk,a@example.com,north", "bad_date"),
    ("ORD-1,Lamp,2,9.99,2025,a@example.com,north", "bad_date"),
    ("ORD-1,Lamp,x,y,z,a@example.com,north", "bad_quantity"),
    ("   ", "field_count"),
]


def _parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, line string")
    return {r.i: r for r in parse_records(df, "line").collect()}


def test_cases_match_expected_reasons(spark):
    got = _parse(spark, [t for t, _ in CASES])
    for i, (text, reason) in enumerate(CASES):
        assert got[i].reason == reason, text
        assert check(text)[0] == reason, text


def test_typed_values(spark):
    got = _parse(spark, ['ORD-1,"Mirror 12""",+2,-9.5e2,2025-1-5,,"x,y"'])[0]
    assert got.order_id == "ORD-1"
    assert got.product_name == 'Mirror 12"'
    assert got.quantity == 2
    assert got.unit_price == -950.0
    assert got.order_date == dt.date(2025, 1, 5)
    assert got.customer_email is None
    assert got.region == "x,y"


def test_bad_record_has_null_fields(spark):
    got = _parse(spark, ["ORD-1,Lamp,2,9.99,2025-02-30,a@example.com,north"])[0]
    assert got.reason == "bad_date"
    assert got.order_id is None and got.quantity is None


ALPHABET = st.sampled_from(list('ab,"1 -.e+0') + ["2025-01-15", "ORD-7", "9.99", '""', "é"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=14).map("".join), min_size=1, max_size=40))
def test_random_lines_agree_with_oracle(spark, texts):
    got = _parse(spark, texts)
    for i, text in enumerate(texts):
        reason, vals = check(text)
        r = got[i]
        assert r.reason == reason, text
        if reason is None:
            assert [r.order_id, r.product_name, r.customer_email, r.region] == [vals[0], vals[1], vals[5], vals[6]]


def test_quantity_and_price_types(spark):
    df = spark.createDataFrame([("ORD-1,a,1,2,2025-01-01,e,r",)], "line string")
    out = parse_records(df, "line")
    types = dict(out.dtypes)
    assert types["quantity"] == "bigint" and types["unit_price"] == "double" and types["order_date"] == "date"
    assert out.where(F.col("reason").isNull()).count() == 1
