"""Column expressions that check and type one CSV record per text line.

The contract a record must meet:

* fields are split at commas outside double quotes;
* a field is either free of ``"`` or wholly quoted, with inner quotes doubled;
* there are exactly seven fields;
* after unquoting, an empty field is null and any other keeps its spaces;
* ``order_id`` is not null;
* ``quantity`` is null or an optional sign and ASCII digits within 64 bits;
* ``unit_price`` is null or an optional sign, digits, an optional fraction and
  an optional exponent;
* ``order_date`` is null or a real calendar date written ``yyyy-M-d``.

The first failed check, in the order above, names the record's reason. All
expressions are built-in Spark SQL functions, so the checks run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landmerge.schema import DATA_COLUMNS

# Reasons a record is bad, in the order the checks run.
REASONS = ["quoting", "field_count", "missing_key", "bad_quantity", "bad_price", "bad_date"]

# A comma outside quotes has an even number of quotes after it (the line's
# quote count is checked to be even first). Possessive quantifiers keep the
# lookahead linear in the rest of the line.
_SPLIT_AT_UNQUOTED_COMMA = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
_FIELD_SHAPE = r'^(?:[^"]*|"(?:[^"]|"")*+")\z'
_QUANTITY = r"^[+-]?[0-9]+\z"
_PRICE = r"^[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def strip_one_cr(line: Column) -> Column:
    """Drop one trailing carriage return, if any."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.nullif(value, F.lit(""))


def parse_records(df: DataFrame, text: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Check and type the record in column ``text`` of every row of ``df``.

    ``text`` holds the line without its trailing carriage return. Adds
    ``reason`` (null for a good record) and the seven typed fields, which are
    null whenever the record is bad; keeps the columns in ``keep``.

    The work is split over three projections so the field split runs once
    per line: Catalyst does not merge a projection whose costly expression
    the next one references many times.
    """
    keep = list(df.columns) if keep is None else keep
    out_cols = list(keep)
    if text not in keep:
        keep = keep + [text]
    t = F.col(text)
    counted = df.select(
        *keep,
        (F.length(t) - F.length(F.replace(t, F.lit('"'), F.lit("")))).alias("_quotes"),
    )
    quotes = F.col("_quotes")
    # Most lines hold no quote at all; those split on a plain comma, which
    # needs no regular expression.
    split = counted.select(
        *keep,
        "_quotes",
        F.when(quotes == 0, F.split(t, ",", -1))
        .otherwise(F.split(t, _SPLIT_AT_UNQUOTED_COMMA, -1))
        .alias("_fields"),
    )
    fields = F.col("_fields")
    misquoted = (quotes % 2 == 1) | ((quotes > 0) & ~F.forall(fields, lambda f: f.rlike(_FIELD_SHAPE)))
    unq = split.select(
        *keep,
        misquoted.alias("_quoting"),
        F.size(fields).alias("_n"),
        *[_unquote(F.get(fields, i)).alias(f"_v{i}") for i in range(7)],
    )
    order_id, qty_t, price_t, date_t = F.col("_v0"), F.col("_v2"), F.col("_v3"), F.col("_v4")
    keep = out_cols
    checked = unq.select(
        *keep,
        "_quoting",
        "_n",
        *[f"_v{i}" for i in range(7)],
        qty_t.try_cast("bigint").alias("_q"),
        price_t.try_cast("double").alias("_p"),
        F.try_to_date(date_t, "yyyy-M-d").alias("_d"),
    )
    q, p, d = F.col("_q"), F.col("_p"), F.col("_d")
    qty_ok = qty_t.isNull() | (qty_t.rlike(_QUANTITY) & q.isNotNull())
    price_ok = price_t.isNull() | price_t.rlike(_PRICE)
    date_ok = date_t.isNull() | (date_t.rlike(_DATE) & d.isNotNull())
    reason = (
        F.when(F.col("_quoting"), F.lit("quoting"))
        .when(F.col("_n") != 7, F.lit("field_count"))
        .when(order_id.isNull(), F.lit("missing_key"))
        .when(~qty_ok, F.lit("bad_quantity"))
        .when(~price_ok, F.lit("bad_price"))
        .when(~date_ok, F.lit("bad_date"))
    )
    with_reason = checked.select(*keep, "_v0", "_v1", "_q", "_p", "_d", "_v5", "_v6", reason.alias("reason"))
    good = F.col("reason").isNull()
    typed = ["_v0", "_v1", "_q", "_p", "_d", "_v5", "_v6"]
    return with_reason.select(
        *keep,
        "reason",
        *[F.when(good, F.col(v)).alias(n) for v, n in zip(typed, DATA_COLUMNS)],
    )


