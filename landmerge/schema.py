"""The declared order schema: seven CSV columns plus two lineage columns."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "order_id"

# Columns of an input file, bound by position, with their types and descriptions.
_DATA_FIELDS = [
    ("order_id", StringType(), "Which rows a file replaces; never empty in a loaded file, compared exactly"),
    ("product_name", StringType(), "Free text of any length; null where the field is empty"),
    ("quantity", LongType(), "64-bit integer; zero and negative values are kept"),
    ("unit_price", DoubleType(), "Decimal number as a double; null where the field is empty"),
    ("order_date", DateType(), "Calendar date yyyy-M-d; may be older than the one it replaces"),
    ("customer_email", StringType(), "As the sender wrote it; case and spaces are kept"),
    ("region", StringType(), "As the sender wrote it; not limited to known values"),
]

# Columns the loader adds to every row it writes.
_LINEAGE_FIELDS = [
    ("loaded_at", TimestampType(), "When the row's file was merged (UTC)"),
    ("source_file", StringType(), "URI of the last file that wrote the row"),
]

DATA_COLUMNS = [name for name, _, _ in _DATA_FIELDS]
NON_KEY_DATA_COLUMNS = DATA_COLUMNS[1:]
LINEAGE_COLUMNS = [name for name, _, _ in _LINEAGE_FIELDS]
TARGET_COLUMNS = DATA_COLUMNS + LINEAGE_COLUMNS

# The header line a well-formed file starts with.
EXPECTED_HEADER = "order_id,product_name,quantity,unit_price,order_date,customer_email,region"


def _struct(fields) -> StructType:
    return StructType(
        [StructField(n, t, True, {"comment": c}) for n, t, c in fields]
    )


def data_schema() -> StructType:
    """Schema of the seven positional CSV columns."""
    return _struct(_DATA_FIELDS)


def target_schema() -> StructType:
    """Schema of the target table: data columns followed by lineage."""
    return _struct(_DATA_FIELDS + _LINEAGE_FIELDS)


def arrivals_schema() -> StructType:
    """Schema of the arrival event log."""
    return StructType(
        [
            StructField("seq", LongType(), False),
            StructField("received_at", TimestampType(), False),
            StructField("event_id", StringType(), False),
            StructField("event_type", StringType(), False),
            StructField("payload", StringType(), False),
        ]
    )


def object_lines_schema() -> StructType:
    """Schema of the table of object lines (one row per text line)."""
    return StructType(
        [
            StructField("generation", LongType(), False),
            StructField("line_no", LongType(), False),
            StructField("line", StringType(), False),
        ]
    )
