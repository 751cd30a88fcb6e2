"""Arrival events: decode the payload, build the URI and route each object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landmerge.functions.names import object_uri, route

# Payload fields, all read as text so that numbers keep their exact form.
PAYLOAD_SCHEMA = StructType(
    [
        StructField(n, StringType())
        for n in (
            "kind",
            "bucket",
            "name",
            "contentType",
            "size",
            "generation",
            "metageneration",
            "timeCreated",
            "updated",
            "storageClass",
        )
    ]
)


def iso_instant(text):
    """ISO-8601 text with a zone designator, read as an instant."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def decode_arrivals(arrivals: DataFrame) -> DataFrame:
    """One typed row per arrival, redeliveries included.

    Missing ``contentType`` or ``size`` read as ``unknown``; ``size`` stays
    text; ``generation`` is the 64-bit object version.
    """
    p = F.from_json("payload", PAYLOAD_SCHEMA)
    return arrivals.select(
        "seq",
        "received_at",
        "event_id",
        p.alias("p"),
    ).select(
        "seq",
        "received_at",
        "event_id",
        F.col("p.bucket").alias("bucket"),
        F.col("p.name").alias("name"),
        F.coalesce("p.contentType", F.lit("unknown")).alias("content_type"),
        F.coalesce("p.size", F.lit("unknown")).alias("size"),
        F.col("p.generation").try_cast("bigint").alias("generation"),
        iso_instant(F.col("p.timeCreated")).alias("time_created"),
        object_uri(F.col("p.bucket"), F.col("p.name")).alias("uri"),
        route(F.col("p.name")).alias("route"),
    )


def route_arrivals(decoded: DataFrame) -> DataFrame:
    """``seq``, ``name`` and the route of every arrival."""
    return decoded.select("seq", "name", "route")
