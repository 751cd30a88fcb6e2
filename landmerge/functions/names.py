"""Expressions over object names and URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTE_LOAD = "load"
ROUTE_SKIP = "skip"
ROUTE_HIDDEN = "hidden"


def object_uri(bucket: Column, name: Column, scheme: str = "gs") -> Column:
    """``scheme://bucket/name`` with the name as given, unescaped."""
    return F.concat(F.lit(f"{scheme}://"), bucket, F.lit("/"), name)


def base_name(name: Column) -> Column:
    """The part of a name after its last ``/``."""
    return F.substring_index(name, "/", -1)


def route(name: Column) -> Column:
    """How the loader treats an object, from its name alone.

    ``skip`` unless the lower-cased name ends with ``.csv`` (which also skips
    directory markers and names like ``x.csv.gz``); ``hidden`` when the base
    name starts with ``_`` or ``.``, which file readers ignore; else ``load``.
    """
    base = base_name(name)
    return (
        F.when(~F.lower(name).endswith(".csv"), F.lit(ROUTE_SKIP))
        .when(base.startswith("_") | base.startswith("."), F.lit(ROUTE_HIDDEN))
        .otherwise(F.lit(ROUTE_LOAD))
    )


def top_folder(name: Column) -> Column:
    """Text before the first ``/``, or the whole name when it has none."""
    return F.substring_index(name, "/", 1)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
