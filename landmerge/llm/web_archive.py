"""A content-addressed archive of web pages as WARC records.

The archive's folder holds two tables. ``payloads`` has every distinct payload
once, under its SHA-256 digest. ``headers`` has, for each record, the exact
bytes that stand before its payload: the WARC header and the HTTP header.
Joining the two on the digest gives back every record byte for byte.

Of pages with the same payload, one is a full ``response``; the others are
``revisit`` records that name it and hold no payload of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landmerge.llm.scratch import Scratch

_END = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header fields, a line each, closed by an empty line; a field without a value is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END)), F.lit(""))
                      for name, value in fields], F.lit(_END))


def _header(written: str) -> Column:
    """The bytes of a record before its payload."""
    revisit = F.col("revisit")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}"), _lines(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("payload_bytes"))))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    # A line break in an address would start a new field.
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    warc = F.concat(F.lit(f"WARC/1.1{_END}"), _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", F.lit(written)),
        ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_id")))),
        ("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", block)))
    return F.concat(warc, http).cast("binary")


def write_archive(pages: DataFrame, folder: str, written: str, least_shared: int = 100) -> None:
    """Archive ``pages`` (``page_id, url, html``) as WARC records below the new folder ``folder``.

    ``written`` is the records' date, such as ``2025-01-31T00:00:00Z``. Of
    records with equal payloads of at least ``least_shared`` bytes, that with
    the least ``page_id`` is the response; shorter ones are all responses. A
    null html is an empty payload, a null url leaves its field out, and a null
    id leaves out the record's own. Rows that repeat the least id are all
    responses. Further columns are ignored; no pages give an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    digest = F.sha2(payload, 256).alias("digest")
    scratch = Scratch(pages.sparkSession, "web-archive")
    seen = scratch.save(pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                                     digest, F.octet_length(payload).cast("bigint").alias("payload_bytes")), "seen")
    # Only ids and digests are compared and joined; payloads move once, after copies in one task have been merged.
    first = seen.where(F.col("payload_bytes") >= least_shared).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    seen.join(first, "digest", "left").withColumn("revisit", revisit).select(
        "digest", _header(written).alias("header")).write.parquet(f"{folder}/headers")
    scratch.drop("seen")
    pages.select(digest, payload.alias("payload")).dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stored payloads, each checked against its digest."""
    stored = spark.read.parquet(f"{folder}/payloads")
    broken = F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest")).cast("binary")
    return stored.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(broken).alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its exact bytes as ``record``, and its page's full ``payload``."""
    headers = spark.read.parquet(f"{folder}/headers")
    own = F.when(_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return headers.join(_payloads(spark, folder), "digest").select(
        F.concat("header", own, F.lit((2 * _END).encode())).alias("record"), "payload")


def _field(name: str) -> Column:
    """A field's value in the WARC header, null if it is not there."""
    found = F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.nullif(found, F.lit(""))


def _page(field: str) -> Column:
    return F.regexp_extract(F.coalesce(_field(field), F.lit("")), "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What an archive holds of every page, without moving payloads.

    Columns: ``page_id, url, payload_bytes, payload_digest, record_type``
    (``response`` or ``revisit``) and ``refers_to``, the page whose record has a
    revisit's payload. Sizes are those of the stored payloads, each of which is
    checked against its digest.
    """
    sizes = _payloads(spark, folder).select("digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    records = spark.read.parquet(f"{folder}/headers").select(
        _page("WARC-Record-ID").alias("page_id"), _field("WARC-Target-URI").alias("url"),
        F.substring_index(_field("WARC-Payload-Digest"), ":", -1).alias("digest"),
        _field("WARC-Type").alias("record_type"), _page("WARC-Refers-To").alias("refers_to"))
    return records.join(sizes, "digest").select(
        "page_id", "url", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
