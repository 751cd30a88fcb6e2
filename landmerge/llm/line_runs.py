"""Removing runs of lines that repeat across documents.

A suffix array over the line sequences of all documents finds every run of
lines that stands in more than one place. It is built by prefix doubling: each
line that occurs more than once gets a rank, and ranks of runs of 1, 2, 4, ...
lines come from sorting pairs of ranks of half the length. A place whose run
occurs nowhere else is dropped on the way, so the work follows the repeated part
of the corpus. Suffixes that share a run form an interval of the suffix array,
which two overlapping ranks name; the interval's first place in document order
keeps the run, and the others lose it. All steps are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landmerge.llm.scratch import Scratch


def _document() -> Column:
    """A document's place in the order that decides which copy is the first."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line: its document and number, a 128-bit hash and its words."""
    line = F.col("col")
    gaps = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return docs.select(_document().alias("doc"), F.posexplode(F.split("text", "\n"))).select(
        "doc", F.col("pos").alias("line"), F.xxhash64(line).alias("hash1"), F.xxhash64(F.lit(1), line).alias("hash2"),
        F.when(line == "", 0).otherwise(gaps + 1).cast("bigint").alias("words"))


def _ranked(rows: DataFrame, keys: list[str], scratch: Scratch, name: str) -> DataFrame:
    """The values of ``keys`` on more than one row, each with ``new_rank`` in their order."""
    repeated = rows.groupBy(*keys).count().where("count > 1").select(*keys)
    # Row numbers grow along a range-partitioned, sorted table, so they are ranks.
    return scratch.save(
        repeated.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("new_rank", F.monotonically_increasing_id()), name)


def _least_runs(places: DataFrame, least_words: int) -> DataFrame:
    """For every place, the shortest runs of at least ``least_words`` words that
    start or end there, within stretches of lines that all occur elsewhere.

    A longer repeated run is the union of such runs, so they are enough to find
    all lines to remove.
    """
    rows = Window.partitionBy("doc").orderBy("line")
    stretch = places.withColumn("stretch", F.col("line") - F.row_number().over(rows))
    within = Window.partitionBy("doc", "stretch")
    after = F.sum("words").over(within.orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    x = stretch.withColumn("after", after).withColumn("before", F.col("after") - F.col("words"))
    forward = within.orderBy("before").rangeBetween(0, least_words - 1)
    backward = within.orderBy("after").rangeBetween(1 - least_words, 0)
    return x.select(
        "doc", "line", "rank",
        F.when(F.max("after").over(forward) >= F.col("before") + least_words, F.max("line").over(forward)).alias("last"),
        F.when(F.min("before").over(backward) <= F.col("after") - least_words, F.min("line").over(backward)).alias("first"))


def repeated_runs(docs: DataFrame, least_words: int = 30) -> DataFrame:
    """The lines to remove from each document: ``doc`` and ``removed``, an array
    of first and last line numbers.

    A line is removed when it lies in a run of whole lines with at least
    ``least_words`` words (as parted by spaces) that also stands at an earlier
    place: in a document with a smaller id, or further up in the same one.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "line-runs")
    lines = scratch.save(_lines(docs), "lines")
    ranks = _ranked(lines, ["hash1", "hash2"], scratch, "ranks0")
    # Rows that repeat a whole document, id included, are one document here.
    places = lines.join(ranks, ["hash1", "hash2"]).select("doc", "line", "words", F.col("new_rank").alias("rank"))
    places = places.repartition("doc").dropDuplicates(["doc", "line"])
    places = scratch.save(_least_runs(places, least_words), "places0")
    runs = scratch.save(
        places.select("doc", F.explode(F.array(
            F.struct(F.col("line").alias("start"), (F.col("last") - F.col("line") + 1).alias("size")),
            F.struct(F.col("first").alias("start"), (F.col("line") - F.col("first") + 1).alias("size")),
        )).alias("run")).select("doc", "run.*").where("size is not null").distinct(), "runs")
    longest = runs.agg(F.max("size")).first()[0] or 0

    single = places.where("last = line").select("doc", F.col("line").alias("start"), F.lit(1).alias("size"),
                                                F.col("rank").alias("head"), F.col("rank").alias("tail"))
    named, places, half, level = [single], places.select("doc", "line", "rank"), 1, 1
    while 2 * half <= longest:
        next_rank = F.max("rank").over(Window.partitionBy("doc").orderBy("line").rangeBetween(half, half))
        pairs = scratch.save(places.withColumn("next", next_rank).where("next is not null"), f"pairs{level}")
        ranks = _ranked(pairs, ["rank", "next"], scratch, f"ranks{level}")
        places = scratch.save(
            pairs.join(ranks, ["rank", "next"]).select("doc", "line", F.col("new_rank").alias("rank")), f"places{level}")
        half *= 2
        wanted = runs.where(F.col("size").between(half, 2 * half - 1)).withColumn("second", F.expr(f"start + size - {half}"))
        head = places.select("doc", F.col("line").alias("start"), F.col("rank").alias("head"))
        tail = places.select("doc", F.col("line").alias("second"), F.col("rank").alias("tail"))
        named.append(wanted.join(head, ["doc", "start"]).join(tail, ["doc", "second"]).select(
            "doc", "start", "size", "head", "tail"))
        level += 1
    found = named[0]
    for more in named[1:]:
        found = found.union(more)
    found = scratch.save(found, "named")
    interval = ["size", "head", "tail"]
    first = scratch.save(
        found.groupBy(*interval).agg(F.min(F.struct("doc", "start")).alias("kept"), F.count("*").alias("places"))
        .where("places > 1").drop("places"), "intervals")
    later = found.join(first, interval).where(F.struct("doc", "start") > F.col("kept")).select(
        "doc", "start", (F.col("start") + F.col("size") - 1).alias("end"))
    return _merged(later)


def _merged(runs: DataFrame) -> DataFrame:
    """Overlapping and touching runs of each document as one."""
    by_start = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("start") <= reached + 1, 0).otherwise(1)
    return (
        runs.withColumn("new", new).withColumn("part", F.sum("new").over(by_start))
        .groupBy("doc", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def drop_repeated_runs(docs: DataFrame, least_words: int = 30, removed_column: str | None = None) -> DataFrame:
    """``docs`` without later copies of line runs (see :func:`repeated_runs`).

    Every row stays, with all its columns; only ``text`` changes, and it is empty
    when all its lines were removed. A null text stays null. Rows that repeat
    both id and text get the same result. ``removed_column`` names a column to
    add with the removed line numbers.
    """
    text = F.col("text").cast("string")
    removed = repeated_runs(docs.select("doc_id", text.alias("text")), least_words)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", text.alias("text")).select(
        "row", "text", _document().alias("doc"))
    joined = rows.join(removed, "doc", "left")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.exists("removed", lambda r: i.between(r["start"], r["end"])))
    clean = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != removed_column]
    return joined.select(*columns, *([F.col("removed").alias(removed_column)] if removed_column else []))
