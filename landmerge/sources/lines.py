"""Records of CSV object versions, read from a table of text lines.

A version's content is its lines in ``line_no`` order. The first line is
always skipped as the header; lines that are empty once one trailing carriage
return is removed are ignored; every other line is one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.functions.csv_record import parse_records, strip_one_cr


# Version lists up to this many entries (8 bytes each) are broadcast; a
# longer list is joined with a shuffle instead.
BROADCAST_VERSIONS = 1_000_000


def lines_of(object_lines: DataFrame, generations: DataFrame) -> tuple[DataFrame, int]:
    """Lines of the versions listed in ``generations`` (one column), and the
    number of versions listed.

    The list's size is counted first. A list of bounded size is broadcast,
    so the filter runs in the scan tasks and the parsing after it stays
    spread over the input splits. Its least and greatest version are pushed to
    the scan, which skips row groups outside that range.
    """
    from landmerge.session import spread

    wanted = generations.distinct()
    version = wanted.columns[0]
    n, least, greatest = wanted.agg(F.count(F.lit(1)), F.min(version), F.max(version)).first()
    lines = spread(object_lines.where(F.col("generation").between(least, greatest)))
    return lines.join(F.broadcast(wanted) if n <= BROADCAST_VERSIONS else wanted, "generation", "left_semi"), n


def first_lines(lines: DataFrame) -> DataFrame:
    """The first line of each version: ``generation, first_line_no, first_line``."""
    return lines.groupBy("generation").agg(
        F.min("line_no").alias("first_line_no"),
        F.min_by("line", "line_no").alias("first_line"),
    )


def parse_lines(lines: DataFrame, versions: int | None = None) -> DataFrame:
    """Every record of every version, checked and typed.

    Output: ``generation, line_no, line`` (without its trailing carriage
    return), ``reason`` (null for a good record) and the seven typed fields.
    The header is found with a per-version minimum, a map-side combined
    aggregate, and joined back, so one very large version does not gather in
    one task; the per-version table is broadcast when ``versions``, the
    number of versions, is known to be within the broadcast bound.
    """
    heads = lines.groupBy("generation").agg(F.min("line_no").alias("first_line_no"))
    body = (
        lines.join(F.broadcast(heads) if versions is not None and versions <= BROADCAST_VERSIONS else heads,
                   "generation")
        .where(F.col("line_no") != F.col("first_line_no"))
        .select("generation", "line_no", strip_one_cr(F.col("line")).alias("line"))
        .where(F.col("line") != "")
    )
    return parse_records(body, "line", ["generation", "line_no", "line"])
