"""Streams against the batch job and the one-file-at-a-time simulation."""

import collections
import io
import json

import pytest
from pyspark.sql import functions as F
from test_ingest import TARGET, edge_feed

from landmerge import jobs
from landmerge.sources.arrivals import decode_arrivals


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return edge_feed().write(spark, str(tmp_path_factory.mktemp("edges")), TARGET)


@pytest.fixture(scope="module")
def batch(spark, folder):
    table, report, _ = jobs.ingest_with_report(spark, folder)
    return rows(table), rows(report)


def test_written_files_hold_their_versions_byte_for_byte(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr("landmerge.jobs.new_run_dir", lambda spark, job: str(tmp_path))
    written = jobs.write_landing_files(spark, folder).collect()
    content = collections.defaultdict(list)
    for generation, number, line in jobs.tables(spark, folder)[1].collect():
        content[generation].append((number, line))
    csv = decode_arrivals(jobs.tables(spark, folder)[0]).where(F.lower("name").endswith(".csv"))
    assert {r.generation for r in written} == {r.generation for r in csv.collect()}
    for r in written:
        want = b"".join(line.encode() + b"\n" for _, line in sorted(content[r.generation]))
        assert (tmp_path / "landing" / r.path).read_bytes() == want
        assert (r.n_bytes, r.n_lines) == (len(want), len(content[r.generation]))
