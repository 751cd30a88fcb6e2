"""The jobs' own columns on tables with nulls and repeated rows, and on empty ones."""

import hashlib
import re
import zlib

import pytest
from conftest import data_dir

from landmerge.llm import jobs

KINDS = {"assign": (r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
         "access": (r"(AKIA[A-Z0-9]+)", 20), "hex": (r"([0-9a-f]+)", 24)}


@pytest.fixture(scope="module")
def docs(spark):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()]


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def order(row):
    return tuple((v is not None, v) for v in row)


def test_secrets(spark, docs, no_rows):
    want = []
    for doc_id, text in docs:
        found = sorted((m.start(), k, m.end()) for k, (pattern, least) in enumerate(KINDS.values())
                       for m in re.finditer(pattern, text) if len(m[1]) >= least)
        joined = ",".join(f"{list(KINDS)[k]}:{start}:{end}" for start, k, end in found)
        want.append((doc_id, *(sum(k == kind for _, k, _ in found) for kind in range(3)), hashlib.sha256(joined.encode()).hexdigest()))
    got = jobs.scan_secrets(spark, data_dir("odd"))
    assert sorted((tuple(r)[:5] for r in got.collect()), key=order) == sorted(want, key=order)
    assert got.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    assert jobs.scan_secrets(spark, no_rows).count() == 0


@pytest.mark.parametrize("job, least", [(jobs.score_toxicity, 0.5), (jobs.score_quality, 0.3)])
def test_scores(spark, docs, no_rows, job, least):
    got = job(spark, data_dir("odd")).collect()
    want = [(i, zlib.crc32(str("" if i is None else i).encode()) % 5 == 0) for i, _ in docs]
    assert sorted(((r.doc_id, r.held_out) for r in got), key=order) == sorted(want, key=order)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= least) for r in got)
    assert job(spark, no_rows).count() == 0


def test_shards(spark, docs, no_rows):
    got = jobs.shard_documents(spark, data_dir("odd")).collect()
    want = [(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in docs]
    assert sorted((tuple(r)[:3] for r in got), key=order) == sorted(want, key=order)
    assert {r.law for r in got} == {"key"} and all(0 <= r.shard < 16 and r.grown_shard in (r.shard, 16) for r in got)
    assert jobs.shard_documents(spark, no_rows).count() == 0


def test_near_duplicates(spark, docs, no_rows):
    got = jobs.find_near_duplicates(spark, data_dir("odd")).collect()
    assert sorted((r.doc_id for r in got), key=str) == sorted((i for i, _ in docs), key=str)
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in got)
    text = dict(docs)
    for a in got:
        for b in got:
            if text[a.doc_id] == text[b.doc_id] or (int(a.fingerprint, 16) ^ int(b.fingerprint, 16)).bit_count() <= 2:
                assert a.component_id == b.component_id
    assert jobs.find_near_duplicates(spark, no_rows).count() == 0
