"""Finding credentials in texts by patterns and character Markov models.

Three patterns find assigned passwords, access keys and long hexadecimal
strings. Two Markov models of characters, one of random strings and one of
ordinary identifiers, then judge every other long token: a token that the
random model explains much better is reported as kind ``random``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_WORD = re.compile(r"[A-Za-z0-9+/_=-]{4,}")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = np.full(128, 0, dtype=np.int64)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(1, len(ALPHABET) + 1)  # 0 stands for the start
_STATES = len(ALPHABET) + 1


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (as in KINDS) and end of every pattern match, in code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _counts(tokens: list[str]) -> np.ndarray:
    """How often each character follows each other one."""
    out = np.zeros(_STATES * _STATES)
    for token in tokens:
        codes = np.r_[0, _CODE[np.frombuffer(token.encode("ascii"), dtype=np.uint8)]]
        np.add.at(out, codes[:-1] * _STATES + codes[1:], 1)
    return out.reshape(_STATES, _STATES)


def fit_log_ratio(random: list[str], ordinary: list[str], smoothing: float = 5.0) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random over ordinary.

    After a character that a sample hardly has, the next one is expected as
    often as it is in the whole sample; ``smoothing`` is the weight of that.
    """
    logs = []
    for tokens in (random, ordinary):
        counts = _counts(tokens)[:, 1:]
        overall = counts.sum(axis=0) + 0.5
        counts += smoothing * overall / overall.sum()
        logs.append(np.log(counts / counts.sum(axis=1, keepdims=True)))
    ratio = np.zeros((_STATES, _STATES))
    ratio[:, 1:] = logs[0] - logs[1]
    return ratio


def log_ratio(token: str, ratio: np.ndarray) -> float:
    """How much better the random model explains ``token``, in nats."""
    codes = np.r_[0, _CODE[np.frombuffer(token.encode("ascii"), dtype=np.uint8)]]
    return float(ratio[codes[:-1], codes[1:]].sum())


def labelled_tokens(docs: DataFrame, sample_docs: int = 4000, per_doc: int = 200) -> tuple[list[str], list[str]]:
    """Random and ordinary tokens for :func:`fit_log_ratio`.

    From the ``sample_docs`` documents first in hash order: the values that the
    patterns match are random; up to ``per_doc`` other words each are ordinary.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(0).to_pylist():
                spans = base_spans(text or "")
                for start, kind, end in spans:
                    value = text[start:end]
                    m = _ASSIGN.fullmatch(value) if kind == 0 else None
                    out += [(t, True) for t in _LONG_TOKEN.findall(m[2] if m else value)]
                covered = "".join(c for c in _outside(text or "", spans))
                out += [(t, False) for t in _WORD.findall(covered)[:per_doc]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for t, _ in out], pa.string()), pa.array([r for _, r in out], pa.bool_())],
                ["token", "random"])

    first = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).distinct()
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(first), "doc_id")
    rows = sample.select("text").mapInArrow(label, "token string, random boolean").groupBy("token", "random").count()
    random, ordinary = [], []
    for token, is_random, _ in rows.toLocalIterator():
        (random if is_random else ordinary).append(token)
    return sorted(random), sorted(ordinary)


def _outside(text: str, spans: list[tuple[int, int, int]]) -> Iterator[str]:
    at = 0
    for start, _, end in spans:
        yield text[at:max(at, start)] + " "
        at = max(at, end)
    yield text[at:]


def random_spans(text: str, spans: list[tuple[int, int, int]], ratio: np.ndarray, least_ratio: float) -> Iterator[tuple[int, int, int]]:
    """Spans of random-looking tokens that overlap none of ``spans``; both are in text order and are walked together."""
    at, covered = 0, 0
    for m in _LONG_TOKEN.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            covered = max(covered, spans[at][2])
            at += 1
        token = m[0]
        if (covered <= m.start() and any(c.isdigit() for c in token) and any(c.isalpha() for c in token)
                and log_ratio(token, ratio) >= least_ratio):
            yield m.start(), 3, m.end()


def find_secrets(docs: DataFrame, ratio: np.ndarray, least_ratio: float = 20.0) -> DataFrame:
    """Spans of likely secrets in every whole text.

    ``docs`` needs ``doc_id`` and ``text`` (null is empty: no spans). Returns
    ``doc_id`` and ``spans``: kind, start and end (exclusive, in code points),
    by start and then in the order of :data:`KINDS`. A ``random`` span holds a
    letter and a digit, overlaps no pattern match and is at least
    ``least_ratio`` nats likelier under the random model. Repeated rows each
    give their own; an empty table gives none; other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            out = []
            for text in batch.column(1):
                text = text.as_py() or ""
                spans = base_spans(text)
                found = sorted(spans + list(random_spans(text, spans, ratio, least_ratio)))
                out.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, span)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>")
