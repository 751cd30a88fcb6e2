import hashlib
import math
import random
import re
import zlib
from collections import Counter

from landmerge.llm import resampling
from landmerge.llm.resampling import BUCKETS, resample

# Texts made up for these tests.
SCHEMA = "doc_id bigint, text string, weight string, row int"


def features(text):
    """Number of words, and features per bucket, as written in the module's description."""
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % BUCKETS for r in runs)


def brute_force(docs, target, percent=5, least_words=20):
    counted = [(i, *features(t)) for i, t, *_ in docs]
    of_docs, of_target = (sum((c for *_, c in rows), Counter()) for rows in (counted, [features(t) for t in target]))
    total, total_target = of_docs.total() + BUCKETS, of_target.total() + BUCKETS

    def gain(b):
        return math.floor(1000 * math.log((of_target[b] + 1) * total / ((of_docs[b] + 1) * total_target)))

    rows = []
    for i, words, counts in counted:
        weight = sum(gain(b) * n for b, n in counts.items())
        drawn = int(hashlib.sha256(f"42:{'null' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None, words])
    able = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def drawn(spark, docs, target, **how):
    frame = resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t, 1) for t in target], "text string, n int"), **how)
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_draw_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_PLANES_AT_ONCE", 7)
    rng = random.Random(5)
    words = ["Alpha", "beta", "Ünder", "gamma-ray", "x1", "…", "\x1cend", "q's"] + [f"w{i}" for i in range(50)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60))), "", 0) for i in range(300)]
    docs += [(1000, None, "", 0), (1001, "", "", 0), (1002, " \n", "", 0), (None, "alpha beta " * 15, "", 0)]
    docs += [(1003, "the same " * 40_000, "", 0)] + [(1004, "beta alpha " * 20, "", 0)] * 3
    target = ["alpha beta gamma", None, "w1 w2 w3 w4"] * 5
    assert drawn(spark, docs, target, percent=20) == brute_force(docs, target, 20)


def test_long_texts_are_read_in_stretches(monkeypatch):
    text = " ".join(f"word{i % 97}" for i in range(500)).encode()
    whole, number = resampling.bucket_counts(text)
    for size in (1, 9, 100):
        monkeypatch.setattr(resampling, "_BYTES_AT_ONCE", size)
        counts, words = resampling.bucket_counts(text)
        assert words == number == 500 and (counts == whole).all()


def test_without_documents_or_target(spark):
    assert drawn(spark, [], ["a b"]) == []
    docs = [(i, f"only these {i} " * 10, "", 0) for i in range(40)]
    assert drawn(spark, docs, []) == brute_force(docs, [])
