import random

import numpy as np
import xxhash

from landmerge.llm import line_runs, simhash

DOCS = "doc_id bigint, text string, removed string, line int"


def slow_fingerprint(text):
    words = text.encode().lower().split()
    runs = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(4)
    words = [f"Wort{i}é" for i in range(50)]
    texts = [None, "", " \n", "one", "one two", "ONE two three"]
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.choice([5, 40, 300]))]
        for _ in range(rng.choice([1, 1, 3])):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(2, "", "x", 1), (None, "lone", "x", 1)], DOCS)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(texts) + 2
    prints = {i: slow_fingerprint(t or "") for i, t in enumerate(texts)}
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and least[j] < least[i]:
                    least[i], changed = least[j], True
    for r in got:
        if r.doc_id is not None:
            assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], least[r.doc_id])
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(least.values()))


def test_bit_sliced_pairs_match_popcounts():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 12).astype(np.uint64)
    prints = base[rng.integers(0, 12, 400)]
    for _ in range(3):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)) * rng.integers(0, 2, 400).astype(np.uint64)
    bucket = np.sort(rng.integers(0, 4, 400))
    for most in (0, 1, 2, 3, 5):
        found = {p for a, b in simhash.close_pairs(prints, bucket, most) for p in zip(a.tolist(), b.tolist())}
        assert found == {(i, j) for i in range(400) for j in range(i + 1, 400)
                         if bucket[i] == bucket[j] and int(prints[i] ^ prints[j]).bit_count() <= most}


def without_repeats(docs, least_words):
    first, out = {}, {}
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        words = [line.count(" ") + 1 if line else 0 for line in lines]
        gone = set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                if sum(words[i:j]) >= least_words and first.setdefault(tuple(lines[i:j]), (doc_id, i)) < (doc_id, i):
                    gone |= set(range(i, j))
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_line_runs_match_brute_force(spark):
    rng = random.Random(6)
    lines = ["a", "b", "c d", "e f g", "h", "", "i j k l"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.choice([1, 3, 8, 25])))) for i in range(50)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in [*rows, (90, None), (91, ""), rows[7]]], DOCS)
    clean = line_runs.drop_repeated_runs(docs, 6)
    assert clean.columns == docs.columns
    got = [(r.doc_id, r.text) for r in clean.collect()]
    expected = without_repeats(rows, 6)
    assert sorted(g for g in got if g[0] < 90) == sorted([*expected.items(), (rows[7][0], expected[rows[7][0]])])
    assert dict(got)[90] is None and dict(got)[91] == ""
    assert line_runs.drop_repeated_runs(docs.limit(0)).count() == 0
