import hashlib
import random
from collections import defaultdict

from landmerge.llm import conversations
from landmerge.llm.conversations import numbered_turns, prefix_tree

# Chat turns made up for these tests.
SCHEMA = "conv_id bigint, turn bigint, role string, text string, length string, depth int"


def brute_force(turns, without_turns=()):
    """The tree by collecting every conversation and walking all its beginnings."""
    talks = defaultdict(list, {c: [] for c in without_turns})
    for conv, turn, role, text, *_ in turns:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(own)) for c, own in talks.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, own in talks.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv)
            if depth:
                children[own[:depth - 1]].add(own[:depth])

    def least(node):
        return min((c for c in members[node] if c is not None), default=None)

    below = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, saved + sum(below[c][1] for c in children[node]))
    return sorted(((least(n), len(n), least(n[:-1]) if n else None, len(m), len(children[n]), *below[n], hashlib.sha256(
        ",".join(str(c) for c in sorted(c for c in m if c is not None and talks[c] == n)).encode()).hexdigest())
        for n, m in members.items()), key=str)


def tree(spark, turns, more=None):
    rows = prefix_tree(spark.createDataFrame(turns, SCHEMA), more).collect()
    return sorted((tuple(r) for r in rows), key=str)


def test_tree_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_BLOCK_BITS", 2)  # so that conversations and id lists take several blocks
    rng = random.Random(3)
    turns = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 3, 12])):
            turns.append((conv, turn, "user" if turn % 2 else "system", rng.choice(["yes", "no"]) * (turn + 1), "x", 1))
    turns += [(c, t, "user", "copy", "x", 1) for c in range(100, 140) for t in range(3)]
    assert tree(spark, turns) == brute_force(turns)


def test_odd_turns(spark):
    turns = [
        (1, None, "user", "first", None, 1), (1, 5, None, None, None, 1), (1, 5, "user", "b", None, 1), (1, 5, "user", "a", None, 1),
        (2, 1, "user", "first", None, 1), (2, 1, "user", "first", None, 1), (3, 1, "userf", "irst", None, 1),
        (None, 1, "user", "first", None, 1), (-7, 1, "user", "é" * 50_000, None, 1), (8, 1, "user", "é" * 50_000, None, 1),
    ]
    more = spark.createDataFrame([(4,), (1,), (4,)], "conv_id bigint")
    got = tree(spark, turns, more)
    assert got == brute_force(turns, [4])
    root = next(r for r in got if r[1] == 0)
    assert root[0] == -7 and root[3] == 7 and root[6] == 50_000 + 2 * len("first") and root[7] == hashlib.sha256(b"4").hexdigest()


def test_no_conversations(spark):
    assert tree(spark, []) == []


def test_turns_are_numbered_from_one(spark):
    turns = spark.createDataFrame([(1, 9, "b", "x", "", 0), (1, None, "a", None, "", 0), (1, 9, "a", "x", "", 0)], SCHEMA)
    rows = numbered_turns(turns).orderBy("position").collect()
    assert [(r.position, r.turn, r.role, r.text) for r in rows] == [(1, None, "a", ""), (2, 9, "a", "x"), (3, 9, "b", "x")]
