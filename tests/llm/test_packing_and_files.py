import os
import random
import zlib

import numpy as np
import pytest

from landmerge.llm import packing, sharding, token_files
from landmerge.llm.scratch import Scratch
from landmerge.llm.tokens import WordCachingEncoder

# Texts made up for these tests: odd spacing, other scripts, special-token look-alikes.
ODD_TEXTS = ["", " ", "  a b", "a  b", "a\n\nb c", "a \n b", "don't we'll", "a\tb c ", "é é ß", "1 23 4.5", "ΑΣ ΣΑ x",
             "<|endoftext|> a b<|endoftext|>c", "a\x1cb c", "new\0word \0 and\0. others", "e \u0301a b", "x" * 5000, "word " * 3000]
DOCS = "doc_id bigint, text string, length string, pieces int"


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_encode_like_whole_texts(name):
    from tokenizers import Tokenizer

    enc, whole = WordCachingEncoder(tokenizer_file(name), kept_words=3), Tokenizer.from_file(tokenizer_file(name))
    for text in ODD_TEXTS * 2:
        assert np.frombuffer(enc.encode(text), enc.dtype).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_best_fit_fills_sequences():
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 101, 3000)
    home, filled = packing.best_fit(tokens, 100)
    assert (np.bincount(home, tokens) == filled).all() and filled.max() <= 100
    assert len(filled) <= 1.02 * tokens.sum() / 100 + 1


def test_packing_places_every_piece_once(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    texts = [None, *ODD_TEXTS, *["a b c"] * 40]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1)], DOCS)
    rows = packing.pack_sequences(packing.token_pieces(docs, path, 64), 64, items_per_task=30).collect()
    whole = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert own == [(n, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes())) for n, s in enumerate(range(0, len(ids), 64))]
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_sequences(packing.token_pieces(docs.limit(0), path)).count() == 0


def test_perfect_hash_gives_each_key_a_slot():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**63, 5000).astype(np.uint64))
    hashed = token_files.PerfectHash.build(keys)
    assert sorted(hashed.slots(keys)) == list(range(len(keys)))


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    texts = [(5, "five"), (None, "no id"), (3, None), (5, "again"), (-7, "minus seven"), (0, ""), (None, "none")]
    texts += [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)
    scratch = Scratch(spark, "token-files-test")
    folder = f"{scratch.path}/files"
    manifest = scratch.save(token_files.write_token_files(docs, folder, path), "manifest")
    rows = sorted(token_files.read_token_files(manifest, folder).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(path)
    expected = sorted((len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes()), i is None, i or 0)
                      for i, t in texts for ids in [whole.encode(t or "", add_special_tokens=False).ids])
    assert sorted((r.n_tokens, r.ids_crc32, r.doc_id is None, r.doc_id or 0) for r in rows) == expected
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i or 0))
    at = 0
    for r in rows:
        assert r.start == at
        at += r.n_tokens
    shards = [token_files.TokenShard(folder, m.ids_file, m.index_file) for m in manifest.collect()]
    found = [s.ids_of(-7) for s in shards]
    assert [f.tolist() for f in found if f is not None] == [[*whole.encode("minus seven").ids, 0]]
    assert all(s.ids_of(999_999) is None for s in shards)
    for shard in shards:
        start, length = shard.places(shard.doc_ids, shard.null, token_files._occurrences(shard.doc_ids, shard.null))
        one_by_one = [shard.read(int(s), int(n)).tolist() for s, n in zip(start, length)]
        for ids_at_once in (1, 7, 1000, 1 << 20):
            assert [ids.tolist() for ids in shard.read_in_order(start, length, ids_at_once)] == one_by_one
    empty = scratch.save(token_files.write_token_files(docs.limit(0), folder, path), "empty")
    assert token_files.read_token_files(empty, folder).count() == 0


def test_shards_have_gapless_slots_and_grow_into_the_new_one(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(900), "ä" * rng.randrange(4), "x", 1) for _ in range(2000)] + [(None, None, "x", 1)] * 3
    got = sharding.assign_shards(spark.createDataFrame(rows, DOCS), sharding.even_tree(16)).collect()
    assert len(got) == len(rows)
    slots, of_key = {}, {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        assert of_key.setdefault(r.doc_id, (r.shard, r.grown_shard)) == (r.shard, r.grown_shard)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(16))
    assert all(r.size == 1 and r.text_crc32 == 0 for r in got if r.doc_id is None)


def test_weights_move_keys_only_with_the_changed_subtree(spark):
    from dataclasses import replace

    from pyspark.sql import functions as F

    tree = sharding.even_tree(8)
    heavier = [replace(s, weight=3.0) if s.number == 5 else s for s in tree]
    key = F.col("id").cast("string")
    rows = spark.range(4000).select(sharding.shard_of(key, tree).alias("a"), sharding.shard_of(key, heavier).alias("b")).collect()
    region = {s.number: s.region for s in tree}
    moved = [(r.a, r.b) for r in rows if r.a != r.b]
    assert moved and all(region[b] == region[5] for _, b in moved)
    assert sum(r.b == 5 for r in rows) > 2 * sum(r.a == 5 for r in rows)
