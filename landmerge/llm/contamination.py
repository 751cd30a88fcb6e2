"""Finding benchmark passages in documents, paraphrases included.

Latent semantic retrieval. Documents are cut into passages, weighted by TF-IDF
over the benchmark's vocabulary, and a randomised singular value decomposition
over all passages finds the directions in which they differ. The strongest tell
languages and habits of style apart, not what a text says, so all are scaled to
the same spread.

Windows that hold enough of an item's rarer words are projected. One that points
the same way as the item is a candidate for a paraphrase: it counts when most of
the item's words stand there in order (longest common subsequence) and the
item's answer does too. For items without an answer, their rarest words take its
place. A verbatim copy, with nearly all words in order, counts wherever it points.

Documents are read as text once. What later steps need, the places of
vocabulary words, is written in between.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.llm.scratch import Scratch

_WORD = re.compile(r"\w+")
_TERMS_AT_ONCE = 4_000
_LEAST_RARE = 0.5  # share of the rarest third of an item's words that confirms a paraphrase


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass
class Items:
    """A block of benchmark items; words are numbers in ``vocabulary``, from 1."""

    ids: list[int]
    words: list[list[int]]
    answers: list[list[int]]
    vocabulary: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: list[tuple[int, str, str]]) -> Items:
        vocabulary: dict[str, int] = {}

        def numbers(text: str) -> list[int]:
            return [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]

        words = [numbers(text) for _, text, _ in rows]
        return cls([i for i, _, _ in rows], words, [numbers(a) for _, _, a in rows], vocabulary)


def common_words(item: list[int], passage: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit for each item word."""
    places: dict[int, int] = defaultdict(int)
    for i, w in enumerate(item):
        places[w] |= 1 << i
    every = (1 << len(item)) - 1
    missing = every
    for w in passage.tolist():
        hit = missing & places.get(w, 0)
        if hit:
            missing = ((missing + hit) | (missing - hit)) & every
    return len(item) - missing.bit_count()


def _places(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """Per document, the number of each of its words: 0 where it is not in the vocabulary."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.array(list(map(vocabulary.get, words_of(t.as_py()), repeat(0))), dtype="<u4").tobytes()
                   for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["doc_id", "words"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id bigint, words binary")


def _weights(places: DataFrame, size: int) -> np.ndarray:
    """Smoothed inverse document frequency of each vocabulary word over all documents.

    It is above 0 however many documents hold the word, so an item that is itself
    in most of them keeps its direction. Number 0, any other word, weighs 0, and so
    do words that no document holds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for words in batch.column(0):
                found[np.unique(np.frombuffer(words.as_py(), dtype="<u4"))] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["word", "docs"])

    docs = places.count()
    weights = np.zeros(size + 1)
    for word, n in places.select("words").mapInArrow(count, "word bigint, docs bigint").groupBy("word").agg(F.sum("docs")).collect():
        if word:
            weights[word] = np.log(1 + docs / n)
    return weights


def _add_sums(out: np.ndarray, rows: np.ndarray, of: np.ndarray) -> None:
    """Add to each row of ``out`` the sum of its group; ``of`` ascends."""
    starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    out[of[starts]] += np.add.reduceat(rows, starts, axis=0)


def latent_space(places: DataFrame, weights: np.ndarray, passage_words: int = 32, dimensions: int = 64,
                 seed: int = 7) -> np.ndarray:
    """The passages' main directions, a row for each vocabulary word, scaled so that passages spread evenly.

    The range finder of randomised SVD: with A the passages' TF-IDF matrix and R a
    random matrix, the columns of A'AR span its leading right singular vectors.
    Tasks multiply their own passages, Spark adds up the products by word, and
    only the sums, whose size is that of the vocabulary, reach the driver. The
    sketch's singular values are squares of the passages' own, hence the root.
    """
    dimensions = min(dimensions, len(weights))
    random = np.random.default_rng(seed).standard_normal((len(weights), dimensions)) * weights[:, None]
    random = random.astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(random.shape)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        held = passages = 0

        def add() -> None:
            word, passage = (np.concatenate(c) for c in zip(*waiting))
            projected = np.zeros((int(passage[-1]) + 1, dimensions), dtype=np.float32)
            _add_sums(projected, random.take(word, axis=0), passage)
            order = np.argsort(word, kind="stable")
            _add_sums(total, projected.take(passage[order], axis=0), word[order])

        for batch in batches:
            for words in batch.column(0):
                word = np.frombuffer(words.as_py(), dtype="<u4")
                at = np.flatnonzero(weights[word])
                if not len(at):
                    continue
                waiting.append((word[at], passages + at // passage_words))
                held, passages = held + len(at), passages + len(word) // passage_words + 1
                if held >= _TERMS_AT_ONCE:
                    add()
                    waiting, held, passages = [], 0, 0
        if waiting:
            add()
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)],
                                         ["word", *(f"c{i}" for i in range(dimensions))])

    columns = [f"c{i}" for i in range(dimensions)]
    schema = "word bigint, " + ", ".join(f"{c} double" for c in columns)
    sums = places.select("words").mapInArrow(multiply, schema).groupBy("word").agg(*[F.sum(c).alias(c) for c in columns])
    sketch = np.zeros(random.shape)
    for row in sums.collect():
        sketch[row[0]] = row[1:]
    directions, spread, _ = np.linalg.svd(sketch * weights[:, None], full_matrices=False)
    real = int((spread > 1e-9 * spread[0]).sum())
    return directions[:, :real] / np.sqrt(spread[:real])


class _RareWords:
    """Where a document may hold enough of an item's words, found by the rarer ones.

    Of an item's n words, c must be in common. Leaving out the n - m most frequent,
    c - (n - m) of the m others must still stand in the passage. Looking for these
    misses no passage that has c in common, and few clean ones have them.
    """

    def __init__(self, items: Items, weights: np.ndarray, least_common: float):
        self.sizes, self.least = np.ones((2, len(items.ids)), dtype=np.int64)
        owners: list[list[int]] = [[] for _ in weights]
        for i, words in enumerate(items.words):
            if not words:
                continue
            step = max(8, (1 << len(words).bit_length()) // 8)
            self.sizes[i] = -(-len(words) // step) * step  # a window is at most a little longer than its item
            common = max(1, math.ceil(least_common * len(words) - 1e-9))
            self.least[i] = min(common, max(1, len(words) // 5))
            rare = sorted(words, key=lambda w: -weights[w])[:len(words) - common + int(self.least[i])]
            for w in set(rare):
                owners[w].append(i)
        self.many = np.array([len(o) for o in owners])
        self.first = np.cumsum(self.many) - self.many
        self.owners = np.array([i for o in owners for i in o], dtype=np.min_scalar_type(len(items.ids)))

    def windows(self, word: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Items the document may hold, each with the size and the starts of its windows."""
        at = np.flatnonzero(self.many[word])
        many = self.many[word[at]]
        place = np.repeat(at, many)
        item = self.owners[np.arange(len(place)) + np.repeat(self.first[word[at]] - np.cumsum(many) + many, many)]
        order = np.argsort(item, kind="stable")
        item, place = item[order], place[order]
        last = np.arange(len(item)) + self.least[item] - 1
        begin = np.flatnonzero(last < len(item))
        last = last[begin]
        near = (item[last] == item[begin]) & (place[last] - place[begin] < 2 * self.sizes[item[begin]])
        for i in np.unique(item[begin[near]]).tolist():
            own = place[slice(*np.searchsorted(item, np.array([i, i + 1])))]
            size = int(self.sizes[i])
            start = np.arange(0, max(1, len(word) - size // 2), size // 4)
            held = np.searchsorted(own, start + size + size // 4) - np.searchsorted(own, start - size // 4)
            yield i, size, start[held >= self.least[i]]


def _search(items: Items, weights: np.ndarray, basis: np.ndarray, least_common: float, verbatim: float,
            least_answer: float, least_cosine: float):
    latent = (basis * weights[:, None]).astype(np.float32)
    target = np.array([latent[w].sum(axis=0) if w else np.zeros(latent.shape[1]) for w in items.words], dtype=np.float32)
    target /= np.maximum(np.linalg.norm(target, axis=1), 1e-30)[:, None]
    present = np.zeros(len(weights), dtype=bool)
    rare_words = _RareWords(items, weights, least_common)
    used = [[w for w in set(words) if weights[w]] for words in items.words]
    rarest = [sorted(words, key=lambda w: (-weights[w], w))[:-(-len(words) // 3)] for words in used]

    def matches(word: np.ndarray) -> list[tuple[int, float, float, bool | None]]:
        found = []
        for i, size, starts in rare_words.windows(word):
            words, answer = items.words[i], items.answers[i]
            candidates = []
            for start in starts.tolist():
                passage = word[max(0, start - size // 4):start + size + size // 4]
                passage = passage[passage > 0]
                present[passage] = True
                most = present[words].sum()  # no more words than these can be in common
                rare = present[rarest[i]].mean()
                present[passage] = False
                if most < least_common * len(words):
                    continue
                window = latent[word[start:start + size]].sum(axis=0)
                cosine = float(window @ target[i]) / max(float(np.linalg.norm(window)), 1e-30)
                if cosine >= least_cosine or most >= verbatim * len(words):
                    candidates.append((cosine, rare, passage))
            for cosine, rare, passage in sorted(candidates, key=lambda c: -c[0]):
                common = common_words(words, passage) / len(words)
                if common < least_common:
                    continue
                answered = common_words(answer, passage) >= least_answer * len(answer) if answer else None
                confirmed = answered if answer else rare >= _LEAST_RARE
                if common >= verbatim or cosine >= least_cosine and confirmed:
                    found.append((items.ids[i], cosine, common, answered))
                    break
        return found

    return matches


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_common: float = 0.6, verbatim: float = 0.85,
                       least_answer: float = 0.8, least_cosine: float = 0.4, items_at_once: int = 2000) -> DataFrame:
    """Documents that hold benchmark items: one row per document and item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``,
    ``text`` and, where items have one, ``answer``. Returns ``doc_id``,
    ``item_id``, ``cosine`` (in the latent space), ``common`` (share of the item's words found in order)
    and ``answered`` (null for an item without an answer). Null and empty texts match nothing. How many documents hold
    an item does not matter. The share ``verbatim`` of an item's words in order is a
    copy; a paraphrase needs the share ``least_common``, the direction (``least_cosine``)
    and ``least_answer`` of the answer's words, or half of the item's rarest third where
    it has no answer. Rows that repeat an id are searched one by one. The benchmark is taken ``items_at_once`` items at a time, each
    block against all documents.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "contamination")
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"), answer).where(
        F.col("item_id").isNotNull() & F.col("text").isNotNull()).distinct().orderBy("item_id", "text").toLocalIterator()
    schema = "doc_id bigint, item_id bigint, cosine double, common double, answered boolean"
    found = spark.createDataFrame([], schema)
    number = 0
    while block := [(i, t, a or "") for i, t, a in islice(rows, items_at_once)]:
        items = Items.of(block)
        places = scratch.save(_places(docs, items.vocabulary), f"places{number}")
        weights = _weights(places, len(items.vocabulary))
        basis = latent_space(places, weights)
        matches = _search(items, weights, basis, least_common, verbatim, least_answer, least_cosine)

        def scan(batches: Iterator[pa.RecordBatch], matches=matches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = [(doc_id.as_py(), *m) for doc_id, words in zip(*batch.columns)
                       for m in matches(np.frombuffer(words.as_py(), dtype="<u4"))]
                columns = list(zip(*out)) or [()] * 5
                types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "item_id", "cosine", "common", "answered"])

        found = found.union(scratch.save(places.mapInArrow(scan, schema), f"found{number}"))
        scratch.drop(f"places{number}")
        number += 1
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold benchmark items.

    Documents without an id can't be told apart, so all of them go when one
    holds an item.
    """
    leaks = find_contamination(docs, benchmark).select(F.col("doc_id").alias("leak_id")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leak_id"]), "left_anti")
