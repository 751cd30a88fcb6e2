"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: most texts have no label, and those
hold toxic ones too, so they can't serve as the negative class. The risk on
negatives is instead estimated from the unlabelled texts less what the toxic
ones among them, a known share, contribute. Where that estimate falls below
zero the model has begun to overfit, and the step goes the other way.

The model is linear in which words, and which beginnings of words, a text has,
and which of them make up a good part of it: a long text holds most of them by
chance.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.llm.labelled import first_in_hash_order, held_out, texts_of, training_labels

_WORD = re.compile(r"\w+")
_STEMS = (4, 5)
_KEPT_WORDS = 500_000
_FREQUENT = 100  # one in so many words


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of a word and of its first letters."""
    stems = [word[:n] + "*" for n in _STEMS if len(word) > n]
    return tuple(zlib.crc32(f.encode("utf-8", "surrogatepass")) for f in (word, *stems))


def frequent(feature: int) -> int:
    """The feature of a text in which ``feature`` is frequent."""
    return 0xFFFFFFFF - feature


def text_features(text: str) -> list[int]:
    """All features of a text, in ascending order."""
    words = Counter(_WORD.findall(text.lower()))
    times: Counter[int] = Counter()
    for word, n in words.items():
        for feature in word_features(word):
            times[feature] += n
    return sorted({*times, *(frequent(f) for f, n in times.items() if n * _FREQUENT >= words.total())})


@dataclass
class ToxicityModel:
    """Weights of features by hash, in ascending order, and the score without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Chance of each text being toxic; an empty text gets that of the bias."""
        known = dict(zip(self.features.tolist(), self.weights.tolist()))
        of_word: dict[str, tuple[int, ...]] = {}
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            words = Counter(_WORD.findall(text.lower()))
            times: dict[int, int] = {}
            for word, n in words.items():
                own = of_word.get(word)
                if own is None:
                    own = tuple(f for f in word_features(word) if f in known or frequent(f) in known)
                    if len(of_word) < _KEPT_WORDS:
                        of_word[word] = own
                for f in own:
                    times[f] = times.get(f, 0) + n
            least = words.total() / _FREQUENT
            out[i] = self.bias + math.fsum(
                known.get(f, 0.0) + (known.get(frequent(f), 0.0) if n >= least else 0.0) for f, n in times.items())
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _softplus_slope(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], share: float,
        most_features: int = 20_000, steps: int = 400, rate: float = 0.05, shrink: float = 1e-3) -> ToxicityModel:
    """Fit the model to the features of toxic and unlabelled texts.

    ``share`` is the part of unlabelled texts taken to be toxic. Only features
    whose frequency differs clearly between the two sets are used, at most
    ``most_features``.
    """
    if not toxic or not unlabelled:
        return ToxicityModel(np.array([], dtype=np.int64), np.array([]), float(np.log(max(share, 1e-3) / (1 - min(share, 0.999)))))
    rows = np.repeat(np.arange(len(toxic) + len(unlabelled)), [len(t) for t in (*toxic, *unlabelled)])
    features, column = np.unique(np.concatenate([*toxic, *unlabelled]), return_inverse=True)
    n_toxic = np.bincount(column[rows < len(toxic)], minlength=len(features))
    n_other = np.bincount(column[rows >= len(toxic)], minlength=len(features))
    p, q = n_toxic / len(toxic), n_other / len(unlabelled)
    both = (n_toxic + n_other) / (len(toxic) + len(unlabelled))
    clear = np.abs(p - q) / np.sqrt(both * (1 - both) * (1 / len(toxic) + 1 / len(unlabelled)) + 1e-12)
    chosen = np.flatnonzero((clear >= 3) & (n_toxic + n_other >= 4))
    chosen = np.sort(chosen[np.argsort(-clear[chosen], kind="stable")[:most_features]])
    place = np.full(len(features), -1)
    place[chosen] = np.arange(len(chosen))
    column = place[column]
    rows, column = rows[column >= 0], column[column >= 0]

    w, b = np.zeros(len(chosen)), float(np.log(max(share, 1e-3) / (1 - min(share, 0.999))))
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    total = len(toxic) + len(unlabelled)
    is_toxic = np.arange(total) < len(toxic)
    for step in range(1, steps + 1):
        f = b + np.bincount(rows, weights=w[column], minlength=total)
        loss_if_negative = np.logaddexp(0, f)
        negative_risk = loss_if_negative[~is_toxic].mean() - share * loss_if_negative[is_toxic].mean()
        up = _softplus_slope(f)
        on_negatives = np.where(is_toxic, -share / len(toxic), 1 / len(unlabelled)) * up
        if negative_risk >= 0:
            slope = on_negatives + np.where(is_toxic, share / len(toxic) * (up - 1), 0)
        else:
            slope = -on_negatives
        gradient = np.r_[np.bincount(column, weights=slope[rows], minlength=len(w)) + shrink * w, slope.sum()]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - float(move[-1])
    return ToxicityModel(features[chosen].astype(np.int64), w, b)


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = 2000, most_unlabelled: int = 6000) -> ToxicityModel:
    """Learn from at most ``most_toxic`` texts labelled toxic and ``most_unlabelled``
    others, none of them held out. The share of toxic texts is that of all
    training labels."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.array(text_features(t.as_py() or ""), dtype="<u4").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), batch.column("toxic")], ["features", "toxic"])

    known = training_labels(labels, "toxic")
    share = known.agg(F.avg("label")).first()[0] or 0.0
    toxic = first_in_hash_order(known.where("label = 1").select("doc_id"), most_toxic)
    others = first_in_hash_order(docs.select("doc_id").where(~held_out()), most_unlabelled).distinct()
    ids = toxic.withColumn("toxic", F.lit(True)).union(others.withColumn("toxic", F.lit(False)))
    rows = texts_of(docs, ids).select("text", "toxic").mapInArrow(features, "features binary, toxic boolean").collect()
    sets = {kind: [np.frombuffer(r.features, dtype="<u4") for r in sorted(rows) if r.toxic == kind] for kind in (True, False)}
    return fit(sets[True], sets[False], share)


def score(docs: DataFrame, model: ToxicityModel, score_column: str = "score") -> DataFrame:
    """``doc_id`` and the toxicity of every whole text; a null text is empty.

    Repeated rows are scored each; an empty table gives none; other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(texts))], ["doc_id", score_column])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id bigint, `{score_column}` double")
