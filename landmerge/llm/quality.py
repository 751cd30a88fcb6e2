"""Quality scores by a generalised additive model with pairwise interactions.

Each text has a few numeric features (word lengths, repetition, symbols, ...).
The model is a table of additions per feature and per pair of features: boosting
goes over the features again and again and fits a tree of two cuts to what is
left unexplained, then does the same for the pairs that explain most of the
rest. Scoring looks up one bin per table and adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from landmerge.llm.labelled import first_in_hash_order, texts_of, training_labels

FEATURES = ("words", "word_length", "distinct_words", "next_word_same", "commonest_word", "capitals", "digits",
            "symbols", "stops", "line_words", "repeated_lines", "non_ascii")
_CAPITAL, _DIGIT, _SYMBOL, _STOP = (np.zeros(256, dtype=bool) for _ in range(4))
_CAPITAL[65:91] = True
_DIGIT[48:58] = True
_SYMBOL[[ord(c) for c in "!#$%&*+/<=>@[]^_`{|}~\\"]] = True
_STOP[[ord(c) for c in ".,;:?"]] = True


def features(text: str) -> list[float]:
    """The values of :data:`FEATURES`; zeros for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=256)
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = text.split("\n")
    size, n = raw.sum(), len(words)
    return [
        float(np.log1p(n)), size / n, len(counts) / n**0.8, sum(map(str.__eq__, words, words[1:])) / n,
        max(counts.values()) / n, raw[_CAPITAL].sum() / size, raw[_DIGIT].sum() / size, raw[_SYMBOL].sum() / size,
        raw[_STOP].sum() / n, float(np.log1p(n / len(lines))), 1 - len(set(lines)) / len(lines), raw[128:].sum() / size]


class AdditiveModel:
    """Lookup tables of a fitted model; ``scores`` gives the chance of label 1."""

    def __init__(self, cuts: list[np.ndarray], start: float):
        self.cuts, self.start = cuts, start
        self.tables = [np.zeros(len(c) + 1) for c in cuts]
        self.pairs: list[tuple[int, int, np.ndarray]] = []

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, i], side="right") for i, c in enumerate(self.cuts)])

    def scores(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        f = np.full(len(x), self.start)
        for table, b in zip(self.tables, bins):
            f += table[b]
        for i, j, table in self.pairs:
            f += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-f))


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut through sums of slopes and curvatures."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0.0, 0
    gain = left_g**2 / (left_h + 1) + (g.sum() - left_g)**2 / (h.sum() - left_h + 1) - g.sum()**2 / (h.sum() + 1)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree of up to two cuts over the bins of one feature: the value per bin."""
    cuts = [0, len(g)]
    for _ in range(2):
        options = [(*_best_cut(g[a:b], h[a:b]), a) for a, b in zip(cuts, cuts[1:])]
        gain, at, start = max(options)
        if gain <= 0:
            break
        cuts = sorted([*cuts, start + at])
    out = np.empty(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best cross of one cut per feature over a grid of bins."""
    def corners(x: np.ndarray) -> np.ndarray:
        c = np.cumsum(np.cumsum(x, axis=0), axis=1)
        upper_left = c[:-1, :-1]
        left, top = c[-1:, :-1] - upper_left, c[:-1, -1:] - upper_left
        return np.stack([upper_left, top, left, c[-1, -1] - upper_left - left - top])

    if min(g.shape) < 2:
        return 0.0, np.zeros_like(g)
    cg, ch = corners(g), corners(h)
    gain = (cg**2 / (ch + 1)).sum(axis=0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = cg[:, i, j] / (ch[:, i, j] + 1)
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return float(gain[i, j]), out


def fit(x: np.ndarray, y: np.ndarray, most_bins: int = 32, rounds: int = 150, rate: float = 0.1,
        most_pairs: int = 6) -> AdditiveModel:
    """Fit a model to features ``x`` and labels ``y`` (0 or 1).

    Without rows of both labels the model gives every text the smoothed share
    of label 1.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    cuts = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, most_bins + 1)[1:-1])) if len(y) else np.array([])
            for i in range(x.shape[1])]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    bins = model.bins(x)
    f = np.full(len(y), model.start)

    def left_over() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-f))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = left_over()
            step = rate * _tree(np.bincount(bins[i], g, len(table)), np.bincount(bins[i], h, len(table)))
            table += step
            f += step[bins[i]]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        cell = bins[i] * shape[1] + bins[j]
        g, h = left_over()
        return _quadrants(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)))

    gains = sorted(((grid(i, j)[0], i, j) for i, j in combinations(range(len(bins)), 2)), reverse=True)
    model.pairs = [(i, j, np.zeros((len(model.tables[i]), len(model.tables[j])))) for _, i, j in gains[:most_pairs]]
    for _ in range(rounds):
        for i, j, table in model.pairs:
            step = rate * grid(i, j)[1]
            table += step
            f += step[bins[i], bins[j]]
    return model


def train(docs: DataFrame, labels: DataFrame, most_docs: int = 20_000) -> AdditiveModel:
    """Learn from at most ``most_docs`` labelled documents that are not held out."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("label")], ["x", "y"])

    chosen = first_in_hash_order(training_labels(labels, "quality"), most_docs)
    rows = texts_of(docs, chosen).select("text", "label").mapInArrow(measure, "x array<double>, y int").collect()
    rows = sorted((tuple(r.x), r.y) for r in rows)
    return fit(np.array([x for x, _ in rows]).reshape(-1, len(FEATURES)), np.array([y for _, y in rows], dtype=float))


def quality(text: Column, model: AdditiveModel) -> Column:
    """The chance that a text is of good quality; a null text is empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([features(t.as_py() or "") for t in texts]).reshape(-1, len(FEATURES))
        return pa.array(model.scores(x))

    return score(text.cast("string"))


def keep_good(docs: DataFrame, labels: DataFrame, least_quality: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least_quality``."""
    return docs.where(quality(docs["text"], train(docs, labels)) >= least_quality)
