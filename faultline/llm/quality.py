"""Text quality from statistics of the whole text under gradient-boosted trees.

Trees are grown on histograms of binned statistics. All are complete binary trees of one
depth, stored as flat arrays, so scoring walks every row down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import bounded_sample, held_out
from .shingles import text_bytes, word_hashes
from .token_files import slices

#: Labelled documents per class that training reads.
TRAINING_DOCS = 5000
_BINS, _DEPTH = 32, 3
_SYMBOLS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " ", "\n", ".,;:", "!?", "|",
            "#$%&*@^~=+<>{}[]\\/_", "\"'()-"]
_KIND = np.full(256, len(_SYMBOLS), np.uint8)  # the rest: control and non-ASCII bytes
for _k, _s in enumerate(_SYMBOLS):
    _KIND[list(_s.encode())] = _k


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeats(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each row and the count of its most frequent one."""
    rows = len(offsets) - 1
    distinct, most = np.zeros(rows), np.zeros(rows)
    for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if b > a:
            s = np.sort(hashes[a:b])
            cuts = np.flatnonzero(s[1:] != s[:-1])
            distinct[k], most[k] = len(cuts) + 1, np.diff(np.r_[-1, cuts, b - a - 1]).max()
    return distinct, most


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null text counts as empty."""
    raw, offsets = text_bytes(texts)
    kinds, size = _KIND[raw], np.maximum(1, np.diff(offsets))
    shares = [_sums(kinds == k, offsets) / size for k in range(len(_SYMBOLS) + 1)]
    hashes, words = word_hashes(raw, offsets)
    n = np.maximum(1, np.diff(words))
    distinct, most = _repeats(hashes, words)
    same = np.r_[False, hashes[1:] == hashes[:-1]] if len(hashes) else np.zeros(0, bool)
    lines = _sums(raw == 10, offsets) + 1
    return np.stack([*shares, np.log1p(size), np.log1p(n), size / n, distinct / n, most / n,
                     _sums(same, words) / n, np.log1p(n / lines)], 1)


@dataclass
class Model:
    """Trees in breadth-first order: feature and threshold of inner nodes, value of leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(_DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def train(x: np.ndarray, good: np.ndarray, trees: int = 80, rate: float = 0.2) -> Model | None:
    """Fit to 0/1 labels with logistic loss; None unless both labels occur."""
    if len(set(good.tolist())) < 2:
        return None
    edges = np.quantile(x, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], 1)
    base = float(np.log(good.mean() / (1 - good.mean())))
    total, inner = np.full(len(x), base), 2 ** _DEPTH - 1
    out = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = good - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(x), np.int64)
        for depth in range(_DEPTH):
            first, width = 2 ** depth - 1, 2 ** depth
            best = np.full(width, 1e-9)
            for f in range(x.shape[1]):
                key = (node - first) * _BINS + binned[:, f]
                g = np.bincount(key, slope, width * _BINS).reshape(width, _BINS).cumsum(1)
                h = np.bincount(key, bend, width * _BINS).reshape(width, _BINS).cumsum(1)
                gain = (g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                        - g[:, -1:] ** 2 / (h[:, -1:] + 1))[:, :-1]
                at = gain.argmax(1)
                won = np.flatnonzero(gain[np.arange(width), at] > best)
                best[won] = gain[won, at[won]]
                feature[first + won], threshold[first + won] = f, edges[at[won], f]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        total += value[leaf]
        for kept, part in zip(out, (feature, threshold, value)):
            kept.append(part)
    return Model(*map(np.stack, out), base)


def _score_rows(model: Model | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = model.scores(statistics(part.column("text"))) if model else np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    return run


def learn(docs: DataFrame, labels: DataFrame, modulus: int = 4, remainder: int = 2,
          per_label: int = TRAINING_DOCS) -> Model | None:
    """Train on at most ``per_label`` documents of each quality label, none held out.

    """
    rows = labels.select("doc_id", "quality").where("quality in (0, 1)").where(
        ~held_out(F.col("doc_id"), modulus, remainder)).distinct()
    chosen = bounded_sample(rows, "quality", per_label)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").toArrow()
    texts = sample.select(["text"]).combine_chunks()
    parts = [statistics(p.column("text")) for b in texts.to_batches() for p in slices(b, "text")]
    return train(np.concatenate(parts), sample.column("quality").to_numpy()) if parts else None


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score): how likely each text is a good one; 0 everywhere without a model."""
    return docs.select("doc_id", "text").mapInArrow(_score_rows(model), "doc_id long, score double")
