"""Toxicity from subword-bag embeddings under a linear softmax.

A word is the mean of the vectors of its character n-grams, a passage the mean of its
words, and a linear softmax over the passage gives the probability. All are trained
together in numpy. A misspelt or inflected word shares most n-grams with known ones, so
it gets nearly their vector. A document scores as its worst passage, since a few words
make a long text toxic.

Labels mark documents, not passages. Training therefore starts on whole documents and
then, again and again, goes on with the passage that now scores highest in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import bounded_sample, free_name, held_out
from .words import WordValues, code_points, letter_words

#: Labelled documents per class that training reads.
TRAINING_DOCS = 2000
_BUCKET_BITS, _SIZE, _PASSAGE, _GRAMS = 17, 8, 3, (4, 5, 6)
_BUCKETS = 1 << _BUCKET_BITS


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """n-gram buckets of all words (with boundary marks) and the offsets of the words."""
    flat, offsets = code_points([f"<{w}>" for w in words])
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(flat))  # code points to the word's end
    padded = np.r_[flat, np.zeros(_GRAMS[-1], flat.dtype)].astype(np.uint64)
    found = np.empty((len(flat), len(_GRAMS)), np.int32)
    value = np.zeros(len(flat), np.uint64)
    for k in range(_GRAMS[-1]):
        value = (value + padded[k:k + len(flat)]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        if k + 1 in _GRAMS:
            found[:, _GRAMS.index(k + 1)] = value >> np.uint64(64 - _BUCKET_BITS)
    fits = left[:, None] >= np.array(_GRAMS)
    return found[fits], np.r_[0, np.cumsum(fits.sum(1))][offsets]


def _means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean of each run; zero for an empty one."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=sums[1:])
    count = np.maximum(1, np.diff(offsets)).reshape(-1, *[1] * (values.ndim - 1))
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / count


def worst_passages(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest mean over ``_PASSAGE`` successive words of each row, and where it starts.

    A shorter row is one passage; a row without words has mean 0.
    """
    n = np.diff(offsets)
    sums = np.r_[0.0, np.cumsum(values)]
    size = np.minimum(n, _PASSAGE)
    spots = np.where(n > 0, n - size + 1, 0)
    ends = np.cumsum(spots)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[:-1] - ends + spots, spots)
    wide = np.repeat(size, spots)
    means = (sums[at + wide] - sums[at]) / wide
    best, start = np.zeros(len(n)), offsets[:-1].copy()
    rows = np.flatnonzero(n)
    if len(rows):
        best[rows] = np.maximum.reduceat(means, (ends - spots)[rows])
        hit = np.flatnonzero(means == np.repeat(best, spots))
        start[rows] = at[hit[np.searchsorted(hit, (ends - spots)[rows])]]
    return best, start


@dataclass
class Model:
    """Difference of the two classes' logits per n-gram bucket, and the bias."""

    buckets: np.ndarray
    bias: float

    def words(self, words: list[str]) -> np.ndarray:
        grams, offsets = subwords(words)
        return _means(self.buckets[grams], offsets)

    def scores(self, texts: pa.Array, values: WordValues) -> np.ndarray:
        offsets, codes, words = letter_words(texts)
        best, _ = worst_passages(values(words)[codes], offsets)
        return 1 / (1 + np.exp(-np.clip(best + self.bias, -50, 50)))


def _runs(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All positions of runs that start at ``first`` and are ``count`` long."""
    return np.arange(count.sum()) + np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count)


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 80, rate: float = 16.0, seed: int = 0) -> Model | None:
    """Fit on whole texts and their labels; None unless both labels occur.

    Steps have a fixed length, not one per parameter: an n-gram moves as far as it
    matters over all documents, so those of one odd document stay near zero.
    """
    if len(set(toxic.tolist())) < 2:
        return None
    offsets, codes, words = letter_words(texts)
    grams, gram_offsets = subwords(words)
    rng = np.random.default_rng(seed)
    head, bias = rng.normal(0, 1, (_SIZE, 2)) / _SIZE ** 0.5, np.zeros(2)
    truth = np.c_[toxic == 0, toxic == 1].astype(float)
    weight = truth @ (0.5 / truth.sum(0))
    # The first step, from vectors at zero, takes whole documents.
    n = np.diff(offsets)
    error = np.repeat((0.5 - truth[:, 1]) * weight / np.maximum(1, n), n)
    by_word = np.bincount(codes, error, len(words)) / np.maximum(1, np.diff(gram_offsets))
    slope = np.bincount(grams, np.repeat(by_word, np.diff(gram_offsets)), _BUCKETS)
    table = np.outer(-rate * slope / max(np.linalg.norm(slope), 1e-12), head[:, 1] - head[:, 0])
    speeds = [np.zeros_like(table), np.zeros_like(head), np.zeros_like(bias)]
    for step in range(steps):
        now = _means((table @ (head[:, 1] - head[:, 0]))[grams], gram_offsets)
        first = worst_passages(now[codes], offsets)[1]
        count = np.minimum(n, _PASSAGE)
        used, place = np.unique(codes[_runs(first, count)], return_inverse=True)
        sizes = np.diff(gram_offsets)[used]
        own = grams[_runs(gram_offsets[used], sizes)]
        vectors = _means(table[own], np.r_[0, np.cumsum(sizes)])
        passages = _means(vectors[place], np.r_[0, np.cumsum(count)])
        logits = passages @ head + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - truth) * weight[:, None]
        back = np.repeat((error @ head.T) / np.maximum(1, count)[:, None], count, axis=0)
        slopes = np.stack([np.bincount(own, np.repeat(
            np.bincount(place, back[:, k], len(used)) / np.maximum(1, sizes), sizes), _BUCKETS)
            for k in range(_SIZE)], 1)
        for p, slope, speed, reach in zip((table, head, bias), (slopes, passages.T @ error, error.sum(0)), speeds,
                                          (rate, 0.05, 0.2)):
            speed += 0.3 * (slope / max(np.linalg.norm(slope), 1e-12) - speed)
            p -= reach * (1 - step / steps) * speed
    return Model(table @ (head[:, 1] - head[:, 0]), float(bias[1] - bias[0]))


def _score_rows(model: Model | None, names: list[str]):
    """Batches with the columns of ``names``: the first ones as they come, then the text's score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = WordValues(model.words) if model else None
        for batch in batches:
            scores = model.scores(batch.column("text"), values) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names) - 1], pa.array(scores)], names)
    return run


def learn(docs: DataFrame, labels: DataFrame, modulus: int = 5, remainder: int = 0,
          per_label: int = TRAINING_DOCS) -> Model | None:
    """Train on at most ``per_label`` documents of each label, none of them held out.

    ``labels`` has doc_id and toxic (0 or 1). Held out is every document whose crc32 of
    the id leaves ``remainder`` modulo ``modulus``.
    """
    rows = labels.select("doc_id", "toxic").where("toxic in (0, 1)").where(
        ~held_out(F.col("doc_id"), modulus, remainder)).distinct()
    chosen = bounded_sample(rows, "toxic", per_label)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    return train(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy())


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, text_hash, score) of every row; 0 everywhere without a model.

    Null and blank texts score as a passage of neutral words.
    """
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _score_rows(model, ["doc_id", "text_hash", "score"]), "doc_id long, text_hash long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``; columns are those of ``docs``.

    Repeated rows are kept or dropped together. An empty table gives no rows.
    """
    result = free_name(docs, "score")
    scored = docs.mapInArrow(_score_rows(learn(docs, labels), [*docs.columns, result]),
                             T.StructType([*docs.schema.fields, T.StructField(result, T.DoubleType())]))
    return scored.where(F.col(result) < threshold).drop(result)
