"""Language identification with unigram piece models, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word can
be cut into pieces in many ways; a forward pass over its characters sums the
probabilities of all of them. A text's score in a language is the product over its
words. Piece probabilities are learned by expectation maximisation from labelled texts;
the vocabulary itself is never trained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import bounded_sample, held_out
from .words import WordValues, code_points, letter_words

#: Labelled documents per language that training reads.
TRAINING_DOCS = 300
UNKNOWN = "und"
_FLOOR = 1e-8
#: Languages whose sums are held at once, and numbers remembered for words; bound memory with many languages.
_TOGETHER, _REMEMBERED = 16, 6_400_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(path: str) -> list[str]:
    """Lower-case letter pieces of a SentencePiece model; ``<`` marks the start of a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(k).replace("▁", "<") for k in range(model.get_piece_size()))
    return sorted({p for p in pieces if p.removeprefix("<").isalpha() and p == p.lower()})


class Lattice:
    """All vocabulary pieces that end at each character of a list of words.

    Sums over long words would leave the range of numbers, so they start anew at 1 after
    every ``block`` characters; :meth:`steps` gives the factor for pieces across such a border.
    """

    def __init__(self, words: list[str], keys: np.ndarray, longest: int):
        self.longest, self.block = longest, max(32, longest)
        flat, self.offsets = code_points(["<" + w for w in words])
        self.size = np.diff(self.offsets)
        self.begin = self.offsets[:-1] + np.arange(len(self.size))
        place = np.arange(len(flat)) - np.repeat(self.offsets[:-1], self.size)
        self.piece = np.full((len(flat), longest), -1, np.int32)
        flat = flat.astype(np.uint64)
        value = np.zeros(len(flat), np.uint64)
        power = np.uint64(1)
        for n in range(longest):
            back = np.r_[np.zeros(n, np.uint64), flat][:len(flat)]
            value = value + (back + np.uint64(1)) * power  # read backwards from the last character
            power = np.uint64(int(power) * int(_STEP) & (1 << 64) - 1)
            inside = np.flatnonzero(place >= n)  # few words are as long as the longest pieces
            sought = value[inside]
            at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
            self.piece[inside, n] = np.where(keys[at] == sought, at, -1)
        self.piece[:, 0] = np.where(self.piece[:, 0] < 0, len(keys), self.piece[:, 0])  # an unknown character
        self.order = np.argsort(-self.size, kind="stable")
        self.longer = np.searchsorted(-self.size[self.order], -np.arange(int(self.size.max(initial=0)) + 2), "right")

    def steps(self, p: int, sums: np.ndarray) -> Iterator[tuple]:
        """Pieces that end at character ``p`` of any word: (piece, place of its end, of its start, factor)."""
        live = self.order[:self.longer[p]]
        begin, pieces = self.begin[live], self.piece[self.offsets[live] + p - 1, :p]
        border = (p - 1) // self.block * self.block
        for n in range(pieces.shape[1]):
            hit = np.flatnonzero(pieces[:, n] >= 0)
            if len(hit):
                factor = 1 / sums[begin[hit] + border] if border and p - n - 1 <= border else 1.0
                yield pieces[hit, n], begin[hit] + p, begin[hit] + p - n - 1, factor

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Summed probability of every prefix since its block began; at ``begin`` + length."""
        sums = np.zeros((len(self.piece) + len(self.size), chance.shape[1]))
        sums[self.begin] = 1
        for p in range(1, len(self.longer) - 1):
            for piece, end, start, factor in self.steps(p, sums):
                sums[end] += sums[start] * factor * chance[piece]
        return sums

    def log_chance(self, chance: np.ndarray) -> np.ndarray:
        """log of each word's probability, summed over all segmentations."""
        sums = self.forward(chance)
        total = np.log(sums[self.begin + self.size])
        for border in range(self.block, len(self.longer) - 2, self.block):
            live = self.order[:self.longer[border + 1]]
            total[live] += np.log(sums[self.begin[live] + border])
        return total

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, given how often each word occurs (one language)."""
        ahead = self.forward(chance[:, None])[:, 0]
        behind = np.zeros_like(ahead)
        behind[self.begin + self.size] = counts / ahead[self.begin + self.size]
        uses = np.zeros(len(chance))
        for p in range(len(self.longer) - 2, 0, -1):
            for piece, end, start, factor in self.steps(p, ahead):
                flow = chance[piece] * behind[end] * factor
                behind[start] += flow
                uses += np.bincount(piece, flow * ahead[start], len(chance))
        return uses


def _keys(pieces: list[str]) -> np.ndarray:
    out = np.zeros(len(pieces), np.uint64)
    for k, p in enumerate(pieces):
        value, power = 0, 1
        for c in reversed(p):
            value += (ord(c) + 1) * power
            power = power * int(_STEP) & (1 << 64) - 1
        out[k] = value & (1 << 64) - 1
    return np.unique(out)


@dataclass
class Model:
    languages: list[str]
    keys: np.ndarray
    longest: int  # characters of the longest piece
    chance: np.ndarray  # piece x language; the last row is for characters outside the vocabulary

    def words(self, words: list[str]) -> np.ndarray:
        """log probability of each word in each language."""
        if not words:
            return np.zeros((0, len(self.languages)))
        lattice = Lattice(words, self.keys, self.longest)
        return np.concatenate([lattice.log_chance(self.chance[:, k:k + _TOGETHER])
                               for k in range(0, len(self.languages), _TOGETHER)], axis=1)


def train(texts: pa.Array, languages: list[str], pieces: list[str], rounds: int = 4) -> Model | None:
    """Learn each language's piece probabilities from whole texts; None without texts."""
    names, labels = sorted(set(languages)), np.array(languages)
    keys, longest, columns = _keys(pieces), max(map(len, pieces)), []
    for name in names:
        _, codes, words = letter_words(texts.filter(pa.array(labels == name)))
        chance = np.full(len(keys) + 1, 1 / (len(keys) + 1))
        if words:
            lattice, counts = Lattice(words, keys, longest), np.bincount(codes, minlength=len(words))
            for _ in range(rounds):
                uses = lattice.expected(chance, counts) + 0.01
                chance = np.maximum(uses / uses.sum(), _FLOOR)
        columns.append(chance)
    return Model(names, keys, longest, np.stack(columns, 1)) if names else None


def _predict_rows(model: Model | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = WordValues(model.words, min(200_000, _REMEMBERED // len(model.languages))) if model else None
        for batch in batches:
            offsets, codes, words = letter_words(batch.column("text"))
            none = np.diff(offsets) == 0
            if model:
                known, total = values(words), np.zeros((len(none), len(model.languages)))
                for k in range(0, len(model.languages), _TOGETHER):
                    some = known[:, k:k + _TOGETHER]
                    sums = np.zeros((len(codes) + 1, some.shape[1]))
                    np.cumsum(some[codes], axis=0, out=sums[1:])
                    total[:, k:k + _TOGETHER] = sums[offsets[1:]] - sums[offsets[:-1]]
                chance = np.exp(total - total.max(1, keepdims=True))
                best, score = total.argmax(1), 1 / chance.sum(1)
            else:
                none, best, score = np.ones(len(none), bool), None, np.zeros(len(none))
            names = [UNKNOWN if n else model.languages[best[k]] for k, n in enumerate(none.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(none, 0.0, score))],
                ["doc_id", "lang_pred", "score"])
    return run


def learn(docs: DataFrame, pieces: list[str], modulus: int = 5, remainder: int = 0,
          per_language: int = TRAINING_DOCS) -> Model | None:
    """Train on at most ``per_language`` texts of each non-null ``lang``, none held out."""
    known = docs.select("doc_id", "lang").where("lang is not null and text is not null").where(
        ~held_out(F.col("doc_id"), modulus, remainder))
    chosen = bounded_sample(known, "lang", per_language).distinct()
    sample = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).toArrow()
    return train(sample.column("text").combine_chunks(), sample.column("lang").to_pylist(), pieces)


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language and its posterior probability.

    Texts that are null or have no letter are ``und`` with score 0, as is every text
    without a model. Ties go to the first language name.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _predict_rows(model), "doc_id long, lang_pred string, score double")
