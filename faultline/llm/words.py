"""Words of Arrow batches, with per-word values computed once for each distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Runs of letters in lower case: each row's offsets, word numbers, distinct words."""
    rows = pc.split_pattern_regex(pc.utf8_lower(texts.fill_null("")), r"[^\p{L}]+")
    offsets = rows.offsets.to_numpy().astype(np.int64)
    coded = rows.flatten().dictionary_encode()
    words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    if "" in words:  # from a text that starts or ends with something else
        real = codes != words.index("")
        offsets = np.r_[0, np.cumsum(real)][offsets - offsets[0]]
        codes = codes[real]
    return offsets - offsets[0], codes, words


class WordValues:
    """A row of numbers per word; remembers up to ``limit`` words between batches."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 200_000):
        self.compute, self.limit, self.slots, self.rows = compute, limit, {}, None

    def __call__(self, words: list[str]) -> np.ndarray:
        if len(self.slots) > self.limit:
            self.slots, self.rows = {}, None
        new = [w for w in words if w not in self.slots]
        if new or self.rows is None:
            values = self.compute(new)
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
            self.rows = values if self.rows is None else np.concatenate([self.rows, values])
        return self.rows[np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))]


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points in one array, and the offsets of the words."""
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return flat, np.r_[0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]
