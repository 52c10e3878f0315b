"""Word shingles of whole Arrow batches, hashed with numpy.

Words are maximal runs of bytes other than space and \\x09-\\x0D, with A-Z
lower-cased. A word's hash is a polynomial over its bytes taken from one running
sum over the batch, so no word is ever built as a Python object.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(_LOWER + np.uint64(1))


#: Bytes hashed at once; the working arrays take about forty times as much.
_PIECE = 1 << 20
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        grown = np.full(max(n, _PIECE), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets; null rows are empty."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the word offsets of each row."""
    solid = ~_SPACE[raw]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[1:-1]
    inner = inner[inner < len(raw)]
    begins[inner] = solid[inner]  # a word never runs on into the next row
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | begins[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = np.empty(len(first), np.uint64)
    k = 0
    while k < len(first):
        start = first[k]
        stop = max(k + 1, int(np.searchsorted(last, start + _PIECE)))
        part = raw[start:last[stop - 1] + 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * powers(_BASE, len(part)), out=sums[1:])
        at = first[k:stop] - start
        hashes[k:stop] = mix((sums[last[k:stop] + 1 - start] - sums[at]) * powers(_INVERSE, len(part))[at])
        k = stop
    return hashes, np.searchsorted(first, offsets)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each row's distinct shingles as sorted 64-bit hashes.

    A row with fewer words than ``words`` has its whole word sequence as its one
    shingle; a null row or one without words has none.
    """
    raw, offsets = text_bytes(column)
    hashes, at = word_hashes(raw, offsets)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = mix(rolled + hashes[k:k + len(rolled)] + np.uint64(k + 1))
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= words:
            s = np.sort(rolled[a:b - words + 1])
            keep = np.ones(len(s), bool)
            np.not_equal(s[1:], s[:-1], out=keep[1:])
            out.append(s[keep])
        elif b > a:
            one = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                one = mix(one + hashes[k] + np.uint64(k - a + 101))
            out.append(one)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
