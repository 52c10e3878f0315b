"""Sums over all segmentations against plain enumeration and exact fractions."""

from fractions import Fraction
from math import log

import numpy as np

from faultline.llm.language import Lattice, Model, _keys

PIECES = ["<", "a", "b", "<a", "ab", "ba", "aba", "abab" * 10]  # the last one is longer than a block
KEYS = _keys(PIECES)
LONGEST = max(map(len, PIECES))
CHANCE = np.random.default_rng(2).dirichlet(np.ones(len(PIECES) + 1), 2).T


def chances(column):
    """Piece to probability; None stands for characters outside the vocabulary."""
    return {p: Fraction(CHANCE[np.searchsorted(KEYS, _keys([p])[0]), column]) for p in PIECES} | {None: Fraction(CHANCE[-1, column])}


def segmentations(text):
    if not text:
        yield []
    for n in range(1, len(text) + 1):
        if text[:n] in PIECES or n == 1:
            for rest in segmentations(text[n:]):
                yield [text[:n] if text[:n] in PIECES else None, *rest]


def test_short_words_equal_the_enumeration():
    words = ["ababa", "b", "abcab", "a"]
    got = Model(["x", "y"], KEYS, LONGEST, CHANCE).words(words)
    counts = np.array([3, 1, 2, 5])
    for column in (0, 1):
        chance, uses = chances(column), dict.fromkeys([*PIECES, None], 0)
        for k, word in enumerate(words):
            ways = [(np.prod([chance[p] for p in cut]), cut) for cut in segmentations("<" + word)]
            total = sum(w for w, _ in ways)
            assert abs(got[k, column] - log(total)) < 1e-9
            for way, cut in ways:
                for p in cut:
                    uses[p] += counts[k] * way / total
        found = Lattice(words, KEYS, LONGEST).expected(CHANCE[:, column], counts)
        want = [uses[p] for p in sorted(PIECES, key=lambda p: _keys([p])[0])] + [uses[None]]
        assert np.allclose(found, np.array(want, float))


def test_long_words_are_summed_whole():
    words = ["ab" * 700, "abac" * 31, "ab" * 20, "ab" * 19 + "a", "c" * 400, "a"]
    got = Model(["x", "y"], KEYS, LONGEST, CHANCE).words(words)
    for column in (0, 1):
        chance = chances(column)
        for k, word in enumerate(words):
            text, sums = "<" + word, [Fraction(1)]
            for p in range(1, len(text) + 1):
                last = chance[text[p - 1] if text[p - 1] in PIECES else None]
                sums.append(sums[p - 1] * last + sum(
                    sums[p - n] * chance[text[p - n:p]] for n in range(2, min(p, LONGEST) + 1) if text[p - n:p] in PIECES))
            want = log(sums[-1].numerator) - log(sums[-1].denominator)
            assert abs(got[k, column] - want) < 1e-6
    # Every character of a word is used once, however long it is.
    uses = Lattice(words[:1], KEYS, LONGEST).expected(CHANCE[:, 0], np.array([1]))
    size = [len(p) for p in sorted(PIECES, key=lambda p: _keys([p])[0])] + [1]
    assert abs(uses @ size - len(words[0]) - 1) < 1e-6
