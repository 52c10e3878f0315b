"""Personal data: fixed patterns, and a skip-chain conditional random field beside them.

Patterns find e-mail addresses, IP addresses, card and phone numbers. They miss what a
longer match has swallowed or what is repeated in another notation. For that, the words
of a document that hold a digit or an @ form a graph: neighbours are linked, and so are
distant words that end in the same characters. What the patterns found is given, and loopy
message passing over the graph labels every other word in its light, so one identifier is
labelled alike wherever it stands. Runs of words with one label become further spans if they satisfy
the kind's own rules of length and checksum and overlap nothing found before.

The field's weights are counted from a bounded sample of documents, labelled by the
patterns applied to single runs of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
#: Documents that the weights are counted from.
TRAINING_DOCS = 2000

_EMAIL_TAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Digits are taken whole (++), which matches the same and stays linear on long numbers.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
_DIGITS = re.compile(r"[0-9]")
#: Words that a number written in several groups consists of, and the digits that it has at most.
_GROUP, _MOST_DIGITS = re.compile(r"[+(]*[0-9][().0-9-]*"), 19
#: Share of words that may be personal data in a notation unknown to the patterns, which label the training texts.
_OVERLOOKED = 0.1


def luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def valid(kind: int, text: str) -> bool:
    """A kind's rules beyond its pattern."""
    if kind == 0:
        return True
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in text.split("."))
    digits = "".join(_DIGITS.findall(text))
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses, found from their @ so that plain prose costs nothing."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        tail = _EMAIL_TAIL.match(text, at) if start < at else None
        if tail:
            yield start, tail.end()
            free = tail.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all valid pattern matches, ordered by start, then kind."""
    found = [(a, b, 0) for a, b in emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if valid(kind, m.group())]
    return sorted(found, key=lambda s: (s[0], s[2]))


_FULL = [re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(?:\.[0-9]+){3}"),
         _CARD, re.compile(r"[+(]?[0-9][\x20().0-9-]+[0-9]")]
_EDGE = "\"'`.,;:!?<>[]{}"


@dataclass
class Words:
    """The words of a text that hold a digit or an @, without outer punctuation."""

    text: str
    spans: list[tuple[int, int]]

    @classmethod
    def of(cls, text: str) -> Words:
        spans = []
        for m in _WORD.finditer(text):
            word = m.group()
            start = m.start() + len(word) - len(word.lstrip(_EDGE))
            end = m.start() + len(word.rstrip(_EDGE))
            if end > start:
                spans.append((start, end))
        return cls(text, spans)

    def adjacent(self, k: int) -> bool:
        """Only white space stands between words k and k + 1."""
        return self.spans[k + 1][0] - self.spans[k][1] <= 3 and \
            not self.text[self.spans[k][1]:self.spans[k + 1][0]].strip()

    def run(self, a: int, b: int) -> str:
        return self.text[self.spans[a][0]:self.spans[b][1]]

    def shape(self, k: int) -> tuple:
        """What a word looks like: the field's observation."""
        word = self.text[slice(*self.spans[k])]
        digits = len(_DIGITS.findall(word))
        return (min(digits, 20), word.count(".") if digits else 0, "@" in word, word[0] in "+(",
                any(c.isalpha() for c in word), digits > 13 and luhn("".join(_DIGITS.findall(word))))

    def links(self) -> list[tuple[int, int, int]]:
        """(word, word, 0 for neighbours or 1 for distant words alike)."""
        out = [(k, k + 1, 0) for k in range(len(self.spans) - 1) if self.adjacent(k)]
        last: dict[str, int] = {}
        for k, (a, b) in enumerate(self.spans):
            tail = "".join(c for c in self.text[a:b].lower() if c.isalnum())[-7:]
            # Shorter words, such as groups of a card number, must be alike as a whole; one or two digits say nothing.
            if len(tail) == 7 or len(_DIGITS.findall(tail)) > 2:
                if tail in last:
                    out.append((last[tail], k, 1))  # the next one alike; the chain of them joins all
                last[tail] = k
        return out


def run_labels(words: Words) -> np.ndarray:
    """Label of each word (0: none, else 1 + kind) by patterns on the shortest fitting run."""
    labels = np.zeros(len(words.spans), np.int64)
    for a in range(len(labels)):
        digits = 0
        for b in range(a, len(labels)):
            word = words.run(b, b)
            digits += len(_DIGITS.findall(word))
            if labels[a] or b > a and (digits > _MOST_DIGITS or not words.adjacent(b - 1) or not _GROUP.fullmatch(word)):
                break
            run = words.run(a, b)
            for kind in range(4):
                if _FULL[kind].fullmatch(run) and valid(kind, run) and (kind != 3 or run[0] == "+"):
                    labels[a:b + 1] = kind + 1
                    break
    return labels


@dataclass
class Field:
    """Log potentials: of labels given a shape, and of label pairs per kind of link."""

    shapes: dict[tuple, np.ndarray]
    pairs: np.ndarray

    def beliefs(self, words: Words, given: np.ndarray, rounds: int = 8) -> np.ndarray:
        """Label probabilities of every word after loopy message passing; ``given`` has the known labels, else 0."""
        unknown = np.log([0.96, 0.01, 0.01, 0.01, 0.01])
        own = np.array([self.shapes.get(words.shape(k), unknown) for k in range(len(words.spans))])
        own[given > 0] = -20 * (np.arange(5) != given[given > 0, None])
        # A known span is complete, so it says nothing about the words next to it.
        links = [(a, b, kind) for a, b, kind in words.links() if kind or not (given[a] or given[b])]
        if links:
            a, b, kind = np.array(links).T
            source, target = np.r_[a, b], np.r_[b, a]
            pair = np.concatenate([self.pairs[kind], self.pairs[kind].transpose(0, 2, 1)])
            back = np.r_[np.arange(len(a)) + len(a), np.arange(len(a))]
            message = np.zeros((len(source), 5))
            for _ in range(rounds):
                total = own.copy()
                np.add.at(total, target, message)
                new = np.logaddexp.reduce((total[source] - message[back])[:, :, None] + pair, axis=1)
                message = 0.5 * (message + new - new.max(1, keepdims=True))
            np.add.at(own, target, message)
        own = np.exp(own - own.max(1, keepdims=True))
        return own / own.sum(1, keepdims=True)


def train(texts: list[str]) -> Field:
    """Count the potentials over whole texts."""
    shapes: dict[tuple, np.ndarray] = {}
    pairs = np.full((2, 5, 5), 0.1) + np.eye(5) * 2
    for text in texts:
        words = Words.of(text)
        labels = run_labels(words)
        for k, label in enumerate(labels):
            shapes.setdefault(words.shape(k), np.full(5, 0.02))[label] += 1
        for a, b, kind in words.links():
            pairs[kind, labels[a], labels[b]] += 1
            pairs[kind, labels[b], labels[a]] += 1
    # A link speaks for how much likelier two labels meet than by chance.
    share = pairs.sum(2, keepdims=True) / pairs.sum((1, 2), keepdims=True)
    lift = np.log(pairs / pairs.sum((1, 2), keepdims=True) / (share * share.transpose(0, 2, 1)))
    return Field({s: np.log((1 - _OVERLOOKED) * n / n.sum() + _OVERLOOKED / 5) for s, n in shapes.items()}, np.clip(lift, -4, 4))


def more_spans(text: str, found: list[tuple[int, int, int]], field: Field) -> list[tuple[int, int, int]]:
    """Spans that the field adds to those of the patterns."""
    words = Words.of(text)
    spans = np.array(words.spans).reshape(-1, 2)
    given = np.zeros(len(spans), np.int64)
    for a, b, kind in found:
        given[(spans[:, 0] < b) & (spans[:, 1] > a)] = kind + 1
    if given.all():
        return []
    labels = np.where(given, 0, field.beliefs(words, given).argmax(1))
    out, k = [], 0
    while k < len(labels):
        end = k
        if labels[k]:
            kind = int(labels[k]) - 1
            while end + 1 < len(labels) and labels[end + 1] == labels[k] and words.adjacent(end) and not (
                    _FULL[kind].fullmatch(words.run(k, end)) and valid(kind, words.run(k, end))):
                end += 1
            if _FULL[kind].fullmatch(words.run(k, end)) and valid(kind, words.run(k, end)):
                out.append((int(spans[k, 0]), int(spans[end, 1]), kind))
            else:
                end = k
        k = end + 1
    return out


def _span_rows(field: Field):
    schema = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                                 ("by_pattern", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                found = pattern_spans(text)
                marked = [(*s, True) for s in found] + [(*s, False) for s in more_spans(text, found, field)]
                rows.append([{"start": a, "end": b, "kind": KINDS[k], "by_pattern": p}
                             for a, b, k, p in sorted(marked, key=lambda s: (s[0], s[2]))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, schema)], ["doc_id", "spans"])
    return run


def learn(docs: DataFrame, count: int = TRAINING_DOCS) -> Field:
    """Weights from at most ``count`` documents with a digit or an @, chosen by a hash of the id."""
    chosen = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(count).distinct()
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    return train(sample.select("text").toArrow().column("text").to_pylist())


def find_spans(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, spans): personal data of every whole text, ordered by start, then kind.

    A span has start and end (code points, end exclusive), kind, and by_pattern: false if
    the field added it. A null text has none. One row per input row.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _span_rows(field), "doc_id long, spans array<struct<start:int,end:int,kind:string,by_pattern:boolean>>")
