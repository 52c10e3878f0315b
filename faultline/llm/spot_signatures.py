"""Fingerprints of documents from the words around common ones.

Common words such as "the" or "de" are spread over running text, but not over menus and
lists. Each of them is an anchor: the chain of the next content words is one spot
signature. A document's fingerprint is the set of its signatures, which changes little when
parts of the text are added, cut or moved.

Fingerprints are compared by Jaccard similarity. Sets whose lengths differ too much can't be
alike, so pairs are first parted by set length, and only the others are intersected.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shingles import mix, text_bytes, word_hashes

#: Common words of English, German, French and Spanish.
ANCHORS = ("the of and to a in is that for it on was with be as this at by are from "
           "der die und zu den von das mit sich für auf des im nicht ist dem eine ein als "
           "de et la le les en un du une que est pour au dans qui par pas sur avec "
           "el los se y del por las con una no para lo es su al").split()
#: Content words in a signature.
CHAIN = 3
#: Fingerprints that are less alike than this count as having nothing in common.
LEAST = 0.05


def _signatures(texts: pa.Array, anchors: np.ndarray, chain: int) -> np.ndarray:
    """Row number (upper half) and signature (lower half) of all distinct signatures, ascending."""
    hashes, at = word_hashes(*text_bytes(texts))
    rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
    anchor = np.isin(hashes, anchors)
    content, owner = hashes[~anchor], rows[~anchor]
    first = np.cumsum(~anchor)[anchor]  # number of the first content word after each anchor
    row = rows[anchor]
    last = first + chain - 1
    whole = last < len(content)
    whole[whole] = owner[last[whole]] == row[whole]
    first, row = first[whole], row[whole]
    spots = np.zeros(len(first), np.uint64)
    for k in range(chain):
        spots = mix(spots + content[first + k] + np.uint64(k + 1))
    # In a text without a whole chain, each word is a signature.
    alone = ~np.isin(rows, row)
    spots, row = np.concatenate([spots, mix(hashes[alone])]), np.concatenate([row, rows[alone]])
    return np.unique(row.astype(np.uint64) << np.uint64(32) | spots >> np.uint64(32))


def fingerprints(docs: DataFrame, columns: dict[str, str], anchors: list[str] = ANCHORS, chain: int = CHAIN) -> DataFrame:
    """``docs`` with a fingerprint of each text column in ``columns`` (text column: name of the new one).

    The text column itself is dropped. A fingerprint is the base64 text of the sorted 32-bit
    signatures. Equal texts have equal ones. Null texts and those without words have an empty
    one; in a text without an anchor before ``chain`` content words, each word is a signature.
    An empty table gives no rows.
    """
    common = word_hashes(*text_bytes(pa.array(anchors)))[0]
    names = docs.columns
    schema = T.StructType([T.StructField(columns[f.name], T.StringType()) if f.name in columns else f for f in docs.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for name, column in zip(names, batch.columns):
                if name in columns:
                    found = _signatures(column, common, chain)
                    ends = np.searchsorted(found, np.arange(1, len(column) + 1).astype(np.uint64) << np.uint64(32))
                    spots = np.split(found.astype("<u4"), ends[:-1]) if len(column) else []
                    column = pa.array([base64.b64encode(s.tobytes()).decode() for s in spots], pa.string())
                out.append(column)
            yield pa.RecordBatch.from_arrays(out, schema.names)
    return docs.mapInArrow(run, schema)


def likeness(a: Column | str, b: Column | str, least: float = LEAST) -> Column:
    """Jaccard similarity of two fingerprints, from 0 to 1; 0 where it is below ``least``.

    Two empty fingerprints are equal (1); a null one counts as empty.
    """
    def sets(texts: pd.Series) -> tuple[list[np.ndarray], np.ndarray]:
        found = [np.frombuffer(base64.b64decode(t or ""), "<u4") for t in texts]
        return found, np.fromiter(map(len, found), np.int64, len(found))

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        (a, n), (b, m) = sets(left), sets(right)
        result = np.where(n + m == 0, 1.0, 0.0)
        # The smaller set's share of the larger bounds the similarity.
        for k in np.flatnonzero((np.minimum(n, m) >= least * np.maximum(n, m)) & (n + m > 0)):
            both = len(np.intersect1d(a[k], b[k], assume_unique=True))
            result[k] = both / (n[k] + m[k] - both)
        return pd.Series(np.where(result < least, 0.0, result))
    return compare(a, b)
