"""Exact top-k search by integer inner product.

Candidates are cut into blocks by descending length. The longest block gives every query
a first k-th score. After that a block is visited only by queries whose length times the
block's greatest length can reach that score (Cauchy-Schwarz). Inside a block vectors are
rotated onto the data's singular directions, so the first coordinates carry most of the
product; what the rest can add is bounded by the lengths that remain. Only pairs that may
still reach the score are multiplied in full, in whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import written

#: Vectors of one block.
BLOCK = 2048


def whole_vectors(rows: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x); equal rows count once.

    Null ids and vectors that are null or hold a null or non-finite component are left out.
    """
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("vec_id is not null").where(F.coalesce(fine, F.lit(False))).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")).distinct()


def _pack(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                vectors = part.column("vector")
                matrix, sizes = np.zeros((len(vectors), width), np.int64), np.diff(vectors.offsets.to_numpy())
                matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
                ids = part.column("vec_id").to_numpy()
                longest = float(np.sqrt((matrix.astype(float) ** 2).sum(1)).max())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ids[0])]), pa.array([longest]), pa.array([ids.astype(np.int64).tobytes()]),
                     pa.array([matrix.tobytes()])], ["block", "longest", "ids", "matrix"])
    return run


def _blocks(rows: DataFrame, width: int, name: str) -> DataFrame:
    """Rows packed by descending length; a block is named after its first vec_id."""
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    sorted_rows = rows.withColumn("length", length).repartitionByRange(F.desc("length")).sortWithinPartitions(
        F.desc("length"), "vec_id")
    return written(sorted_rows.select("vec_id", "vector").mapInArrow(
        _pack(width), "block long, longest double, ids binary, matrix binary"), name)


def _outer(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for m in batch.column("matrix"):
                x = np.frombuffer(m.as_buffer(), np.int64).reshape(-1, width).astype(float)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "v"])
    return run


class _Pair:
    """A block of queries against a block of candidates, rotated and ready to compare."""

    def __init__(self, batch: pa.RecordBatch, row: int, width: int, turn: np.ndarray):
        def numbers(name):
            return np.frombuffer(batch.column(name)[row].as_buffer(), np.int64)

        self.q_ids, self.c_ids = numbers("q_ids"), numbers("ids")
        self.q, self.c = numbers("q_matrix").reshape(-1, width), numbers("matrix").reshape(-1, width)
        self.qf, self.cf = self.q.astype(float), self.c.astype(float)
        first = max(1, width // 4)
        qr, cr = self.qf @ turn, self.cf @ turn
        rest = [np.sqrt((x[:, first:] ** 2).sum(1)) for x in (qr, cr)]
        self.lengths = np.sqrt((self.qf ** 2).sum(1))
        size = np.outer(self.lengths, np.sqrt((self.cf ** 2).sum(1)))
        # The most each pair can score; the last part covers rounding.
        self.reach = qr[:, :first] @ cr[:, :first].T + np.outer(*rest) + 1e-9 * size + 1e-6
        self.small = float(size.max(initial=0)) < 2.0 ** 52  # doubles hold such products exactly

    def best(self, n: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of query n's best candidates among those that can reach ``least``."""
        hit = np.flatnonzero((self.reach[n] >= least) & (self.c_ids != self.q_ids[n]))
        score = (self.cf[hit] @ self.qf[n]).astype(np.int64) if self.small else self.c[hit] @ self.q[n]
        order = np.lexsort((self.c_ids[hit], -score))[:k]
        return self.c_ids[hit[order]], score[order]


def _first_scores(width: int, k: int, turn: np.ndarray):
    """Per query block: each query's k-th score so far, and the least length that can matter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pair = _Pair(batch, row, width, turn)
                found = [pair.best(n, k, -np.inf)[1] for n in range(len(pair.q))]
                least = np.array([float(s[-1]) if len(s) == k else -np.inf for s in found])
                with np.errstate(divide="ignore", invalid="ignore"):
                    needs = np.where(pair.lengths > 0, least / pair.lengths, -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("q_block").slice(row, 1), pa.array([least.tobytes()]),
                     pa.array([float(needs.min()) * (1 - 1e-9) - 1e-9])], ["q_block", "least", "needs"])
    return run


def _search(width: int, k: int, turn: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pair = _Pair(batch, row, width, turn)
                least = np.frombuffer(batch.column("least")[row].as_buffer(), np.float64)
                found = [pair.best(n, k, least[n]) for n in range(len(least))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(pair.q_ids, [len(i) for i, _ in found])),
                     pa.array(np.concatenate([i for i, _ in found])), pa.array(np.concatenate([s for _, s in found]))],
                    ["query_id", "vec_id", "score"])
    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables have vec_id (long) and vector (array of long); a shorter vector is filled
    up with zeros. A candidate with the query's own id is left out. Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id. Queries with fewer than k
    candidates return all of them; without candidates there is no row.
    """
    width = max(1, candidates.unionByName(queries).agg(F.max(F.size("vector"))).first()[0] or 1)
    c = _blocks(candidates, width, "candidate-blocks")
    q = _blocks(queries, width, "query-blocks").select(
        F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"))
    gram = np.zeros(width * width)
    for r in c.mapInArrow(_outer(width), "cell long, v double").groupBy("cell").agg(F.sum("v").alias("v")).collect():
        gram[r["cell"]] = r["v"]
    turn = np.linalg.svd(gram.reshape(width, width))[0]

    top = c.orderBy(F.desc("longest"), "block").limit(1)  # at most BLOCK vectors
    known = written(q.crossJoin(F.broadcast(top)).mapInArrow(
        _first_scores(width, k, turn), "q_block long, least binary, needs double"), "first-scores")
    # Only block names meet here; the vectors follow for the pairs that remain.
    pairs = (known.select("q_block", "needs").join(c.select("block", "longest"), F.col("longest") >= F.col("needs"))
             .select("q_block", "block"))
    found = (pairs.join(known.select("q_block", "least"), "q_block").join(q, "q_block").join(c, "block")
             .mapInArrow(_search(width, k, turn), "query_id long, vec_id long, score long"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
