"""Exact Jaccard self-join of documents on word shingles, with its components.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of
distinct word shingles. The join runs in these steps:

1. Documents with equal sets form one class; everything below works on classes.
2. Each set is dealt by shingle hash into blocks, ``spare`` + 1 more than the most
   shingles in which two linked sets of that size can differ, so linked sets agree in
   more than ``spare`` whole blocks. Each set leaves out its ``spare`` weakest blocks:
   those with the fewest shingles that aren't common in the corpus. The strongest block
   in which two sets agree is then listed for both, and an index list per (block
   position, block content) meets every pair that can link. Frequent passages and empty
   blocks are the weak ones, so they seldom bring unrelated sets together. Which
   shingles count as common only changes the work, never the result.
3. Sets that lists connect form families. A family is compared exactly inside one
   task through an inverted index whose lists are ordered by set size, so the parts
   outside the size bound are skipped. The overlaps of a set that is much like an
   already answered one are derived from that answer: only the lists of the shingles
   in which the two differ are read.
4. Families above a size bound are split into blocks, and pairs of blocks are
   compared in tasks of their own.

Only spanning links leave a task, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import free_name, parted, written, written_alone
from .components import connected_components
from .shingles import mix, shingle_sets

#: Ratio between the sizes at which the number of blocks changes.
_STEP = 1.3
#: A shingle is common if one in this many sets has it. At most this many times the mean
#: set size can be common, whatever the number of documents.
COMMON = 2000
#: Shingles that one task compares at once (8 bytes each).
GROUP_SHINGLES = 4_000_000
#: Sets to compare that are sent to every executor (about 150 bytes each); above it they are shuffled.
_FEW_SETS = 300_000
#: Sets that a task remembers, so that it lists copies once (about 60 bytes each).
_SEEN_SETS = 200_000


def most_different(total: int, percent: int) -> int:
    """Most shingles in which two linked sets of together ``total`` shingles differ."""
    return (100 - percent) * total // (100 + percent)


def _classes(size: int, percent: int) -> range:
    """Size classes under which a set is listed; linked sets share one."""
    top = size * 100 // percent
    return range(int(math.log(size, _STEP) + 1e-9), int(math.log(top, _STEP) + 1e-9) + 1)


def block_signatures(tokens: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """One 64-bit value for each (size class, block position, block content) to list.

    ``tokens`` and ``common`` are sorted and distinct.
    """
    n = len(tokens)
    if most_different(2 * n + n * (100 - percent) // percent, percent) == 0:
        return np.zeros(0, np.uint64)  # only equal sets can link at this size
    sums, rare = np.zeros(n + 1, np.uint64), np.zeros(n + 1, np.int64)
    np.cumsum(mix(tokens), out=sums[1:])
    if len(common):
        np.cumsum(common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] != tokens, out=rare[1:])
    out = []
    for c in _classes(n, percent):
        listed = most_different(2 * math.ceil(_STEP ** (c + 1)), percent) + 1
        blocks = listed + 1 + listed // 4
        block = (tokens >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        at = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))  # each block is one run
        content = sums[at[1:]] - sums[at[:-1]]
        signs = mix(content + mix(np.arange(blocks, dtype=np.uint64) + np.uint64(c << 40)))
        strength = np.minimum(rare[at[1:]] - rare[at[:-1]], 255) << 8 | np.minimum(np.diff(at), 255)
        out.append(signs[np.lexsort((signs, strength))[blocks - listed:]])
    return np.concatenate(out)


def _set_kind(tokens: np.ndarray) -> int:
    """64-bit value that equal sets share."""
    return int(mix(np.add.reduce(mix(tokens), keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def _frequent_rows(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_set_kind(s): s for s in shingle_sets(batch.column("text"), words) if len(s)}
            tokens, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]), return_counts=True)
            often = counts >= max(3, len(sets) // COMMON)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *tokens[often].view(np.int64)], pa.int64()),
                 pa.array([len(sets), *counts[often]], pa.int64())], ["shingle", "sets"])
    return run


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Sorted shingles that about one in ``COMMON`` distinct sets or more have.

    Counts leave out batches in which a shingle is rare, so some shingles near the bound
    are missed.
    """
    counts = written(docs.select("text").mapInArrow(_frequent_rows(words), "shingle long, sets long")
                     .groupBy("shingle").agg(F.sum("sets").alias("sets")), "common-shingles")
    total = counts.where("shingle is null").agg(F.max("sets")).first()[0] or 0
    found = counts.where(F.col("shingle").isNotNull() & (F.col("sets") * COMMON >= total)).select("shingle").toArrow()
    return np.sort(found.column(0).to_numpy().astype(np.int64).view(np.uint64))


def _set_rows(words: int, percent: int, common: np.ndarray):
    """Size, kind and signatures of each set; of equal sets in one task only the first has signatures."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in batches:
            sets = shingle_sets(batch.column("text"), words)
            kinds = [_set_kind(s) if len(s) else None for s in sets]
            if len(seen) > _SEEN_SETS:
                seen = {None}
            signs = []
            for s, kind in zip(sets, kinds):
                signs.append(np.zeros(0, np.uint64) if kind in seen else block_signatures(s, percent, common))
                seen.add(kind)
            ends = np.cumsum([0, *map(len, signs)]).astype(np.int32)
            flat = np.concatenate(signs).view(np.int64) if signs else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(list(map(len, sets)), pa.int64()),
                 pa.array(kinds, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["doc_id", "text_hash", "n_shingles", "kind", "signatures"])
    return run


def _token_rows(words: int, names: list[str]):
    """The rows whose text has the set that their ``kind`` names, with its tokens in place of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s if len(s) and _set_kind(s) == k else None
                    for s, k in zip(shingle_sets(batch.column("text"), words), batch.column("kind").to_pylist())]
            rows = pa.array([s is not None for s in sets], pa.bool_())
            tokens = pa.array([s.tobytes() for s in sets if s is not None], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.filter(rows).columns[1:], tokens], names)
    return run


class _Index:
    """Inverted index over sets ordered by size; lists hold set numbers in that order."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = len(sets)
        self.sizes = np.array([len(s) for s in sets], np.int64)
        owner = np.repeat(np.arange(self.n), self.sizes)
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        flat, self.owner = flat[order], owner[order]
        self.start = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
        self.tokens = flat[self.start]
        self.stop = np.r_[self.start[1:], len(flat)]

    def within(self, size: int, percent: int) -> tuple[int, int]:
        """Range of set numbers whose sizes allow a link with a set of ``size``."""
        return (int(np.searchsorted(self.sizes, -(-size * percent // 100))),
                int(np.searchsorted(self.sizes, size * 100 // percent, "right")))

    def overlaps(self, tokens: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of ``tokens`` each set has; list parts outside low..high are skipped."""
        at = np.searchsorted(self.tokens, tokens)
        at = at[(at < len(self.tokens)) & (self.tokens[np.minimum(at, len(self.tokens) - 1)] == tokens)]
        start, stop = self.start[at], self.stop[at]
        count = stop - start
        total = int(count.sum())
        if not total:
            return np.zeros(self.n, np.int64)
        where = np.arange(total) + np.repeat(start - np.r_[0, np.cumsum(count)[:-1]], count)
        found = self.owner[where]
        if low > 0 or high < self.n:
            found = found[(found >= low) & (found < high)]
        return np.bincount(found, minlength=self.n)


def link_sets(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> Iterator[np.ndarray]:
    """For each set of ``left``, which sets of ``right`` (default: of ``left``) link with it.

    Both lists are ordered by size. Yields index arrays in the order of ``left``;
    a set's link with itself is left out.
    """
    index = _Index(left if right is None else right)
    answered: list[tuple[np.ndarray, np.ndarray, int, int]] = []
    for k, s in enumerate(left):
        low, high = index.within(len(s), percent)
        best = None
        for leader, counts, a, b in reversed(answered):
            if a <= low and b >= high:
                gone, new = _differences(leader, s)
                if len(gone) + len(new) < len(s) // 2:
                    best = counts, gone, new
                    break
        if best is not None:
            counts, gone, new = best
            counts = counts - index.overlaps(gone, low, high) + index.overlaps(new, low, high)
        else:
            # Answer for a wider range of sizes, so that sets like this one can derive theirs.
            a, b = index.within(len(s), max(1, percent * percent // 100))
            counts = index.overlaps(s, a, b)
            answered = [*answered[-3:], (s, counts, a, b)]
        span = counts[low:high]
        union = len(s) + index.sizes[low:high] - span
        linked = np.flatnonzero(100 * span >= percent * union) + low
        yield linked[linked != k] if right is None else linked


def _differences(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles only in ``a`` and only in ``b``; both sorted and distinct."""
    at = np.searchsorted(a, b)
    both = a[np.minimum(at, len(a) - 1)] == b
    only = np.ones(len(a), bool)
    only[at[both]] = False
    return a[only], b[~both]


def _compare(percent: int):
    def run(group: pa.Table) -> pa.Table:
        family = group.column("family").to_numpy()
        kind = group.column("kind").to_numpy()
        block = group.column("block").to_numpy()
        first, second = group.column("first")[0].as_py(), group.column("second")[0].as_py()
        weight = group.column("copies").to_numpy()
        size = group.column("n_shingles").to_numpy()
        tokens = group.column("tokens").combine_chunks()
        order = np.lexsort((kind, size, family))
        # A repeated row would repeat its set.
        order = order[np.r_[True, (np.diff(kind[order]) != 0) | (np.diff(family[order]) != 0)]]
        cuts = np.flatnonzero(np.diff(family[order])) + 1
        nodes, roots, links = [], [], []
        for rows in np.split(order, cuts):
            one = rows if first == second else rows[block[rows] == first]
            other = None if first == second else rows[block[rows] == second]
            if not len(one) or other is not None and not len(other):
                continue

            def load(r):
                return [np.frombuffer(tokens[int(i)].as_buffer(), np.uint64) for i in r]
            sides = one if other is None else np.concatenate([one, other])
            root, total = np.arange(len(sides)), np.zeros(len(sides), np.int64)
            for k, linked in enumerate(link_sets(load(one), None if other is None else load(other), percent)):
                if not len(linked):
                    continue
                at = linked + (0 if other is None else len(one))
                total[k] += weight[sides[at]].sum()
                if other is not None:
                    total[at] += weight[sides[k]]
                met = np.unique(np.r_[root[at], root[k]])
                if len(met) > 1:
                    root[np.isin(root, met[1:])] = met[0]
            hit = np.flatnonzero(total)
            nodes.append(kind[sides[hit]])
            roots.append(kind[sides[root[hit]]])
            links.append(total[hit])
        none = np.zeros(0, np.int64)
        return pa.table({"kind": np.concatenate([none, *nodes]), "linked": np.concatenate([none, *roots]),
                         "links": np.concatenate([none, *links])})
    return run


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Shingle-set size, number of links and component of every document.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    one row per input row: doc_id, text_hash (64-bit hash of the text), n_shingles,
    n_links (other rows whose set links with this one) and component_id, the smallest
    doc_id that links reach, the row's own included.

    A null or blank text has no shingles and links with nothing. Repeated rows link with
    each other. Rows with a null id take part; their component has a null id only if no
    member has one. An empty table gives an empty result.
    """
    return _components(docs, words, percent).drop("component")


def _components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The columns of ``jaccard_components`` and ``component``, a key of its own for each component.

    ``component`` is null for rows without shingles. Unlike component_id it never joins
    components whose members have no id or share one.
    """
    rows = written(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _set_rows(words, percent, common_shingles(docs, words)),
        "doc_id long, text_hash long, n_shingles long, kind long, signatures array<long>"), "shingle-sets")
    kinds = written(rows.where("kind is not null").groupBy("kind").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.max("n_shingles").alias("n_shingles")),
        "shingle-kinds")

    same_block = Window.partitionBy("signature").orderBy("kind")
    # Straight from the rows: grouping them by kind first would shuffle all signatures once more.
    near = (rows.select("kind", F.explode("signatures").alias("signature"))
            .select("kind", F.first("kind").over(same_block.rowsBetween(Window.unboundedPreceding, 0)).alias("with"))
            .where("kind <> with"))
    families = connected_components(near.select(F.col("kind").alias("a"), F.col("with").alias("b")))
    members = written(families.select(F.col("node").alias("kind"), F.col("component").alias("family"))
                      .join(kinds, "kind"), "families")

    sizes = members.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    tasks = max(1, math.ceil((sizes.agg(F.sum("total")).first()[0] or 0) / GROUP_SHINGLES))
    split = F.ceil(F.col("total") / GROUP_SHINGLES * 2)
    placed = (members.join(sizes.withColumn("parts", F.when(F.col("total") > GROUP_SHINGLES, split).otherwise(1)),
                           "family")
              .withColumn("block", F.pmod(F.xxhash64("kind"), F.col("parts")).cast("int")))
    # A split family meets in pairs of blocks; each small one goes whole to one of the tasks.
    pairs = F.transform(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int")), lambda o: F.struct(
        F.least("block", o).alias("first"), F.greatest("block", o).alias("second")))
    placed = written(placed.select(
        "least_id", "kind", "family", "copies", "n_shingles", "block", pairs.alias("pairs"),
        F.when(F.col("parts") > 1, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(tasks * 4)))
        .alias("task"), (F.col("parts") > 1).alias("large")), "family-places")
    texts = docs.select("doc_id", "text")
    if placed.count() <= _FEW_SETS:
        placed = F.broadcast(placed)
    else:
        texts = parted(texts, F.xxhash64(texts["doc_id"]), placed, F.xxhash64("least_id"))[1]
    # Each set is built from one text that has it: of the rows with its smallest id, those of its kind.
    texts = texts.join(placed, F.col("doc_id").eqNullSafe(F.col("least_id"))) \
        .drop("doc_id", "least_id")
    schema = T.StructType([*texts.schema.fields[1:], T.StructField("tokens", T.BinaryType())])
    sets = texts.mapInArrow(_token_rows(words, schema.names), schema)
    found = written(sets.select("*", F.inline("pairs")).drop("pairs").groupBy("large", "task", "first", "second")
                    .applyInArrow(_compare(percent), "kind long, linked long, links long"), "set-links")

    joined = connected_components(found.select(F.col("kind").alias("a"), F.col("linked").alias("b")))
    linked = kinds.join(joined.withColumnRenamed("node", "kind"), "kind", "left") \
        .withColumn("component", F.coalesce("component", "kind"))
    least = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    counts = found.groupBy("kind").agg(F.sum("links").alias("links"))
    answers = (linked.join(least, "component").join(counts, "kind", "left")
               .select("kind", "component", "component_id",
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return rows.drop("signatures").join(answers, "kind", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("kind").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "component")


def _marks(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, text_hash, rows, stays) of the documents that have copies; one of each group stays."""
    found = written(_components(docs, words, percent).where("n_links > 0"), "near-copies")
    keep = found.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept"))
    return (found.groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("rows")).alias("m")
            .join(keep.alias("k"), F.col("m.component") == F.col("k.component"))
            .select("m.doc_id", "m.text_hash", "rows",
                    F.col("kept").eqNullSafe(F.struct("m.doc_id", "m.text_hash")).alias("stays")))


def keep_one_per_component(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each linked group the smallest doc_id stays.

    Of rows equal in id and text one stays; rows without words all stay. Columns and
    their order are those of ``docs``.
    """
    marked = written_alone(lambda: _marks(docs, words, percent), "near-copy-marks").where("not stays or rows > 1")
    key = F.xxhash64("text")
    single, others = parted(docs, F.xxhash64(docs["doc_id"], F.xxhash64(docs["text"])),
                            marked, F.xxhash64("doc_id", "text_hash"))

    def matching(rows: DataFrame, marks: DataFrame, how: str) -> DataFrame:
        m = marks.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        return rows.join(m, rows["doc_id"].eqNullSafe(m["_id"]) & (key == m["_hash"]), how)

    out = single.unionByName(matching(others, marked, "left_anti"))
    repeated = marked.where("stays")
    if not repeated.isEmpty():
        name = free_name(docs, "text_hash")
        once = matching(others, repeated, "left_semi").withColumn(name, key).dropDuplicates(["doc_id", name])
        out = out.unionByName(once.select(docs.columns))
    return out
