"""A manifest that proves every row of a dataset: hash trees over its documents.

Each language's documents, in ascending ``doc_id`` order, are the leaves of a tree in
which every run of 8 consecutive nodes is hashed into one. The languages' top digests are
the leaves of one more tree, whose top is the digest of the whole dataset. With a leaf and
the digests beside its path, anyone can recompute that digest without other documents.

Trees are built level by level. A window over each block of a level gives every node the
digests before and after it in its run (lag and lead at fixed offsets), and the first node
of a run hashes the run into its parent. A language may hold most documents: places in a
tree come from range partitions and their counts, so no tree is sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import written

FANOUT = 8
#: Nodes of a level that one window covers: whole runs only.
BLOCK = FANOUT ** 3
#: Columns that a leaf covers.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(columns: dict[str, Column] | None = None) -> Column:
    """Digest of a row's ``COLUMNS``; ``columns`` replaces some of them by other expressions.

    Each value counts as its UTF-8 byte count, a colon and its text, or as ``-`` if null.
    """
    texts = [(columns or {}).get(c, F.col(c)).cast("string") for c in COLUMNS]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its ``tree`` by (``rank``, ``digest``), and the tree's ``size``."""
    pieces = written(
        leaves.repartitionByRange("tree", "rank").sortWithinPartitions("tree", "rank", "digest")
        .select("*", F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("row")), "leaves")
    counts = pieces.groupBy("tree", "piece").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.select("tree", "piece", (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"),
                           F.sum("n").over(tree).alias("size"))
    return pieces.join(counts, ["tree", "piece"]).withColumn("place", F.col("row") + F.col("shift")) \
        .drop("piece", "row", "shift", "rank")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the joined digests ``left`` and ``right`` of each node in its run."""
    level = Window.partitionBy("tree", F.expr(f"place div {BLOCK}")).orderBy("place")
    slot = F.col("place") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("place") + slot)
    before = [F.when(slot >= k, F.lag("digest", k).over(level)) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(level)) for k in range(1, FANOUT)]
    return nodes.select("*", F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))


def _parents(nodes: DataFrame) -> DataFrame:
    firsts = nodes.where((F.col("size") > 1) & (F.col("place") % FANOUT == 0))
    return firsts.select("tree", F.expr(f"place div {FANOUT}").alias("place"),
                         F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"),
                         digest(F.col("digest"), F.col("right")).alias("digest"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ``leaves``, the leaves first."""
    levels = [written(_with_siblings(_numbered(leaves)), "tree-level")]
    size = levels[0].agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(written(_with_siblings(_parents(levels[-1])), "tree-level"))
        size = -(-size // FANOUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [level.where("size = 1").select("tree", F.col("digest").alias("top")) for level in levels])


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their ``path`` to the root, and ``subroot`` and ``root`` from ``tops``.

    ``tops`` has these three columns for the top node of each ``tree``.
    """
    above = None
    for level in reversed(levels):
        nodes = level.where("size = 1").join(tops, "tree")
        if above is not None:
            step = F.array(F.struct("left", "right"))
            parents = above.select("tree", F.col("place").alias("run"), "path", "subroot", "root")
            below = (level.where("size > 1").withColumn("run", F.expr(f"place div {FANOUT}"))
                     .join(parents, ["tree", "run"]).drop("run").withColumn("path", F.concat(step, "path")))
            nodes = nodes.unionByName(below)
        above = nodes
    return above


def manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every document's proof: doc_id, leaf, path, subroot, root and the columns of ``keep`` in ``kept``.

    ``path`` lists, from the leaf up, the joined digests left and right of the node on each
    level; ``subroot`` is the top digest of the document's language and ``root`` that of the
    dataset. Nulls count in a leaf and as a language of their own, and a null doc_id comes
    first. Rows with one doc_id are leaves of their own, ordered by digest. Other columns
    play no part. An empty table gives no rows.
    """
    # The prefix keeps a null language apart from an empty one, and in front of all others.
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").alias("rank"),
                         leaf_digest().alias("digest"), "doc_id", F.struct(F.lit(None).alias("_"), *keep).alias("kept"))
    levels = _levels(written(leaves, "leaf-digests"))
    languages = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("rank"),
                                     F.col("top").alias("digest"), F.col("tree").alias("language"))
    upper = _levels(languages)
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    roots = _tops(upper).select("tree", no_path.alias("path"), F.col("top").alias("subroot"), F.col("top").alias("root"))
    tops = written(_paths(upper, roots).select(F.col("language").alias("tree"), "path", F.col("digest").alias("subroot"),
                                               "root"), "subroots")
    return _paths(levels, tops).select("doc_id", F.col("digest").alias("leaf"), "path", "subroot", "root",
                                       F.col("kept").dropFields("_").alias("kept") if keep else F.lit(None).alias("kept"))


def folded_root(leaf: Column, path: Column) -> Column:
    """The dataset's digest as it follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def path_digest(path: Column) -> Column:
    """Digest of all digests of a path in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
