"""Mix document sources to target weights by cutting hash-ordered prefix sums.

Every document gets a repeatable random key. Within its source, documents are taken
in key order until the source's budget of words is used up; a budget above the
source's size repeats the source. Prefix sums are distributed: the keys are cut into
equal ranges, one small table holds the words before each range, and only the rows of
one range of one source are ever sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import free_name, written

#: Words of a text: runs of anything but space and \\x09-\\x0D.
WORD = r"[^\x20\x09-\x0D]+"
#: log2 of the number of key ranges per source.
_RANGE_BITS = 10
#: One row per source is sent to every executor up to this many sources.
_FEW_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """(source, source_size, target): words to take from each source.

    ``sizes`` has one row per source: source, source_size. Sources in code-point order,
    null last, take the ``weights`` in turn and share ``share`` times all words. No
    target exceeds ``max_epochs`` times its source; what is cut off goes to the others
    by weight. With sources ordered by the level at which they fill up, the common
    level is the highest that remains after the full ones are paid.
    """
    turn = F.array(*[F.lit(float(w)) for w in weights])
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    rows = (sizes.withColumn("weight", F.get(turn, (F.row_number().over(named) - 1) % len(weights)))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))))
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (rows.withColumn("level", (F.col("budget") - before) / left)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target")))


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
             max_epochs: int = 2, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns one row per input row: doc_id, source, size (words of the text; 0 if null),
    source_size, target (words to take from its source), taken (words taken, repeats
    counted) and copies (how often the document appears). The taken words of a source
    add up to its rounded target, so one document per source may be taken in part.
    Reruns agree; rows equal in id and size may trade places. A null source is a source
    of its own. An empty table gives an empty result.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key(seed).alias("key"))
                    .withColumn("range", F.shiftright("key", 64 - _RANGE_BITS)), "mix-sizes")
    ranges = written(sized.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, max_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    t = targets.alias("t")
    offsets = offsets.alias("o").join(t, F.col("o.source").eqNullSafe(F.col("t.source"))).select(
        F.col("o.source").alias("source"), "range", "offset", "source_size", "target")
    rows = sized.alias("d").join(
        offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.range") == F.col("o.range"))
    ).select("doc_id", "d.source", "size", "key", "d.range", "offset", "source_size", "target")
    inside = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size")).otherwise(0)
    return (rows.withColumn("before", F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .withColumn("whole", whole)
            .withColumn("part", F.greatest(F.lit(0), F.least(
                F.col("size"), budget - F.col("whole") * F.col("source_size") - F.col("before"))))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") * F.col("size") + F.col("part")).alias("taken"),
                    (F.col("whole") + (F.col("part") > 0).cast("long")).alias("copies"), "key"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  max_epochs: int = 2, seed: int = 0) -> DataFrame:
    """The documents of the mix, each repeated as often as the mix takes it.

    Documents stay whole: the one in which a source's budget ends is taken whole, so a
    source exceeds its target by less than that document. Columns are those of ``docs``.
    Blank documents have no words to budget and stay once.
    """
    plan = mix_plan(docs, weights, share, max_epochs, seed).where("size > 0")
    cut = F.struct("key", "doc_id")
    cuts = written(plan.groupBy("source").agg(
        F.min(F.expr("cast(round(target) as long) div source_size")).alias("whole"),
        F.max(F.when(F.col("copies") > F.expr("cast(round(target) as long) div source_size"), cut)).alias("cut")),
        "mix-cuts")
    few = cuts.count() <= _FEW_SOURCES
    name = free_name(docs, "copies")
    c = cuts.alias("c")
    copies = F.when(~F.coalesce(docs["text"].rlike(WORD), F.lit(False)), 1).otherwise(
        F.col("c.whole") + F.coalesce(F.struct(F.xxhash64(docs["doc_id"], F.lit(seed)).alias("key"),
                                               docs["doc_id"].alias("doc_id")) <= F.col("c.cut"),
                                      F.lit(False)).cast("long"))
    return (docs.join(F.broadcast(c) if few else c, docs["source"].eqNullSafe(F.col("c.source")), "left")
            .select(*[docs[x] for x in docs.columns],
                    F.explode(F.array_repeat(F.lit(0), copies.cast("int"))).alias(name))
            .drop(name))
