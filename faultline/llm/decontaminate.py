"""Find benchmark items inside documents.

An item counts as leaked where a window of the document, as long as the item, is at
least ``similarity`` alike in its word shingles. Texts are compared in lower case as
runs of letters and digits. The search runs in two steps, both as DataFrame
operations:

1. Shingles of all documents are looked up among the items'. Similar windows share most
   of the item's shingles, so every start is examined from which enough hits lie within
   one window. This misses no similar window.
2. The weighted Jaccard similarity of the shingles decides. A shingle weighs as often as
   it occurs.

Fingerprints such as SimHash would drop true matches: a repeated shingle sways all bits,
so texts with refrains or tables differ in many of them although most shingles agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import parted, written, written_alone

#: Shingles of benchmark items that are sent to every executor (24 bytes each); above it they are shuffled.
_FEW_SHINGLES = 2_000_000


def plain_words(text: Column) -> Column:
    """The text's runs of letters and digits in lower case; empty for null."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)),
                      F.array().cast("array<string>"))


def _shingles(column: str, n: int) -> Column:
    """Hashes of all runs of ``n`` words.

    Takes a column name, not an expression: the lambda reads it for every word. For the
    same reason no filter may stand above the result, since it would move below the
    column's definition and compute it anew for every word.
    """
    words = F.col(column)
    return F.when(F.size(words) >= n, F.transform(
        F.sequence(F.lit(0), F.size(words) - n),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))).otherwise(F.array().cast("array<long>"))


def weighted_overlap(a: Column, b: Column, repeated: Column) -> Column:
    """Sum of the smaller count of each shingle that both lists have.

    ``repeated`` has the shingles that ``b`` holds more than once; only they need counting.
    """
    return F.aggregate(F.array_intersect(a, repeated), F.size(F.array_intersect(a, b)), lambda n, s: n - 1 + F.least(
        F.size(F.filter(a, lambda x: x == s)), F.size(F.filter(b, lambda x: x == s))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item found in it.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Returns doc_id, text_hash (64-bit hash of the text), item_id, similarity
    (of the best window), first_word (where that window starts, from 0) and windows (how
    many windows match). Null texts match nothing, nor do items with fewer than
    ``words`` words. Windows at the end of a document may be shorter than the item. Repeated
    rows give one result row.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where("text is not null")
    items = written(benchmark.select("item_id", plain_words(F.col("text")).alias("words")).distinct()
                    .select("item_id", F.size("words").alias("length"), _shingles("words", words).alias("item")),
                    "leak-items")
    items = written(items.withColumn("repeated", F.sort_array("item")), "leak-ordered").where(f"length >= {words}")
    items = written(items.withColumn("repeated", F.array_distinct(F.filter(
        "repeated", lambda s, i: F.get("repeated", i + 1) == s))), "leak-repeated")
    seeds = items.select("item_id", "length", F.explode("item").alias("shingle")).distinct()
    if seeds.count() <= _FEW_SHINGLES:
        seeds = F.broadcast(seeds)
    found = (texts.select("doc_id", "text_hash", plain_words(F.col("text")).alias("words"))
             .select("doc_id", "text_hash", F.size("words").alias("n_words"),
                     F.posexplode_outer(_shingles("words", words)).alias("pos", "shingle"))
             .join(seeds, "shingle").groupBy("doc_id", "text_hash", "n_words", "item_id", "length")
             .agg(F.collect_set(F.struct("pos", "shingle")).alias("hits")))
    # The overlap is at least ``similarity`` of the item's shingles, and at most the number of hits in the window.
    full = F.col("length") - words + 1
    need = F.greatest(F.lit(1), F.ceil(full * similarity - 1e-9)).cast("int")
    hits = written(found.where(F.size("hits") >= need).withColumn("hits", F.sort_array("hits")), "leak-hits")
    first = F.filter("hits", lambda hit, i: F.get("hits", i + need - 1)["pos"] < hit["pos"] + full)
    starts = F.flatten(F.transform(first, lambda hit: F.sequence(
        F.greatest(F.lit(0), hit["pos"] - full + need), hit["pos"])))
    # Only shingles that the item has count in the overlap, so the hits say all about a window but its size.
    windows = hits.withColumn("first_word", F.explode(F.array_distinct(starts)))
    inside = F.filter("hits", lambda hit: (hit["pos"] >= F.col("first_word")) & (hit["pos"] < F.col("first_word") + full))
    windows = windows.select("doc_id", "text_hash", "item_id", "length", "first_word", inside["shingle"].alias("window"),
                             F.least(full, F.col("n_words") - words + 1 - F.col("first_word")).alias("size"))
    w, i = written(windows, "leak-windows").alias("w"), items.alias("i")
    close = (w.join(i, F.col("w.item_id").eqNullSafe(F.col("i.item_id")) & (F.col("w.length") == F.col("i.length")))
             .select("doc_id", "text_hash", "w.item_id", "first_word", "window", "size", "item", "repeated"))
    both = weighted_overlap(F.col("window"), F.col("item"), F.col("repeated"))
    return (close.withColumn("both", both)
            .withColumn("similarity", F.col("both") / (F.col("size") + F.size("item") - F.col("both")))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "text_hash", "item_id")
            .agg(F.max("similarity").alias("similarity"),
                 F.min_by("first_word", F.struct(-F.col("similarity"), F.col("first_word"))).alias("first_word"),
                 F.countDistinct("first_word").alias("windows")))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item; columns are those of ``docs``."""
    leaks = written_alone(lambda: find_leaks(docs, benchmark, words, similarity), "leaks")
    text_hash = F.xxhash64(docs["text"])
    clean, others = parted(docs, F.xxhash64(docs["doc_id"], text_hash), leaks, F.xxhash64("doc_id", "text_hash"))
    return clean.unionByName(others.join(
        leaks.alias("l"), others["doc_id"].eqNullSafe(F.col("l.doc_id")) & (text_hash == F.col("l.text_hash")),
        "left_anti"))
