"""Groups and chains over tables of links, in a number of rounds that grows with the logarithm of their length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import scratch_path


# Most hashes of ids that are handed to every task.
MAX_BROADCAST_IDS = 5_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts its lineage."""
    path = f"{scratch_path(df.sparkSession, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_apart(rows: DataFrame, ids: DataFrame, key: str = "span_id") -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` isn't in ``ids``, all others), without a shuffle of ``rows``.

    For steps that change few rows of a wide table: only the second part needs their joins and
    windows. Tasks look hashes up, so a row with another id's hash may be in the second part
    too, and with more than MAX_BROADCAST_IDS ids every row is.
    """
    hashes = stored(ids.select(F.xxhash64(key).alias("_hash")).distinct(), "id-hashes")
    if hashes.count() > MAX_BROADCAST_IDS:
        return rows.where(F.lit(False)), rows
    known = F.xxhash64(key) == F.col("_hash")
    return rows.join(F.broadcast(hashes), known, "left_anti"), rows.join(F.broadcast(hashes), known, "left_semi")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node that links reach.

    Each round points every neighbourhood at its smallest member, so long chains halve and a
    node with very many neighbours needs only a partial minimum, never a gathered list.
    Null ends and links of a node with itself are ignored.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())


def chain_ends(links: DataFrame) -> DataFrame:
    """Where each chain of parents ends: (run_id, span_id, top_span_id, levels) for every row of ``links``.

    ``links`` has (run_id, span_id, parent_id), with one row per span; a null parent or the
    span itself ends the chain. Both results are null for chains that run into a circle.

    Each round doubles the distance that a pointer covers, and only rows that haven't reached
    an end take part, so a chain of 10,000 spans takes 14 ever smaller rounds.
    """
    ends = F.col("parent_id").isNull() | (F.col("parent_id") == F.col("span_id"))
    first = stored(links.select("run_id", "span_id", F.when(ends, F.col("span_id")).otherwise(F.col("parent_id")).alias("top_span_id"),
                                F.when(ends, 0).otherwise(1).alias("levels"), ends.alias("done")), "chains")
    done, going = [first.where("done")], first.where("not done")
    left = going.count()
    while left:
        known = reduce(DataFrame.unionByName, [*done, going]).select(
            "run_id", F.col("span_id").alias("top_span_id"), F.col("top_span_id").alias("_next"),
            F.col("levels").alias("_more"), F.col("done").alias("_done"))
        moved = stored(going.drop("done").join(known, ["run_id", "top_span_id"]).select(
            "run_id", "span_id", F.col("_next").alias("top_span_id"), (F.col("levels") + F.col("_more")).alias("levels"),
            F.col("_done").alias("done")), "chains")
        done, going = [*done, moved.where("done")], moved.where("not done")
        before, left = left, going.count()
        if left == before:  # nothing but circles and what leads to them
            break
    circles = going.select("run_id", "span_id", F.lit(None).cast("string").alias("top_span_id"), F.lit(None).cast("int").alias("levels"))
    return reduce(DataFrame.unionByName, [d.drop("done") for d in done]).unionByName(circles)


def ancestors(starts: DataFrame, links: DataFrame) -> DataFrame:
    """(run_id, span_id, level) of the given spans (level 0) and all spans above them.

    ``links`` has (run_id, span_id, parent_id) for spans with a parent. Every round doubles the
    reach of the links and adds as many levels as are known already. In a circle each span
    keeps the level at which it is first met.
    """
    found = stored(starts.select("run_id", "span_id", F.lit(0).alias("level")), "ancestors")
    reach, step = links.select("run_id", "span_id", F.col("parent_id").alias("to")), 1
    while True:
        above = found.join(reach, ["run_id", "span_id"]).groupBy("run_id", F.col("to").alias("span_id")).agg(
            (F.min("level") + step).alias("level"))
        above = stored(above.join(found, ["run_id", "span_id"], "left_anti"), "ancestors")
        if above.isEmpty():
            return found
        found = found.unionByName(above)
        reach = stored(reach.join(reach.select("run_id", F.col("span_id").alias("to"), F.col("to").alias("further")), ["run_id", "to"])
                       .select("run_id", "span_id", F.col("further").alias("to")), "links")
        step *= 2
