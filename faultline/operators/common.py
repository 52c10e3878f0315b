"""Helpers shared by the operators: clock literals, roots, ranks and page positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import checkpoint_root

# The default evaluation clock of the reports: the end of the data month.
DEFAULT_AS_OF = dt.datetime(2025, 3, 31, 0, 0, 0, tzinfo=dt.timezone.utc)


def epoch_micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_of_literal(t: dt.datetime) -> Column:
    """A UTC timestamp literal that does not depend on the Python process's time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(t)))


def minus_minutes(ts: Column, minutes: Column) -> Column:
    """``ts - minutes * 60 s``, in microseconds."""
    return F.timestamp_micros(F.unix_micros(ts) - minutes.cast("long") * F.lit(60_000_000))


def positioned(small: DataFrame, order: list, cast: str = "int", name: str = "position",
               start: int = 0) -> DataFrame:
    """Add a 0-based rank to an already limited, small frame (a page or a top-k)."""
    w = Window.orderBy(*order)
    ranked = small.withColumn(name, (F.row_number().over(w) - 1 + start).cast(cast))
    return ranked.select(name, *[c for c in small.columns])


def is_root_kind() -> Column:
    return F.col("kind") == "run"


def root_key() -> Column:
    """Ordering key of a run's candidate roots: run-kind spans first, then (start_time, span_id)."""
    return F.struct((~is_root_kind()).alias("not_run"), F.col("start_time"), F.col("span_id"))


def pick_roots(spans: DataFrame, run_kind_only: bool = False) -> DataFrame:
    """One root per run: its earliest kind='run' span, else (unless ``run_kind_only``) its earliest span.

    A min over a struct is a partial aggregate, so the hot run merges one buffer
    per map task instead of sorting all its spans in one task.
    """
    src = spans.where(is_root_kind()) if run_kind_only else spans
    best = src.groupBy("run_id").agg(F.min(root_key()).alias("_k"))
    return best.select("run_id", F.col("_k")["span_id"].alias("root_span_id"),
                       (~F.col("_k")["not_run"]).alias("has_run_kind"))


def rank_within(df: DataFrame, group: str, order: list[str], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """0-based rank of each row within ``group`` by ``order`` (a total order), without skew.

    Rows are range-partitioned on (group, order), so one huge group is spread
    over many tasks; each task numbers its sorted rows, and a small table of
    per-(group, task) counts gives every piece its offset. The numbered rows
    are written once with a reliable checkpoint: range bounds come from a
    sample, so evaluating them twice over an input of unstable row order could
    cut the partitions differently.
    """
    checkpoint_root(df.sparkSession)
    keys = [group, *order]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    tagged = (ranged.sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())).checkpoint(eager=True)
    pieces = tagged.groupBy(group, "_pid").agg(F.min("_mono").alias("_first"),
                                               F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = tagged.join(pieces, [group, "_pid"])
    return joined.withColumn(name, (F.col("_mono") - F.col("_first") + F.col("_offset")).cast("int")) \
        .drop("_pid", "_mono", "_first", "_n", "_offset")


def previous_within(df: DataFrame, group: str, order: list, value: str, name: str = "_prev") -> DataFrame:
    """Add ``name``: the ``value`` column of the previous row of the same ``group`` by ``order``.

    ``order`` (column names or sort expressions) must be a total order within a
    group. Like :func:`rank_within`, rows are range-partitioned on (group, order)
    so one huge group spreads over many tasks; inside each piece a ``lag`` finds
    the previous row, and the first row of a piece takes the last row of the
    group's previous piece from a small per-piece table.
    """
    checkpoint_root(df.sparkSession)
    sort = [F.col(group), *[F.col(c) if isinstance(c, str) else c for c in order]]
    pieces = (df.repartitionByRange(*sort).sortWithinPartitions(*sort)
              .withColumn("_pid", F.spark_partition_id())).checkpoint(eager=True)
    w = Window.partitionBy(group, "_pid").orderBy(*sort[1:])
    local = pieces.select(
        "*", F.lag(value).over(w).alias(name), F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy(group, "_pid")).alias("_cnt"))
    ends = local.where(F.col("_rn") == F.col("_cnt")).select(group, "_pid", F.col(value).alias("_end"))
    carried = ends.select(group, "_pid", F.lag("_end").over(Window.partitionBy(group).orderBy("_pid"))
                          .alias("_carry"))
    firsts = local.where(F.col("_rn") == 1).join(carried, [group, "_pid"], "left") \
        .withColumn(name, F.col("_carry")).drop("_carry")
    rest = local.where(F.col("_rn") > 1)
    return firsts.unionByName(rest).drop("_pid", "_rn", "_cnt")
