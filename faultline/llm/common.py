"""Shared helpers: table access, written intermediate tables, labelled samples."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.session import prepare, scratch_path

#: Rows and bytes handed to a Python worker at once; bounds its memory on very long texts.
BATCH_ROWS = 2000
BATCH_BYTES = "4m"

#: Marks in one of the lists by which :func:`parted` tells rows apart, on average.
_LISTED = 200

#: Folders that :func:`written` made in this process, in order.
_folders: list[str] = []


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``; sets the batch bounds its readers rely on."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage without relying on any executor's local disk, so a lost
    executor never forces the work before this point to run again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    _folders.append(path)
    return spark.read.schema(df.schema).parquet(path)


def written_alone(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """``build()`` as :func:`written` stores it; the tables that it wrote on the way are removed."""
    start = len(_folders)
    df = written(build(), name)
    spark = df.sparkSession
    for folder in _folders[start:-1]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    del _folders[start:-1]
    return df


def parted(rows: DataFrame, key: Column, marks: DataFrame, mark: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` is surely no ``mark`` of ``marks``, and the others.

    Joining only the others with ``marks`` spares long rows a shuffle. ``key`` and ``mark``
    are 64-bit hashes. The others hold every row with a mark and about one in 300 without;
    every executor gets two bytes for each mark.
    """
    groups = marks.count() // _LISTED + 1

    def place(value: Column) -> tuple[Column, Column]:
        return F.pmod(value, F.lit(groups)), F.shiftright(value, 48).cast("short")

    group, sign = place(mark)
    lists = F.broadcast(marks.groupBy(group.alias("group")).agg(F.collect_set(sign).alias("signs")).alias("marks"))
    group, sign = place(key)
    listed = (group == F.col("marks.group")) & F.array_contains("marks.signs", sign)
    return rows.join(lists, listed, "left_anti"), rows.join(lists, listed, "left_semi")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id, modulus: int, remainder: int):
    """True where crc32 of the id as text leaves ``remainder``: kept from learning.

    A row without an id can't carry a label, so it counts as held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus == remainder, F.lit(True))


def bounded_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of every non-null label value, chosen by a hash of the id.

    ``rows`` has ``doc_id`` and the label column. Each task drops what exceeds
    ``per_label`` before rows of a label meet in one place; Spark does so only up to a
    threshold, which is raised here where needed.
    """
    conf, threshold = rows.sparkSession.conf, "spark.sql.optimizer.windowGroupLimitThreshold"
    conf.set(threshold, max(per_label, int(conf.get(threshold))))
    name = free_name(rows, "place")
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return (rows.where(F.col(label).isNotNull()).withColumn(name, F.row_number().over(order))
            .where(F.col(name) <= per_label).drop(name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
