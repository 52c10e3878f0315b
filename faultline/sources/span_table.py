"""The stored span table: versions of day folders, merges that rewrite touched days, JSON export.

Rows lie in ``<root>/data/load=<id>/day=<date>/``. A snapshot is a small file under the root that
names the folders of each day. A change writes the days that lose rows anew, puts added rows in
a further folder of their day, and publishes a snapshot that lists these beside the untouched
ones, so an update costs what it changes, every report reads one consistent version, and nothing
stored is ever altered or deleted. Inside a
load, rows are range-partitioned and sorted by day, service, agent and start time, which gives
tight min/max statistics for the usual filters, and a day predicate prunes whole folders.

Each row keeps the place of its delivery (received_at, batch_id, batch_pos). A merge compares
it, so an old delivery that is loaded late never replaces a newer one.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions import json as J
from faultline.operators.common import as_of_literal
from faultline.operators.ingest import DELIVERY_ORDER, SPAN_COLUMNS

CLUSTER_COLUMNS = ["day", "service", "agent", "start_time"]
STORED_COLUMNS = [*SPAN_COLUMNS, *DELIVERY_ORDER]
SNAPSHOT_PREFIX = "snapshot="

_TYPES = {"start_time": "timestamp", "end_time": "timestamp", "duration_ms": "double", "cost_usd": "double", "day": "date",
          "received_at": "timestamp", "batch_id": "long", "batch_pos": "int"}
SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in STORED_COLUMNS)

# A day that rows are added to gets a further folder, until it has this many; then it is written as one.
MAX_FOLDERS_PER_DAY = 16

# Folder of the rows without a day, as Spark names it.
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _fs(spark: SparkSession, path: str):
    """(file system, path) of a Hadoop path."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _fs(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []


def _day_folders(spark: SparkSession, snapshot: str) -> dict[str, list[str]]:
    """The snapshot's folders for each day, relative to the table's data."""
    fs, path = _fs(spark, snapshot)
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _add_snapshot(spark: SparkSession, root: str, folders: dict[str, list[str]]) -> str:
    """Publish a snapshot; its name sorts by creation time and readers never see half of it."""
    name = f"{SNAPSHOT_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    fs, draft = _fs(spark, f"{root}/_{name}")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(folders, sort_keys=True).encode()))
    stream.close()
    path = f"{root}/{name}"
    if not fs.rename(draft, _fs(spark, path)[1]):
        raise OSError(f"could not publish {path}")
    return path


def _write_days(rows: DataFrame, root: str, files_per_day: int | None = None) -> dict[str, list[str]]:
    """Write rows as a new load; returns its folder for each day it holds."""
    have = set(rows.columns)
    stored = rows.select(*[F.col(c) if c in have else F.lit(None).cast(_TYPES[c]).alias(c) for c in STORED_COLUMNS])
    # Without an explicit count, adaptive execution sizes the ranges from the data.
    ranged = stored.repartitionByRange(*([files_per_day] if files_per_day else []), *CLUSTER_COLUMNS)
    load = f"load={uuid.uuid4().hex}"
    (ranged.sortWithinPartitions(*CLUSTER_COLUMNS)
     .write.partitionBy("day")
     .option("compression", "zstd")
     .option("parquet.bloom.filter.enabled#run_id", "true")
     .option("parquet.bloom.filter.adaptive.enabled", "true")  # sized by the file's runs, not 1 MB each
     .parquet(f"{root}/data/{load}"))
    return {n.removeprefix("day="): [f"{load}/{n}"] for n in _names(rows.sparkSession, f"{root}/data/{load}")
            if n.startswith("day=")}


def write_span_table(spans: DataFrame, root: str, files_per_day: int | None = None) -> str:
    """Write span rows as a complete new snapshot of the table at ``root``; returns the snapshot's path.

    Rows are range-partitioned on (day, service, agent, start_time), so a busy
    day is spread over several files while each file stays sorted. ``files_per_day``
    fixes the number of ranges; by default adaptive execution chooses it.
    """
    root = root.rstrip("/")
    return _add_snapshot(spans.sparkSession, root, _write_days(spans, root, files_per_day))


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest snapshot under ``root``."""
    names = [n for n in _names(spark, root) if n.startswith(SNAPSHOT_PREFIX)]
    return f"{root.rstrip('/')}/{max(names)}" if names else None


def read_stored(spark: SparkSession, snapshot: str, days: set[str] | None = None) -> DataFrame:
    """Stored rows of a snapshot, of some days or all, with the place of their delivery."""
    data = f"{snapshot.rsplit('/', 1)[0]}/data"
    folders = [f"{data}/{f}" for day, found in sorted(_day_folders(spark, snapshot).items())
               if days is None or day in days for f in found]
    if not folders:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).option("basePath", data).parquet(*folders).select(*STORED_COLUMNS)


def read_span_table(spark: SparkSession, snapshot: str, start: dt.datetime | None = None,
                    end: dt.datetime | None = None) -> DataFrame:
    """Span rows with start <= start_time < end; the day predicate prunes folders outside the range."""
    df = read_stored(spark, snapshot)
    if start is not None:
        lo = as_of_literal(start)
        df = df.where((F.col("day") >= F.to_date(lo)) & (F.col("start_time") >= lo))
    if end is not None:
        hi = as_of_literal(end)
        df = df.where((F.col("day") <= F.to_date(hi)) & (F.col("start_time") < hi))
    return df.select(*SPAN_COLUMNS)


def _day_name(day: str) -> Column:
    return F.coalesce(F.col(day).cast("string"), F.lit(_NO_DAY))


def change_days(spark: SparkSession, snapshot: str, gone: DataFrame, rows: DataFrame | None = None) -> str:
    """A snapshot without the spans of ``gone`` (span_id, day) and with ``rows`` added.

    Both must be stored already, since they are read several times. Only days that lose spans
    are written anew; added rows get a folder of their own beside their day's stored ones.
    Without any change, the given snapshot itself is returned.
    """
    def days(df: DataFrame) -> set[str]:
        return {r.day for r in df.select(_day_name("day").alias("day")).distinct().collect()}

    root = snapshot.rsplit("/", 1)[0]
    losing, gaining = days(gone), set() if rows is None else days(rows)
    if not losing | gaining:
        return snapshot
    folders = _day_folders(spark, snapshot)
    anew = losing | {day for day in gaining if len(folders.get(day, [])) >= MAX_FOLDERS_PER_DAY}
    new = None if rows is None else rows.select(*STORED_COLUMNS)
    if anew:
        kept = read_stored(spark, snapshot, anew).join(gone.select("span_id"), "span_id", "left_anti")
        new = kept if new is None else kept.unionByName(new)
    after = {day: found for day, found in folders.items() if day not in anew}
    for day, found in _write_days(new, root).items():
        after[day] = after.get(day, []) + found
    return _add_snapshot(spark, root, after)


def merge_deliveries(spark: SparkSession, snapshot: str, rows: DataFrame, path: str) -> tuple[str, DataFrame]:
    """Merge span rows with the place of their delivery; returns the new snapshot and the changes.

    Per span_id the greatest (received_at, batch_id, batch_pos) wins, stored or new, so merges
    may come in any order and again. The changes, written to ``path``, are the stored
    columns of every span that was added or replaced, with ``old_day`` and ``added``.
    Stored spans are looked up by their narrow columns alone.
    """
    place = F.struct(*DELIVERY_ORDER)
    stored = read_stored(spark, snapshot).select("span_id", F.col("day").alias("old_day"), place.alias("_stored"))
    changed = rows.select(*STORED_COLUMNS).join(stored, "span_id", "left").where(
        F.col("_stored").isNull() | (place > F.col("_stored")))
    changed.withColumn("added", F.col("_stored").isNull()).drop("_stored").write.parquet(path)
    changed = spark.read.parquet(path)
    gone = changed.where("not added").select("span_id", F.col("old_day").alias("day"))
    return change_days(spark, snapshot, gone, changed), changed


def replace_spans(spark: SparkSession, snapshot: str, rows: DataFrame, path: str) -> str:
    """A snapshot in which ``rows`` replace the stored spans with their span_id, whatever was delivered when.

    The rows are written to ``path`` first and keep the delivery place of the spans they replace.
    """
    stored = read_stored(spark, snapshot).select("span_id", F.col("day").alias("old_day"), F.lit(True).alias("_known"),
                                                *DELIVERY_ORDER)
    rows.select(*SPAN_COLUMNS).join(stored, "span_id", "left").write.parquet(path)
    new = spark.read.parquet(path)
    return change_days(spark, snapshot, new.where("_known").select("span_id", F.col("old_day").alias("day")), new)


def export_spans(spans: DataFrame) -> DataFrame:
    """Each stored span back in the wire event shape, as one JSON object text.

    The agent is written into the attributes, so an orphan that was promoted to a run of its
    own keeps it when the event is ingested again. Non-finite numbers become null.
    """
    def epoch(c: str):
        return (F.unix_micros(c).cast("decimal(20,0)") / 1_000_000).cast("decimal(20,6)")

    def payload(c: str):
        return F.try_parse_json(c)

    finite = ~F.isnan("duration_ms") & (F.abs("duration_ms") != float("inf"))
    sent = J.string_field(payload("attributes"), "agent")
    added = payload(J.with_key("attributes", "agent", F.col("agent").cast("variant")))
    attributes = F.when(F.col("agent").isNotNull() & ~F.col("agent").eqNullSafe(sent), added).otherwise(payload("attributes"))
    event = F.struct(
        "span_id", "run_id", "parent_id", "name", "kind", "status",
        epoch("start_time").alias("start_time"), epoch("end_time").alias("end_time"),
        F.when(finite, F.col("duration_ms")).alias("duration_ms"),
        F.coalesce(attributes, F.parse_json(F.lit("{}"))).alias("attributes"),
        payload("input").alias("input"), payload("output").alias("output"),
        payload("error").alias("error"), "otel_trace_id", "otel_span_id")
    return spans.select("span_id", F.to_json(event, {"ignoreNullFields": "false"}).alias("event"))


def write_events_json(exported: DataFrame, path: str) -> str:
    """Write exported events as JSON lines (one ``event`` text per line)."""
    exported.select("event").write.text(path)
    return path
