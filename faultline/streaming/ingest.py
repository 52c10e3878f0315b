"""Streaming ingest, error groups and alerts over arriving span deliveries.

Deliveries land as Parquet files in a folder; a file stream reads them with
the declared schema. Each micro-batch is validated, promoted and flattened as
the batch job does and appended to an append-only *delivery log*; the span
table is the log compacted to the latest delivery per span_id. Because that
compaction is an idempotent upsert, a retried micro-batch (which may append its
rows twice) and redelivered batches change nothing, and a restart from the
checkpoint neither loses nor duplicates spans.

State lives in the checkpoint folder the cluster names (``spark.checkpoint.dir``)
or in folders the caller passes; nothing is kept on the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline import session
from faultline.operators import alerts, ingest
from faultline.sources import SCHEMAS
from faultline.sources import span_table as T


FIRING_SCHEMA = ("id string, rule_id string, rule_name string, rule_created_at timestamp, fired_at timestamp, "
                 "value double, message string")

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HEAP_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk) unless a provider was chosen.

    The provider is recorded in a query's checkpoint, so a restarted query keeps the one it began with.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, HEAP_PROVIDER) == HEAP_PROVIDER:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def span_event_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Deliveries arriving as Parquet files under ``source_dir``, oldest file first.

    ``max_bytes_per_trigger`` bounds a micro-batch by size instead of by files. Each
    micro-batch has fixed costs, so a backlog of many files drains faster that way.
    """
    session.prepare(spark)
    bound = ("maxFilesPerTrigger", max_files_per_trigger) if max_bytes_per_trigger is None \
        else ("maxBytesPerTrigger", max_bytes_per_trigger)
    return (spark.readStream.schema(SCHEMAS["span_events"])
            .option("pathGlobFilter", file_glob)
            .option(*bound)
            .parquet(source_dir))


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


# Ingest

def log_batch(batch: DataFrame, log_dir: str, quarantine_dir: str) -> DataFrame:
    """Append a micro-batch's valid flattened rows to the delivery log and its invalid rows to quarantine."""
    checked = ingest.checked_events(batch)
    valid, bad = ingest.split_valid(checked)
    flat = ingest.flatten_fields(valid)
    flat.write.mode("append").partitionBy("day").parquet(log_dir)
    bad.write.mode("append").parquet(quarantine_dir)
    return flat


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The delivery log's rows; none if nothing valid has arrived yet."""
    return _read_or_empty(spark, log_dir, f"{T.SCHEMA}, client_fingerprint string")


def _latest_spans(spark: SparkSession, log_dir: str) -> DataFrame:
    return ingest.with_fingerprint(ingest.latest_delivery(read_log(spark, log_dir))).select(*T.STORED_COLUMNS)


def compact_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The span table from the delivery log: the latest delivery of each span_id."""
    return _latest_spans(spark, log_dir).select(*ingest.SPAN_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Quarantined events, once per distinct (batch_id, batch_pos)."""
    return spark.read.parquet(quarantine_dir).dropDuplicates(["batch_id", "batch_pos"])


def start_stream_ingest(events: DataFrame, log_dir: str, quarantine_dir: str, checkpoint_dir: str,
                        available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Continuously validate, flatten and log arriving deliveries."""
    def each(batch: DataFrame, _batch_id: int) -> None:
        log_batch(batch, log_dir, quarantine_dir)

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def publish_snapshot(spark: SparkSession, log_dir: str, table_root: str) -> str:
    """Compact the delivery log into a new day-partitioned span-table snapshot."""
    return T.write_span_table(_latest_spans(spark, log_dir), table_root)


# Error groups

GROUP_CHANGE_SCHEMA = "batch_id long, span_id string, fingerprint string, start_time timestamp"


def first_deliveries(events: DataFrame) -> DataFrame:
    """(span_id, fingerprint, start_time) of each span that ever failed, as first delivered.

    The first valid delivery by (received_at, batch_id, batch_pos) counts; ``fingerprint`` is null
    if the span hadn't failed in it. Where an earlier delivery arrives after a later one, the
    span's row is given again, so the result doesn't depend on the order of files or on how
    they are cut into micro-batches.

    Keyed state per span_id is one delivery, kept for good in RocksDB: a span counts whenever
    it arrives, and a copy resent much later isn't counted again.
    """
    prefer_rocksdb_state(events.sparkSession)
    checked = ingest.checked_events(events).where(F.col("reject_reason").isNull())
    flat = ingest.with_fingerprint(ingest.flatten_fields(checked))
    group = F.when(F.col("status") == "error", F.col("fingerprint"))
    first = flat.select("span_id", F.struct(*ingest.DELIVERY_ORDER, group.alias("fingerprint"), "start_time").alias("delivery")) \
        .groupBy("span_id").agg(F.min("delivery").alias("first"), F.count("delivery.fingerprint").alias("failures"))
    return first.where("failures > 0").select("span_id", "first.fingerprint", "first.start_time")


def start_stream_error_groups(events: DataFrame, changes_dir: str, checkpoint_dir: str,
                              available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Keep error-group counts current: each span_id counts once, as first delivered.

    Each micro-batch writes the group of every failed span it touches, which
    :func:`current_error_groups` counts.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("append").partitionBy("batch_id").parquet(changes_dir)

    writer = first_deliveries(events).writeStream.outputMode("update").foreachBatch(each) \
        .option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def current_error_groups(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Group rows from the newest row of each span; a retried batch's repeat changes nothing."""
    changes = _read_or_empty(spark, changes_dir, GROUP_CHANGE_SCHEMA)
    newest = changes.groupBy("span_id").agg(F.max(F.struct("batch_id", "fingerprint", "start_time")).alias("s")).select("s.*")
    return newest.where("fingerprint is not null").groupBy("fingerprint").agg(
        F.count("*").alias("count"), F.min("start_time").alias("first_seen"), F.max("start_time").alias("last_seen"))


# Alerts

def start_stream_alerts(events: DataFrame, rules: DataFrame, state_dir: str, checkpoint_dir: str,
                        available_now: bool = False, interval: str | None = None,
                        hold: dt.timedelta | None = dt.timedelta(0)) -> StreamingQuery:
    """Evaluate every rule at each delivery time, in order of the times, with cooldown.

    A time is evaluated once deliveries received ``hold`` later have been read, so choose
    it longer than deliveries can overtake each other on their way here; then neither the
    order of files nor the cut into micro-batches changes a firing. A delivery that comes
    later still counts from the next evaluation on. Without a ``hold``, times wait for
    :func:`settle_alerts`, which also ends a stream of limited length.

    Layout under ``state_dir``: ``log/`` and ``quarantine/`` (the ingest log),
    ``times/`` (delivery times), ``evaluated/`` (how far evaluation has come),
    ``firings/`` (append-only, ids repeatable) and ``outbox/``.
    """
    base = state_dir.rstrip("/")

    def each(batch: DataFrame, batch_id: int) -> None:
        log_batch(batch, f"{base}/log", f"{base}/quarantine")
        batch.select(F.unix_micros("received_at").alias("t")).distinct().write.mode("append").parquet(f"{base}/times")
        if hold is not None:
            settle_alerts(batch.sparkSession, rules, state_dir, hold)

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def settle_alerts(spark: SparkSession, rules: DataFrame, state_dir: str, hold: dt.timedelta = dt.timedelta(0)) -> None:
    """Evaluate the delivery times that are due: those up to ``hold`` before the latest one, not evaluated yet.

    How far evaluation has come is stored after the firings. A retry therefore evaluates the
    same times again, finds its firings' ids stored and adds only what is missing.
    """
    base = state_dir.rstrip("/")
    firings_dir, outbox_dir, done_dir = f"{base}/firings", f"{base}/outbox", f"{base}/evaluated"
    times = _read_or_empty(spark, f"{base}/times", "t long")
    latest = times.agg(F.max("t")).first()[0]
    if latest is None:
        return
    done = _read_or_empty(spark, done_dir, "until long").agg(F.max("until")).first()[0]
    until = latest - hold // dt.timedelta(microseconds=1)
    due = times.where(F.col("t") <= until).distinct()
    if done is not None:
        due = due.where(F.col("t") > done)
    first = due.agg(F.min("t")).first()[0]
    if first is None:
        return
    widest_us = (rules.agg(F.max("window_minutes")).first()[0] or 0) * alerts.MICROS_PER_MINUTE
    versions = alerts.span_versions(_candidate_versions(spark, f"{base}/log", first - widest_us, until))
    stored = spark.read.parquet(firings_dir) if path_exists(spark, firings_dir) else None
    earlier = None if stored is None else stored.select(
        F.col("rule_name").alias("name"), F.col("rule_created_at").alias("created_at"), "fired_at")
    fired = alerts.delivery_alerts(rules, versions, due.select(F.timestamp_micros("t").alias("as_of")), earlier)
    staged = f"{base}/staging/{uuid.uuid4().hex}"
    alerts.record_firings(fired, stored).write.parquet(staged)
    spark.read.parquet(staged).write.mode("append").parquet(firings_dir)
    # From the stored firings, so a retried batch also queues what an ended attempt left out.
    outbox = spark.read.parquet(outbox_dir) if path_exists(spark, outbox_dir) else None
    waiting = alerts.unqueued(spark.read.parquet(firings_dir), rules, outbox)
    alerts.route_notifications(waiting).write.mode("append").parquet(outbox_dir)
    spark.range(1).select(F.lit(until).cast("long").alias("until")).write.mode("append").parquet(done_dir)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _candidate_versions(spark: SparkSession, log_dir: str, lowest_start_us: int, latest_us: int) -> DataFrame:
    """Logged versions that can count at evaluation times up to ``latest_us``.

    Only spans starting at or after ``lowest_start_us`` can fall in any rule's
    window, and the log is partitioned by start day, so full rows are read from
    those days alone. A later delivery of such a span may have moved its start
    back; those deliveries are found with a narrow scan (four columns) and kept
    as scope-less markers, so each counted version still ends where the next
    delivery of its span begins.
    """
    logged = read_log(spark, log_dir).where(F.unix_micros("received_at") <= F.lit(latest_us))
    lowest_day = F.to_date(F.timestamp_micros(F.lit(lowest_start_us)))
    recent = logged.where((F.col("day") >= lowest_day) & (F.unix_micros("start_time") >= F.lit(lowest_start_us)))
    order = ["span_id", "received_at", "batch_id", "batch_pos"]
    others = (logged.select(*order)
              .join(recent.select("span_id").distinct(), "span_id", "left_semi")
              .join(recent.select(*order), order, "left_anti"))
    markers = others.select(*order, F.lit(None).cast("string").alias("kind"),
                            F.lit(None).cast("string").alias("tool"), F.lit(None).cast("string").alias("agent"),
                            F.lit(None).cast("string").alias("status"),
                            F.lit(None).cast("timestamp").alias("start_time"))
    cols = [*order, "kind", "tool", "agent", "status", "start_time"]
    return recent.select(*cols).unionByName(markers)


def stream_firings(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every firing of the stream so far."""
    f = _read_or_empty(spark, f"{state_dir.rstrip('/')}/firings", FIRING_SCHEMA).dropDuplicates(["id"])
    return f.select(F.col("rule_name").alias("name"), F.col("rule_created_at").alias("created_at"),
                    "fired_at", "value", "message")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
