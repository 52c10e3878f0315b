"""Whole jobs that write tables: ingest, enrichment, model-call import, thoughts,
callback spans, the health report and the alert cycle.

Every job adds a new snapshot of the span table (writing only the days it changes), an
appended batch of firings or an outbox file and never deletes what it did not make, so a
failed job leaves the previous snapshot intact and a retried one only adds a newer
snapshot. Long lineages are cut by writing tables, not by local checkpoints.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import session
from faultline.functions import json as J
from faultline.operators import alerts, callbacks, enrich, envelopes, errors, ingest, links, model_calls, runs, stats
from faultline.operators.common import DEFAULT_AS_OF, as_of_literal
from faultline.sources import read_table
from faultline.sources import span_table as T


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if _fs_exists(spark, path) else None


# Ingest

def _valid_spans(events: DataFrame, quarantine_root: str) -> DataFrame:
    """Write the invalid events of ``events`` as a new quarantine folder; returns the valid spans' latest versions.

    The checked events are stored in between, so each payload is parsed once.
    """
    valid, bad = ingest.split_flat(links.stored(ingest.flat_events(ingest.checked_events(events)), "checked-events"))
    bad.dropDuplicates(["batch_id", "batch_pos"]).write.parquet(f"{quarantine_root.rstrip('/')}/load={uuid.uuid4().hex}")
    return ingest.with_fingerprint(ingest.latest_of_stored(valid)).select(*ingest.SPAN_COLUMNS, *ingest.DELIVERY_ORDER)


def ingest_job(spark: SparkSession, events: DataFrame, table_root: str, quarantine_root: str) -> str:
    """Validate, promote, flatten and upsert deliveries; write a span snapshot and the quarantine.

    Returns the new snapshot's path. This job builds the table from the given deliveries
    alone; :func:`increment_job` merges deliveries into a stored table.
    """
    session.prepare(spark)
    return T.write_span_table(_valid_spans(events, quarantine_root), table_root)


def envelopes_job(spark: SparkSession, bodies: DataFrame, table_root: str, quarantine_root: str) -> str:
    """Build the span table from posted request bodies (batch_id, received_at, body); returns its snapshot.

    Unreadable bodies go whole to ``bodies`` under the quarantine, invalid events to ``events``.
    """
    session.prepare(spark)
    events, unreadable = envelopes.split_opened(links.stored(envelopes.opened(bodies), "opened-bodies"))
    base = quarantine_root.rstrip("/")
    unreadable.write.mode("append").parquet(f"{base}/bodies")
    return ingest_job(spark, events, table_root, f"{base}/events")


def increment_job(spark: SparkSession, events: DataFrame, snapshot: str, quarantine_root: str) -> tuple[str, DataFrame]:
    """Merge newly received deliveries into a stored table; returns the new snapshot and a row per changed span.

    Loads may come late, again or in any order: the latest delivery of a span wins, whichever
    load brought it. Days without a changed span keep their files.
    """
    session.prepare(spark)
    after, changed = T.merge_deliveries(spark, snapshot, _valid_spans(events, quarantine_root),
                                        f"{session.scratch_path(spark, 'changed-spans')}/rows")
    return after, changed.select(
        "span_id", F.when(F.col("added"), "added").otherwise("replaced").alias("change"), "old_day",
        F.col("day").alias("new_day"), "status", "start_time")


def expire_job(spark: SparkSession, snapshot: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 14
               ) -> tuple[str, DataFrame]:
    """Remove runs whose spans all started more than ``days`` days before ``as_of``.

    Returns the new snapshot and, for each day that the table held, its removed and kept spans
    and the runs that lost spans there. Runs are never split: an old span stays as long as
    its run has a recent one. A run that holds many spans counts as one row per day here.
    """
    stored = T.read_span_table(spark, snapshot)
    cutoff = as_of_literal(as_of - dt.timedelta(days=days))
    per_day = stored.groupBy("run_id", "day").agg(F.count("*").alias("spans"), F.max("start_time").alias("latest"))
    old = per_day.groupBy("run_id").agg(F.max("latest").alias("latest")).where(F.col("latest") < cutoff).select(
        "run_id", F.lit(True).alias("expired"))
    path = session.scratch_path(spark, "expired")
    per_day.join(old, "run_id", "left").select("run_id", "day", "spans", F.col("expired").isNotNull().alias("expired")) \
        .write.parquet(f"{path}/runs")
    runs_by_day = spark.read.parquet(f"{path}/runs")
    # Only days that hold an expired run are scanned for its spans.
    expired = runs_by_day.where("expired").select("run_id", "day")
    stored.select("span_id", "run_id", "day").join(expired, ["run_id", "day"], "left_semi") \
        .select("span_id", "day").write.parquet(f"{path}/spans")
    after = T.change_days(spark, snapshot, spark.read.parquet(f"{path}/spans"))
    gone = F.when(F.col("expired"), F.col("spans")).otherwise(0)
    return after, runs_by_day.groupBy("day").agg(
        F.sum(gone).cast("long").alias("removed_spans"), F.sum(F.col("spans") - gone).cast("long").alias("kept_spans"),
        F.count_if("expired").cast("long").alias("removed_runs"))


def upsert_into(spark: SparkSession, table_root: str, new_rows: DataFrame, base: str | None = None) -> str:
    """Write a new snapshot: ``base`` (by default the newest one) with ``new_rows`` upserted by span_id."""
    snapshot = base or T.latest_snapshot(spark, table_root)
    if snapshot is None:
        return T.write_span_table(new_rows, table_root)
    return T.replace_spans(spark, snapshot, new_rows, f"{session.scratch_path(spark, 'new-spans')}/rows")


def _current(spark: SparkSession, table_root: str, base: str | None) -> DataFrame:
    """The snapshot a job starts from: ``base``, or the newest one under ``table_root``."""
    return T.read_span_table(spark, base or T.latest_snapshot(spark, table_root))


def enrich_job(spark: SparkSession, table_root: str, base: str | None = None) -> str:
    """Write the enriched span table as the next snapshot."""
    stored = T.read_stored(spark, base or T.latest_snapshot(spark, table_root))
    return T.write_span_table(enrich.enrich(stored).drop("failed_at"), table_root)


def backfill_fingerprints_job(spark: SparkSession, table_root: str, base: str | None = None) -> str:
    """Fill in missing fingerprints; only days that lack some are written anew."""
    missing = F.col("error").isNotNull() & (F.coalesce("fingerprint", F.lit("")) == "")
    return upsert_into(spark, table_root, errors.backfill_fingerprints(_current(spark, table_root, base).where(missing)), base)


# Model calls, callbacks and thoughts

def llm_span_rows(imported: DataFrame) -> DataFrame:
    """Span-table rows for imported model calls."""
    attrs = F.to_json(F.struct("agent", "model", F.col("cost_usd")))
    err = F.when(F.col("status") == "error", F.to_json(F.struct(
        F.col("error_type").alias("type"), F.col("error_message").alias("message"))))
    return imported.select(
        "span_id", "run_id", "parent_id", "name", "kind", "status", "start_time", "end_time",
        "duration_ms", "service", "agent", F.lit(None).cast("string").alias("tool"), "model", "cost_usd",
        "fingerprint", "error_type", "error_message", attrs.alias("attributes"),
        F.lit(None).cast("string").alias("input"), F.lit(None).cast("string").alias("output"),
        err.alias("error"), F.lit(None).cast("string").alias("otel_trace_id"),
        F.lit(None).cast("string").alias("otel_span_id"), F.lit("default").alias("batch_service"),
        F.to_date("start_time").alias("day"))


def _imported_calls(responses: DataFrame, prices: DataFrame, spans: DataFrame) -> DataFrame:
    usage = model_calls.extract_llm_usage(responses)
    return llm_span_rows(model_calls.import_llm_responses(usage, model_calls.price_llm_calls(usage, prices), spans))


def import_llm_job(spark: SparkSession, data_dir: str, table_root: str, base: str | None = None) -> str:
    """Upsert the logged model calls into the span table."""
    rows = _imported_calls(read_table(spark, data_dir, "llm_responses"), read_table(spark, data_dir, "prices"),
                           _current(spark, table_root, base))
    return upsert_into(spark, table_root, rows, base)


def reprice_job(spark: SparkSession, prices: DataFrame, snapshot: str) -> tuple[str, DataFrame]:
    """Price the stored model calls anew; returns the new snapshot and what changed per day and model.

    Only days with a changed cost are written; with the same prices again there is none.
    """
    repriced = model_calls.reprice(T.read_span_table(spark, snapshot), prices)
    changed = model_calls.with_new_cost(repriced.where(model_calls.cost_changed()))
    after = upsert_into(spark, snapshot.rsplit("/", 1)[0], changed, snapshot)
    return after, model_calls.price_changes(repriced)


def own_runs(rows: DataFrame) -> DataFrame:
    """Span rows in which every span without a run is a run of its own, as ingest makes them."""
    orphan = F.coalesce("run_id", F.lit("")) == ""
    return rows.withColumns({
        "run_id": F.when(orphan, F.concat(F.lit(ingest.ORPHAN_RUN_PREFIX), "span_id")).otherwise(F.col("run_id")),
        "parent_id": F.when(~orphan, F.col("parent_id")),
        "kind": F.when(orphan, "run").otherwise(F.col("kind")),
        "agent": F.when(orphan, F.coalesce(F.nullif("agent", F.lit("")), "name")).otherwise(F.col("agent"))})


def callback_span_rows(paired: DataFrame) -> DataFrame:
    """Span-table rows for paired framework callbacks; ids derive from the callback and its start."""
    span_id = F.substring(F.sha2(F.concat_ws(":", "callback_id", F.col("start_seq").cast("string")), 256), 1, 32)
    attrs = F.to_json(F.struct(
        F.when(F.col("kind") == "tool", F.col("name")).alias("tool"),
        F.try_parse_json("token_usage").alias("token_usage")))
    err = F.when(F.col("status") == "error", F.to_json(F.struct(
        F.col("error_type").alias("type"), F.col("error_message").alias("message"))))
    micros = F.unix_micros("end_time") - F.unix_micros("start_time")
    tool = F.when((F.col("kind") == "tool"), F.col("name"))
    return own_runs(paired.select(
        span_id.alias("span_id"), "run_id", F.lit(None).cast("string").alias("parent_id"), "name", "kind", "status", "start_time", "end_time",
        (micros.cast("decimal(20,0)") / 1000).cast("double").alias("duration_ms"),
        F.lit("default").alias("service"), F.lit(None).cast("string").alias("agent"), tool.alias("tool"),
        F.lit(None).cast("string").alias("model"), F.lit(0.0).alias("cost_usd"),
        F.lit(None).cast("string").alias("fingerprint"), "error_type", "error_message",
        attrs.alias("attributes"), F.lit(None).cast("string").alias("input"),
        F.to_json(F.col("output").cast("variant")).alias("output"), err.alias("error"),
        F.lit(None).cast("string").alias("otel_trace_id"), F.lit(None).cast("string").alias("otel_span_id"),
        F.lit("default").alias("batch_service"), F.to_date("start_time").alias("day")))


def callbacks_job(spark: SparkSession, data_dir: str, table_root: str) -> str:
    """Pair the framework callbacks and add their spans to the span table."""
    return store_callbacks(spark, callbacks.pair_callbacks(read_table(spark, data_dir, "callbacks")), table_root)


def store_callbacks(spark: SparkSession, paired: DataFrame, table_root: str, base: str | None = None) -> str:
    """Add the spans of paired callbacks to the span table; a repeated run changes nothing."""
    return upsert_into(spark, table_root, errors.backfill_fingerprints(callback_span_rows(paired)), base)


def thoughts_job(spark: SparkSession, data_dir: str, table_root: str) -> str:
    """Fold the logged reasoning steps and write them into the span table."""
    current = _current(spark, table_root, None)
    return store_thoughts(spark, runs.collect_thoughts(read_table(spark, data_dir, "thought_steps"), current),
                          table_root)


def store_thoughts(spark: SparkSession, folded: DataFrame, table_root: str, base: str | None = None) -> str:
    """Write each run root's ordered thoughts into its attributes, as a new snapshot."""
    return upsert_into(spark, table_root, _with_thoughts(_current(spark, table_root, base), folded, "inner"), base)


def _with_thoughts(spans: DataFrame, folded: DataFrame, how: str) -> DataFrame:
    """Span rows with the folded thoughts in their roots' attributes; ``how`` joins them ("left" keeps all spans)."""
    joined = spans.join(folded.select(F.col("root_span_id").alias("span_id"), "thoughts"), "span_id", how)
    thoughts = F.transform("thoughts", lambda t: F.struct(t["thought"].alias("thought"),
                                                           t["action"].alias("action"),
                                                           t["observation"].alias("observation")))
    added = J.with_key("attributes", "thoughts", F.to_variant_object(thoughts))
    attributes = F.when(F.col("thoughts").isNotNull(), added).otherwise(F.col("attributes"))
    return joined.withColumn("attributes", attributes).select(*spans.columns)


def trace_store_job(spark: SparkSession, events: DataFrame, responses: DataFrame, prices: DataFrame, callback_log: DataFrame,
                    steps: DataFrame, table_root: str, quarantine_root: str) -> str:
    """Build one enriched span table from deliveries and from the model-call, callback and reasoning logs.

    Logged model calls take the place of delivered spans with their id. Logged spans without a
    run become runs of their own. Enrichment comes last, so that a logged failure marks its run too.
    Returns the snapshot of the finished table; the delivered spans alone are the snapshot before it.
    """
    delivered = T.read_span_table(spark, ingest_job(spark, events, table_root, quarantine_root))
    logged = links.stored(own_runs(_imported_calls(responses, prices, delivered)).unionByName(
        callback_span_rows(callbacks.pair_callbacks(callback_log))), "logged-spans")
    # Few delivered spans are replaced or get thoughts, so only these take part in joins of whole rows.
    replaced = links.stored(delivered.select("span_id").join(logged.select("span_id"), "span_id", "left_semi"), "replaced")
    kept, maybe = links.set_apart(delivered, replaced)
    combined = kept.unionByName(maybe.join(replaced, "span_id", "left_anti")).unionByName(logged)
    folded = links.stored(runs.collect_thoughts(steps, delivered), "thoughts")
    plain, roots = links.set_apart(combined, folded.select(F.col("root_span_id").alias("span_id")))
    whole = plain.unionByName(_with_thoughts(roots, folded, "left"))
    return T.write_span_table(enrich.enrich(whole).drop("failed_at"), table_root)


# Reports that write

def health_report_job(spark: SparkSession, snapshot: str, out_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      days: int = 7) -> DataFrame:
    """Overview, trend, top failing tools and agents from one snapshot; writes the last three."""
    spans = T.read_span_table(spark, snapshot)
    out = out_dir.rstrip("/")
    stats.daily_trend(spans, as_of, days).write.parquet(f"{out}/daily_trend")
    stats.top_failing_tools(spans).write.parquet(f"{out}/top_failing_tools")
    stats.top_failing_agents(spans).write.parquet(f"{out}/top_failing_agents")
    stats.overview_stats(spans).write.parquet(f"{out}/overview")
    return spark.read.parquet(f"{out}/overview")


def drilldown_job(spark: SparkSession, snapshot: str, run_ids: DataFrame | list[str], out_dir: str) -> DataFrame:
    """The spans of the requested runs; writes their ``summaries`` and ``thoughts`` to ``out_dir``.

    All three come from one snapshot, and from the days on which these runs have spans.
    """
    found = links.stored(runs.run_drilldown(T.read_span_table(spark, snapshot), run_ids), "drilldown")
    days = [r.day for r in found.select(F.to_date("start_time").alias("day")).distinct().collect()]
    spans = T.read_span_table(spark, snapshot).where(F.col("day").isin(days)).join(
        found.select("run_id").distinct(), "run_id", "left_semi")
    runs.run_details(spans).write.parquet(f"{out_dir.rstrip('/')}/summaries")
    runs.explode_thoughts(spans).write.parquet(f"{out_dir.rstrip('/')}/thoughts")
    return found


def append_new(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append the rows whose ``id`` the table at ``path`` lacks; returns the whole table."""
    known = _read_if_exists(spark, path)
    new = rows.dropDuplicates(["id"])
    if known is not None:
        new = new.join(known.select("id"), "id", "left_anti")
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def queue_notifications(spark: SparkSession, firings: DataFrame, rules: DataFrame, path: str) -> DataFrame:
    """Queue a notification for every stored firing that has none in the outbox; returns the outbox.

    Starting from the stored firings makes up for a run that ended between storing
    its firings and queueing their notifications.
    """
    waiting = alerts.unqueued(firings, rules, _read_if_exists(spark, path))
    alerts.route_notifications(waiting).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def alert_cycle_job(spark: SparkSession, requests: DataFrame, spans: DataFrame, state_dir: str,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Register rules, evaluate at as_of with cooldown against stored firings, append new firings
    and queue their notifications. Returns the firings appended by this run.

    Layout under ``state_dir``: ``rules/`` (append-only), ``firings/`` (append-only) and
    ``outbox/``. A rerun at the same as_of appends nothing: the breach is in cooldown
    or its firing id is already stored.
    """
    base = state_dir.rstrip("/")
    rules = append_new(spark, alerts.accepted_rules(requests), f"{base}/rules")
    stored = _read_if_exists(spark, f"{base}/firings")
    earlier = None if stored is None else stored.select(
        F.col("rule_name").alias("name"), F.col("rule_created_at").alias("created_at"), "fired_at")
    firings = alerts.evaluate_rules(rules, spans, as_of, earlier)
    records = alerts.record_firings(firings, stored)
    staged = f"{base}/staging/{uuid.uuid4().hex}"
    records.write.parquet(staged)
    appended = spark.read.parquet(staged)
    appended.write.mode("append").parquet(f"{base}/firings")
    queue_notifications(spark, spark.read.parquet(f"{base}/firings"), rules, f"{base}/outbox")
    return appended.select(*alerts.RECORD_COLUMNS)


__all__ = [
    "alert_cycle_job", "append_new", "backfill_fingerprints_job", "callbacks_job", "drilldown_job", "enrich_job", "envelopes_job",
    "expire_job", "health_report_job", "import_llm_job", "increment_job", "ingest_job", "queue_notifications",
    "reprice_job", "store_callbacks", "store_thoughts", "thoughts_job", "trace_store_job", "upsert_into",
]

