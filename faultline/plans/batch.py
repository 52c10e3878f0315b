"""Batch reports over a folder of input tables, one function per report.

Each function takes a SparkSession and the folder holding the raw tables
(``span_events.parquet`` and friends) and returns the report as a DataFrame.
Reports over spans read the day-partitioned span table: :func:`span_snapshot`
runs the ingest job once per set of input files, writes the table under the
session's checkpoint root, and later reports scan it with column and day
pruning. ``ingest_spans`` itself always runs the full ingest from the raw
deliveries. The operators behind every report take DataFrames, so the same
code runs over a span table kept anywhere else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import session
from faultline.operators import alerts, callbacks, enrich, errors, failures, ingest, model_calls, runs, stats
from faultline.operators.common import DEFAULT_AS_OF, as_of_literal
from faultline.plans import jobs
from faultline.sources import read_span_events, read_table, span_table, table_path

# The default start of the deliveries that an incremental load merges.
INCREMENT_SINCE = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_span_events(spark, data_dir)


# Span tables already written in this process, keyed by the input files they came from.
_WRITTEN: dict[tuple, str] = {}


def _input_signature(spark: SparkSession, data_dir: str) -> tuple:
    """(path, size, modification time) of every span_events file: a changed input is a new key."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "span_events"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(path, True)
    files = []
    while it.hasNext():
        st = it.next()
        files.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(files))


def spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The span table of ``data_dir``'s deliveries, as reports read it.

    The ingest job writes the table once (a day-partitioned snapshot under the
    checkpoint root); later reports over the same input files scan it, with
    column pruning and day pruning, instead of re-running ingest.
    """
    return span_table.read_span_table(spark, span_snapshot(spark, data_dir))


def span_snapshot(spark: SparkSession, data_dir: str) -> str:
    """Path of the span-table snapshot for ``data_dir``'s current input files (written on first use)."""
    session.prepare(spark)
    key = (spark.sparkContext.applicationId, session.checkpoint_root(spark), _input_signature(spark, data_dir))
    path = _WRITTEN.get(key)
    if path is None or span_table.latest_snapshot(spark, path.rsplit("/", 1)[0]) is None:
        path = jobs.ingest_job(spark, raw_events(spark, data_dir), session.scratch_path(spark, "spans"),
                               session.scratch_path(spark, "quarantine"))
        _WRITTEN[key] = path
    return path


def _base(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """(table, snapshot) that a job changes: it adds a snapshot to the table, and reports go on reading this one."""
    snapshot = span_snapshot(spark, data_dir)
    return snapshot.rsplit("/", 1)[0], snapshot


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back, so that several steps can use it."""
    path = f"{session.scratch_path(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Ingest

def read_span_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.read_span_batches(raw_events(spark, data_dir))


def validate_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_spans(raw_events(spark, data_dir))


def flatten_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.flatten_spans(raw_events(spark, data_dir))


def promote_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    promoted = ingest.promote_orphans(raw_events(spark, data_dir))
    return promoted.select("batch_id", "batch_pos", "span_id", "run_id", "parent_id", "kind", "agent",
                           "promoted")


def upsert_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.upsert_spans(raw_events(spark, data_dir))


def ingest_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ingest from the raw deliveries: writes the span table and the quarantine, reads the table."""
    return span_table.read_span_table(spark, _built_snapshot(spark, data_dir))


# Errors

def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.normalize_messages(spans(spark, data_dir))


def fingerprint_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in the stored table's missing fingerprints, then list every error's."""
    filled = jobs.backfill_fingerprints_job(spark, *_base(spark, data_dir))
    return errors.fingerprint_errors(span_table.read_span_table(spark, filled))


def fingerprint_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.fingerprint_drift(spans(spark, data_dir))


def filter_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.filter_errors(spans(spark, data_dir)).select("span_id", "run_id", "fingerprint",
                                                               "start_time")


def error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.error_groups(spans(spark, data_dir))


def error_group_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.error_group_reach(spans(spark, data_dir))


def error_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.error_feed(spans(spark, data_dir))


def error_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.error_feed_totals(errors.error_feed(spans(spark, data_dir)))


def error_group_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.error_group_daily(spans(spark, data_dir))


def new_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.new_error_groups(spans(spark, data_dir))


def approx_affected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.approx_affected_runs(spans(spark, data_dir))


def tool_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.tool_outages(spans(spark, data_dir))


def failure_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.failure_origins(spans(spark, data_dir))


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.failure_recovery(spans(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.compare_runs(spans(spark, data_dir))


def merge_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.merge_suggestions(spans(spark, data_dir))


# Runs

def pick_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.pick_roots(spans(spark, data_dir))


def run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_rollup(spans(spark, data_dir))


def first_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.first_error(spans(spark, data_dir))


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_summaries(spans(spark, data_dir))


def filter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.filter_runs(spans(spark, data_dir))


def list_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.list_runs(spans(spark, data_dir))


def run_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_spans(spans(spark, data_dir))


def run_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_details(spans(spark, data_dir))


def trace_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.trace_timeline(spans(spark, data_dir))


def trace_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    session.checkpoint_root(spark)
    return runs.trace_depths(spans(spark, data_dir))


def tail_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.tail_sample(spans(spark, data_dir))


def explode_thoughts(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.explode_thoughts(spans(spark, data_dir))


def collect_thoughts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the logged steps and store each list in its run root's attributes; returns the lists."""
    root, base = _base(spark, data_dir)
    steps = read_table(spark, data_dir, "thought_steps")
    folded = _stored(runs.collect_thoughts(steps, span_table.read_span_table(spark, base)), "thoughts")
    jobs.store_thoughts(spark, folded, root, base)
    return folded


def run_drilldown(spark: SparkSession, data_dir: str, run_ids: list[str] | None = None) -> DataFrame:
    """Open the given runs, by default the sample run of every error group."""
    snapshot = span_snapshot(spark, data_dir)
    if run_ids is None:
        groups = errors.error_groups(span_table.read_span_table(spark, snapshot))
        run_ids = groups.select(F.col("sample_run_id").alias("run_id"))
    return jobs.drilldown_job(spark, snapshot, run_ids, session.scratch_path(spark, "drilldown"))


def unclosed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.unclosed_runs(spans(spark, data_dir))


# Statistics

def overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.overview_stats(spans(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.daily_trend(spans(spark, data_dir))


def top_failing_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_failing_tools(spans(spark, data_dir))


def top_failing_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_failing_agents(spans(spark, data_dir))


def agent_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.agent_daily_runs(runs.run_summaries(spans(spark, data_dir)))


def tool_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.tool_latency_quantiles(spans(spark, data_dir))


def tool_failure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.tool_failure_daily(spans(spark, data_dir))


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.service_health(spans(spark, data_dir))


# Enrichment

def enrich_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched span table and report on it."""
    enriched = jobs.enrich_job(spark, *_base(spark, data_dir))
    return enrich.enriched_report(span_table.read_span_table(spark, enriched))


def inherit_run_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.inherit_run_context(spans(spark, data_dir))


def propagate_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.propagate_failure(spans(spark, data_dir))


def derive_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.derive_durations(spans(spark, data_dir))


def locate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.locate_failures(spans(spark, data_dir))


def cap_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.cap_payloads(spans(spark, data_dir))


# Model calls and framework callbacks

def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return model_calls.extract_llm_usage(read_table(spark, data_dir, "llm_responses"))


def extract_llm_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _usage(spark, data_dir)


def price_llm_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    priced = model_calls.price_llm_calls(_usage(spark, data_dir), read_table(spark, data_dir, "prices"))
    return priced.drop("_micro_usd", "_start_time")


def price_llm_calls_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    priced = model_calls.price_llm_calls(_usage(spark, data_dir), read_table(spark, data_dir, "prices"),
                                         match="longest")
    return priced.drop("_micro_usd", "_start_time")


def daily_model_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    priced = model_calls.price_llm_calls(_usage(spark, data_dir), read_table(spark, data_dir, "prices"))
    return model_calls.daily_model_cost(priced)


def import_llm_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged model calls into the span table and read their spans back from it."""
    usage = _usage(spark, data_dir)
    table = jobs.import_llm_job(spark, data_dir, *_base(spark, data_dir))
    stored = span_table.read_span_table(spark, table).join(usage.select("span_id"), "span_id", "left_semi")
    return stored.select(*model_calls.IMPORTED_COLUMNS)


def reprice_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the stored model calls anew and report each day's change."""
    return jobs.reprice_job(spark, read_table(spark, data_dir, "prices"), span_snapshot(spark, data_dir))[1]


def pair_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair starts with their ends and add the spans to the span table; returns the pairs."""
    session.prepare(spark)
    paired = _stored(callbacks.pair_callbacks(read_table(spark, data_dir, "callbacks")), "callbacks")
    jobs.store_callbacks(spark, paired, *_base(spark, data_dir))
    return paired


# Alerts

def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return alerts.accepted_rules(read_table(spark, data_dir, "rule_requests"))


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return alerts.validate_rules(read_table(spark, data_dir, "rule_requests"))


def register_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted rules to the rules table and read it."""
    path = f"{session.scratch_path(spark, 'alerts')}/rules"
    return jobs.append_new(spark, _rules(spark, data_dir), path).select(*alerts.RULE_COLUMNS)


def list_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.list_rules(register_rules(spark, data_dir))


def scope_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    m = alerts.scope_metrics(_rules(spark, data_dir), spans(spark, data_dir))
    return m.select("name", "created_at", "total", "errors", "failure_rate")


def evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    fired = alerts.evaluate_rules(_rules(spark, data_dir), spans(spark, data_dir))
    return fired.select(*alerts.FIRING_COLUMNS)


def _replayed(spark: SparkSession, data_dir: str) -> DataFrame:
    times = read_table(spark, data_dir, "evaluation_times")
    return alerts.replay(_rules(spark, data_dir), spans(spark, data_dir), times)


def replay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replayed(spark, data_dir).select(*alerts.FIRING_COLUMNS)


def recent_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.recent_firings(_replayed(spark, data_dir))


def apply_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches at the default clock that survive the replayed history's earlier firings."""
    rules, sp = _rules(spark, data_dir), spans(spark, data_dir)
    earlier = _replayed(spark, data_dir).where(F.col("fired_at") < as_of_literal(DEFAULT_AS_OF))
    kept = alerts.apply_cooldown(alerts.breaches(rules, sp), earlier)
    return kept.select(*alerts.FIRING_COLUMNS)


def record_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all rules, append the firings to their table and read it."""
    fired = alerts.evaluate_rules(_rules(spark, data_dir), spans(spark, data_dir))
    path = f"{session.scratch_path(spark, 'alerts')}/firings"
    return jobs.append_new(spark, alerts.firing_records(fired), path)


def route_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a notification for each stored firing and read the outbox."""
    path = f"{session.scratch_path(spark, 'alerts')}/outbox"
    return jobs.queue_notifications(spark, record_firings(spark, data_dir), _rules(spark, data_dir), path)


# Jobs that write tables (into fresh folders under the session's checkpoint root)

def _built_snapshot(spark: SparkSession, data_dir: str) -> str:
    root = session.scratch_path(spark, "spans")
    return jobs.ingest_job(spark, raw_events(spark, data_dir), root, session.scratch_path(spark, "quarantine"))


def ingest_increment(spark: SparkSession, data_dir: str, since: dt.datetime = INCREMENT_SINCE) -> DataFrame:
    """Store the deliveries received before ``since``, merge all others and list the spans that changed."""
    events = raw_events(spark, data_dir)
    new = F.col("received_at") >= as_of_literal(since)
    quarantine = session.scratch_path(spark, "quarantine")
    stored = jobs.ingest_job(spark, events.where(~new), session.scratch_path(spark, "spans"), quarantine)
    return jobs.increment_job(spark, events.where(new), stored, quarantine)[1]


def build_trace_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched table of all deliveries and logs and total it per agent."""
    logs = [read_table(spark, data_dir, t) for t in ("llm_responses", "prices", "callbacks", "thought_steps")]
    built = jobs.trace_store_job(spark, raw_events(spark, data_dir), *logs, session.scratch_path(spark, "store"),
                                 session.scratch_path(spark, "quarantine"))
    return stats.agent_totals(span_table.read_span_table(spark, built))


def expire_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove old runs from the span table and report each day's change."""
    return jobs.expire_job(spark, span_snapshot(spark, data_dir))[1]


def write_span_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the span table by day and read every row back (an unbounded range)."""
    stored = span_table.read_span_table(spark, _built_snapshot(spark, data_dir))
    return stored.select("span_id", "run_id", "day", "start_time", "service", "agent", "status")


def export_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stored span as a line of JSON and read the lines back."""
    path = f"{session.scratch_path(spark, 'export')}/events"
    lines = spark.read.text(span_table.write_events_json(span_table.export_spans(spans(spark, data_dir)), path))
    return lines.select(F.get_json_object("value", "$.span_id").alias("span_id"), F.col("value").alias("event"))


def health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview, trend and top failing tools and agents, all from one span-table snapshot."""
    snapshot = span_snapshot(spark, data_dir)
    return jobs.health_report_job(spark, snapshot, session.scratch_path(spark, "health"))


def alert_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    requests = read_table(spark, data_dir, "rule_requests")
    return jobs.alert_cycle_job(spark, requests, spans(spark, data_dir), session.scratch_path(spark, "alerts"))


# Further reports

def model_failure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.model_failure_daily(spans(spark, data_dir))


def error_group_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.error_group_spikes(spans(spark, data_dir))


def slowest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.slowest_runs(spans(spark, data_dir))


def tool_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.tool_latency_daily(spans(spark, data_dir))


def retry_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.retry_storms(spans(spark, data_dir))


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_critical_path(spans(spark, data_dir))
