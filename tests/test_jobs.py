from __future__ import annotations

import json
import shutil

from pyspark.sql import functions as F

from faultline.plans import batch, jobs
from faultline.sources import read_table, span_table
from tests.conftest import T0, event, events_df


def test_jobs_chain_new_snapshots(spark, small_dir, tmp_path):
    root = str(tmp_path / "spans")
    first = jobs.ingest_job(spark, batch.raw_events(spark, small_dir), root, str(tmp_path / "quarantine"))
    base = span_table.read_span_table(spark, first)
    n = base.count()

    enriched = jobs.enrich_job(spark, root)
    assert enriched != first and span_table.latest_snapshot(spark, root) == enriched
    e = span_table.read_span_table(spark, enriched)
    assert e.count() == n
    assert e.where(F.col("duration_ms").isNull() & F.col("end_time").isNotNull()).count() == 0

    with_thoughts = jobs.thoughts_job(spark, small_dir, root)
    t = span_table.read_span_table(spark, with_thoughts)
    assert t.count() == n
    rooted = [r for r in t.where(F.col("attributes").contains('"thoughts"')).select("attributes").collect()]
    assert rooted and all(isinstance(json.loads(r.attributes)["thoughts"], list) for r in rooted)

    imported = jobs.import_llm_job(spark, small_dir, root)
    i = span_table.read_span_table(spark, imported)
    assert i.count() >= n and i.where(F.col("name").startswith("openai.")).count() > 0

    paired = jobs.callbacks_job(spark, small_dir, root)
    c = span_table.read_span_table(spark, paired)
    assert c.count() > i.count() - 1
    assert c.groupBy("span_id").count().where("count > 1").count() == 0


def test_notifications_left_out_by_an_ended_cycle_are_queued_by_the_next(spark, small_dir, tmp_path):
    requests = read_table(spark, small_dir, "rule_requests")
    spans = batch.spans(spark, small_dir)
    whole, ended = tmp_path / "whole", tmp_path / "ended"
    assert jobs.alert_cycle_job(spark, requests, spans, str(whole)).count() > 0
    # The state of a cycle that ended after storing its firings, before queueing notifications.
    for table in ("rules", "firings"):
        shutil.copytree(whole / table, ended / table)
    assert jobs.alert_cycle_job(spark, requests, spans, str(ended)).count() == 0
    want = sorted(spark.read.parquet(str(whole / "outbox")).collect())
    assert sorted(spark.read.parquet(str(ended / "outbox")).collect()) == want != []
    jobs.alert_cycle_job(spark, requests, spans, str(ended))
    assert sorted(spark.read.parquet(str(ended / "outbox")).collect()) == want


def test_enrichment_clears_every_error_field_of_a_failed_root(spark, tmp_path):
    rows = [event("root", kind="run", error={"type": "E", "message": "root"}, status="error",
                  attributes={"agent": "planner"}),
            event("leaf", batch_pos=1, parent_id="root", kind="tool", status="error",
                  error={"type": "E", "message": "leaf"}, attributes={"tool": "search"})]
    root = str(tmp_path / "spans")
    jobs.ingest_job(spark, events_df(spark, rows), root, str(tmp_path / "quarantine"))
    got = {r.span_id: r for r in span_table.read_span_table(spark, jobs.enrich_job(spark, root)).collect()}
    cleared = got["root"]
    assert (cleared.status, cleared.error, cleared.error_type, cleared.error_message) == ("error", None, None, None)
    assert json.loads(got["leaf"].attributes) == {"agent": "planner", "tool": "search"}
    assert got["leaf"].error_message == "leaf"


def test_new_prices_reach_stored_calls_and_leave_other_days_alone(spark, tmp_path):
    def call(name, day, status="ok", kind="llm", **attributes):
        return event(name, kind=kind, status=status, start_time=T0 + 86400 * day, attributes=attributes)

    rows = [call("own", 0, model="m-1", prompt_tokens=10, completion_tokens=5, cost_usd=9.5),
            call("nested", 0, model="m-1", token_usage={"prompt_tokens": 7}),
            call("odd", 0, model="m-1", prompt_tokens=-1, completion_tokens=2.5, token_usage={"completion_tokens": 4}),
            call("unlisted", 1, prompt_tokens=1000), call("right", 2, model="m-1", prompt_tokens=1000, cost_usd=0.003),
            call("failed", 2, status="error", prompt_tokens=5), call("text", 2, prompt_tokens="5"), call("tool", 2, kind="tool", prompt_tokens=5)]
    root = str(tmp_path / "spans")
    before = jobs.ingest_job(spark, events_df(spark, [dict(r, batch_pos=k) for k, r in enumerate(rows)]), root, str(tmp_path / "quarantine"))
    prices = spark.createDataFrame([(1, "m-", 3000, 5000)], "priority int, prefix string, prompt_nano_usd long, completion_nano_usd long")
    after, changes = jobs.reprice_job(spark, prices, before)
    assert sorted(tuple(r)[1:] for r in changes.collect()) == [
        ("m-1", 1, 0, 0.003, 0.003), ("m-1", 3, 3, 9.5, 0.000096), ("unknown", 1, 1, 0.0, 0.001)]
    stored = {r.span_id: r for r in span_table.read_span_table(spark, after).collect()}
    costs = {"own": 0.000055, "nested": 0.000021, "odd": 0.00002, "unlisted": 0.001}
    assert {k: r.cost_usd for k, r in stored.items()} == costs | {"right": 0.003, "failed": 0, "text": 0, "tool": 0}
    assert all(json.loads(stored[k].attributes)["cost_usd"] == v for k, v in costs.items())
    folders = [json.loads(open(s.removeprefix("file:")).read()) for s in (before, after)]
    assert {day for day in folders[0] if folders[0][day] != folders[1][day]} == {"2025-03-03", "2025-03-04"}
    assert jobs.reprice_job(spark, prices, after)[0] == after


def test_the_trace_store_joins_all_logs_and_is_the_same_when_built_again(spark, small_dir, tmp_path):
    logs = [read_table(spark, small_dir, t) for t in ("llm_responses", "prices", "callbacks", "thought_steps")]
    events = batch.raw_events(spark, small_dir)
    built = [span_table.read_span_table(spark, jobs.trace_store_job(spark, events, *logs, str(tmp_path / name), str(tmp_path / f"bad-{name}")))
             for name in ("one", "two")]
    assert built[0].exceptAll(built[1]).isEmpty() and built[1].exceptAll(built[0]).isEmpty()
    spans = built[0]
    assert spans.count() == spans.select("span_id").distinct().count() > batch.spans(spark, small_dir).count()
    assert spans.where("coalesce(run_id, '') = ''").isEmpty()
    calls = logs[0].select("span_id").distinct()
    assert spans.join(calls, "span_id").where("name like 'openai.%'").count() == calls.count()
    thinking = spans.where(F.get_json_object("attributes", "$.thoughts").isNotNull())
    folded = batch.collect_thoughts(spark, small_dir)
    assert not folded.isEmpty() and folded.join(thinking, F.col("root_span_id") == thinking["span_id"], "left_anti").isEmpty()
