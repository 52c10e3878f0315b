"""Opening single runs, runs that never closed, and posted request bodies."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from faultline.operators import runs
from faultline.operators.envelopes import open_envelopes, opened, split_opened
from faultline.plans import batch, jobs
from faultline.sources import span_table
from tests.conftest import T0, event, events_df

DAY = 86_400


def table(spark, tmp_path, rows):
    events = events_df(spark, [dict(r, batch_pos=k) for k, r in enumerate(rows)])
    return jobs.ingest_job(spark, events, str(tmp_path / "spans"), str(tmp_path / "quarantine"))


def test_a_run_is_read_from_its_days_alone(spark, tmp_path):
    rows = [event(f"{run}{k}", run, start_time=T0 + day * DAY + k, end_time=T0 + day * DAY + k + 1, kind=None if k else "run")
            for run, day in (("a", 0), ("b", 3), ("c", 9)) for k in range(4)]
    rows[1]["error"] = json.dumps({"type": "E", "traceback": 'File "x.py", line 1, in f'})
    rows[0]["attributes"] = json.dumps({"thoughts": [{"thought": "look it up"}]})
    spans = span_table.read_span_table(spark, table(spark, tmp_path, rows))
    one = runs.run_drilldown(spans, ["a", "a", "nobody"])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "day IN (2025-03-03)" in plan.replace("cast(", "") or "(day#" in plan and "= 2025-03-03" in plan
    assert [(r.span_id, r.position, r.traceback) for r in one.orderBy("position").collect()] == [
        ("a0", 0, None), ("a1", 1, 'File "x.py", line 1, in f'), ("a2", 2, None), ("a3", 3, None)]
    # Other requested runs change nothing.
    both = runs.run_drilldown(spans, spark.createDataFrame([("a",), ("c",), ("a",)], "run_id string"))
    assert both.where("run_id = 'a'").exceptAll(one).count() == 0 and both.count() == 8


def test_summaries_and_thoughts_are_written_beside(spark, small_dir, tmp_path):
    snapshot = batch.span_snapshot(spark, small_dir)
    spans = span_table.read_span_table(spark, snapshot)
    ids = [r.run_id for r in spans.select("run_id").distinct().orderBy("run_id").limit(5).collect()]
    found = jobs.drilldown_job(spark, snapshot, ids, str(tmp_path))
    asked = F.col("run_id").isin(ids)
    assert found.count() == spans.where(asked).count()
    for name, report in (("summaries", runs.run_details), ("thoughts", runs.explode_thoughts)):
        want = sorted(map(str, report(spans).where(asked).collect()))
        assert sorted(map(str, spark.read.parquet(str(tmp_path / name)).collect())) == want


def test_unclosed_runs(spark, tmp_path):
    rows = [event("r", "closed", kind="run"), event("x", "closed"),
            event("b", "open", name="plan", start_time=T0, end_time=T0 + 50, attributes={"agent": "planner", "cost_usd": 0.1}),
            event("c", "open", name="search", start_time=T0 + 9, status="error", attributes={"agent": "", "cost_usd": 0.2}),
            event("a", "open", name="first", start_time=T0 + 9, status="ok"), event("n", "plain")]
    got = {r.run_id: r for r in runs.unclosed_runs(span_table.read_span_table(spark, table(spark, tmp_path, rows))).collect()}
    r = got["open"]
    assert set(got) == {"open", "plain"} and got["plain"].agent == "unknown"
    assert (r.agent, r.last_span_id, r.last_step, r.last_status, r.span_count, r.failed_spans, r.cost_usd) == (
        "planner", "c", "search", "error", 3, 1, 0.3)
    assert (r.last_seen_at - r.started_at).total_seconds() == 50


def test_envelopes_open_into_events(spark):
    good = {"span_id": "a", "run_id": "r", "name": "step", "start_time": 5, "attributes": {"tool": "x", "n": [1, None]}, "input": "text",
            "error": None, "status": 7}
    bodies = {1: json.dumps({"events": [good, 5, {}], "service": "shop"}), 2: json.dumps({"events": [good]}), 3: json.dumps({"events": [good]})[:-1],
              4: "[]", 5: '{"events": {}}', 6: None, 7: '{"events": []}', 8: '{"events": [{}], "service": 3} x'}
    posted = spark.createDataFrame([(k, dt.datetime(2025, 3, 3), b) for k, b in bodies.items()], "batch_id long, received_at timestamp, body string")
    events, unreadable = open_envelopes(posted)
    assert sorted(r.batch_id for r in unreadable.collect()) == [3, 4, 5, 6, 8]
    rows = {(r.batch_id, r.batch_pos): r for r in events.collect()}
    assert set(rows) == {(1, 0), (1, 1), (1, 2), (2, 0)}
    r = rows[1, 0]
    assert (r.span_id, r.start_time, r.batch_service, r.input, r.error, r.status, r.kind) == ("a", 5.0, "shop", '"text"', "null", None, None)
    assert json.loads(r.attributes) == good["attributes"] and rows[2, 0].batch_service == "default" and rows[1, 1].span_id is None


def test_a_long_critical_path_and_a_circle(spark, tmp_path):
    rows = [event(f"n{k}", "long", parent_id=f"n{k - 1}" if k else None, start_time=T0 + k) for k in range(700)]
    rows += [event("x", "circle", parent_id="y"), event("y", "circle", parent_id="x", start_time=T0 + 5), event("z", "lone", parent_id="gone")]
    spans = span_table.read_span_table(spark, table(spark, tmp_path, rows))
    got = {}
    for r in sorted(runs.run_critical_path(spans).collect(), key=lambda r: r.position):
        got.setdefault(r.run_id, []).append(r.span_id)
    assert got == {"long": [f"n{k}" for k in range(700)], "circle": ["x", "y"], "lone": ["z"]}


def test_one_stored_pass_gives_events_and_unreadable_bodies(spark, tmp_path):
    # Made-up bodies: two events, none, and one cut short.
    bodies = ['{"events": [{"span_id": "a"}, 7], "service": "s"}', '{"events": []}', '{"events": [{"span']
    posted = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "batch_id long, body string").selectExpr(
        "batch_id", "timestamp_micros(0) AS received_at", "body")
    opened(posted).write.parquet(str(tmp_path / "opened"))
    events, unreadable = split_opened(spark.read.parquet(str(tmp_path / "opened")))
    assert sorted((r.batch_id, r.batch_pos, r.span_id or "", r.batch_service) for r in events.collect()) == [(0, 0, "a", "s"), (0, 1, "", "s")]
    assert [(r.batch_id, r.body) for r in unreadable.collect()] == [(2, bodies[2])]
