from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from faultline.operators import enrich, errors, ingest, runs, stats
from faultline.operators.common import rank_within
from tests.conftest import T0, event, events_df


def _spans(spark, rows):
    for i, r in enumerate(rows):
        r["batch_pos"] = i
    return ingest.ingest_spans(events_df(spark, rows))


def test_a_failed_step_shows_in_the_detail_but_not_in_the_list(spark):
    rows = [
        event("plan-trip", "trip", name="travel desk", kind="run", start_time=T0, attributes={"agent": "travel", "service": "desk"}),
        event("ask-dates", "trip", name="chat", kind="llm", start_time=T0 + 2, attributes={"cost_usd": 0.25}),
        event("book", "trip", name="book flight", kind="tool", start_time=T0 + 7, status="error", error={"type": "SeatTaken"},
              attributes={"tool": "flights", "cost_usd": 0.5}),
        event("retry", "trip", name="book flight", kind="tool", start_time=T0 + 8, status="error", error={"message": "no type"}),
        event("count", "stock", name="inventory", kind="run", start_time=T0 + 60, attributes={"agent": "clerk"}),
        event("stray", "no-root", kind="tool", status="error", start_time=T0 + 90, error={"type": "Lost"}),
    ]
    spans = _spans(spark, rows)
    listed = {r.run_id: r for r in runs.run_summaries(spans).collect()}
    opened = {r.run_id: r for r in runs.run_details(spans).collect()}
    assert set(listed) == {"trip", "stock"} and set(opened) == {"trip", "stock", "no-root"}
    assert [(t["trip"].status, t["trip"].error_count, t["trip"].error_type, t["trip"].cost_usd) for t in (listed, opened)] == [
        ("ok", 2, "SeatTaken", 0.75), ("error", 2, "SeatTaken", 0.75)]
    assert (listed["trip"].service, listed["stock"].span_count, opened["no-root"].agent) == ("desk", 1, "unknown")


def test_error_groups_sample_and_reach(spark):
    rows = [
        event("b", "r1", kind="tool", status="error", start_time=T0, attributes={"agent": "agent_a", "tool": "search"},
              error={"type": "TimeoutError", "message": "timed out after 12ms"}),
        event("a", "r2", kind="tool", status="error", start_time=T0, attributes={"agent": "agent_a", "tool": "search"},
              error={"type": "TimeoutError", "message": "timed out after 999ms"}),
        event("c", "r3", kind="tool", status="error", start_time=T0 + 5, attributes={"agent": "agent_b", "tool": "search"},
              error={"type": "TimeoutError", "message": "timed out after 5ms"}),
        event("d", "r4", kind="tool", status="ok", start_time=T0, error={"type": "X"}),
        event("e", "r5", kind="tool", status="error", start_time=T0, error={"message": "no type"}),
    ]
    groups = {r.fingerprint: r for r in errors.error_groups(_spans(spark, rows)).collect()}
    a = groups["8475b08117c37737"]
    assert a["count"] == 2 and a.sample_run_id == "r2"
    assert groups["8c869638c7214d06"]["count"] == 1
    untyped = [g for g in groups.values() if g.error_type == "UnknownError"]
    assert len(untyped) == 1 and sum(g["count"] for g in groups.values()) == 4
    feed = errors.error_feed(_spans(spark, rows)).collect()
    assert [r.position for r in feed] == list(range(len(feed)))
    assert feed[0].last_seen >= feed[-1].last_seen
    totals = errors.error_feed_totals(errors.error_feed(_spans(spark, rows))).first()
    assert (totals.groups, totals.failures) == (3, 4)


def test_rank_within_matches_row_number(spark):
    rnd = random.Random(7)
    rows = [(f"r{rnd.randint(0, 3)}", float(rnd.randint(0, 50)), f"s{i:04d}") for i in range(600)]
    rows += [("hot", float(i % 17), f"h{i:04d}") for i in range(900)]
    df = spark.createDataFrame(rows, "run_id string, start_time double, span_id string")
    got = rank_within(df, "run_id", ["start_time", "span_id"], partitions=7)
    w = Window.partitionBy("run_id").orderBy("start_time", "span_id")
    want = df.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_timeline_single_open_span(spark):
    spans = _spans(spark, [event("only", "r", kind="run", end_time=None)])
    r = runs.trace_timeline(spans).first()
    assert (r.position, r.left_pct, r.width_pct) == (0, 0.0, 1.5)


def test_trace_depths_with_cycle_and_dangling(spark):
    rows = [event("a", "r"), event("b", "r", parent_id="a"), event("c", "r", parent_id="b"),
            event("d", "r", parent_id="missing"), event("x", "r", parent_id="y"),
            event("y", "r", parent_id="x"), event("z", "r", parent_id="x"), event("self", "r", parent_id="self")]
    got = {r.span_id: (r.depth, r.top_span_id) for r in runs.trace_depths(_spans(spark, rows)).collect()}
    assert got["a"] == (0, "a") and got["b"] == (1, "a") and got["c"] == (2, "a")
    assert got["d"] == (0, "d") and got["self"] == (0, "self")
    assert got["x"] == (None, None) and got["y"] == (None, None) and got["z"] == (None, None)


def test_tail_sample_laws(spark, small_dir):
    from faultline.plans import batch
    spans = batch.spans(spark, small_dir)
    everything = runs.tail_sample(spans, rate=1.0).count()
    assert everything == spans.count()
    kept = runs.tail_sample(spans, rate=0.0, seed=0)
    failed_runs = spans.where(F.col("status") == "error").select("run_id").distinct()
    assert failed_runs.join(kept.select("run_id").distinct(), "run_id", "left_anti").count() == 0
    split = spans.join(kept.select("run_id").distinct(), "run_id", "left_semi").count()
    assert split == kept.count()


def test_sampling_bucket(spark):
    df = spark.createDataFrame([("r1",)], "run_id string")
    b = df.select(F.conv(F.substring(F.md5(F.concat(F.lit("0:"), "run_id")), 1, 8), 16, 10).alias("b")).first().b
    assert int(b) == 3464864109


def test_failure_propagation_and_inheritance(spark):
    rows = [event("root", "r", kind="run", start_time=T0, attributes={"agent": "boss"},
                  error={"type": "KeyError", "message": "x"}),
            event("kid", "r", kind="tool", status="error", start_time=T0 + 1, error={"type": "KeyError"}),
            event("kid2", "r", kind="tool", start_time=T0 + 2, parent_id=None, duration_ms=None,
                  end_time=T0 + 2.5)]
    spans = _spans(spark, rows)
    prop = {r.span_id: r for r in enrich.propagate_failure(spans).collect()}
    assert prop["root"].status == "error" and prop["root"].error is None
    kept = {r.span_id: r for r in enrich.propagate_failure(spans, retain=True).collect()}
    assert kept["root"].error is not None
    inh = {r.span_id: r for r in enrich.inherit_run_context(spans).collect()}
    assert inh["kid2"].agent == "boss" and inh["kid2"].parent_id == "root"
    dur = {r.span_id: r for r in enrich.derive_durations(spans).collect()}
    assert dur["kid2"].duration_ms == 500.0 and dur["kid2"].derived


def test_cap_payloads(spark):
    import json
    long_in = "x" * 8193
    rows = [event("a", input=json.dumps("y" * 8192)), event("b", input=json.dumps(long_in)),
            event("c", input=json.dumps(["z" * 9000]))]
    got = {r.span_id: r for r in enrich.cap_payloads(_spans(spark, rows)).collect()}
    assert not got["a"].input_cut and not got["c"].input_cut
    assert got["b"].input_cut and json.loads(got["b"].input) == "x" * 8192 + "...<truncated 1 chars>"


def test_overview_empty_and_rates(spark):
    empty = _spans(spark, [event("x", "r", kind="tool")])
    o = stats.overview_stats(empty).first()
    assert (o.total_runs, o.success_rate, o.error_rate, o.avg_latency_ms, o.total_cost_usd) == (0, 1.0, 0.0, 0.0, 0.0)
    ends = [("w1", "ok", 40.0), ("w2", "error", 80.0), ("w3", "ok", None), ("w4", "failed", 61.0)]
    rows = [event(f"{run}-top", run, kind="run", status=status, duration_ms=ms) for run, status, ms in ends]
    rows += [event(f"call{k}", "w1", kind="tool", status=status, attributes={"tool": tool})
             for k, (tool, status) in enumerate([("mail", "ok"), ("mail", "error"), ("mail", "error"), ("maps", "error")])]
    o = stats.overview_stats(_spans(spark, rows)).first()
    assert (o.total_runs, o.error_rate, o.success_rate, o.avg_latency_ms) == (4, 0.25, 0.75, 60.33)
    tools = [(t.name, t.error_rate) for t in stats.top_failing_tools(_spans(spark, rows)).collect()]
    assert tools == [("mail", 0.6667), ("maps", 1.0)]


def test_approximate_reports_stay_within_bounds(spark, small_dir):
    from faultline.plans import batch
    spans = batch.spans(spark, small_dir)
    exact = {r.fingerprint: r.n for r in errors.filter_errors(spans).groupBy("fingerprint")
             .agg(F.countDistinct("run_id").alias("n")).collect()}
    approx = {r.fingerprint: r.runs_estimate for r in errors.approx_affected_runs(spans).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    durations = {}
    for r in spans.where((F.col("kind") == "tool") & F.col("tool").isNotNull()
                         & F.col("duration_ms").isNotNull()).select("tool", "duration_ms").collect():
        durations.setdefault(r.tool, []).append(r.duration_ms)
    for q in stats.tool_latency_quantiles(spans).collect():
        values = sorted(durations[q.tool])
        n = len(values)
        assert q.calls == n and q.p50_ms <= q.p95_ms <= q.p99_ms
        for p, got in ((0.5, q.p50_ms), (0.95, q.p95_ms), (0.99, q.p99_ms)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - target) <= max(0.01 * n, 1) for rank in ranks)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from faultline.plans import batch
    spans = batch.spans(spark, small_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(errors.error_feed(spans.repartition(1)).collect())
        details_one = sorted(runs.run_details(spans.repartition(1)).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(errors.error_feed(spans.repartition(7, "span_id")).collect())
        details_many = sorted(runs.run_details(spans.repartition(7, "span_id")).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and details_one == details_many


def test_previous_within_matches_lag(spark):
    from faultline.operators.common import previous_within
    rnd = random.Random(3)
    rows = [(f"g{rnd.randint(0, 5)}", i, rnd.randint(0, 99)) for i in range(400)]
    rows += [("hot", 1000 + i, i % 13) for i in range(1200)]
    df = spark.createDataFrame(rows, "g string, seq long, v long")
    got = previous_within(df, "g", ["seq"], "v", "prev")
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("g").orderBy("seq")))
    assert sorted(got.select("g", "seq", "v", "prev").collect()) == sorted(want.collect())
    got_desc = previous_within(df, "g", [F.col("seq").desc()], "v", "nxt")
    want_desc = df.withColumn("nxt", F.lead("v").over(Window.partitionBy("g").orderBy("seq")))
    assert sorted(got_desc.select("g", "seq", "v", "nxt").collect()) == sorted(want_desc.collect())


def test_tool_latency_daily_within_rank_tolerance(spark, small_dir):
    from faultline.plans import batch
    spans = batch.spans(spark, small_dir)
    groups = {}
    for r in spans.where((F.col("kind") == "tool") & F.col("tool").isNotNull() & F.col("duration_ms").isNotNull()) \
            .select("tool", F.to_date("start_time").alias("day"), "duration_ms").collect():
        groups.setdefault((r.tool, r.day), []).append(r.duration_ms)
    out = stats.tool_latency_daily(spans).collect()
    assert len(out) == len(groups)
    for q in out:
        values = sorted(groups[(q.tool, q.day)])
        n = len(values)
        assert q.calls == n and q.p50_ms <= q.p95_ms
        for p, got in ((0.5, q.p50_ms), (0.95, q.p95_ms)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - math.ceil(p * n)) <= max(0.01 * n, 1) for rank in ranks)


def test_retry_storms(spark):
    err = {"type": "TimeoutError", "message": "timed out"}
    rows = [event(f"s{i}", "loop", kind="tool", status="error", start_time=T0 + 60 * i,
                  attributes={"tool": "search"}, error=err) for i in range(4)]
    rows += [event("s9", "loop", kind="tool", status="error", start_time=T0 + 3600,
                   attributes={"tool": "search"}, error=err),
             event("o1", "calm", kind="tool", status="error", start_time=T0, attributes={"tool": "search"},
                   error=err)]
    got = errors.retry_storms(_spans(spark, rows)).collect()
    assert [(r.run_id, r.tool, r.failures) for r in got] == [("loop", "search", 4)]


def test_run_critical_path_matches_a_walk(spark, small_dir):
    from faultline.plans import batch
    spans = batch.spans(spark, small_dir)
    rows = spans.select("run_id", "span_id", "parent_id", F.unix_micros(F.coalesce("end_time", "start_time"))
                        .alias("end")).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, {})[r.span_id] = r
    want = {}
    for run, members in by_run.items():
        target = min(members.values(), key=lambda r: (-r.end, r.span_id)).span_id
        chain, seen = [target], {target}
        while True:
            parent = members[chain[-1]].parent_id
            if parent is None or parent not in members or parent in seen:
                break
            chain.append(parent)
            seen.add(parent)
        want[run] = list(reversed(chain))
    got = {}
    for r in sorted(runs.run_critical_path(spans).collect(), key=lambda r: (r.run_id, r.position)):
        got.setdefault(r.run_id, []).append(r.span_id)
    assert got == want


def test_only_spans_that_lack_something_are_joined_to_their_run(spark):
    spans = _spans(spark, [
        event("root", kind="run", status="ok", attributes={"agent": "a"}), event("whole", parent_id="root", status="error", attributes={"agent": "b"}),
        event("bare", parent_id="root"), event("loose", attributes={"agent": "b"})])
    assert {r.span_id: r._root_id for r in enrich._with_roots(spans).collect()} == {
        "root": "root", "whole": None, "bare": "root", "loose": "root"}
    assert {r.span_id: (r.agent, r.parent_id, r.status) for r in enrich.enrich(spans).collect()} == {
        "root": ("a", None, "error"), "whole": ("b", "root", "error"), "bare": ("a", "root", "ok"), "loose": ("b", "root", "ok")}
