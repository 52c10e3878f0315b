from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from faultline.operators import alerts, ingest
from faultline.plans import batch, jobs
from faultline.sources import SCHEMAS, read_table
from tests.conftest import event, events_df

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 3, 10, tzinfo=UTC)


def requests_df(spark, rows):
    full = []
    for r in rows:
        d = {"name": "rule", "condition": "total > 1", "scope": None, "window_minutes": None,
             "channel": "log", "webhook_url": None, "enabled": None,
             "requested_at": dt.datetime(2025, 3, 1, tzinfo=UTC)}
        d.update(r)
        full.append(d)
    return spark.createDataFrame(full, SCHEMAS["rule_requests"])


def test_condition_grammar(spark):
    conds = ["error_count<2", "failure_rate   >=   .25", "total >", "latency < 5", "total 5",
             "5 < total", "total > 3 and total < 9", " total<.5 ", "total > 5.", "total > -1", "total > 1e3",
             "Failure_Rate > 0.2", "total != 3", ""]
    rows = [{"name": f"r{i}", "condition": c} for i, c in enumerate(conds)]
    rows.append({"name": "hook", "condition": "total > 1", "channel": None})
    got = {r.name: r for r in alerts.validate_rules(requests_df(spark, rows)).collect()}
    reasons = [got[f"r{i}"].reject_reason for i in range(len(conds))]
    assert reasons == [None, None, "bad_condition", "unknown_metric", "bad_condition", "bad_condition",
                       "bad_condition", None, "bad_condition", "bad_condition", "bad_condition",
                       "unknown_metric", "bad_condition", "bad_condition"]
    assert got["r7"].threshold == 0.5 and got["r7"].comparator == "<" and got["r7"].metric == "total"
    assert got["hook"].reject_reason == "missing_webhook_url"


def _roots_at(spark, minutes):
    rows = [event(f"s{m}", f"run{m}", batch_pos=i, kind="run",
                  start_time=(BASE + dt.timedelta(minutes=m)).timestamp())
            for i, m in enumerate(minutes)]
    return ingest.ingest_spans(events_df(spark, rows))


def test_cooldown_is_sequential(spark):
    minutes = [0, 40, 60, 80, 130, 141]
    spans = _roots_at(spark, minutes)
    rules = alerts.accepted_rules(requests_df(spark, [{"name": "busy", "condition": "total >= 1",
                                                       "window_minutes": 60}]))
    times = spark.createDataFrame([(BASE + dt.timedelta(minutes=m),) for m in minutes], "as_of timestamp")
    fired = alerts.replay_alerts(rules, spans, times).collect()
    got = sorted(int((r.fired_at.replace(tzinfo=UTC) - BASE).total_seconds() // 60) for r in fired)
    assert got == [0, 80, 141]


def test_firings_of_several_lists_stay_complete(spark, monkeypatch):
    monkeypatch.setattr(alerts, "FIRINGS_PER_LIST", 3)
    minutes = list(range(0, 20, 2))
    rules = alerts.accepted_rules(requests_df(spark, [{"name": "busy", "condition": "total >= 0", "window_minutes": 1}]))
    times = spark.createDataFrame([(BASE + dt.timedelta(minutes=m),) for m in minutes], "as_of timestamp")
    fired = alerts.replay_alerts(rules, _roots_at(spark, [0]), times).collect()
    assert sorted(int((r.fired_at.replace(tzinfo=UTC) - BASE).total_seconds() // 60) for r in fired) == minutes


def test_message_and_empty_window(spark):
    spans = _roots_at(spark, [0])
    rules = alerts.accepted_rules(requests_df(spark, [
        {"name": "quiet", "condition": "total < 1", "window_minutes": 60},
        {"name": "scoped", "condition": "error_count >= 0", "scope": {"tool": "t1", "agent": "a1"},
         "channel": "webhook", "webhook_url": "https://example.invalid/hook"}]))
    at = BASE + dt.timedelta(days=1)
    fired = {r.name: r for r in alerts.evaluate_rules(rules, spans, at).collect()}
    assert fired["quiet"].message == "Alert 'quiet': total = 0.0 < 1.0 over 60m"
    assert fired["scoped"].message == "Alert 'scoped': error_count = 0.0 >= 0.0 over 60m [tool=t1] [agent=a1]"
    notes = {r.name: r for r in alerts.route_notifications(alerts.evaluate_rules(rules, spans, at)).collect()}
    assert notes["quiet"].destination == "log" and notes["quiet"].body.startswith("ALERT Alert 'quiet'")
    assert notes["scoped"].destination == "https://example.invalid/hook"


def _brute_force(spans, rules, times):
    """Replay by hand: every rule at every time, bounded window, sequential cooldown."""
    out = []
    for rule in rules:
        w = rule.window_minutes * 60
        last = None
        for t in sorted(times):
            if not rule.enabled or t < rule.created_at.timestamp():
                continue
            tool = rule.scope_tool or None
            agent = rule.scope_agent or None
            if tool:
                scope = [s for s in spans if s.kind == "tool" and s.tool == tool]
            elif agent:
                scope = [s for s in spans if s.kind == "run" and s.agent == agent]
            else:
                scope = [s for s in spans if s.kind == "run"]
            inside = [s for s in scope if t - w <= s.start <= t]
            total, errors = len(inside), sum(1 for s in inside if s.status == "error")
            rate = 0.0 if total == 0 else (20000 * errors + total) // (2 * total) / 10000
            value = {"failure_rate": rate, "error_count": float(errors), "total": float(total)}[rule.metric]
            op, th = rule.comparator, rule.threshold
            hit = {">": value > th, ">=": value >= th, "<": value < th, "<=": value <= th, "==": value == th}[op]
            if hit and (last is None or last < t - w):
                out.append((rule.name, round(t), value))
                last = t
    return sorted(out)


def test_replay_matches_brute_force(spark, small_dir):
    spans = batch.spans(spark, small_dir)
    rules = alerts.accepted_rules(read_table(spark, small_dir, "rule_requests"))
    times = read_table(spark, small_dir, "evaluation_times").where(
        F.minute("as_of").isin(0) & (F.hour("as_of") % 6 == 0))
    fired = alerts.replay_alerts(rules, spans, times)
    got = sorted((r.name, round(r.fired_at.replace(tzinfo=UTC).timestamp()), r.value) for r in fired.collect())
    plain = [s for s in spans.select("kind", "tool", "agent", "status",
                                     (F.unix_micros("start_time") / 1e6).alias("start")).collect()]
    tlist = [r.as_of.replace(tzinfo=UTC).timestamp() for r in times.collect()]
    want = _brute_force(plain, rules.collect(), tlist)
    assert got == want and len(got) > 0


def test_alert_cycle_is_idempotent(spark, small_dir, tmp_path):
    requests = read_table(spark, small_dir, "rule_requests")
    spans = batch.spans(spark, small_dir)
    first = jobs.alert_cycle_job(spark, requests, spans, str(tmp_path / "alerts")).collect()
    again = jobs.alert_cycle_job(spark, requests, spans, str(tmp_path / "alerts")).collect()
    assert len(first) > 0 and again == []
    assert len({r.id for r in first}) == len(first)


def test_firings_of_one_rule_are_more_than_a_window_apart(spark, small_dir):
    spans = batch.spans(spark, small_dir)
    rules = alerts.accepted_rules(read_table(spark, small_dir, "rule_requests"))
    times = read_table(spark, small_dir, "evaluation_times")
    fired = alerts.replay(rules, spans, times).collect()
    windows = {r.id: r.window_minutes for r in rules.collect()}
    by_rule = {}
    for r in fired:
        by_rule.setdefault(r.id, []).append(r.fired_at.replace(tzinfo=UTC).timestamp())
    assert by_rule
    for rid, ts in by_rule.items():
        ts.sort()
        assert all(b - a > windows[rid] * 60 for a, b in zip(ts, ts[1:]))


def test_deliver_hands_rows_to_the_sender(spark):
    rows = [("log", "ALERT a"), ("https://example.invalid/hook", '{"rule": "b"}')]
    df = spark.createDataFrame(rows, "destination string, body string")
    acc = spark.sparkContext.accumulator(0)

    def send(destination, body):
        acc.add(1)

    alerts.deliver(df, send)
    assert acc.value == 2


def test_one_extreme_rule_leaves_the_others_alone(spark):
    from faultline.functions import fmt

    spans = ingest.ingest_spans(events_df(spark, [event("a", kind="run", start_time=BASE.timestamp())]))
    rules = [{"name": "usual", "condition": "total > 0"},
             {"name": "endless", "condition": "total < 1000000000000000000000", "window_minutes": 2**31 - 1}]
    fired = alerts.evaluate_rules(alerts.accepted_rules(requests_df(spark, rules)), spans, BASE + dt.timedelta(minutes=5))
    assert {r.name: r.message for r in fired.collect()} == {
        "usual": "Alert 'usual': total = 1.0 > 0.0 over 60m",
        "endless": "Alert 'endless': total = 1.0 < 1000000000000000000000.0 over 2147483647m"}
    numbers = {1e20: "1" + "0" * 20 + ".0", 1.5e300: "15" + "0" * 299 + ".0", -2.5e-7: "-0.00000025", 12345678.9: "12345678.9",
               0.5: "0.5", 1e-300: "0." + "0" * 299 + "1"}
    rows = spark.createDataFrame([(v,) for v in numbers], "v double").select("v", fmt.plain_number("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == numbers
