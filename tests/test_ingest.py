from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from faultline.operators import ingest, links
from tests.conftest import T0, event, events_df


def _reasons(spark, rows, atomic=False):
    out = ingest.validate_spans(events_df(spark, rows), atomic=atomic).orderBy("batch_id", "batch_pos")
    return [r.reject_reason for r in out.collect()]


def test_reject_reasons_in_order(spark):
    rows = [
        event(None, batch_pos=0),
        event("s1", None, batch_pos=1),
        event("s2", batch_pos=2, name=None),
        event("s3", batch_pos=3, start_time=float("nan")),
        event("s4", batch_pos=4, attributes="[1, 2]"),
        event("s5", batch_pos=5, attributes='{"agent": "a"'),  # made-up truncated JSON
        event("s6", batch_pos=6, error='"boom"'),
        event("s7", batch_pos=7, input="{not json"),  # made-up broken JSON
        event("s8", batch_pos=8, error="null", input='""', attributes=None),
        event("", "", batch_pos=9, name=""),
    ]
    assert _reasons(spark, rows) == [
        "missing_span_id", "missing_run_id", "missing_name", "missing_start_time", "bad_attributes",
        "bad_attributes", "bad_error", "bad_payload", None, None]


def test_atomic_rejects_the_whole_delivery(spark):
    rows = [event("a", batch_pos=0), event("b", batch_pos=1, name=None), event("c", batch_pos=2),
            event("d", batch_id=2, batch_pos=0)]
    assert _reasons(spark, rows) == [None, "missing_name", None, None]
    assert _reasons(spark, rows, atomic=True) == ["batch_rejected", "missing_name", "batch_rejected", None]


def test_latest_delivery_wins_even_across_days(spark):
    day2 = T0 + 86_400
    rows = [event("s", batch_id=1, start_time=T0, duration_ms=1.0),
            event("s", batch_id=2, start_time=day2, duration_ms=2.0),
            event("s", batch_id=3, start_time=T0, duration_ms=3.0, name=None)]  # invalid resend
    spans = ingest.ingest_spans(events_df(spark, rows)).collect()
    assert len(spans) == 1
    assert spans[0].duration_ms == 2.0 and spans[0].day == dt.date(2025, 3, 4)


def test_upsert_is_idempotent_and_order_free(spark):
    rows = [event(f"s{i % 3}", batch_id=i, batch_pos=0, duration_ms=float(i)) for i in range(1, 7)]
    once = ingest.ingest_spans(events_df(spark, rows))
    twice = ingest.ingest_spans(events_df(spark, rows + list(reversed(rows))))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted((r.span_id, r.duration_ms) for r in once.collect()) == [
        ("s0", 6.0), ("s1", 4.0), ("s2", 5.0)]


def test_promote_orphans(spark):
    rows = [event("o1", None, batch_pos=0, name="lonely", kind="tool", parent_id="p"),
            event("o2", "", batch_pos=1, attributes={"agent": "helper"}),
            event("c1", "r1", batch_pos=2, attributes={"agent": ""})]
    out = {r.span_id: r for r in ingest.promote_orphans(ingest.read_span_batches(events_df(spark, rows))).collect()}
    assert out["o1"].run_id == "orphan-o1" and out["o1"].kind == "run" and out["o1"].parent_id is None
    assert out["o1"].agent == "lonely" and out["o2"].agent == "helper" and out["o1"].promoted
    assert out["c1"].run_id == "r1" and out["c1"].agent == "" and not out["c1"].promoted


def test_flatten_fields_and_defaults(spark):
    rows = [
        event("a", batch_pos=0, attributes={"service": "prod", "agent": "x ", "cost_usd": 0.25, "tool": 5},
              error={"type": "KeyError", "message": "k 12", "fingerprint": "client-fp"}),
        event("b", batch_pos=1, attributes={"service": 3, "cost_usd": "0.5"}, error={}),
        event("c", batch_pos=2, error={"message": "no type"}, status="ERROR"),
        event("d", batch_pos=3, batch_service="envelope", error={"type": "E", "fingerprint": ""}),
    ]
    spans = {r.span_id: r for r in ingest.ingest_spans(events_df(spark, rows)).collect()}
    a, b, c, d = spans["a"], spans["b"], spans["c"], spans["d"]
    assert (a.service, a.agent, a.tool, a.cost_usd, a.fingerprint) == ("prod", "x ", None, 0.25, "client-fp")
    assert (b.service, b.cost_usd, b.error, b.fingerprint) == ("default", 0.0, None, None)
    assert c.status == "ERROR" and c.error_type is None and len(c.fingerprint) == 16
    assert d.service == "default" and d.batch_service == "envelope" and len(d.fingerprint) == 16
    assert a.kind == "span" and a.status == "ok"


def test_quarantine_once_per_position(spark):
    rows = [event("a", batch_pos=0, name=None), event("a", batch_pos=0, name=None), event("b", batch_pos=1)]
    q = ingest.quarantine(events_df(spark, rows))
    assert q.count() == 1 and q.first().reject_reason == "missing_name"


def test_timestamps_are_utc_micros(spark):
    rows = [event("a", start_time=1743374299.9956105, end_time=None)]
    s = ingest.ingest_spans(events_df(spark, rows)).select(F.unix_micros("start_time").alias("u"), "day").first()
    assert s.u == 1743374299995610 and s.day == dt.date(2025, 3, 30)


def test_export_round_trip(spark, small_dir):
    import json

    from faultline.plans import batch
    from faultline.sources import span_table

    spans = batch.spans(spark, small_dir)
    exported = span_table.export_spans(spans)
    rows = []
    for i, r in enumerate(exported.collect()):
        e = json.loads(r.event)
        assert isinstance(e["attributes"], dict)

        def text(v):
            return None if v is None else json.dumps(v)

        rows.append(event(e["span_id"], e["run_id"], batch_pos=i, name=e["name"], kind=e["kind"],
                          status=e["status"], start_time=e["start_time"], end_time=e["end_time"],
                          duration_ms=e["duration_ms"], attributes=text(e["attributes"]),
                          input=text(e["input"]), output=text(e["output"]), error=text(e["error"]),
                          parent_id=e["parent_id"], otel_trace_id=e["otel_trace_id"],
                          otel_span_id=e["otel_span_id"]))
    again = ingest.ingest_spans(events_df(spark, rows))
    cols = ["span_id", "run_id", "parent_id", "name", "kind", "status", "start_time", "end_time", "duration_ms",
            "service", "agent", "tool", "model", "cost_usd", "fingerprint", "error_type", "error_message", "day"]
    assert sorted(again.select(*cols).collect()) == sorted(spans.select(*cols).collect())


def test_span_table_range_read(spark, small_dir, tmp_path):
    from faultline.plans import batch
    from faultline.sources import span_table

    spans = batch.spans(spark, small_dir)
    path = span_table.write_span_table(spans, str(tmp_path / "table"))
    lo = dt.datetime(2025, 3, 10, 12, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2025, 3, 12, tzinfo=dt.timezone.utc)
    got = span_table.read_span_table(spark, path, lo, hi)
    want = spans.where((F.col("start_time") >= F.lit(lo)) & (F.col("start_time") < F.lit(hi)))
    assert sorted(got.collect()) == sorted(want.collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan


def test_only_spans_that_came_again_are_ranked(spark, monkeypatch):
    rows = [event(f"s{k % 7}", batch_id=k, status=str(k)) for k in range(10)] + [event("bad", name=None, start_time=float("inf"), error="x")]
    flat = links.stored(ingest.flat_events(ingest.checked_events(events_df(spark, rows))), "test-flat")
    valid, bad = ingest.split_flat(flat)
    want = {(f"s{k % 7}", str(k)) for k in range(3, 10)}
    once, again = links.set_apart(valid, valid.groupBy("span_id").count().where("count > 1"))
    assert (once.count(), again.count()) == (4, 6)
    assert {(r.span_id, r.status) for r in ingest.latest_of_stored(valid).collect()} == want
    monkeypatch.setattr(links, "MAX_BROADCAST_IDS", 1)
    assert [(r.span_id, r.status) for r in ingest.latest_of_stored(valid).orderBy("span_id").collect()] == sorted(want)
    refused = bad.first()
    assert (refused.span_id, refused.start_time, refused.error, refused.reject_reason) == ("bad", float("inf"), "x", "missing_name")
    assert set(bad.columns) == set(ingest.quarantine(events_df(spark, rows)).columns)
