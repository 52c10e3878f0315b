from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from faultline.operators import alerts, ingest
from faultline.plans import batch
from faultline.sources import read_table
from faultline.streaming import ingest as S
from tests.conftest import T0, event, events_df


def _split_deliveries(spark, small_dir, out_dir, parts=4):
    """Lay the deliveries out as several files in arrival order, as a collector would."""
    events = batch.raw_events(spark, small_dir)
    ordered = events.withColumn("_r", F.unix_micros("received_at"))
    cuts = ordered.approxQuantile("_r", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_r") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("_r") <= edges[i + 1])
        path = os.path.join(out_dir, f"part-{i}")
        ordered.where(cond).drop("_r").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, landing, upto):
    """Move the first ``upto`` delivery files into the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"span_events-{i:03d}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


def test_stream_ingest_restart_equals_batch(spark, small_dir, tmp_path):
    paths = _split_deliveries(spark, small_dir, str(tmp_path / "parts"))
    landing, base = str(tmp_path / "landing"), tmp_path / "state"
    _stage(paths, landing, 2)
    for upto in (2, 4):
        _stage(paths, landing, upto)
        q = S.start_stream_ingest(S.span_event_stream(spark, landing), str(base / "log"), str(base / "q"),
                                  str(base / "ckpt"), available_now=True)
        q.awaitTermination()
    streamed = S.compact_log(spark, str(base / "log"))
    expected = batch.spans(spark, small_dir)
    assert streamed.count() == expected.count()
    assert streamed.exceptAll(expected.select(*streamed.columns)).count() == 0
    q = S.read_quarantine(spark, str(base / "q"))
    assert q.count() == ingest.quarantine(batch.raw_events(spark, small_dir)).count()


def test_stream_alerts_equal_batch_form(spark, small_dir, tmp_path):
    paths = _split_deliveries(spark, small_dir, str(tmp_path / "parts"))
    landing, base = str(tmp_path / "landing"), tmp_path / "state"
    rules = alerts.accepted_rules(read_table(spark, small_dir, "rule_requests"))
    for upto in (1, 4):
        _stage(paths, landing, upto)
        q = S.start_stream_alerts(S.span_event_stream(spark, landing), rules, str(base / "alerts"),
                                  str(base / "ckpt"), available_now=True)
        q.awaitTermination()
    streamed = S.stream_firings(spark, str(base / "alerts"))
    events = batch.raw_events(spark, small_dir)
    valid = ingest.flatten_fields(ingest.split_valid(ingest.checked_events(events))[0])
    times = events.select(F.col("received_at").alias("as_of")).distinct()
    expected = alerts.delivery_alerts(rules, alerts.span_versions(valid), times).select(*streamed.columns)
    assert sorted(streamed.collect()) == sorted(expected.collect())


def test_stream_error_groups_count_first_deliveries(spark, small_dir, tmp_path):
    paths = _split_deliveries(spark, small_dir, str(tmp_path / "parts"))
    landing, base = str(tmp_path / "landing"), tmp_path / "state"
    _stage(paths, landing, 4)
    q = S.start_stream_error_groups(S.span_event_stream(spark, landing), str(base / "deltas"),
                                    str(base / "ckpt"), available_now=True)
    q.awaitTermination()
    got = S.current_error_groups(spark, str(base / "deltas"))
    events = batch.raw_events(spark, small_dir)
    flat = ingest.with_fingerprint(ingest.flatten_fields(ingest.split_valid(ingest.checked_events(events))[0]))
    w = Window.partitionBy("span_id").orderBy(*ingest.DELIVERY_ORDER)
    first = flat.withColumn("_n", F.row_number().over(w)).where("_n = 1")
    failed = first.where((F.col("status") == "error") & F.col("fingerprint").isNotNull())
    want = failed.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("count"),
                                             F.min("start_time").alias("first_seen"),
                                             F.max("start_time").alias("last_seen"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_stream_error_groups_survive_a_restart(spark, small_dir, tmp_path):
    paths = _split_deliveries(spark, small_dir, str(tmp_path / "parts"))
    landing, base = str(tmp_path / "landing"), tmp_path / "state"
    for upto in (2, 4):
        _stage(paths, landing, upto)
        q = S.start_stream_error_groups(S.span_event_stream(spark, landing), str(base / "deltas"),
                                        str(base / "ckpt"), available_now=True)
        q.awaitTermination()
    got = S.current_error_groups(spark, str(base / "deltas"))
    events = batch.raw_events(spark, small_dir)
    flat = ingest.with_fingerprint(ingest.flatten_fields(ingest.split_valid(ingest.checked_events(events))[0]))
    w = Window.partitionBy("span_id").orderBy(*ingest.DELIVERY_ORDER)
    first = flat.withColumn("_n", F.row_number().over(w)).where("_n = 1")
    want = first.where((F.col("status") == "error") & F.col("fingerprint").isNotNull()).groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("count"), F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_stream_error_groups_count_long_spans_and_late_copies_once(spark, tmp_path):
    day = 86_400
    failed = dict(status="error", error={"type": "Timeout", "message": "late"})
    deliveries = [
        [event("a", start_time=T0, **failed)],
        [event("b", batch_id=2, start_time=T0 + 20 * day, **failed)],
        [event("c", batch_id=3, start_time=T0 + 30 * day, **failed)],
        # A span that ran for weeks, and a copy of the first one.
        [event("d", batch_id=4, start_time=T0 + day, end_time=T0 + 30 * day, **failed),
         event("a", batch_id=4, batch_pos=1, start_time=T0, **failed)]]
    for i, rows in enumerate(deliveries):
        events_df(spark, rows).coalesce(1).write.parquet(str(tmp_path / "in" / f"{i}"))
    # One file, and so one delivery, per micro-batch.
    q = S.start_stream_error_groups(S.span_event_stream(spark, str(tmp_path / "in" / "*")),
                                    str(tmp_path / "deltas"), str(tmp_path / "ckpt"), available_now=True)
    q.awaitTermination()
    assert [r["count"] for r in S.current_error_groups(spark, str(tmp_path / "deltas")).collect()] == [4]


def test_an_earlier_delivery_that_comes_later_takes_a_failure_back(spark, tmp_path):
    failed = dict(status="error", error={"type": "Timeout", "message": "late"})
    # One file, and so one micro-batch, each: span "a" had not failed as first delivered.
    deliveries = [[event("a", batch_id=2, **failed), event("b", batch_id=2, batch_pos=1, **failed)], [event("a", batch_id=1)]]
    for i, rows in enumerate(deliveries):
        events_df(spark, rows).coalesce(1).write.parquet(str(tmp_path / "in" / f"{i}"))
        q = S.start_stream_error_groups(S.span_event_stream(spark, str(tmp_path / "in" / "*")),
                                        str(tmp_path / "changes"), str(tmp_path / "ckpt"), available_now=True)
        q.awaitTermination()
        assert [r["count"] for r in S.current_error_groups(spark, str(tmp_path / "changes")).collect()] == [2 - i]
