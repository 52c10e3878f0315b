"""The stored span table under merges, replacements and removals."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from faultline.operators import ingest
from faultline.plans import batch, jobs
from faultline.sources import span_table
from tests.conftest import T0, event, events_df

DAY = 86_400


def at(seconds):
    return dt.datetime.fromtimestamp(T0 + seconds, dt.timezone.utc)


def rows(spark, snapshot):
    return sorted(map(str, span_table.read_stored(spark, snapshot).collect()))


def folders(spark, snapshot):
    return span_table._day_folders(spark, snapshot)


def deliveries(seed=3):
    """Made-up deliveries that resend spans with other values and days, late and in disorder."""
    rnd = random.Random(seed)
    return [event(f"s{rnd.randrange(25)}", f"r{rnd.randrange(6)}", batch_id=k, received_at=at(rnd.randrange(40)),
                  start_time=rnd.choice([T0, T0 + DAY, T0 + 5 * DAY, None]), status=rnd.choice(["ok", "error"])) for k in range(90)]


@pytest.mark.parametrize("seed", [1, 2])
def test_loads_in_any_order_give_the_table_of_all_deliveries(spark, tmp_path, seed):
    events = deliveries(seed)
    whole = jobs.ingest_job(spark, events_df(spark, events), str(tmp_path / "whole"), str(tmp_path / "q"))
    random.Random(seed).shuffle(events)
    parts = [events[:40], events[40:60], events[60:], events[40:60]]
    snapshot = jobs.ingest_job(spark, events_df(spark, parts[0]), str(tmp_path / "merged"), str(tmp_path / "q"))
    for part in parts[1:]:
        snapshot, changed = jobs.increment_job(spark, events_df(spark, part), snapshot, str(tmp_path / "q"))
    assert rows(spark, snapshot) == rows(spark, whole)
    assert changed.count() == 0  # the last load came a second time


def test_increment_keeps_untouched_days_and_reports_moves(spark, tmp_path):
    first = [event("stays", start_time=T0), event("moves", start_time=T0 + DAY), event("beside", start_time=T0 + DAY),
             event("newer", start_time=T0 + 2 * DAY, received_at=at(900))]
    later = [event("moves", start_time=T0 + 3 * DAY, received_at=at(500_000), status="error"), event("new", start_time=T0 + 3 * DAY),
             event("newer", start_time=T0 + 2 * DAY, received_at=at(1)), event("bad", name=None)]
    before = jobs.ingest_job(spark, events_df(spark, first), str(tmp_path / "t"), str(tmp_path / "q"))
    after, changed = jobs.increment_job(spark, events_df(spark, later), before, str(tmp_path / "q"))
    got = {r.span_id: (r.change, str(r.old_day), str(r.new_day), r.status) for r in changed.collect()}
    assert got == {"moves": ("replaced", "2025-03-04", "2025-03-06", "error"), "new": ("added", "None", "2025-03-06", "ok")}
    old, new = folders(spark, before), folders(spark, after)
    assert old["2025-03-03"] == new["2025-03-03"] and old["2025-03-05"] == new["2025-03-05"]
    assert {r.span_id: str(r.day) for r in span_table.read_span_table(spark, after).collect()} == {
        "stays": "2025-03-03", "beside": "2025-03-04", "newer": "2025-03-05", "moves": "2025-03-06", "new": "2025-03-06"}
    assert spark.read.parquet(str(tmp_path / "q")).where("reject_reason = 'missing_name'").count() == 1


def test_added_spans_leave_their_days_files_as_they_are(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(span_table, "MAX_FOLDERS_PER_DAY", 3)
    snapshot = jobs.ingest_job(spark, events_df(spark, [event("s0"), event("t", start_time=T0 + DAY)]), str(tmp_path / "t"), str(tmp_path / "q"))
    counts = []
    for k in range(1, 5):
        before = folders(spark, snapshot)
        snapshot, _ = jobs.increment_job(spark, events_df(spark, [event(f"s{k}")]), snapshot, str(tmp_path / "q"))
        after = folders(spark, snapshot)
        assert after["2025-03-04"] == before["2025-03-04"]
        counts.append((len(after["2025-03-03"]), set(before["2025-03-03"]) <= set(after["2025-03-03"])))
        assert {r.span_id for r in span_table.read_span_table(spark, snapshot).collect()} == {"t", *(f"s{i}" for i in range(k + 1))}
    assert counts == [(2, True), (3, True), (1, False), (2, True)]


def test_expired_runs_leave_whole(spark, tmp_path):
    events = [event("a1", "old", start_time=T0), event("a2", "old", start_time=T0 + DAY), event("b1", "long", start_time=T0),
              event("b2", "long", start_time=T0 + 20 * DAY), event("c", "new", start_time=T0 + 20 * DAY)]
    before = jobs.ingest_job(spark, events_df(spark, events), str(tmp_path / "t"), str(tmp_path / "q"))
    after, report = jobs.expire_job(spark, before, as_of=at(20 * DAY))
    assert sorted(map(tuple, report.collect())) == [
        (dt.date(2025, 3, 3), 1, 1, 1), (dt.date(2025, 3, 4), 1, 0, 1), (dt.date(2025, 3, 23), 0, 2, 0)]
    assert {r.span_id for r in span_table.read_span_table(spark, after).collect()} == {"b1", "b2", "c"}
    assert folders(spark, before)["2025-03-23"] == folders(spark, after)["2025-03-23"]
    again, report = jobs.expire_job(spark, after, as_of=at(20 * DAY))
    assert again == after and report.agg(F.sum("removed_spans")).first()[0] == 0


def test_export_keeps_the_agent_of_an_orphan(spark):
    import json

    spans = ingest.ingest_spans(events_df(spark, [
        event("a", None, name="importer", duration_ms=float("nan")), event("b", attributes={"agent": "planner", "n": 1})]))
    sent = {r.span_id: json.loads(r.event) for r in span_table.export_spans(spans).collect()}
    assert sent["a"]["attributes"] == {"agent": "importer"} and sent["a"]["duration_ms"] is None
    assert sent["b"]["attributes"] == {"agent": "planner", "n": 1}
    e = sent["a"]
    again = ingest.ingest_spans(events_df(spark, [event("a", e["run_id"], name=e["name"], kind=e["kind"], attributes=e["attributes"])]))
    assert again.first().agent == "importer" and again.first().run_id == "orphan-a"


def test_reports_over_an_empty_or_invalid_table(spark, tmp_path):
    empty, invalid = str(tmp_path / "empty"), str(tmp_path / "invalid")
    events_df(spark, []).write.parquet(f"{empty}/span_events.parquet")
    events_df(spark, [event("a", name=None), event(None)]).write.parquet(f"{invalid}/span_events.parquet")
    for data in (empty, invalid):
        assert tuple(batch.overview_stats(spark, data).first()) == (0, 1, 0, 0, 0)
        assert tuple(batch.error_feed_totals(spark, data).first()) == (0, 0)
        for report in (batch.run_details, batch.error_feed, batch.trace_depths, batch.enrich_spans, batch.ingest_increment,
                       batch.expire_runs, batch.run_spans, batch.ingest_spans):
            assert report(spark, data).count() == 0
