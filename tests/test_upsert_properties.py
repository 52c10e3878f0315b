"""Upsert laws over generated deliveries: order-free, idempotent, a repeat changes nothing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from faultline.operators import ingest
from tests.conftest import T0, event, events_df

UTC = dt.timezone.utc

deliveries = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d"]),       # span id
              st.integers(min_value=1, max_value=5),       # batch id
              st.integers(min_value=0, max_value=3),       # position in the batch
              st.integers(min_value=0, max_value=2),       # arrival minute
              st.sampled_from([None, 1.0, 2.5]),           # duration
              st.sampled_from(["ok", "error", None]),      # status
              st.booleans()),                              # valid
    min_size=1, max_size=12)


def _rows(spec):
    rows, seen = [], set()
    for span, batch_id, pos, minute, duration, status, valid in spec:
        if (batch_id, pos) in seen:  # one event per delivery position
            continue
        seen.add((batch_id, pos))
        rows.append(event(span, "r", batch_id=batch_id, batch_pos=pos, duration_ms=duration, status=status,
                          name="step" if valid else None, start_time=T0 + minute,
                          received_at=dt.datetime(2025, 3, 3, 1, minute, tzinfo=UTC)))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=deliveries)
def test_upsert_laws(spark, spec):
    rows = _rows(spec)
    once = sorted(ingest.ingest_spans(events_df(spark, rows)).collect())
    assert sorted(ingest.ingest_spans(events_df(spark, list(reversed(rows)))).collect()) == once
    assert sorted(ingest.ingest_spans(events_df(spark, rows + rows)).collect()) == once
    valid = [r for r in rows if r["name"] is not None]
    expected = {}
    for r in sorted(valid, key=lambda r: (r["received_at"], r["batch_id"], r["batch_pos"])):
        expected[r["span_id"]] = r
    assert {r.span_id: r.duration_ms for r in once} == {k: v["duration_ms"] for k, v in expected.items()}
