from __future__ import annotations

import datetime as dt
import json

from faultline.operators import callbacks, model_calls
from faultline.sources import SCHEMAS

UTC = dt.timezone.utc
T = dt.datetime(2025, 3, 5, 12, tzinfo=UTC)

# Invented models and prices, in nano-USD per token, matched in priority order.
PRICES = [(1, "ember-2", 2000, 7000), (2, "ember-2-small", 100, 400), (3, "quartz", 5000, 9000),
          (4, "quartz-mini", 700, 800)]


def _responses(spark, rows):
    full = []
    for span_id, model, usage, error in rows:
        response = None if error else json.dumps({"model": model, "usage": usage})
        full.append({"span_id": span_id, "run_id": "r", "model": model, "start_time": T, "latency_ms": 12.345,
                     "messages": "[]", "response": response, "error": json.dumps(error) if error else None})
    return spark.createDataFrame(full, SCHEMAS["llm_responses"])


def test_prices_first_and_longest(spark):
    usage = {"prompt_tokens": 1000, "completion_tokens": 1000}
    rows = [("a", "ember-2", usage, None), ("b", "ember-2-may", {"prompt_tokens": 1000}, None),
            ("c", "ember-2-small", usage, None), ("d", "quartz-mini", usage, None), ("e", "mystery", usage, None),
            ("f", "EMBER-2", usage, None), ("g", "ember-2", None, {"type": "RateLimitError", "message": "slow"})]
    calls = model_calls.extract_llm_usage(_responses(spark, rows))
    prices = spark.createDataFrame(PRICES, SCHEMAS["prices"])
    first = {r.span_id: r.cost_usd for r in model_calls.price_llm_calls(calls, prices).collect()}
    longest = {r.span_id: r.cost_usd for r in model_calls.price_llm_calls(calls, prices, "longest").collect()}
    assert first == {"a": 0.009, "b": 0.002, "c": 0.009, "d": 0.014, "e": 0.003, "f": 0.003}
    assert longest["c"] == 0.0005 and longest["d"] == 0.0015 and longest["e"] == 0.003
    failed = [r for r in calls.collect() if r.span_id == "g"][0]
    assert failed.status == "error" and failed.prompt_tokens is None and failed.error_type == "RateLimitError"
    b = [r for r in calls.collect() if r.span_id == "b"][0]
    assert (b.prompt_tokens, b.completion_tokens, b.total_tokens, b.latency_ms) == (1000, 0, 1000, 12.35)


def test_callback_pairing(spark):
    def row(seq, phase, payload, cid="c1"):
        return {"callback_id": cid, "run_id": "r", "seq": seq, "ts": T + dt.timedelta(seconds=seq),
                "kind": "llm", "phase": phase, "name": None, "payload": json.dumps(payload)}
    rows = [row(1, "start", {"prompts": ["a"]}), row(2, "start", {"prompts": ["b"]}),
            row(3, "end", {"output": "x" * 2500, "token_usage": {"prompt_tokens": 3}}),
            row(4, "end", {"output": "late"}), row(4, "end", {"output": "late"}),
            row(5, "error", {"type": "KeyError", "message": "k"}, cid="c2"),
            row(6, "start", {}, cid="c3")]
    spans = callbacks.pair_callbacks(spark.createDataFrame(rows, SCHEMAS["callbacks"])).collect()
    assert len(spans) == 1
    s = spans[0]
    assert (s.start_seq, s.end_seq, s.name, s.status) == (2, 3, "langchain.llm", "ok")
    assert len(s.output) == 2000 and json.loads(s.token_usage) == {"prompt_tokens": 3}
