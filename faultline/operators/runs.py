"""Runs: roots, rollups, summaries, the run list, drill-down, timelines and sampling.

A run is the set of spans sharing a ``run_id``; there is no runs table. One run
can hold a large share of all spans (a runaway agent), so per-run work is done
with partial aggregates and joins back on ``run_id`` (split by adaptive
execution's skew-join rule), and ranks inside a run use a range-partitioned
rank instead of a window over the whole run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions import exact as E
from faultline.functions import json as J
from faultline.operators.common import (
    as_of_literal, is_root_kind, pick_roots, positioned, rank_within, root_key,
)
from faultline.operators.links import ancestors, chain_ends, stored

DEFAULT_LIMIT = 50
MAX_LIMIT = 500


def _rollup_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("span_count"),
        F.count_if(F.col("error").isNotNull()).cast("long").alias("error_count"),
        E.money(F.sum(E.as_sum_decimal("cost_usd"))).alias("cost_usd"),
    ]


def _first_typed_error() -> Column:
    return F.min(F.when(F.col("error_type").isNotNull(),
                        F.struct("start_time", "span_id", "error_type")))


def run_rollup(spans: DataFrame) -> DataFrame:
    """Per run: spans, spans with an error payload and cost rounded half-up to 6 places."""
    return spans.groupBy("run_id").agg(*_rollup_aggregates())


def first_error(spans: DataFrame) -> DataFrame:
    """Per run with a typed error: the earliest such span and its type."""
    typed = spans.where(F.col("error_type").isNotNull())
    best = typed.groupBy("run_id").agg(F.min(F.struct("start_time", "span_id", "error_type")).alias("_e"))
    return best.select("run_id", F.col("_e")["span_id"].alias("span_id"),
                       F.col("_e")["error_type"].alias("error_type"))


def _blank_to(c: str, default: str) -> Column:
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(default)).otherwise(F.col(c))


SUMMARY_COLUMNS = [
    "root_span_id", "run_id", "agent", "service", "status", "start_time", "end_time",
    "duration_ms", "task", "span_count", "error_count", "cost_usd", "error_type",
]


def _summaries_for(roots: DataFrame, spans: DataFrame) -> DataFrame:
    rollup = spans.groupBy("run_id").agg(*_rollup_aggregates(),
                                         _first_typed_error()["error_type"].alias("_first_type"))
    root_cols = roots.select("span_id", "run_id", "agent", "service", "status", "start_time",
                             "end_time", "duration_ms", "input", "error_type")
    joined = root_cols.join(rollup, "run_id", "left")
    return joined.select(
        F.col("span_id").alias("root_span_id"), "run_id",
        _blank_to("agent", "unknown").alias("agent"),
        _blank_to("service", "default").alias("service"),
        _blank_to("status", "ok").alias("status"),
        "start_time", "end_time", "duration_ms", F.col("input").alias("task"),
        F.coalesce("span_count", F.lit(0)).cast("long").alias("span_count"),
        F.coalesce("error_count", F.lit(0)).cast("long").alias("error_count"),
        F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd"),
        F.coalesce(F.col("error_type"), F.col("_first_type")).alias("error_type"),
    )


def run_summaries(spans: DataFrame) -> DataFrame:
    """One row per kind='run' span with its run's rollup, as the run list shows it."""
    return _summaries_for(spans.where(is_root_kind()), spans)


def _root_filter(agent: str | None, status: str | None, service: str | None,
                 start: dt.datetime | None, end: dt.datetime | None) -> Column:
    cond = is_root_kind()
    for c, v in (("agent", agent), ("status", status), ("service", service)):
        if v is not None:
            cond = cond & (F.col(c) == v)
    if start is not None:
        lo = as_of_literal(start)
        cond = cond & (F.col("start_time") >= lo) & (F.col("day") >= F.to_date(lo))
    if end is not None:
        hi = as_of_literal(end)
        cond = cond & (F.col("start_time") <= hi) & (F.col("day") <= F.to_date(hi))
    return cond


def filter_runs(spans: DataFrame, agent: str | None = None, status: str | None = None,
                service: str | None = None, start: dt.datetime | None = None,
                end: dt.datetime | None = None) -> DataFrame:
    """Roots matching stored values exactly and start <= start_time <= end (day-pruned)."""
    roots = spans.where(_root_filter(agent, status, service, start, end))
    return roots.select(F.col("span_id").alias("root_span_id"), "run_id", "start_time")


def list_runs(spans: DataFrame, agent: str | None = None, status: str | None = None,
              service: str | None = None, start: dt.datetime | None = None,
              end: dt.datetime | None = None, offset: int = 0, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """A page of run summaries, newest first.

    The page is cut from the filtered roots first (a top-k), and only the page's
    runs are rolled up, so the cost does not grow with the number of runs listed.
    """
    if offset < 0 or not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"offset must be >= 0 and limit within 1..{MAX_LIMIT}")
    order = [F.col("start_time").desc(), F.col("span_id").asc()]
    roots = spans.where(_root_filter(agent, status, service, start, end))
    page = roots.orderBy(*order).offset(offset).limit(limit) if offset else roots.orderBy(*order).limit(limit)
    page_spans = spans.join(F.broadcast(page.select("run_id").distinct()), "run_id", "left_semi")
    summaries = _summaries_for(page, page_spans)
    return positioned(summaries, [F.col("start_time").desc(), F.col("root_span_id").asc()],
                      "long", start=offset)


def run_spans(spans: DataFrame, run_ids: DataFrame | list[str] | None = None) -> DataFrame:
    """Spans of the requested runs (default all) with their rank in the run by (start_time, span_id)."""
    picked = spans
    if isinstance(run_ids, list):
        picked = spans.where(F.col("run_id").isin(run_ids))
    elif run_ids is not None:
        picked = spans.join(run_ids.select("run_id").distinct(), "run_id", "left_semi")
    cols = ["run_id", "span_id", "parent_id", "name", "kind", "status", "start_time", "end_time",
            "duration_ms"]
    ranked = rank_within(picked.select(*cols), "run_id", ["start_time", "span_id"])
    return ranked.select("run_id", "position", *cols[1:])


def _thought_count() -> Column:
    attrs = F.when(F.instr("attributes", "thoughts") > 0, J.parse("attributes"))
    arr = F.try_variant_get(attrs, "$.thoughts", "array<variant>")
    return F.when(arr.isNotNull(), F.size(arr)).otherwise(0)


def run_details(spans: DataFrame) -> DataFrame:
    """Drill-down summary of every run (rootless ones too); failed when any span failed."""
    root = F.min(F.struct(
        (~is_root_kind()).alias("not_run"), "start_time", "span_id", "agent", "service", "status",
        "end_time", "duration_ms", F.col("input").alias("task"), _thought_count().alias("thought_count")))
    first_err = F.min(F.when(F.col("error").isNotNull(), F.struct("start_time", "span_id", "error_type")))
    agg = spans.groupBy("run_id").agg(
        *_rollup_aggregates(), root.alias("_r"), first_err.alias("_e"),
        F.bool_or(F.col("status") == "error").alias("_failed"))
    r = F.col("_r")
    return agg.select(
        "run_id", r["span_id"].alias("root_span_id"),
        F.coalesce(r["agent"], F.lit("unknown")).alias("agent"),
        r["service"].alias("service"),
        F.when(F.col("_failed"), F.lit("error")).otherwise(r["status"]).alias("status"),
        r["start_time"].alias("start_time"), r["end_time"].alias("end_time"),
        r["duration_ms"].alias("duration_ms"), r["task"].alias("task"),
        "span_count", "error_count", "cost_usd",
        F.col("_e")["error_type"].alias("error_type"),
        r["thought_count"].cast("int").alias("thought_count"))


def trace_timeline(spans: DataFrame) -> DataFrame:
    """Each span's offset and width in percent of its run's extent, and its rank in the run."""
    s = spans.select("span_id", "run_id", F.unix_micros("start_time").alias("_s"),
                     F.unix_micros(F.coalesce("end_time", "start_time")).alias("_e"),
                     "start_time")
    extent = s.groupBy("run_id").agg(F.min("_s").alias("_t0"), F.max("_e").alias("_tmax"))
    ranked = rank_within(s, "run_id", ["start_time", "span_id"])
    j = ranked.join(extent, "run_id")
    total = F.greatest(F.col("_tmax") - F.col("_t0"), F.lit(1000))
    left = E.rate_half_up((F.col("_s") - F.col("_t0")) * 100, total, 2)
    width = F.when(F.col("_e") >= F.col("_s"),
                   F.greatest(E.rate_half_up((F.col("_e") - F.col("_s")) * 100, total, 2), F.lit(1.5))
                   ).otherwise(F.lit(1.5))
    return j.select("span_id", "run_id", "position", left.alias("left_pct"), width.alias("width_pct"))


def run_drilldown(spans: DataFrame, run_ids: DataFrame | list[str]) -> DataFrame:
    """Every span of the requested runs, with its place on the run's time line, payloads and traceback.

    The days on which the runs have spans are looked up first, from two narrow columns, so the
    payloads of other days are never read. Unknown ids give nothing.
    """
    if isinstance(run_ids, list):
        asked = spans.where(F.col("run_id").isin(run_ids))
    else:
        asked = spans.join(stored(run_ids.select("run_id").distinct(), "run-ids"), "run_id", "left_semi")
    days = [r.day for r in asked.select("day").distinct().collect()]
    asked = asked.where(F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() if None in days else F.lit(False)))
    placed = trace_timeline(asked).drop("run_id")
    return asked.join(placed, "span_id").select(
        "run_id", "position", "span_id", "parent_id", "name", "kind", "status", "start_time", "end_time", "duration_ms",
        "left_pct", "width_pct", "agent", "tool", "model", "cost_usd", "error_type", "error_message",
        J.string_field(J.parse("error"), "traceback").alias("traceback"), "input", "output")


def unclosed_runs(spans: DataFrame) -> DataFrame:
    """Runs without a run span, which clients send last: where they stopped, and what they had cost by then."""
    place = ["start_time", "span_id"]
    last = F.max(F.struct(*place, "name", "status"))
    agent = F.max(F.when(F.col("agent") != "", F.struct(*place, "agent")))
    found = spans.groupBy("run_id").agg(
        F.bool_or(F.coalesce(is_root_kind(), F.lit(False))).alias("_closed"), last.alias("_last"), agent.alias("_agent"),
        F.min("start_time").alias("started_at"), F.max(F.coalesce("end_time", "start_time")).alias("last_seen_at"),
        F.count("*").alias("span_count"), F.count_if(F.col("status") == "error").cast("long").alias("failed_spans"),
        E.money(F.sum(E.as_sum_decimal("cost_usd"))).alias("cost_usd"))
    return found.where("not _closed").select(
        "run_id", F.coalesce("_agent.agent", F.lit("unknown")).alias("agent"), F.col("_last.span_id").alias("last_span_id"),
        F.col("_last.name").alias("last_step"), F.col("_last.status").alias("last_status"), "started_at", "last_seen_at",
        "span_count", "failed_spans", "cost_usd")


def tail_sample(spans: DataFrame, rate: float = 1.0, seed: int = 0) -> DataFrame:
    """Keep whole runs: failed or rootless runs always, the rest when their hash bucket < rate."""
    if not 0.0 <= rate <= 1.0:
        raise ValueError("rate must be within [0, 1]")
    flags = spans.groupBy("run_id").agg(F.bool_or(F.col("status") == "error").alias("_failed"),
                                        F.bool_or(is_root_kind()).alias("_rooted"))
    bucket = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("run_id"))), 1, 8), 16, 10)
    keep = F.col("_failed") | ~F.col("_rooted") | (bucket.cast("double") / F.lit(2.0 ** 32) < F.lit(rate))
    kept = flags.where(keep).select("run_id")
    return spans.join(kept, "run_id", "left_semi").select("span_id", "run_id")


def _parents(spans: DataFrame) -> DataFrame:
    """(run_id, span_id, parent_id) of the spans whose parent is another span of their run."""
    known = spans.select("run_id", F.col("span_id").alias("parent_id"))
    return spans.select("run_id", "span_id", "parent_id").where("parent_id <> span_id").join(
        known, ["run_id", "parent_id"], "left_semi")


def trace_depths(spans: DataFrame) -> DataFrame:
    """Nesting depth and top ancestor of every span; null for spans whose parents form a circle."""
    links = spans.select("run_id", "span_id").join(_parents(spans), ["run_id", "span_id"], "left")
    return chain_ends(links).select("span_id", "run_id", F.col("levels").cast("int").alias("depth"), "top_span_id")


def explode_thoughts(spans: DataFrame) -> DataFrame:
    """Each run root's recorded reasoning steps as ordered rows."""
    roots = pick_roots(spans)
    carriers = spans.where(F.instr("attributes", "thoughts") > 0).select(
        F.col("span_id").alias("root_span_id"), "run_id", "attributes")
    rooted = carriers.join(roots.select("run_id", "root_span_id"), ["run_id", "root_span_id"])
    arr = F.try_variant_get(J.parse("attributes"), "$.thoughts", "array<variant>")
    exploded = rooted.select("run_id", F.posexplode(arr).alias("position", "_t"))
    t = F.col("_t")
    return exploded.select(
        "run_id", F.col("position").cast("int").alias("position"),
        J.string_field(t, "thought").alias("thought"),
        J.string_field(t, "action").alias("action"),
        J.string_field(t, "observation").alias("observation"))


def collect_thoughts(steps: DataFrame, spans: DataFrame) -> DataFrame:
    """Fold distinct reasoning steps into one ordered array per run with a kind='run' root."""
    roots = pick_roots(spans, run_kind_only=True)
    kept = steps.distinct().join(roots, "run_id")
    folded = kept.groupBy("run_id", "root_span_id").agg(
        F.array_sort(F.collect_list(F.struct("step", "thought", "action", "observation"))).alias("thoughts"))
    return folded.select("run_id", "root_span_id", "thoughts")


__all__ = [
    "collect_thoughts", "explode_thoughts", "filter_runs", "first_error", "list_runs", "run_critical_path",
    "pick_roots", "root_key", "run_details", "run_drilldown", "run_rollup", "run_spans", "run_summaries",
    "slowest_runs", "tail_sample", "trace_depths", "trace_timeline", "unclosed_runs",
]


def slowest_runs(spans: DataFrame, k: int = 5) -> DataFrame:
    """Per agent (as the run list shows it), the ``k`` roots with the longest duration.

    The rank filter lets Spark keep a partial top-k per agent in every map task
    before the shuffle, so an agent owning most runs still sends at most ``k``
    rows per task; only the chosen runs are rolled up.
    """
    roots = spans.where(is_root_kind() & F.col("duration_ms").isNotNull()).select(
        F.col("span_id").alias("root_span_id"), "run_id", _blank_to("agent", "unknown").alias("agent"),
        "start_time", "duration_ms")
    w = Window.partitionBy("agent").orderBy(F.col("duration_ms").desc(), F.col("root_span_id").asc())
    # Filtering on the row number itself lets the optimizer add the partial top-k.
    top = (roots.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
           .withColumn("position", (F.col("_rn") - 1).cast("int")).drop("_rn"))
    chosen = spans.join(top.select("run_id").distinct(), "run_id", "left_semi")
    rollup = chosen.groupBy("run_id").agg(*_rollup_aggregates())
    return top.join(rollup, "run_id", "left").select(
        "agent", "position", "root_span_id", "run_id", "start_time", "duration_ms", "span_count",
        "error_count", "cost_usd")


def run_critical_path(spans: DataFrame) -> DataFrame:
    """Per run, the chain of spans from the top of its tree down to the span that ends last.

    The span ending last (end, else start; ties to the smaller span_id) is found
    with a partial aggregate. A dangling parent or a revisited span ends the chain.
    """
    last = spans.groupBy("run_id").agg(F.min(F.struct(
        (-F.unix_micros(F.coalesce("end_time", "start_time"))).alias("neg_end"), F.col("span_id"))).alias("_t"))
    chain = ancestors(last.select("run_id", "_t.span_id"), _parents(spans))
    top = chain.groupBy("run_id").agg(F.max("level").alias("_top"))
    detail = spans.select("run_id", "span_id", "name", "kind", "status", "start_time", "end_time", "duration_ms")
    return (chain.join(top, "run_id").join(detail, ["run_id", "span_id"])
            .select("run_id", (F.col("_top") - F.col("level")).cast("int").alias("position"), "span_id", "name",
                    "kind", "status", "start_time", "end_time", "duration_ms"))
