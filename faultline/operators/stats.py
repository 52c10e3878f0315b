"""Health statistics: overview, daily trend, top failing tools and agents, and breakdowns.

Every statistic is a single aggregate pass (partial aggregation before the
shuffle), and the rates are exact half-up roundings of integer ratios.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions import exact as E
from faultline.operators.common import DEFAULT_AS_OF, as_of_literal, is_root_kind, positioned

TOP_N = 5
MAX_TREND_DAYS = 90


def _failed():
    return F.col("status") == "error"


def overview_stats(spans: DataFrame) -> DataFrame:
    """All-time totals: runs, error and success rates, mean run duration and total cost."""
    root = is_root_kind()
    agg = spans.agg(
        F.count_if(root).cast("long").alias("total_runs"),
        F.count_if(root & _failed()).cast("long").alias("_errors"),
        F.avg(F.when(root, F.col("duration_ms"))).alias("_avg"),
        F.sum(E.as_sum_decimal("cost_usd")).alias("_cost"),
    )
    error_rate = E.rate_half_up("_errors", "total_runs", 4)
    success = (F.lit(1).cast("decimal(10,4)") - error_rate.cast("decimal(10,4)")).cast("double")
    return agg.select(
        "total_runs", success.alias("success_rate"), error_rate.alias("error_rate"),
        F.coalesce(E.round_half_up("_avg", 2), F.lit(0.0)).alias("avg_latency_ms"),
        F.coalesce(E.money("_cost"), F.lit(0.0)).alias("total_cost_usd"))


def daily_trend(spans: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Runs and failed runs per UTC day for roots started at or after as_of - days (no upper bound)."""
    if not 1 <= days <= MAX_TREND_DAYS:
        raise ValueError(f"days must be within 1..{MAX_TREND_DAYS}")
    lo = as_of_literal(as_of - dt.timedelta(days=days))
    roots = spans.where(is_root_kind() & (F.col("start_time") >= lo) & (F.col("day") >= F.to_date(lo)))
    per_day = roots.groupBy(F.date_format("start_time", "yyyy-MM-dd").alias("date")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(_failed()).cast("long").alias("errors"))
    return positioned(per_day, [F.col("date").asc()], "int")


def _top_failing(rows: DataFrame, key: str) -> DataFrame:
    grouped = rows.groupBy(F.col(key).alias("name")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(_failed()).cast("long").alias("errors"))
    order = [F.col("errors").desc(), F.col("name").asc()]
    top = grouped.where(F.col("errors") > 0).orderBy(*order).limit(TOP_N)
    top = top.withColumn("error_rate", E.rate_half_up("errors", "total", 4))
    return positioned(top, order, "int")


def top_failing_tools(spans: DataFrame) -> DataFrame:
    """The five tools with the most failed calls (kind exactly 'tool')."""
    return _top_failing(spans.where((F.col("kind") == "tool") & F.col("tool").isNotNull()), "tool")


def top_failing_agents(spans: DataFrame) -> DataFrame:
    """The five agents with the most failed runs (kind exactly 'run')."""
    return _top_failing(spans.where(is_root_kind() & F.col("agent").isNotNull()), "agent")


def agent_daily_runs(summaries: DataFrame) -> DataFrame:
    """Per displayed agent and root start day: runs, failed runs, exact cost and mean duration."""
    return summaries.groupBy("agent", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(_failed()).cast("long").alias("failed"),
        F.sum(E.as_sum_decimal("cost_usd")).cast("double").alias("cost_usd"),
        F.avg("duration_ms").alias("avg_duration_ms"))


def tool_latency_quantiles(spans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 duration per tool (Greenwald-Khanna sketches, mergeable)."""
    calls = spans.where((F.col("kind") == "tool") & F.col("tool").isNotNull()
                        & F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return calls.groupBy("tool").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q")).select(
        "tool", "calls", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"))


def tool_failure_daily(spans: DataFrame) -> DataFrame:
    """Per tool and UTC day: calls, failures and the exact failure rate."""
    calls = spans.where((F.col("kind") == "tool") & F.col("tool").isNotNull())
    per_day = calls.groupBy("tool", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(_failed()).cast("long").alias("errors"))
    return per_day.withColumn("error_rate", E.rate_half_up("errors", "total", 4))


def service_health(spans: DataFrame) -> DataFrame:
    """Per stored service: runs, failed runs, failure rate and the cost of those runs."""
    cost = spans.groupBy("run_id").agg(
        E.money(F.sum(E.as_sum_decimal("cost_usd"))).alias("_run_cost"))
    roots = spans.where(is_root_kind()).select("run_id", "service", "status")
    joined = roots.join(cost, "run_id", "left")
    per = joined.groupBy("service").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(_failed()).cast("long").alias("errors"),
        F.sum(F.coalesce(F.col("_run_cost"), F.lit(0.0)).try_cast(E.SUM_DECIMAL)).cast("double")
        .alias("cost_usd"))
    return per.select("service", "runs", "errors", E.rate_half_up("errors", "runs", 4).alias("error_rate"),
                      "cost_usd")


def model_failure_daily(spans: DataFrame) -> DataFrame:
    """Per model and UTC day: model calls (kind exactly 'llm'), failed calls and the exact failure rate."""
    calls = spans.where((F.col("kind") == "llm") & F.col("model").isNotNull())
    per_day = calls.groupBy("model", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(_failed()).cast("long").alias("failures"))
    return per_day.withColumn("failure_rate", E.rate_half_up("failures", "calls", 4))


def tool_latency_daily(spans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 duration per tool and UTC day, to spot latency regressions.

    Percentile sketches are mergeable partial aggregates, so a busy tool-day
    costs one sketch per map task before the shuffle.
    """
    calls = spans.where((F.col("kind") == "tool") & F.col("tool").isNotNull()
                        & F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.95], accuracy)
    return calls.groupBy("tool", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), q.alias("_q")).select(
        "tool", "day", "calls", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"))


def agent_totals(spans: DataFrame) -> DataFrame:
    """Per agent: runs, failed runs, spans, failed steps, model calls and exact cost."""
    root, failed = F.coalesce(is_root_kind(), F.lit(False)), F.coalesce(_failed(), F.lit(False))
    return spans.groupBy(F.coalesce(F.nullif("agent", F.lit("")), F.lit("unknown")).alias("agent")).agg(
        F.count_if(root).cast("long").alias("runs"), F.count_if(root & failed).cast("long").alias("failed_runs"),
        F.count(F.lit(1)).alias("spans"), F.count_if(~root & failed).cast("long").alias("failed_spans"),
        F.count_if(F.col("kind") == "llm").cast("long").alias("llm_calls"),
        E.money(F.sum(E.as_sum_decimal("cost_usd"))).alias("cost_usd"))
