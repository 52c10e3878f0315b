"""Physical-plan checks: reports stay in the JVM and never pair rows blindly."""

from __future__ import annotations

import pytest

from faultline.plans import batch

REPORTS = [
    "error_feed", "error_groups", "error_group_daily", "list_runs", "run_summaries", "run_details",
    "run_rollup", "pick_roots", "overview_stats", "daily_trend", "top_failing_tools", "top_failing_agents",
    "service_health", "tool_failure_daily", "enrich_spans", "propagate_failure", "inherit_run_context",
    "tail_sample", "scope_metrics", "evaluate_rules", "new_error_groups", "slowest_runs",
    "extract_llm_usage", "price_llm_calls", "daily_model_cost", "validate_spans", "flatten_spans",
]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_is_jvm_only_and_not_cartesian(spark, small_dir, name):
    plan = _plan(getattr(batch, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "CartesianProduct" not in plan
    if "BroadcastNestedLoopJoin" in plan:
        # Only the distinct model names meet the price list this way.
        assert name in ("price_llm_calls", "daily_model_cost")


def test_day_range_prunes_partitions(spark, small_dir):
    import datetime as dt

    from faultline.operators import runs
    start = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
    roots = runs.filter_runs(batch.spans(spark, small_dir), start=start)
    assert "PartitionFilters: [isnotnull(day" in _plan(roots)
