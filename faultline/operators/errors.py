"""Error grouping: templates, fingerprints, groups and the error feed.

Failed spans sharing a fingerprint form a group. Groups are plain aggregates:
partial aggregation runs before the one shuffle on ``fingerprint``, so a
fingerprint that holds a third of all failures still merges one small buffer
per map task. Samples are pinned to the earliest span by (start_time, span_id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions import text as X
from faultline.operators.common import DEFAULT_AS_OF, as_of_literal, positioned

DEFAULT_LIMIT = 50
MAX_LIMIT = 500


def with_error_payload(spans: DataFrame) -> DataFrame:
    return spans.where(F.col("error").isNotNull())


def normalize_messages(spans: DataFrame) -> DataFrame:
    """The masked template of every stored error message."""
    return with_error_payload(spans).select(
        "span_id", X.message_template("error_message").alias("template"))


def fingerprint_errors(spans: DataFrame) -> DataFrame:
    """Computed and effective fingerprint of every error (client ids are kept)."""
    computed = X.fingerprint("error_type", "tool", "agent", "error_message")
    return with_error_payload(spans).select("span_id", computed.alias("computed"), "fingerprint")


def backfill_fingerprints(spans: DataFrame) -> DataFrame:
    """The span table with a fingerprint on every row that has an error payload."""
    computed = X.fingerprint("error_type", "tool", "agent", "error_message")
    return spans.withColumn(
        "fingerprint",
        F.when(F.col("error").isNotNull(), F.coalesce(F.nullif("fingerprint", F.lit("")), computed)))


def fingerprint_drift(spans: DataFrame) -> DataFrame:
    """Errors whose non-empty client fingerprint differs from the computed one."""
    computed = X.fingerprint("error_type", "tool", "agent", "error_message")
    errs = with_error_payload(spans).select(
        "span_id", "error_type", "tool", "agent", "fingerprint", "error", computed.alias("computed"))
    # The stored fingerprint equals the client's when the client sent a non-empty one.
    client_sent = errs.error.isNotNull() & (errs.fingerprint != errs.computed)
    return errs.where(client_sent).select(
        "span_id", "error_type", "tool", "agent", F.col("fingerprint").alias("client"), "computed")


def filter_errors(spans: DataFrame, agent: str | None = None, tool: str | None = None) -> DataFrame:
    """Failed spans (status exactly 'error') with a fingerprint, optionally for one agent or tool."""
    cond = (F.col("status") == "error") & F.col("fingerprint").isNotNull()
    if agent is not None:
        cond = cond & (F.col("agent") == agent)
    if tool is not None:
        cond = cond & (F.col("tool") == tool)
    return spans.where(cond)


def _group_aggregates(failed: DataFrame) -> list:
    sample = F.min(F.struct("start_time", "span_id", "error_type", "error_message", "tool",
                            "agent", "run_id"))
    return [
        F.count(F.lit(1)).alias("count"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
        sample.alias("_sample"),
    ]


def _sample_columns() -> list:
    s = F.col("_sample")
    etype = s["error_type"]
    return [
        F.when(etype.isNull() | (etype == ""), F.lit(X.UNKNOWN_ERROR)).otherwise(etype).alias("error_type"),
        F.coalesce(s["error_message"], F.lit("")).alias("sample_message"),
        s["tool"].alias("tool"),
        s["agent"].alias("agent"),
        s["run_id"].alias("sample_run_id"),
    ]


def _reach_aggregates() -> list:
    def distinct_sorted(c):
        return F.array_sort(F.collect_set(F.when(F.col(c) != "", F.col(c))))
    return [distinct_sorted("agent").alias("affected_agents"),
            distinct_sorted("tool").alias("affected_tools")]


def error_groups(spans: DataFrame, agent: str | None = None, tool: str | None = None) -> DataFrame:
    """Per fingerprint: count, first and last seen, and the earliest occurrence as the sample."""
    failed = filter_errors(spans, agent, tool)
    return (failed.groupBy("fingerprint").agg(*_group_aggregates(failed))
            .select("fingerprint", "count", "first_seen", "last_seen", *_sample_columns()))


def error_group_reach(spans: DataFrame, agent: str | None = None, tool: str | None = None) -> DataFrame:
    """Per fingerprint: the distinct non-empty agents and tools, sorted by code point."""
    failed = filter_errors(spans, agent, tool)
    return failed.groupBy("fingerprint").agg(*_reach_aggregates())


def error_feed(spans: DataFrame, agent: str | None = None, tool: str | None = None,
               limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The most recently seen error groups first, with their reach; one pass, one shuffle."""
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be within 1..{MAX_LIMIT}")
    failed = filter_errors(spans, agent, tool)
    groups = (failed.groupBy("fingerprint").agg(*_group_aggregates(failed), *_reach_aggregates())
              .select("fingerprint", "count", "first_seen", "last_seen", *_sample_columns(),
                      "affected_agents", "affected_tools"))
    top = groups.orderBy(F.col("last_seen").desc(), F.col("fingerprint").asc()).limit(limit)
    return positioned(top, [F.col("last_seen").desc(), F.col("fingerprint").asc()], "int")


def error_feed_totals(feed: DataFrame) -> DataFrame:
    """Number of groups and of failures on an error feed page."""
    return feed.agg(F.count(F.lit(1)).cast("long").alias("groups"),
                    F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("failures"))


def error_group_daily(spans: DataFrame) -> DataFrame:
    """Occurrences and distinct runs per fingerprint and UTC day."""
    failed = filter_errors(spans).withColumn("day", F.to_date("start_time"))
    return failed.groupBy("fingerprint", "day").agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("run_id").alias("runs"))


def new_error_groups(spans: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Groups first seen in [as_of - days, as_of], with their count in that range and overall."""
    lo = as_of_literal(as_of) - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days))
    hi = as_of_literal(as_of)
    failed = filter_errors(spans)
    in_window = (F.col("start_time") >= lo) & (F.col("start_time") <= hi)
    groups = failed.groupBy("fingerprint").agg(
        *_group_aggregates(failed), F.count_if(in_window).alias("count_in_window"))
    picked = groups.where((F.col("first_seen") >= lo) & (F.col("first_seen") <= hi))
    s = F.col("_sample")
    etype = s["error_type"]
    return picked.select(
        "fingerprint", "first_seen",
        F.when(etype.isNull() | (etype == ""), F.lit(X.UNKNOWN_ERROR)).otherwise(etype).alias("error_type"),
        s["tool"].alias("tool"), s["agent"].alias("agent"),
        F.col("count_in_window").cast("long").alias("count_in_window"), "count")


def approx_affected_runs(spans: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Per fingerprint: exact error count and a HyperLogLog estimate of distinct runs.

    The sketch counts small groups exactly and has a standard error below 1% for
    large ones; its size is bounded, and partial sketches merge after the shuffle.
    """
    failed = filter_errors(spans)
    return failed.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("errors"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("run_id", log2_buckets)), F.lit(0)).cast("long").alias("runs_estimate"))


def error_group_spikes(spans: DataFrame, trailing_days: int = 7, factor: float = 3.0,
                       min_errors: int = 3) -> DataFrame:
    """Days on which an error group's count is at least ``factor`` times its mean over the
    ``trailing_days`` days before (days without occurrences count as 0), and at least ``min_errors``.

    The window runs over one row per group and day, so its partitions are bounded by
    the number of days, not by the number of failures.
    """
    daily = error_group_daily(spans).withColumn("_d", F.datediff("day", F.lit("1970-01-01")))
    w = Window.partitionBy("fingerprint").orderBy("_d").rangeBetween(-trailing_days, -1)
    trailing = F.coalesce(F.sum("errors").over(w), F.lit(0))
    with_base = daily.withColumn("trailing_errors", trailing.cast("long"))
    spike = ((F.col("errors") * trailing_days >= F.lit(factor) * F.col("trailing_errors"))
             & (F.col("errors") >= min_errors))
    return with_base.where(spike).select(
        "fingerprint", "day", "errors", "trailing_errors",
        (F.col("trailing_errors") / F.lit(float(trailing_days))).alias("trailing_mean"))


def retry_storms(spans: DataFrame, window: str = "10 minutes", min_failures: int = 3) -> DataFrame:
    """Runs in which one tool failed at least ``min_failures`` times inside one UTC-aligned window.

    Tumbling windows make this a plain aggregate over (run, tool, window), so a
    runaway run retrying one tool is merged from partial counts, never sorted
    in one task.
    """
    failed = spans.where((F.col("kind") == "tool") & (F.col("status") == "error") & F.col("tool").isNotNull())
    per = failed.groupBy("run_id", "tool", F.window("start_time", window).alias("_w")).agg(
        F.count(F.lit(1)).alias("failures"), F.min("start_time").alias("first_failure"),
        F.max("start_time").alias("last_failure"))
    return per.where(F.col("failures") >= min_failures).select(
        "run_id", "tool", F.col("_w.start").alias("window_start"), "failures", "first_failure", "last_failure")
