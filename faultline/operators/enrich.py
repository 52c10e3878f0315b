"""Enrichment: what a full capture client would have sent, rebuilt from raw spans.

Children inherit the run root's agent and hang off the root; a failed child
marks the root failed (without copying its error); missing durations come
from the timestamps; errors get a failure location; long string payloads are
capped; fingerprints are recomputed with the inherited agent.

The run's root facts come from one partial aggregate per run, joined back once
to the spans that can take something from them, so a run holding a large share
of all spans is split by the skew-join rule rather than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import json as J
from faultline.functions import text as X
from faultline.operators.common import is_root_kind

# Longest string payload kept whole, in characters (code points).
PAYLOAD_LIMIT = 8192


def _run_roots(spans: DataFrame) -> DataFrame:
    """Per run: its earliest kind='run' span (by start_time, span_id) and its error count."""
    root = F.min(F.when(is_root_kind(), F.struct("start_time", "span_id", "agent", "status")))
    return spans.groupBy("run_id").agg(
        root.alias("_root"), F.count_if(F.col("status") == "error").alias("_errors"))


def _takes_from_root() -> Column:
    """True for possible roots and for spans without an agent or a parent; a run changes no other span."""
    return F.coalesce(is_root_kind(), F.lit(False)) | (F.coalesce("agent", F.lit("")) == "") | F.col("parent_id").isNull()


def _with_roots(spans: DataFrame) -> DataFrame:
    """Spans with their run's root facts, which stay null where they can't matter."""
    roots = _run_roots(spans)
    j = spans.where(_takes_from_root()).join(roots, "run_id", "left")
    r = F.col("_root")
    joined = j.select(
        *spans.columns,
        r["span_id"].alias("_root_id"), r["agent"].alias("_root_agent"),
        (F.col("_errors") - F.when(r["status"] == "error", 1).otherwise(0)).alias("_other_errors"))
    return joined.unionByName(spans.where(~_takes_from_root()).select(
        "*", *[F.lit(None).cast(joined.schema[c].dataType).alias(c) for c in ("_root_id", "_root_agent", "_other_errors")]))


def _is_root() -> Column:
    return F.col("_root_id").isNotNull() & (F.col("span_id") == F.col("_root_id"))


def _inherit(df: DataFrame) -> DataFrame:
    child = F.col("_root_id").isNotNull() & (F.col("span_id") != F.col("_root_id"))
    inherits = child & (F.col("agent").isNull() | (F.col("agent") == ""))
    agent = F.when(inherits, F.col("_root_agent")).otherwise(F.col("agent"))
    attributes = F.when(inherits & F.col("_root_agent").isNotNull(),
                        J.with_key("attributes", "agent", F.col("_root_agent").cast("variant"))) \
        .otherwise(F.col("attributes"))
    parent = F.when(child & F.col("parent_id").isNull(), F.col("_root_id")).otherwise(F.col("parent_id"))
    return df.withColumns({"agent": agent, "attributes": attributes, "parent_id": parent})


def _propagate(df: DataFrame, retain: bool) -> DataFrame:
    hit = _is_root() & (F.col("_other_errors") > 0)
    out = df.withColumn("status", F.when(hit, F.lit("error")).otherwise(F.col("status")))
    if not retain:
        out = out.withColumns({c: F.when(~hit, F.col(c)) for c in ("error", "error_type", "error_message")})
    return out


def inherit_run_context(spans: DataFrame) -> DataFrame:
    """Children without an agent take the root's; children without a parent hang off the root."""
    out = _inherit(_with_roots(spans))
    return out.select("span_id", "run_id", "parent_id", "agent", "service")


def propagate_failure(spans: DataFrame, retain: bool = False) -> DataFrame:
    """A failed non-root span marks its run's root failed; the root's own error is cleared unless retained."""
    out = _propagate(_with_roots(spans), retain)
    return out.select("span_id", "run_id", "status", "error")


def derived_duration() -> Column:
    micros = F.unix_micros("end_time") - F.unix_micros("start_time")
    return F.coalesce(F.col("duration_ms"), (micros.cast("decimal(20,0)") / 1000).cast("double"))


def derive_durations(spans: DataFrame) -> DataFrame:
    """Missing durations from end - start, exact to the microsecond."""
    return spans.select(
        "span_id", derived_duration().alias("duration_ms"),
        (F.col("duration_ms").isNull() & F.col("end_time").isNotNull()).alias("derived"))


def failure_location() -> Column:
    err = J.parse("error")
    given = F.nullif(J.string_field(err, "failed_at"), F.lit(""))
    frame = X.innermost_frame(J.string_field(err, "traceback"))
    return F.when(F.col("error").isNotNull(), F.coalesce(given, frame, F.col("name")))


def locate_failures(spans: DataFrame) -> DataFrame:
    """failed_at of every error: the sent value, else the innermost traceback frame, else the span name."""
    return spans.where(F.col("error").isNotNull()).select("span_id", failure_location().alias("failed_at"))


def _capped(c: str) -> tuple[Column, Column]:
    text = F.col(c)
    # A JSON string longer than the limit has a text of at least limit + 2 characters.
    candidate = text.rlike(r'^[ \t\n\r]*"') & (F.length(text) > PAYLOAD_LIMIT + 1)
    value = F.when(candidate, F.try_variant_get(J.parse(text), "$", "string"))
    n = F.length(value)
    cut = candidate & J.is_string(J.parse(text)) & (n > PAYLOAD_LIMIT)
    kept = F.concat(F.substring(value, 1, PAYLOAD_LIMIT), F.lit("...<truncated "),
                    (n - PAYLOAD_LIMIT).cast("string"), F.lit(" chars>"))
    return F.when(cut, F.to_json(kept.cast("variant"))).otherwise(text), F.coalesce(cut, F.lit(False))


def cap_payloads(spans: DataFrame) -> DataFrame:
    """String inputs and outputs over 8,192 characters are cut and marked with the removed count."""
    inp, inp_cut = _capped("input")
    out, out_cut = _capped("output")
    return spans.select("span_id", inp.alias("input"), out.alias("output"),
                        inp_cut.alias("input_cut"), out_cut.alias("output_cut"))


def enrich(spans: DataFrame, retain: bool = False) -> DataFrame:
    """The span table after every enrichment step, all span columns kept plus ``failed_at``."""
    df = _propagate(_inherit(_with_roots(spans)), retain)
    inp, _ = _capped("input")
    out, _ = _capped("output")
    client = F.nullif(J.string_field(J.parse("error"), "fingerprint"), F.lit(""))
    computed = X.fingerprint("error_type", "tool", "agent", "error_message")
    enriched = df.select(
        *[c for c in spans.columns if c not in ("duration_ms", "input", "output", "fingerprint")],
        derived_duration().alias("duration_ms"), inp.alias("input"), out.alias("output"),
        F.when(F.col("error").isNotNull(), F.coalesce(client, computed)).alias("fingerprint"),
        failure_location().alias("failed_at"))
    return enriched.select(*spans.columns, "failed_at")


def enriched_report(enriched: DataFrame) -> DataFrame:
    """What enrichment settled for each span of a stored enriched table, with failed_at."""
    return enriched.select("span_id", "run_id", "parent_id", "agent", "status", "duration_ms",
                           failure_location().alias("failed_at"), "input", "output", "fingerprint")
