"""Ingest: read delivered span events, validate, promote orphans, flatten and upsert.

A delivery (batch) is a list of span events. Events are validated row by row,
so one bad event only quarantines itself unless ``atomic`` is asked for. The
stored span table keeps, per ``span_id``, the latest valid delivery by
``(received_at, batch_id, batch_pos)``, which makes resends and repeated
deliveries harmless and the result independent of arrival order.

All per-row work is one projection; the only shuffle is the one on
``span_id`` that picks the latest delivery (span ids do not skew). Over stored
rows it leaves out the spans that came only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions import json as J
from faultline.functions import text as X
from faultline.operators.links import set_apart

# Wire defaults for absent fields.
DEFAULT_KIND = "span"
DEFAULT_STATUS = "ok"
DEFAULT_ATTRIBUTES = "{}"
DEFAULT_SERVICE = "default"

# Reject reasons, in the order the checks run.
REJECT_REASONS = [
    "missing_span_id", "missing_run_id", "missing_name", "missing_start_time",
    "bad_attributes", "bad_error", "bad_payload",
]
BATCH_REJECTED = "batch_rejected"

# Prefix of run ids given to spans delivered without a run.
ORPHAN_RUN_PREFIX = "orphan-"

DELIVERY_ORDER = ["received_at", "batch_id", "batch_pos"]

SPAN_COLUMNS = [
    "span_id", "run_id", "parent_id", "name", "kind", "status", "start_time", "end_time",
    "duration_ms", "service", "agent", "tool", "model", "cost_usd", "fingerprint", "error_type",
    "error_message", "attributes", "input", "output", "error", "otel_trace_id", "otel_span_id",
    "batch_service", "day",
]


def read_span_batches(events: DataFrame) -> DataFrame:
    """Apply the wire defaults: null kind -> 'span', null status -> 'ok', null attributes -> '{}'."""
    return (events
            .withColumn("kind", F.coalesce("kind", F.lit(DEFAULT_KIND)))
            .withColumn("status", F.coalesce("status", F.lit(DEFAULT_STATUS)))
            .withColumn("attributes", F.coalesce("attributes", F.lit(DEFAULT_ATTRIBUTES))))


# Parsed payloads, added once as helper columns so each JSON text is parsed a single time.
PARSED = {"_attrs_v": "attributes", "_error_v": "error"}


def with_parsed(events: DataFrame) -> DataFrame:
    """Add the attributes and error payloads as variants (null when not valid JSON)."""
    if "_attrs_v" in events.columns:
        return events
    held = events.select("*", *[J.whole(text).alias(f"{name}_whole") for name, text in PARSED.items()])
    return held.select(*events.columns, *[J.whole_value(f"{name}_whole").alias(name) for name in PARSED])


def drop_parsed(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in PARSED if c in df.columns])


def _error_is_object_or_null() -> Column:
    v = F.col("_error_v")
    return (J.looks_like_object("error") & v.isNotNull()) | F.is_variant_null(v)


def reject_reason(atomic: bool = False) -> Column:
    """The first failing wire check of an event, or null when it is valid."""
    st = F.col("start_time")
    reason = (
        F.when(F.col("span_id").isNull(), "missing_span_id")
        .when(F.col("run_id").isNull(), "missing_run_id")
        .when(F.col("name").isNull(), "missing_name")
        .when(st.isNull() | F.isnan(st) | (F.abs(st) == float("inf")), "missing_start_time")
        .when(F.col("attributes").isNotNull()
              & ~(J.looks_like_object("attributes") & F.col("_attrs_v").isNotNull()), "bad_attributes")
        .when(F.col("error").isNotNull() & ~F.coalesce(_error_is_object_or_null(), F.lit(False)),
              "bad_error")
        .when((F.col("input").isNotNull() & ~J.is_valid("input"))
              | (F.col("output").isNotNull() & ~J.is_valid("output")), "bad_payload")
    )
    if not atomic:
        return reason
    # One invalid event rejects the other events of its delivery.
    batch_bad = F.max(reason.isNotNull().cast("int")).over(Window.partitionBy("batch_id"))
    return F.when(reason.isNull() & (batch_bad == 1), F.lit(BATCH_REJECTED)).otherwise(reason)


def with_reject_reason(events: DataFrame, atomic: bool = False) -> DataFrame:
    return with_parsed(events).withColumn("reject_reason", reject_reason(atomic))


def validate_spans(events: DataFrame, atomic: bool = False) -> DataFrame:
    """One row per event with ``valid`` and the first failing check as ``reject_reason``."""
    checked = with_reject_reason(read_span_batches(events), atomic)
    return checked.select("batch_id", "batch_pos", "span_id",
                          F.col("reject_reason").isNull().alias("valid"), "reject_reason")


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows) of a frame carrying ``reject_reason``."""
    return (checked.where(F.col("reject_reason").isNull()).drop("reject_reason"),
            drop_parsed(checked.where(F.col("reject_reason").isNotNull())))


def _attributes_variant() -> Column:
    return F.when(J.looks_like_object("attributes"), F.col("_attrs_v"))


def promote_orphans(events: DataFrame) -> DataFrame:
    """Turn events without a run (null or empty ``run_id``) into roots of their own run.

    Adds ``agent`` (the attribute string, or for orphans the non-empty attribute,
    else the span name) and ``promoted``. The new run id is ``orphan-<span_id>``.
    """
    events = with_parsed(events)
    attrs = _attributes_variant()
    attr_agent = J.string_field(attrs, "agent")
    orphan = F.col("run_id").isNull() | (F.col("run_id") == "")
    others = [c for c in events.columns if c not in ("run_id", "parent_id", "kind", "agent", "promoted")]
    return events.select(
        *others,
        F.when(orphan, F.concat(F.lit(ORPHAN_RUN_PREFIX), F.col("span_id"))).otherwise(F.col("run_id"))
        .alias("run_id"),
        F.when(orphan, F.lit(None).cast("string")).otherwise(F.col("parent_id")).alias("parent_id"),
        F.when(orphan, F.lit("run")).otherwise(F.col("kind")).alias("kind"),
        F.when(orphan, F.coalesce(F.nullif(attr_agent, F.lit("")), F.col("name"))).otherwise(attr_agent)
        .alias("agent"),
        orphan.alias("promoted"))


def flatten_fields(events: DataFrame) -> DataFrame:
    """Lift the hot fields out of the JSON payloads, in one projection.

    Uses an existing ``agent`` column (set by promote_orphans) when present.
    Adds service, agent, tool, model, cost_usd, error_type, error_message,
    client_fingerprint, timestamps and day; an error of ``{}`` or JSON null
    becomes a null ``error``. Fingerprints are added by :func:`with_fingerprint`.
    """
    events = with_parsed(events)
    attrs = _attributes_variant()
    err = F.when(J.looks_like_object("error"), F.col("_error_v"))
    err_present = err.isNotNull() & (J.type_of(err) != "OBJECT<>")
    agent = F.col("agent") if "agent" in events.columns else J.string_field(attrs, "agent")
    keep = [c for c in events.columns if c not in ("agent", "start_time", "end_time", "error", *PARSED)]
    return events.select(
        *keep,
        F.coalesce(J.string_field(attrs, "service"), F.lit(DEFAULT_SERVICE)).alias("service"),
        agent.alias("agent"),
        J.string_field(attrs, "tool").alias("tool"),
        J.string_field(attrs, "model").alias("model"),
        F.coalesce(J.number_field(attrs, "cost_usd", "double"), F.lit(0.0)).alias("cost_usd"),
        F.when(err_present, F.col("error")).alias("error"),
        F.when(err_present, J.string_field(err, "type")).alias("error_type"),
        F.when(err_present, J.string_field(err, "message")).alias("error_message"),
        F.when(err_present, J.string_field(err, "fingerprint")).alias("client_fingerprint"),
        epoch_seconds_to_timestamp("start_time").alias("start_time"),
        epoch_seconds_to_timestamp("end_time").alias("end_time"),
        F.to_date(epoch_seconds_to_timestamp("start_time")).alias("day"),
    )


def epoch_seconds_to_timestamp(c: str) -> Column:
    """Epoch seconds (double) to a timestamp, to the nearest microsecond (ties to even).

    Seconds that no timestamp can hold, such as infinity, give null.
    """
    return F.timestamp_micros(F.bround(F.col(c) * 1_000_000.0, 0).try_cast("long"))


def with_fingerprint(spans: DataFrame) -> DataFrame:
    """Client fingerprint when non-empty, else the computed one; null without an error."""
    computed = X.fingerprint("error_type", "tool", "agent", "error_message")
    return spans.withColumn(
        "fingerprint",
        F.when(F.col("error").isNotNull(),
               F.coalesce(F.nullif(F.col("client_fingerprint"), F.lit("")), computed)))


def flatten_spans(events: DataFrame) -> DataFrame:
    """Hot fields of every valid event (repeats kept)."""
    valid, _ = split_valid(with_reject_reason(read_span_batches(events)))
    flat = with_fingerprint(flatten_fields(valid))
    return flat.select("batch_id", "batch_pos", "span_id", "service", "agent", "tool", "model",
                       "cost_usd", "error_type", "error_message", "fingerprint",
                       "start_time", "end_time", "day")


def latest_delivery(rows: DataFrame, key: str = "span_id") -> DataFrame:
    """Per key, the row of the greatest (received_at, batch_id, batch_pos)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in DELIVERY_ORDER])
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def upsert_spans(events: DataFrame) -> DataFrame:
    """The last delivered valid version of each span."""
    valid, _ = split_valid(with_reject_reason(read_span_batches(events)))
    return latest_delivery(valid).select(
        "span_id", "batch_id", "batch_pos", "received_at", "run_id", "status",
        "end_time", "duration_ms", "error")


def checked_events(events: DataFrame) -> DataFrame:
    """Defaults, orphan promotion and the reject reason, as the ingest job applies them."""
    return with_reject_reason(promote_orphans(read_span_batches(events)))


def quarantine(events: DataFrame) -> DataFrame:
    """Invalid events with their reject reason, one row per distinct (batch_id, batch_pos)."""
    _, bad = split_valid(checked_events(events))
    return bad.dropDuplicates(["batch_id", "batch_pos"])


# Raw values that flat rows replace; a refused event keeps them in ``refused``.
REPLACED = ["start_time", "end_time", "error"]


def flat_events(checked: DataFrame) -> DataFrame:
    """Every checked event in flat form with its ``reject_reason``, so that one parse serves both outcomes.

    Once this is stored, :func:`split_flat` tells valid rows and refused events apart.
    """
    refused = F.when(F.col("reject_reason").isNotNull(), F.struct(*REPLACED))
    return flatten_fields(checked.withColumn("refused", refused))


def split_flat(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(flat valid rows, refused events as delivered with their reject reason) of :func:`flat_events`."""
    added = ["service", "tool", "model", "cost_usd", "error_type", "error_message", "client_fingerprint", "day", "refused"]
    bad = flat.where(F.col("reject_reason").isNotNull())
    return (flat.where(F.col("reject_reason").isNull()).drop("reject_reason", "refused"),
            bad.withColumns({c: F.col("refused")[c] for c in REPLACED}).drop(*added))


def latest_of_stored(flat: DataFrame) -> DataFrame:
    """:func:`latest_delivery` of stored rows, which shuffles only spans that came more than once."""
    once, again = set_apart(flat, flat.groupBy("span_id").count().where("count > 1"))
    return once.unionByName(latest_delivery(again))


def spans_from_valid(valid: DataFrame) -> DataFrame:
    """Span-table rows from already validated, promoted events, with the place of their delivery."""
    flat = flatten_fields(valid)
    latest = latest_delivery(flat)
    return with_fingerprint(latest).select(*SPAN_COLUMNS, *DELIVERY_ORDER)


def ingest_spans(events: DataFrame) -> DataFrame:
    """The span table: one row per span_id, latest valid delivery, hot fields lifted."""
    valid, _ = split_valid(checked_events(events))
    return spans_from_valid(valid).select(*SPAN_COLUMNS)
