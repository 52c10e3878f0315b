"""Request bodies as capture clients post them: JSON envelopes of events and a service name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions import json as J
from faultline.operators.ingest import DEFAULT_SERVICE
from faultline.sources.tables import SPAN_EVENTS

# Fields that hold any JSON value; they are kept as its text.
PAYLOADS = ["attributes", "input", "output", "error"]


def _event_field(field: T.StructField) -> Column:
    event = F.col("_event")
    if field.name in PAYLOADS:
        return F.to_json(J.field(event, field.name))
    if isinstance(field.dataType, T.DoubleType):
        return J.number_field(event, field.name)
    return J.string_field(event, field.name)


def open_envelopes(bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, unreadable bodies) of posted bodies; see :func:`opened`."""
    return split_opened(opened(bodies))


def split_opened(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, unreadable bodies) of :func:`opened` rows, which are best stored first."""
    return (rows.where(F.col("batch_pos").isNotNull()).select(*SPAN_EVENTS.names),
            rows.where("unreadable").select("batch_id", "received_at", "body"))


def opened(bodies: DataFrame) -> DataFrame:
    """The events of posted bodies with their batch_id and received_at, and a row for each unreadable body.

    Each item of a body's ``events`` list is a row with the columns of delivered span events;
    ``batch_pos`` is its place in the list. Fields of an unexpected JSON type count as absent,
    so an item that isn't an event is refused later by validation, on its own. A body that
    isn't a JSON object with an events list is ``unreadable`` as a whole and kept in ``body``.
    One pass gives both, so a body is parsed once.
    """
    held = bodies.select("batch_id", "received_at", "body", J.whole("body").alias("_whole"))
    parsed = held.withColumn("_envelope", F.when(J.looks_like_object("body"), J.whole_value("_whole")))
    parsed = parsed.withColumn("_events", F.try_variant_get("_envelope", "$.events", "array<variant>"))
    rows = parsed.select(
        "batch_id", "received_at", F.coalesce(J.string_field(F.col("_envelope"), "service"), F.lit(DEFAULT_SERVICE))
        .alias("batch_service"), F.col("_events").isNull().alias("unreadable"),
        F.when(F.col("_events").isNull(), F.col("body")).alias("body"), F.posexplode_outer("_events").alias("batch_pos", "_event"))
    given = ("batch_id", "received_at", "batch_service", "batch_pos")
    return rows.select(*[F.col(f.name) if f.name in given else _event_field(f).alias(f.name) for f in SPAN_EVENTS],
                       "unreadable", "body")
