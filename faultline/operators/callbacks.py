"""Pairing an agent framework's callback log into spans.

Per callback id, in ``seq`` order, a start opens (replacing any open start)
and an end or error closes the open start. A close therefore emits a span
exactly when the row just before it, for the same callback id, is a start; a
previous-row lookup over the callback id expresses that as an as-of pairing;
it is skew-safe, so one callback id reused for a large share of the log does
not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions import json as J
from faultline.operators.common import previous_within

# Outputs longer than this many characters are cut, without a marker.
OUTPUT_LIMIT = 2000


def pair_callbacks(callbacks: DataFrame) -> DataFrame:
    """One llm or tool span per close whose immediate predecessor is a start."""
    rows = callbacks.dropDuplicates(["seq"]).withColumn(
        "_row", F.struct("phase", "seq", "run_id", "kind", "ts", "name"))
    paired = previous_within(rows, "callback_id", ["seq"], "_row", "_open")
    closes = paired.where(F.col("phase").isin("end", "error") & (F.col("_open")["phase"] == "start"))
    o = F.col("_open")
    payload = J.parse("payload")
    # get_json_object gives a string value unquoted and any other value as compact JSON in its own key order.
    out_text = F.get_json_object("payload", "$.output")
    usage_text = F.get_json_object("payload", "$.token_usage")
    is_error = F.col("phase") == "error"
    name = F.when(o["kind"] == "llm", F.concat(F.lit("langchain."), F.coalesce(o["name"], F.lit("llm")))) \
        .otherwise(F.coalesce(o["name"], F.lit("tool")))
    return closes.select(
        "callback_id", o["seq"].alias("start_seq"), F.col("seq").alias("end_seq"),
        o["run_id"].alias("run_id"), o["kind"].alias("kind"), name.alias("name"),
        F.when(is_error, F.lit("error")).otherwise(F.lit("ok")).alias("status"),
        o["ts"].alias("start_time"), F.col("ts").alias("end_time"),
        F.when(~is_error, F.substring(out_text, 1, OUTPUT_LIMIT)).alias("output"),
        F.when(~is_error, usage_text).alias("token_usage"),
        F.when(is_error, J.string_field(payload, "type")).alias("error_type"),
        F.when(is_error, J.string_field(payload, "message")).alias("error_message"))
