"""Declared schemas and readers for the raw input tables.

Nothing is inferred: every reader names its columns and types, so Parquet
scans read only those columns and a drifted file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPAN_EVENTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("batch_pos", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("batch_service", T.StringType()),
    T.StructField("span_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.DoubleType()),
    T.StructField("end_time", T.DoubleType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("input", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("otel_trace_id", T.StringType()),
    T.StructField("otel_span_id", T.StringType()),
])

LLM_RESPONSES = T.StructType([
    T.StructField("span_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("messages", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])

CALLBACKS = T.StructType([
    T.StructField("callback_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("payload", T.StringType()),
])

THOUGHT_STEPS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("thought", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("observation", T.StringType()),
])

RULE_REQUESTS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("scope", T.StructType([
        T.StructField("tool", T.StringType()),
        T.StructField("agent", T.StringType()),
    ])),
    T.StructField("window_minutes", T.IntegerType()),
    T.StructField("channel", T.StringType()),
    T.StructField("webhook_url", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("requested_at", T.TimestampType()),
])

PRICES = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("prompt_nano_usd", T.LongType()),
    T.StructField("completion_nano_usd", T.LongType()),
])

EVALUATION_TIMES = T.StructType([
    T.StructField("as_of", T.TimestampType()),
])

SCHEMAS = {
    "span_events": SPAN_EVENTS,
    "llm_responses": LLM_RESPONSES,
    "callbacks": CALLBACKS,
    "thought_steps": THOUGHT_STEPS,
    "rule_requests": RULE_REQUESTS,
    "prices": PRICES,
    "evaluation_times": EVALUATION_TIMES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_span_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "span_events")
