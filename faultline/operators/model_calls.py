"""Model calls: turn completion logs into priced ``llm`` spans.

Pricing matches each model name against a price list of model-name prefixes.
Each distinct model name is spelled out into its prefixes, which join the list
on equality; the result is joined back to the calls by model name.
Money is whole nano-USD per token, rounded half-up to micro-USD, exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import exact as E
from faultline.functions import json as J
from faultline.functions import text as X

# Price of a model that matches no prefix, in nano-USD per token.
DEFAULT_PROMPT_NANO_USD = 1_000
DEFAULT_COMPLETION_NANO_USD = 2_000

UNKNOWN_MODEL = "unknown"

IMPORTED_COLUMNS = ["span_id", "run_id", "parent_id", "name", "kind", "status", "start_time", "end_time",
                    "duration_ms", "model", "agent", "service", "cost_usd", "error_type", "error_message",
                    "fingerprint"]


def extract_llm_usage(responses: DataFrame) -> DataFrame:
    """One ``llm`` span per logged call: status, error fields or token usage, timing."""
    calls = responses.dropDuplicates(["span_id"])
    resp = J.parse("response")
    usage = J.field(resp, "usage")
    err = J.parse("error")
    failed = F.col("error").isNotNull()
    prompt = F.coalesce(J.integer_field(usage, "prompt_tokens"), F.lit(0))
    completion = F.coalesce(J.integer_field(usage, "completion_tokens"), F.lit(0))
    total = F.coalesce(J.integer_field(usage, "total_tokens"), prompt + completion)
    model = F.coalesce(F.col("model"), F.lit(UNKNOWN_MODEL))
    latency_us = (F.col("latency_ms") * 1000).cast("long")
    null_long = F.lit(None).cast("long")
    return calls.select(
        "span_id", "run_id", F.concat(F.lit("openai."), model).alias("name"), F.lit("llm").alias("kind"),
        F.when(failed, F.lit("error")).otherwise(F.lit("ok")).alias("status"),
        model.alias("model"), "start_time",
        F.timestamp_micros(F.unix_micros("start_time") + latency_us).alias("end_time"),
        E.round_half_up("latency_ms", 2).alias("latency_ms"),
        F.when(failed, null_long).otherwise(prompt).alias("prompt_tokens"),
        F.when(failed, null_long).otherwise(completion).alias("completion_tokens"),
        F.when(failed, null_long).otherwise(total).alias("total_tokens"),
        F.when(failed, J.string_field(err, "type")).alias("error_type"),
        F.when(failed, J.string_field(err, "message")).alias("error_message"))


def model_prices(models: DataFrame, prices: DataFrame, match: str = "first") -> DataFrame:
    """Per distinct model: the matched prefix and rates (first by priority, or longest prefix)."""
    if match not in ("first", "longest"):
        raise ValueError("match must be 'first' or 'longest'")
    distinct = models.select("model").distinct()
    starts = F.transform(F.sequence(F.lit(0), F.length("model")), lambda n: F.substring(F.col("model"), F.lit(1), n))
    cand = distinct.select("model", F.explode_outer(starts).alias("prefix")).join(
        prices.select("prefix", "priority", "prompt_nano_usd", "completion_nano_usd", F.lit(True).alias("_listed")),
        "prefix", "left")
    if match == "first":
        key = F.struct(F.col("priority"), F.col("prefix"), F.col("prompt_nano_usd"),
                       F.col("completion_nano_usd"))
    else:
        key = F.struct((-F.length("prefix")).alias("neg_len"), F.col("priority"), F.col("prefix"),
                       F.col("prompt_nano_usd"), F.col("completion_nano_usd"))
    best = cand.groupBy("model").agg(F.min(F.when(F.col("_listed"), key)).alias("_p"))
    return best.select(
        "model", F.col("_p")["prefix"].alias("matched_prefix"),
        F.coalesce(F.col("_p")["prompt_nano_usd"], F.lit(DEFAULT_PROMPT_NANO_USD)).alias("prompt_nano_usd"),
        F.coalesce(F.col("_p")["completion_nano_usd"], F.lit(DEFAULT_COMPLETION_NANO_USD))
        .alias("completion_nano_usd"))


def micro_usd(prompt_tokens: Column, completion_tokens: Column, prompt_rate: Column,
              completion_rate: Column) -> Column:
    """Whole micro-USD of a call, half-up from exact nano-USD."""
    nano = (prompt_tokens.cast("decimal(38,0)") * prompt_rate
            + completion_tokens.cast("decimal(38,0)") * completion_rate) + 500
    return ((nano - F.pmod(nano, F.lit(1000))) / 1000).cast("decimal(38,0)")


def price_llm_calls(usage: DataFrame, prices: DataFrame, match: str = "first") -> DataFrame:
    """Cost of every successful call from its token counts and the matched price row."""
    ok = usage.where(F.col("status") == "ok")
    rates = model_prices(ok, prices, match)
    priced = ok.join(rates, "model", "left")
    micros = micro_usd(F.col("prompt_tokens"), F.col("completion_tokens"),
                       F.col("prompt_nano_usd"), F.col("completion_nano_usd"))
    return priced.select("span_id", "model", "matched_prefix", "prompt_tokens", "completion_tokens",
                         (micros / F.lit(1_000_000)).cast("double").alias("cost_usd"),
                         micros.alias("_micro_usd"), F.col("start_time").alias("_start_time"))


def daily_model_cost(priced: DataFrame) -> DataFrame:
    """Per UTC day and model: successful calls, token sums and exact cost."""
    return priced.groupBy(F.to_date("_start_time").alias("day"), "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("prompt_tokens").cast("long").alias("prompt_tokens"),
        F.sum("completion_tokens").cast("long").alias("completion_tokens"),
        (F.sum("_micro_usd") / F.lit(1_000_000)).cast("double").alias("cost_usd"))


def import_llm_responses(usage: DataFrame, priced: DataFrame, spans: DataFrame) -> DataFrame:
    """Priced ``llm`` spans with the run's root agent and parent, ready to upsert into the span table."""
    root = F.min(F.when(F.col("kind") == "run", F.struct("start_time", "span_id", "agent")))
    roots = spans.groupBy("run_id").agg(root.alias("_r")).where(F.col("_r").isNotNull())
    j = (usage.join(priced.select("span_id", "cost_usd"), "span_id", "left")
         .join(roots, "run_id", "left"))
    agent = F.col("_r")["agent"]
    fp = X.fingerprint(F.col("error_type"), F.lit(None).cast("string"), agent, F.col("error_message"))
    return j.select(
        "span_id", "run_id", F.col("_r")["span_id"].alias("parent_id"), "name", "kind", "status",
        "start_time", "end_time", F.col("latency_ms").alias("duration_ms"), "model",
        agent.alias("agent"), F.lit("default").alias("service"),
        F.when(F.col("status") == "ok", F.coalesce("cost_usd", F.lit(0.0))).otherwise(F.lit(0.0))
        .alias("cost_usd"),
        "error_type", "error_message",
        F.when(F.col("status") == "error", fp).alias("fingerprint"))


# Stored calls

def _token_counts(attributes: Column) -> tuple[Column, Column]:
    """(prompt, completion) tokens of a parsed attributes object, from its ``token_usage`` when it has neither itself."""
    def count(v: Column, key: str) -> Column:
        n = J.number_field(v, key)
        return F.when((n >= 0) & (n == F.floor(n)), J.integer_field(v, key))

    usage = J.field(attributes, "token_usage")
    own = [count(attributes, "prompt_tokens"), count(attributes, "completion_tokens")]
    nested = [count(usage, "prompt_tokens"), count(usage, "completion_tokens")]
    return tuple(F.when(F.coalesce(*own).isNull(), b).otherwise(a) for a, b in zip(own, nested))


def reprice(spans: DataFrame, prices: DataFrame) -> DataFrame:
    """The stored model calls that succeeded and know their tokens, with their price by ``prices`` as ``new_cost_usd``.

    Only whole numbers from 0 up are token counts; one missing count is 0.
    """
    calls = spans.where((F.col("kind") == "llm") & ~F.coalesce(F.col("status") == "error", F.lit(False)))
    named = calls.withColumn("_model", F.coalesce("model", F.lit(UNKNOWN_MODEL)))
    rates = model_prices(named.select(F.col("_model").alias("model")), prices).withColumnRenamed("model", "_model")
    prompt, completion = _token_counts(F.col("_attributes"))
    counted = named.withColumn("_attributes", J.parse("attributes")).withColumns({"_prompt": prompt, "_completion": completion}) \
        .drop("_attributes").where(F.coalesce("_prompt", "_completion").isNotNull())
    micros = micro_usd(F.coalesce("_prompt", F.lit(0)), F.coalesce("_completion", F.lit(0)), F.col("prompt_nano_usd"),
                       F.col("completion_nano_usd"))
    return counted.join(rates, "_model", "left").select(
        *spans.columns, (micros / F.lit(1_000_000)).cast("double").alias("new_cost_usd"))


def cost_changed() -> Column:
    return ~F.col("cost_usd").eqNullSafe(F.col("new_cost_usd"))


def with_new_cost(repriced: DataFrame) -> DataFrame:
    """Span rows that carry their new cost, in their attributes too."""
    attributes = J.with_key("attributes", "cost_usd", F.col("new_cost_usd").cast("variant"))
    return repriced.withColumns({"attributes": attributes, "cost_usd": F.col("new_cost_usd")}).drop("new_cost_usd")


def price_changes(repriced: DataFrame) -> DataFrame:
    """Per day and model: calls priced anew, those whose cost changed, and the exact costs before and after."""
    return repriced.groupBy("day", F.coalesce("model", F.lit(UNKNOWN_MODEL)).alias("model")).agg(
        F.count("*").alias("calls"), F.count_if(cost_changed()).cast("long").alias("changed_calls"),
        E.money(F.sum(E.as_sum_decimal("cost_usd"))).alias("old_cost_usd"),
        E.money(F.sum(E.as_sum_decimal("new_cost_usd"))).alias("new_cost_usd"))
