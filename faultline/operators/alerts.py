"""Threshold alerts: rule validation and registration, scope metrics, evaluation with
cooldown, firing records, notifications and replay over a list of evaluation times.

A rule is ``metric comparator number`` over a scope (one tool, one agent's runs,
or all runs) and a trailing window. Conditions are parsed with a closed
grammar and never evaluated as code.

Scale: rules are a small configuration table. Its size is checked, then it is
broadcast, so every span meets the rules of its scope inside the map task and
the per-rule counts leave each task as one partial aggregate row per rule; the
global scope, which holds every run, never lands in one task. The replay turns
each span into +1/-1 edges on the index of the evaluation times it counts for,
so the running sums range over rules x evaluation times, not over spans. The
cooldown is sequential (a suppressed breach does not restart it) and runs per
rule over breach rows only, whose number is bounded by the evaluation times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions import exact as E
from faultline.functions import fmt
from faultline.operators.common import DEFAULT_AS_OF, as_of_literal, epoch_micros, positioned, previous_within
from faultline.session import checkpoint_root

# The condition grammar: metric, comparator, unsigned decimal, optional white space.
CONDITION_PATTERN = r"^(?U)\s*(\w+)\s*(>=|<=|>|<|==)\s*([0-9]*\.?[0-9]+)\s*$"
METRICS = ["failure_rate", "error_count", "total"]
COMPARATORS = [">", ">=", "<", "<=", "=="]

DEFAULT_WINDOW_MINUTES = 60
DEFAULT_CHANNEL = "webhook"
WEBHOOK = "webhook"
LOG_DESTINATION = "log"

# Largest rules table that is broadcast; a larger one is joined by shuffle.
MAX_BROADCAST_RULES = 100_000
# Most buckets the evaluation times are looked up by.
MAX_TIME_BUCKETS = 200_000
# Most evaluation times that are broadcast; more are joined by shuffle.
MAX_BROADCAST_TIMES = 2_000_000
# Firings gathered in one list before the next is begun.
FIRINGS_PER_LIST = 200
MICROS_PER_MINUTE = 60_000_000
# The first instant of year 1; windows may reach back further than dates do.
EARLIEST_MICROS = -62_135_596_800_000_000

# Rules

def validate_rules(requests: DataFrame) -> DataFrame:
    """Parse each request's condition; the first refusal reason, or null when accepted."""
    return _parsed(requests).select("name", "requested_at", "metric", "comparator", "threshold",
                                    "reject_reason")


def _parsed(requests: DataFrame) -> DataFrame:
    cond = F.coalesce(F.col("condition"), F.lit(""))
    ok = cond.rlike(CONDITION_PATTERN)
    metric = F.when(ok, F.regexp_extract(cond, CONDITION_PATTERN, 1))
    comparator = F.when(ok, F.regexp_extract(cond, CONDITION_PATTERN, 2))
    threshold = F.when(ok, F.regexp_extract(cond, CONDITION_PATTERN, 3).cast("double"))
    channel = F.coalesce(F.col("channel"), F.lit(DEFAULT_CHANNEL))
    url = F.col("webhook_url")
    reason = (F.when(~ok, F.lit("bad_condition"))
              .when(~metric.isin(*METRICS), F.lit("unknown_metric"))
              .when((channel == WEBHOOK) & (url.isNull() | (url == "")), F.lit("missing_webhook_url")))
    return requests.select("*", metric.alias("metric"), comparator.alias("comparator"),
                           threshold.alias("threshold"), reason.alias("reject_reason"))


def rule_id(*cols: Column) -> Column:
    """A repeatable id from the request's fields (they are unique per request)."""
    parts = [F.coalesce(c.cast("string"), F.lit("\x00")) for c in cols]
    return F.substring(F.sha2(F.concat_ws("\x1f", *parts), 256), 1, 32)


def accepted_rules(requests: DataFrame) -> DataFrame:
    """Accepted requests with defaults, flattened scope, id and the parsed condition."""
    p = _parsed(requests).where(F.col("reject_reason").isNull())
    return p.select(
        rule_id(F.col("name"), F.unix_micros("requested_at"), F.col("condition"), F.col("scope.tool"),
                F.col("scope.agent"), F.col("window_minutes"), F.col("channel"), F.col("webhook_url"),
                F.col("enabled")).alias("id"),
        "name", "condition",
        F.col("scope.tool").alias("scope_tool"), F.col("scope.agent").alias("scope_agent"),
        F.coalesce("window_minutes", F.lit(DEFAULT_WINDOW_MINUTES)).alias("window_minutes"),
        F.coalesce("channel", F.lit(DEFAULT_CHANNEL)).alias("channel"),
        "webhook_url", F.coalesce("enabled", F.lit(True)).alias("enabled"),
        F.col("requested_at").alias("created_at"),
        "metric", "comparator", "threshold")


RULE_COLUMNS = ["id", "name", "condition", "scope_tool", "scope_agent", "window_minutes", "channel",
                "webhook_url", "enabled", "created_at"]


def register_rules(requests: DataFrame) -> DataFrame:
    return accepted_rules(requests).select(*RULE_COLUMNS)


def list_rules(rules: DataFrame) -> DataFrame:
    """All registered rules, newest first, with the scope nested again."""
    nested = rules.select(
        "id", "name", "condition",
        F.struct(F.col("scope_tool").alias("tool"), F.col("scope_agent").alias("agent")).alias("scope"),
        "window_minutes", "channel", "webhook_url", "enabled", "created_at")
    return positioned(nested, [F.col("created_at").desc(), F.col("name").asc()], "int")


def _rule_scope() -> Column:
    tool = F.nullif(F.col("scope_tool"), F.lit(""))
    agent = F.nullif(F.col("scope_agent"), F.lit(""))
    return (F.when(tool.isNotNull(), F.struct(F.lit("tool").alias("k"), tool.alias("v")))
            .when(agent.isNotNull(), F.struct(F.lit("agent").alias("k"), agent.alias("v")))
            .otherwise(F.struct(F.lit("all").alias("k"), F.lit("").alias("v"))))


def _span_scopes() -> Column:
    """The scopes a span counts in: its tool (tool calls), its agent and 'all' (roots)."""
    kind = F.col("kind")
    return F.filter(F.array(
        F.when((kind == "tool") & F.col("tool").isNotNull(),
               F.struct(F.lit("tool").alias("k"), F.col("tool").alias("v"))),
        F.when((kind == "run") & F.col("agent").isNotNull(),
               F.struct(F.lit("agent").alias("k"), F.col("agent").alias("v"))),
        F.when(kind == "run", F.struct(F.lit("all").alias("k"), F.lit("").alias("v")))),
        lambda s: s.isNotNull())


def _scoped_spans(spans: DataFrame, *extra: str) -> DataFrame:
    s = spans.select(F.explode(_span_scopes()).alias("_scope"), F.unix_micros("start_time").alias("_start"),
                     (F.col("status") == "error").alias("_failed"), *extra)
    return s.select(F.col("_scope.k").alias("_k"), F.col("_scope.v").alias("_v"), "_start", "_failed",
                    *extra)


def _small(rules: DataFrame) -> DataFrame:
    n = rules.count()
    return F.broadcast(rules) if n <= MAX_BROADCAST_RULES else rules


def _keyed_rules(rules: DataFrame) -> DataFrame:
    return rules.withColumn("_rs", _rule_scope()).select(
        "*", F.col("_rs.k").alias("_k"), F.col("_rs.v").alias("_v"),
        (F.col("window_minutes").cast("long") * MICROS_PER_MINUTE).alias("_w")).drop("_rs")


def scope_metrics(rules: DataFrame, spans: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per rule: total, errors and failure rate of its scope from as_of - window on (no upper bound)."""
    keyed = _keyed_rules(rules)
    at = as_of_literal(as_of)
    # Only spans that can fall in the widest window are read (day-pruned).
    widest = keyed.agg(F.max("window_minutes")).first()[0] or 0
    lo = F.timestamp_micros(F.lit(max(epoch_micros(as_of) - widest * MICROS_PER_MINUTE, EARLIEST_MICROS)))
    recent = spans.where((F.col("start_time") >= lo) & (F.col("day") >= F.to_date(lo)))
    scoped = _scoped_spans(recent)
    small = _small(keyed.select("id", "_k", "_v", "_w"))
    pairs = scoped.join(small, ["_k", "_v"]).where(F.col("_start") >= F.unix_micros(at) - F.col("_w"))
    counts = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("_total"),
                                     F.count_if("_failed").alias("_errors"))
    joined = keyed.join(counts, "id", "left")
    total = F.coalesce("_total", F.lit(0))
    errors = F.coalesce("_errors", F.lit(0))
    return joined.select(*rules.columns, total.cast("double").alias("total"),
                         errors.cast("double").alias("errors"),
                         E.rate_half_up(errors, total, 4).alias("failure_rate"))


def _metric_value() -> Column:
    m = F.col("metric")
    return (F.when(m == "failure_rate", F.col("failure_rate"))
            .when(m == "error_count", F.col("errors"))
            .when(m == "total", F.col("total")))


def _compares() -> Column:
    v, t, op = F.col("value"), F.col("threshold"), F.col("comparator")
    return (F.when(op == ">", v > t).when(op == ">=", v >= t).when(op == "<", v < t)
            .when(op == "<=", v <= t).when(op == "==", v == t).otherwise(F.lit(False)))


def alert_message() -> Column:
    """Alert '<name>': <metric> = <value> <op> <threshold> over <window>m [tool=..] [agent=..]."""
    tool = F.nullif(F.col("scope_tool"), F.lit(""))
    agent = F.nullif(F.col("scope_agent"), F.lit(""))
    return F.concat(
        F.lit("Alert '"), F.col("name"), F.lit("': "), F.col("metric"), F.lit(" = "),
        fmt.plain_number("value"), F.lit(" "), F.col("comparator"), F.lit(" "),
        fmt.plain_number("threshold"), F.lit(" over "), F.col("window_minutes").cast("string"), F.lit("m"),
        F.coalesce(F.concat(F.lit(" [tool="), tool, F.lit("]")), F.lit("")),
        F.coalesce(F.concat(F.lit(" [agent="), agent, F.lit("]")), F.lit("")))


FIRING_COLUMNS = ["name", "created_at", "fired_at", "value", "message"]


def breaches(rules: DataFrame, spans: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Enabled rules, created by as_of, whose metric meets the condition at as_of."""
    live = rules.where(F.col("enabled") & (F.col("created_at") <= as_of_literal(as_of)))
    m = scope_metrics(live, spans, as_of).withColumn("value", _metric_value())
    hit = m.where(_compares())
    return hit.select("*", as_of_literal(as_of).alias("fired_at"), alert_message().alias("message"))


def apply_cooldown(candidates: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Drop a breach when the same rule fired at or after fired_at - window."""
    if earlier is None:
        return candidates
    prior = earlier.select(F.col("name").alias("_n"), F.col("created_at").alias("_c"),
                           F.col("fired_at").alias("_f"))
    cond = ((candidates["name"] == prior["_n"]) & (candidates["created_at"] == prior["_c"])
            & (prior["_f"] >= F.timestamp_micros(F.unix_micros(candidates["fired_at"])
                                                 - candidates["window_minutes"].cast("long") * MICROS_PER_MINUTE))
            & (prior["_f"] <= candidates["fired_at"]))
    return candidates.join(prior, cond, "left_anti")


def evaluate_rules(rules: DataFrame, spans: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   earlier: DataFrame | None = None) -> DataFrame:
    """Firings of every enabled rule at as_of, with cooldown against earlier firings."""
    return apply_cooldown(breaches(rules, spans, as_of), earlier)


def firing_id() -> Column:
    return F.substring(F.sha2(F.concat_ws("\x1f", F.col("rule_id"),
                                          F.unix_micros("fired_at").cast("string")), 256), 1, 32)


RECORD_COLUMNS = ["id", "rule_id", "rule_name", "rule_created_at", "fired_at", "value", "message"]


def firing_records(firings: DataFrame) -> DataFrame:
    """Firings (carrying the rule's ``id``) in the stored firing shape, with a repeatable id."""
    f = firings.select(F.col("id").alias("rule_id"), F.col("name").alias("rule_name"),
                       F.col("created_at").alias("rule_created_at"), "fired_at", "value", "message")
    return f.withColumn("id", firing_id()).select(*RECORD_COLUMNS)


def record_firings(firings: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The firing records not yet in ``existing`` (a retried evaluation appends nothing)."""
    rec = firing_records(firings)
    if existing is None:
        return rec
    return rec.join(existing.select("id"), "id", "left_anti")


def unqueued(stored: DataFrame, rules: DataFrame, outbox: DataFrame | None) -> DataFrame:
    """Stored firings without a notification in ``outbox``, with their rule's channel and URL."""
    fired = stored.dropDuplicates(["id"]).select(
        F.col("rule_id").alias("id"), F.col("rule_name").alias("name"),
        F.col("rule_created_at").alias("created_at"), "fired_at", "value", "message")
    rows = fired.join(rules.select("id", "channel", "webhook_url").dropDuplicates(["id"]), "id")
    if outbox is None:
        return rows
    sent = outbox.select(F.col("name").alias("_n"), F.col("created_at").alias("_c"), F.col("fired_at").alias("_f"))
    same = (F.col("name").eqNullSafe(F.col("_n")) & F.col("created_at").eqNullSafe(F.col("_c"))
            & F.col("fired_at").eqNullSafe(F.col("_f")))
    return rows.join(sent, same, "left_anti")


def route_notifications(firings: DataFrame) -> DataFrame:
    """Webhook body for webhook rules with a URL, else an 'ALERT <message>' log line."""
    hook = (F.col("channel") == WEBHOOK) & F.col("webhook_url").isNotNull() & (F.col("webhook_url") != "")
    body = F.to_json(F.struct(
        F.col("name").alias("rule"), F.col("message"), F.col("value"),
        (F.unix_micros("fired_at").cast("decimal(20,0)") / 1_000_000).cast("double").alias("fired_at")))
    return firings.select(
        "name", "created_at", "fired_at",
        F.when(hook, F.col("webhook_url")).otherwise(F.lit(LOG_DESTINATION)).alias("destination"),
        F.when(hook, body).otherwise(F.concat(F.lit("ALERT "), F.col("message"))).alias("body"))


# Replay over evaluation times

def _bucket(x: str, bucket_us: int) -> Column:
    """Number of the time bucket of micros ``x``, in whole numbers and rounded down."""
    return F.expr(f"({x} - pmod({x}, {bucket_us}L)) div {bucket_us}L")


def _bucket_lookup(times: DataFrame, bucket_us: int, lo_b: int, hi_b: int) -> DataFrame:
    """Per time bucket: how many evaluation times lie before it and the sorted times inside it.

    Only the buckets' counts, at most MAX_TIME_BUCKETS rows, are summed up in one task.
    """
    per = times.groupBy(_bucket("t", bucket_us).alias("b")).agg(
        F.array_sort(F.collect_list("t")).alias("ts"))
    counts = per.select("b", F.size("ts").alias("n"))
    grid = times.sparkSession.range(lo_b, hi_b + 1).select(F.col("id").alias("b"))
    w = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    before = grid.join(counts, "b", "left").select("b", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before"))
    return before.join(per, "b", "left").select(
        "b", "before", F.coalesce("ts", F.array().cast("array<long>")).alias("ts"))


def _count_before(x: Column, lookup_ts: Column, before: Column, strict: bool) -> Column:
    inside = F.filter(lookup_ts, (lambda t: t < x) if strict else (lambda t: t <= x))
    return before + F.size(inside)


def _with_counts(df: DataFrame, x: str, out: str, lookup: DataFrame, bucket_us: int,
                 lo_b: int, hi_b: int, strict: bool) -> DataFrame:
    """Add ``out`` = number of evaluation times below ``x`` (or at most ``x``).

    The bucket is clamped into the lookup's range: below it every time is greater
    than x (count 0), above it every time is smaller (count n), so one equi-join
    answers every row.
    """
    b = F.least(F.greatest(_bucket(x, bucket_us), F.lit(lo_b)), F.lit(hi_b))
    lk = lookup.select(F.col("b").alias("_b"), F.col("before").alias("_before"), F.col("ts").alias("_ts"))
    joined = df.withColumn("_bx", b).join(lk, F.col("_bx") == F.col("_b"), "left")
    counted = joined.withColumn(out, F.when(F.col(x).isNotNull(),
                                            _count_before(F.col(x), F.col("_ts"), F.col("_before"), strict)))
    return counted.drop("_bx", "_b", "_before", "_ts")


def replay(rules: DataFrame, spans: DataFrame, times: DataFrame, bounded_above: bool = True,
           versions: bool = False, earlier: DataFrame | None = None) -> DataFrame:
    """Firings of evaluating every enabled rule at each evaluation time, with sequential cooldown.

    ``spans`` are counted at time t when t - window <= start_time (and start_time <= t
    when ``bounded_above``). With ``versions``, ``spans`` holds every delivered
    version of a span with ``_valid_from`` and ``_valid_to`` (micros, half-open),
    and a version counts only at times within its validity. ``earlier`` firings
    (name, created_at, fired_at) seed each rule's cooldown.
    """
    spark = spans.sparkSession
    keyed = _keyed_rules(rules.where(F.col("enabled")))
    # The time tables are written once with a reliable checkpoint, so the several joins
    # that use them neither recompute them nor hold them in executor memory.
    checkpoint_root(spark)
    moments = times.select(F.unix_micros("as_of").alias("t")).where("t is not null").distinct().checkpoint()
    stats = moments.agg(F.count(F.lit(1)), F.min("t"), F.max("t")).first()
    n_times, t_min, t_max = int(stats[0]), stats[1], stats[2]
    empty = spark.createDataFrame([], "name string, created_at timestamp, fired_at timestamp, "
                                      "value double, message string")
    if n_times == 0:
        return empty
    # Buckets hold few times each, however dense the times are.
    bucket_us = (t_max - t_min) // min(MAX_TIME_BUCKETS, n_times) + 1
    lo_b, hi_b = t_min // bucket_us, t_max // bucket_us
    lookup = _bucket_lookup(moments, bucket_us, lo_b, hi_b).checkpoint()
    indexed = lookup.select("before", F.posexplode("ts").alias("_pos", "t")) \
        .select((F.col("before") + F.col("_pos")).alias("k"), "t")
    if n_times <= MAX_BROADCAST_TIMES:
        lookup = F.broadcast(lookup)

    extra = ["_valid_from", "_valid_to"] if versions else []
    scoped = _scoped_spans(spans, *extra)
    small = _small(keyed.select("id", "_k", "_v", "_w"))
    pairs = scoped.join(small, ["_k", "_v"])
    # A span counts at t when start <= t (if bounded above) and t <= start + window.
    if versions:
        pairs = pairs.withColumn("_from", F.col("_valid_from") if not bounded_above
                                 else F.greatest("_valid_from", "_start"))
    else:
        pairs = pairs.withColumn("_from", F.col("_start") if bounded_above else F.lit(t_min))
    pairs = pairs.withColumn("_to", F.col("_start") + F.col("_w"))
    pairs = _with_counts(pairs, "_from", "_lo", lookup, bucket_us, lo_b, hi_b, strict=True)
    pairs = _with_counts(pairs, "_to", "_hi1", lookup, bucket_us, lo_b, hi_b, strict=False)
    if versions:
        pairs = _with_counts(pairs.withColumnRenamed("_hi1", "_hi_w"), "_valid_to", "_hi_v", lookup,
                             bucket_us, lo_b, hi_b, strict=True)
        pairs = pairs.withColumn("_hi1", F.least(F.col("_hi_w"), F.coalesce("_hi_v", F.lit(n_times))))
    # Index range [lo, hi1) of evaluation times at which the pair counts.
    live = pairs.where(F.col("_hi1") > F.col("_lo"))
    fail = F.col("_failed").cast("long")
    edges = live.select("id", F.col("_lo").alias("k"), F.lit(1).alias("dt"), fail.alias("de")).unionByName(
        live.where(F.col("_hi1") < n_times).select("id", F.col("_hi1").alias("k"), F.lit(-1).alias("dt"),
                                                   (-fail).alias("de")))
    deltas = edges.groupBy("id", "k").agg(F.sum("dt").alias("dt"), F.sum("de").alias("de"))

    # Every rule is evaluated at every time: the grid is rules x times, not spans.
    grid = indexed.crossJoin(_small(keyed.select(
        "id", "name", "created_at", "window_minutes", "scope_tool", "scope_agent", "metric", "comparator",
        "threshold", "_w")))
    g = grid.join(deltas, ["id", "k"], "left")
    w = Window.partitionBy("id").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("_total", F.sum(F.coalesce("dt", F.lit(0))).over(w)) \
         .withColumn("_errors", F.sum(F.coalesce("de", F.lit(0))).over(w))
    g = g.where(F.col("t") >= F.unix_micros("created_at"))
    g = g.select("*", F.col("_total").cast("double").alias("total"), F.col("_errors").cast("double").alias("errors"),
                 E.rate_half_up("_errors", "_total", 4).alias("failure_rate"))
    g = g.withColumn("value", _metric_value())
    hits = g.where(_compares()).select(
        "id", "name", "created_at", "window_minutes", "scope_tool", "scope_agent", "metric", "comparator",
        "threshold", "value", F.col("t").alias("_t"), "_w")
    if earlier is not None:
        seeds = earlier.groupBy("name", "created_at").agg(F.max(F.unix_micros("fired_at")).alias("_seed"))
        hits = hits.join(seeds, ["name", "created_at"], "left")
    else:
        hits = hits.withColumn("_seed", F.lit(None).cast("long"))
    # Sequential cooldown per rule: a breach fires when the rule's last firing is older than
    # one window; a suppressed breach does not restart the window. Each rule's breaches are
    # at most the evaluation times, so the fold runs over a bounded, sorted array. Adding to a
    # list copies it, so firings go to short lists that are joined at the end.
    rule_cols = ["id", "name", "created_at", "window_minutes", "scope_tool", "scope_agent", "metric",
                 "comparator", "threshold", "_w", "_seed"]
    per_rule = hits.groupBy(*rule_cols).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_t"), F.col("value")))).alias("_breaches"))
    start = F.struct(F.col("_seed").alias("last"),
                     F.array().cast("array<struct<_t:bigint,value:double>>").alias("fired"),
                     F.array().cast("array<array<struct<_t:bigint,value:double>>>").alias("full"))

    def step(acc, b):
        fire = acc["last"].isNull() | (acc["last"] < b["_t"] - F.col("_w"))
        full = F.size(acc["fired"]) >= FIRINGS_PER_LIST
        return F.when(fire & full, F.struct(b["_t"].alias("last"), F.array(b).alias("fired"),
                                            F.array_append(acc["full"], acc["fired"]).alias("full"))) \
            .when(fire, F.struct(b["_t"].alias("last"), F.array_append(acc["fired"], b).alias("fired"), acc["full"].alias("full"))) \
            .otherwise(acc)

    folded = per_rule.select(*rule_cols, F.aggregate(
        "_breaches", start, step, lambda acc: F.flatten(F.array_append(acc["full"], acc["fired"]))).alias("_fired"))
    fired = folded.select(*rule_cols, F.explode("_fired").alias("_f")) \
        .select(*rule_cols, F.col("_f._t").alias("_t"), F.col("_f.value").alias("value"))
    out = fired.select("*", F.timestamp_micros("_t").alias("fired_at")).withColumn("message", alert_message())
    return out.select(*FIRING_COLUMNS, "id")


def replay_alerts(rules: DataFrame, spans: DataFrame, times: DataFrame) -> DataFrame:
    """Firings of evaluating all rules at each time, bounded windows, sequential cooldown."""
    return replay(rules, spans, times, bounded_above=True).select(*FIRING_COLUMNS)


def recent_firings(firings: DataFrame, limit: int = 50) -> DataFrame:
    order = [F.col("fired_at").desc(), F.col("name").asc(), F.col("created_at").asc()]
    top = firings.select(*FIRING_COLUMNS).orderBy(*order).limit(limit)
    return positioned(top, order, "int")


def span_versions(flat: DataFrame) -> DataFrame:
    """Every valid delivered version of a span with the clock range in which it is the latest.

    A version is current from its ``received_at`` until the next version of the
    same span_id in delivery order arrives (half-open, in micros; open-ended
    for the last one). The lookup is skew-safe for a span delivered very often.
    """
    latest_first = [F.col("received_at").desc(), F.col("batch_id").desc(), F.col("batch_pos").desc()]
    timed = flat.withColumn("_valid_from", F.unix_micros("received_at"))
    # The "previous" row in latest-first order is the next delivery.
    return previous_within(timed, "span_id", latest_first, "_valid_from", "_valid_to")


def delivery_alerts(rules: DataFrame, versions: DataFrame, times: DataFrame,
                    earlier: DataFrame | None = None) -> DataFrame:
    """Firings of evaluating every rule after each delivery time, over the spans ingested by then.

    ``times`` holds the delivery times as ``as_of``; windows have a lower bound only.
    """
    return replay(rules, versions, times, bounded_above=False, versions=True, earlier=earlier)


def deliver(notifications: DataFrame, send) -> None:
    """Hand each queued notification to ``send(destination, body)`` on the executors.

    ``send`` is the caller's transport (a webhook client, a logger); it runs once
    per row inside ``foreachPartition`` and must be idempotent, since a retried
    task sends its rows again.
    """
    def each_partition(rows):
        for row in rows:
            send(row["destination"], row["body"])

    notifications.select("destination", "body").foreachPartition(each_partition)
