"""Where failures come from and belong: outages of tools, the steps at which failures began and where runs left
the path of good ones, which failures agents get over, groups to merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions import text as X
from faultline.operators.common import is_root_kind, pick_roots, rank_within
from faultline.operators.errors import error_groups
from faultline.operators.links import chain_ends, connected_components, stored


def _failed() -> Column:
    return F.coalesce(F.col("status") == "error", F.lit(False))


# Outages

def tool_outages(spans: DataFrame, min_calls: int = 3) -> DataFrame:
    """Stretches of at least ``min_calls`` failed calls of a tool with no success between them, over all runs.

    Every call is labelled with the tool's last success before it; the failed calls with one
    label are an outage, and the success with that label ends it. Labels are found within each
    hour of a tool and carried over from the hours before, so a busy tool is spread over many
    tasks and an outage may span them.
    """
    call = F.struct("start_time", "span_id")
    calls = spans.where((F.col("kind") == "tool") & (F.col("tool") != "")).select(
        "tool", "run_id", "start_time", "span_id", _failed().alias("failed"), F.date_trunc("hour", "start_time").alias("hour"))
    success = F.when(~F.col("failed"), call)
    earlier = Window.partitionBy("tool").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = calls.groupBy("tool", "hour").agg(F.max(success).alias("latest")) \
        .select("tool", "hour", F.max("latest").over(earlier).alias("carried"))
    before = Window.partitionBy("tool", "hour").orderBy("start_time", "span_id").rowsBetween(Window.unboundedPreceding, -1)
    labelled = calls.withColumn("inside", F.max(success).over(before)).join(hours, ["tool", "hour"]).select(
        "tool", "run_id", "failed", call.alias("call"), F.coalesce("inside", "carried")["span_id"].alias("label"))
    failure = F.when(F.col("failed"), F.col("call"))
    per_run = labelled.groupBy("tool", "label", "run_id").agg(
        F.min(failure).alias("first"), F.max(failure).alias("last"), F.count_if("failed").alias("failed_calls"),
        F.max(F.when(~F.col("failed"), F.col("call.start_time"))).alias("recovered_at"))
    outages = per_run.groupBy("tool", "label").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("failed_calls").cast("long").alias("failed_calls"),
        F.max("recovered_at").alias("recovered_at"), F.count_if(F.col("failed_calls") > 0).cast("long").alias("affected_runs"))
    return outages.where(F.col("failed_calls") >= max(1, min_calls)).select(
        "tool", F.col("first.span_id").alias("first_span_id"), F.col("first.start_time").alias("started_at"),
        F.col("last.start_time").alias("last_failed_at"), "recovered_at", "failed_calls", "affected_runs")


# Recovery

def failure_recovery(spans: DataFrame) -> DataFrame:
    """Per error group, how many failed tool calls were followed by a success of the same tool in the same run.

    A call's place and the next success are found within each hour of a tool in a run. The
    calls of the hours before and the first success of the hours after complete them, so a
    run with very many calls is spread over many tasks.
    """
    group = ["run_id", "tool", "hour"]
    # Calls whose time no timestamp can hold come first, as they do in the order of calls.
    hour = F.coalesce(F.floor(F.unix_micros("start_time") / 3_600_000_000), F.lit(-(2 ** 60)))
    calls = spans.where((F.col("kind") == "tool") & (F.col("tool") != "")).select(
        "run_id", "tool", hour.alias("hour"), "start_time", "span_id", "fingerprint", _failed().alias("failed"))
    in_hour = Window.partitionBy(*group).orderBy("start_time", "span_id")
    calls = calls.withColumn("place", F.row_number().over(in_hour).cast("long"))
    # Success times and places, so that the least is the next one.
    success = F.when(~F.col("failed"), F.struct("hour", "place", "start_time"))
    inside = F.min(success).over(in_hour.rowsBetween(1, Window.unboundedFollowing))
    by_hour = Window.partitionBy("run_id", "tool").orderBy("hour")
    hours = calls.groupBy(*group).agg(F.count("*").alias("calls"), F.min(success).alias("first"))
    before = F.coalesce(F.sum("calls").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.withColumn("before", before)
    after = F.when(F.col("first").isNotNull(), F.struct("hour", (F.col("before") + F.col("first.place")).alias("place"), "first.start_time"))
    hours = hours.select(*group, "before", F.min(after).over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("later"))

    failures = calls.withColumn("inside", inside).where("failed and fingerprint is not null").join(hours, group)
    place = F.col("before") + F.col("place")
    found = F.coalesce("inside.place", "later.place").isNotNull()
    tries = F.coalesce(F.col("before") + F.col("inside.place"), F.col("later.place")) - place
    wait = F.unix_micros(F.coalesce("inside.start_time", "later.start_time")) - F.unix_micros("start_time")
    per_run = failures.select("fingerprint", "run_id", found.alias("found"), tries.alias("tries"), wait.alias("wait")) \
        .groupBy("fingerprint", "run_id").agg(
            F.count("*").alias("failures"), F.count_if("found").alias("recovered"), F.sum("tries").alias("tries"),
            F.sum(F.col("wait").cast("decimal(38,0)")).alias("wait"))
    totals = per_run.groupBy("fingerprint").agg(
        F.sum("failures").cast("long").alias("failures"), F.sum("recovered").cast("long").alias("recovered"),
        F.count_if(F.col("recovered") < F.col("failures")).cast("long").alias("lost_runs"),
        F.sum("tries").alias("tries"), F.sum("wait").cast("double").alias("wait"))
    some = F.nullif("recovered", F.lit(0))
    return totals.select("fingerprint", "failures", "recovered", "lost_runs", (F.col("tries") / some).alias("mean_tries"),
                         (F.col("wait") / some / 1000).alias("mean_recovery_ms"))


# Comparison with good runs

def compare_runs(spans: DataFrame) -> DataFrame:
    """Every failed run beside its agent's last good run before it, with the step at which the two part.

    Steps are compared place by place. A row after the failed run's last step stands for its
    end, so the first row that differs always exists and carries the good run's next step.
    Agents with very many runs are handled by the day, and long runs by ranges of their steps.
    """
    flags = spans.groupBy("run_id").agg(F.bool_or(_failed()).alias("failed"))
    roots = pick_roots(spans, run_kind_only=True).select("run_id", F.col("root_span_id").alias("span_id"))
    roots = spans.where(is_root_kind() & (F.col("agent") != "")).select("run_id", "span_id", "agent", "start_time").join(
        roots, ["run_id", "span_id"]).join(flags, "run_id")
    roots = stored(roots.withColumn("day", F.coalesce(F.unix_date(F.to_date("start_time")), F.lit(-(2 ** 30)))), "run-roots")
    good = F.when(~F.col("failed"), F.struct("start_time", "span_id", "run_id"))
    earlier = Window.unboundedPreceding, -1
    days = roots.groupBy("agent", "day").agg(F.max(good).alias("latest")).select(
        "agent", "day", F.max("latest").over(Window.partitionBy("agent").orderBy("day").rowsBetween(*earlier)).alias("carried"))
    in_day = Window.partitionBy("agent", "day").orderBy("start_time", "span_id").rowsBetween(*earlier)
    last_good = F.coalesce("inside", "carried")
    pairs = stored(roots.withColumn("inside", F.max(good).over(in_day)).where("failed").join(days, ["agent", "day"])
                   .where(last_good.isNotNull()).select("run_id", "agent", last_good["run_id"].alias("baseline_run_id")), "run-pairs")

    asked = pairs.select("run_id").unionByName(pairs.select(F.col("baseline_run_id").alias("run_id"))).distinct()
    chosen = roots.join(asked, "run_id", "left_semi").select("run_id", F.col("span_id").alias("root_span_id"))
    steps = spans.select("run_id", "span_id", "start_time", "kind", "name", _failed().alias("failed")).join(chosen, "run_id") \
        .where("span_id <> root_span_id").drop("root_span_id")
    steps = stored(rank_within(steps, "run_id", ["start_time", "span_id"]), "run-steps")

    own = ["position", "span_id", "kind", "name", "failed"]
    lengths = steps.groupBy("run_id").agg(F.count("*").cast("int").alias("position"))
    ends = pairs.join(lengths, "run_id", "left").select(
        *pairs.columns, F.coalesce("position", F.lit(0)).alias("position"), F.lit(None).cast("string").alias("span_id"),
        F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("name"), F.lit(False).alias("failed"))
    baseline = steps.select(F.col("run_id").alias("baseline_run_id"), "position", F.col("kind").alias("_kind"), F.col("name").alias("_name"))
    both = pairs.join(steps, "run_id").select(*pairs.columns, *own).unionByName(ends).join(
        baseline, ["baseline_run_id", "position"], "left")
    agree = F.coalesce((F.col("kind") == F.col("_kind")) & (F.col("name") == F.col("_name")), F.lit(False))
    parting = F.min(F.when(~agree, F.struct("position", "span_id", "name", "_name")))
    return both.groupBy(*pairs.columns).agg(
        parting.alias("at"), F.min(F.when(F.col("failed"), F.col("position"))).cast("long").alias("first_failed_step")).select(
        "run_id", "baseline_run_id", "agent", F.col("at.position").cast("long").alias("shared_steps"), "at.span_id",
        F.col("at.name").alias("step"), F.col("at._name").alias("baseline_step"), "first_failed_step")


# Origins

def failure_origins(spans: DataFrame) -> DataFrame:
    """The spans where failures began, and how far up the failed spans around them go.

    A failed step is an origin when no step below it failed. A failed run span is one only
    when nothing else in its run failed, since any failure below marks it. The surfaced span
    is the last one reached by going from failed span to failed parent; it is null where
    parents form a circle.
    """
    failed = stored(spans.where(_failed()).select("span_id", "run_id", "parent_id", "name", "kind", "error_type", "fingerprint"),
                    "failed-spans")
    parents = failed.select("run_id", F.col("span_id").alias("parent_id"))
    links = failed.select("run_id", "span_id", "parent_id").where("parent_id <> span_id").join(parents, ["run_id", "parent_id"])
    links = stored(links, "failed-parents")
    below = links.select("run_id", F.col("parent_id").alias("span_id")).distinct()
    steps = failed.where(~F.coalesce(is_root_kind(), F.lit(False)))
    origins = steps.join(below, ["run_id", "span_id"], "left_anti").unionByName(
        failed.where(is_root_kind()).join(steps.select("run_id").distinct(), "run_id", "left_anti"))
    chains = chain_ends(failed.select("run_id", "span_id").join(links, ["run_id", "span_id"], "left"))
    return origins.join(chains, ["run_id", "span_id"]).select(
        "span_id", "run_id", "name", "kind", "error_type", "fingerprint", F.col("top_span_id").alias("surfaced_span_id"),
        F.col("levels").cast("int").alias("levels"))


# Groups to merge

def merge_suggestions(spans: DataFrame) -> DataFrame:
    """Families of error groups of one type, tool and agent whose messages share at least 60% of their words.

    Groups with the same words stand for each other. Templates that differ in one word are
    linked through what remains without it, one link for each, however many there are. The
    others are found through their rarest words: two sets that are 60% alike share one of
    the first n - ceil(0.6 n) + 1 in a common order. Only pairs of different families are
    then compared.
    """
    def part(c: str) -> Column:
        return X.strip_ws(F.coalesce(c, F.lit("")))

    groups = error_groups(spans).withColumn("template", X.message_template("sample_message"))
    words = F.array_sort(F.array_distinct(F.filter(F.split("template", " "), lambda w: w != "")))
    groups = groups.select("fingerprint", "template", "first_seen", "count", words.alias("words"), F.sha1(F.concat_ws(
        X.FINGERPRINT_SEPARATOR, part("error_type"), part("tool"), part("agent")).cast("binary")).alias("key"))
    groups = stored(groups.withColumn("node", F.sha1(F.concat_ws(" ", "key", "words").cast("binary"))), "groups")
    sets = groups.where(F.size("words") > 0).select("node", "key", "words").dropDuplicates(["node"]) \
        .withColumn("n", F.size("words"))

    # Sets of n words that differ in one word share n - 1 of n + 1: at least 60% from n = 4 on.
    rests = sets.where("n >= 4").select("node", "key", F.explode("words").alias("left_out"), "words").select(
        "node", "key", F.array_remove("words", F.col("left_out")).alias("words"))
    least = rests.groupBy("key", "words").agg(F.min("node").alias("b"))
    near = stored(rests.join(least, ["key", "words"]).select(F.col("node").alias("a"), "b").where("a <> b"), "near-groups")
    families = connected_components(near)

    listed = sets.select("node", "key", "n", F.explode("words").alias("word"))
    counts = listed.groupBy("key", "word").agg(F.count("*").alias("sets"))
    prefix = (F.col("n") - F.ceil(F.col("n") * 3 / 5) + 1).cast("int")
    ordered = listed.join(counts, ["key", "word"]).groupBy("node", "key", "n").agg(
        F.array_sort(F.collect_list(F.struct("sets", "word"))).alias("words"))
    heads = ordered.join(families, "node", "left").select(
        "node", "key", "n", F.coalesce("component", "node").alias("family"), F.transform("words", lambda w: w["word"]).alias("words"),
        F.explode(F.slice("words", F.lit(1), prefix)).alias("head"))
    heads = stored(heads.withColumn("head", F.col("head.word")), "group-words")
    a, b = heads.alias("a"), heads.alias("b")
    both = F.size(F.array_intersect("a.words", "b.words"))
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.head") == F.col("b.head")) & (F.col("a.node") < F.col("b.node"))
                   & (F.col("a.family") != F.col("b.family")) & (5 * F.least("a.n", "b.n") >= 3 * F.greatest("a.n", "b.n")))
    pairs = pairs.where(5 * both >= 3 * (F.col("a.n") + F.col("b.n") - both)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    joined = connected_components(near.unionByName(pairs))

    placed = groups.join(joined, "node", "left").withColumn(
        "family", F.when(F.size("words") > 0, F.coalesce("component", "node")).otherwise(F.col("fingerprint")))
    totals = placed.groupBy("family").agg(
        F.min(F.struct("first_seen", "fingerprint"))["fingerprint"].alias("merge_into"),
        F.count("*").alias("family_groups"), F.sum("count").cast("long").alias("family_count")).where("family_groups > 1")
    return placed.join(totals, "family").select("fingerprint", "template", "merge_into", "family_groups", "family_count")
