"""Outages, failure origins and merge suggestions against plain Python on made-up spans."""

from __future__ import annotations

import random
from collections import defaultdict

from faultline.functions import text as X
from faultline.operators import errors, failures, ingest
from tests.conftest import T0, event, events_df


def spans_of(spark, rows):
    return ingest.ingest_spans(events_df(spark, [dict(r, batch_pos=k) for k, r in enumerate(rows)]))


def test_outages_equal_a_sequential_walk(spark):
    rnd = random.Random(7)
    rows = []
    for k in range(900):
        hour = rnd.randrange(12)
        failed = rnd.random() < (0.95 if 3 <= hour <= 6 else 0.5)  # one outage lasts for hours
        rows.append(event(f"s{k:04}", f"r{rnd.randrange(20)}", kind=rnd.choice(["tool"] * 9 + ["llm"]), status="error" if failed else "ok",
                          start_time=T0 + 3600 * hour + rnd.randrange(300), attributes={"tool": rnd.choice(["search", "Search ", ""])}))
    walks = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["start_time"], r["span_id"])):
        tool = r["attributes"].split('"')[3]
        if r["kind"] == "tool" and tool:
            walks[tool].append(r)
    for least in (1, 3):
        want = []
        for tool, calls in walks.items():
            down = []
            for call in [*calls, None]:
                if call and call["status"] == "error":
                    down.append(call)
                    continue
                if len(down) >= least:
                    want.append((tool, down[0]["span_id"], down[0]["start_time"], down[-1]["start_time"],
                                 call and call["start_time"], len(down), len({d["run_id"] for d in down})))
                down = []
        got = [(r[0], r[1], *[t and t.timestamp() for t in r[2:5]], *r[5:])
               for r in failures.tool_outages(spans_of(spark, rows), least).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_recovery_equals_a_sequential_walk(spark):
    rnd = random.Random(11)
    rows = [event(f"s{k:04}", f"r{rnd.randrange(4)}", kind=rnd.choice(["tool"] * 9 + ["llm"]), status=rnd.choice(["error", "error", "ok"]),
                  start_time=T0 + 1800 * rnd.randrange(30), attributes={"tool": rnd.choice(["search", "fetch", ""])},
                  error=rnd.choice([None, {"type": "E", "fingerprint": "a"}, {"type": "E", "fingerprint": "b"}])) for k in range(400)]
    rows += [event(f"z{k}", "end", kind="tool", status="error", start_time=T0 + 9000 * k, attributes={"tool": "search"},
                   error={"type": "E", "fingerprint": "never"}) for k in range(3)]
    walks, found = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["start_time"], r["span_id"])):
        tool = r["attributes"].split('"')[3]
        if r["kind"] == "tool" and tool:
            walks[r["run_id"], tool].append(r)
    for (run, _), calls in walks.items():
        for k, call in enumerate(calls):
            if call["status"] == "error" and call["error"]:
                after = next((j for j in range(k + 1, len(calls)) if calls[j]["status"] == "ok"), None)
                found[call["error"].split('"')[-2]].append(
                    (run, after and after - k, after and (calls[after]["start_time"] - call["start_time"]) * 1000))
    want = {}
    for name, calls in found.items():
        good = [c for c in calls if c[1]]
        want[name] = (len(calls), len(good), len({c[0] for c in calls if not c[1]}),
                      *[round(sum(c[i] for c in good) / len(good), 6) if good else None for i in (1, 2)])
    got = {r[0]: (*r[1:4], *[v if v is None else round(v, 6) for v in r[4:]]) for r in failures.failure_recovery(spans_of(spark, rows)).collect()}
    assert got == want and want["never"] == (3, 0, 1, None, None) and want["a"][1] > 20


def test_runs_part_from_the_last_good_run_of_their_agent(spark):
    def run(name, day, steps, agent="planner", failed=None):
        """A run whose steps are named by letters; ``failed`` is the place of its failed step, -1 for the root."""
        start = T0 + 86400 * day
        root = event(name, name, kind="run", start_time=start, status="error" if failed == -1 else "ok", attributes={"agent": agent} if agent else {})
        return [root, *[event(f"{name}.{k}", name, name=s, kind="tool", start_time=start + k, status="error" if k == failed else "ok")
                        for k, s in enumerate(steps)]]

    rows = run("first", 0, "abc", failed=1)  # nothing before it
    rows += run("good", 0.2, "abcd") + run("later", 5, "abcd") + run("other", 4, "x", agent="writer")
    rows += run("parts", 3, "abxd", failed=3) + run("short", 3, "ab", failed=-1) + run("long", 3.1, "abcde", failed=0)
    rows += run("same", 6, "abcd", failed=2) + run("empty", 6, "", failed=-1) + run("nobody", 6, "ab", agent="", failed=0)
    rows += [event("rootless", "no-root", status="error", start_time=T0 + 9e5, attributes={"agent": "planner"})]
    got = {r.run_id: tuple(r)[1:] for r in failures.compare_runs(spans_of(spark, rows)).collect()}
    assert got == {
        "parts": ("good", "planner", 2, "parts.2", "x", "c", 3), "short": ("good", "planner", 2, None, None, "c", None),
        "long": ("good", "planner", 4, "long.4", "e", None, 0), "same": ("later", "planner", 4, None, None, None, 2),
        "empty": ("later", "planner", 0, None, None, "a", None)}


def test_origins_of_chains_circles_and_runs(spark):
    def failed(name, parent=None, run="r", kind="tool", status="error"):
        return event(name, run, parent_id=parent, kind=kind, status=status)

    rows = [failed("root", kind="run"), failed("a", "root"), failed("b", "a"), failed("ok", "a", status="ok"), failed("c", "ok"),
            failed("alone", run="r2", kind="run"), failed("other", "b", run="r3"),  # its parent lies in another run
            failed("x", "y", run="r4"), failed("y", "x", run="r4"), failed("z", "x", run="r4"), failed("self", "self", run="r5")]
    rows += [failed(f"n{k}", f"n{k - 1}" if k else None, run="long") for k in range(2500)]
    got = {r.span_id: (r.surfaced_span_id, r.levels) for r in failures.failure_origins(spans_of(spark, rows)).collect()}
    assert got == {"b": ("root", 2), "c": ("c", 0), "alone": ("alone", 0), "other": ("other", 0), "z": (None, None),
                   "self": ("self", 0), "n2499": ("n0", 2499)}


def test_suggestions_equal_all_pairs(spark):
    rnd = random.Random(5)
    texts = [f"exit status {k} from {place}" for k, place in enumerate(["amber", "basin", "cedar", "delta"] * 2)]
    texts += [" ".join(rnd.sample("alpha beta gamma delta epsilon zeta eta theta".split(), rnd.randrange(1, 8))) for _ in range(70)]
    rows = [event(f"s{k}", status="error", kind="tool", start_time=T0 + rnd.randrange(9), error={"type": rnd.choice(["E", " E"]), "message": t},
                  attributes={"tool": "search"} | ({"agent": rnd.choice(["", "planner"])} if k % 3 else {})) for k, t in enumerate(texts + ["", "  "])]
    spans = spans_of(spark, rows)
    groups = errors.error_groups(spans).withColumn("template", X.message_template("sample_message")).collect()
    family = {g.fingerprint: g.fingerprint for g in groups}

    def same(a, b):
        x, y = set(a.template.split()), set(b.template.split())
        key = [[(v or "").strip() for v in (g.error_type, g.tool, g.agent)] for g in (a, b)]
        return key[0] == key[1] and x and 5 * len(x & y) >= 3 * len(x | y)

    for a in groups:
        for b in groups:
            if a is not b and same(a, b):
                old, new = family[a.fingerprint], family[b.fingerprint]
                family = {k: new if v == old else v for k, v in family.items()}
    want = set()
    for name in set(family.values()):
        inside = [g for g in groups if family[g.fingerprint] == name]
        if len(inside) > 1:
            into = min(inside, key=lambda g: (g.first_seen, g.fingerprint)).fingerprint
            want |= {(g.fingerprint, g.template, into, len(inside), sum(x["count"] for x in inside)) for g in inside}
    got = [tuple(r) for r in failures.merge_suggestions(spans).collect()]
    assert len(want) > 8 and set(got) == want and len(got) == len(want)


def test_no_spans(spark):
    none = spans_of(spark, [])
    for report in (failures.tool_outages, failures.failure_origins, failures.merge_suggestions, failures.failure_recovery,
                   failures.compare_runs):
        assert report(none).collect() == []
