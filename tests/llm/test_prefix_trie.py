import hashlib
import random
import re

import pytest

from faultline.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, words string"


def brute_force(conversations):
    """The rows of the result, from all prefixes of all conversations ({id: [(role, text)]})."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for prefix, inside in members.items():
        d = len(prefix)
        below = [p for p in members if p[:d] == prefix]
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == d)
        words = [(len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p]
        rows.append((min(inside), d, min(members[prefix[:-1]]) if d else None, len(inside),
                     sum(len(p) == d + 1 for p in below),
                     sum(not any(q[:-1] == p and q for q in members) for p in below), sum(words),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, rows, ids=None, shard=2048):
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    ids = ids and spark.createDataFrame([(k,) for k in ids], "conv_id long")
    return sorted(map(tuple, prefix_trie.prefix_nodes(turns, ids, shard).collect()), key=str)


def made_up(rnd, conversations, turns):
    """Conversations of made-up turns, many of which start alike."""
    return {c: [(rnd.choice("ua"), rnd.choice(["", "one", "two  words", "a\tb c"])) for _ in range(rnd.randrange(turns))]
            for c in rnd.sample(range(10 * conversations), conversations)}


@pytest.mark.parametrize("shard", [1, 3, 1000])
def test_equals_all_prefixes_listed(spark, shard):
    conversations = made_up(random.Random(shard), 120, 5)
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    assert found(spark, rows, list(conversations), shard) == brute_force(conversations)


def test_shards_of_any_size_give_the_same_totals():
    conversations = made_up(random.Random(5), 50, 6)
    ids = sorted(conversations)
    turns = [[((role + text).encode(), len(text.split())) for role, text in conversations[c]] for c in ids]
    nodes = prefix_trie.shard_nodes(ids, turns)
    want = brute_force(conversations)
    assert sorted([n[8], n[6], n[5], n[9], n[10], n[11], n[12]] for n in nodes if n[5] is not None) == \
        sorted(list(r[:7]) for r in want if r[2] is not None)


def test_odd_rows(spark):
    assert found(spark, []) == []
    rows = [(1, None, None, None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, None, "", ""), (2, 5, "user", "hi"),
            (None, 0, "user", "left out"), (3, 1, "user", "long " * 100_000)]
    whole = {1: [("", ""), ("user", "hi"), ("user", "hi")], 2: [("", ""), ("user", "hi")], 3: [("user", "long " * 100_000)]}
    assert found(spark, rows, shard=50) == brute_force(whole)


def test_many_equal_and_one_long_conversation(spark):
    whole = {c: [("user", "same"), ("bot", "answer here")] for c in range(300)} | {7000: [("user", str(k % 7)) for k in range(400)]}
    rows = [(c, k, *turn) for c, turns in whole.items() for k, turn in enumerate(turns)]
    assert found(spark, rows, shard=50) == brute_force(whole)
