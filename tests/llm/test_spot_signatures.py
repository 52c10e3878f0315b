import random
import re

import pytest

from faultline.llm import spot_signatures

ANCHORS = ["the", "of"]


def signatures(text):
    """The chains of three content words after each anchor, as tuples."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    chains = {tuple([w for w in words[k:] if w not in ANCHORS][:3]) for k, word in enumerate(words) if word in ANCHORS}
    whole = {c for c in chains if len(c) == 3}
    return whole or set(words)


def compared(spark, pairs):
    rows = spark.createDataFrame([(k, a, b, "x") for k, (a, b) in enumerate(pairs)], "k long, a string, b string, chain string")
    prints = spot_signatures.fingerprints(rows, {"a": "fa", "b": "fb"}, ANCHORS)
    return prints.select("fa", "fb", spot_signatures.likeness("fa", "fb", least=0.2)).orderBy("k").collect()


def test_likeness_equals_that_of_signature_sets(spark):
    rnd = random.Random(3)
    words = ["the", "Of", *[f"w{k}" for k in range(30)]]
    pairs = []
    for _ in range(200):
        a = rnd.choices(words, weights=[8, 8] + [1] * 30, k=rnd.choice([0, 1, 3, 20, 200]))
        b = a[:len(a) * 2 // 3] + rnd.choices(words, k=rnd.choice([0, 0, 5, 60]))
        pairs.append((" ".join(a), " \n".join(b)))
    for (a, b), (fa, fb, got) in zip(pairs, compared(spark, pairs)):
        x, y = signatures(a), signatures(b)
        want = len(x & y) / len(x | y) if x | y else 1.0
        assert got == pytest.approx(want if want >= 0.2 else 0.0)
        assert (fa == fb) == (x == y)


def test_odd_texts(spark):
    long = "the " + "some words of text " * 50_000
    got = compared(spark, [(None, ""), (None, "word"), (long, long), ("中文 🙂", "中文 🙂"), ("a b", "c d"), (" \t", None)])
    assert [r[2] for r in got] == [1.0, 0.0, 1.0, 1.0, 0.0, 1.0]
    assert got[0].fa == got[0].fb == "" and got[2].fa == got[2].fb
    assert compared(spark, []) == []


def test_edited_text_stays_closer_than_another(spark):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choices(["the", "of", *[f"{c}{k}" for k in range(300)]], weights=[40, 40] + [1] * 300, k=400)) for c in "ab"]
    edited = texts[0][:len(texts[0]) * 2 // 3] + texts[1][:len(texts[0]) // 3]
    near, far = compared(spark, [(texts[0], edited), (texts[0], texts[1])])
    assert near[2] > 0.4 and far[2] == 0
