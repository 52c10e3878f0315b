import random
import re
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from faultline.llm import jaccard
from faultline.llm.common import parted
from faultline.llm.jaccard import jaccard_components, keep_one_per_component


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent):
    """(doc_id, links, component) of every row, comparing all pairs."""
    sets = [shingles(t, n) for _, t in rows]
    root, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = root[i], root[j]
                root = [a if r == b else r for r in root]
    least = {r: min(rows[k][0] for k in range(len(rows)) if root[k] == r) for r in set(root)}
    return Counter((rows[k][0], len(sets[k]), links[k], least[root[k]]) for k in range(len(rows)))


def made_up_rows(seed):
    """Random texts with a shared passage, edited copies, exact copies and short texts."""
    rnd = random.Random(seed)
    words = [f"w{k}" for k in range(500)]
    passage = rnd.choices(words, k=60)
    texts = []
    for _ in range(40):
        text = rnd.choices(words, k=rnd.choice([1, 4, 12, 80, 300]))
        if rnd.random() < 0.5:
            text = text[:5] + passage + text[5:]
        for _ in range(rnd.choice([1, 1, 2, 6])):
            copy = list(text)
            for _ in range(rnd.randrange(0, 5)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    rnd.shuffle(texts)
    return [(k, t) for k, t in enumerate([None, "", " ", *texts, texts[0].upper()])]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_links_and_components_equal_all_pairs(documents, words, percent):
    rows = made_up_rows(words)
    found = jaccard_components(documents(rows), words, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.n_links, r.component_id) for r in found) == \
        brute_force(rows, words, percent)


def test_one_document_of_each_group_stays(documents, odd):
    text = " ".join(map(str, range(50)))
    kept = keep_one_per_component(documents([(3, text), (1, text + " end"), (2, "other words"), (4, None), (5, None)]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 5]
    assert keep_one_per_component(odd).columns == odd.columns
    assert keep_one_per_component(odd).count() == odd.count() - 1
    assert keep_one_per_component(odd.limit(0)).count() == 0


def test_groups_without_ids_or_with_a_shared_id_stay_apart(documents):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(50)) for name in "abcd")
    kept = keep_one_per_component(documents([
        (None, a), (None, a), (None, b), (None, b + " end"), (1, c), (2, c), (1, d), (3, d)])).collect()
    assert sorted(r.text[0] for r in kept) == ["a", "b", "c", "d"]
    assert [r.doc_id for r in kept if r.text in (c, d)] == [1, 1]


def test_a_task_lists_the_signatures_of_equal_sets_once():
    import pyarrow as pa

    from faultline.llm.jaccard import _set_rows

    # Made-up texts: two rows with the same words, one of them in a later batch, and a different one.
    same, other = (" ".join(f"{w}{k}" for k in range(60)) for w in "ab")
    batches = [pa.RecordBatch.from_pydict({"doc_id": [k], "text_hash": [k], "text": [t]})
               for k, t in enumerate((same, same, other))]
    rows = list(_set_rows(5, 80, np.zeros(0, np.uint64))(iter(batches)))
    assert [len(r.column("signatures")[0]) > 0 for r in rows] == [True, False, True]
    assert rows[0].column("kind") == rows[1].column("kind")


def test_rows_are_parted_by_the_marks_they_may_have(spark, documents):
    # Made-up texts: 4,000 rows, one without id, every tenth marked.
    rows = documents([(k or None, f"text {k}") for k in range(4000)])
    marks = rows.where("doc_id % 10 = 0 or doc_id is null").select("doc_id", F.xxhash64("text").alias("text_hash"))
    parts = parted(rows, F.xxhash64(rows["doc_id"], F.xxhash64(rows["text"])), marks, F.xxhash64("doc_id", "text_hash"))
    without, others = ([r.doc_id for r in part.collect()] for part in parts)
    assert len(without) + len(others) == 4000
    assert {None, *range(10, 4000, 10)} <= set(others) and len(others) < 450
    assert [p.count() for p in parted(rows, F.xxhash64(rows["doc_id"]), marks.limit(0), F.xxhash64("doc_id"))] == [4000, 0]


def test_texts_without_copies_stay_unshuffled_beside_many_copies(spark, documents, monkeypatch, capsys):
    # As if the copies were too many to be sent to every executor.
    monkeypatch.setattr(jaccard, "_FEW_SETS", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        text = " ".join(map(str, range(50)))
        kept = keep_one_per_component(documents([(3, text), (1, text + " end"), (2, "other words"), (4, None)]))
        assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
        kept.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search("BroadcastHashJoin .*LeftAnti", capsys.readouterr().out)
