import hashlib
import random

from faultline.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, node=0):
    """The top digest over ``nodes`` and the digests beside the path of number ``node``."""
    beside = ""
    while len(nodes) > 1:
        first = node // 8 * 8
        beside += "".join(nodes[first:node] + nodes[node + 1:first + 8])
        nodes = [sha("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
        node //= 8
    return nodes[0], beside


def brute_force(rows):
    """(doc_id, leaf, digest of the path, subroot, root) of every row."""
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: sorted([(r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[2] == lang]) for lang in langs}
    subroots = [tree([x[2] for x in leaves[lang]])[0] for lang in langs]
    found = []
    for n, lang in enumerate(langs):
        root, upper = tree(subroots, n)
        for k, (known, doc_id, digest) in enumerate(leaves[lang]):
            beside = tree([x[2] for x in leaves[lang]], k)[1]
            found.append((doc_id if known else None, digest, sha(beside + upper), subroots[n], root))
    return sorted(found, key=str)


def proofs(spark, rows, monkeypatch=None):
    docs = spark.createDataFrame([(*r, "other") for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, place string")
    return merkle.manifest(docs.withColumn("digest", merkle.leaf_digest()), keep=("digest", "place"))


def check(spark, rows):
    got = proofs(spark, rows).select("doc_id", "leaf", merkle.path_digest("path"), "subroot", "root", "kept.digest",
                                     merkle.folded_root("kept.digest", "path")).collect()
    assert sorted([tuple(r[:5]) for r in got], key=str) == brute_force(rows)
    assert all(r[6] == r[4] and r[5] == r[1] for r in got)


def test_proofs_equal_trees_built_node_by_node(spark):
    rnd = random.Random(1)
    sizes = {"en": 600, "de": 65, "": 9, None: 8, "fr": 1, "É": 2, "a": 3, "b": 1, "c": 1, "d": 1}
    rows = [(rnd.randrange(10**6), rnd.choice(["web", None]), lang, 5, f"text {rnd.random()} é") for lang, n in sizes.items()
            for _ in range(n)]
    check(spark, rows)


def test_odd_rows(spark):
    check(spark, [(None, None, None, None, None), (1, "", "en", 0, ""), (1, "", "en", 0, ""), (1, "a", "en", 9, "b"),
                  (2, None, "en", None, "long text " * 50_000)])
    check(spark, [(7, "a", "en", 1, "alone")])
    assert proofs(spark, []).collect() == []


def test_blocks_hold_whole_runs(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK", merkle.FANOUT)
    check(spark, [(k, None, "en", 1, str(k)) for k in range(150)])


def test_an_altered_row_does_not_lead_to_the_root(spark):
    rows = [(k, None, "en", 1, str(k)) for k in range(20)]
    got = proofs(spark, rows).select("root", merkle.folded_root(merkle.digest("leaf"), "path").alias("folded"))
    assert got.where("root = folded").count() == 0
