import random

from faultline.llm.decontaminate import drop_leaked, find_leaks


def test_exact_and_edited_items_are_found(spark, documents, odd):
    rnd = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    item = rnd.choices(words, k=60)
    edited = item[:30] + ["changed"] + item[31:]
    rewritten = [w if k % 4 else "changed" for k, w in enumerate(item)]
    filler = rnd.choices(words, k=400)
    rows = [(k, " ".join(filler[:90] + part + filler[90:])) for k, part in
            enumerate([item, edited, rewritten, [], [w.upper() + "," for w in item]])]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (1, " ".join(item))],
                                      "item_id long, text string")
    docs = documents([*rows, rows[0]])
    found = {r.doc_id: r for r in find_leaks(docs, benchmark).collect()}
    assert sorted(found) == [0, 1, 4]
    assert found[0].similarity == 1 and found[0].first_word == 90
    assert found[1].similarity == 51 / 61
    assert sorted(r.doc_id for r in drop_leaked(docs, benchmark).collect()) == [2, 3]
    assert drop_leaked(odd, benchmark).count() == odd.count()
    assert drop_leaked(docs, benchmark.limit(0)).count() == 6
    assert find_leaks(docs.limit(0), benchmark).count() == 0


def test_best_window_lies_between_those_that_line_up(spark, documents):
    item = [f"w{k}" for k in range(59)]
    edited = ["x", *item[1:29], "two", "more", *item[29:58], "y"]
    filler = [f"f{k}" for k in range(100)]
    found = find_leaks(documents([(1, " ".join(filler + edited + filler)), (2, " ".join(filler + item + filler))]),
                       spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    # Of 55 shingles 49 remain, all of them only in the window after the first changed word.
    assert {(r.doc_id, r.similarity, r.first_word, r.windows) for r in found} == {(1, 49 / 61, 101, 1), (2, 1, 100, 13)}


def test_items_with_runs_of_one_word_are_found(spark, documents):
    # Made-up texts with a long run of one word, which another word replaces in the document.
    items = [[f"w{n}x{k}" for k in range(364)] for n in range(8)]
    docs = documents([(n, " ".join(w[:180] + ["b"] * 36 + w[180:])) for n, w in enumerate(items)])
    benchmark = spark.createDataFrame([(n, " ".join(w[:180] + ["a"] * 36 + w[180:])) for n, w in enumerate(items)],
                                      "item_id long, text string")
    found = find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in found} == {(n, n, 356 / 436) for n in range(8)}


def test_repeated_shingles_weigh_as_often_as_they_occur(spark, documents):
    item, text = "a " * 30 + "b c d e f g", "a " * 27 + "b c d e f g"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = find_leaks(documents([(1, text)]), benchmark).collect()
    assert [(r.similarity, r.first_word) for r in found] == [(29 / 32, 0)]
