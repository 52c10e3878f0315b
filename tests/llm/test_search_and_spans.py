import numpy as np

from faultline.llm import pii, topk


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 24)) * rng.exponential(size=(300, 1))).round(2)
    vectors[50] = vectors[51]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(400, None), (401, [None] * 24), (402, [float("nan")] * 24)]
    whole = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = topk.top_k(whole.where("vec_id % 50 = 0"), whole, k=5).collect()
    numbers = np.floor(vectors * 256).astype(np.int64)
    expected = []
    for q in range(0, 300, 50):
        scores = numbers @ numbers[q]
        best = [c for c in np.lexsort((np.arange(300), -scores)) if c != q][:5]
        expected += [(q, r + 1, c, scores[c]) for r, c in enumerate(best)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == sorted(expected)


def test_pattern_spans_of_made_up_personal_data(documents, odd):
    text = "🙂 bob@example.org at 10.1.2.3 not 10.1.2.999, 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (743) 555-3824"
    docs = documents([(1, text), (2, text), (3, None), (4, "nothing here")])
    rows = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans if s.by_pattern]
            for r in pii.find_spans(docs, pii.learn(docs)).collect()}
    assert rows[1] == rows[2] == [("email", "bob@example.org"), ("ip", "10.1.2.3"), ("card", "4111 1111 1111 1111"),
                                  ("phone", "+1 (743) 555-3824")] and not rows[3] and not rows[4]
    assert pii.find_spans(odd, pii.learn(odd)).count() == odd.count()


def test_a_span_that_only_a_link_reveals():
    # Made-up numbers. Without its country code a phone number looks like the numbers of parts.
    said = [f"Ring +1 (7{k:02}) 555-{3000 + k} now, that is +1 (7{k:02}) 555-{3000 + k}; order {k + 1000} of {k} items." for k in range(60)]
    field = pii.train(said + ["Order 7423 holds 12 items of 3.5 kg, such as part 212-443-2211; part 212-443-2211 is new."] * 60)

    def added(text):
        return [(text[a:b], pii.KINDS[k]) for a, b, k in pii.more_spans(text, pii.pattern_spans(text), field)]

    again = "Later, ask for 743-555-3824 at the desk."
    assert added(again) == added(f"Ring +1 (743) 555-9999. {again}") == []
    assert added(f"Ring +1 (743) 555-3824. {again}") == [("743-555-3824", "phone")]


def test_numbers_in_many_groups_are_learned_whole():
    words = pii.Words.of("call +33 1 23 45 67 89 or 4111 1111 1111 1111, not 1 2 3")
    assert pii.run_labels(words).tolist() == [4] * 6 + [3] * 4 + [0] * 3
