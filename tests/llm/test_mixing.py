import pytest

from faultline.llm.mixing import mix_documents, mix_plan


def test_sources_meet_targets_worked_out_by_hand(documents):
    # 300 words in all make 450; a would get 5/8 of that but stops at 200, b and c share 250 by 2:1.
    docs = documents([(k, "one two three four five", "abc"[k % 3]) for k in range(60)])
    rows = mix_plan(docs).collect()
    targets = {r.source: r.target for r in rows}
    assert targets == {"a": 200, "b": pytest.approx(500 / 3), "c": pytest.approx(250 / 3)}
    for source, target in targets.items():
        assert sum(r.taken for r in rows if r.source == source) == round(target)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert sorted(rows) == sorted(mix_plan(docs.repartition(7)).collect())


def test_odd_rows(odd):
    rows = mix_plan(odd).collect()
    assert len(rows) == odd.count()
    assert all(r.taken == 0 for r in rows if r.size == 0)
    assert mix_documents(odd).columns == odd.columns
    assert mix_plan(odd.limit(0)).count() == 0
