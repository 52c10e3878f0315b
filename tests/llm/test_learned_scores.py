"""Held-out accuracy of the trained models, and rows they can't learn from."""

import os

import pytest

from faultline.llm import language, quality, queries, toxicity
from faultline.llm.common import bounded_sample, table, tokenizer_file


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_language_of_held_out_documents(spark, data_dir, odd):
    found = queries.languages(spark, data_dir).where("held_out and lang_pred <> 'und'")
    right = found.join(table(spark, data_dir, "documents").where("lang is not null"), "doc_id")
    assert right.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.95
    docs = table(spark, data_dir, "documents")
    model = language.learn(docs, language.vocabulary(tokenizer_file("piece_bpe_32k.model")))
    odd_rows = language.predict(odd, model).collect()
    assert len(odd_rows) == odd.count()
    assert {r.lang_pred for r in odd_rows if r.doc_id in (1, 2, 3)} == {"und"}


def test_every_language_is_learned(spark):
    # Made-up languages, each with a word of its own; more of them than any real table has.
    names = [f"L{k:02}" for k in range(80)] + ["zh"]
    words = {name: chr(0x4E00 + k) * 3 for k, name in enumerate(names)}
    docs = spark.createDataFrame([(100 * k + n, name, words[name]) for k, name in enumerate(names) for n in range(12)],
                                 "doc_id long, lang string, text string")
    model = language.learn(docs, sorted(set("".join(words.values()))), per_language=3)
    assert model.languages == names
    found = language.predict(docs, model).join(docs, "doc_id")
    assert found.where("lang_pred <> lang").count() == 0


def test_samples_hold_the_same_number_of_each_label(spark):
    rows = spark.range(9000).selectExpr("id as doc_id", "if(id % 3 = 0, null, id % 3) as label")
    chosen = bounded_sample(rows, "label", 1500)
    assert {r.label: r["count"] for r in chosen.groupBy("label").count().collect()} == {1: 1500, 2: 1500}
    assert "WindowGroupLimit" in chosen._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query, label, operator", [
    (queries.quality_scores, "quality", quality), (queries.toxicity_scores, "toxic", toxicity)])
def test_labels_of_held_out_documents(spark, data_dir, odd, query, label, operator):
    labels = table(spark, data_dir, "labels")
    found = query(spark, data_dir)
    assert found.where("score is null or score < 0 or score > 1").count() == 0
    right = found.where("held_out").join(labels.where(f"{label} is not null"), "doc_id")
    for value in (0, 1):
        assert right.where(f"int({label}) = {value}").selectExpr(f"avg(int(predicted = {value}))").first()[0] > 0.8
    model = operator.learn(table(spark, data_dir, "documents"), labels)
    assert operator.score(odd, model).count() == odd.count()
