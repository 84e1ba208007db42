import random
import time

import pytest

from cardlens.llm import language_id, queries, toxicity


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxic_documents(spark, folder).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    assert sum(r["predicted"] == r["toxic"] for r in rows) > 0.97 * len(rows)
    assert sum(r["predicted"] for r in rows if r["toxic"]) > 0.9 * sum(r["toxic"] for r in rows)


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) > 0.96 * len(rows)


@pytest.mark.parametrize("labels", [[], [(2, 0), (4, 0)], [(6, 1), (4, 0), (None, 1), (7, None)]])
def test_toxicity_of_odd_rows(spark, odd_docs, no_docs, labels):
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    classifier = toxicity.train(odd_docs, known)
    scores = [r[0] for r in toxicity.score(odd_docs, classifier).select("found.score").collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert toxicity.score(no_docs, toxicity.train(no_docs, known)).count() == 0


def test_languages_of_odd_rows(spark, odd_docs, no_docs):
    samples = language_id.build_samples({"aa": ["same words here again " * 9], "bb": ["x y z xx yy zz " * 9]})
    found = {r["row"]["doc_id"]: r["found"] for r in language_id.identify(odd_docs, samples).collect()}
    assert found[1]["lang"] == found[2]["lang"] == found[3]["lang"] == "und"
    assert found[7]["lang"] == "aa"
    assert language_id.learn(no_docs.selectExpr("doc_id", "text", "label as lang")) == {}
    assert language_id.identify(odd_docs, {}).where("found.lang <> 'und'").count() == 0


def test_close_languages_are_unsure():
    rng = random.Random(1)
    text = " ".join("".join(rng.choice("abcde") for _ in range(5)) for _ in range(500))
    identifier = language_id.Identifier({"aa": text.encode(), "ab": text.encode()})
    assert identifier.identify(text[:200])[2] is False


def test_long_runs_of_marks_take_no_time():
    features = toxicity.Features({"idiot": 3.0})
    began = time.perf_counter()
    assert features.of("!" * 1_000_000)[8] == 0
    assert features.of("0" * 1_000_000 + " id!0t and 1d!ot")[8] > 0
    assert time.perf_counter() - began < 5
