"""Language spans: best paths, held-out accuracy, mixed and odd texts."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from corpusmill.llm import jobs, langid


def test_viterbi_matches_all_paths():
    rng = np.random.default_rng(9)
    lengths = np.array([3, 0, 6, 1, 6, 2])
    scores = rng.normal(size=(lengths.sum(), 3)) * 3
    got, at = langid.viterbi(scores, lengths, 2.0), 0
    for n in lengths:
        part = scores[at:at + n]
        best = max(product(range(3), repeat=int(n)), key=lambda p: sum(part[i, x] for i, x in enumerate(p))
                   - 2.0 * sum(a != b for a, b in zip(p, p[1:])))
        assert got[at:at + n].tolist() == list(best)
        at += n


def test_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = [r for r in jobs.document_languages(spark, root).collect() if r.held_out]
    assert len(got) > 2000
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


@pytest.fixture(scope="module")
def model(spark):
    rows = [("the house and the garden with that thing", "en"), ("das haus und der garten mit einem ding", "de"),
            ("дом и сад с этой вещью", "ru")] * 5 + [(None, "en"), ("x", None)]
    return langid.train_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_spans_of_mixed_text(model):
    text = "The house and the garden. Дом и сад! Das Haus und der Garten 12"
    found = next(model.label([text], penalty=4.0))
    assert [(text[s["start"]:s["end"]], s["lang"]) for s in found["spans"]] == [
        ("The house and the garden", "en"), ("Дом и сад", "ru"), ("Das Haus und der Garten", "de")]


def test_odd_texts(spark, model):
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (4, "漢字", "x"), (5, "the house " * 9000, "x"), (5, "the", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = langid.add_languages(docs, model).collect()
    assert [r.lang_pred for r in got[:3]] == ["und"] * 3 and [r.score for r in got[:3]] == [0.0] * 3
    assert got[3].lang_pred in model.languages and got[4].lang_pred == "en" and len(got[4].lang_spans) == 1
    assert langid.train_languages(docs.selectExpr("text", "cast(null as string) lang")) is None
    assert {r.lang_pred for r in langid.add_languages(docs, None).collect()} == {"und"}
