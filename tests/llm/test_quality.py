"""Attention-based quality scores: gradients, held-out accuracy, odd rows."""

from __future__ import annotations

import numpy as np

from corpusmill.llm import jobs, quality


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(10)
    x, bags, y = rng.normal(size=(9, 5)), np.array([2, 1, 4, 2]), np.array([1.0, 0.0, 1.0, 0.0])
    h = quality.HIDDEN
    w = {"encode": rng.normal(size=(5, h)), "encode_bias": rng.normal(size=h), "content": rng.normal(size=(h, h)),
         "gate": rng.normal(size=(h, h)), "attend": rng.normal(size=h), "out": rng.normal(size=h), "out_bias": np.zeros(1)}

    def loss():
        p = quality.forward(w, x, bags)["p"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, grad in quality.gradients(w, x, bags, y).items():
        flat, grad = w[name].reshape(-1), np.asarray(grad).reshape(-1)
        for i in range(0, len(flat), 7):
            old = flat[i]
            flat[i] = old + 1e-5
            up = loss()
            flat[i] = old - 1e-5
            down = loss()
            flat[i] = old
            assert abs((up - down) / 2e-5 - grad[i]) < 1e-6


def test_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    got = [(r.predicted, r.score, truth[r.doc_id]) for r in jobs.document_quality(spark, root).collect()
           if r.held_out and truth.get(r.doc_id) is not None]
    good, bad = ([p for p, _, t in got if t == v] for v in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.3
    assert all(0 <= s <= 1 for _, s, _ in got)


def test_passages_of_odd_texts():
    texts = [None, "", "\n\n", "word " * 1000, "é" * 601]
    parts = list(quality.passages(texts))
    assert np.concatenate([b for _, b in parts]).tolist() == [1, 1, 1, 9, 2]
    assert all(np.isfinite(x).all() for x, _ in parts)


def test_odd_rows(spark):
    rows = [(i, "fine words here\n" * 30 if i % 2 else "$$$ ### %%% " * 30, "x") for i in range(60)] + [(None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None), (7000, 0)], "doc_id long, quality int")
    got = quality.add_quality(docs, quality.train_quality(docs, labels)).collect()
    assert len(got) == 61 and all(r.predicted == r.doc_id % 2 for r in got if r.doc_id is not None)
    assert quality.train_quality(docs, labels.limit(0)) is None
    assert {r.score for r in quality.add_quality(docs, None).collect()} == {0.5}
