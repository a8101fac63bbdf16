"""Ordinal severity: held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from corpusmill.llm import toxicity


def test_thresholds_are_ordered_and_weights_shared():
    rng = np.random.default_rng(7)
    rows = [sorted(set(rng.integers(0, 30, 8).tolist())) for _ in range(2000)]
    truth = rng.normal(size=30)
    score = np.array([truth[r].sum() for r in rows]) + rng.logistic(size=2000) * 0.3
    grades = np.searchsorted([0.0, 1.5, 3.0], score)
    weights, cuts = toxicity.fit_ordinal(rows, grades, 30)
    assert (np.diff(cuts) > 0).all() and np.corrcoef(weights, truth)[0, 1] > 0.95


def test_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = toxicity.train_toxicity(docs, labels.where(~held))
    got = toxicity.add_toxicity(docs.join(labels.where(held), "doc_id").withColumnRenamed("toxic", "truth"), model)
    n, right, toxic, caught = got.agg(
        F.count("*"), F.sum((F.col("toxic") == (F.col("truth") == 1)).cast("int")), F.sum("truth"),
        F.sum((F.col("toxic") & (F.col("truth") == 1)).cast("int"))).first()
    assert right / n > 0.97 and caught / toxic > 0.85


def test_odd_rows(spark):
    rows = [(i, "you awful clown" if i % 4 == 0 else f"fine words number {i}", "x") for i in range(80)]
    docs = spark.createDataFrame(rows + [(None, None, None), (99, "", "x"), (4, "you awful clown", "x")],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)] + [(None, 1), (99, None), (5000, 1)],
                                   "doc_id long, toxic int")
    scored = toxicity.add_toxicity(docs, toxicity.train_toxicity(docs.drop("toxic"), labels)).collect()
    assert len(scored) == 83
    assert all(r.toxic == (r.text == "you awful clown") and 0 <= r.severity <= toxicity.GRADES for r in scored)
    assert toxicity.train_toxicity(docs.drop("toxic"), labels.limit(0)) is None
    assert not toxicity.add_toxicity(docs, None).where("toxic").count()
