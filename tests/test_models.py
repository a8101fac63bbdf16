"""Splits, features and models: laws, exact arithmetic and round trips."""

from __future__ import annotations

import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusmill.operators import features as feat
from corpusmill.operators import  splits


@pytest.fixture(scope="module")
def labeled(spark, sf001):
    from corpusmill.plans.training import labeled_rows
    return labeled_rows(spark, sf001).cache()


def test_stratified_split_laws(spark, labeled):
    s = splits.stratified_split(labeled).cache()
    n = labeled.count()
    assert s.count() == n and s.select("row_id").distinct().count() == n
    counts = {r.label: r.n for r in labeled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    want = splits.largest_remainder(counts, math.ceil(0.2 * n))
    got = {r.label: r.n for r in s.filter("split = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert {k: v for k, v in want.items() if v} == got
    again = splits.stratified_split(labeled.repartition(5))
    assert {(r.row_id, r.split) for r in s.collect()} == {(r.row_id, r.split) for r in again.collect()}


def test_largest_remainder_ties_by_name():
    assert splits.largest_remainder({"b": 1, "a": 1}, 1) == {"a": 1, "b": 0}
    assert sum(splits.largest_remainder({"x": 7, "y": 5, "z": 3}, 4).values()) == 4


def test_seed_pool_test_sizes(spark, labeled):
    s = splits.seed_pool_test_split(labeled, seed_size=50)
    sizes = {r.split: r.n for r in s.groupBy("split").agg(F.count("*").alias("n")).collect()}
    n = labeled.count()
    assert sizes["test"] == math.ceil(0.2 * n)
    assert sizes["seed"] == 50 and sizes["seed"] + sizes["pool"] == n - sizes["test"]


def test_tfidf_rows_have_unit_norm_and_match_python(spark, labeled):
    train = labeled.limit(60).cache()
    _, terms, idf = feat.fit_tfidf(train, 200)
    long = feat.tfidf_long(train, terms, idf)
    norms = long.groupBy("row_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in norms)
    import re
    from collections import Counter
    rows = train.collect()
    docs = {}
    for r in rows:
        toks = [t for t in re.findall(r"(?:[^\W]|_){2,}", r.text.lower())]
        docs[r.row_id] = toks + [a + " " + b for a, b in zip(toks, toks[1:])]
    vocab = dict(zip(terms, idf))
    df_count = Counter(t for d in docs.values() for t in set(d) if t in vocab)
    n = len(rows)
    for t in terms[:20]:
        assert abs(vocab[t] - (math.log((1 + n) / (1 + df_count[t])) + 1)) < 1e-9


@pytest.fixture(scope="module")
def toy(spark):
    """Made-up texts of three classes, one of them with a single row, and their features."""
    rng = random.Random(2)
    words = {"pos": "good fine great ok the a", "neg": "bad poor awful ok the a", "odd": "x1 x2"}
    labels = ["pos"] * 25 + ["neg"] * 20 + ["odd"]
    rows = [(i, " ".join(rng.choices(words[c].split(), k=6)), c) for i, c in enumerate(labels)]
    train = spark.createDataFrame(rows, "row_id long, text string, label string").coalesce(1).cache()
    features, _, _ = feat.fit_tfidf(train, 30)
    return train, {r.row_id: (r.label, r.features.toArray()) for r in features.transform(train).collect()}


def test_weighed_rows_are_the_features_of_their_texts(toy):
    """Fits read them many times, so they must not take the texts apart again."""
    train, vectors = toy
    *_, weighed = feat.fit_and_weigh(train, 30)
    assert {r.row_id: (r.label, r.features.toArray().tolist()) for r in weighed.collect()} == {
        i: (label, v.tolist()) for i, (label, v) in vectors.items()}
    assert "regexp" not in weighed._jdf.queryExecution().optimizedPlan().toString()


def test_training_profile_matches_brute_force(spark, labeled):
    from corpusmill.plans.training import profile
    rows = labeled.collect()
    counts = {}
    for r in rows:
        counts[r.label] = counts.get(r.label, 0) + 1
    p = profile(labeled).first()
    imbalance = max(counts.values()) / min(counts.values())
    assert p.n_rows == len(rows) and p.n_classes == len(counts)
    assert abs(p.imbalance - round(imbalance, 1)) < 1e-9
    assert p.mean_length == int(sum(len(r.text) for r in rows) / len(rows))
    assert p.model == ("logreg_balanced" if p.imbalance > 3 else "logreg")
    assert p.seed_size == max(5 * len(counts), 50)
    empty = profile(labeled.filter(F.lit(False))).first()
    assert empty.n_rows == 0 and empty.model is None


def test_top_model_terms_laws(spark, sf001):
    from corpusmill.plans.training import top_model_terms
    rows = top_model_terms(spark, sf001).collect()
    neg = [r for r in rows if r.side == "neg"]
    pos = [r for r in rows if r.side == "pos"]
    assert len(neg) == len(pos) == 15
    assert min(r.coefficient for r in pos) >= max(r.coefficient for r in neg)
    assert [r.rank for r in sorted(neg, key=lambda r: r.coefficient)] == list(range(1, 16))
