"""Cleaning strategies against a brute-force Python implementation."""

from __future__ import annotations

import pytest

from corpusmill.functions import text as tx
from corpusmill.operators import clean as ops
from corpusmill.plans import cleaning
from corpusmill.sources.tables import read_table
from tests import pyref

LABELS = {"positive": "pos", "1": "pos", "true": "pos", "negative": "neg", "0": "neg", "false": "neg"}


def brute_force(rows, strategy):
    rows = [dict(r, label=LABELS.get(r["label"].lower(), r["label"]) if r["label"] is not None else None,
                 text=pyref.clean(r["text"])) for r in sorted(rows, key=lambda r: r["row_id"])]
    seen, kept = set(), []
    for r in rows:
        if r["text"] not in seen:
            seen.add(r["text"])
            kept.append(r)
    if strategy == "conservative":
        return kept
    if strategy == "aggressive":
        kept = [r for r in kept if r["text"] is not None]
        seen, k2 = set(), []
        for r in kept:
            k = pyref.key(r["text"])
            if k not in seen:
                seen.add(k)
                k2.append(r)
        kept = k2
    m = 3.0 if strategy == "balanced" else 1.5
    lengths = [len(r["text"]) for r in kept if r["text"] is not None]
    q1, q3 = pyref.quantile(lengths, 0.25), pyref.quantile(lengths, 0.75)
    lo, hi = q1 - m * (q3 - q1), q3 + m * (q3 - q1)
    kept = [r for r in kept if r["text"] is not None and lo <= len(r["text"]) <= hi]
    if strategy == "aggressive":
        kept = [r for r in kept if len(r["text"]) >= 20]
    return kept


@pytest.mark.parametrize("strategy", ["conservative", "balanced", "aggressive"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_strategy_matches_brute_force(spark, request, folder, strategy):
    root = request.getfixturevalue(folder)
    rows = [r.asDict() for r in read_table(spark, root, "corpus").collect()]
    want = {(r["row_id"], r["text"], r["label"]) for r in brute_force(rows, strategy)}
    got = getattr(cleaning, f"clean_{strategy}")(spark, root)
    assert {(r.row_id, r.text, r.label) for r in got.collect()} == want


def test_unknown_strategy_is_rejected(spark, sf0001):
    with pytest.raises(ValueError):
        cleaning.cleaned_corpus(spark, read_table(spark, sf0001, "corpus"), "gentle")
    with pytest.raises(ValueError):
        ops.clean(read_table(spark, sf0001, "corpus"), "gentle")


def test_dedup_is_stable_under_repartition(spark, sf001):
    corpus = read_table(spark, sf001, "corpus")
    a = {r.row_id for r in ops.dedup_normalized(corpus).collect()}
    b = {r.row_id for r in ops.dedup_normalized(corpus.repartition(17)).collect()}
    assert a == b
    twice = {r.row_id for r in ops.dedup_normalized(ops.dedup_normalized(corpus)).collect()}
    assert twice == a


def test_aggressive_cleaning_cleans_each_text_once(spark):
    df = spark.createDataFrame([(1, "a <b>text</b>", "pos"), (2, None, "neg")], "row_id long, text string, label string")
    plans = []
    ops.clean(df, "aggressive", materialize=lambda d: plans.append(
        d._jdf.queryExecution().optimizedPlan().toString()) or d)
    assert plans[0].count(tx.TAG_PATTERN) == 1
