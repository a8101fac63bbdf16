"""Training and selection jobs, checked by laws on a small corpus made up for
the test: the word "good" or "bad" decides the label."""

from __future__ import annotations

import numpy as np
import pytest

from corpusmill.operators import features as feat
from corpusmill.operators import rounds
from corpusmill.plans import training


@pytest.fixture(scope="module")
def labeled(spark):
    rng = np.random.default_rng(5)
    filler = ["film", "plot", "music", "scene", "actor", "story", "light", "sound"]
    rows = []
    for i in range(200):
        label = ("neg", "pos")[int(rng.integers(2))]
        words = [*rng.choice(filler, 5), "good" if label == "pos" else "bad"]
        rows.append((i, " ".join(rng.permutation(words)), label))
    return spark.createDataFrame(rows, "row_id long, text string, label string").cache()


def test_selection_moves_a_batch_each_round(spark, labeled):
    split = training.selection_split(spark, labeled, seed_size=20)
    history = rounds.run_rounds(split, "random", iterations=2, batch=15)
    assert [h[:3] for h in history] == [("random", i, 20 + 15 * i) for i in range(3)]


def test_selection_fits_read_only_the_labeled_rows(spark, labeled, monkeypatch):
    split = training.selection_split(spark, labeled, seed_size=20)
    read, fit = [], rounds.fit_bundle

    def watched(rows, *args):
        read.append((rows.count(), set(rows.inputFiles()) & set(split.inputFiles())))
        return fit(rows, *args)

    monkeypatch.setattr(rounds, "fit_bundle", watched)
    rounds.run_rounds(split, "random", iterations=1, batch=15)
    assert read == [(20, set()), (35, set())]


def test_tfidf_gets_more_partitions_with_more_text(spark, labeled, monkeypatch):
    monkeypatch.setattr(feat, "CHARS_PER_PARTITION", 500)
    chars = sum(len(r.text) for r in labeled.collect())
    weights = feat.tfidf_long(labeled, ["good", "film"], [1.0, 2.0])
    assert weights.rdd.getNumPartitions() == -(-chars // 500)
