"""Jobs that span several packages: row counts add up, scores obey their laws."""

from __future__ import annotations

import math

from corpusmill.plans import cleaning, training, whole_run


def test_next_labeling_batch_laws(spark, sf001):
    rows = training.next_labeling_batch(spark, sf001).orderBy("rank").collect()
    cleaned = cleaning.clean_aggressive(spark, sf001).cache()
    unlabeled = {r.row_id: r.text for r in cleaned.where("label is null").collect()}
    classes = cleaned.select("label").where("label is not null").distinct().count()
    assert [r["rank"] for r in rows] == list(range(1, min(20, len(unlabeled)) + 1))
    assert all(unlabeled[r.row_id] == r.text for r in rows)
    assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    assert rows[0].score <= math.log(classes)


def test_train_on_annotations_report(spark, sf001):
    rows = {r["class"]: r for r in training.train_on_annotations(spark, sf001).collect()}
    total = rows.pop("all")
    assert total.support == sum(r.support for r in rows.values()) > 0
    assert abs(total.f1 - sum(r.f1 for r in rows.values()) / len(rows)) < 1e-9
    assert len({r.accuracy for r in rows.values()}) == 1


def test_all_stages_hand_on_their_rows(spark, sf001):
    rows = whole_run.run_all_stages(spark, sf001).orderBy("step").collect()
    assert [r.stage for r in rows] == ["collect", "clean", "label", "select", "train"]
    collect, clean, label, select, train = rows
    assert collect.rows_out == clean.rows_in and clean.rows_out == label.rows_in
    assert label.rows_out == select.rows_in == train.rows_in
    n_test = math.ceil(0.2 * train.rows_in)
    assert train.rows_out == train.rows_in - n_test
    assert select.rows_out == min(150, select.rows_in - n_test)
    assert all(0 < s <= 1 for r in (select, train) for s in (r.accuracy, r.f1))
