"""Labeling newly collected texts. All texts are made up for the test."""

from __future__ import annotations

import json

import pytest

from corpusmill.functions import text as tx
from corpusmill.plans import new_texts

COLUMNS = "row_id long, text string, label string, source string, collected_at timestamp"


def _rows(spark, rows):
    return spark.createDataFrame([(i, text, label, "web", None) for i, text, label in rows], COLUMNS)


@pytest.fixture(scope="module")
def old(spark):
    things = ["film", "plot", "music", "scene", "actor", "story", "light", "sound"]
    return _rows(spark, [(10 * i + j, f"the {a} and the {b} were {'good' if (i + j) % 2 else 'bad'}",
                          "pos" if (i + j) % 2 else "neg")
                         for i, a in enumerate(things) for j, b in enumerate(things)])


def test_unseen_texts_are_compared_after_cleaning(spark):
    known = _rows(spark, [(1, "an <b>old</b> text", None), (2, None, None)])
    new = _rows(spark, [(5, "an old  text", "pos"), (9, "fresh &amp; new", "neg"), (7, " fresh & new ", None), (8, None, "pos"),
                        (6, " <br> ", "pos"), (4, "An old text", None)])
    found = {r.row_id: (r.text, r.label) for r in new_texts.unseen_texts(known, new).collect()}
    assert found == {7: ("fresh & new", None), 4: ("An old text", None)}


def test_new_texts_are_labeled_queued_and_added_once(spark, old, tmp_path):
    new = _rows(spark, [(1001, "the camera work was good", None), (1002, "the end was bad", "positive"),
                        (1003, "nothing known here", None), (1004, "the film and the film were bad", "pos")])
    table = f"file://{tmp_path}/labeled"
    spark.createDataFrame([], "row_id long, text string, label string, origin string, confidence double").write.parquet(table)
    got = {r.row_id: r for r in new_texts.add_new_texts(spark, old, new, table, f"file://{tmp_path}/first").collect()}
    assert set(got) == {1001, 1002, 1003}
    assert (got[1001].label, got[1001].origin) == ("pos", "model")
    assert (got[1002].label, got[1002].origin, got[1002].confidence, got[1002].to_review) == ("pos", "source", 1.0, False)
    assert got[1003].to_review and 0.5 <= got[1003].confidence < 0.7
    tasks = {t["id"]: t for t in json.loads((tmp_path / "first" / "review_tasks.json").read_text())}
    assert set(tasks) == {i for i, r in got.items() if r.to_review}
    assert tasks[1003]["data"]["text"] == "nothing known here"
    again = new_texts.add_new_texts(spark, old, new, table, f"file://{tmp_path}/second").collect()
    assert {r.row_id: r for r in again} == got
    assert sorted(r.row_id for r in spark.read.parquet(table).collect()) == [1001, 1002, 1003]


def test_unseen_texts_cleans_each_text_once(spark):
    rows = spark.createDataFrame([(1, "a <b>text</b>", "pos"), (2, "", "neg"), (3, None, None)], "row_id long, text string, label string")
    found = new_texts.unseen_texts(rows.where("row_id > 1"), rows)
    assert found._jdf.queryExecution().optimizedPlan().toString().count(tx.TAG_PATTERN) == 2
    assert [r.text for r in found.collect()] == ["a text"]
