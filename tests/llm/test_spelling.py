"""Spelling variants against plain comparison of all words."""

from __future__ import annotations

import random

import pytest

from corpusmill.llm.spelling import frequent_words, group_variants, words_of


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


@pytest.mark.parametrize("symbols", [2, 8])
def test_variants_match_plain_comparison(spark, symbols):
    rng = random.Random(5)
    counts = {"".join(rng.choices("abié", k=rng.randint(1, 5))): rng.choice([1, 2, 9, 50, 300]) for _ in range(250)}
    counts |= {"día-1": 4, "día-2": 30, "ж": 3, "": 7}
    rows = group_variants(spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long"), 5, symbols).collect()
    del counts[""]
    near = {w: sorted((-counts[v], v) for v in counts if one_edit(w, v)) for w in counts}
    form = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= 5 * counts[w]}
    assert len(rows) == len(counts)
    for r in rows:
        root = r.word
        while root in form:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (
            counts[r.word], len(near[r.word]), form.get(r.word), counts.get(form.get(r.word)), root)


def test_words_are_counted_over_all_rows(spark):
    texts = spark.createDataFrame([(1, "The théÉ x2the"), (2, None), (3, ""), (1, "THE the"), (4, "на the")], "id int, text string")
    words = texts.select(words_of("text").alias("words"), "id")
    assert {tuple(r) for r in frequent_words(words, "words", 3, 1).collect()} == {("the", 5), ("théÉ", 1)}
    assert [tuple(r) for r in frequent_words(words, "words", 4, 1).collect()] == [("théÉ", 1)]


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
