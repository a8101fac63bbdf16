"""Approximate measures stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter

import re

from corpusmill.operators import sketches
from corpusmill.operators.profile import STOP_WORDS
from corpusmill.sources.tables import read_table


def test_quantiles_distinct_and_heavy_hitters(spark, sf001):
    corpus = read_table(spark, sf001, "corpus")
    texts = [r.text for r in corpus.collect() if r.text is not None]
    lengths = sorted(len(t) for t in texts)
    n = len(lengths)
    for r in sketches.approx_length_quantiles(corpus).collect():
        below = sum(1 for v in lengths if v < r.value) / n
        at_or_below = sum(1 for v in lengths if v <= r.value) / n
        assert r.value in lengths and below <= r.p + 0.01 and at_or_below >= r.p - 0.01
    d = sketches.approx_distinct_texts(corpus).first()
    exact = len(set(texts))
    assert abs(d.n_distinct_texts - exact) <= 0.02 * exact
    words = Counter(w for t in texts for w in re.findall("[a-z]+", t.lower())
                    if len(w) > 2 and w not in STOP_WORDS)
    total = sum(words.values())
    got = sketches.approx_top_words(corpus).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r.n - words[r.word]) <= 0.001 * total
    twentieth = sorted(words.values(), reverse=True)[19]
    listed = {r.word for r in got}
    for w, c in words.items():
        if c > twentieth + 0.002 * total:
            assert w in listed
