"""Row-by-row accounts of cleaning and labels against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from corpusmill.operators import audit
from corpusmill.plans import cleaning
from corpusmill.sources.tables import read_table
from tests import pyref

LABELS = {"positive": "pos", "1": "pos", "true": "pos", "negative": "neg", "0": "neg", "false": "neg"}


def mapped(label):
    return None if label is None else LABELS.get(label.lower(), label)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cleaning_trace(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = sorted(read_table(spark, root, "corpus").collect(), key=lambda r: r.row_id)
    same, near, want, rest = {}, {}, {}, []
    for r in rows:
        text = pyref.clean(r.text)
        changed = (text is not None and text != r.text, r.label is not None and mapped(r.label) != r.label)
        if text is None:
            want[r.row_id] = ("null_text", None, None, *changed)
        elif same.setdefault(text, r.row_id) != r.row_id:
            want[r.row_id] = ("exact_duplicate", same[text], len(text), *changed)
        elif near.setdefault(pyref.key(text), r.row_id) != r.row_id:
            want[r.row_id] = ("near_duplicate", near[pyref.key(text)], len(text), *changed)
        else:
            rest.append((r.row_id, len(text), changed))
    q1, q3 = (pyref.quantile([n for _, n, _ in rest], p) for p in (0.25, 0.75))
    for row_id, n, changed in rest:
        inside = q1 - 1.5 * (q3 - q1) <= n <= q3 + 1.5 * (q3 - q1)
        want[row_id] = ("outlier" if not inside else "too_short" if n < 20 else "kept", None, n, *changed)
    got = {r.row_id: tuple(r)[1:] for r in cleaning.cleaning_trace(spark, root).collect()}
    assert got == want
    assert {k for k, v in got.items() if v[0] == "kept"} == {r.row_id for r in cleaning.clean_aggressive(spark, root).collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_conflicting_labels(spark, request, folder):
    root = request.getfixturevalue(folder)
    texts = defaultdict(list)
    for r in sorted(read_table(spark, root, "corpus").collect(), key=lambda r: r.row_id):
        if key := pyref.key(pyref.clean(r.text)):
            texts[key].append((mapped((r.label or "").strip(pyref.WS).lower()) or None, r.source))
    want = set()
    for key, rows in texts.items():
        n = Counter(label for label, _ in rows if label)
        if len(n) > 1:
            (first, most), (_, second) = n.most_common(2)
            want.add((key, sum(n.values()), len({s for label, s in rows if label}), tuple(sorted(n)),
                      first if most > second else None, rows[0][0]))
    got = [(r.key, r.n_rows, r.n_sources, tuple(r.labels), r.majority, r.kept_label)
           for r in cleaning.conflicting_labels(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


def test_swapped_sources_are_put_right(spark):
    labels = {"right": ["pos", "neg", "1", None, "mixed"], "swapped": ["negative", "pos", "neg", "neutral", "pos"], "none": ["x"]}
    rows = [(i, s, c) for i, (s, c) in enumerate((s, c) for s, all_ in labels.items() for c in all_)]
    auto = [(0, "pos"), (1, "neg"), (2, "neg"), (5, "pos"), (6, "neg"), (7, "neutral"), (8, "pos")]
    corpus = spark.createDataFrame(rows, "row_id long, source string, label string")
    labeled = spark.createDataFrame(auto, "row_id long, auto_label string")
    report = audit.inverted_sources(corpus, labeled)
    assert {tuple(r) for r in report.collect()} == {("right", 3, 1, False, 0), ("swapped", 2, 2, True, 4), ("none", 0, 0, False, 0)}
    fixed = audit.swap_inverted(corpus, report)
    assert [r.label for r in sorted(fixed.collect())] == ["pos", "neg", "pos", None, "mixed", "pos", "neg", "pos", "neutral", "neg", "x"]
    assert not any(r.inverted for r in audit.inverted_sources(fixed, labeled).collect())
