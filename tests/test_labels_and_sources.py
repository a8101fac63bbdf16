"""Spelling reports, source mixes, retries and review changes against the
queries whose laws they follow."""

from __future__ import annotations

from collections import Counter

from corpusmill.functions import text as tx
from corpusmill.operators import annotate as ops
from corpusmill.plans import annotation, cleaning, quality
from corpusmill.sources.tables import read_table


def test_spellings_cover_every_label(spark, odd):
    labels = Counter(r.label for r in read_table(spark, odd, "corpus").collect() if r.label is not None)
    got = quality.label_spelling_report(spark, odd).collect()
    assert sorted(s for r in got for s in r.spellings) == sorted(labels)
    for r in got:
        assert r.n_rows == sum(labels[s] for s in r.spellings)
        assert {s.strip(tx.WS_CHARS).lower() for s in r.spellings} == {r.form}
        assert r.canonical == tx.DEFAULT_LABEL_MAP.get(r.form, r.form)
        assert r.to_map == sorted(s for s in r.spellings if tx.DEFAULT_LABEL_MAP.get(s.lower(), s) != r.canonical)


def test_source_mix_adds_up(spark, sf001):
    total = Counter()
    share = Counter()
    for r in quality.language_mix_by_source(spark, sf001).collect():
        total[r.script] += r.n
        share[r.source] += r.share
    assert total == {r.script: r.n for r in quality.script_mix(spark, sf001).collect()}
    assert all(abs(s - 1) < 1e-9 for s in share.values())


def test_punctuation_insensitive_dedup(spark, odd):
    kept = cleaning.dedup_punct_insensitive(spark, odd)
    rows = kept.collect()
    counts = quality.punct_insensitive_duplicates(spark, odd).first()
    assert sum(r.text is not None for r in rows) == counts.n_texts - counts.n_exact - counts.n_near - counts.n_punct
    first = {r.row_id: r.text for r in read_table(spark, odd, "corpus").collect()}
    assert all(first[r.row_id] == r.text for r in rows)


def test_retries_are_the_failed_batches(spark, odd):
    failed = {r.batch_id: 0 for r in annotation.parse_label_responses(spark, odd).collect() if r.status == "failed"}
    got = annotation.batches_to_retry(spark, odd).collect()
    assert failed and {r.batch_id for r in got} == set(failed)
    for r in got:
        assert r.next_attempt == (None if r.last_attempt >= 3 else r.last_attempt + 1)
        assert r.body.startswith("1. ") and r.n_texts >= 1


def test_new_labels_are_unknown_ones(spark, sf001):
    unknown = sum(r.status == "unknown_label" for r in annotation.parse_label_responses(spark, sf001).collect())
    got = annotation.new_label_proposals(spark, sf001).collect()
    assert got and 0 < sum(r.n_rows for r in got) <= unknown
    assert not {r.label for r in got} & set(ops.TAXONOMY)


def test_review_changes(spark):
    # Made-up reviews: row 1 overturned, row 2 confirmed, row 3 never annotated.
    corpus = spark.createDataFrame([(i, f"t{i}", None, "s") for i in (1, 2, 3)],
                                   "row_id long, text string, label string, source string")
    parsed = spark.createDataFrame([(9, 1, "pos", 0.75, False), (9, 2, "neg", 0.7, False)],
                                   "batch_id long, row_id long, auto_label string, confidence double, is_disputed boolean")
    reviews = spark.createDataFrame([(1, 1, "t1", "pos"), (2, None, "t1", "neg"), (3, 2, None, "neg"), (4, 3, "t3", "pos")],
                                    "export_seq long, id long, text string, choice string")
    assert [tuple(r) for r in ops.review_changes_by_confidence(corpus, parsed, reviews).collect()] == [(7, 2, 1, 0.5)]
