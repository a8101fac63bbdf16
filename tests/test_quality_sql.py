"""Corpus quality, profiling and cleaning queries against reference SQL."""

from __future__ import annotations

import pytest

from corpusmill.plans import cleaning, quality


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality_report_agrees_with_single_measures(spark, request, folder):
    root = request.getfixturevalue(folder)
    r = quality.quality_report(spark, root).first().asDict()
    stats = quality.length_stats(spark, root).first()
    out = quality.length_outliers(spark, root).first()
    esl = quality.empty_short_long(spark, root).first()
    dup = quality.exact_duplicates(spark, root).first()
    for k in ("mean", "median", "min", "max", "std", "q1", "q3"):
        assert r[k] == stats[k], k
    assert (r["lower"], r["upper"], r["n_outliers"]) == (out.lower, out.upper, out.n_outliers)
    assert (r["n_empty"], r["n_short"], r["n_long"]) == (esl.n_empty, esl.n_short, esl.n_long)
    assert (r["n_rows"], r["n_duplicates"]) == (dup.n_rows, dup.n_duplicates)
    assert r["n_near"] == quality.near_duplicates(spark, root).first().n_near
    assert r["n_encoding"] == quality.encoding_noise(spark, root).first().n_encoding
    assert r["n_inconsistent"] == quality.inconsistent_labels(spark, root).count()
    balance = quality.class_balance(spark, root).collect()
    assert r["n_classes"] == len(balance)
    if balance:
        assert r["imbalance_ratio"] == balance[0].imbalance_ratio


def test_raw_and_cleaned_lengths_share_bins(spark, sf001):
    rows = cleaning.length_histogram_cleaned(spark, sf001).collect()
    raw = {r.bin: (r.bin_lo, r.bin_hi) for r in rows if r.series == "raw"}
    cleaned = {r.bin: (r.bin_lo, r.bin_hi) for r in rows if r.series == "cleaned"}
    assert raw == cleaned and len(raw) == 50
    n_raw = sum(r.n for r in rows if r.series == "raw")
    n_cleaned = sum(r.n for r in rows if r.series == "cleaned")
    assert n_raw == quality.exact_duplicates(spark, sf001).first().n_texts
    assert n_cleaned == cleaning.clean_aggressive(spark, sf001).count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_script_mix_by_character_names(spark, request, folder):
    import unicodedata
    from corpusmill.sources.tables import read_table
    root = request.getfixturevalue(folder)
    texts = [r.text for r in read_table(spark, root, "corpus").collect() if r.text is not None]

    def script(t):
        letters = [unicodedata.name(ch, "") for ch in t if unicodedata.category(ch).startswith("L")]
        cyr = any(n.startswith("CYRILLIC") for n in letters)
        lat = any(n.startswith("LATIN") for n in letters)
        return "mixed" if cyr and lat else "cyrillic" if cyr else "latin" if lat else "none"
    counts = {}
    for t in texts:
        counts[script(t)] = counts.get(script(t), 0) + 1
    got = {r.script: (r.n, r.share) for r in quality.script_mix(spark, root).collect()}
    assert {k: v[0] for k, v in got.items()} == counts
    assert all(abs(v[1] - v[0] / len(texts)) < 1e-12 for v in got.values())
