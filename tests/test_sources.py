"""Source extraction and collection against brute-force Python versions."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from corpusmill.operators import clean as clean_ops
from corpusmill.plans import collection
from corpusmill.sources import collect
from corpusmill.sources.feeds import feed_entries
from corpusmill.sources.landed import CSV_LABEL_KEYS, CSV_TEXT_KEYS, LABEL_KEYS, TEXT_KEYS
from corpusmill.sources.tables import read_table
from tests.pyref import WS


def _load(payload):
    try:
        v = json.loads(payload)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def brute_scan(records: pd.DataFrame, classes: pd.DataFrame, csv: bool) -> dict:
    recs = records.drop_duplicates("record_id")
    if csv:
        recs = recs[recs.file_format == "csv"]
        files = recs.groupby(["dataset", "file_path"]).file_bytes.max().reset_index()
        best = files.sort_values(["file_bytes", "file_path"], ascending=[False, True]).drop_duplicates("dataset")
        recs = recs.merge(best[["dataset", "file_path"]], on=["dataset", "file_path"])
        group, tk, lk = ["dataset", "file_path"], CSV_TEXT_KEYS, CSV_LABEL_KEYS
    else:
        recs = recs[recs.file_format.isin(["parquet", "jsonl"])]
        group, tk, lk = ["dataset"], TEXT_KEYS, LABEL_KEYS
    cls = {(r.dataset, r.class_id): r.class_name for r in classes.itertuples()}
    listed = set(classes.dataset)
    parsed = [(r, _load(r.payload)) for r in recs.itertuples()]
    keys = {}
    for r, d in parsed:
        if d is not None:
            keys.setdefault(tuple(getattr(r, g) for g in group), set()).update(d.keys())
    out = {}
    for r, d in parsed:
        if d is None:
            continue
        ks = keys[tuple(getattr(r, g) for g in group)]
        tf = next((k for k in tk if k in ks), None)
        lf = next((k for k in lk if k in ks), None)
        if tf is not None:
            text = _text(d.get(tf))
        else:
            text = next((v for v in d.values() if isinstance(v, str)), None)
        lv = d.get(lf) if lf else None
        if not csv and r.dataset in listed and isinstance(lv, int) and not isinstance(lv, bool):
            label = cls.get((r.dataset, lv))
        else:
            label = _text(lv)
        text = text.strip(WS) if text is not None else None
        if text:
            out[r.record_id] = (text, label)
    return out


@pytest.mark.parametrize("csv", [False, True])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scans_match_brute_force(spark, request, folder, csv):
    root = request.getfixturevalue(folder)
    records = read_table(spark, root, "landed_records").toPandas()
    classes = read_table(spark, root, "dataset_classes").toPandas()
    want = brute_scan(records, classes, csv)
    q = collection.scan_largest_csv if csv else collection.scan_dataset_records
    got = {r.record_id: (r.text, r.label) for r in q(spark, root).collect()}
    assert got == want


def brute_api(bodies: pd.DataFrame) -> dict:
    out = {}
    for b in bodies.itertuples():
        try:
            v = json.loads(b.body)
        except ValueError:
            continue
        if isinstance(v, dict):
            v = next((v[k] for k in ("items", "results", "data") if v.get(k)), [])
        if not isinstance(v, list) or any(not isinstance(e, dict) for e in v):
            continue
        for i, e in enumerate(v):
            t = _text(e.get("text"))
            t = t.strip(WS) if t is not None else None
            if t:
                out[(b.body_id, i)] = (t, _text(e.get("label")), "api:" + b.endpoint)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_api_records_match_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = brute_api(read_table(spark, root, "api_bodies").toPandas())
    got = {(r.body_id, r.position): (r.text, r.label, r.source)
           for r in collection.extract_api_records(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cap_and_balanced_sample(spark, request, folder):
    root = request.getfixturevalue(folder)
    corpus = read_table(spark, root, "corpus").toPandas().sort_values("row_id")
    limit = 7
    want_cap, want_bal = set(), set()
    for source, g in corpus.groupby("source"):
        labeled = g.label.notna().any()
        want_cap |= set(g.row_id.head(2 * limit if labeled else limit))
        labels = g.label.dropna().unique()
        if len(labels) == 0:
            want_bal |= set(g.row_id.head(limit))
            continue
        quota = limit // len(labels)
        kept = set()
        for lbl in labels:
            kept |= set(g[g.label == lbl].row_id.head(quota))
        spare = limit - len(kept)
        kept |= set(g[g.label.isna()].row_id.head(spare))
        want_bal |= kept
    c = read_table(spark, root, "corpus")
    assert {r.row_id for r in collect.cap_candidates(c, limit).collect()} == want_cap
    assert {r.row_id for r in collect.balanced_sample(c, limit).collect()} == want_bal


def test_balanced_sample_example(spark):
    rows = [(i, "s", "a") for i in range(10)] + [(10, "s", "b"), (11, "s", None)]
    df = spark.createDataFrame(rows, "row_id long, source string, label string")
    got = sorted((r.label or "-") for r in collect.balanced_sample(df, 6).collect())
    assert got == ["-", "a", "a", "a", "b"]


def test_collect_sources_keeps_first_per_text(spark, sf001):
    got = collection.collect_sources(spark, sf001).toPandas()
    assert got.text.is_unique
    frames = dict(collection.source_frames(spark, sf001))
    allc = pd.concat([f.toPandas() for f in frames.values()])
    first = allc.sort_values(["rank", "origin_id", "position"]).drop_duplicates("text")
    want = {(r.text, r.source, r.origin_id, r.position) for r in first.itertuples()}
    assert {(r.text, r.source, r.origin_id, r.position) for r in got.itertuples()} == want


def test_upsert_is_idempotent(spark, sf001):
    got = collection.upsert_corpus(spark, sf001).toPandas()
    corpus = read_table(spark, sf001, "corpus").toPandas()
    corpus = corpus[corpus.text.notna()]
    want = corpus.sort_values("row_id").drop_duplicates("text")
    cutoff = pd.Timestamp(collection.UPSERT_CUTOFF).tz_localize(None)
    old = corpus[corpus.collected_at.dt.tz_localize(None) < cutoff].sort_values("row_id").drop_duplicates("text")
    new = corpus[corpus.collected_at.dt.tz_localize(None) >= cutoff].sort_values("row_id").drop_duplicates("text")
    new = new[~new.text.isin(old.text)]
    assert set(got.row_id) == set(old.row_id) | set(new.row_id)
    assert len(got) == len(want)


def test_collect_and_clean_rejects_unknown_strategy(spark, sf0001):
    with pytest.raises(ValueError):
        collection.run_collect_and_clean(spark, [], "/nonexistent", "gentle")
    assert clean_ops.STRATEGIES == ("conservative", "balanced", "aggressive")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landed_record_issues(spark, request, folder):
    root = request.getfixturevalue(folder)
    records = read_table(spark, root, "landed_records").toPandas()
    classes = read_table(spark, root, "dataset_classes").toPandas()
    cls = {(r.dataset, r.class_id) for r in classes.itertuples()}
    listed = set(classes.dataset)
    recs = records.drop_duplicates("record_id")
    want = {}
    for ds, g in records.groupby("dataset"):
        want[ds] = {"n_lines": len(g), "n_records": g.record_id.nunique(), "n_unparseable": 0, "n_no_text": 0,
                    "n_unknown_class": 0}
    for csv in (False, True):
        part = recs[(recs.file_format == "csv") == csv]
        tk, lk = (CSV_TEXT_KEYS, CSV_LABEL_KEYS) if csv else (TEXT_KEYS, LABEL_KEYS)
        parsed = [(r, _load(r.payload)) for r in part.itertuples()]
        keys = {}
        for r, d in parsed:
            if d is not None:
                keys.setdefault(r.dataset, set()).update(d.keys())
        for r, d in parsed:
            w = want[r.dataset]
            if d is None:
                w["n_unparseable"] += 1
                continue
            ks = keys[r.dataset]
            tf = next((k for k in tk if k in ks), None)
            lf = next((k for k in lk if k in ks), None)
            text = _text(d.get(tf)) if tf else next((v for v in d.values() if isinstance(v, str)), None)
            if not (text or "").strip(WS):
                w["n_no_text"] += 1
            lv = d.get(lf) if lf else None
            if r.dataset in listed and isinstance(lv, int) and not isinstance(lv, bool) and (r.dataset, lv) not in cls:
                w["n_unknown_class"] += 1
    got = {r.dataset: r for r in collection.landed_record_issues(spark, root).collect()}
    assert set(got) == set(want)
    for ds, w in want.items():
        g = got[ds]
        assert (g.n_lines, g.n_records, g.n_unparseable, g.n_no_text, g.n_unknown_class) == \
            (w["n_lines"], w["n_records"], w["n_unparseable"], w["n_no_text"], w["n_unknown_class"]), ds
        assert g.n_usable == w["n_records"] - w["n_unparseable"] - w["n_no_text"]


def test_payloads_must_be_json_objects(spark):
    from corpusmill.sources.landed import parse_payload
    payloads = ["{'text': 'x'}", '{"text":"ok"} trailing', '{"text":"ok"} ', "[1]", None]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")
    assert [r.i for r in parse_payload(rows).where("fields is not null").collect()] == [2]


def test_feed_extensions_are_not_parts_of_an_entry():
    rss = ('<rss xmlns:media="http://search.yahoo.com/mrss/"><channel><item><media:title>m</media:title>'
           "<media:description>md</media:description><media:category>mc</media:category><title>t</title>"
           "<description>d</description><category>c</category></item></channel></rss>")
    atom = ('<feed xmlns="http://www.w3.org/2005/Atom" xmlns:m="http://search.yahoo.com/mrss/"><entry><m:title>m</m:title>'
            '<m:summary>ms</m:summary><title>t</title><category term="c"/></entry></feed>')
    assert feed_entries(rss) == [("d", "t", "c")] and feed_entries(atom) == [(None, "t", "c")]


def test_deduplication_groups_by_hashes_only(spark, sf001):
    corpus = read_table(spark, sf001, "corpus")
    plan = clean_ops.dedup_exact(corpus)._jdf.queryExecution().executedPlan().toString()
    assert "sha2(" in plan and "hashpartitioning(text" not in plan
