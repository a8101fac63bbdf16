"""Annotation queries against brute-force Python over the same tables."""

from __future__ import annotations

import json
import threading
import time

import pandas as pd
import pytest

from pyspark.sql import functions as F

from corpusmill.functions.replies import parse_reply
from corpusmill.operators import annotate as ops
from corpusmill.plans import annotation
from corpusmill.plans.documents import write_json_document
from corpusmill.sources.tables import read_table

TAX = {"pos": "pos", "neg": "neg", "neutral": "neutral"}


def _number(value) -> float | None:
    """A confidence as a finite number, else None."""
    try:
        out = float(value)
    except (TypeError, ValueError, OverflowError):
        return None
    return out if abs(out) < float("inf") else None


def slow_reply(raw: str | None, wanted: int) -> list[tuple[str, float]] | None:
    """The reply rules, stated once more with Python's JSON reader."""
    body = (raw or "").strip()
    if body.startswith("```"):
        body = body[3:].lstrip("abcdefghijklmnopqrstuvwxyz")
        body = (body[1:] if body.startswith("\n") else body).strip()
    if body.endswith("```"):
        body = body[:-3].removesuffix("\n")
    value = None
    for part in (body, body[body.find("["):body.rfind("]") + 1] if "[" in body else ""):
        try:
            value = json.loads(part)
            break
        except (ValueError, RecursionError):
            continue
    head = value[:wanted] if isinstance(value, list) else [None]
    if not all(isinstance(e, dict) and _number(e.get("confidence", 0.5)) is not None for e in head):
        return None
    return [(str(e.get("label", "pos")), min(1.0, max(0.0, _number(e.get("confidence", 0.5))))) for e in head]


def _pdf(spark, root, name):
    return read_table(spark, root, name).toPandas()


def brute_parse(req: pd.DataFrame, resp: pd.DataFrame) -> dict:
    req = req.drop_duplicates(["batch_id", "pos"])
    m = req.groupby("batch_id").size().to_dict()
    chosen = {}
    for r in resp.drop_duplicates(["batch_id", "attempt"]).sort_values("attempt").itertuples():
        if r.batch_id in chosen:
            continue
        raw = None if pd.isna(r.raw) else r.raw
        items = slow_reply(raw, m.get(r.batch_id, 0))
        if items is not None:
            chosen[r.batch_id] = items
    out = {}
    for r in req.itertuples():
        items = chosen.get(r.batch_id)
        if items is None:
            res = ("pos", 0.0, "failed")
        elif r.pos > len(items):
            res = ("pos", 0.0, "padded")
        else:
            lbl, conf = items[r.pos - 1]
            hit = TAX.get(lbl.lower())
            res = (hit, conf, "ok") if hit else ("pos", conf, "unknown_label")
        out[(r.batch_id, r.pos)] = (r.row_id, res[0], res[1], res[1] < 0.7, res[2])
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_label_responses(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = brute_parse(_pdf(spark, root, "label_requests"), _pdf(spark, root, "label_responses"))
    got = {(r.batch_id, r.pos): (r.row_id, r.auto_label, r.confidence, r.is_disputed, r.status)
           for r in annotation.parse_label_responses(spark, root).collect()}
    assert got == want


# Made-up annotator replies exercising each parsing rule.
REPLIES = [
    ('```json\n[{"label":"NEG","confidence":1.4},{"label":"odd"}]\n```', 3, [("NEG", 1.0), ("odd", 0.5)]),
    ('Sure! [{"label":"pos","confidence":"0.4"}] hope that helps', 1, [("pos", 0.4)]),
    ('3 labels: [{"confidence":-2}]', 1, [("pos", 0.0)]),
    ('{"labels": [{"label": "pos"}]}', 1, None),
    ('[{"label":"pos","confidence":"high"}]', 1, None),
    ('[{"label":"pos","confidence":null}]', 1, None),
    ('[{"label":"pos"}, 3]', 1, [("pos", 0.5)]),
    ('[{"label":"pos"}, 3]', 2, None),
    ('[{"label": "pos", "confidence": 0.9', 1, None),
    ("[" * 100_000, 1, None),
    ('[{"label":"pos","confidence":1' + "0" * 400 + "}]", 1, None),
    ("[]", 2, []), ("", 1, None), (None, 1, None),
]


def test_reply_rules(spark):
    rows = spark.createDataFrame([(i, r, n) for i, (r, n, _) in enumerate(REPLIES)], "i int, raw string, n long")
    got = {r.i: r.items for r in rows.select("i", parse_reply(F.col("raw"), F.col("n")).alias("items")).collect()}
    for i, (raw, n, want) in enumerate(REPLIES):
        assert (None if got[i] is None else [tuple(x) for x in got[i]]) == want == slow_reply(raw, n), raw and raw[:60]


def test_unusable_replies_are_asked_for_again(spark, tmp_path):
    # A made-up annotator that answers each batch only when asked a second time.
    def annotator():
        def answer(prompt):
            seen = tmp_path / str(abs(hash(prompt)))
            if not seen.exists():
                seen.touch()
                return "I cannot do that"
            return json.dumps([{"label": "NEW", "confidence": 0.9}] * 2)
        return answer

    corpus = spark.createDataFrame([(i, f"text {i}") for i in range(4)], "row_id long, text string").coalesce(1)
    got = ops.auto_label(corpus, annotator, f"{tmp_path}/raw", batch_size=4, backoff_seconds=0.0).collect()
    assert [r.status for r in sorted(got)] == ["unknown_label"] * 2 + ["padded"] * 2
    assert spark.read.parquet(f"{tmp_path}/raw").count() == 2


def test_review_queue_is_one_json_document(spark, tmp_path):
    write_json_document(spark.range(7).repartition(9), f"{tmp_path}/a.json")
    assert sorted(r["id"] for r in json.loads((tmp_path / "a.json").read_text())) == list(range(7))
    write_json_document(spark.range(0), f"{tmp_path}/b.json")
    assert json.loads((tmp_path / "b.json").read_text()) == []


def test_calls_run_side_by_side_up_to_a_limit(spark, tmp_path):
    # A made-up annotator that takes its time and notes how many calls are under way.
    def annotator():
        lock, busy = threading.Lock(), []

        def answer(prompt):
            with lock:
                busy.append(1)
                now = len(busy)
            time.sleep(0.2)
            with lock:
                busy.pop()
            return json.dumps([{"label": f"NEW {now}", "confidence": 0.9}])
        return answer

    corpus = spark.createDataFrame([(i, f"text {i}") for i in range(12)], "row_id long, text string")
    batches = ops.build_batches(corpus, 1).coalesce(1)
    seconds = {}
    for n in (1, 4):
        start = time.time()
        replies = ops.call_annotator(batches, annotator, n).collect()
        seconds[n] = time.time() - start
        assert len(replies) == 12 and max(int(json.loads(r.raw)[0]["label"][4:]) for r in replies) == n
    assert seconds[4] < seconds[1] - 1
    got = ops.auto_label(corpus, annotator, f"{tmp_path}/raw", 2, batch_size=1, allow_new_labels=True).collect()
    assert len(got) == 12 and all(r.auto_label.startswith("NEW") and r.status == "ok" and r.calls == 1 for r in got)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merge_review_corrections(spark, request, folder):
    root = request.getfixturevalue(folder)
    corpus = _pdf(spark, root, "corpus")
    parsed = annotation.parse_label_responses(spark, root).toPandas()
    latest = {}
    for r in parsed.sort_values("batch_id").itertuples():
        latest[r.row_id] = (r.auto_label, r.confidence, r.is_disputed)
    rows = {r.row_id: {"label": r.label, "text": r.text, "auto": latest.get(r.row_id, (None, None, None))}
            for r in corpus.itertuples()}
    first_by_text = {}
    for r in corpus.sort_values("row_id").itertuples():
        if r.text is not None and r.text not in first_by_text:
            first_by_text[r.text] = r.row_id
    reviews = annotation.parse_review_export(spark, root).toPandas().sort_values("export_seq")
    hits = {}
    for r in reviews.itertuples():
        rtext = None if pd.isna(r.text) else r.text
        rid = None if pd.isna(r.id) else int(r.id)
        target = None
        if rid in rows and (rtext is None or rows[rid]["text"] == rtext):
            target = rid
        elif rtext is not None:
            target = first_by_text.get(rtext)
        if target is not None:
            hits.setdefault(target, []).append(r.choice)
    want = {}
    for rid, row in rows.items():
        if rid in hits:
            label = row["label"] if row["label"] is not None else hits[rid][0]
            want[rid] = (label, hits[rid][-1], 1.0, False)
        else:
            a = row["auto"]
            want[rid] = (row["label"], a[0], None if a[1] is None or pd.isna(a[1]) else a[1],
                         None if a[2] is None or pd.isna(a[2]) else bool(a[2]))
    got = {r.row_id: (r.label, r.auto_label, r.confidence, r.is_disputed)
           for r in annotation.merge_review_corrections(spark, root).collect()}
    assert got == want


def test_build_label_batches(spark, sf001):
    from tests.pyref import WS
    corpus = _pdf(spark, sf001, "corpus").sort_values("row_id")
    keep = [r for r in corpus.itertuples() if r.text is not None and r.text.strip(WS) != ""]
    want = {}
    for i in range(0, len(keep), 10):
        chunk = keep[i:i + 10]
        body = "\n".join(f"{j + 1}. {r.text[:500]}" for j, r in enumerate(chunk))
        want[i // 10] = (len(chunk), chunk[0].row_id, chunk[-1].row_id, body)
    got = {r.batch_no: (r.n_texts, r.first_row_id, r.last_row_id, r.body)
           for r in annotation.build_label_batches(spark, sf001).collect()}
    assert got == want


def test_annotation_round_reruns_identically(spark, sf0001):
    a = {tuple(r) for r in annotation.annotation_round(spark, sf0001).collect()}
    b = {tuple(r) for r in annotation.annotation_round(spark, sf0001).collect()}
    assert a == b
    assert a == {tuple(r) for r in annotation.merge_review_corrections(spark, sf0001).collect()}


def test_summaries_match_brute_force(spark, sf001):
    import statistics
    parsed = annotation.parse_label_responses(spark, sf001).toPandas()
    corpus = _pdf(spark, sf001, "corpus")
    # annotation_summary
    s = {r.auto_label: r for r in annotation.annotation_summary(spark, sf001).collect()}
    assert {k: r.n for k, r in s.items()} == parsed.auto_label.value_counts().to_dict()
    any_row = next(iter(s.values()))
    assert any_row.n_total == len(parsed)
    assert abs(any_row.median_confidence - statistics.median(parsed.confidence)) < 1e-12
    assert any_row.n_disputed == int((parsed.confidence < 0.7).sum())
    # label_agreement
    canon = {"positive": "pos", "1": "pos", "true": "pos", "negative": "neg", "0": "neg", "false": "neg"}
    lab = {r.row_id: (canon.get(r.label.lower(), r.label) if r.label is not None else None)
           for r in corpus.itertuples()}
    pairs = [(lab.get(r.row_id), r.auto_label) for r in parsed.itertuples() if lab.get(r.row_id) is not None]
    n = len(pairs)
    po = sum(a == b for a, b in pairs) / n
    classes = {a for a, _ in pairs} | {b for _, b in pairs}
    pe = sum((sum(a == c for a, _ in pairs) / n) * (sum(b == c for _, b in pairs) / n) for c in classes)
    g = annotation.label_agreement(spark, sf001).first()
    assert g.n_both == n and abs(g.agreement - po) < 1e-12 and abs(g.kappa - (po - pe) / (1 - pe)) < 1e-12
    # label_unlabeled_only
    latest = {}
    for r in parsed.sort_values("batch_id").itertuples():
        latest[r.row_id] = (r.auto_label, r.confidence)
    want = {}
    for rid, lbl in lab.items():
        if lbl is not None:
            want[rid] = (lbl, "source", 1.0)
        elif rid in latest:
            want[rid] = (latest[rid][0], "annotator", latest[rid][1])
    got = {r.row_id: (r.final_label, r.origin, r.confidence)
           for r in annotation.label_unlabeled_only(spark, sf001).collect()}
    assert got == want
    # class_exemplars
    ex = annotation.class_exemplars(spark, sf001).collect()
    for label in ("pos", "neg", "neutral"):
        rows = parsed[(parsed.auto_label == label) & (parsed.confidence >= 0.85)].sort_values(
            ["row_id", "batch_id", "pos"]).head(5)
        assert [r.row_id for r in sorted((e for e in ex if e.auto_label == label), key=lambda e: e.rank)] == \
            list(rows.row_id)
    # confidence_histogram
    hist = annotation.confidence_histogram(spark, sf001).collect()
    assert len(hist) == 20 and sum(r.n for r in hist) == len(parsed)
