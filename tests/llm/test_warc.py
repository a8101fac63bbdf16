"""Archives: exact round trip of payloads, revisits and transaction assembly."""

from __future__ import annotations

import hashlib
import io

import pytest
from pyspark.sql import functions as F

from corpusmill.llm import jobs, warc


def test_round_trip(spark, tmp_path):
    big = "<p>ü WARC/1.1\r\n\r\nWARC-Type: response\r\n</p>" * 40
    rows = [(1, "http://a/x", big, "x"), (2, None, big, "x"), (3, "http://a/ \n", None, "x"), (4, "http://b", "", "x"),
            (5, "http://b", "small", "x"), (6, "http://b", "small", "x"), (9, "http://c", big, "x"),
            (None, "http://c", big, "x"), (10, "http://d", "\r\n\r\n" + big, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc.write_captures(pages, f"{tmp_path}/a", "page_id", "url", "html")
    captures = {int(r.capture_id.split(":")[2]): r for r in
                warc.assemble_captures(warc.read_records(spark, f"{tmp_path}/a")).collect()}
    assert sorted(captures) == [1, 2, 3, 4, 5, 6, 9, 10]
    for key, _, html, _ in rows:
        if key is None:
            continue
        r, body = captures[key], (html or "").encode()
        assert r.request.type == "request" and (r.n_requests, r.n_metadata) == (1, 1)
        assert r.response.payload_digest == hashlib.sha1(body).hexdigest()
        assert r.metadata.fields.strip() == f"payload-length: {len(body)}"
        if key in (1, 2):
            assert (r.response.type, r.response.refers_to) == ("revisit", "<urn:capture:9:response>")
        else:
            assert r.response.type == "response" and bytes(r.response.payload) == body


def test_pages_table(spark, sf001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = jobs.archived_captures(spark, sf001).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in got} \
        == {i: (len(b), hashlib.sha1(b).hexdigest()) for i, b in pages.items()}
    last = {}
    for i, b in sorted(pages.items()):
        last[b] = i
    for r in got:
        body = pages[r.page_id]
        first = last[body] if len(body) >= 1000 and last[body] != r.page_id else None
        assert (r.record_type, r.refers_to) == ("revisit" if first is not None else "response", first)


def test_assembly_follows_names_in_either_direction(spark):
    rows = [("r1", "response", []), ("q1", "request", ["r1"]), ("m1", "metadata", ["r1"]), ("m0", "metadata", ["r1"]),
            ("r2", "response", ["q2"]), ("q2", "request", None), ("m2", "metadata", ["q2"]), ("q9", "request", ["gone"]),
            ("r3", "resource", None), ("r3", "resource", None), (None, "response", ["q2"]), ("i", "warcinfo", ["r1"])]
    records = spark.createDataFrame(rows, "record_id string, type string, concurrent_to array<string>")
    got = {r.capture_id: (r.request and r.request.record_id, r.metadata and r.metadata.record_id, r.n_requests,
                          r.n_metadata) for r in warc.assemble_captures(records).collect()}
    assert got == {"r1": ("q1", "m0", 1, 2), "r2": ("q2", "m2", 1, 1), "r3": (None, None, 0, 0)}
    assert warc.assemble_captures(records.limit(0)).count() == 0


def test_damaged_archives_are_reported():
    good = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    assert [r[6] for r in warc.parse_records(io.BytesIO(good * 2), True)] == [4, 4]
    for bad in (good[:-7], b"<html>"):
        with pytest.raises(ValueError):
            list(warc.parse_records(io.BytesIO(bad), True))


def test_capture_id_survives_any_text(spark):
    ids = spark.createDataFrame([("a:b>c",), ("7",)], "id string")
    assert [r[0] for r in ids.select(warc.capture_of(warc.record_uri(F.col("id"), "response"))).collect()] == ["a:b>c", "7"]
