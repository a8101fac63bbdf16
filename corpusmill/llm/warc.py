"""WARC archives: writing captures, reading records, assembling transactions.

A capture is a request, a response (or a revisit, which refers to an earlier
response with the same payload) and a metadata record. They name each other
in ``WARC-Concurrent-To``; assembly joins them into one nested row.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.session import ship_package, stage_table

# Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
FILE_RECORDS = 30_000
ANCHORS = ("response", "revisit", "resource", "conversion")
RECORD_TYPE = ("record_id string, type string, target_uri string, concurrent_to array<string>, refers_to string, "
               "payload_digest string, payload_bytes long, fields string, payload binary")
END = "\r\n"


def record_uri(capture_id: Column, part: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), capture_id.cast("string"), F.lit(f":{part}>"))


def capture_of(uri: Column) -> Column:
    """The capture id inside a record's URI."""
    return F.regexp_extract(uri, r"^<urn:capture:(.*):\w+>$", 1)


def find_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` with ``digest`` and ``first_id``. Of rows with equal payloads
    of at least ``min_bytes`` the one with the largest id keeps the payload;
    ``first_id`` names it on all others."""
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    hashed = pages.where(F.col(id_col).isNotNull()).withColumn("digest", F.sha1(payload))
    repeated = (hashed.where(F.octet_length(payload) >= min_bytes).groupBy("digest")
                .agg(F.max(id_col).alias("first_id"), F.min(id_col).alias("other"))
                .where("first_id <> other").drop("other"))
    # Read back from storage, the table's size is known and a small one is broadcast.
    joined = hashed.join(stage_table(repeated, "repeated_payloads"), "digest", "left")
    return joined.withColumn("first_id", F.when(F.col("first_id") != F.col(id_col), F.col("first_id")))


def _record(kind: str, uri: Column, block: Column, content_type: str, *fields: Column) -> Column:
    """One record as text: header lines, an empty line, the block, a line end.
    ``fields`` that are null are left out."""
    head = F.concat_ws(END, F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), uri),
                       *fields, F.lit(f"Content-Type: {content_type}"),
                       F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(head, F.lit(END * 2), block, F.lit(END))


def write_captures(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str) -> None:
    """Write a request, a response or revisit, and a metadata record for every
    row to gzip-compressed archives below ``path``.

    Null payloads count as empty, null URLs are left out of the headers, rows
    without an id are not archived. Spark commits each file once, so a task
    that is run again adds nothing.
    """
    rows = find_revisits(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                                      F.coalesce(F.col(payload_col), F.lit("")).alias("payload")), "id", "payload")
    named = {part: record_uri(F.col("id"), part) for part in ("request", "response", "metadata")}
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    date = F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                                        "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    common = [date, F.concat(F.lit("WARC-Target-URI: "), url)]
    beside = F.concat(F.lit("WARC-Concurrent-To: "), named["response"])
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    size = F.octet_length("payload").cast("string")
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), size,
                      F.lit(END * 2))
    http = "application/http; msgtype="
    response = _record("response", named["response"], F.concat(answer, F.col("payload")), http + "response",
                       *common, digest)
    revisit = _record("revisit", named["response"], answer, http + "response", *common, digest,
                      F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                      F.concat(F.lit("WARC-Refers-To: "), record_uri(F.col("first_id"), "response")))
    request = _record("request", named["request"], F.concat(
        F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(f" HTTP/1.1{END * 2}")), http + "request", *common, beside)
    metadata = _record("metadata", named["metadata"], F.concat(F.lit("payload-length: "), size, F.lit(END)),
                       "application/warc-fields", *common, beside)
    # The writer ends each row with a line end, which completes the last record.
    (rows.select(F.concat_ws(END, request, F.when(F.col("first_id").isNull(), response).otherwise(revisit), metadata))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_records(stream: BinaryIO, keep_payloads: bool) -> Iterator[tuple]:
    """Records of one archive, as ``RECORD_TYPE`` lists their fields. Raises
    ``ValueError`` where the archive is cut off or not a WARC file."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head: dict[str, str] = {}
        beside = []
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
            if name.strip().lower() == "warc-concurrent-to":
                beside.append(value.strip())
        length = int(head["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"archive ends inside record {head.get('warc-record-id')}")
        kind, payload, fields = head.get("warc-type"), block, None
        if head.get("content-type", "").startswith("application/http"):
            payload = block.partition(b"\r\n\r\n")[2]
        if kind == "metadata":
            fields = block.decode("utf-8", "replace")
        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
        if kind == "revisit":
            digest, size = head.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
        yield (head.get("warc-record-id"), kind, head.get("warc-target-uri"), beside, head.get("warc-refers-to"),
               digest, size, fields, payload if keep_payloads else None)


def read_records(spark: SparkSession, path: str, keep_payloads: bool = True) -> DataFrame:
    """All records of the archives below ``path``, plain or gzip-compressed.
    Digests and sizes are those of the stored payloads; a revisit has its
    header's digest and no size."""
    ship_package(spark)
    columns = [f.split()[0] for f in RECORD_TYPE.split(", ")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                raw = io.BytesIO(content)
                rows = []
                for row in parse_records(gzip.open(raw) if content[:2] == b"\x1f\x8b" else raw, keep_payloads):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(run, RECORD_TYPE)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response, revisit, resource or conversion record: ``capture_id``
    (its record id), ``response``, ``request`` and ``metadata`` as structs, and
    ``n_requests`` and ``n_metadata``.

    Records belong together when one names the other in ``concurrent_to`` or
    both name the same record. If several requests or metadata records belong
    to a capture, the one with the smallest id is shown and all are counted.
    Records with equal ids count once. Records that belong to no capture, or
    have no id, are left out.
    """
    whole = F.struct("record_id", *[c for c in records.columns if c != "record_id"])
    named = records.where("record_id is not null").select(
        "record_id", "type", whole.alias("r"),
        F.explode(F.array_distinct(F.concat(F.array("record_id"), F.coalesce("concurrent_to", F.array())))).alias("name"))
    is_anchor = F.col("type").isin(*ANCHORS)
    anchors = named.where(is_anchor).select("name", F.col("record_id").alias("capture_id")).distinct()
    others = named.where(F.col("type").isin("request", "metadata")).join(anchors, "name")
    parts = (records.where(is_anchor & F.col("record_id").isNotNull())
             .select(F.col("record_id").alias("capture_id"), "type", whole.alias("r"))
             .unionByName(others.select("capture_id", "type", "r")))

    def of(kind: Column) -> Column:
        return F.min_by(F.when(kind, F.col("r")), F.when(kind, F.col("r.record_id")))

    request, metadata = F.col("type") == "request", F.col("type") == "metadata"
    return parts.groupBy("capture_id").agg(
        of(is_anchor).alias("response"), of(request).alias("request"), of(metadata).alias("metadata"),
        F.count_distinct(F.when(request, F.col("r.record_id"))).alias("n_requests"),
        F.count_distinct(F.when(metadata, F.col("r.record_id"))).alias("n_metadata"))
