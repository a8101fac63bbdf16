"""Runnable jobs ``f(spark, root)``: read the tables under ``root``, apply an
operator with its production parameters and return its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm import (decontaminate, langid, neighbours, packing, quality, secrets, simhash, token_files,
                            toxicity, urls, warc)
from corpusmill.llm.tables import read
from corpusmill.session import scratch_dir, stage_table

SHINGLE_WORDS, MAX_BITS = 3, 2
MAX_TOKENS = 4096
END_ID = 1
TEXT_END_ID = 0
NEIGHBOURS = 10
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def archived_captures(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and describe each capture."""
    path = scratch_dir(spark, "archive")
    warc.write_captures(read(spark, root, "pages"), path, "page_id", "url", "html")
    # Assembly reads the records more than once; the archives are parsed once.
    records = stage_table(warc.read_records(spark, path, keep_payloads=False).drop("payload"), "archive_records")
    captures = warc.assemble_captures(records)
    stated = F.regexp_extract("metadata.fields", r"payload-length: (\d+)", 1).cast("long")
    return captures.select(
        warc.capture_of(F.col("capture_id")).cast("long").alias("page_id"),
        F.coalesce("response.payload_bytes", stated).alias("payload_bytes"), "response.payload_digest",
        F.col("response.type").alias("record_type"),
        warc.capture_of(F.col("response.refers_to")).cast("long").alias("refers_to"),
        F.col("response.target_uri").alias("url"))


def secret_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of every document, with counts per kind and, in the order
    of ``spans``, how many owners and repositories hold each. A document is
    its own repository; its source owns it."""
    found = secrets.find_secrets(read(spark, root, "documents"), "doc_id", F.col("source"), F.col("doc_id"))
    base = F.filter("spans", lambda s: s["kind"] < len(secrets.PATTERNS))

    def count(kind: int) -> Column:
        # A second parameter of the lambda would be the position in the array.
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = {f"n_{kind}": count(i) for i, kind in enumerate(secrets.KINDS)}
    return found.select("doc_id", *[c.alias(n) for n, c in counts.items()],
                        F.size(F.filter("spans", lambda s: s["copied"])).cast("long").alias("n_copied"),
                        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
                        secrets.span_list(F.col("spans")).alias("spans"),
                        F.array_join(F.col("spans.owners").cast("array<string>"), ",").alias("span_owners"),
                        F.array_join(F.col("spans.repositories").cast("array<string>"), ",")
                        .alias("span_repositories"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read(spark, root, "documents"), "doc_id", SHINGLE_WORDS, MAX_BITS)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def projected_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Nearest neighbours of every hundredth vector among all vectors."""
    return neighbours.nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, NEIGHBOURS)


def _bucket(modulus: int) -> Column:
    """Fixed assignment of documents to training and held-out parts."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of every document, learned from three quarters of them."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = _bucket(4) == 2
    model = langid.train_languages(docs.where(~held_out))
    found = langid.add_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                        F.size("lang_spans").alias("n_spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    held_out = _bucket(5) == 0
    model = quality.train_quality(docs, read(spark, root, "labels").where(~held_out))
    found = quality.add_quality(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL."""
    pages = read(spark, root, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES, urls.UrlTerms()).drop("url")


def toxic_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, read(spark, root, "labels"))
    return toxicity.add_toxicity(docs, model).drop("text")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with the share
    of the item's words covered by tiles."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.add_leaks(docs, read(spark, root, "benchmark"))
    # An outer explode keeps the optimiser from searching once more to filter empty lists.
    single = found.select("doc_id", F.explode_outer("leaks").alias("leak"))
    return single.where(F.col("leak").isNotNull()).select("doc_id", "leak.*")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document piece in training sequences."""
    return pack_documents(read(spark, root, "documents"), os.environ["TOKENIZER_DIR"], keep_ids=False)


def pack_documents(docs: DataFrame, tokenizer_dir: str, keep_ids: bool = True) -> DataFrame:
    """Pieces of ``docs`` packed into sequences of ``MAX_TOKENS``, with their
    token ids unless ``keep_ids`` is off. The other two capacities stand at
    what so many tokens can need at most."""
    pieces = packing.tokenize(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json"), MAX_TOKENS, END_ID,
                              keep_ids=keep_ids)
    capacities = MAX_TOKENS, MAX_TOKENS, MAX_TOKENS ** 2
    if not keep_ids:
        return packing.pack(pieces, *capacities)
    # A packing group is held in memory whole, so the ids stay out of it.
    pieces = stage_table(pieces.withColumn("piece_row", F.monotonically_increasing_id()), "token_ids")
    packed = packing.pack(pieces.drop("ids"), *capacities)
    return packed.join(pieces.select("piece_row", "ids"), "piece_row").drop("piece_row")


def token_positions(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read the files back and tell where
    each document's ids lie."""
    path = scratch_dir(spark, "token_files")
    token_files.write_token_files(read(spark, root, "documents"), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), TEXT_END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
