"""From raw documents to packed training sequences.

Each stage reads what the one before it kept and returns the same columns;
the last returns the packed pieces with their token ids, which
``packing.sequences`` joins into one row per sequence. ``run`` writes every stage to the shared
folder before the next one starts, so a lost executor never costs more than
the stage it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm import decontaminate, jobs, secrets, simhash, toxicity
from corpusmill.llm.tables import read
from corpusmill.session import stage_table


def _aside(docs: DataFrame) -> DataFrame:
    """``docs`` with a mark before every column name, so that columns which an
    operator adds never replace one of the input."""
    return docs.toDF(*[f"in_{c}" for c in docs.columns])


def _back(held: DataFrame, docs: DataFrame) -> DataFrame:
    return held.select(*[F.col(f"`in_{c}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are not toxic."""
    model = toxicity.train_toxicity(docs, read(spark, sf_dir, "labels"))
    return _back(toxicity.add_toxicity(_aside(docs), model, "in_text").where(~F.col("toxic")), docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group, that of the smallest id,
    and all rows without an id. Ids may repeat, with equal or other texts."""
    keyed = _aside(docs).withColumn("row_key", F.when(F.col("in_doc_id").isNotNull(), F.xxhash64("in_doc_id", "in_text")))
    groups = simhash.near_duplicate_groups(keyed, "row_key", jobs.SHINGLE_WORDS, jobs.MAX_BITS, "in_text")
    ids = keyed.where(F.col("row_key").isNotNull()).groupBy("row_key").agg(
        F.min("in_doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    members = stage_table(ids.join(groups.distinct(), "row_key"), "group_members")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "fingerprint", "row_key")).alias("first"))
    # Only the surplus and the repeated rows are listed: texts need no shuffle while these are few.
    surplus = stage_table(members.join(first, "component_id").where(F.col("row_key") != F.col("first.row_key"))
                          .select("row_key"), "surplus_copies")
    repeated = stage_table(members.where(F.col("copies") > 1).select("row_key"), "repeated_rows")
    kept = keyed.join(surplus, "row_key", "left_anti")
    once = kept.join(repeated, "row_key", "left_semi").dropDuplicates(["in_doc_id", "in_text"])
    return _back(kept.join(repeated, "row_key", "left_anti").unionByName(once), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    found = decontaminate.add_leaks(_aside(docs), read(spark, sf_dir, "benchmark"), text_col="in_text")
    return _back(found.where(F.size("leaks") == 0), docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    out = secrets.redact_secrets(docs, "doc_id", F.col("source"), F.col("doc_id"))
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return jobs.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
