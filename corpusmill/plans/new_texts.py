"""The routine run on newly collected texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.text import content_hash
from corpusmill.operators import annotate, clean, models
from corpusmill.plans import training
from corpusmill.plans.cleaning import cleaned_corpus
from corpusmill.plans.collection import UPSERT_CUTOFF, upsert_into
from corpusmill.plans.documents import write_json_document
from corpusmill.session import scratch_dir, stage_table
from corpusmill.sources.tables import read_table


def unseen_texts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cleaned rows of ``new`` whose text no row of ``old`` has, the first row
    per text. Null and empty texts are left out."""
    # Never null, or the join would filter nulls out first and clean each text twice for that.
    known = clean.clean_texts(old).select(F.coalesce(content_hash("text"), F.lit(b"")).alias("known")).distinct()
    # Empty texts go after the deduplication: a filter right behind the cleaning would clean each text twice.
    fresh = clean.dedup_exact(clean.clean_texts(clean.normalize_labels(new))).filter(F.length("text") > 0)
    return fresh.join(known, content_hash(F.col("text")) == F.col("known"), "left_anti")


def label_unseen(texts: DataFrame, model_path: str, threshold: float = annotate.DISPUTE_THRESHOLD) -> DataFrame:
    """``texts`` with the label of their source (confidence 1) or, where it has
    none, of the saved model; ``to_review`` marks confidence below ``threshold``."""
    bundle, config = models.load_bundle(model_path, texts.sparkSession)
    given = texts.filter(F.col("label").isNotNull()).select(
        "row_id", "text", "label", F.lit("source").alias("origin"), F.lit(1.0).alias("confidence"))
    scored = models.score(bundle, texts.filter(F.col("label").isNull()).select("row_id", "text"), ["text"], config)
    guessed = scored.select("row_id", "text", F.col("prediction").alias("label"), F.lit("model").alias("origin"),
                            F.array_max("probability").alias("confidence"))
    return given.unionByName(guessed).withColumn("to_review", F.col("confidence") < threshold)


def add_new_texts(spark: SparkSession, old: DataFrame, new: DataFrame, labeled_path: str, out_dir: str) -> DataFrame:
    """Clean ``new`` rows, drop texts that ``old`` rows have and label the rest.

    The model is trained on ``old`` alone and saved under ``out_dir``, next to
    review_tasks.json with the rows to review. All labeled rows are added to
    the table at ``labeled_path``; texts it holds already are not added again,
    so a rerun after a failure completes it.
    """
    labeled = cleaned_corpus(spark, old, "aggressive").filter(F.col("label").isNotNull())
    training.run_training(spark, labeled.select("row_id", "text", "label"), out_dir)
    rows = stage_table(label_unseen(unseen_texts(old, new), f"{out_dir}/model"), "new_texts")
    unsure = rows.filter("to_review").withColumnRenamed("label", "auto_label")
    write_json_document(annotate.review_tasks(unsure.drop("text"), unsure, model_version="text-classifier"),
                        f"{out_dir}/review_tasks.json")
    upsert_into(spark, labeled_path, rows)
    return rows


def process_new_texts(spark: SparkSession, root: str, cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Label texts collected since ``cutoff`` with a model of the older ones."""
    corpus = read_table(spark, root, "corpus")
    # Compared as epoch microseconds, so the session time zone plays no part.
    before = F.unix_micros("collected_at") < F.lit(int(cutoff.timestamp() * 1_000_000))
    out = scratch_dir(spark, "new_texts_run")
    known = clean.clean_texts(clean.normalize_labels(corpus.filter(before))).filter("label is not null")
    clean.dedup_exact(known).filter("length(text) > 0").select("row_id", "text", "label", F.lit("source").alias("origin"), F.lit(1.0).alias("confidence")) \
        .write.parquet(f"{out}/labeled")
    return add_new_texts(spark, corpus.filter(before), corpus.filter(~before), f"{out}/labeled", out)
