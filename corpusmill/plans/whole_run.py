"""From landed sources to a trained model in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import active
from corpusmill.plans import collection, training
from corpusmill.session import scratch_dir


def run_all_stages(spark: SparkSession, root: str) -> DataFrame:
    """Collect, clean, adopt labels, compare selection strategies and train.

    Every stage writes its tables below one new folder; the report, one row
    per stage with its row counts and scores, is written there as well.
    """
    out = scratch_dir(spark, "whole_run")
    cleaned = collection.run_collect_and_clean(spark, collection.source_frames(spark, root), out, "aggressive")
    n_candidates = spark.read.parquet(f"{out}/candidates/*").count()
    n_collected, n_cleaned = spark.read.parquet(f"{out}/corpus").count(), cleaned.count()

    cleaned.where("label is not null").select("row_id", "text", "label").write.parquet(f"{out}/labeled")
    labeled = spark.read.parquet(f"{out}/labeled")
    n_labeled = labeled.count()

    histories = training.run_strategy_comparison(spark, training.selection_split(spark, labeled), out)
    best = active.final_metrics(histories.withColumn("experiment_id", F.lit(0))).where("is_best").first()

    total = training.run_training(spark, labeled, f"{out}/training").where("class = 'all'").first()
    report = [(1, "collect", n_candidates, n_collected, None, None),
              (2, "clean", n_collected, n_cleaned, None, None),
              (3, "label", n_cleaned, n_labeled, None, None),
              (4, "select", n_labeled, best["n_labeled"], best["accuracy"], best["f1"]),
              (5, "train", n_labeled, n_labeled - total["support"], total["accuracy"], total["f1"])]
    spark.createDataFrame(report, "step int, stage string, rows_in long, rows_out long, accuracy double, f1 double") \
        .coalesce(1).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
