"""Training, scoring and active-learning jobs on the aggressively cleaned
corpus. Training rows are the cleaned rows with a non-null label."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.operators import evaluate, models, rounds, splits
from corpusmill.operators import features as feat
from corpusmill.operators.active import BATCH, STRATEGIES, entropy_score
from corpusmill.plans.annotation import annotation_round
from corpusmill.plans.cleaning import cleaned_corpus
from corpusmill.session import scratch_dir
from corpusmill.sources.tables import read_table


def labeled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Aggressively cleaned corpus rows with a label (written once per call)."""
    cleaned = cleaned_corpus(spark, read_table(spark, root, "corpus"), "aggressive")
    return cleaned.filter(F.col("label").isNotNull()).select("row_id", "text", "label")


def profile(train: DataFrame) -> DataFrame:
    """Rows, classes, imbalance (1 decimal), truncated mean length, model
    choice (balanced logistic regression above threefold imbalance) and the
    seed size max(5 k, 50)."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars"))
    agg = counts.agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_classes"),
                     F.bround(F.max("n") / F.min("n"), 1).alias("imbalance"),
                     (F.sum("chars") / F.sum("n")).alias("mean_length"))
    has = F.col("n_rows") > 0
    return agg.select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.when(has, F.col("n_classes")).cast("long").alias("n_classes"),
        F.when(has, F.col("imbalance")).cast("double").alias("imbalance"),
        F.when(has, F.col("mean_length")).cast("long").alias("mean_length"),
        F.when(has, F.when(F.col("imbalance") > 3, "logreg_balanced").otherwise("logreg")).alias("model"),
        F.when(has, F.greatest(F.lit(5) * F.col("n_classes"), F.lit(50))).cast("long").alias("seed_size"))


def training_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the training table and the model-choice rule."""
    return profile(labeled_rows(spark, root))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = os.path.join(scratch_dir(spark, name), "table")
    df.write.parquet(path)
    return spark.read.parquet(path)


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, splits.stratified_split(labeled_rows(spark, root)), "split")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Train/test split, 20 percent test, stratified, seed 42."""
    return split_rows(spark, root).select("row_id", "label", "split")


def seed_pool_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Test, seed (50 rows) and pool split for active learning."""
    return splits.seed_pool_test_split(labeled_rows(spark, root)).select("row_id", "label", "split")


def ngram_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The 15,000 most frequent unigrams and bigrams of the training texts."""
    return feat.vocabulary(labeled_rows(spark, root), feat.MAX_TERMS)


def tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF weights of every training text."""
    train = _stored(spark, labeled_rows(spark, root), "tfidf_rows")
    _, terms, idf = feat.fit_tfidf(train, feat.MAX_TERMS)
    return feat.tfidf_long(train, terms, idf)


def _fit_and_score(spark: SparkSession, root: str, model: str) -> DataFrame:
    split = split_rows(spark, root)
    train = split.filter(F.col("split") == "train").select("row_id", "text", "label")
    test = split.filter(F.col("split") == "test").select("row_id", "text", "label")
    return models.train_and_score(train, test, model)


def train_logreg(spark: SparkSession, root: str) -> DataFrame:
    """Ridge logistic regression scored on the test split."""
    return _fit_and_score(spark, root, "logreg")


def train_logreg_balanced(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted logistic regression scored on the test split."""
    return _fit_and_score(spark, root, "logreg_balanced")


def train_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial naive Bayes scored on the test split."""
    return _fit_and_score(spark, root, "nb")


def train_calibrated_svm(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated one-vs-rest linear SVM scored on the test split."""
    return _fit_and_score(spark, root, "svm")


def run_model_comparison(spark: SparkSession, labeled: DataFrame, out_dir: str) -> DataFrame:
    """Fit every classifier on the same split and features and save the best.

    The best model has the highest macro F1 (4 decimals; ties: the earlier in
    ``models.MODELS``). Written under ``out_dir``: predictions of all models,
    model_metrics, and of the best one model, class_report and
    confusion_matrix. Returns the metrics, one row per model.
    """
    if labeled.isEmpty():
        raise ValueError("no labeled rows to train on")
    split = _stored(spark, splits.stratified_split(labeled), "comparison_split")
    train = split.filter(F.col("split") == "train").select("row_id", "text", "label")
    test = split.filter(F.col("split") == "test").select("row_id", "text", "label")
    tfidf = feat.fit_and_weigh(train)
    fitted = {}
    for name in models.MODELS:
        bundle, config = fitted[name] = models.fit_bundle(train, name, tfidf=tfidf)
        models.score(bundle, test, ["label"], config).write.parquet(f"{out_dir}/predictions/model={name}")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    metrics = evaluate.evaluation_metrics(predictions, ["model"]).withColumnRenamed("n", "n_test")
    scores = {r["model"]: r["f1_macro"] for r in metrics.select("model", "f1_macro").collect()}
    best = max(models.MODELS, key=scores.get)
    metrics.withColumn("is_best", F.col("model") == best).write.parquet(f"{out_dir}/model_metrics")
    models.save_bundle(*fitted[best], f"{out_dir}/model", spark)
    chosen = predictions.filter(F.col("model") == best)
    evaluate.class_report(chosen).write.parquet(f"{out_dir}/class_report")
    evaluate.confusion_matrix(chosen).write.parquet(f"{out_dir}/confusion_matrix")
    return spark.read.parquet(f"{out_dir}/model_metrics")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Test metrics of all four classifiers on the cleaned, labeled corpus."""
    return run_model_comparison(spark, labeled_rows(spark, root), scratch_dir(spark, "model_comparison"))


def top_model_terms(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The most negative and most positive terms of a pos/neg logistic model."""
    split = split_rows(spark, root)
    train = split.filter((F.col("split") == "train") & F.col("label").isin("pos", "neg"))
    coef = models.logistic_coefficients(train.select("row_id", "text", "label"))
    neg = coef.orderBy(F.asc("coefficient"), F.asc("term")).limit(k).collect()
    pos = coef.orderBy(F.desc("coefficient"), F.asc("term")).limit(k).collect()
    rows = [("neg", i + 1, r["term"], r["coefficient"]) for i, r in enumerate(neg)] + \
           [("pos", i + 1, r["term"], r["coefficient"]) for i, r in enumerate(pos)]
    return spark.createDataFrame(rows, "side string, rank int, term string, coefficient double")


def run_training(spark: SparkSession, labeled: DataFrame, out_dir: str, test_size: float = 0.2,
                 seed: int = 42) -> DataFrame:
    """Whole training job: profile, choose the model, split, fit, evaluate,
    save the bundle (and check that the reloaded bundle scores identically),
    and write metrics, class report and confusion matrix under ``out_dir``.
    Returns the per-class report with an 'all' row and accuracy."""
    prof = profile(labeled).first()
    if not prof["n_rows"]:
        raise ValueError("no labeled rows to train on")
    split = _stored(spark, splits.stratified_split(labeled, test_size, seed), "train_split")
    train = split.filter(F.col("split") == "train").select("row_id", "text", "label")
    test = split.filter(F.col("split") == "test").select("row_id", "text", "label")
    bundle, config = models.fit_bundle(train, prof["model"])
    bundle_path = os.path.join(out_dir, "model")
    models.save_bundle(bundle, config, bundle_path, spark)
    pred = _stored(spark, models.score(bundle, test, ["label"]), "test_scores")
    reloaded, _ = models.load_bundle(bundle_path, spark)
    again = models.score(reloaded, test, ["label"])
    diff = pred.exceptAll(again).count()
    if diff:
        raise RuntimeError(f"reloaded model scores {diff} rows differently")
    evaluate.evaluation_metrics(pred).write.parquet(os.path.join(out_dir, "metrics"))
    report = evaluate.class_report(pred)
    report.write.parquet(os.path.join(out_dir, "class_report"))
    evaluate.confusion_matrix(pred).write.parquet(os.path.join(out_dir, "confusion_matrix"))
    report = spark.read.parquet(os.path.join(out_dir, "class_report"))
    acc = evaluate.evaluation_metrics(pred, digits=None).first()["accuracy"]
    total = report.agg(F.lit("all").alias("class"), F.avg("precision").alias("precision"),
                       F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                       F.sum("support").cast("long").alias("support"))
    return report.unionByName(total).withColumn("accuracy", F.lit(float(acc)))


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Whole training job over the cleaned, labeled corpus."""
    return run_training(spark, labeled_rows(spark, root), scratch_dir(spark, "training"))


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Train the bundle, reload it and score every cleaned corpus row."""
    out_dir = scratch_dir(spark, "training")
    cleaned = cleaned_corpus(spark, read_table(spark, root, "corpus"), "aggressive")
    run_training(spark, cleaned.filter(F.col("label").isNotNull()).select("row_id", "text", "label"), out_dir)
    bundle, _ = models.load_bundle(os.path.join(out_dir, "model"), spark)
    return models.score(bundle, cleaned.select("row_id", "text"))


HISTORY_STRUCT = T.StructType([
    T.StructField("strategy", T.StringType()), T.StructField("iteration", T.IntegerType()),
    T.StructField("n_labeled", T.LongType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("f1", T.DoubleType())])


def selection_split(spark: SparkSession, labeled: DataFrame, seed_size: int = 50) -> DataFrame:
    """Stored test, seed and pool split of labeled rows, with their terms."""
    split = splits.seed_pool_test_split(labeled, seed_size=seed_size)
    return _stored(spark, feat.with_terms(split).drop("__tok"), "al_split")


def selection_rounds(spark: SparkSession, root: str, strategy: str = "entropy") -> DataFrame:
    """Five rounds of refitting, evaluating and moving 20 pool rows."""
    history = rounds.run_rounds(selection_split(spark, labeled_rows(spark, root)), strategy)
    return spark.createDataFrame([h[1:] for h in history],
                                 "iteration int, n_labeled long, accuracy double, f1 double")


def run_strategy_comparison(spark: SparkSession, split: DataFrame, out_dir: str,
                            strategies: list[str] | None = None) -> DataFrame:
    """Backtest every strategy on the same split; write one JSON history per
    strategy and reload them with the declared schema."""
    from concurrent.futures import ThreadPoolExecutor
    names = list(strategies or STRATEGIES)
    # The strategies share nothing but the stored split, so their backtests
    # run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        histories = list(pool.map(lambda s: rounds.run_rounds(split, s), names))
    rows = [row for h in histories for row in h]
    path = os.path.join(out_dir, "histories")
    spark.createDataFrame(rows, HISTORY_STRUCT).write.partitionBy("strategy").json(path)
    return spark.read.schema(HISTORY_STRUCT).json(path).select(
        "strategy", "iteration", "n_labeled", "accuracy", "f1")


def compare_strategies(spark: SparkSession, root: str) -> DataFrame:
    """Entropy, margin and random selection on identical splits."""
    return run_strategy_comparison(spark, selection_split(spark, labeled_rows(spark, root)), scratch_dir(spark, "strategies"))


def next_labeling_batch(spark: SparkSession, root: str, batch: int = BATCH) -> DataFrame:
    """The unlabeled texts that a model of all labeled ones is least sure about."""
    cleaned = cleaned_corpus(spark, read_table(spark, root, "corpus"), "aggressive").select("row_id", "text", "label")
    bundle, _ = models.fit_bundle(cleaned.where("label is not null"), "logreg", feat.SELECTION_MAX_TERMS)
    scored = models.score(bundle, cleaned.where("label is null").drop("label"), ["text"])
    top = (scored.withColumn("score", entropy_score(F.col("probability")))
           .orderBy(F.desc("score"), "row_id").limit(batch))
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "row_id"))
    return top.select("row_id", rank.alias("rank"), "text", "prediction", "score")


def train_on_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Train on automatic labels, corrected by review, instead of source labels."""
    cleaned = cleaned_corpus(spark, read_table(spark, root, "corpus"), "aggressive").select("row_id", "text")
    annotated = annotation_round(spark, root).where("auto_label is not null")
    labeled = cleaned.join(annotated.select("row_id", F.col("auto_label").alias("label")), "row_id")
    return run_training(spark, _stored(spark, labeled, "annotated_training_rows"), scratch_dir(spark, "training"))
