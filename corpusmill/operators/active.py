"""Active-learning selection over scored pools and analysis of recorded
learning curves.

A scored pool has ``row_id`` and ``probability`` (array<double>) plus
grouping columns (for example ``run_id``). Top-k per group is a ranked
window filter, which Spark plans as a partial (pre-shuffle) group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRATEGIES = ["entropy", "margin", "random"]
BATCH = 20
SEED = 42


def entropy_score(prob: Column) -> Column:
    """-sum p ln(p + 1e-10)."""
    return -F.aggregate(prob, F.lit(0.0), lambda acc, p: acc + p * F.log(p + F.lit(1e-10)))


def margin_score(prob: Column) -> Column:
    """Largest minus second-largest probability (equal values count twice)."""
    s = F.sort_array(prob, asc=False)
    return F.coalesce(s[0] - F.try_element_at(s, F.lit(2)), s[0])


def seeded_order(seed: int, key: Column) -> Column:
    """A reproducible pseudo-random sort key of ``key`` for ``seed``."""
    return F.md5(F.concat(F.lit(str(seed)), F.lit(":"), key.cast("string")))


def select(pool: DataFrame, strategy: str, by: list[str] | None = None, k: int = BATCH,
           seed: int = SEED) -> DataFrame:
    """Pick ``k`` rows per group: highest entropy, smallest margin or a seeded
    uniform sample. Columns: *by, row_id, score, rank."""
    by = by or []
    if strategy == "entropy":
        scored = pool.select(*by, "row_id", entropy_score(F.col("probability")).alias("score"))
        order = [F.desc("score"), F.asc("row_id")]
    elif strategy == "margin":
        scored = pool.select(*by, "row_id", margin_score(F.col("probability")).alias("score"))
        order = [F.asc("score"), F.asc("row_id")]
    elif strategy == "random":
        scored = pool.select(*by, "row_id", F.lit(None).cast("double").alias("score"),
                             seeded_order(seed, F.col("row_id")).alias("__h"))
        order = [F.asc("__h"), F.asc("row_id")]
    else:
        raise ValueError(f"unknown selection strategy {strategy!r}")
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    picked = scored.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= k)
    if strategy == "random":
        w2 = Window.partitionBy(*by).orderBy("row_id") if by else Window.orderBy("row_id")
        picked = picked.withColumn("__r", F.row_number().over(w2))
    return picked.select(*by, "row_id", "score", F.col("__r").cast("int").alias("rank"))


def distinct_runs(runs: DataFrame) -> DataFrame:
    """Learning-curve rows with identical copies removed."""
    return runs.dropDuplicates(["experiment_id", "strategy", "iteration"])


def _strategy_order(col: str = "strategy") -> Column:
    return F.coalesce(F.array_position(F.array(*[F.lit(s) for s in STRATEGIES]), F.col(col)), F.lit(99))


def learning_curve_table(runs: DataFrame) -> DataFrame:
    """Accuracy and F1 of each strategy by experiment and labeled count."""
    r = distinct_runs(runs)
    per = r.groupBy("experiment_id", "n_labeled", "strategy").agg(
        F.max_by(F.struct("accuracy", "f1"), "iteration").alias("m"))
    piv = per.groupBy("experiment_id", "n_labeled").pivot("strategy", STRATEGIES).agg(F.first("m"))
    cols = [F.col(s)["accuracy"].alias(f"acc_{s}") for s in STRATEGIES] + \
           [F.col(s)["f1"].alias(f"f1_{s}") for s in STRATEGIES]
    return piv.select("experiment_id", "n_labeled", *cols)


def final_metrics(runs: DataFrame) -> DataFrame:
    """Each strategy's last row per experiment and the winner by final F1."""
    r = distinct_runs(runs)
    last = r.groupBy("experiment_id", "strategy").agg(
        F.max_by(F.struct("iteration", "n_labeled", "accuracy", "f1"), "iteration").alias("m"))
    last = last.select("experiment_id", "strategy", "m.*")
    w = Window.partitionBy("experiment_id").orderBy(F.desc("f1"), _strategy_order())
    return last.withColumn("is_best", F.row_number().over(w) == 1)


def label_savings(runs: DataFrame, baseline: str = "random") -> DataFrame:
    """When each strategy first reaches the baseline's final F1, and the
    labels saved against the baseline's final labeled count."""
    r = distinct_runs(runs)
    fin = final_metrics(runs)
    target = fin.filter(F.col("strategy") == baseline).select(
        "experiment_id", F.col("f1").alias("target_f1"), F.col("n_labeled").alias("random_n"))
    others = r.filter(F.col("strategy") != baseline).join(target, "experiment_id", "inner")
    reached = others.groupBy("experiment_id", "strategy", "target_f1", "random_n").agg(
        F.min_by(F.col("n_labeled"), F.when(F.col("f1") >= F.col("target_f1"), F.col("iteration")))
        .alias("reached_at"),
        F.count_if(F.col("f1") >= F.col("target_f1")).alias("hits"))
    reached_at = F.when(F.col("hits") > 0, F.col("reached_at"))
    saved = F.col("random_n") - reached_at
    return reached.select(
        "experiment_id", "strategy", "target_f1", reached_at.cast("long").alias("reached_at"),
        saved.cast("long").alias("saved"),
        F.bround(saved / F.col("random_n") * 100, 1).alias("saved_pct"))
