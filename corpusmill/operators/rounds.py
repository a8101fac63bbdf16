"""Active-learning backtest on a labeled table.

The driver holds the loop; fitting, scoring and selection are distributed
Spark jobs, and only the selected row ids (``batch`` per round) and the
round metrics come back. The labeled set is the seed rows plus the ids moved
so far, so every round's plan reads the same stored split table and lineage
does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.operators import active, evaluate
from corpusmill.operators import features as feat
from corpusmill.operators.models import fit_bundle, score
from corpusmill.session import stage_table

# A backtest fits many models and only ranks rows by them.
TOLERANCE = 1e-4
HISTORY_SCHEMA = "strategy string, iteration int, n_labeled long, accuracy double, f1 double"


def run_rounds(split: DataFrame, strategy: str = "entropy", iterations: int = 5, batch: int = 20,
               max_terms: int = feat.SELECTION_MAX_TERMS, seed: int = active.SEED) -> list[tuple]:
    """History rows (strategy, iteration, n_labeled, accuracy, f1) of one
    strategy over a stored ``split`` table (row_id, text, label, split)."""
    test = split.filter(F.col("split") == "test")
    moved: list[int] = []
    history = []
    for i in range(iterations + 1):
        # Fitting reads these few rows many times, partly in one task: they
        # are picked out of the whole table once.
        labeled = stage_table(split.filter((F.col("split") == "seed") | F.col("row_id").isin(moved)), "al_labeled")
        n_labeled = labeled.count()
        bundle, _ = fit_bundle(labeled, "logreg", max_terms, TOLERANCE)
        pred = score(bundle, test, ["label"])
        m = evaluate.evaluation_metrics(pred).first()
        history.append((strategy, i, n_labeled, float(m["accuracy"]), float(m["f1_macro"])))
        if i == iterations:
            break
        pool = split.filter((F.col("split") == "pool") & ~F.col("row_id").isin(moved))
        if strategy == "random":
            picked = active.select(pool.select("row_id"), "random", k=batch, seed=seed)
        else:
            picked = active.select(score(bundle, pool), strategy, k=batch)
        ids = [r["row_id"] for r in picked.select("row_id").collect()]
        moved = moved + ids
    return history
