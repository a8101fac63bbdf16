"""Selection and evaluation jobs over recorded tables against reference SQL."""

from __future__ import annotations

import pytest

from corpusmill.plans import recorded
from tests.compare import assert_same, duck, rows_of

CASES = [
    (recorded.class_report, recorded.CLASS_REPORT_SQL, ["run_id", "class"]),
    (recorded.evaluation_metrics, recorded.EVALUATION_METRICS_SQL, ["run_id"]),
    (recorded.confusion_matrix, recorded.CONFUSION_MATRIX_SQL, ["run_id", "true_label", "predicted_label"]),
    (recorded.select_entropy, recorded.SELECT_ENTROPY_SQL, ["run_id", "row_id"]),
    (recorded.select_margin, recorded.SELECT_MARGIN_SQL, ["run_id", "row_id"]),
    (recorded.select_random, recorded.SELECT_RANDOM_SQL, ["run_id", "row_id"]),
    (recorded.final_strategy_metrics, recorded.FINAL_STRATEGY_METRICS_SQL, ["experiment_id", "strategy"]),
    (recorded.label_savings, recorded.LABEL_SAVINGS_SQL, ["experiment_id", "strategy"]),
    (recorded.learning_curve_table, recorded.LEARNING_CURVE_TABLE_SQL, ["experiment_id", "n_labeled"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql, key):
    root = request.getfixturevalue(folder)
    assert_same(rows_of(query(spark, root)), duck(root, sql), key=key, tol=1e-9)


def test_margin_and_entropy_disagree_on_three_classes(spark):
    from corpusmill.operators import active
    pool = spark.createDataFrame([(1, [0.5, 0.5, 0.0]), (2, [0.4, 0.3, 0.3])], "row_id long, probability array<double>")
    assert [r.row_id for r in active.select(pool, "entropy", k=1).collect()] == [2]
    assert [r.row_id for r in active.select(pool, "margin", k=1).collect()] == [1]
