"""Jobs over recorded scoring runs (``model_scores``) and learning curves
(``learning_runs``): pool selection, evaluation metrics and strategy
comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import active, evaluate
from corpusmill.sources.tables import read_table


def _pool(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores").filter(F.col("label").isNull())


def select_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Twenty highest-entropy pool rows per scoring run."""
    return active.select(_pool(spark, root), "entropy", ["run_id"])


def select_margin(spark: SparkSession, root: str) -> DataFrame:
    """Twenty smallest-margin pool rows per scoring run."""
    return active.select(_pool(spark, root), "margin", ["run_id"])


def select_random(spark: SparkSession, root: str) -> DataFrame:
    """Twenty seeded uniformly random pool rows per scoring run."""
    return active.select(_pool(spark, root), "random", ["run_id"])


def evaluation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, macro/weighted F1, macro precision and recall per run."""
    return evaluate.evaluation_metrics(read_table(spark, root, "model_scores"), ["run_id"])


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per run."""
    return evaluate.class_report(read_table(spark, root, "model_scores"), ["run_id"])


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Dense confusion matrix per run."""
    return evaluate.confusion_matrix(read_table(spark, root, "model_scores"), ["run_id"])


def learning_curve_table(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and F1 per strategy by experiment and labeled count."""
    return active.learning_curve_table(read_table(spark, root, "learning_runs"))


def final_strategy_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Final row per strategy and the winning strategy per experiment."""
    return active.final_metrics(read_table(spark, root, "learning_runs"))


def label_savings(spark: SparkSession, root: str) -> DataFrame:
    """Labels saved by each strategy against random selection."""
    return active.label_savings(read_table(spark, root, "learning_runs"))


# Reference SQL (DuckDB dialect); the tests compare the jobs with it.
_CELLS = "select run_id, label, prediction, count(*) as n from model_scores where label is not null group by all"
_PER_CLASS = f"""
with cells as ({_CELLS}),
sides as (select run_id, label as class, n as lab, 0 as prd, case when label = prediction then n else 0 end as tp
          from cells
          union all select run_id, prediction, 0, n, 0 from cells where prediction is not null),
per as (select run_id, class, sum(lab) as support, sum(prd) as predicted, sum(tp) as tp from sides group by all),
m as (select run_id, class, support,
             case when predicted = 0 then 0.0 else tp / predicted end as p,
             case when support = 0 then 0.0 else tp / support end as r from per)
select run_id, class, p as precision, r as recall,
       case when p + r > 0 then 2 * p * r / (p + r) else 0.0 end as f1, support from m
"""
CLASS_REPORT_SQL = _PER_CLASS

EVALUATION_METRICS_SQL = f"""
with rep as ({_PER_CLASS}),
acc as (select run_id, sum(case when label = prediction then 1 else 0 end) / count(*) as accuracy
        from model_scores where label is not null group by run_id)
select rep.run_id, sum(support) as n, round_even(any_value(accuracy), 4) as accuracy,
       round_even(avg(f1), 4) as f1_macro, round_even(sum(f1 * support) / sum(support), 4) as f1_weighted,
       round_even(avg(precision), 4) as precision_macro, round_even(avg(recall), 4) as recall_macro
from rep join acc using (run_id) group by rep.run_id
"""

CONFUSION_MATRIX_SQL = f"""
with cells as ({_CELLS}),
cls as (select distinct run_id, label as c from cells union select distinct run_id, prediction from cells
        where prediction is not null)
select a.run_id, a.c as true_label, b.c as predicted_label, coalesce(cells.n, 0) as n
from cls a join cls b on a.run_id = b.run_id
left join cells on cells.run_id = a.run_id and cells.label = a.c and cells.prediction = b.c
"""

SELECT_ENTROPY_SQL = """
with s as (select run_id, row_id, -list_sum(list_transform(probability, lambda p: p * ln(p + 1e-10))) as score
           from model_scores where label is null)
select run_id, row_id, score, rank from (
  select *, row_number() over (partition by run_id order by score desc, row_id) as rank from s) where rank <= 20
"""

SELECT_MARGIN_SQL = """
with s as (select run_id, row_id, list_sort(probability, 'DESC') as p from model_scores where label is null),
t as (select run_id, row_id, coalesce(p[1] - p[2], p[1]) as score from s)
select run_id, row_id, score, rank from (
  select *, row_number() over (partition by run_id order by score, row_id) as rank from t) where rank <= 20
"""

SELECT_RANDOM_SQL = """
with s as (select run_id, row_id, md5('42:' || row_id::varchar) as h from model_scores where label is null),
t as (select * from (select *, row_number() over (partition by run_id order by h, row_id) as r from s) where r <= 20)
select run_id, row_id, null::double as score,
       row_number() over (partition by run_id order by row_id) as rank from t
"""

_RUNS = "(select distinct on (experiment_id, strategy, iteration) * from learning_runs)"

FINAL_STRATEGY_METRICS_SQL = f"""
with r as {_RUNS},
last as (select * from r qualify row_number() over (partition by experiment_id, strategy order by iteration desc) = 1)
select experiment_id, strategy, iteration, n_labeled, accuracy, f1,
       row_number() over (partition by experiment_id order by f1 desc,
         case strategy when 'entropy' then 1 when 'margin' then 2 when 'random' then 3 else 99 end) = 1 as is_best
from last
"""

LABEL_SAVINGS_SQL = f"""
with r as {_RUNS},
last as (select * from r qualify row_number() over (partition by experiment_id, strategy order by iteration desc) = 1),
t as (select experiment_id, f1 as target_f1, n_labeled as random_n from last where strategy = 'random'),
o as (select r.*, t.target_f1, t.random_n from r join t using (experiment_id) where strategy <> 'random'),
g as (select experiment_id, strategy, any_value(target_f1) as target_f1, any_value(random_n) as random_n,
             arg_min(n_labeled, iteration) filter (where f1 >= target_f1) as reached_at
      from o group by experiment_id, strategy)
select experiment_id, strategy, target_f1, reached_at, random_n - reached_at as saved,
       round_even((random_n - reached_at) * 100.0 / random_n, 1) as saved_pct
from g
"""

LEARNING_CURVE_TABLE_SQL = f"""
with r as {_RUNS},
per as (select * from r qualify row_number() over (partition by experiment_id, n_labeled, strategy
                                                   order by iteration desc) = 1)
select experiment_id, n_labeled,
       max(accuracy) filter (where strategy = 'entropy') as acc_entropy,
       max(accuracy) filter (where strategy = 'margin') as acc_margin,
       max(accuracy) filter (where strategy = 'random') as acc_random,
       max(f1) filter (where strategy = 'entropy') as f1_entropy,
       max(f1) filter (where strategy = 'margin') as f1_margin,
       max(f1) filter (where strategy = 'random') as f1_random
from per group by experiment_id, n_labeled
"""
