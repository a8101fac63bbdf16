"""Small-table statistics shared by several operators.

Exact quartiles and moments are computed from a histogram of the measured
value (one row per distinct value and group), which a single partially
aggregated pass over the data produces. The histogram is tiny compared with
the data (text lengths take at most a few hundred thousand values), so the
follow-up aggregations are cheap and never hold the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, value: Column, by: list[str] | None = None,
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows per (group, value): columns ``*by, v, cnt`` plus ``extra`` sums."""
    by = by or []
    aggs = [F.count(F.lit(1)).alias("cnt")]
    for name, cond in (extra or {}).items():
        aggs.append(F.count_if(cond).alias(name))
    return df.groupBy(*[F.col(b) for b in by], value.alias("v")).agg(*aggs)


def quartile_fences(hist: DataFrame, by: list[str] | None = None, multiplier: float = 1.5,
                    probs: tuple[float, ...] = (0.25, 0.75)) -> DataFrame:
    """Linear-interpolation quartiles and ``multiplier`` x IQR fences per group.

    Columns: ``*by, n, q1, q3, lower, upper`` (plus ``qs`` with all requested
    probabilities). Null values in ``v`` are ignored.
    """
    by = by or []
    h = hist.filter(F.col("v").isNotNull())
    agg = h.groupBy(*by).agg(
        F.sum("cnt").alias("n"),
        F.percentile(F.col("v"), F.array(*[F.lit(p) for p in probs]), F.col("cnt")).alias("qs"),
    )
    q1 = F.col("qs")[0]
    q3 = F.col("qs")[1]
    iqr = q3 - q1
    return agg.select(*by, "n", "qs", q1.alias("q1"), q3.alias("q3"),
                      (q1 - F.lit(multiplier) * iqr).alias("lower"),
                      (q3 + F.lit(multiplier) * iqr).alias("upper"))


def moments(hist: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n, mean, sample std (null below two values), min, max of ``v`` per group."""
    by = by or []
    h = hist.filter(F.col("v").isNotNull())
    v = F.col("v").cast("double")
    agg = h.groupBy(*by).agg(
        F.sum("cnt").alias("n"),
        F.sum(v * F.col("cnt")).alias("s1"),
        F.sum(v * v * F.col("cnt")).alias("s2"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    n = F.col("n")
    mean = F.col("s1") / n
    var = F.greatest(F.lit(0.0), (F.col("s2") - F.col("s1") * mean) / (n - 1))
    return agg.select(*by, n.alias("n"), mean.alias("mean"),
                      F.when(n >= 2, F.sqrt(var)).alias("std"), "min", "max")
