"""Exact global ranking without a single-partition window.

Rows are range-partitioned on the ordering key; each range counts its rows,
the per-range counts (one small row per range) become offsets, and a row's
rank is its range's offset plus its position inside the range. Every step is
distributed; only the per-range counts meet on the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order_col: str | list[str], n_ranges: int | None = None,
                out_col: str = "rank0") -> DataFrame:
    """Add a 0-based rank of ``order_col`` (a unique, non-null key of one or
    more columns) over all rows.

    The key columns alone are ranked and checkpointed (so a recomputed task
    sees the same ranges), then joined back on the key.
    """
    from corpusmill.session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [order_col] if isinstance(order_col, str) else list(order_col)
    n = n_ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ids = (df.select(*keys).repartitionByRange(n, *keys)
             .withColumn("__range", F.spark_partition_id()))
    ids = ids.checkpoint(eager=True)
    counts = sorted((r["__range"], r["cnt"]) for r in ids.groupBy("__range").agg(F.count(F.lit(1)).alias("cnt")).collect())
    starts = [0] + list(accumulate(c for _, c in counts))[:-1]
    offset_rows = [(rng, start) for (rng, _), start in zip(counts, starts)]
    offsets = spark.createDataFrame(offset_rows or [(0, 0)], "__range int, __offset long")
    w = Window.partitionBy("__range").orderBy(*keys)
    ranked = (ids.join(F.broadcast(offsets), "__range")
                 .select(*keys, (F.col("__offset") + F.row_number().over(w) - 1).alias(out_col)))
    return df.join(ranked, keys, "inner")
