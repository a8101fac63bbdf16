"""Exact, seeded, stratified splits that scale with the data.

Each row gets a seeded hash ``md5(seed ':' row_id)``; its first four hex
digits form one of 65,536 buckets. Rows are counted per (class, bucket), a
small table whose prefix sums give every bucket's offset inside its class,
and a row's rank in its class is its bucket's offset plus its position
inside the bucket. No window spans a whole class, so a class holding a third
of the data is ranked by many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.operators.joins import join_dimension


def seeded_hash(seed: int, key: str = "row_id"):
    return F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col(key).cast("string")))


def rank_within(df: DataFrame, group: str, seed: int, out_col: str = "grank") -> DataFrame:
    """Add the 1-based rank of each row inside its ``group`` by seeded hash."""
    h = seeded_hash(seed)
    hashed = df.withColumn("__h", h).withColumn("__b", F.conv(F.substring("__h", 1, 4), 16, 10).cast("int"))
    counts = hashed.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "__b", F.coalesce(F.sum("__c").over(w), F.lit(0)).alias("__off"))
    inner = Window.partitionBy(group, "__b").orderBy("__h", "row_id")
    ranked = join_dimension(hashed, offsets, [group, "__b"], "inner")
    return ranked.withColumn(out_col, F.col("__off") + F.row_number().over(inner)).drop("__h", "__b", "__off")


def largest_remainder(counts: dict[str, int], total: int) -> dict[str, int]:
    """Split ``total`` over classes in proportion to ``counts``: floors first,
    then one each to the largest fractional parts (ties: class name)."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (total * k) // n for c, k in counts.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-((total * counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def class_counts(df: DataFrame, label: str = "label") -> dict[str, int]:
    """Rows per class (one small row per class comes back)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def test_quotas(counts: dict[str, int], test_size: float) -> dict[str, int]:
    n = sum(counts.values())
    return largest_remainder(counts, math.ceil(test_size * n) if n else 0)


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "label") -> DataFrame:
    """Add ``split`` ('train' or 'test'): ceil(test_size n) test rows, per
    class by largest remainder, members chosen by the seeded hash."""
    quotas = test_quotas(class_counts(df, label), test_size)
    q = F.coalesce(_lookup(quotas, F.col(label)), F.lit(0))
    ranked = rank_within(df, label, seed)
    return ranked.withColumn("split", F.when(F.col("grank") <= q, "test").otherwise("train")).drop("grank")


def seed_pool_test_split(df: DataFrame, seed_size: int = 50, test_size: float = 0.2, seed: int = 42,
                         label: str = "label") -> DataFrame:
    """Add ``split`` ('test', 'seed' or 'pool'): the test rows of
    ``stratified_split``, then ``seed_size`` seed rows allocated to classes
    in proportion to their remaining counts, the rest pool."""
    counts = class_counts(df, label)
    tq = test_quotas(counts, test_size)
    remaining = {c: counts[c] - tq[c] for c in counts}
    sq = largest_remainder(remaining, min(seed_size, sum(remaining.values())))
    t = F.coalesce(_lookup(tq, F.col(label)), F.lit(0))
    s = F.coalesce(_lookup(sq, F.col(label)), F.lit(0))
    ranked = rank_within(df, label, seed)
    split = F.when(F.col("grank") <= t, "test").when(F.col("grank") <= t + s, "seed").otherwise("pool")
    return ranked.withColumn("split", split).drop("grank")


def _lookup(mapping: dict[str, int], key):
    if not mapping:
        return F.lit(None).cast("long")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(int(v))]
    return F.try_element_at(F.create_map(*pairs), key)
