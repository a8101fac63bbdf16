"""Approximate measures for corpora too large to count exactly.

- Length quantiles: ``percentile_approx`` (a mergeable quantile summary)
  with accuracy 10,000, i.e. rank error about 1/10,000.
- Distinct texts and keys: HyperLogLog++ (``approx_count_distinct``) with
  0.5% relative standard deviation, so 2% is four deviations.
- Top words: ``approx_top_k``, a frequent-items sketch that tracks a fixed number
  of words in every task; counts are off by at most 3.5 / that number of all words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions import text as tx
from corpusmill.operators.profile import content_words

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
TRACKED_WORDS = 10_000


def approx_length_quantiles(df: DataFrame, probs: list[float] | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate code-point length percentiles of non-null texts."""
    probs = probs or QUANTILES
    q = df.filter(F.col("text").isNotNull()).agg(
        F.percentile_approx(tx.char_length("text"), probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("value").cast("long").alias("value"))


def approx_distinct_texts(df: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct texts and distinct normalised keys."""
    base = df.filter(F.col("text").isNotNull())
    return base.agg(F.approx_count_distinct("text", rsd).cast("long").alias("n_distinct_texts"),
                    F.approx_count_distinct(tx.norm_key("text"), rsd).cast("long").alias("n_distinct_keys"))


def approx_top_words(df: DataFrame, top: int = 20, tracked: int = TRACKED_WORDS) -> DataFrame:
    """Approximate ``top`` most frequent content words with estimated counts."""
    words = content_words(df.filter(F.col("text").isNotNull())).select("word")
    best = words.agg(F.expr(f"approx_top_k(word, {int(top)}, {int(tracked)})").alias("best"))
    return best.select(F.explode("best").alias("b")).select(F.col("b.item").alias("word"), F.col("b.count").alias("n"))
