"""Cleaning: label normalisation, text cleaning, ordered deduplication and
length filters, composed into the conservative, balanced and aggressive
strategies.

"First" always means the smallest ``row_id``. Deduplication is a grouped
``min_by`` aggregate: partial aggregation keeps one candidate per key and
map task before the shuffle, so a text repeated in a third of all rows does
not land on one reducer in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions import text as tx
from corpusmill.operators.stats import moments, quartile_fences, value_histogram

STRATEGIES = ("conservative", "balanced", "aggressive")
MIN_LENGTH = 20


def normalize_labels(df: DataFrame, label_map: dict[str, str] | None = None) -> DataFrame:
    """Replace ``label`` by its canonical spelling."""
    return df.withColumn("label", tx.normalize_label("label", label_map))


def clean_texts(df: DataFrame) -> DataFrame:
    """Replace ``text`` by its cleaned form."""
    return df.withColumn("text", tx.clean_text("text"))


def first_per_key(df: DataFrame, key: Column, order_col: str = "row_id") -> DataFrame:
    """Keep, per value of the text ``key`` (nulls form one group), the row with the
    smallest ``order_col``, all columns unchanged."""
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(tx.content_hash(key).alias("__key"))
              .agg(F.min_by(packed, F.col(order_col)).alias("__row"))
              .select(*[F.col("__row")[c].alias(c) for c in cols]))


def dedup_exact(df: DataFrame) -> DataFrame:
    """First row per exact text, whatever its label."""
    return first_per_key(df, F.col("text"))


def dedup_normalized(df: DataFrame) -> DataFrame:
    """First row per case- and white-space-insensitive key, text unchanged."""
    return first_per_key(df, tx.norm_key("text"))


def dedup_punct_insensitive(df: DataFrame) -> DataFrame:
    """First row of texts that differ only in punctuation, case or white space."""
    return first_per_key(df, tx.punct_key("text"))


def length_fences(df: DataFrame, multiplier: float) -> tuple[float, float] | None:
    """Inclusive IQR fences of the text lengths of ``df`` (None without text).

    The fences are two numbers computed from a histogram of lengths; they
    come back to the driver and return to the plan as literals.
    """
    hist = value_histogram(df, tx.char_length("text"))
    row = quartile_fences(hist, multiplier=multiplier).first()
    if row is None or row["q1"] is None:
        return None
    return row["lower"], row["upper"]


def filter_iqr(df: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """Keep rows whose text length lies inside inclusive IQR fences computed
    on ``df`` itself; null text is dropped."""
    fences = length_fences(df, multiplier)
    if fences is None:
        return df.filter(F.lit(False))
    lower, upper = fences
    length = tx.char_length("text")
    return df.filter(F.col("text").isNotNull() & (length >= F.lit(lower)) & (length <= F.lit(upper)))


def zscore_filter(df: DataFrame, z: float = 3.0) -> DataFrame:
    """Drop rows whose length is more than ``z`` sample standard deviations
    from the mean; keep every non-null row when std is null or 0."""
    row = moments(value_histogram(df, tx.char_length("text"))).first()
    base = df.filter(F.col("text").isNotNull())
    if row is None or row["std"] is None or row["std"] == 0:
        return base
    return base.filter(F.abs(tx.char_length("text") - F.lit(row["mean"])) <= F.lit(z * row["std"]))


def null_empty_policy(df: DataFrame, drop_null: bool = True, drop_blank: bool = True) -> DataFrame:
    """Drop null texts (or fill them with '') and drop or keep blank texts."""
    out = df if drop_null else df.fillna({"text": ""})
    if drop_null:
        out = out.filter(F.col("text").isNotNull())
    if drop_blank:
        out = out.filter(~tx.is_blank("text"))
    return out


def check_strategy(strategy: str) -> str:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown cleaning strategy {strategy!r}; expected one of {', '.join(STRATEGIES)}")
    return strategy


def clean(df: DataFrame, strategy: str = "balanced", label_map: dict[str, str] | None = None,
          materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Apply a cleaning strategy.

    conservative: labels, text cleaning, first row per cleaned text.
    balanced: conservative, then a 3 x IQR length filter.
    aggressive: labels, text cleaning, exact and normalised dedup (one step), 1.5 x IQR
    filter, then a minimum length of 20 code points.

    The length filter needs fences of the deduplicated rows; ``materialize``
    (for example a write to the checkpoint folder and a read back) stores
    those rows once so that the fences and the filter do not recompute the
    deduplication.
    """
    check_strategy(strategy)
    keep = materialize or (lambda d: d)
    if strategy == "aggressive":
        # Before the cleaning, which makes no text null: a filter on cleaned texts would clean each of them twice.
        df = df.filter(F.col("text").isNotNull())
    out = clean_texts(normalize_labels(df, label_map))
    if strategy == "conservative":
        return dedup_exact(out)
    if strategy == "balanced":
        return filter_iqr(keep(dedup_exact(out)), 3.0)
    # Equal texts have equal keys, so the first row per key needs no exact dedup before it.
    out = keep(dedup_normalized(out))
    out = filter_iqr(out, 1.5)
    return out.filter(tx.char_length("text") >= MIN_LENGTH)
