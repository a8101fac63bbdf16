"""Cleaning jobs over the ``corpus`` table; the strategy jobs write the
cleaned table (keeping ``row_id``) and return it read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions import text as tx
from corpusmill.operators import audit
from corpusmill.operators import clean as ops
from corpusmill.operators import quality
from corpusmill.session import scratch_dir
from corpusmill.sources.tables import read_table

CORPUS_COLUMNS = ["row_id", "text", "label", "source", "collected_at"]


def _corpus(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus")


def stage(spark: SparkSession, name: str):
    """A ``materialize`` callback that writes a DataFrame below the
    checkpoint folder and reads it back, cutting the lineage."""
    def write_and_read(df: DataFrame) -> DataFrame:
        path = os.path.join(scratch_dir(spark, name), "table")
        df.write.parquet(path)
        return spark.read.parquet(path)
    return write_and_read


def cleaned_corpus(spark: SparkSession, corpus: DataFrame, strategy: str = "balanced",
                   output: str | None = None) -> DataFrame:
    """Clean ``corpus`` with ``strategy`` and write it to ``output`` (a new
    folder below the checkpoint root by default); returns the written table."""
    ops.check_strategy(strategy)
    cleaned = ops.clean(corpus, strategy, materialize=stage(spark, "dedup"))
    path = output or os.path.join(scratch_dir(spark, f"cleaned_{strategy}"), "table")
    cleaned.select(*corpus.columns).write.parquet(path)
    return spark.read.parquet(path)


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Raw and canonical label per row."""
    c = _corpus(spark, root)
    return c.select("row_id", F.col("label").alias("raw_label"), tx.normalize_label("label").alias("label"))


def decode_entities(spark: SparkSession, root: str) -> DataFrame:
    """Texts with HTML entities decoded in one pass."""
    return _corpus(spark, root).select("row_id", tx.decode_entities("text").alias("text"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Texts with entities decoded, tags and control characters removed,
    white space collapsed and trimmed."""
    return _corpus(spark, root).select("row_id", tx.clean_text("text").alias("text"))


def dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    """First row of every exact text."""
    return ops.dedup_exact(_corpus(spark, root))


def dedup_punct_insensitive(spark: SparkSession, root: str) -> DataFrame:
    """First row of texts equal but for punctuation, case and white space."""
    return ops.dedup_punct_insensitive(_corpus(spark, root))


def dedup_normalized(spark: SparkSession, root: str) -> DataFrame:
    """First row of every normalised text, its own text kept."""
    return ops.dedup_normalized(_corpus(spark, root))


def filter_iqr(spark: SparkSession, root: str) -> DataFrame:
    """Rows inside the inclusive 1.5 x IQR length fences."""
    return ops.filter_iqr(_corpus(spark, root), 1.5)


def zscore_filter(spark: SparkSession, root: str) -> DataFrame:
    """Rows within three standard deviations of the mean length."""
    return ops.zscore_filter(_corpus(spark, root))


def null_empty_policy(spark: SparkSession, root: str) -> DataFrame:
    """Rows with non-null, non-blank text."""
    return ops.null_empty_policy(_corpus(spark, root))


def clean_conservative(spark: SparkSession, root: str) -> DataFrame:
    """Conservative cleaning, written as the cleaned table."""
    return cleaned_corpus(spark, _corpus(spark, root), "conservative")


def clean_balanced(spark: SparkSession, root: str) -> DataFrame:
    """Default (balanced) cleaning, written as the cleaned table."""
    return cleaned_corpus(spark, _corpus(spark, root), "balanced")


def clean_aggressive(spark: SparkSession, root: str) -> DataFrame:
    """Aggressive cleaning, written as the cleaned table."""
    return cleaned_corpus(spark, _corpus(spark, root), "aggressive")


def cleaning_trace(spark: SparkSession, root: str) -> DataFrame:
    """What aggressive cleaning does to every corpus row, and why."""
    return audit.cleaning_trace(_corpus(spark, root))


def conflicting_labels(spark: SparkSession, root: str) -> DataFrame:
    """Texts that carry contradictory labels in different rows."""
    return audit.conflicting_labels(_corpus(spark, root))


def length_histogram_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Raw and aggressively cleaned text lengths in shared bins."""
    from corpusmill.operators.profile import raw_and_cleaned_lengths
    corpus = _corpus(spark, root)
    return raw_and_cleaned_lengths(corpus, cleaned_corpus(spark, corpus, "aggressive"))


def cleaning_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Eight quality metrics of the raw corpus and its aggressive cleaning."""
    corpus = _corpus(spark, root)
    return quality.cleaning_comparison(corpus, cleaned_corpus(spark, corpus, "aggressive"))


# Reference SQL (DuckDB dialect) for the deterministic row filters; the tests
# run it over the same parquet tables and compare row sets.
NORMALIZE_LABELS_SQL = """
with m(k, v) as (values ('positive', 'pos'), ('1', 'pos'), ('true', 'pos'),
                        ('negative', 'neg'), ('0', 'neg'), ('false', 'neg'))
select row_id, label as raw_label, coalesce(m.v, label) as label
from corpus left join m on lower(corpus.label) = m.k
"""

DEDUP_EXACT_SQL = """
select row_id, text, label, source, collected_at from corpus
qualify row_number() over (partition by text order by row_id) = 1
"""

DEDUP_NORMALIZED_SQL = r"""
select row_id, text, label, source, collected_at from corpus
qualify row_number() over (
  partition by trim(regexp_replace(lower(text),
    '[\x{9}-\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+',
    ' ', 'g'), ' ')
  order by row_id) = 1
"""

FILTER_IQR_SQL = """
with q as (select quantile_cont(length(text), 0.25) as q1, quantile_cont(length(text), 0.75) as q3
           from corpus where text is not null)
select row_id, text, label, source, collected_at from corpus, q
where text is not null and length(text) between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1)
"""

ZSCORE_FILTER_SQL = """
with s as (select avg(length(text)) as m, stddev_samp(length(text)) as sd from corpus where text is not null)
select row_id, text, label, source, collected_at from corpus, s
where text is not null and (sd is null or sd = 0 or abs(length(text) - m) <= 3 * sd)
"""

NULL_EMPTY_POLICY_SQL = """
select row_id, text, label, source, collected_at from corpus
where text is not null and length(trim(text, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)
  ||chr(30)||chr(31)||' '||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)
  ||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)
  ||chr(8239)||chr(8287)||chr(12288))) > 0
"""
