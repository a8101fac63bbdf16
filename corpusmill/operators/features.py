"""Text features: unigram and bigram terms, a frequency-ranked vocabulary,
and smoothed TF-IDF as Spark ML stages.

Terms come from a SQL expression (lower case, runs of two or more letters,
digits or underscores, plus adjacent pairs), so tokenising stays in the JVM.
The vocabulary is the top ``max_terms`` of a partially aggregated term count.
TF-IDF is ``CountVectorizerModel`` (sparse term counts) times
``ln((1 + N) / (1 + df)) + 1`` followed by L2 normalisation.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.session import stage_table

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}+"
MAX_TERMS = 15000
SELECTION_MAX_TERMS = 10000
CHARS_PER_PARTITION = 4_000_000

# Unigrams, then each adjacent pair joined by a space. The pairs zip the
# token array with itself shifted by one, so the tokeniser runs once per row.
TERMS_SQL = (
    "SELECT *, concat(__tok, transform(arrays_zip(slice(__tok, 1, greatest(size(__tok) - 1, 0)), "
    "slice(__tok, 2, greatest(size(__tok) - 1, 0))), p -> concat(p['0'], ' ', p['1']))) AS terms "
    "FROM (SELECT *, regexp_extract_all(lower(text), '" + TOKEN_PATTERN.replace("\\", "\\\\") + "', 0) AS __tok "
    "FROM __THIS__)"
)


def terms_stage() -> SQLTransformer:
    """Adds ``terms`` (unigrams then bigrams) from ``text``."""
    return SQLTransformer(statement=TERMS_SQL)


def with_terms(df: DataFrame) -> DataFrame:
    """``df`` with a ``terms`` column (kept as is when already present)."""
    if "terms" in df.columns:
        return df
    return terms_stage().transform(df).drop("__tok")


def explode_terms(df: DataFrame) -> DataFrame:
    """One row per term occurrence: row_id (when present) and term.

    ``explode_outer`` plus a null filter keeps Spark from inferring a
    ``size(terms) > 0`` filter below the projection, which would evaluate
    the tokeniser again for the filter."""
    keep = [c for c in ("row_id",) if c in df.columns]
    return df.select(*keep, F.explode_outer("terms").alias("term")).filter(F.col("term").isNotNull())


def vocabulary(train: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """The ``max_terms`` most frequent terms: term, n, rank (ties by term)."""
    counts = explode_terms(with_terms(train)).select("term").groupBy("term").agg(
        F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("term")).limit(max_terms)
    rows = top.collect()
    spark = train.sparkSession
    return spark.createDataFrame([(r["term"], r["n"], i + 1) for i, r in enumerate(rows)],
                                 "term string, n long, rank int")


def fit_tfidf(train: DataFrame, max_terms: int = MAX_TERMS, include_terms: bool = True
              ) -> tuple[PipelineModel, list[str], list[float]]:
    """Fit vocabulary and idf on ``train``; returns the feature pipeline
    (``text`` -> ``features``; ``terms`` -> ``features`` without the
    tokenising stage), the vocabulary and the idf weights."""
    return fit_and_weigh(train, max_terms, include_terms)[:3]


def fit_and_weigh(train: DataFrame, max_terms: int = MAX_TERMS, include_terms: bool = True
                  ) -> tuple[PipelineModel, list[str], list[float], DataFrame]:
    """``fit_tfidf``, and ``train`` with its ``features`` in place of the texts.

    Texts are taken apart twice, for the vocabulary and to count its terms.
    The counts are stored, so passes over the features read no text."""
    terms = [r["term"] for r in vocabulary(train, max_terms).orderBy("rank").collect()]
    if not terms:
        return feature_pipeline([], [], include_terms), [], [], train
    count, *weigh = feature_pipeline(terms, [1.0] * len(terms), False).stages
    counted = stage_table(count.transform(with_terms(train)).drop("text", "terms"), "term_counts")
    found = IDF(inputCol="__tf").fit(counted)
    idf = [math.log((1 + found.numDocs) / (1 + d)) + 1.0 for d in found.docFreq]
    features = feature_pipeline(terms, idf, include_terms)
    return features, terms, idf, PipelineModel(features.stages[-len(weigh):]).transform(counted)


def feature_pipeline(terms: list[str], idf: list[float], include_terms: bool = True) -> PipelineModel:
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="__tf") if terms else None
    stages = [terms_stage()] if include_terms else []
    if cv is not None:
        stages += [cv, ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="__tf", outputCol="__tfidf"),
                   Normalizer(p=2.0, inputCol="__tfidf", outputCol="features")]
    return PipelineModel(stages)


def tfidf_long(rows: DataFrame, terms: list[str], idf: list[float]) -> DataFrame:
    """(row_id, term, weight) of every vocabulary term in each row: term
    count times idf, divided by the row's Euclidean norm. The vocabulary side
    of the join is at most ``max_terms`` rows and is broadcast. Texts move to
    their partition once, before they are taken apart; counts and norms then
    need no further shuffle. Larger inputs get more partitions, not larger
    ones, since a task holds the terms of all its texts."""
    spark = rows.sparkSession
    size = F.length("text") if "text" in rows.columns else F.length(F.array_join("terms", " "))
    chars = rows.agg(F.sum(size)).first()[0] or 0
    parts = max(1, math.ceil(chars / CHARS_PER_PARTITION))
    vocab = spark.createDataFrame(list(zip(terms, idf)), "term string, idf double")
    placed = rows.select("row_id", *(c for c in ("text", "terms") if c in rows.columns)).repartition(parts, "row_id")
    occ = explode_terms(with_terms(placed).select("row_id", "terms"))
    tf = occ.join(F.broadcast(vocab), "term").groupBy("row_id", "term").agg(
        F.count(F.lit(1)).alias("tf"), F.first("idf").alias("idf"))
    raw = tf.select("row_id", "term", (F.col("tf") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("row_id")))
    return raw.select("row_id", "term", (F.col("w") / norm).alias("weight"))
