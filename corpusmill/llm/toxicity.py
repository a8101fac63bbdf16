"""Severity of toxic language by cumulative-link ordinal regression.

One weight vector over sparse text features is shared by all severity
thresholds: P(severity > k) = sigmoid(weights . features - threshold_k).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.session import ship_package, stage_table

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7)
# At most this many labelled documents are used for a fit.
MAX_LABELLED = 8000
MAX_FEATURES = 3000
MIN_DOCS = 5
GRADES = 3
CACHE_SIZE = 500_000


def word_features(word: str) -> list[str]:
    """The word itself and its leading letters, for inflected forms."""
    return [word, *(word[:n] + "~" for n in STEMS if len(word) > n)]


@dataclass
class OrdinalModel:
    """Feature weights and increasing thresholds between severity grades."""

    vocabulary: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def __post_init__(self):
        self.known: dict[str, tuple[int, ...]] = {}

    def features(self, text: str | None) -> list[int]:
        """Numbers of the vocabulary features that occur in the text."""
        out: set[int] = set()
        for word in set(WORD.findall((text or "").lower())):
            found = self.known.get(word)
            if found is None:
                if len(self.known) >= CACHE_SIZE:
                    self.known.clear()
                found = self.known[word] = tuple(self.vocabulary[f] for f in word_features(word)
                                                 if f in self.vocabulary)
            out.update(found)
        return sorted(out)

    def exceed(self, rows: Iterable[list[int]]) -> np.ndarray:
        """P(severity > k) for every row and threshold."""
        score = np.array([self.weights[r].sum() for r in rows], float)
        return 1 / (1 + np.exp(self.thresholds[None, :] - score[:, None]))


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, n_features: int, steps: int = 600, rate: float = 0.05,
                penalty: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model with a ridge
    penalty, by gradient steps with adaptive sizes."""
    n, k = len(rows), int(grades.max())
    doc = np.repeat(np.arange(n), [len(r) for r in rows])
    col = np.concatenate([np.asarray(r, np.int64) for r in rows]) if n else np.empty(0, np.int64)
    # Thresholds are a first value and positive gaps, which keeps them ordered.
    x = np.zeros(n_features + k)
    x[n_features] = 2.0
    first, second = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, steps + 1):
        w, raw = x[:n_features], x[n_features:]
        gaps = np.concatenate((raw[:1], np.exp(raw[1:])))
        cut = np.cumsum(gaps)
        score = np.bincount(doc, w[col], n)
        tail = np.column_stack([np.ones(n), 1 / (1 + np.exp(cut[None, :] - score[:, None])), np.zeros(n)])
        here = np.arange(n)
        p = np.maximum(tail[here, grades] - tail[here, grades + 1], 1e-9)
        slope = tail * (1 - tail)
        d_score = (slope[here, grades] - slope[here, grades + 1]) / p
        d_cut = np.zeros(k)
        for j in range(k):
            d_cut[j] = -(slope[grades == j + 1, j + 1] / p[grades == j + 1]).sum() \
                + (slope[grades == j, j + 1] / p[grades == j]).sum()
        d_gaps = np.cumsum(d_cut[::-1])[::-1] * np.concatenate(([1.0], gaps[1:]))
        grad = np.concatenate((-np.bincount(col, d_score[doc], n_features) / n + penalty * w, -d_gaps / n))
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad ** 2
        x = x - rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    return x[:n_features], np.cumsum(np.concatenate((x[n_features:n_features + 1], np.exp(x[n_features + 1:]))))


def _feature_counts(sample: DataFrame) -> DataFrame:
    """Labelled documents and toxic documents per feature."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            total, toxic = Counter(), Counter()
            for text, label in zip(frame["text"], frame["toxic"]):
                found = {f for w in set(WORD.findall((text or "").lower())) for f in word_features(w)}
                total.update(found)
                if label:
                    toxic.update(found)
            yield pd.DataFrame({"feature": list(total), "docs": list(total.values()),
                                "toxic": [toxic[f] for f in total]})

    counts = sample.mapInPandas(run, "feature string, docs long, toxic long")
    return counts.groupBy("feature").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> OrdinalModel | None:
    """Fit the model on labelled documents (``labels``: ``doc_id, toxic`` 0/1).

    At most ``max_labelled`` documents are used, chosen by a hash of the id.
    Toxic documents are graded 1 to ``GRADES`` by how many distinct strong
    features they hold, as the labels themselves only say yes or no. Labels
    that are null or name no document are left out; without both kinds of
    label there is no model and the result is None.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.select("doc_id", "toxic").where("toxic is not null and doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = stage_table(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"),
                         "toxicity_sample")
    n, n_toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n):
        return None
    share = n_toxic / n
    # Strength of a feature: squared surprise of its toxic documents.
    surprise = F.pow(F.col("toxic") - F.col("docs") * share, F.lit(2)) / (F.col("docs") * share * (1 - share))
    best = (_feature_counts(sample).where(F.col("docs") >= MIN_DOCS).withColumn("surprise", surprise)
            .orderBy(F.desc("surprise"), "feature").limit(MAX_FEATURES).collect())
    model = OrdinalModel({r["feature"]: i for i, r in enumerate(best)}, np.zeros(len(best)), np.zeros(GRADES))
    strong = {i for i, r in enumerate(best) if r["toxic"] >= 0.8 * r["docs"] and "~" not in r["feature"]}

    @F.pandas_udf("array<int>")
    def numbered(texts: pd.Series) -> pd.Series:
        return pd.Series([model.features(t) for t in texts], dtype=object)

    data = sample.select("toxic", numbered("text").alias("found")).toPandas()
    rows = [list(r) for r in data["found"]]
    hits = np.array([len(strong.intersection(r)) for r in rows])
    toxic = data["toxic"].to_numpy() > 0
    cuts = np.quantile(hits[toxic], [i / GRADES for i in range(1, GRADES)])
    grades = np.where(toxic, 1 + np.searchsorted(cuts, hits, side="left"), 0)
    _, grades = np.unique(grades, return_inverse=True)
    model.weights, model.thresholds = fit_ordinal(rows, grades, len(best))
    model.known = {}
    return model


def add_toxicity(docs: DataFrame, model: OrdinalModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``severity`` (expected grade, 0 = clean), ``p_toxic`` and
    ``toxic`` (``p_toxic`` of at least one half).

    Whole texts are scored. Null and empty texts have no features and get the
    model's base severity; without a model every severity is 0.
    """
    if model is None:
        return docs.withColumns({"severity": F.lit(0.0), "p_toxic": F.lit(0.0), "toxic": F.lit(False)})
    ship_package(docs.sparkSession)

    @F.pandas_udf("struct<severity:double,p_toxic:double>")
    def score(texts: pd.Series) -> pd.DataFrame:
        exceed = model.exceed([model.features(t) for t in texts])
        return pd.DataFrame({"severity": exceed.sum(axis=1), "p_toxic": exceed[:, 0]})

    return (docs.withColumn("__s", score(F.col(text_col)))
            .withColumns({"severity": F.col("__s.severity"), "p_toxic": F.col("__s.p_toxic"),
                          "toxic": F.col("__s.p_toxic") >= 0.5}).drop("__s"))
