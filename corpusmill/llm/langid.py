"""Language spans of mixed-language texts.

Letter trigrams score every word under every language whose script fits; a
Viterbi pass with a penalty for switching turns word scores into spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.codepoints import letter_table, text_blocks
from corpusmill.session import ship_package

# First code point of consecutive ranges and the script of each; letters in
# ranges of script 0 count as Latin.
SCRIPTS = [(0x0000, 0), (0x0370, 1), (0x0400, 2), (0x0530, 3), (0x0590, 4), (0x0600, 5), (0x0780, 6), (0x0900, 7),
           (0x0980, 8), (0x0E00, 9), (0x0E80, 10), (0x10A0, 11), (0x1100, 12), (0x1200, 13), (0x1E00, 0), (0x1F00, 1),
           (0x2000, 0), (0x3040, 14), (0x3100, 15), (0xAC00, 12), (0xD7B0, 0), (0xF900, 15), (0xFB00, 0), (0x20000, 15)]
SCRIPT_STARTS = np.array([s for s, _ in SCRIPTS])
SCRIPT_IDS = np.array([i for _, i in SCRIPTS])
N_SCRIPTS = 16
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
# About this many documents of each language are used for a fit.
MAX_PER_LANGUAGE = 1500
SAMPLE_SEED = 17
# A language uses a script that holds this share of its letters.
MIN_SCRIPT_SHARE = 0.01
UNKNOWN = "und"


@dataclass
class Words:
    """Words of a block of texts: letter ranges, trigram buckets, scripts."""

    starts: np.ndarray
    ends: np.ndarray
    first_letter: np.ndarray
    buckets: np.ndarray
    scripts: np.ndarray
    text: np.ndarray


def _lower(codes: np.ndarray) -> np.ndarray:
    """Lower case of Latin, Greek and Cyrillic capitals by code-point distance."""
    up = ((codes >= 65) & (codes <= 90)) | ((codes >= 0xC0) & (codes <= 0xDE) & (codes != 0xD7)) \
        | ((codes >= 0x391) & (codes <= 0x3A9)) | ((codes >= 0x410) & (codes <= 0x42F))
    return codes + 32 * up.astype(np.uint32)


def split_words(codes: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters and, for each letter, the bucket of the trigram around it."""
    letter = letter_table()[codes]
    low = np.where(letter, _lower(codes), 0).astype(np.uint32)
    before = np.concatenate(([0], low[:-1])).astype(np.uint32)
    after = np.concatenate((low[1:], [0])).astype(np.uint32)
    at = np.flatnonzero(letter)
    mixed = (before[at] * np.uint32(0x9E3779B1) + low[at]) * np.uint32(0x85EBCA77) + after[at]
    mixed ^= mixed >> np.uint32(15)
    buckets = (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    edge = np.diff(np.concatenate(([False], letter, [False])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    scripts = SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, codes[starts], side="right") - 1]
    return Words(starts, ends, np.searchsorted(at, starts), buckets, scripts,
                 np.searchsorted(offsets, starts, side="right") - 1)


@dataclass
class LanguageModel:
    """Log shares of trigram buckets per language, and each language's scripts."""

    languages: list[str]
    log_share: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of every word under every language. A language that does not
        use the word's script is ruled out, unless no language uses it."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.log_share[words.buckets], words.first_letter, axis=0)
        allowed = self.scripts | ~self.scripts.any(axis=1, keepdims=True)
        return scores - np.float32(1e4) * ~allowed[words.scripts]

    def label(self, texts: Sequence[str | None], penalty: float = SWITCH_PENALTY) -> Iterator[dict]:
        """Per text its main language, that language's share of the letters,
        and all spans ``start, end, lang`` in code points."""
        for codes, offsets in text_blocks(texts):
            words = split_words(codes, offsets)
            labels = viterbi(self.word_scores(words), np.bincount(words.text, minlength=len(offsets) - 1), penalty)
            n_texts, k = len(offsets) - 1, len(self.languages)
            size = words.ends - words.starts
            letters = np.bincount(words.text * k + labels, size, n_texts * k).reshape(n_texts, k)
            total, main = letters.sum(axis=1), letters.argmax(axis=1)
            new = np.ones(len(labels), bool)
            new[1:] = (labels[1:] != labels[:-1]) | (words.text[1:] != words.text[:-1])
            head = np.flatnonzero(new)
            tail = np.append(head[1:], len(labels))[:len(head)] - 1
            own = words.text[head]
            begin, end = (words.starts[head] - offsets[own]).tolist(), (words.ends[tail] - offsets[own]).tolist()
            names = labels[head].tolist()
            cut = np.searchsorted(own, np.arange(n_texts + 1)).tolist() if len(own) else [0] * (n_texts + 1)
            for i in range(n_texts):
                if total[i] == 0:
                    yield {"lang": UNKNOWN, "score": 0.0, "spans": []}
                else:
                    yield {"lang": self.languages[main[i]], "score": float(letters[i, main[i]] / total[i]),
                           "spans": [{"start": begin[j], "end": end[j], "lang": self.languages[names[j]]}
                                     for j in range(cut[i], cut[i + 1])]}


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every word. Rows of ``scores`` hold the words of one text
    after another, ``lengths`` how many each has; changing the label between
    neighbours costs ``penalty``. All texts advance together, longest first."""
    labels = np.zeros(len(scores), np.int64)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    if not len(order):
        return labels
    size = lengths[order]
    first = (np.cumsum(lengths) - lengths)[order]
    # Texts that still have a word at each step.
    alive = len(size) - np.searchsorted(size[::-1], np.arange(size[0]), side="right")
    stays = np.ones(scores.shape, bool)
    source = np.zeros(len(scores), np.int64)
    best = scores[first].astype(np.float64)
    final = np.empty(len(size), np.int64)
    for t in range(1, size[0]):
        n = alive[t]
        if n < alive[t - 1]:
            final[n:alive[t - 1]] = best[n:alive[t - 1]].argmax(axis=1)
        now = best[:n]
        top = now.argmax(axis=1)
        switch = (now[np.arange(n), top] - penalty)[:, None]
        at = first[:n] + t
        stays[at], source[at] = now >= switch, top
        best[:n] = np.maximum(now, switch) + scores[at]
    final[:alive[-1]] = best[:alive[-1]].argmax(axis=1)
    for t in range(size[0] - 1, -1, -1):
        at = first[:alive[t]] + t
        here = final[:alive[t]]
        labels[at] = here
        final[:alive[t]] = np.where(stays[at, here], here, source[at])
    return labels


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    max_per_language: int = MAX_PER_LANGUAGE) -> LanguageModel | None:
    """Count letter trigrams per language over a random sample of about
    ``max_per_language`` documents of each. Null texts and languages are left
    out; without any row there is no model and the result is None."""
    ship_package(docs.sparkSession)
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = known.groupBy("lang").count().collect()
    sample = known.sampleBy("lang", {r["lang"]: min(1.0, max_per_language / r["count"]) for r in sizes}, SAMPLE_SEED)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, part in frame.groupby("lang"):
                for codes, offsets in text_blocks(part["text"].tolist()):
                    words = split_words(codes, offsets)
                    # Scripts are counted in buckets after the trigrams'.
                    n = np.bincount(words.buckets, minlength=BUCKETS + N_SCRIPTS)
                    n[BUCKETS:] += np.bincount(words.scripts, words.ends - words.starts, N_SCRIPTS).astype(np.int64)
                    used = np.flatnonzero(n)
                    yield pd.DataFrame({"lang": lang, "bucket": used, "n": n[used]})

    counts = (sample.mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    names = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + N_SCRIPTS, len(names)))
    table[counts["bucket"], [names.index(x) for x in counts["lang"]]] = counts["n"]
    grams, scripts = table[:BUCKETS] + 0.05, table[BUCKETS:]
    return LanguageModel(names, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         scripts >= MIN_SCRIPT_SHARE * scripts.sum(axis=0))


def add_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` (its share of the letters) and
    ``lang_spans``. Whole texts are read. Null texts and texts without letters
    get ``und``, 0 and no spans; without a model every text does."""
    kind = "struct<lang:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>"
    if model is None:
        found = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.array().alias("spans")).cast(kind)
    else:
        ship_package(docs.sparkSession)

        @F.pandas_udf(kind)
        def label(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(list(model.label(texts.tolist())), columns=["lang", "score", "spans"])

        found = label(F.col(text_col))
    return docs.withColumn("__l", found).withColumns({
        "lang_pred": F.col("__l.lang"), "score": F.col("__l.score"), "lang_spans": F.col("__l.spans")}).drop("__l")
