"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages with one label. Every passage is encoded; a
gated attention network, learned from document labels alone, weighs the
passages; the weighted sum of their encodings is scored.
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

PASSAGE_CHARS = 600
# At most this many labelled documents are used for a fit.
MAX_LABELLED = 6000
HIDDEN = 12
THRESHOLD = 0.3
# Characters counted one by one; all others fall into broad classes.
SINGLE = " \n.,;:!?|#$%&*@=<>/\\_-'\"()[]{}"
UPPER, LOWER, DIGIT, WIDE_LETTER, OTHER = range(len(SINGLE), len(SINGLE) + 5)
N_CLASSES = len(SINGLE) + 5
N_FEATURES = N_CLASSES + 5


def _class_table() -> np.ndarray:
    table = np.where(letter_table(), WIDE_LETTER, OTHER).astype(np.uint8)
    table[65:91], table[97:123], table[48:58] = UPPER, LOWER, DIGIT
    table[0xC0:0xDF] = UPPER
    for i, c in enumerate(SINGLE):
        table[ord(c)] = i
    return table


_TABLE: list[np.ndarray] = []


def passages(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Passage features of consecutive texts, and the number of passages each
    text has (one at least). Passages are windows of ``PASSAGE_CHARS``."""
    if not _TABLE:
        _TABLE.append(_class_table())
    for codes, offsets in text_blocks(texts):
        size = np.diff(offsets)
        per_text = np.maximum(1, -(-(size - 1) // PASSAGE_CHARS))
        first = np.cumsum(per_text) - per_text
        within = np.arange(len(codes)) - np.repeat(offsets[:-1], size)
        own = np.repeat(first, size) + np.minimum(within // PASSAGE_CHARS, np.repeat(per_text, size) - 1)
        n = int(per_text.sum())
        kind = _TABLE[0][codes]
        counts = np.bincount(own * N_CLASSES + kind, minlength=n * N_CLASSES).reshape(n, N_CLASSES).astype(float)
        chars = counts.sum(axis=1)
        # Words are runs without spaces or line feeds; equal words have equal sums.
        inside = kind > 1
        start = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        end = np.flatnonzero(inside & ~np.concatenate((inside[1:], [False]))) + 1
        place = (np.arange(len(codes), dtype=np.uint64) - np.repeat(
            np.concatenate(([0], start)), np.diff(np.concatenate(([0], start, [len(codes)])))).astype(np.uint64))
        mixed = (codes + np.uint64(77)) * (place * np.uint64(2) + np.uint64(0x9E3779B97F4A7C15)) * inside
        mixed ^= mixed >> np.uint64(29)
        words = np.bincount(own[start], minlength=n)
        long = np.bincount(own[start], (end - start) > 12, n)
        if len(start):
            value = np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), start)
            again = np.concatenate(([False], (value[1:] == value[:-1]) & (own[start][1:] == own[start][:-1])))
            key = np.sort((own[start].astype(np.uint64) << np.uint64(32)) | (value >> np.uint64(32)))
            different = np.bincount((key[np.concatenate(([True], key[1:] != key[:-1]))] >> np.uint64(32)).astype(int),
                                    minlength=n)
            repeated = np.bincount(own[start], again, n)
        else:
            different = repeated = np.zeros(n)
        some = np.maximum(words, 1)
        rest = np.column_stack([different / some, repeated / some, long / some, words / np.maximum(chars, 1) * 5,
                                np.log1p(chars) / 8])
        yield np.column_stack([np.sqrt(counts / chars[:, None]), rest]), per_text


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the scorer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of a good document for every text."""
        parts = [forward(self.weights, (x - self.mean) / self.scale, bags)["p"] for x, bags in passages(texts)]
        return np.concatenate(parts) if parts else np.empty(0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def forward(w: dict[str, np.ndarray], x: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
    """All intermediate values for passages ``x``, ``bags[i]`` of them in bag i."""
    bag = np.repeat(np.arange(len(bags)), bags)
    head = np.cumsum(bags) - bags
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, g = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
    e = (t * g) @ w["attend"]
    e = np.exp(e - np.maximum.reduceat(e, head)[bag])
    a = e / np.add.reduceat(e, head)[bag]
    z = np.add.reduceat(a[:, None] * h, head, axis=0)
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "bag": bag, "head": head, "p": _sigmoid(z @ w["out"] + w["out_bias"])}


def gradients(w: dict[str, np.ndarray], x: np.ndarray, bags: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss over bags."""
    f = forward(w, x, bags)
    h, t, g, a, bag = f["h"], f["t"], f["g"], f["a"], f["bag"]
    d = (f["p"] - y) / len(y)
    dz = (d[:, None] * w["out"])[bag]
    pull = (dz * h).sum(axis=1)
    de = a * (pull - np.add.reduceat(a * pull, f["head"])[bag])
    dt = de[:, None] * w["attend"] * g * (1 - t ** 2)
    dg = de[:, None] * w["attend"] * t * g * (1 - g)
    dh = (a[:, None] * dz + dt @ w["content"].T + dg @ w["gate"].T) * (1 - h ** 2)
    return {"encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "content": h.T @ dt, "gate": h.T @ dg,
            "attend": (t * g).T @ de, "out": f["z"].T @ d, "out_bias": d.sum(keepdims=True)}


def fit_attention(x: np.ndarray, bags: np.ndarray, y: np.ndarray, steps: int = 500, rate: float = 0.02,
                  penalty: float = 1e-4) -> AttentionModel:
    """Fit by gradient steps with adaptive sizes, always over all bags."""
    rng = np.random.default_rng(11)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / scale
    shapes = {"encode": (x.shape[1], HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, HIDDEN),
              "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
    w = {k: rng.normal(size=s) / np.sqrt(s[0]) * (not k.endswith("bias")) for k, s in shapes.items()}
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for t in range(1, steps + 1):
        for k, grad in gradients(w, x, bags, y).items():
            grad = grad + penalty * w[k]
            first[k] = 0.9 * first[k] + 0.1 * grad
            second[k] = 0.999 * second[k] + 0.001 * grad ** 2
            w[k] = w[k] - rate * (first[k] / (1 - 0.9 ** t)) / (np.sqrt(second[k] / (1 - 0.999 ** t)) + 1e-8)
    return AttentionModel(mean, scale, w)


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> AttentionModel | None:
    """Fit on labelled documents (``labels``: ``doc_id, quality`` 0/1), at most
    ``max_labelled`` of them, chosen by a hash of the id. Null labels and
    labels without a document are left out; without both kinds of label there
    is no model and the result is None."""
    ship_package(docs.sparkSession)
    chosen = (labels.select("doc_id", "quality").where("quality is not null and doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = 0
            for x, bags in passages(frame["text"].tolist()):
                cuts = np.cumsum(bags)[:-1]
                yield pd.DataFrame({"quality": frame["quality"].to_numpy()[at:at + len(bags)],
                                    "x": [part.astype(np.float32).ravel() for part in np.split(x, cuts)]})
                at += len(bags)

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
            .mapInPandas(encode, "quality int, x array<float>").toPandas())
    if rows["quality"].nunique() < 2:
        return None
    bags = np.array([len(x) // N_FEATURES for x in rows["x"]])
    return fit_attention(np.concatenate(rows["x"].tolist()).reshape(-1, N_FEATURES).astype(float), bags,
                         rows["quality"].to_numpy(float))


def add_quality(docs: DataFrame, model: AttentionModel | None, text_col: str = "text",
                threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` plus ``score`` (0 to 1, higher for better documents) and
    ``predicted`` (1 from ``threshold`` on). Whole texts are scored; null texts
    count as empty, which is one passage without characters. Without a model
    every score is one half."""
    if model is None:
        score = F.lit(0.5)
    else:
        ship_package(docs.sparkSession)

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(model.score(texts.tolist()), dtype="float64")

        score = scored(F.col(text_col))
    return docs.withColumn("score", score).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
