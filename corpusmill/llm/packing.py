"""Token sequences of bounded size: tokenising whole texts and packing the
pieces by vector best-fit."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpusmill.session import ship_package, stage_table

# Texts made of these characters split into words by three simple rules:
# letter runs, single digits, runs of other characters. Apostrophes
# (contractions), the vocabulary's marker strings and all other characters
# are left to the tokenizer's own rules.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
UNUSUAL = re.compile(rf"[^\t\n\r\x20-\x26\x28-\x7e{LETTERS}]|<\|")
PIECE = re.compile(rf"[{LETTERS}]+|[0-9]|[^\s{LETTERS}0-9]+")
CACHE_SIZE = 1_000_000
# Token ids leave a Python worker in frames of about this size.
FRAME_BYTES = 1 << 20


class WordTokenizer:
    """Token ids of a lower-casing BPE vocabulary with word-end marks, as
    little-endian unsigned 32-bit integers.

    Such a vocabulary never merges across words, so each distinct word is
    tokenised once and kept in a bounded cache.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        vocab = self.full.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        ids = np.array(self.full.encode(" ".join(pieces), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(pieces):
            raise ValueError("the vocabulary does not mark the end of every word")
        start = 0
        for piece, end in zip(pieces, ends.tolist()):
            self.known[piece] = ids[start:end].tobytes()
            start = end

    def _usual(self, text: str) -> bytes:
        pieces = PIECE.findall(text.lower())
        known = self.known
        if new := [p for p in dict.fromkeys(pieces) if p not in known]:
            if len(known) + len(new) > CACHE_SIZE:
                known.clear()
                new = list(dict.fromkeys(pieces))
            self._learn(new)
        return b"".join(map(known.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        if not UNUSUAL.search(text):
            return self._usual(text)
        out, run = [], []
        for chunk in re.split("[ \t\n\r]+", text):
            if UNUSUAL.search(chunk):
                out.append(self._usual(" ".join(run)))
                run = []
                out.append(np.array(self.full.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes())
            else:
                run.append(chunk)
        return b"".join(out) + self._usual(" ".join(run))


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once per Python worker."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]


def tokenize(docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int, id_col: str = "doc_id",
             text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Pieces of at most ``max_tokens`` tokens: ``id_col, piece, start, length,
    ids_crc32`` and, with ``keep_ids``, the token ids themselves.

    A document is its text's ids and then ``end_id``; a null text counts as
    empty and gives one piece of one token. Only documents longer than
    ``max_tokens`` are cut. Repeated rows and null ids stay as they are.
    ``tokenizer_file`` must exist on every executor.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()
    kind = dict(docs.dtypes)[id_col]
    fields = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long"
    columns = [id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_tokenizer(tokenizer_file).encode
        for frame in frames:
            rows, held = [], 0
            for key, text in zip(frame.iloc[:, 0], frame.iloc[:, 1]):
                if keep_ids and held >= FRAME_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
                ids = encode(text or "") + end
                held += len(ids)
                for n, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    rows.append((key, n, at // 4, len(part) // 4, zlib.crc32(part),
                                 *([np.frombuffer(part, "<u4").astype("int32")] if keep_ids else [])))
            yield pd.DataFrame(rows, columns=columns)

    return docs.select(F.col(id_col), F.col(text_col)).mapInPandas(run, fields + ", ids array<int>" * keep_ids)


def best_fit(items: np.ndarray, capacity: np.ndarray, weights: np.ndarray,
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin number and start of every item (row of demands, one column per
    resource, the first being length), longest first.

    Among the open bins that can take the item under every capacity, the
    ``norm`` rule takes the one whose weighted residual after placing is
    shortest; ``dot`` the one with the largest weighted product of demand and
    residual. Ties go to the oldest bin.
    """
    items = items / capacity
    order = np.argsort(-items[:, 0], kind="stable")
    smallest = np.minimum.accumulate(items[order][::-1], axis=0)[::-1]
    bins, starts = np.empty(len(items), np.int64), np.empty(len(items), np.float64)
    room = np.empty((len(items), items.shape[1]))
    number = np.empty(len(items), np.int64)
    n_open = made = 0
    slack = 1e-12
    for at, i in enumerate(order):
        if at % 256 == 0:
            # Bins too full for every item left are closed.
            keep = np.flatnonzero((room[:n_open] + slack >= smallest[at]).all(axis=1))
            room[:len(keep)], number[:len(keep)] = room[keep], number[keep]
            n_open = len(keep)
        left = room[:n_open] - items[i]
        fits = np.flatnonzero((left >= -slack).all(axis=1))
        if len(fits):
            score = (left[fits] ** 2) @ weights if rule == "norm" else -(room[fits] @ (weights * items[i]))
            b = fits[np.argmin(score)]
        else:
            b = n_open
            room[b], number[b] = 1.0, made
            n_open += 1
            made += 1
        bins[i], starts[i] = number[b], 1.0 - room[b, 0]
        room[b] -= items[i]
    return bins, np.rint(starts * capacity[0]).astype(np.int64)


def pack(pieces: DataFrame, max_tokens: int, max_pieces: int, max_attention: float,
         weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "norm",
         group_size: int = 20_000) -> DataFrame:
    """``pieces`` (with a ``length`` column) plus ``sequence_id`` and ``offset``.

    Every sequence holds at most ``max_tokens`` tokens, ``max_pieces`` pieces
    and an attention cost (sum of squared lengths) of ``max_attention``.
    Pieces are dealt in turn into groups of about ``group_size``, packed
    independently; each group leaves at most a few sequences part empty.
    Repeated rows are packed one by one; null lengths are not allowed.
    """
    ship_package(pieces.sparkSession)
    narrow = stage_table(pieces, "pack_pieces")
    groups = max(1, -(-narrow.count() // group_size))
    dealt = narrow.withColumn("pack_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    capacity = np.array([max_tokens, max_pieces, max_attention], float)

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        length = frame["length"].to_numpy(float)
        demands = np.column_stack([length, np.ones_like(length), length ** 2])
        if (demands > capacity).any():
            raise ValueError("a piece is larger than a sequence may be")
        bins, starts = best_fit(demands, capacity, np.array(weights), rule)
        out = frame.drop(columns="pack_group")
        return out.assign(sequence_id=frame["pack_group"].to_numpy() + bins * groups, offset=starts)

    fields = ", ".join(f"`{n}` {t}" for n, t in narrow.dtypes)
    return dealt.groupBy("pack_group").applyInPandas(run, f"{fields}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, its token ``ids`` in order and
    the ``starts`` of its pieces. Needs the pieces' ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.flatten("p.ids").alias("ids"), F.col("p.offset").alias("starts"))
