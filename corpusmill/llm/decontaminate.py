"""Benchmark passages inside documents, found by greedy string tiling.

A tile is a run of words that a document and a benchmark item share. Tiles
are marked longest first and never overlap, so a passage whose sentences
were reordered is still covered almost whole.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.session import ship_package

WORD = re.compile(r"\w+")
MIN_TILE = 5
MIN_COVERAGE = 0.8
# Benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 16_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
LEAKS_TYPE = "array<struct<item_id:long,coverage:double,tiles:int,longest:int>>"

_POWERS: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 12) * 2, base, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def window_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash (modulo 2**64) of every run of ``width`` ids."""
    if len(ids) < width:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(ids) + 1, np.uint64)
    np.cumsum((ids + 2).astype(np.uint64) * _powers(BASE, len(ids)), dtype=np.uint64, out=sums[1:])
    return (sums[width:] - sums[:-width]) * _powers(INVERSE, len(ids) - width + 1)


def _free_windows(free: np.ndarray, width: int) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(free)))
    return np.flatnonzero(sums[width:] - sums[:-width] == width)


def greedy_tiles(doc: np.ndarray, item: np.ndarray, min_tile: int) -> list[tuple[int, int, int]]:
    """Tiles ``(doc start, item start, length)`` of at least ``min_tile`` words.

    Searches runs of decreasing width; at each width the matches are extended
    and the longest is marked first. What an earlier tile left of a match is
    found again at the same or a smaller width.
    """
    free_doc, free_item = doc >= 0, np.ones(len(item), bool)
    tiles: list[tuple[int, int, int]] = []
    width = len(item)
    while width >= min_tile:
        at_doc, at_item = _free_windows(free_doc, width), _free_windows(free_item, width)
        doc_hash, item_hash = window_hashes(doc, width)[at_doc], window_hashes(item, width)[at_item]
        wanted = defaultdict(list)
        for j, h in zip(at_item.tolist(), item_hash.tolist()):
            wanted[h].append(j)
        hits = np.flatnonzero(np.isin(doc_hash, item_hash))
        found, ends = [], set()
        for i, h in zip(at_doc[hits].tolist(), doc_hash[hits].tolist()):
            for j in wanted[h]:
                if (i - 1, j - 1, 0) in ends:
                    ends.add((i, j, 0))
                    continue
                n = 0
                while i + n < len(doc) and j + n < len(item) and free_doc[i + n] and free_item[j + n] \
                        and doc[i + n] == item[j + n]:
                    n += 1
                if n >= width:
                    found.append((-n, i, j))
                    ends.add((i, j, 0))
        marked = False
        for n, i, j in sorted(found):
            n = -n
            if free_doc[i:i + n].all() and free_item[j:j + n].all():
                free_doc[i:i + n] = free_item[j:j + n] = False
                tiles.append((i, j, n))
                marked = True
        if not free_item.any():
            break
        if not marked:
            width = max(min_tile, width // 2) if width > min_tile else 0
    return tiles


class Probe:
    """Benchmark items prepared for lookup: word numbers and shared-run seeds."""

    def __init__(self, items: list[tuple[int | None, str | None]], min_tile: int):
        self.vocabulary: dict[str, int] = {}
        self.items: list[tuple[int | None, np.ndarray]] = []
        for key, text in items:
            words = WORD.findall((text or "").lower())
            if words:
                number = self.vocabulary.setdefault
                self.items.append((key, np.array([number(w, len(self.vocabulary)) for w in words], np.int64)))
        self.min_tile = min_tile
        # Items shorter than a tile are ordinary phrases inside a text: they count only as all of it.
        self.seeds: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for n, (_, ids) in enumerate(self.items):
            width = min(min_tile, len(ids))
            for h in window_hashes(ids, width).tolist():
                self.seeds[width][h].add(n)
        self.seeds = {w: dict(s) for w, s in self.seeds.items()}
        self.sorted = {w: np.sort(np.array(list(s), np.uint64)) for w, s in self.seeds.items()}

    def search(self, text: str | None, min_coverage: float) -> list[dict]:
        words = WORD.findall((text or "").lower())
        get = self.vocabulary.get
        ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        near: set[int] = set()
        for width, seeds in self.seeds.items():
            at = _free_windows(ids >= 0, width) if len(ids) >= width else []
            if len(at):
                hashes = window_hashes(ids, width)[at]
                order = self.sorted[width]
                spot = np.minimum(np.searchsorted(order, hashes), len(order) - 1)
                for h in set(hashes[order[spot] == hashes].tolist()):
                    near |= seeds[h]
        out = []
        for n in sorted(near):
            key, item = self.items[n]
            if len(item) < self.min_tile and len(item) != len(ids):
                continue
            tiles = greedy_tiles(ids, item, min(self.min_tile, len(item)))
            covered = sum(t[2] for t in tiles) / len(item)
            if covered >= min_coverage:
                out.append({"item_id": key, "coverage": covered, "tiles": len(tiles),
                            "longest": max(t[2] for t in tiles)})
        return out


def _leaks(text: Column, probe: Probe, min_coverage: float) -> Column:
    @F.pandas_udf(LEAKS_TYPE)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([probe.search(t, min_coverage) for t in texts], dtype=object)

    return search(text)


def add_leaks(docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE, min_coverage: float = MIN_COVERAGE,
              text_col: str = "text") -> DataFrame:
    """``docs`` plus ``leaks``: for every benchmark item of which tiles cover
    at least ``min_coverage`` its id, coverage, number of tiles and longest tile.

    Words are runs of letters, digits and underscores, compared in lower
    case. Null, empty and word-less texts and items match nothing; repeated
    items count once; an item without an id is reported with a null id. An item of
    fewer than ``min_tile`` words is found only where it is the whole text.

    The benchmark is searched in blocks of about ``BLOCK_BYTES``, one pass over
    the documents for each, so its size never has to fit in a task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = []
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        probe = Probe(sorted((tuple(r) for r in rows), key=repr), min_tile)
        found.append(_leaks(F.col(text_col), probe, min_coverage) if probe.items
                     else F.array().cast(LEAKS_TYPE))
    return docs.withColumn("leaks", F.concat(*found))
