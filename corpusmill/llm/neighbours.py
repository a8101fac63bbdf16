"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected to a few dimensions with Gaussian weights. Squared
distances there, divided by the true squared distance, follow a chi-square
distribution. Neighbours are taken in order of projected distance and
verified on the original vectors, until that distribution says that a nearer
one would almost surely have been seen.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusmill.session import ship_package, stage_table

PROJECTED = 8
CONFIDENCE = 0.98
LEAF = 64
SHARD_VECTORS = 8192
BLOCK_QUERIES = 20_000


def chi_square_quantile(p: float, dimensions: int) -> float:
    """Value that a chi-square variable of an even number of dimensions stays
    below with probability ``p``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1.0
    while below(high) < p:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < p else (low, middle)
    return high


class ProjectedTree:
    """kd-tree over the projections of ``vectors`` (one row each)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, dimensions: int = PROJECTED):
        weights = np.random.default_rng(13).normal(size=(vectors.shape[1], dimensions))
        self.weights = weights
        points = vectors @ weights
        order = np.arange(len(points))
        self.low, self.high, self.children, self.range = [], [], [], []
        todo = [(0, len(points), -1)]
        while todo:
            start, end, parent = todo.pop()
            part = points[order[start:end]]
            node = len(self.range)
            self.low.append(part.min(axis=0))
            self.high.append(part.max(axis=0))
            self.children.append([])
            self.range.append((start, end))
            if parent >= 0:
                self.children[parent].append(node)
            if end - start > LEAF:
                middle = (end - start) // 2
                widest = int(np.argmax(self.high[node] - self.low[node]))
                order[start:end] = order[start:end][np.argpartition(part[:, widest], middle)]
                todo += [(start, start + middle, node), (start + middle, end, node)]
        self.low, self.high = np.array(self.low), np.array(self.high)
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, query_id: int, query: np.ndarray, k: int, stop: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest verified vectors but the
        query's own, nearest first, ties to the smaller id."""
        at = query @ self.weights
        frontier = [(0.0, 0)]
        ids, far = np.empty(0, np.int64), np.empty(0)
        while frontier:
            bound, node = heapq.heappop(frontier)
            if len(ids) == k and bound > stop * far[-1] ** 2:
                break
            if below := self.children[node]:
                gap = np.maximum(self.low[below] - at, 0) + np.maximum(at - self.high[below], 0)
                for child, d in zip(below, (gap ** 2).sum(axis=1).tolist()):
                    heapq.heappush(frontier, (d, child))
                continue
            start, end = self.range[node]
            exact = np.sqrt(((self.vectors[start:end] - query) ** 2).sum(axis=1))
            new = self.ids[start:end]
            near = new != query_id
            if len(ids) == k:
                near &= exact <= far[-1]
            if near.any():
                ids, far = np.concatenate((ids, new[near])), np.concatenate((far, exact[near]))
                best = np.lexsort((ids, far))[:k]
                ids, far = ids[best], far[best]
        return ids, far


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding", confidence: float = CONFIDENCE) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row that ``is_query``
    selects its ``k`` nearest other rows by Euclidean distance.

    All rows are indexed, in shards of about ``SHARD_VECTORS``; queries visit
    every shard in blocks of ``BLOCK_QUERIES``. Rows take no part when the id
    is null or the vector is null, empty, zero or holds a null or non-finite
    component. Vectors of different lengths are never compared. Repeated rows
    count once. Of equal vectors only the ``k + 1`` smallest ids are indexed,
    since no query can need more of them.
    """
    ship_package(vectors.sparkSession)
    good = (F.size("v") > 0) & F.exists("v", lambda x: x != 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                             F.coalesce(is_query, F.lit(False)).alias("is_query"))
              .where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(good))
    rows = stage_table(usable.distinct(), "vectors")
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-n // SHARD_VECTORS)), max(1, -(-n_queries // BLOCK_QUERIES))
    copies = Window.partitionBy("v").orderBy("id")
    indexed = (rows.select("id", "v").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
               .select("id", "v", F.size("v").alias("size"), F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int").alias("shard"),
                       F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))
    asked = rows.where("is_query").select(
        "id", "v", F.size("v").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    stop = chi_square_quantile(confidence, PROJECTED)

    def search(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(data):
            tree = ProjectedTree(data["id"].to_numpy(), np.stack(data["v"].to_numpy()))
            for q, v in zip(queries["id"].tolist(), queries["v"]):
                ids, far = tree.search(q, v, k, stop)
                found.append(pd.DataFrame({"query_id": q, "vec_id": ids, "score": far}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["size", "shard", "block"]
    near = (asked.groupBy(*keys).cogroup(indexed.groupBy(*keys))
            .applyInPandas(search, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
