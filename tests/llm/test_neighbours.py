"""Nearest neighbours against all distances."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from corpusmill.llm import neighbours


def slow_neighbours(rows, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for q, v in zip(ids, x):
        if q % 100 == 0:
            far = np.sqrt(((x - v) ** 2).sum(axis=1))
            out[int(q)] = [(int(ids[i]), far[i]) for i in np.lexsort((ids, far)) if ids[i] != q][:k]
    return out


def _search(df, k=10):
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 100 == 0, k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


def test_recall_on_the_embeddings_table(spark, data_dir, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 9)
    df = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    want = slow_neighbours([(r.vec_id, r.embedding) for r in df.collect()], 10)
    got = _search(df)
    assert got.keys() == want.keys()
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 10 for q in want]
    assert np.mean(hits) >= 0.95
    exact = {(q, i): s for q in want for i, s in want[q]}
    assert all(exact.get((q, i), s) == s for q in got for i, s in got[q])


def test_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(8)
    same = rng.normal(size=4).tolist()
    good = [(i, same) for i in range(0, 300)] + [(1000 + i, rng.normal(size=4).tolist()) for i in range(50)]
    odd = [(2000, None), (2100, [0.0] * 4), (2200, [1.0, None, 1.0, 1.0]), (2300, [float("nan")] * 4), (2400, []),
           (2500, [float("inf"), 0.0, 0.0, 1.0]), (None, same), (2600, [1.0, 2.0]), good[0], good[7]]
    df = spark.createDataFrame([(*r, "x") for r in good + odd], "vec_id long, embedding array<float>, score string")
    rounded = [(i, np.array(v, np.float32).astype(float).tolist()) for i, v in good]
    got = _search(df)
    assert got == {**slow_neighbours(rounded, 10)}


def test_fewer_candidates_than_asked_for_and_none(spark):
    df = spark.createDataFrame([(100, [1.0, 1.0]), (1, [2.0, 1.0]), (2, [1.0, 5.0])], "vec_id long, embedding array<double>")
    assert _search(df) == {100: [(1, 1.0), (2, 4.0)]}
    assert _search(df.limit(0)) == {}


def test_chi_square_quantile():
    assert abs(neighbours.chi_square_quantile(0.95, 8) - 15.507) < 1e-3
