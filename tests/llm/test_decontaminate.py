"""Benchmark passages in documents: exact, reordered, near misses, odd rows."""

from __future__ import annotations

import random

import numpy as np

from corpusmill.llm import decontaminate


def slow_tiles(doc, item, least):
    """Greedy string tiling by trying every pair of positions."""
    free_doc, free_item, tiles = [True] * len(doc), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] \
                        and free_doc[i + n] and free_item[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return tiles
        free_doc[i:i + n] = free_item[j:j + n] = [False] * n
        tiles.append((i, j, n))


def test_tiles_match_brute_force():
    rng = random.Random(4)
    for _ in range(60):
        item = [rng.randrange(12) for _ in range(rng.randrange(5, 30))]
        doc = [rng.randrange(12) for _ in range(20)]
        for _ in range(3):
            a = rng.randrange(len(item))
            doc[rng.randrange(len(doc)):0] = item[a:a + rng.randrange(3, 12)]
        got = decontaminate.greedy_tiles(np.array(doc), np.array(item), 3)
        for i, j, n in got:
            assert doc[i:i + n] == item[j:j + n]
        # Equally long matches may be marked in another order.
        want = slow_tiles(doc, item, 3)
        assert max((t[2] for t in got), default=0) == max((t[2] for t in want), default=0)
        assert abs(sum(t[2] for t in got) - sum(t[2] for t in want)) <= 4


def test_leaks(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(9000)}" for _ in range(40)]
    item = " ".join(words)
    moved = " ".join(words[20:]) + " then " + " ".join(words[:20]).upper()
    noise = " ".join(f"n{i}" for i in range(3000))
    rows = [(1, f"{noise} {item}, {noise}"), (2, f"x {moved} y"), (3, " ".join(words[:25])), (4, noise), (5, None),
            (6, ""), (None, item), (7, "Tiny  Item"), (1, f"{noise} {item}, {noise}"), (8, " ".join(words[::-1])),
            (9, "one tiny item more")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(70, item), (70, item), (71, None), (72, ""), (73, "tiny item"), (None, "tiny item")],
                                  "item_id long, text string")
    got = [(r.doc_id, sorted((x.item_id or -1 for x in r.leaks))) for r in decontaminate.add_leaks(docs, bench).collect()]
    assert got == [(1, [70]), (2, [70]), (3, []), (4, []), (5, []), (6, []), (None, [70]), (7, [-1, 73]), (1, [70]),
                   (8, []), (9, [])]
    assert [r.leaks for r in decontaminate.add_leaks(docs, bench.limit(0)).collect()] == [[]] * len(rows)


def test_blocks_give_the_same_leaks(spark, sf001, monkeypatch):
    docs, bench = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("documents", "benchmark"))

    def run():
        return {(r.doc_id, x.item_id) for r in decontaminate.add_leaks(docs, bench).collect() for x in r.leaks}

    whole = run()
    texts = {r.item_id: r.text for r in bench.collect()}
    held = {(d.doc_id, i) for d in docs.collect() for i, t in texts.items() if t in (d.text or "")}
    assert held and held <= whole
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 2000)
    assert run() == whole
