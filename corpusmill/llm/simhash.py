"""Near-duplicates by SimHash: fingerprints, BK-tree search, components.

Fingerprints within ``max_bits`` of each other agree exactly on all but
``max_bits`` of any split of the 64 bits into blocks. Fingerprints are
therefore sharded by every choice of agreeing blocks; one shard is one
BK-tree, searched by its own members only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.components import connected_components
from corpusmill.session import ship_package, stage_table

SEED = 42
# Shards with more fingerprints than this are split by finer blocks.
TREE_SIZE = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles (A-Z lower-cased,
    ASCII white space between words). Texts without words give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
        else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int, text_col: str = "text") -> DataFrame:
    """``docs`` with a long column ``fingerprint``."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", hashed(F.col(text_col)))


def tree_links(fingerprints: list[int], max_bits: int) -> Iterator[tuple[int, int]]:
    """Positions of fingerprints within ``max_bits`` of each other, as a
    spanning forest: links that join two groups already joined are left out.

    A BK-tree holds the fingerprints seen so far. Children are keyed by their
    distance to the parent, so by the triangle inequality only edges within
    ``max_bits`` of the parent's own distance can lead to a match.
    """
    group = list(range(len(fingerprints)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    children: list[dict[int, int]] = []
    for i, value in enumerate(fingerprints):
        children.append({})
        if i == 0:
            continue
        todo = [0]
        while todo:
            node = todo.pop()
            far = ((value ^ fingerprints[node]) & 0xFFFFFFFFFFFFFFFF).bit_count()
            if far <= max_bits and (a := root(i)) != (b := root(node)):
                group[max(a, b)] = min(a, b)
                yield node, i
            below = children[node]
            todo += [below[d] for d in range(far - max_bits, far + max_bits + 1) if d in below]
        node = 0
        while True:
            far = ((value ^ fingerprints[node]) & 0xFFFFFFFFFFFFFFFF).bit_count()
            if far not in children[node]:
                children[node][far] = i
                break
            node = children[node][far]


def _block_masks(n_blocks: int, max_bits: int) -> list[int]:
    """Signed bit masks, one for each choice of blocks that must agree."""
    edges = [round(64 * i / n_blocks) for i in range(n_blocks + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, n_blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _sharded(nodes: DataFrame, n_blocks: int, max_bits: int) -> DataFrame:
    """One row per fingerprint and shard it belongs to."""
    masks = _block_masks(n_blocks, max_bits)
    shards = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                       for i, m in enumerate(masks)])
    return nodes.select("fingerprint", "node", F.explode(shards).alias("s")).select("fingerprint", "node", "s.*")


def _search(shards: DataFrame, max_bits: int) -> DataFrame:
    """Links ``u, v`` between nodes of each shard."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(nodes[a], nodes[b]) for prints, nodes in zip(frame["prints"], frame["nodes"])
                     for a, b in tree_links([int(x) for x in prints], max_bits)]
            yield pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    members = (shards.groupBy("choice", "bits")
               .agg(F.collect_list(F.struct("fingerprint", "node")).alias("m")).where(F.size("m") > 1)
               .select(F.col("m.fingerprint").alias("prints"), F.col("m.node").alias("nodes")))
    return members.mapInPandas(run, "u long, v long")


def near_duplicate_groups(docs: DataFrame, id_col: str, shingle_words: int, max_bits: int,
                          text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``fingerprint`` (long) and
    ``component_id``, the smallest id reachable over links of at most
    ``max_bits`` differing bits.

    Null and word-less texts have fingerprint 0 and link like any other.
    Repeated rows stay, each with the same result. Rows without an id get a
    fingerprint but no component. Other columns are not read.

    Equal fingerprints are merged before the search, so copies cost one tree
    node however many there are. A shard of over ``TREE_SIZE`` fingerprints
    is searched by finer shards instead, whose members can differ in few bits.
    """
    prints = stage_table(add_fingerprints(docs.select(F.col(id_col), F.col(text_col).alias("text")), shingle_words)
                         .drop("text"), "simhash")
    nodes = stage_table(prints.where(F.col(id_col).isNotNull()).groupBy("fingerprint")
                        .agg(F.min(id_col).cast("long").alias("node")), "simhash_nodes")
    shards = _sharded(nodes, max_bits + 2, max_bits)
    large = stage_table(shards.groupBy("choice", "bits").count().where(F.col("count") > TREE_SIZE).drop("count"),
                        "simhash_large")
    links = _search(shards.join(large, ["choice", "bits"], "left_anti"), max_bits)
    crowded = shards.join(large, ["choice", "bits"], "left_semi").select("fingerprint", "node").distinct()
    links = links.unionByName(_search(_sharded(crowded, max_bits + 6, max_bits), max_bits))
    groups = connected_components(links)
    known = stage_table(nodes.join(groups, "node", "left")
                        .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "simhash_groups")
    joined = prints.join(known, "fingerprint", "left")
    return joined.select(F.col(id_col), "fingerprint",
                         F.when(F.col(id_col).isNotNull(), F.col("component_id")).alias("component_id"))
