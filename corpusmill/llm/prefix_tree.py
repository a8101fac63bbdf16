"""Shared beginnings of conversations: one tree over all turns, and what
storing or computing each shared beginning once would save.

Conversations are sorted by the hashes of their turns, so equal beginnings lie
side by side, and cut into shards. Each shard writes its part of the tree as
balanced parentheses: a node's subtree ends where its parenthesis closes, and
leaves, members and bytes below it are differences of running totals. Nodes on
the edge of a shard occur in its neighbour too; their figures add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.parentheses import BalancedParentheses
from corpusmill.operators.joins import broadcast_if_small
from corpusmill.session import checkpoint_root, ship_package, stage_table

HASH_BYTES = 16
SHARD_TURNS = 500_000
# Ids of conversations that end at one node go into rows of at most so many.
MEMBERS_PER_ROW = 10_000
NODE_TYPE = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
             "saved_bytes long, on_edge boolean, ends array<long>")


def turn_hash(role: Column, text: Column) -> Column:
    """128 bits that stand for one turn; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text)))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation the hashes of its turns, one after the other, and the
    byte lengths of their texts."""
    step = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), turn_hash(F.col("role"), F.col("text")).alias("hash"),
                    F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    paths = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list(step)).alias("t")).select(
        "conv_id", F.unhex(F.array_join(F.transform("t.hash", F.hex), "")).alias("path"), F.col("t.size").alias("sizes"))
    if conversations is None:
        return paths
    every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return every.join(paths, "conv_id", "full").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns at the start of both paths."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // HASH_BYTES
    x, y = np.frombuffer(a, np.uint8, n), np.frombuffer(b, np.uint8, n)
    return int(np.argmax(x != y)) // HASH_BYTES


def _edges(ordered: DataFrame) -> DataFrame:
    """Per partition ``part`` the turns that its first conversation shares with
    the partition before, and its last with the one after; -1 at both ends.
    Only a row per partition takes part in the window."""
    ends = ordered.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))

    @F.pandas_udf("int")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([-1 if x is None or y is None else shared_turns(x, y) for x, y in zip(a, b)])

    row = Window.orderBy("part")
    return ends.select("part", "low", "high", F.lag("high").over(row).alias("last"), F.lead("low").over(row).alias("next")
                       ).select("part", shared("last", "low").alias("before"), shared("high", "next").alias("after"))


def _shard_nodes(rows: list[tuple[int, bytes, np.ndarray]], shared: list[int], before: int, after: int) -> pd.DataFrame:
    """Nodes of one shard. ``shared[i]`` counts the turns that row ``i`` has in
    common with the row above it; ``before`` and ``after`` those shared with the
    neighbouring shards, or -1 where there is none.

    A node is new unless the shard before has it, and a leaf unless the shard
    after goes on below it, so that figures of both add up to those of the whole.
    """
    depth_of, parent, size, first, new, key = [], [], [], [], [], []
    is_open, ends = [], []
    stack: list[int] = []
    hashers: list = []
    for i, (_, path, sizes) in enumerate(rows):
        keep = shared[i] + 1 if i else 0
        is_open += [False] * (len(stack) - keep)
        del stack[keep:], hashers[keep:]
        for depth in range(keep, len(sizes) + 1):
            hasher = hashers[-1].copy() if hashers else hashlib.blake2b(digest_size=HASH_BYTES)
            hasher.update(path[(depth - 1) * HASH_BYTES:depth * HASH_BYTES] if depth else b"")
            parent.append(stack[-1] if stack else -1)
            stack.append(len(depth_of))
            hashers.append(hasher)
            depth_of.append(depth)
            size.append(int(sizes[depth - 1]) if depth else 0)
            first.append(i)
            new.append(i > 0 or depth > before)
            key.append(hasher.digest())
            is_open.append(True)
        ends.append(stack[-1])
    last_path = list(stack)
    is_open += [False] * len(stack)

    tree = BalancedParentheses(np.array(is_open))
    # Every node is one parenthesis pair: half the distance to the closing one is its subtree's size.
    nodes = np.arange(len(depth_of))
    stop = nodes + (tree.find_close(tree.opens) - tree.opens + 1) // 2

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[stop] - total[nodes]

    depth_of, parent, size, new = map(np.array, (depth_of, parent, size, new))
    n_convs = below(np.bincount(ends, minlength=len(nodes)))
    leaf = stop == nodes + 1
    leaf[last_path[-1]] &= depth_of[last_path[-1]] > after
    edge = np.zeros(len(nodes), bool)
    edge[last_path[:after + 1]] = True
    # The first row's nodes come first.
    edge[:before + 1] = True
    conv = np.array([r[0] for r in rows])
    first = np.array(first)
    smallest = np.minimum.reduceat(np.append(conv, conv[-1]), np.column_stack([first, first + n_convs]).ravel())[::2]
    order = np.argsort(ends, kind="stable")
    members = np.split(conv[order], np.cumsum(np.bincount(ends, minlength=len(nodes)))[:-1])
    keys = np.array(key, object)
    return pd.DataFrame({
        "node": keys, "parent": np.where(parent < 0, None, keys[parent]), "depth": depth_of, "conv_id": smallest,
        "n_convs": n_convs, "n_children": np.bincount(parent[1:], weights=new[1:], minlength=len(nodes)).astype("int64"),
        "n_leaves": below(leaf), "saved_bytes": below((n_convs - new) * size), "on_edge": edge, "ends": members})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings, as tables of nodes and of members.

    ``turns`` has ``conv_id, turn, role, text``. A node stands for a distinct
    sequence of first turns, the root for the empty one. Nodes: ``node`` (a
    hash), ``parent``, ``depth``, ``conv_id`` (smallest member), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes``, the text bytes
    saved in the subtree when all its turns are kept once. Members: ``node`` and ``ends``,
    the ascending ids of conversations with exactly its turns, in rows of at most
    ``MEMBERS_PER_ROW`` ids.

    Null turns come first, equal ones are ordered by role and hash, null roles
    and texts count as empty, rows without ``conv_id`` are left out. Ids named
    only in ``conversations`` have no turns. No conversations, no nodes. Other
    columns are ignored. A conversation's hashes are held in memory, its texts are not.
    """
    spark = turns.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    # A checkpoint keeps partitions and their order, which files read anew would not.
    ordered = _paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id").withColumn("part", F.spark_partition_id()).checkpoint()
    edges = {r.part: (r.before, r.after) for r in _edges(ordered).collect()}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, shared, before, after, held = [], [], -1, -1, 0
        last = None
        for frame in frames:
            for conv, path, sizes, part in zip(frame["conv_id"].tolist(), frame["path"], frame["sizes"], frame["part"]):
                common = shared_turns(last, path) if last is not None else -1
                if last is None:
                    before, after = edges[part]
                elif held >= shard_turns:
                    yield from _parts(_shard_nodes(rows, shared, before, common))
                    rows, shared, before, held = [], [], common, 0
                rows.append((conv, path, sizes))
                shared.append(common)
                held += len(sizes) + 1
                last = path
        if rows:
            yield from _parts(_shard_nodes(rows, shared, before, after))

    found = stage_table(ordered.mapInPandas(run, NODE_TYPE), "prefix_nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    heads = found.where("depth is not null").drop("ends")
    merged = heads.where("on_edge").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums)
    whole = stage_table(heads.where("not on_edge").drop("on_edge").unionByName(merged), "prefix_tree")
    above = whole.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (whole.join(broadcast_if_small(above), "parent", "left"),
            found.where(F.size("ends") > 0).select("node", "ends"))


def _parts(nodes: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """``nodes`` with long member lists moved to rows of their own, which have no depth."""
    long = nodes[nodes["ends"].map(len) > MEMBERS_PER_ROW]
    for node, ends in zip(long["node"], long["ends"]):
        for i in range(MEMBERS_PER_ROW, len(ends), MEMBERS_PER_ROW):
            yield pd.DataFrame({"node": [node], "ends": [ends[i:i + MEMBERS_PER_ROW]]}).reindex(columns=nodes.columns)
    yield nodes.assign(ends=nodes["ends"].map(lambda e: e[:MEMBERS_PER_ROW]))


def member_digests(members: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 (hex) of its members' decimal ids, ascending and
    joined by commas. A node's rows stream through one task, a row at a time."""
    ship_package(members.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_node, digest = None, None
        for frame in frames:
            out = []
            for node, ends in zip(frame["node"], frame["ends"]):
                if node != open_node:
                    if digest is not None:
                        out.append((open_node, digest.hexdigest()))
                    open_node, digest = node, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ends.tolist())).encode())
            yield pd.DataFrame(out, columns=["node", "ends_sha256"])
        if digest is not None:
            yield pd.DataFrame([(open_node, digest.hexdigest())], columns=["node", "ends_sha256"])

    # Rows of a node are consecutive ranges of ids, so their first ids order them.
    keyed = members.withColumn("low", F.get("ends", F.lit(0)))
    return keyed.repartition("node").sortWithinPartitions("node", "low").select("node", "ends").mapInPandas(
        run, "node binary, ends_sha256 string")
