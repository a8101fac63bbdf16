"""Prefix trees over conversations against a plain dictionary of beginnings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from corpusmill.llm.parentheses import BalancedParentheses
from corpusmill.llm.prefix_tree import member_digests, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def slow_tree(turns, ids=()) -> set[tuple]:
    talks: dict[int, list] = {i: [] for i in ids if i is not None}
    for c, t, role, text, _ in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0)):
        if c is not None:
            talks.setdefault(c, []).append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for c, path in talks.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    return {(min(of), len(p), min(members[p[:-1]]) if p else None, len(of), sum(len(q) == len(p) + 1 for q in below[p]),
             sum(len(below[q]) == 1 for q in below[p]),
             sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below[p] if q),
             tuple(sorted(c for c in of if len(talks[c]) == len(p)))) for p, of in members.items()}


def read(tree) -> set[tuple]:
    nodes, members = tree
    ends: dict[bytes, list[int]] = {}
    for r in members.collect():
        ends.setdefault(bytes(r.node), []).extend(r.ends)
    rows = nodes.collect()
    out = {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes,
            tuple(sorted(ends.get(bytes(r.node), [])))) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("shard_turns", [1, 40, 500_000])
def test_shards_add_up_to_the_whole_tree(spark, shard_turns):
    rng = random.Random(3)
    # Made-up turns: few distinct ones, so that many conversations share beginnings.
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["a", "héé", None]), "x")
             for c in range(120) for t in range(rng.randint(0, 5))]
    # A third of all conversations are the same.
    turns += [(c, t, "user", "same", "x") for c in range(200, 260) for t in range(3)]
    turns += [(None, 0, "user", "a", "x"), (300, None, "user", "first", "x"), (300, 0, None, None, "x")]
    ids = [*range(130), None, 5]
    frame = spark.createDataFrame(turns, SCHEMA).repartition(7)
    talks = spark.createDataFrame([(i,) for i in ids], "conv_id int")
    assert read(prefix_tree(frame, talks, shard_turns)) == slow_tree(turns, ids)


def test_long_member_lists_are_split_and_digested_whole(spark, monkeypatch):
    monkeypatch.setattr("corpusmill.llm.prefix_tree.MEMBERS_PER_ROW", 7)
    turns = [(c, 0, "user", "same", None) for c in range(5, 60)]
    nodes, members = prefix_tree(spark.createDataFrame(turns, SCHEMA))
    assert max(len(r.ends) for r in members.collect()) <= 10_000
    digest, = member_digests(members.repartition(5)).collect()
    assert digest.ends_sha256 == hashlib.sha256(",".join(map(str, range(5, 60))).encode()).hexdigest()
    assert {(r.depth, r.n_convs) for r in nodes.collect()} == {(0, 55), (1, 55)}


def test_no_conversations(spark):
    nodes, members = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == members.count() == 0


@pytest.mark.parametrize("n", [1, 40, 3000])
def test_closing_parentheses(n):
    rng, is_open, stack, close = random.Random(n), [], [], {}
    left = n
    while left or stack:
        if left and (not stack or rng.random() < 0.6):
            stack.append(len(is_open))
            is_open.append(True)
            left -= 1
        else:
            close[stack.pop()] = len(is_open)
            is_open.append(False)
    tree = BalancedParentheses(np.array(is_open))
    assert tree.find_close(tree.opens).tolist() == [close[i] for i in tree.opens.tolist()]
