"""Fingerprints and near-duplicate groups against a brute-force statement."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from corpusmill.llm import simhash
from corpusmill.llm.components import connected_components


def slow_fingerprint(text, width=3):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, max_bits):
    """Smallest reachable id per id, by comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("text", [None, "", " \t", "One", "ÄÖ one two", "a b c", "a b c d a b c d",
                                  "The same words again and again and again " * 50])
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint(text, 3) % (1 << 64) == slow_fingerprint(text)


def test_tree_links_join_all_close_fingerprints():
    rng = random.Random(1)
    seeds = [rng.getrandbits(64) for _ in range(20)]
    prints = [s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for s in seeds for _ in range(12)]
    group = {i: i for i in range(len(prints))}
    for a, b in simhash.tree_links(prints, 2):
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {i: new if g == old else g for i, g in group.items()}
    assert group == slow_groups(dict(enumerate(prints)), 2)


@pytest.mark.parametrize("tree_size", [4096, 3])
def test_groups_match_brute_force(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    rng = random.Random(2)
    base = [[f"w{rng.randrange(500)}" for _ in range(120)] for _ in range(12)]
    rows = [(None, "text without an id", "x"), (900, None, None), (901, "", "x"), (902, " ", "x")]
    for n in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(120)] = "edit"
        rows.append((n, " ".join(words), "x"))
    rows += rows[-3:]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicate_groups(docs, "doc_id", 3, 2).collect()
    prints = {i: slow_fingerprint(t) for i, t, _ in rows if i is not None}
    want = slow_groups(prints, 2)
    assert len(got) == len(rows)
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got if r.doc_id is not None} == prints
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs, "doc_id", 3, 2).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    random.Random(3).shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}
