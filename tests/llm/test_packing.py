"""Tokenising and packing: exact round trips and every capacity."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpusmill.llm import packing

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [None, "", " ", "It's THE Ünïcode ß test, isn't it? 'Tis!", "á b c\x1cd", "<|endoftext|> x<|y",
       "１２ ½ x² 12 a1b2", "Σίσυφος İstanbul ﬁ", "!!! ¿Qué?\r\n\tfin", "don't stop" * 30, "word " * 9000]


def slow_ids(full, text):
    return full.encode(text or "", add_special_tokens=False).ids + [1]


def test_cached_words_give_the_tokenizers_ids(sf001, spark):
    full, fast = Tokenizer.from_file(FILE), packing.WordTokenizer(FILE)
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()]
    for text in texts:
        assert np.frombuffer(fast.encode(text or ""), "<u4").tolist() == slow_ids(full, text)[:-1]


def test_packed_sequences_hold_every_document(spark):
    full = Tokenizer.from_file(FILE)
    rows = [(i, t, 1) for i, t in enumerate(ODD * 9)] + [(None, "no id", 2), (0, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    pieces = packing.tokenize(docs, FILE, 64, 1)
    packed = packing.pack(pieces, 64, 5, 64.0 ** 2, group_size=400)
    got = packed.collect()
    whole = {}
    for r in sorted(got, key=lambda r: (r.doc_id or 0, r.piece)):
        assert r.length == len(r.ids) <= 64 and r.start == 64 * r.piece
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        if r.doc_id:
            whole.setdefault(r.doc_id, []).extend(r.ids)
    assert whole == {i: slow_ids(full, t) for i, t, _ in rows if i}
    assert sum(r.piece == 0 for r in got) == len(rows)
    for s in packing.sequences(packed).collect():
        members = sorted((r.offset, r.ids) for r in got if r.sequence_id == s.sequence_id)
        assert [m[0] for m in members] == s.starts and sum((m[1] for m in members), []) == s.ids
        assert s.starts == [sum(len(m[1]) for m in members[:n]) for n in range(len(members))]
        assert len(members) <= 5 and len(s.ids) <= 64


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_capacities_and_fills_bins(rule):
    rng = np.random.default_rng(6)
    length = rng.integers(1, 900, 3000).astype(float)
    demands = np.column_stack([length, np.ones_like(length), length ** 2])
    capacity = np.array([1000.0, 6.0, 900.0 ** 2])
    bins, starts = packing.best_fit(demands, capacity, np.array([1.0, 0.1, 0.1]), rule)
    for b in np.unique(bins):
        assert (demands[bins == b].sum(axis=0) <= capacity + 1e-6).all()
        order = np.argsort(starts[bins == b])
        assert (np.cumsum(length[bins == b][order])[:-1] == starts[bins == b][order][1:]).all()
    loose, _ = packing.best_fit(demands, np.array([1000.0, 1000.0, 1e6]), np.array([1.0, 0, 0]), rule)
    # With one resource the dot rule prefers the emptiest bin, so it packs less tightly.
    assert loose.max() + 1 <= {"norm": 1.005, "dot": 1.02}[rule] * np.ceil(length.sum() / 1000) + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.tokenize(docs, FILE, 64, 1), 64, 64, 64.0 ** 2).count() == 0
