"""Stages of the pipeline from documents to training sequences."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

import corpus_pipeline
from corpusmill.llm import packing


def test_packing_stage_returns_trainable_sequences(spark):
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["one short text", "word " * 9000, None, "one short text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = corpus_pipeline.pack(spark, docs, "")
    whole = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        whole.setdefault(r.doc_id, []).extend(r.ids)
    assert whole == {i: full.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    sequences = packing.sequences(packed).collect()
    assert sum(len(s.ids) for s in sequences) == sum(map(len, whole.values()))
    assert max(len(s.ids) for s in sequences) <= 4096


def test_one_row_stays_of_every_group_when_ids_repeat(spark):
    one, two, three = (" ".join(f"{word}{n}" for n in range(200)) for word in ("red", "green", "blue"))
    rows = [(5, one), (5, one), (5, one), (7, one), (7, two), (7, three), (9, three), (None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(5, one), (7, two), (7, three), (None, one), (None, one)], key=str)


def test_filters_keep_clean_documents_with_their_own_columns(spark, tmp_path):
    # Made-up texts: toxic ones share a word that clean ones lack.
    clean = [f"the garden number {i} has green leaves and calm water" for i in range(60)]
    toxic = [f"the garden number {i} has vilewordx and hatefulz water" for i in range(60)]
    item = "seven quick foxes carry nine lanterns across the frozen river before dawn breaks"
    spark.createDataFrame([(i, int(i >= 60)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = ["doc_id", "text", "toxic", "severity", "leaks", "row_key", "n_chars", "source"]
    texts = clean + toxic + [f"start {item} end", None]
    docs = spark.createDataFrame([(i, t, "a", "b", "c", "d", 1, "s") for i, t in enumerate(texts)], names)
    rest = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert rest.columns == names and {r.doc_id for r in rest.collect()} == {*range(60), 120, 121}
    rest = corpus_pipeline.drop_benchmark_leaks(spark, rest, str(tmp_path))
    assert {r.doc_id for r in rest.collect()} == {*range(60), 121}
    assert {tuple(r)[2:] for r in corpus_pipeline.keep_one_copy(spark, rest, "").collect()} == {("a", "b", "c", "d", 1, "s")}


def test_credentials_are_masked_in_place(spark):
    # A made-up password.
    docs = spark.createDataFrame([(1, "my password = hunter2hunter2 ok", "s", 0), (2, None, "s", 0)],
                                 "doc_id long, text string, source string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.redact_credentials(spark, docs, "").collect()}
    assert got == {1: ("my [credential] ok", 18), 2: (None, None)}
