"""Text expressions against the plain-Python rules, on fixed edge cases and
on generated strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from corpusmill.functions import text as tx
from tests import pyref

EDGE = [
    ("a<br />b", "a b"),
    ("&amp;lt;", "&lt;"),
    ("&lt;b&gt;x", "x"),
    ("&#1055; &#x41; &AMP; &copy;", "П &#x41; &AMP; &copy;"),
    ("a\nb", "a\nb"),
    ("a\n\nb", "a b"),
    ("　 padded  text \t", "padded text"),
    ("&#99999999999;&#55296;&#0;z", "&#99999999999;&#55296; z"),
    ("&#128512; ok", "\U0001F600 ok"),
]

# Alphabet of the generated strings: markup, entity pieces, white space and
# control characters that the rules treat specially.
ALPHABET = st.sampled_from(list("ab<>&#;/ \t\n\r\x00\x07\x1c\x7f 　 ") +
                           ["&amp;", "&lt;", "&gt;", "&#65;", "&#1055;", "&nbsp;", "&AMP;", "&#x41;", "<br>"])
TEXTS = st.lists(ALPHABET, max_size=25).map("".join)


def _run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, t string")
    out = {r.i: r.o for r in df.select("i", fn("t").alias("o")).collect()}
    return [out[i] for i in range(len(values))]


def test_clean_edge_cases(spark):
    got = _run(spark, [e[0] for e in EDGE] + [None], tx.clean_text)
    assert got == [e[1] for e in EDGE] + [None]


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_clean_and_decode_match_python_rules(spark, values):
    assert _run(spark, values, tx.clean_text) == [pyref.clean(v) for v in values]
    assert _run(spark, values, tx.decode_entities) == [pyref.decode(v) for v in values]
    assert _run(spark, values, tx.norm_key) == [pyref.key(v) for v in values]


def test_label_map_edges(spark):
    df = spark.createDataFrame([("Positive",), ("0",), ("POS",), (None,), (" pos",), ("TRUE",)], "l string")
    got = [r.o for r in df.select(tx.normalize_label("l").alias("o")).collect()]
    assert got == ["pos", "neg", "POS", None, " pos", "pos"]
