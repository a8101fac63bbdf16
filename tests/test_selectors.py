"""Selectors: which elements they take, which are rejected, and scraping by specs."""

from __future__ import annotations

import pytest

from corpusmill.plans import collection
from corpusmill.sources.tables import read_table

PAGE = """<html><body class=""><P ID=c1 class="review  body">one <b>b1</b><p class='Review'>two<div data-X="5 6" title><p>three
<a href="/top">a1</a></p><a>a2<br class=x></a></div><nav><ul><li>i1<li>i2 <b>b2</b></ul><a href='/r'>a3</a></nav>
<script class=s>"<p>no</p>"</script></p></body></html>"""


def test_plain_specs_agree_with_paragraph_extraction(spark, sf001):
    rows = collection.scrape_by_selector(spark, sf001)
    plain = read_table(spark, sf001, "scrape_specs").where("selector = 'p' or selector is null")
    got = {(r.page_id, r.position, r.text, r.source) for r in rows.join(plain, "spec_id", "left_semi").collect()}
    urls = {f"scrape:{r.url}" for r in plain.collect()}
    want = {(r.page_id, r.position, r.text, r.source) for r in collection.extract_page_paragraphs(spark, sf001).collect()
            if r.source in urls}
    assert got == want and got
