"""URL verdicts against a plain statement of the rules."""

from __future__ import annotations

import re

from corpusmill.llm import jobs, urls

ODD = [None, "", "example.net/en/x", "HTTP://WWW.Example.NET/en/a?b#c", "https://example.net", "https://notexample.net/en/",
       "x://a.org/fr/", "x://a.org/FR/", "x://org/fr/q://b", "://", "x://h?u=/p", "x://h#/p", "x://h/a\nb?c",
       "http://a.com/xxx", "http://a.com/xxxl", "http://a.com/free-poker/win", "http://a.com/free/free/free", "x://İ.net/",
       "http://a.net/xxx", "http://example.com/de/casino"]


def slow_verdict(url):
    rest = (url or "").partition("://")[2]
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in jobs.URL_RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith(r[r.index("/"):])]
    rule = max(fits, key=len, default=None)
    words = re.findall(r"[^\W_]+", (url or "").lower())
    bad = set(words) & set(urls.STRICT_TERMS) or len(set(words) & set(urls.SOFT_TERMS)) >= urls.SOFT_LIMIT
    return host, path, rule, jobs.URL_RULES[rule] if rule else "block" if bad else "allow"


def _check(spark, pages):
    got = urls.judge_urls(pages, jobs.URL_RULES, urls.UrlTerms()).collect()
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == slow_verdict(r.url), r.url
    return got


def test_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(ODD + ODD[:2])], "page_id long, url string, host string")
    assert len(_check(spark, pages)) == len(ODD) + 2
    assert _check(spark, pages.limit(0)) == []


def test_pages_table(spark, sf001):
    assert {r.verdict for r in _check(spark, spark.read.parquet(f"{sf001}/pages.parquet"))} == {"allow", "block"}


def test_terms_need_boundaries():
    terms = urls.UrlTerms(["bad"], ["so", "soft"], 2)
    assert terms.hits("x/bad-soft_so") == (["bad"], ["so", "soft"])
    assert terms.hits("badly abad bad1") == ([], [])
    assert urls.UrlTerms([], []).hits("anything") == ([], [])
