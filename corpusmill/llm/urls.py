"""URL filter: host and path rules first, then a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.session import ship_package

# One of these terms rejects a URL.
STRICT_TERMS = ("porn", "xxx", "hentai", "escort", "camgirl", "warez", "keygen", "casino", "viagra", "phishing")
# A URL is rejected for this many different ones of these.
SOFT_TERMS = ("adult", "bet", "bonus", "cheap", "crack", "dating", "free", "girls", "hot", "jackpot", "loan", "nude",
              "pills", "poker", "sexy", "slots", "torrent", "win")
SOFT_LIMIT = 3


@dataclass
class UrlTerms:
    """Aho-Corasick search for whole terms: the characters next to a hit must
    not be letters or digits."""

    strict: Iterable[str] = STRICT_TERMS
    soft: Iterable[str] = SOFT_TERMS
    soft_limit: int = SOFT_LIMIT
    machine: ahocorasick.Automaton = field(init=False)

    def __post_init__(self):
        self.machine = ahocorasick.Automaton()
        for terms, weight in ((self.soft, 0), (self.strict, 1)):
            for term in terms:
                self.machine.add_word(term.lower(), (term.lower(), weight))
        self.machine.make_automaton()

    def hits(self, url: str | None) -> tuple[list[str], list[str]]:
        """Different strict and soft terms in the URL, in order of the alphabet."""
        url = (url or "").lower()
        found: tuple[set[str], set[str]] = (set(), set())
        for last, (term, weight) in self.machine.iter(url) if len(self.machine) else ():
            first = last - len(term) + 1
            if not (first and url[first - 1].isalnum() or url[last + 1:last + 2].isalnum()):
                found[weight].add(term)
        return sorted(found[1]), sorted(found[0])


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null if none does. A rule
    ``host/path`` fits its host and all subdomains, for paths that start with
    its own."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules.items(), key=lambda r: (len(r[0]), r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, rules: dict[str, str], terms: UrlTerms, url_col: str = "url") -> DataFrame:
    """``pages`` plus ``host, path, rule, strict_terms, soft_terms, verdict``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that
    fits decides. Otherwise a URL is blocked for one strict term or
    ``soft_limit`` different soft ones. Null URLs have no terms and pass.
    Columns of the same names are replaced; repeated rows stay.
    """
    ship_package(pages.sparkSession)
    vocabulary = (tuple(terms.strict), tuple(terms.soft), terms.soft_limit)

    @F.pandas_udf("struct<strict:array<string>,soft:array<string>>")
    def search(urls: pd.Series) -> pd.DataFrame:
        find = UrlTerms(*vocabulary).hits
        return pd.DataFrame([find(u) for u in urls], columns=["strict", "soft"])

    host, path = host_and_path(F.col(url_col))
    rule, verdict = matching_rule(F.col("__u.host"), F.col("__u.path"), rules)
    reject = (F.size("__t.strict") > 0) | (F.size("__t.soft") >= terms.soft_limit)
    return (pages.withColumn("__t", search(F.col(url_col)))
            .withColumn("__u", F.struct(host.alias("host"), path.alias("path")))
            .withColumns({"host": F.col("__u.host"), "path": F.col("__u.path"), "rule": rule,
                          "strict_terms": F.col("__t.strict"), "soft_terms": F.col("__t.soft"),
                          "verdict": F.coalesce(verdict, F.when(reject, "block").otherwise("allow"))})
            .drop("__t", "__u"))
