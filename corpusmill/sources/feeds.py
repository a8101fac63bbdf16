"""Entries of fetched RSS 2.0 and Atom documents.

Each document is parsed with the standard library's XML parser inside
``mapInPandas``; a document that is not well-formed yields no entries.
Entries are RSS ``item`` and Atom ``entry`` elements in document order.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions import text as tx
from corpusmill.functions.text import map_lookup
from corpusmill.session import ship_package

# Default category map of the feed extractor (exact, case-sensitive).
CATEGORY_LABELS = {"Praise": "pos", "Complaint": "neg"}


ATOM = "{http://www.w3.org/2005/Atom}"
RSS_1 = "{http://purl.org/rss/1.0/}"
# Element names of an entry with those of its summary, by the namespace feeds use: RSS 2.0 has none.
ENTRIES = {"item": ("", "description"), f"{RSS_1}item": (RSS_1, "description"), f"{ATOM}entry": (ATOM, "summary"),
           "entry": ("", "summary")}


def _text(elem: ET.Element | None) -> str | None:
    return None if elem is None else "".join(elem.itertext())


def feed_entries(xml: str) -> list[tuple[str | None, str | None, str | None]]:
    """(summary, title, first category) of every entry; [] when not well-formed.

    An entry's parts are children in its own namespace: elements of extensions
    such as ``media:title`` are other things, whatever their local name.
    """
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return []
    out = []
    for elem in root.iter():
        if elem.tag not in ENTRIES:
            continue
        space, summary = ENTRIES[elem.tag]
        category = elem.find(f"{space}category")
        if summary == "summary":
            category = None if category is None else category.get("term")
        else:
            category = _text(category)
        out.append((_text(elem.find(space + summary)), _text(elem.find(f"{space}title")), category))
    return out


def _explode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        out = []
        for feed_id, url, xml in zip(pdf["feed_id"], pdf["url"], pdf["xml"]):
            for pos, (summary, title, category) in enumerate(feed_entries(xml or "")):
                out.append((int(feed_id), pos, summary, title, category, url))
        if out:
            yield pd.DataFrame(out, columns=["feed_id", "position", "summary", "title", "category", "url"]).astype(
                {"feed_id": "int64", "position": "int32"})


def entry_items(feeds: DataFrame, category_labels: dict[str, str] | None = None) -> DataFrame:
    """Every entry: feed_id, position, text (stripped, may be empty), label, url."""
    labels = CATEGORY_LABELS if category_labels is None else category_labels
    ship_package(feeds.sparkSession)
    raw = feeds.select("feed_id", "url", "xml").mapInPandas(
        _explode, "feed_id long, position int, summary string, title string, category string, url string")
    text = F.when(F.length("summary") > 0, F.col("summary")).otherwise(F.col("title"))
    return raw.select("feed_id", "position", tx.strip_ws(text).alias("text"),
                      map_lookup(labels, F.col("category")).alias("label"), "url")


def extract_feed_entries(feeds: DataFrame, category_labels: dict[str, str] | None = None) -> DataFrame:
    """Corpus rows of feed entries: feed_id, position, text, label, source ('rss:' + url)."""
    items = entry_items(feeds, category_labels).filter(F.length("text") > 0)
    return items.select("feed_id", "position", "text", "label",
                        F.concat(F.lit("rss:"), F.col("url")).alias("source"))
