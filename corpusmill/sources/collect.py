"""Collection: the five landed sources as one candidate table, ordered
merging where earlier sources win, source probes, and the per-source
candidate cap and class-balanced sample of the collected corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions.text import content_hash
from corpusmill.operators.joins import join_dimension
from corpusmill.session import stage_table
from corpusmill.sources import api, feeds, html_paragraphs, landed

CANDIDATE_COLUMNS = ["text", "label", "source", "rank", "origin_id", "position"]
LIMIT = 5000


def candidate_frames(records: DataFrame, classes: DataFrame, pages: DataFrame, bodies: DataFrame,
                     feed_docs: DataFrame) -> list[tuple[str, DataFrame]]:
    """The extraction of each source kind with ``rank`` (1-5), ``origin_id``
    and ``position``, in merge order."""
    def shape(df, rank, origin, position):
        return df.select("text", "label", "source", F.lit(rank).alias("rank"),
                         F.col(origin).cast("long").alias("origin_id"), position.cast("int").alias("position"))
    return [
        ("datasets", shape(landed.scan_dataset_records(records, classes), 1, "record_id", F.lit(0))),
        ("csv", shape(landed.scan_largest_csv(records), 2, "record_id", F.lit(0))),
        ("pages", shape(html_paragraphs.extract_page_paragraphs(pages), 3, "page_id", F.col("position"))),
        ("api", shape(api.extract_api_records(bodies), 4, "body_id", F.col("position"))),
        ("feeds", shape(feeds.extract_feed_entries(feed_docs), 5, "feed_id", F.col("position"))),
    ]


def merge_first(candidates: DataFrame) -> DataFrame:
    """One row per exact text: the one with the smallest (rank, origin_id, position)."""
    order = F.struct("rank", "origin_id", "position")
    row = F.struct(*[F.col(c) for c in CANDIDATE_COLUMNS])
    return (candidates.groupBy(content_hash("text")).agg(F.min_by(row, order).alias("r")).select("r.*"))


def _probe_documents(docs: DataFrame, id_col: str, items_of: Callable[[DataFrame], DataFrame], first_n: int) -> DataFrame:
    """``source`` and ``usable`` of sources whose documents (``source``, ``id_col``
    and what ``items_of`` parses) hold any number of items each.

    Documents are parsed in rounds, the first of every source, then the next
    two, four and so on, until ``first_n`` items or a usable one are found; the
    others are never parsed.
    """
    order = Window.partitionBy("source").orderBy(id_col)
    ranked = stage_table(docs.select("source", id_col, F.row_number().over(order).alias("turn")), "probe_order")
    state, last = None, 0
    while True:
        now = ranked.where(F.col("turn").between(last + 1, 2 * last + 1))
        if state is not None:
            now = now.join(state.where("not done").select("source"), "source", "left_semi")
        if now.isEmpty():
            break
        items = items_of(docs.join(now.select(id_col), id_col, "left_semi")).select(
            id_col, "position", F.coalesce(F.length("text") > 0, F.lit(False)).alias("ok"))
        found = now.join(items, id_col, "left")
        place = F.row_number().over(Window.partitionBy("source").orderBy(id_col, "position"))
        found = found.withColumn("n", F.when(F.col("position").isNotNull(), place))
        if state is not None:
            found = found.join(state.select("source", "seen"), "source")
        before = F.lit(0) if state is None else F.col("seen")
        new = found.groupBy("source").agg(F.max(F.coalesce(F.col("n"), F.lit(0)) + before).alias("seen"), F.coalesce(F.max(
            F.col("ok") & (F.col("n") + before <= first_n)), F.lit(False)).alias("usable"))
        new = new.withColumn("done", F.col("usable") | (F.col("seen") >= first_n))
        if state is not None:
            new = new.unionByName(state.join(now.select("source").distinct(), "source", "left_anti"))
        state, last = stage_table(new, "probe_state"), 2 * last + 1
    return ranked.select("source").distinct().withColumn("usable", F.lit(False)) if state is None else state.select("source", "usable")


def probe_sources(records: DataFrame, classes: DataFrame, pages: DataFrame, bodies: DataFrame,
                  feed_docs: DataFrame, first_n: int = 10) -> DataFrame:
    """Per source tag: does any of its first ``first_n`` raw items give a row?"""
    def kept(text):
        return F.coalesce(F.length(text) > 0, F.lit(False))

    def first_records(recs: DataFrame, prefix: str, group: list[str], keys: tuple[list[str], list[str]]) -> DataFrame:
        """The first records of every dataset, conformed after they are picked."""
        order = Window.partitionBy("dataset").orderBy("file_path", "row_no", "record_id")
        first = recs.withColumn("__n", F.row_number().over(order)).filter(F.col("__n") <= first_n)
        roles = landed.field_roles(landed.parse_payload(recs), group, *keys)
        rows = landed.conform(landed.parse_payload(first), roles, group, None)
        return rows.select(F.concat(F.lit(prefix), "dataset").alias("source"), kept(F.col("text")).alias("ok"))

    ds_items = first_records(landed.dataset_records(records), "hf:", ["dataset"],
                             (landed.TEXT_KEYS, landed.LABEL_KEYS))
    csv_items = first_records(landed.largest_csv_records(records), "kaggle:", ["dataset", "file_path"],
                              (landed.CSV_TEXT_KEYS, landed.CSV_LABEL_KEYS))
    first = ds_items.unionByName(csv_items)
    usable = first.groupBy("source").agg(F.max("ok").alias("usable"))
    for prefix, name, docs, id_col, items_of in (
            ("scrape:", "url", pages, "page_id", html_paragraphs.paragraph_items),
            ("api:", "endpoint", bodies, "body_id", api.record_items), ("rss:", "url", feed_docs, "feed_id", feeds.entry_items)):
        tagged = docs.withColumn("source", F.concat(F.lit(prefix), name))
        usable = usable.unionByName(_probe_documents(tagged, id_col, items_of, first_n))
    kind = F.when(F.col("file_format") == "csv", "kaggle:").when(F.col("file_format").isin("parquet", "jsonl"), "hf:")
    sources = (records.filter(kind.isNotNull()).select(F.concat(kind, "dataset").alias("source"))
                 .unionByName(pages.select(F.concat(F.lit("scrape:"), "url").alias("source")))
                 .unionByName(bodies.select(F.concat(F.lit("api:"), "endpoint").alias("source")))
                 .unionByName(feed_docs.select(F.concat(F.lit("rss:"), "url").alias("source")))
                 .distinct())
    return sources.join(usable, "source", "left").select(
        "source", F.coalesce("usable", F.lit(False)).alias("usable"))


def cap_candidates(corpus: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Per source, the 2 x ``limit`` smallest row_ids of a labeled source or
    the ``limit`` smallest of an unlabeled one."""
    labeled = corpus.groupBy("source").agg(F.max(F.col("label").isNotNull()).alias("labeled"))
    w = Window.partitionBy("source").orderBy("row_id")
    ranked = corpus.select("row_id", "source", "label").withColumn("__n", F.row_number().over(w)) \
        .filter(F.col("__n") <= 2 * limit)
    j = join_dimension(ranked, labeled, ["source"], "inner")
    return j.filter(F.col("__n") <= F.when(F.col("labeled"), 2 * limit).otherwise(limit)) \
        .select("row_id", "source", "label")


def balanced_sample(corpus: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Per source: ``limit // k`` smallest row_ids of each of its k labels,
    then spare slots filled with the smallest unlabeled row_ids; with no
    labels, the ``limit`` smallest row_ids."""
    base = corpus.select("row_id", "source", "label")
    per_label = base.filter(F.col("label").isNotNull()).groupBy("source", "label").agg(
        F.count(F.lit(1)).alias("n"))
    per_source = per_label.groupBy("source").agg(F.count(F.lit(1)).alias("k"), F.collect_list("n").alias("ns"))
    quota = F.floor(F.lit(limit) / F.col("k"))
    taken = F.aggregate("ns", F.lit(0).cast("long"), lambda acc, n: acc + F.least(n, quota).cast("long"))
    plan = per_source.select("source", quota.cast("long").alias("quota"),
                             (F.lit(limit) - taken).alias("spare"))
    w_label = Window.partitionBy("source", "label").orderBy("row_id")
    labeled = base.filter(F.col("label").isNotNull()).withColumn("__n", F.row_number().over(w_label)) \
        .filter(F.col("__n") <= limit)
    labeled = join_dimension(labeled, plan, ["source"], "inner").filter(F.col("__n") <= F.col("quota"))
    w_src = Window.partitionBy("source").orderBy("row_id")
    unl = base.filter(F.col("label").isNull()).withColumn("__n", F.row_number().over(w_src)) \
        .filter(F.col("__n") <= limit)
    unl = join_dimension(unl, plan, ["source"], "left").filter(
        F.col("__n") <= F.coalesce(F.col("spare"), F.lit(limit)))
    return labeled.select("row_id", "source", "label").unionByName(unl.select("row_id", "source", "label"))
