"""Collection jobs: extraction of each landed source, the merged corpus,
source probes, candidate caps and samples, landed-record validation, the
collect-and-clean entry job and the incremental corpus upsert."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import clean as clean_ops
from corpusmill.operators import quality
from corpusmill.operators.ranking import global_rank
from corpusmill.plans.cleaning import stage
from corpusmill.session import scratch_dir, stage_table
from corpusmill.sources import api, collect, feeds, html_paragraphs, landed
from corpusmill.sources.tables import read_table

COLLECTED_COLUMNS = ["text", "label", "source", "origin_id", "position", "collected_at"]


def _landed(spark, root):
    return read_table(spark, root, "landed_records"), read_table(spark, root, "dataset_classes")


def scan_dataset_records(spark: SparkSession, root: str) -> DataFrame:
    """Corpus rows of landed parquet and jsonl dataset splits. Records whose
    payload is not a JSON object are set aside in a table of their own, with
    their number per dataset beside it."""
    records, classes = _landed(spark, root)
    out = scratch_dir(spark, "dataset_records")
    rejected = os.path.join(out, "unparseable")
    landed.unparseable_records(records).write.parquet(rejected)
    spark.read.parquet(rejected).groupBy("dataset").count().write.parquet(os.path.join(out, "unparseable_counts"))
    return landed.scan_dataset_records(records, classes)


def scan_largest_csv(spark: SparkSession, root: str) -> DataFrame:
    """Corpus rows of each dataset's largest landed CSV file."""
    return landed.scan_largest_csv(read_table(spark, root, "landed_records"))


def extract_page_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """One corpus row per non-empty paragraph of every fetched page."""
    return html_paragraphs.extract_page_paragraphs(read_table(spark, root, "web_pages"))


def scrape_by_selector(spark: SparkSession, root: str) -> DataFrame:
    """Texts of the page elements that a list of specs asks for. Specs with an
    unusable selector are reported in a table of their own."""
    specs = read_table(spark, root, "scrape_specs")
    html_paragraphs.rejected_specs(specs).write.parquet(
        os.path.join(scratch_dir(spark, "scrape_by_selector"), "rejected_specs"))
    return html_paragraphs.scrape_by_selector(read_table(spark, root, "web_pages"), specs)


def extract_api_records(spark: SparkSession, root: str) -> DataFrame:
    """Corpus rows of the records in stored API response bodies. Bodies that
    fail to parse or hold no list are reported in a table of their own."""
    bodies = read_table(spark, root, "api_bodies")
    api.failed_bodies(bodies).write.parquet(os.path.join(scratch_dir(spark, "api_records"), "failed_bodies"))
    return api.extract_api_records(bodies)


def extract_feed_entries(spark: SparkSession, root: str) -> DataFrame:
    """Corpus rows of RSS and Atom feed entries."""
    return feeds.extract_feed_entries(read_table(spark, root, "feed_docs"))


def source_frames(spark, root):
    records, classes = _landed(spark, root)
    return collect.candidate_frames(records, classes, read_table(spark, root, "web_pages"),
                                    read_table(spark, root, "api_bodies"), read_table(spark, root, "feed_docs"))


def gather_candidates(spark: SparkSession, frames: list[tuple[str, DataFrame]], out_dir: str
                      ) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Write each source's candidates under ``out_dir``; skip sources that
    fail or yield nothing. Returns the union of the usable ones and a report
    of (source kind, outcome)."""
    usable, report = [], []
    for name, frame in frames:
        path = os.path.join(out_dir, "candidates", name)
        try:
            frame.write.parquet(path)
            stored = spark.read.parquet(path)
            n = stored.count()
        except Exception as exc:
            report.append((name, f"failed: {type(exc).__name__}"))
            continue
        if n == 0:
            report.append((name, "empty"))
            continue
        report.append((name, f"{n} rows"))
        usable.append(stored)
    if not usable:
        raise RuntimeError("no source yielded any row")
    out = usable[0]
    for df in usable[1:]:
        out = out.unionByName(df)
    return out, report


def run_collection(spark: SparkSession, frames: list[tuple[str, DataFrame]], out_dir: str) -> DataFrame:
    """Merge the sources (earlier ones win per exact text), give every row a
    stable ``row_id`` (its rank by source rank, origin id and position) and
    write the corpus table and the source report under ``out_dir``."""
    candidates, report = gather_candidates(spark, frames, out_dir)
    spark.createDataFrame(report, "source_kind string, outcome string").write \
        .parquet(os.path.join(out_dir, "source_report"))
    collected_at = dt.datetime.now(dt.timezone.utc)
    # Ranking reads the merged rows twice.
    merged = stage_table(collect.merge_first(candidates), "merged_sources")
    with_ids = global_rank(merged, ["rank", "origin_id", "position"], out_col="row_id")
    corpus = with_ids.select("row_id", "text", "label", "source", "rank", "origin_id", "position",
                             F.lit(collected_at).cast("timestamp").alias("collected_at"))
    path = os.path.join(out_dir, "corpus")
    corpus.write.parquet(path)
    return spark.read.parquet(path)


def collect_sources(spark: SparkSession, root: str) -> DataFrame:
    """Whole collection job: every landed source merged into one corpus table."""
    corpus = run_collection(spark, source_frames(spark, root), scratch_dir(spark, "collect"))
    return corpus.select(*COLLECTED_COLUMNS)


def probe_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per source tag, whether its first ten raw items give a usable row."""
    records, classes = _landed(spark, root)
    return collect.probe_sources(records, classes, read_table(spark, root, "web_pages"),
                                 read_table(spark, root, "api_bodies"), read_table(spark, root, "feed_docs"))


def cap_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per-source candidate pool kept before class balancing."""
    return collect.cap_candidates(read_table(spark, root, "corpus"))


def balanced_sample(spark: SparkSession, root: str) -> DataFrame:
    """Per-source class-balanced sample of at most 5000 rows."""
    return collect.balanced_sample(read_table(spark, root, "corpus"))


def landed_record_issues(spark: SparkSession, root: str) -> DataFrame:
    """Per-dataset validation of landed records; problem records are written
    to a quarantine table with their reason."""
    records, classes = _landed(spark, root)
    checks = landed.record_checks(records, classes)
    checks.filter(F.col("reason").isNotNull()).write.parquet(
        os.path.join(scratch_dir(spark, "landed_quarantine"), "quarantine"))
    return landed.landed_record_issues(records, classes)


def run_collect_and_clean(spark: SparkSession, frames: list[tuple[str, DataFrame]], out_dir: str,
                          strategy: str = "balanced") -> DataFrame:
    """Collect, profile, clean with ``strategy``, compare and write.

    Writes under ``out_dir``: corpus (collected rows), quality_report,
    comparison and cleaned. An unknown strategy fails before anything is
    written.
    """
    clean_ops.check_strategy(strategy)
    collected = run_collection(spark, frames, out_dir)
    base = collected.select("row_id", "text", "label", "source", "collected_at")
    quality.quality_report(base).write.parquet(os.path.join(out_dir, "quality_report"))
    cleaned = clean_ops.clean(base, strategy, materialize=stage(spark, "collect_dedup"))
    keyed = cleaned.join(collected.select("row_id", "origin_id", "position"), "row_id", "inner")
    path = os.path.join(out_dir, "cleaned")
    keyed.select("row_id", "source", "origin_id", "position", "text", "label", "collected_at") \
        .write.parquet(path)
    out = spark.read.parquet(path)
    quality.cleaning_comparison(base, out.select("row_id", "text", "label", "source", "collected_at")) \
        .write.parquet(os.path.join(out_dir, "comparison"))
    return out


def collect_and_clean(spark: SparkSession, root: str) -> DataFrame:
    """Entry job: collect every source and clean with the default strategy."""
    out = run_collect_and_clean(spark, source_frames(spark, root), scratch_dir(spark, "collect_and_clean"))
    return out.select("source", "origin_id", "position", "text", "label")


UPSERT_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def upsert_into(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Insert into the corpus table at ``table_path`` the first row of every
    batch text it does not hold yet; rows already there stay unchanged.
    Rerunning with the same batch appends nothing."""
    target = spark.read.parquet(table_path)
    new = clean_ops.dedup_exact(batch.filter(F.col("text").isNotNull())).join(
        target.select("text"), "text", "left_anti")
    new.select(*target.columns).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def upsert_corpus(spark: SparkSession, root: str, cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Corpus rows collected before ``cutoff`` form the stored table; later
    rows arrive as a batch merged in by exact text."""
    corpus = read_table(spark, root, "corpus").filter(F.col("text").isNotNull())
    path = os.path.join(scratch_dir(spark, "upsert"), "corpus")
    # Compared as epoch microseconds, so the session time zone plays no part.
    micros = int(cutoff.timestamp() * 1_000_000)
    before = F.unix_micros("collected_at") < F.lit(micros)
    clean_ops.dedup_exact(corpus.filter(before)).write.parquet(path)
    batch = corpus.filter(~before)
    upsert_into(spark, path, batch)
    return upsert_into(spark, path, batch)


# Reference SQL (DuckDB dialect) for the candidate cap.
CAP_CANDIDATES_SQL = """
with l as (select source, bool_or(label is not null) as labeled from corpus group by source),
r as (select row_id, source, label, row_number() over (partition by source order by row_id) as rn from corpus)
select row_id, r.source, label from r join l using (source)
where rn <= case when labeled then 10000 else 5000 end
"""

BALANCED_SAMPLE_SQL = """
with k as (select source, count(distinct label) as k from corpus where label is not null group by source),
lab as (select c.row_id, c.source, c.label,
               row_number() over (partition by c.source, c.label order by c.row_id) as rn,
               floor(5000 / k.k) as quota
        from corpus c join k using (source) where c.label is not null),
kept as (select row_id, source, label from lab where rn <= quota),
taken as (select source, count(*) as t from kept group by source),
unl as (select row_id, source, label, row_number() over (partition by source order by row_id) as rn
        from corpus where label is null)
select row_id, source, label from kept
union all
select u.row_id, u.source, u.label from unl u left join k using (source) left join taken using (source)
where u.rn <= case when k.k is null then 5000 else 5000 - coalesce(taken.t, 0) end
"""

UPSERT_CORPUS_SQL = """
with c as (select * from corpus where text is not null),
t as (select * from c where collected_at < timestamptz '2026-04-01 00:00:00+00'
      qualify row_number() over (partition by text order by row_id) = 1),
b as (select * from c where collected_at >= timestamptz '2026-04-01 00:00:00+00'
      qualify row_number() over (partition by text order by row_id) = 1)
select row_id, text, label, source, collected_at from t
union all
select row_id, text, label, source, collected_at from b where text not in (select text from t)
"""
