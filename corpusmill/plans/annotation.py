"""Annotation jobs over ``corpus``, ``label_requests``, ``label_responses``
and ``review_exports``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corpusmill.operators import annotate as ops
from corpusmill.plans.documents import write_json_document
from corpusmill.session import scratch_dir, stage_table
from corpusmill.sources.tables import read_table


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_label_responses(read_table(spark, root, "label_requests"),
                                     read_table(spark, root, "label_responses"))


def build_label_batches(spark: SparkSession, root: str) -> DataFrame:
    """Numbered request bodies of ten consecutive non-blank texts."""
    return ops.build_batches(read_table(spark, root, "corpus"))


def parse_label_responses(spark: SparkSession, root: str) -> DataFrame:
    """Label, confidence, dispute flag and status per requested row."""
    return _parsed(spark, root)


def class_exemplars(spark: SparkSession, root: str) -> DataFrame:
    """Up to five confident example texts per automatic label."""
    return ops.class_exemplars(_parsed(spark, root), read_table(spark, root, "corpus"))


def annotation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Label counts, confidence mean and median, disputed share."""
    return ops.annotation_summary(_parsed(spark, root))


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement and Cohen's kappa of source and automatic labels."""
    return ops.label_agreement(_parsed(spark, root), read_table(spark, root, "corpus"))


def export_review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Review tasks for rows with confidence below 0.7, written as one JSON
    document for the review tool."""
    tasks = stage_table(ops.review_tasks(_parsed(spark, root), read_table(spark, root, "corpus")), "review_tasks")
    write_json_document(tasks, f"{scratch_dir(spark, 'review_queue')}/tasks.json")
    return tasks


def parse_review_export(spark: SparkSession, root: str) -> DataFrame:
    """Chosen label of every reviewed task."""
    return ops.parse_review_export(read_table(spark, root, "review_exports"))


def merge_review_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Annotated corpus with human review choices merged in."""
    corpus = read_table(spark, root, "corpus")
    annotated = ops.annotated_corpus(corpus, _parsed(spark, root))
    reviews = ops.parse_review_export(read_table(spark, root, "review_exports"))
    return ops.merge_review_corrections(annotated, reviews)


def remap_and_adopt_labels(spark: SparkSession, root: str) -> DataFrame:
    """Swap inverted classes of hf:reviews_main and adopt source labels."""
    return ops.remap_and_adopt(read_table(spark, root, "corpus"))


def label_unlabeled_only(spark: SparkSession, root: str) -> DataFrame:
    """Source labels kept; automatic labels only where none exists."""
    return ops.label_unlabeled_only(read_table(spark, root, "corpus"), _parsed(spark, root))


def confidence_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bin histogram of automatic-label confidence."""
    return ops.confidence_histogram(_parsed(spark, root))


def run_annotation_round(spark: SparkSession, corpus: DataFrame, requests: DataFrame, responses: DataFrame,
                         exports: DataFrame, out_dir: str, threshold: float = ops.DISPUTE_THRESHOLD) -> DataFrame:
    """The whole labeling job, writing its tables under ``out_dir``:

    raw_replies/  the replies exactly as received (before any parsing),
    failed_batches/  batches without a usable reply,
    review_tasks.json  the review queue, one JSON array,
    annotation_summary/  the summary before review corrections,
    labeled/  the annotated corpus after merging review choices.

    ``out_dir`` must not hold these tables yet; a rerun with the same inputs in
    another folder gives the same tables. Returns the labeled table read back.
    """
    raw_path = os.path.join(out_dir, "raw_replies")
    responses.write.parquet(raw_path)
    stored = spark.read.parquet(raw_path)
    parsed = ops.parse_label_responses(requests, stored, threshold=threshold)
    parsed_path = os.path.join(out_dir, "parsed_replies")
    parsed.write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    parsed.filter("status = 'failed'").select("batch_id").distinct() \
        .write.parquet(os.path.join(out_dir, "failed_batches"))
    write_json_document(ops.review_tasks(parsed, corpus, threshold), os.path.join(out_dir, "review_tasks.json"))
    ops.annotation_summary(parsed, threshold).write.parquet(
        os.path.join(out_dir, "annotation_summary"))
    annotated = ops.annotated_corpus(corpus, parsed)
    merged = ops.merge_review_corrections(annotated, ops.parse_review_export(exports))
    labeled_path = os.path.join(out_dir, "labeled")
    merged.write.parquet(labeled_path)
    return spark.read.parquet(labeled_path)


def annotation_round(spark: SparkSession, root: str) -> DataFrame:
    """Whole labeling job over the stored replies and review export."""
    return run_annotation_round(
        spark, read_table(spark, root, "corpus"), read_table(spark, root, "label_requests"),
        read_table(spark, root, "label_responses"), read_table(spark, root, "review_exports"),
        scratch_dir(spark, "annotation_round"))


# Reference SQL (DuckDB dialect) for the label remapping job.
REMAP_AND_ADOPT_LABELS_SQL = """
with m(k, v) as (values ('positive', 'pos'), ('1', 'pos'), ('true', 'pos'),
                        ('negative', 'neg'), ('0', 'neg'), ('false', 'neg')),
c as (select row_id, source, coalesce(m.v, label) as label from corpus left join m on lower(corpus.label) = m.k),
s as (select row_id, case when source = 'hf:reviews_main' and label = 'pos' then 'neg'
                          when source = 'hf:reviews_main' and label = 'neg' then 'pos' else label end as label from c)
select row_id, label, label as auto_label, case when label is not null then 1.0::double end as confidence,
       case when label is not null then false end as is_disputed
from s
"""

PARSE_REVIEW_EXPORT_SQL = """
with l as (select export_seq, id, data.text as text,
                  case when annotations is not null then annotations else completions end as lst
           from review_exports),
last as (select export_seq, id, text, lst[len(lst)] as entry from l where lst is not null and len(lst) > 0),
hit as (select export_seq, id, text,
               list_filter(entry.result, lambda r: r.type = 'choices' and len(r.value.choices) > 0) as h
        from last)
select export_seq, id, text, h[1].value.choices[1] as choice from hit where len(h) > 0
"""


def new_label_proposals(spark: SparkSession, root: str) -> DataFrame:
    """Labels the annotator invented; the labeled rows are written as well."""
    labeled = ops.parse_label_responses(read_table(spark, root, "label_requests"),
                                        read_table(spark, root, "label_responses"), allow_new_labels=True)
    return ops.new_label_proposals(stage_table(labeled, "open_labels"))


def batches_to_retry(spark: SparkSession, root: str) -> DataFrame:
    """Batches without a usable reply and the requests to send again."""
    return ops.batches_to_retry(*(read_table(spark, root, n) for n in ("corpus", "label_requests", "label_responses")))


def review_changes_by_confidence(spark: SparkSession, root: str) -> DataFrame:
    """How often review overturns the automatic label, by confidence."""
    return ops.review_changes_by_confidence(read_table(spark, root, "corpus"), _parsed(spark, root),
                                            ops.parse_review_export(read_table(spark, root, "review_exports")))
