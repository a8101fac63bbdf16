"""Batch annotation: request batches, reply parsing, dispute flags,
summaries, agreement, review export and import, and label merging.

The annotated corpus adds ``auto_label string, confidence double,
is_disputed boolean`` to the corpus. Replies are parsed once per
(batch, attempt); the batch's lowest usable attempt wins.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions import text as tx
from corpusmill.functions.replies import parse_reply
from corpusmill.operators.profile import equal_width_histogram
from corpusmill.operators.ranking import global_rank
from corpusmill.session import ship_package, stage_table

TAXONOMY = ["pos", "neg", "neutral"]
DISPUTE_THRESHOLD = 0.7
EXEMPLAR_CONFIDENCE = 0.85
BATCH_SIZE = 10
TEXT_PREFIX = 500


def build_batches(corpus: DataFrame, batch_size: int = BATCH_SIZE, prefix: int = TEXT_PREFIX) -> DataFrame:
    """Group non-blank texts, in row_id order, into numbered request bodies.

    Columns: batch_no, n_texts, first_row_id, last_row_id, body. The row at
    0-based rank r joins batch r div ``batch_size`` as number r mod
    ``batch_size`` + 1.
    """
    rows = corpus.filter(F.col("text").isNotNull() & ~tx.is_blank("text")).select("row_id", "text")
    ranked = global_rank(rows, "row_id")
    members = ranked.select(
        (F.col("rank0") / batch_size).cast("long").alias("batch_no"),
        (F.col("rank0") % batch_size + 1).cast("int").alias("num"),
        "row_id", F.substring("text", 1, prefix).alias("snippet"))
    grouped = members.groupBy("batch_no").agg(
        F.array_sort(F.collect_list(F.struct("num", "row_id", "snippet"))).alias("m"))
    line = F.transform("m", lambda x: F.concat(x["num"].cast("string"), F.lit(". "), x["snippet"]))
    return grouped.select(
        "batch_no", F.size("m").cast("int").alias("n_texts"),
        F.col("m")[0]["row_id"].alias("first_row_id"), F.element_at("m", -1)["row_id"].alias("last_row_id"),
        F.array_join(line, "\n").alias("body"))


def batch_members(corpus: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The request log of ``build_batches``: batch_id, pos, row_id."""
    rows = corpus.filter(F.col("text").isNotNull() & ~tx.is_blank("text")).select("row_id")
    ranked = global_rank(rows, "row_id")
    return ranked.select((F.col("rank0") / batch_size).cast("long").alias("batch_id"),
                         (F.col("rank0") % batch_size + 1).cast("int").alias("pos"), "row_id")


def usable_replies(requests: DataFrame, responses: DataFrame, default_label: str = TAXONOMY[0]) -> DataFrame:
    """Per batch, the items of its lowest usable attempt.

    Columns: batch_id, attempt, items (array<struct<label, confidence>>).
    Batches without a usable reply are absent.
    """
    m = requests.groupBy("batch_id").agg(F.count(F.lit(1)).alias("m"))
    replies = responses.select("batch_id", "attempt", "raw").dropDuplicates(["batch_id", "attempt"])
    parsed = (replies.join(m, "batch_id", "left")
                     .select("batch_id", "attempt",
                             parse_reply(F.col("raw"), F.coalesce("m", F.lit(0)), default_label).alias("items"))
                     .filter(F.col("items").isNotNull()))
    return parsed.groupBy("batch_id").agg(
        F.min("attempt").alias("attempt"),
        F.min_by("items", "attempt").alias("items"))


def coerce_items(requests: DataFrame, chosen: DataFrame, labels: list[str] | None = None,
                 threshold: float = DISPUTE_THRESHOLD, allow_new_labels: bool = False) -> DataFrame:
    """One row per request: auto_label, confidence, is_disputed, status."""
    labels = labels or TAXONOMY
    default = labels[0]
    lower_map = {lbl.lower(): lbl for lbl in labels}
    j = requests.join(chosen, "batch_id", "left")
    item = F.try_element_at("items", F.col("pos"))
    raw_label = item["label"]
    matched = tx.map_lookup(lower_map, F.lower(raw_label))
    known = matched.isNotNull()
    status = (F.when(F.col("items").isNull(), "failed")
               .when(item.isNull(), "padded")
               .when(known | F.lit(allow_new_labels), "ok")
               .otherwise("unknown_label"))
    missing = F.col("items").isNull() | item.isNull()
    label = (F.when(missing, F.lit(default)).when(known, matched)
              .otherwise(F.coalesce(raw_label, F.lit(default)) if allow_new_labels else F.lit(default)))
    conf = F.when(missing, F.lit(0.0)).otherwise(item["confidence"])
    return j.select("batch_id", "pos", "row_id", label.alias("auto_label"), conf.alias("confidence"),
                    (conf < F.lit(threshold)).alias("is_disputed"), status.alias("status"))


def parse_label_responses(requests: DataFrame, responses: DataFrame, labels: list[str] | None = None,
                          threshold: float = DISPUTE_THRESHOLD, allow_new_labels: bool = False) -> DataFrame:
    """Label, confidence, dispute flag and status per requested row. With
    ``allow_new_labels`` a label outside the taxonomy is kept as it is."""
    reqs = requests.select("batch_id", "pos", "row_id").dropDuplicates(["batch_id", "pos"])
    return coerce_items(reqs, usable_replies(reqs, responses, (labels or TAXONOMY)[0]), labels, threshold,
                        allow_new_labels)


def latest_reply_per_row(parsed: DataFrame) -> DataFrame:
    """For a row requested more than once, the reply of its largest batch_id."""
    return parsed.groupBy("row_id").agg(
        F.max_by(F.struct("auto_label", "confidence", "is_disputed"), "batch_id").alias("r")) \
        .select("row_id", "r.auto_label", "r.confidence", "r.is_disputed")


def annotated_corpus(corpus: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every corpus row with the automatic label of its latest request (or nulls)."""
    return corpus.select("row_id", "text", "label").join(latest_reply_per_row(parsed), "row_id", "left")


def annotation_summary(parsed: DataFrame, threshold: float = DISPUTE_THRESHOLD) -> DataFrame:
    """Label counts with overall mean/median confidence and dispute share."""
    counts = parsed.groupBy("auto_label").agg(F.count(F.lit(1)).alias("n"))
    overall = parsed.agg(
        F.count(F.lit(1)).alias("n_total"), F.avg("confidence").alias("mean_confidence"),
        F.percentile("confidence", 0.5).alias("median_confidence"),
        F.count_if(F.col("confidence") < threshold).alias("n_disputed")).first()
    n_total = overall["n_total"] or 0
    frac = (overall["n_disputed"] / n_total) if n_total else 0.0
    return counts.select("auto_label", "n", F.lit(n_total).cast("long").alias("n_total"),
                         F.lit(overall["mean_confidence"]).cast("double").alias("mean_confidence"),
                         F.lit(overall["median_confidence"]).cast("double").alias("median_confidence"),
                         F.lit(overall["n_disputed"] or 0).cast("long").alias("n_disputed"),
                         F.lit(float(frac)).alias("disputed_frac"))


def confidence_histogram(parsed: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of confidence; columns bin, bin_lo, bin_hi, n."""
    return equal_width_histogram(parsed.select(F.col("confidence").alias("v")), "confidence", bins).drop("series")


def class_exemplars(parsed: DataFrame, corpus: DataFrame, labels: list[str] | None = None,
                    k: int = 5, min_confidence: float = EXEMPLAR_CONFIDENCE) -> DataFrame:
    """Up to ``k`` high-confidence texts per taxonomy label, by row_id."""
    labels = labels or TAXONOMY
    rows = parsed.filter(F.col("auto_label").isin(labels) & (F.col("confidence") >= min_confidence))
    w = Window.partitionBy("auto_label").orderBy("row_id", "batch_id", "pos")
    top = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(corpus.select("row_id", "text"), "row_id", "left") \
        .select("auto_label", F.col("rank").cast("int"), "row_id", "text")


def label_agreement(parsed: DataFrame, corpus: DataFrame, label_map: dict[str, str] | None = None) -> DataFrame:
    """Agreement and Cohen's kappa between canonical source labels and automatic labels."""
    src = corpus.select("row_id", tx.normalize_label("label", label_map).alias("label"))
    both = parsed.join(src, "row_id", "inner").filter(F.col("label").isNotNull() & F.col("auto_label").isNotNull())
    cells = both.groupBy("label", "auto_label").agg(F.count(F.lit(1)).alias("n")).cache()
    tot = cells.agg(F.sum("n").alias("n"), F.sum(F.when(F.col("label") == F.col("auto_label"), F.col("n")))
                    .alias("agree")).first()
    n = tot["n"] or 0
    spark = parsed.sparkSession
    if n == 0:
        cells.unpersist()
        return spark.createDataFrame([(0, 0.0, None)], "n_both long, agreement double, kappa double")
    a = cells.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("na"))
    b = cells.groupBy(F.col("auto_label").alias("c")).agg(F.sum("n").alias("nb"))
    pe = a.join(b, "c", "inner").agg(F.sum(F.col("na") * F.col("nb")).alias("s")).first()["s"] or 0
    cells.unpersist()
    po = (tot["agree"] or 0) / n
    pe = pe / (n * n)
    kappa = None if pe == 1 else (po - pe) / (1 - pe)
    return spark.createDataFrame([(n, float(po), kappa)], "n_both long, agreement double, kappa double")


def review_tasks(parsed: DataFrame, corpus: DataFrame, threshold: float = DISPUTE_THRESHOLD,
                 export_all: bool = False, model_version: str = "auto-annotator") -> DataFrame:
    """Review tasks (one per request below ``threshold``, or all) carrying
    the automatic label as a prediction."""
    rows = parsed if export_all else parsed.filter(F.col("confidence") < threshold)
    j = rows.join(corpus.select("row_id", "text"), "row_id", "left")
    result = F.array(F.struct(F.lit("label").alias("from_name"), F.lit("text").alias("to_name"),
                              F.lit("choices").alias("type"),
                              F.struct(F.array("auto_label").alias("choices")).alias("value")))
    pred = F.array(F.struct(F.lit(model_version).alias("model_version"),
                            F.col("confidence").alias("score"), result.alias("result")))
    return j.select(F.col("row_id").alias("id"), F.struct("text").alias("data"), pred.alias("predictions"))


def parse_review_export(exports: DataFrame) -> DataFrame:
    """Chosen label of each reviewed task: export_seq, id, text, choice."""
    lst = F.when(F.col("annotations").isNotNull(), F.col("annotations")).otherwise(F.col("completions"))
    last = F.try_element_at(lst, F.lit(-1))
    hit = F.filter(last["result"], lambda r: (r["type"] == "choices") & (F.size(r["value"]["choices"]) > 0))
    choice = F.try_element_at(F.try_element_at(hit, F.lit(1))["value"]["choices"], F.lit(1))
    has = F.coalesce(F.size(hit) > 0, F.lit(False))
    return exports.select("export_seq", "id", F.col("data.text").alias("text"), has.alias("has"),
                          choice.alias("choice")).filter("has").drop("has")


def reviewed_rows(corpus: DataFrame, reviews: DataFrame) -> DataFrame:
    """Latest and earliest choice per reviewed row: ``row_id, last_choice, first_choice``.

    A review matches the row with ``row_id = id`` when that row's text equals
    the review's text (or the review has none), else the first row with the
    review's exact text.
    """
    base = corpus.select("row_id", "text")
    by_id = reviews.alias("r").join(base.alias("b"), F.col("r.id") == F.col("b.row_id"), "left").select(
        "r.export_seq", "r.id", F.col("r.text").alias("rtext"), "r.choice",
        F.when(F.col("b.row_id").isNotNull() & (F.col("r.text").isNull() | (F.col("b.text") == F.col("r.text"))),
               F.col("b.row_id")).alias("by_id"))
    # First row per exact text, limited to texts that some review needs.
    wanted = by_id.filter(F.col("by_id").isNull() & F.col("rtext").isNotNull()).select(
        F.col("rtext").alias("text")).distinct()
    first_by_text = (base.join(wanted, "text", "left_semi").groupBy("text")
                         .agg(F.min("row_id").alias("by_text")))
    matched = (by_id.join(first_by_text, by_id["rtext"] == first_by_text["text"], "left")
                    .select("export_seq", "choice", F.coalesce("by_id", "by_text").alias("row_id"))
                    .filter(F.col("row_id").isNotNull()))
    return matched.groupBy("row_id").agg(F.max_by("choice", "export_seq").alias("last_choice"),
                                         F.min_by("choice", "export_seq").alias("first_choice"))


def merge_review_corrections(annotated: DataFrame, reviews: DataFrame) -> DataFrame:
    """Apply review choices to the annotated corpus. Rows that ``reviewed_rows``
    matches take the latest review's choice with
    confidence 1.0, undisputed; a null source label takes the earliest
    review's choice.
    """
    per_row = reviewed_rows(annotated, reviews)
    j = annotated.join(per_row.withColumn("__hit", F.lit(True)), "row_id", "left")
    return j.select(
        "row_id",
        F.when(F.col("__hit") & F.col("label").isNull(), F.col("first_choice")).otherwise(F.col("label")).alias("label"),
        F.when(F.col("__hit"), F.col("last_choice")).otherwise(F.col("auto_label")).alias("auto_label"),
        F.when(F.col("__hit"), F.lit(1.0)).otherwise(F.col("confidence")).alias("confidence"),
        F.when(F.col("__hit"), F.lit(False)).otherwise(F.col("is_disputed")).alias("is_disputed"))


def remap_and_adopt(corpus: DataFrame, inverted_sources: list[str] | None = None,
                    label_map: dict[str, str] | None = None) -> DataFrame:
    """Swap pos/neg for inverted sources, then adopt labels as automatic labels."""
    inverted = inverted_sources if inverted_sources is not None else ["hf:reviews_main"]
    label = tx.normalize_label("label", label_map)
    inv = F.col("source").isin(inverted) if inverted else F.lit(False)
    swapped = F.when(inv & (label == "pos"), "neg").when(inv & (label == "neg"), "pos").otherwise(label)
    c = corpus.select("row_id", swapped.alias("label"))
    has = F.col("label").isNotNull()
    return c.select("row_id", "label", F.when(has, F.col("label")).alias("auto_label"),
                    F.when(has, F.lit(1.0)).alias("confidence"), F.when(has, F.lit(False)).alias("is_disputed"))


def label_unlabeled_only(corpus: DataFrame, parsed: DataFrame, label_map: dict[str, str] | None = None) -> DataFrame:
    """Source label where present (confidence 1.0), else the automatic label."""
    src = corpus.select("row_id", tx.normalize_label("label", label_map).alias("label"))
    j = src.join(latest_reply_per_row(parsed), "row_id", "left").filter(
        F.col("label").isNotNull() | F.col("auto_label").isNotNull())
    has = F.col("label").isNotNull()
    return j.select("row_id", F.when(has, F.col("label")).otherwise(F.col("auto_label")).alias("final_label"),
                    F.when(has, "source").otherwise("annotator").alias("origin"),
                    F.when(has, F.lit(1.0)).otherwise(F.col("confidence")).alias("confidence"))


Annotator = Callable[[str], str | None]
# From requests (batch_no, body) and the number of the attempt to replies (batch_id, raw).
Sender = Callable[[DataFrame, int], DataFrame]


def call_annotator(batches: DataFrame, make_annotator: Callable[[], Annotator], concurrency: int = 1) -> DataFrame:
    """Send each batch body to an annotator once: batch_id, raw (null where the
    call raised or returned nothing).

    ``make_annotator`` runs once per task and returns a function from request
    text to raw reply. A task has up to ``concurrency`` calls under way at a
    time, so the function must then be safe to call from several threads.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        annotate = make_annotator()

        def ask(body: str) -> str | None:
            try:
                return annotate(body)
            except Exception:
                return None

        with ThreadPoolExecutor(concurrency) as pool:
            for pdf in frames:
                yield pd.DataFrame({"batch_id": pdf["batch_no"], "raw": pd.Series(list(pool.map(ask, pdf["body"])), dtype=object)})
    ship_package(batches.sparkSession)
    return batches.select("batch_no", "body").mapInPandas(run, "batch_id long, raw string")


REQUEST = """{body}

Task: {task}. Reply with JSON only, an array that holds one object for every numbered line above, in their order:
[{{"label": LABEL, "confidence": NUMBER}}, ...]
LABEL: one of {labels}{others}
NUMBER: 0 for a mere guess up to 1 for no doubt
"""


def prompt_for(body: str, labels: list[str], task: str = "text classification",
               allow_new_labels: bool = False) -> str:
    """The request text for one batch body: the texts, then the reply format
    that ``functions.replies`` reads."""
    return REQUEST.format(body=body, task=task, labels=json.dumps(labels, ensure_ascii=False),
                          others=", or a short name for a class that is missing there" if allow_new_labels else "")


def label_batches(corpus: DataFrame, send: Sender, raw_path: str, labels: list[str] | None = None,
                  task: str = "text classification", batch_size: int = BATCH_SIZE, threshold: float = DISPUTE_THRESHOLD,
                  attempts: int = 3, backoff_seconds: float = 1.0, allow_new_labels: bool = False) -> DataFrame:
    """Label every non-blank corpus row by sending batches of ``batch_size``
    consecutive rows with ``send``.

    Batches without a usable reply, be it a failed call or one that cannot be
    parsed, are sent again, up to ``attempts`` times. Each attempt's raw
    replies are written to ``raw_path`` before parsing, so a task retried by
    Spark cannot change labels already derived. Labels outside the taxonomy
    become its first one unless ``allow_new_labels`` is set. Returns row_id, batch_id, calls
    (made for the row's batch), auto_label, confidence, is_disputed and status.
    """
    spark = corpus.sparkSession
    labels = labels or TAXONOMY
    batches = build_batches(corpus, batch_size)
    head, tail = prompt_for("\u0000", labels, task, allow_new_labels).split("\u0000")
    prompts = stage_table(batches.select("batch_no", F.concat(F.lit(head), F.col("body"), F.lit(tail)).alias("body")),
                          "label_requests")
    requests = batch_members(corpus, batch_size)
    waiting = prompts
    for turn in range(1, attempts + 1):
        send(waiting, turn).select("batch_id", F.lit(turn).alias("attempt"), "raw").write.parquet(f"{raw_path}/turn={turn}")
        replies = spark.read.parquet(raw_path)
        answered = usable_replies(requests, replies, labels[0]).select(F.col("batch_id").alias("batch_no"))
        waiting = prompts.join(answered, "batch_no", "left_anti")
        if turn == attempts or waiting.isEmpty():
            break
        time.sleep(backoff_seconds * 2 ** (turn - 1))
    parsed = parse_label_responses(requests, replies, labels, threshold, allow_new_labels)
    calls = replies.groupBy("batch_id").agg(F.max("attempt").alias("calls"))
    return parsed.join(calls, "batch_id").select("row_id", "batch_id", "calls", "auto_label", "confidence", "is_disputed", "status")


def auto_label(corpus: DataFrame, make_annotator: Callable[[], Annotator], raw_path: str, concurrency: int = 1,
               **options) -> DataFrame:
    """``label_batches`` through an annotator function, see ``call_annotator``."""
    return label_batches(corpus, lambda requests, _: call_annotator(requests, make_annotator, concurrency), raw_path, **options)


def new_label_proposals(labeled: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Frequency and mean confidence of labels outside the taxonomy, from rows
    labeled with ``allow_new_labels``."""
    new = labeled.filter(~F.col("auto_label").isin(labels or TAXONOMY))
    return new.groupBy(F.col("auto_label").alias("label")).agg(F.count(F.lit(1)).alias("n_rows"),
                                                               F.avg("confidence").alias("mean_confidence"))


def batches_to_retry(corpus: DataFrame, requests: DataFrame, responses: DataFrame, attempts: int = 3,
                     prefix: int = TEXT_PREFIX) -> DataFrame:
    """Requested batches without a usable reply, with the request to send
    again; ``next_attempt`` is null once ``attempts`` are used up."""
    reqs = requests.select("batch_id", "pos", "row_id").dropDuplicates(["batch_id", "pos"])
    open_rows = reqs.join(usable_replies(reqs, responses), "batch_id", "left_anti")
    line = F.concat(F.col("pos").cast("string"), F.lit(". "), F.coalesce(F.substring("text", 1, prefix), F.lit("")))
    bodies = (open_rows.join(corpus.select("row_id", "text"), "row_id", "left")
              .groupBy("batch_id").agg(F.array_sort(F.collect_list(F.struct("pos", line.alias("line")))).alias("m")))
    last = responses.groupBy("batch_id").agg(F.max("attempt").alias("last_attempt"))
    used = F.coalesce("last_attempt", F.lit(0))
    return bodies.join(last, "batch_id", "left").select(
        "batch_id", used.alias("last_attempt"), F.when(used < attempts, used + 1).alias("next_attempt"),
        F.size("m").alias("n_texts"), F.array_join("m.line", "\n").alias("body"))


def review_changes_by_confidence(corpus: DataFrame, parsed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed and overturned automatic labels per confidence band of a tenth."""
    auto = annotated_corpus(corpus, parsed).filter(F.col("auto_label").isNotNull())
    rows = auto.join(reviewed_rows(corpus, reviews), "row_id")
    band = sum((F.col("confidence") >= i / 10).cast("int") for i in range(1, 10))
    changed = F.count_if(F.col("last_choice") != F.col("auto_label"))
    return rows.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_reviewed"), changed.alias("n_changed"),
                                                (changed / F.count(F.lit(1))).alias("changed_share"))
