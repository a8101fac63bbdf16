"""Accounts of single rows and texts: what cleaning does to each row, which
texts carry contradictory labels, and which sources have their labels swapped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions import text as tx
from corpusmill.operators.clean import MIN_LENGTH
from corpusmill.operators.joins import join_dimension
from corpusmill.operators.stats import quartile_fences, value_histogram
from corpusmill.session import stage_table


def cleaning_trace(corpus: DataFrame, label_map: dict[str, str] | None = None) -> DataFrame:
    """One row per corpus row: what aggressive cleaning makes of it.

    ``outcome`` is 'kept' or the step that drops the row: 'null_text',
    'exact_duplicate', 'near_duplicate', 'outlier' or 'too_short'.
    ``duplicate_of`` names the first row of an equal text or normalised key. ``length`` is that of
    the cleaned text; ``text_changed`` and ``label_changed`` are false for nulls.
    """
    text, label = tx.clean_text("text"), tx.normalize_label("label", label_map)
    rows = corpus.select("row_id", "label", F.col("text").alias("stored"), text.alias("text"), label.alias("mapped")).select(
        "row_id", tx.content_hash("text").alias("same"), tx.content_hash(tx.norm_key("text")).alias("near"),
        tx.char_length("text").cast("int").alias("length"),
        F.coalesce(F.col("text") != F.col("stored"), F.lit(False)).alias("text_changed"),
        F.coalesce(F.col("mapped") != F.col("label"), F.lit(False)).alias("label_changed"))
    # Hashes and lengths are enough from here on.
    rows = stage_table(rows, "cleaning_trace")
    for key in ("same", "near"):
        first = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.min("row_id").alias(f"first_{key}"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        rows = join_dimension(rows, stage_table(first, f"first_{key}"), [key])
    dropped = (F.when(F.col("same").isNull(), "null_text").when(F.col("first_same") < F.col("row_id"), "exact_duplicate")
                .when(F.col("first_near") < F.col("row_id"), "near_duplicate"))
    rows = stage_table(rows.withColumn("dropped", dropped), "cleaning_trace")
    fences = quartile_fences(value_histogram(rows.where("dropped is null"), F.col("length")), multiplier=1.5).first()
    lower, upper = (fences["lower"], fences["upper"]) if fences and fences["q1"] is not None else (0.0, 0.0)
    outcome = (F.when(F.col("dropped").isNotNull(), F.col("dropped"))
                .when(~F.col("length").between(lower, upper), "outlier")
                .when(F.col("length") < MIN_LENGTH, "too_short").otherwise("kept"))
    original = F.when(F.col("dropped") == "exact_duplicate", F.col("first_same")).when(
        F.col("dropped") == "near_duplicate", F.col("first_near"))
    return rows.select("row_id", outcome.alias("outcome"), original.alias("duplicate_of"), "length", "text_changed", "label_changed")


def conflicting_labels(corpus: DataFrame, label_map: dict[str, str] | None = None) -> DataFrame:
    """Texts, equal after cleaning, lower-casing and collapsing white space, whose
    rows have at least two different labels.

    Per text: ``key``, ``n_rows`` labeled rows, ``n_sources`` of these, the sorted ``labels``, the
    ``majority`` label (null on a tie) and ``kept_label``, that of the first row. Labels are compared by
    canonical value, blank ones count as none. Null and blank texts are left out.
    """
    key = tx.norm_key(tx.clean_text("text"))
    form = F.lower(tx.strip_ws("label"))
    rows = corpus.select("row_id", "source", key.alias("key"), F.when(F.length(form) > 0, tx.normalize_label(form, label_map))
                         .alias("label")).where(F.length("key") > 0)
    # One row per text, label and source: hot texts shrink before any shuffle.
    parts = stage_table(rows.groupBy(tx.content_hash("key").alias("same"), "label", "source").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first")), "label_parts")
    labeled = parts.where("label is not null")
    per_label = labeled.groupBy("same", "label").agg(F.sum("n").alias("n"))
    texts = per_label.groupBy("same").agg(
        F.sum("n").alias("n_rows"), F.array_sort(F.collect_list("label")).alias("labels"),
        F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("less"), "label"))).alias("ranked")).where(F.size("labels") > 1)
    tie = F.col("ranked")[0]["less"] == F.col("ranked")[1]["less"]
    sources = labeled.groupBy("same").agg(F.count_distinct("source").alias("n_sources"))
    kept = parts.groupBy("same").agg(F.min(F.struct("first", "label")).alias("kept"))
    found = texts.join(sources, "same").join(kept, "same").select(
        F.col("kept.first").alias("row_id"), "n_rows", "n_sources", "labels",
        F.when(~tie, F.col("ranked")[0]["label"]).alias("majority"), F.col("kept.label").alias("kept_label"))
    found = stage_table(found, "label_conflicts")
    return corpus.select("row_id", "text").join(found, "row_id").select(
        key.alias("key"), "n_rows", "n_sources", "labels", "majority", "kept_label")


def inverted_sources(corpus: DataFrame, labeled: DataFrame, pair: tuple[str, str] = ("pos", "neg"),
                     label_map: dict[str, str] | None = None) -> DataFrame:
    """Per source, how often its labels and automatic ones (``labeled``: ``row_id,
    auto_label``) are opposite members of ``pair``.

    ``inverted`` is set when that is so for more than half of the ``n_compared`` rows where both
    are in the pair; ``n_corrected`` counts the rows that ``swap_inverted`` then changes.
    """
    rows = corpus.select("row_id", "source", tx.normalize_label("label", label_map).alias("label")).join(
        labeled.select("row_id", "auto_label"), "row_id", "left")
    ours = F.coalesce(F.col("label").isin(*pair), F.lit(False))
    both = ours & F.coalesce(F.col("auto_label").isin(*pair), F.lit(False))
    counts = rows.groupBy("source").agg(F.count_if(both).alias("n_compared"), F.count_if(
        both & (F.col("label") != F.col("auto_label"))).alias("n_opposite"), F.count_if(ours).alias("n_ours"))
    inverted = 2 * F.col("n_opposite") > F.col("n_compared")
    return counts.select("source", "n_compared", "n_opposite", inverted.alias("inverted"),
                         F.when(inverted, F.col("n_ours")).otherwise(0).cast("long").alias("n_corrected"))


def swap_inverted(corpus: DataFrame, sources: DataFrame, pair: tuple[str, str] = ("pos", "neg"),
                  label_map: dict[str, str] | None = None) -> DataFrame:
    """``corpus`` with canonical labels, those of ``pair`` exchanged in inverted ``sources``."""
    wrong = sources.where("inverted").select("source", F.lit(True).alias("__wrong"))
    label = tx.normalize_label("label", label_map)
    other = F.when(label == pair[0], pair[1]).when(label == pair[1], pair[0]).otherwise(label)
    return join_dimension(corpus, wrong, ["source"]).withColumn(
        "label", F.when(F.col("__wrong"), other).otherwise(label)).select(*corpus.columns)
