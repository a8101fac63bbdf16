"""Corpus profiling: summary, value shares, length descriptions and
histograms, per-class box statistics, top words and script mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions import text as tx
from corpusmill.operators.stats import value_histogram

# Stop words removed before counting top words.
STOP_WORDS = [
    "the", "a", "an", "and", "or", "but", "in", "on", "at", "to", "for", "of", "with", "is", "are", "was",
    "were", "be", "been", "has", "have", "had", "it", "this", "that", "they", "i", "he", "she", "we", "you",
    "not", "no", "br", "its", "as", "by", "from", "his", "her", "their", "my", "me", "him", "so", "if",
    "would", "do", "did", "does", "can", "could", "will", "what", "which", "who", "about", "just", "more",
    "also", "when", "there", "one", "all", "very", "up", "out", "than", "into", "even", "some", "only",
    "other", "after", "how", "any", "your", "them", "then", "these", "those", "am", "each", "over", "such",
    "through",
]


def corpus_summary(df: DataFrame) -> DataFrame:
    """Rows, sources, labeled/unlabeled rows, mean chars and words, nulls."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source").alias("n_sources"),
        F.count("label").alias("n_labeled"),
        F.count_if(F.col("label").isNull()).alias("n_unlabeled"),
        F.avg(tx.char_length("text")).alias("mean_chars"),
        F.avg(tx.word_count("text")).alias("mean_words"),
        F.count_if(F.col("text").isNull()).alias("n_null_text"),
        F.count_if(F.col("label").isNull()).alias("n_null_label"))


def value_shares(df: DataFrame) -> DataFrame:
    """Count, percent and rank of rows per label (null as 'unlabeled') and per source."""
    long = df.select(F.array(
        F.struct(F.lit("label").alias("dimension"), F.coalesce("label", F.lit("unlabeled")).alias("value")),
        F.struct(F.lit("source").alias("dimension"), F.col("source").alias("value"))).alias("d"))
    counts = long.select(F.inline("d")).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    w_total = Window.partitionBy("dimension")
    w_rank = Window.partitionBy("dimension").orderBy(F.desc("n"), F.asc("value"))
    return counts.select(
        "dimension", "value", "n",
        F.bround(F.col("n") / F.sum("n").over(w_total) * 100, 1).alias("pct"),
        F.row_number().over(w_rank).alias("rank"))


def length_describe(df: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles, max of chars and words of non-null texts."""
    base = df.filter(F.col("text").isNotNull()).select(
        tx.char_length("text").alias("chars"), tx.word_count("text").alias("words"))
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = []
    for m in ("chars", "words"):
        aggs += [F.count(m).alias(f"{m}_count"), F.avg(m).alias(f"{m}_mean"),
                 F.stddev_samp(m).alias(f"{m}_std"), F.min(m).alias(f"{m}_min"),
                 F.percentile(m, probs).alias(f"{m}_q"), F.max(m).alias(f"{m}_max")]
    row = base.agg(*aggs)
    parts = []
    for m in ("chars", "words"):
        q = F.col(f"{m}_q")
        parts.append(row.select(
            F.lit(m).alias("measure"), F.col(f"{m}_count").cast("long").alias("count"),
            F.col(f"{m}_mean").cast("double").alias("mean"), F.col(f"{m}_std").cast("double").alias("std"),
            F.col(f"{m}_min").cast("double").alias("min"), q[0].alias("q25"), q[1].alias("q50"),
            q[2].alias("q75"), F.col(f"{m}_max").cast("double").alias("max")))
    return parts[0].unionByName(parts[1])


def equal_width_histogram(values: DataFrame, series: str, bins: int,
                          value_range: tuple[float, float] | None = None) -> DataFrame:
    """Equal-width histogram of column ``v`` (non-null) with every bin present.

    ``lo``/``hi`` are the min and max (widened by 0.5 each way when equal);
    bin b covers [lo + b w, lo + (b + 1) w), the last bin also holding hi.
    Columns: series, bin, bin_lo, bin_hi, n.
    """
    v = F.col("v").cast("double")
    hist = values.filter(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))
    spark = values.sparkSession
    if value_range is None:
        rng = hist.agg(F.min("v").cast("double").alias("mn"), F.max("v").cast("double").alias("mx")).first()
        if rng is None or rng["mn"] is None:
            return spark.createDataFrame([], "series string, bin int, bin_lo double, bin_hi double, n long")
        value_range = (rng["mn"], rng["mx"])
    lo, hi = value_range
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((v - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
    counts = hist.groupBy(b.alias("bin")).agg(F.sum("cnt").alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
                .select(F.lit(series).alias("series"), "bin",
                        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lo"),
                        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_hi"),
                        F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def length_histogram(df: DataFrame, char_clip: int = 5000, word_clip: int = 800, bins: int = 50) -> DataFrame:
    """Histograms of chars clipped at ``char_clip`` and words clipped at ``word_clip``.

    One pass counts the texts per clipped length; each series then holds at
    most as many lengths as its clip value, which are binned in one row.
    """
    series = F.create_map(F.lit("chars"), F.least(tx.char_length("text"), F.lit(char_clip)),
                          F.lit("words"), F.least(tx.word_count("text"), F.lit(word_clip)))
    counts = (df.filter(F.col("text").isNotNull()).select(F.explode(series).alias("series", "v"))
                .groupBy("series", "v").agg(F.count(F.lit(1)).alias("cnt")))
    one = F.min("v") == F.max("v")
    lengths = counts.groupBy("series").agg(
        (F.min("v") - F.when(one, 0.5).otherwise(0.0)).alias("lo"),
        (F.max("v") + F.when(one, 0.5).otherwise(0.0)).alias("hi"),
        F.collect_list(F.struct(F.col("v").cast("double").alias("v"), "cnt")).alias("values"))
    span = F.col("hi") - F.col("lo")
    width = span / bins

    def bin_of(v: Column) -> Column:
        return F.least(F.floor((v - F.col("lo")) * float(bins) / span), F.lit(bins - 1))

    each = lengths.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    n = F.aggregate("values", F.lit(0).cast("long"),
                    lambda acc, x: acc + F.when(bin_of(x["v"]) == F.col("bin"), x["cnt"]).otherwise(0))
    return each.select("series", "bin", (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
                       (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"), n.alias("n"))


def length_by_class(df: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics of word count per label."""
    base = df.filter(F.col("text").isNotNull() & F.col("label").isNotNull())
    hist = value_histogram(base, tx.word_count("text"), ["label"])
    q = hist.groupBy("label").agg(
        F.sum("cnt").alias("n"),
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt")).alias("qs"))
    q = q.select("label", "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                 F.col("qs")[2].alias("q3"))
    lo = F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))
    j = hist.join(q, "label", "inner")
    box = j.groupBy("label").agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("whisker_lo"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("whisker_hi"))
    joined = hist.join(box, "label", "inner").groupBy("label").agg(
        F.sum(F.when((F.col("v") < F.col("whisker_lo")) | (F.col("v") > F.col("whisker_hi")), F.col("cnt"))
              .otherwise(0)).alias("n_fliers"))
    return (q.join(box, "label", "inner").join(joined, "label", "inner")
             .select("label", F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                     F.col("whisker_lo").cast("long").alias("whisker_lo"),
                     F.col("whisker_hi").cast("long").alias("whisker_hi"),
                     F.col("n_fliers").cast("long").alias("n_fliers")))


def content_words(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per content word occurrence (ASCII runs, longer than 2, not a stop word)."""
    by = by or []
    # explode_outer: an inner explode would make Spark re-run the word regex
    # in an inferred non-empty-array filter.
    words = df.select(*by, F.explode_outer(tx.ascii_words("text")).alias("word"))
    return words.filter(F.col("word").isNotNull() & (F.length("word") > 2) & ~F.col("word").isin(STOP_WORDS))


def top_words(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent content words, ties by word."""
    counts = content_words(df.filter(F.col("text").isNotNull())).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    # The ranking window runs over the k kept rows only.
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).alias("rank"),
                      "word", "n")


def top_words_by_class(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent content words within each label."""
    base = df.filter(F.col("text").isNotNull() & F.col("label").isNotNull())
    counts = content_words(base, ["label"]).groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("label").orderBy(F.desc("n"), F.asc("word"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("label", "rank", "word", "n")


def _script(text: Column) -> Column:
    """Whether a text holds Cyrillic letters, Latin ones, both or neither."""
    cyr, lat = text.rlike(r"[\p{IsCyrillic}&&\p{L}]"), text.rlike(r"[\p{IsLatin}&&\p{L}]")
    return F.when(cyr & lat, "mixed").when(cyr, "cyrillic").when(lat, "latin").otherwise("none")


def language_mix_by_source(df: DataFrame) -> DataFrame:
    """Texts and share of texts per source and script."""
    counts = (df.filter(F.col("text").isNotNull()).groupBy("source", _script(F.col("text")).alias("script"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.select("source", "script", "n",
                         (F.col("n") / F.sum("n").over(Window.partitionBy("source"))).alias("share"))


def label_spelling_report(df: DataFrame) -> DataFrame:
    """Raw label spellings per trimmed lower-case form, and those that the
    label map does not yet turn into the form's canonical label."""
    per_label = df.filter(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    form = F.lower(tx.strip_ws("label"))
    rows = per_label.select("label", "n", form.alias("form"), tx.normalize_label("label").alias("now")).withColumn(
        "canonical", tx.normalize_label("form"))
    return rows.groupBy("form", "canonical").agg(
        F.sum("n").alias("n_rows"), F.array_sort(F.collect_list("label")).alias("spellings"),
        F.array_sort(F.collect_list(F.when(F.col("now") != F.col("canonical"), F.col("label")))).alias("to_map"))


def script_mix(df: DataFrame) -> DataFrame:
    """Share of texts with Cyrillic letters only, Latin only, both or neither."""
    base = df.filter(F.col("text").isNotNull())
    counts = base.groupBy(_script(F.col("text")).alias("script")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(F.lit(1))
    return counts.select("script", "n", (F.col("n") / F.sum("n").over(w)).alias("share"))


def raw_and_cleaned_lengths(raw: DataFrame, cleaned: DataFrame, clip: int = 5000, bins: int = 50) -> DataFrame:
    """Character lengths (clipped at ``clip``) of raw and cleaned texts in the
    same equal-width bins, so the two distributions can be compared bin by
    bin. Columns: series ('raw' or 'cleaned'), bin, bin_lo, bin_hi, n."""
    a = raw.filter(F.col("text").isNotNull()).select(F.least(tx.char_length("text"), F.lit(clip)).alias("v"))
    b = cleaned.filter(F.col("text").isNotNull()).select(F.least(tx.char_length("text"), F.lit(clip)).alias("v"))
    rng = a.unionByName(b).agg(F.min("v").cast("double").alias("mn"), F.max("v").cast("double").alias("mx")).first()
    if rng is None or rng["mn"] is None:
        return raw.sparkSession.createDataFrame([], "series string, bin int, bin_lo double, bin_hi double, n long")
    lo, hi = rng["mn"], rng["mx"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return equal_width_histogram(a, "raw", bins, (lo, hi)).unionByName(
        equal_width_histogram(b, "cleaned", bins, (lo, hi)))
