"""Quality detection over a raw corpus (``row_id, text, label, source,
collected_at``): missing values, duplicates, length statistics and outliers,
blank/short/long texts, encoding noise, label spellings and class balance.

Every measure is an aggregate. Row-level counters and the length histogram
come from one grouped pass; duplicate counts come from two partially
aggregated passes (distinct texts, then distinct keys of those texts), so a
text or key repeated in a third of all rows collapses before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions import text as tx
from corpusmill.operators.stats import moments, quartile_fences, value_histogram

SHORT_CHARS = 20
LONG_CHARS = 5000
NOISY_SUBSTRINGS = ["&amp;", "&#39;", "<br", "&lt;", "&gt;"]


def length_profile(df: DataFrame, by: list[str] | None = None, short: int = SHORT_CHARS,
                   long: int = LONG_CHARS) -> DataFrame:
    """One pass over the corpus: rows per (group, text length) with counters.

    ``v`` is the code-point length (null for null text); ``cnt`` rows,
    ``n_empty`` blank texts, ``n_encoding`` texts with an entity or tag.
    """
    return value_histogram(df, tx.char_length("text"), by, {
        "n_empty": tx.is_blank("text"),
        "n_encoding": tx.has_encoding_noise("text"),
    })


def text_key_counts(df: DataFrame, by: list[str] | None = None, with_punct: bool = False) -> DataFrame:
    """Per group: ``n_texts`` non-null texts, ``n_distinct`` distinct texts,
    ``n_keys`` distinct normalised keys (and ``n_pkeys`` punctuation-free keys)."""
    by = by or []
    key = tx.norm_key("text")
    levels = {"text": F.col("text"), "key": key}
    if with_punct:
        levels["pkey"] = F.btrim(F.regexp_replace(F.regexp_replace(key, r"\p{P}", ""), " +", " "), F.lit(" "))
    texts = (df.filter(F.col("text").isNotNull())
               .groupBy(*by, *[tx.content_hash(c).alias(n) for n, c in levels.items()]).agg(F.count(F.lit(1)).alias("c")))
    # A text has one key, and a key one form without punctuation: each level counts the groups below it.
    keys = texts.groupBy(*by, *[n for n in levels if n != "text"]).agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("d"))
    if with_punct:
        pk = keys.groupBy(*by, "pkey").agg(F.sum("c").alias("c"), F.sum("d").alias("d"), F.count(F.lit(1)).alias("k"))
        return pk.groupBy(*by).agg(F.sum("c").alias("n_texts"), F.sum("d").alias("n_distinct"),
                                   F.sum("k").alias("n_keys"), F.count(F.lit(1)).alias("n_pkeys"))
    return keys.groupBy(*by).agg(F.sum("c").alias("n_texts"), F.sum("d").alias("n_distinct"),
                                 F.count(F.lit(1)).alias("n_keys"))


def _one_row(df: DataFrame, defaults: dict) -> dict:
    row = df.first()
    return {k: (row[k] if row is not None and row[k] is not None else d) for k, d in defaults.items()}


def missing_values(df: DataFrame) -> DataFrame:
    """Nulls per column other than ``label``; only columns that have any."""
    cols = [c for c in df.columns if c != "label"]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column", "n_missing")
    return long.filter(F.col("n_missing") > 0).select("column", F.col("n_missing").cast("long"))


def exact_duplicates(df: DataFrame) -> DataFrame:
    """``n_rows``, ``n_texts`` (non-null) and ``n_duplicates`` = texts - distinct texts."""
    texts = df.groupBy(tx.content_hash("text").alias("text")).agg(F.count(F.lit(1)).alias("c"))
    return texts.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("text").isNotNull(), F.col("c"))), F.lit(0)).cast("long").alias("n_texts"),
        F.count_if(F.col("text").isNotNull()).alias("n_distinct"),
    ).select("n_rows", "n_texts", (F.col("n_texts") - F.col("n_distinct")).alias("n_duplicates"))


def near_duplicates(df: DataFrame) -> DataFrame:
    """``n_near`` = distinct texts - distinct normalised keys."""
    k = _one_row(text_key_counts(df), {"n_distinct": 0, "n_keys": 0})
    return df.sparkSession.createDataFrame([(max(k["n_distinct"] - k["n_keys"], 0),)], "n_near long")


def punct_insensitive_duplicates(df: DataFrame) -> DataFrame:
    """Duplicates at three strictness levels: exact, case/white space, punctuation."""
    k = text_key_counts(df, with_punct=True)
    zero = df.sparkSession.createDataFrame([(0, 0, 0, 0)], "n_texts long, n_distinct long, n_keys long, n_pkeys long")
    k = k.unionByName(zero).groupBy().agg(*[F.sum(c).alias(c) for c in zero.columns])
    return k.select(
        F.col("n_texts").cast("long").alias("n_texts"),
        (F.col("n_texts") - F.col("n_distinct")).cast("long").alias("n_exact"),
        (F.col("n_distinct") - F.col("n_keys")).cast("long").alias("n_near"),
        (F.col("n_keys") - F.col("n_pkeys")).cast("long").alias("n_punct"))


def length_stats(df: DataFrame) -> DataFrame:
    """n, mean, median, min, max, sample std, q1, q3 of code-point length."""
    hist = length_profile(df)
    m = moments(hist)
    q = hist.filter(F.col("v").isNotNull()).agg(
        F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt")).alias("qs"))
    row = {**_one_row(m, {"n": 0, "mean": None, "std": None, "min": None, "max": None}),
           **_one_row(q, {"qs": None})}
    qs = row["qs"] or [None, None, None]
    spark = df.sparkSession
    out = spark.createDataFrame(
        [(row["n"], row["mean"], qs[1], row["min"], row["max"], row["std"], qs[0], qs[2])],
        "n long, mean double, median double, min long, max long, std double, q1 double, q3 double")
    return out.select("n", *[F.bround(c, 1).alias(c) if c in ("mean", "median", "std", "q1", "q3") else F.col(c)
                             for c in ["mean", "median", "min", "max", "std", "q1", "q3"]])


def length_outliers(df: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """q1, q3, fences and the number of lengths strictly outside them."""
    hist = length_profile(df).cache()
    f = _one_row(quartile_fences(hist, multiplier=multiplier),
                 {"q1": None, "q3": None, "lower": None, "upper": None})
    n_out = 0
    if f["q1"] is not None:
        n_out = _one_row(hist.agg(F.sum(F.when((F.col("v") < f["lower"]) | (F.col("v") > f["upper"]),
                                                F.col("cnt")).otherwise(0)).alias("n")), {"n": 0})["n"]
    hist.unpersist()
    return df.sparkSession.createDataFrame(
        [(f["q1"], f["q3"], f["lower"], f["upper"], int(n_out))],
        "q1 double, q3 double, lower double, upper double, n_outliers long")


def empty_short_long(df: DataFrame, short: int = SHORT_CHARS, long: int = LONG_CHARS) -> DataFrame:
    """Blank texts, texts under ``short`` and over ``long`` code points."""
    return df.agg(
        F.count_if(tx.is_blank("text")).alias("n_empty"),
        F.count_if(tx.char_length("text") < short).alias("n_short"),
        F.count_if(tx.char_length("text") > long).alias("n_long"))


def encoding_noise(df: DataFrame) -> DataFrame:
    """Rows whose text holds an HTML entity or a markup tag."""
    return df.agg(F.count_if(tx.has_encoding_noise("text")).alias("n_encoding"))


def inconsistent_labels(df: DataFrame, label_map: dict[str, str] | None = None) -> DataFrame:
    """Distinct raw labels that the label map rewrites to another value."""
    raw = df.select(F.col("label").alias("raw_label")).filter(F.col("raw_label").isNotNull()).distinct()
    mapping = tx.DEFAULT_LABEL_MAP if label_map is None else label_map
    canon = tx.map_lookup(mapping, F.lower("raw_label"))
    return raw.select("raw_label", canon.alias("canonical")) \
        .filter(F.col("canonical").isNotNull() & (F.col("canonical") != F.col("raw_label")))


def class_balance(df: DataFrame) -> DataFrame:
    """Rows per non-null raw label and the max/min imbalance ratio (4 decimals)."""
    counts = df.filter(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    ratio = counts.agg(
        F.when(F.count(F.lit(1)) >= 2, F.bround(F.max("n") / F.min("n"), 4)).otherwise(F.lit(1.0))
        .alias("imbalance_ratio"))
    return _attach_scalar(counts, ratio)


def _attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``."""
    row = one_row.first()
    if row is None:
        return df
    return df.select("*", *[F.lit(row[c]).alias(c) for c in one_row.columns])


def noisy_examples(df: DataFrame, k: int = 5, width: int = 200) -> DataFrame:
    """First ``k`` rows whose text holds common entities or line-break tags."""
    cond = reduce(lambda a, b: a | b, [F.instr("text", s) > 0 for s in NOISY_SUBSTRINGS])
    return (df.filter(F.col("text").isNotNull() & cond)
              .orderBy("row_id").limit(k)
              .select("row_id", F.substring("text", 1, width).alias("snippet")))


def quality_report(df: DataFrame, short: int = SHORT_CHARS, long: int = LONG_CHARS,
                   label_map: dict[str, str] | None = None) -> DataFrame:
    """One-row report combining every detection measure on the same input.

    The corpus is scanned three times: once into the length histogram (with
    blank and noise counters), once for duplicate keys and once for label
    counts; every other figure comes from those small tables.
    """
    spark = df.sparkSession
    hist = length_profile(df, short=short, long=long).cache()
    v = F.col("v").cast("double")
    known = F.col("v").isNotNull()
    summary = hist.agg(
        F.sum("cnt").alias("n_rows"),
        F.sum(F.when(~known, F.col("cnt"))).alias("n_missing_text"),
        F.sum("n_empty").alias("n_empty"),
        F.sum(F.when(F.col("v") < short, F.col("cnt"))).alias("n_short"),
        F.sum(F.when(F.col("v") > long, F.col("cnt"))).alias("n_long"),
        F.sum("n_encoding").alias("n_encoding"),
        F.sum(F.when(known, F.col("cnt"))).alias("n"),
        F.sum(F.when(known, v * F.col("cnt"))).alias("s1"),
        F.sum(F.when(known, v * v * F.col("cnt"))).alias("s2"),
        F.min("v").alias("min"), F.max("v").alias("max"),
        F.percentile(F.when(known, F.col("v")), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                     F.col("cnt")).alias("qs")).first()

    def z(x):
        return 0 if x is None else x
    n = z(summary["n"])
    mean = summary["s1"] / n if n else None
    std = None
    if n >= 2:
        std = max(0.0, (summary["s2"] - summary["s1"] * mean) / (n - 1)) ** 0.5
    qs = summary["qs"] if n else None
    q1 = qs[0] if qs else None
    q3 = qs[2] if qs else None
    lower = upper = None
    n_out = 0
    if q1 is not None:
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        n_out = z(hist.agg(F.sum(F.when((F.col("v") < lower) | (F.col("v") > upper), F.col("cnt")))
                           .alias("n")).first()["n"])
    hist.unpersist()
    keys = _one_row(text_key_counts(df), {"n_texts": 0, "n_distinct": 0, "n_keys": 0})
    labels = df.filter(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n")).cache()
    cls = _one_row(labels.agg(F.count(F.lit(1)).alias("k"), F.max("n").alias("mx"), F.min("n").alias("mn")),
                   {"k": 0, "mx": None, "mn": None})
    n_incons = inconsistent_labels(labels, label_map).count()
    labels.unpersist()

    values = {
        "n_rows": z(summary["n_rows"]), "n_missing_text": z(summary["n_missing_text"]),
        "n_duplicates": keys["n_texts"] - keys["n_distinct"],
        "n_near": max(keys["n_distinct"] - keys["n_keys"], 0),
        "mean": mean, "median": qs[1] if qs else None,
        "min": summary["min"] if n else None, "max": summary["max"] if n else None, "std": std,
        "q1": q1, "q3": q3, "lower": lower, "upper": upper, "n_outliers": n_out,
        "n_empty": z(summary["n_empty"]), "n_short": z(summary["n_short"]), "n_long": z(summary["n_long"]),
        "n_encoding": z(summary["n_encoding"]), "n_classes": cls["k"],
        "imbalance_ratio": (cls["mx"] / cls["mn"]) if cls["k"] >= 2 else 1.0,
        "n_inconsistent": n_incons,
    }
    schema = ("n_rows long, n_missing_text long, n_duplicates long, n_near long, mean double, median double, "
              "min long, max long, std double, q1 double, q3 double, lower double, upper double, "
              "n_outliers long, n_empty long, n_short long, n_long long, n_encoding long, n_classes long, "
              "imbalance_ratio double, n_inconsistent long")
    names = [f.split()[0] for f in schema.split(", ")]
    out = spark.createDataFrame([tuple(values[k] for k in names)], schema)
    rounded = {"mean": 1, "median": 1, "std": 1, "q1": 1, "q3": 1, "imbalance_ratio": 4}
    return out.select(*[F.bround(k, rounded[k]).alias(k) if k in rounded else F.col(k) for k in names])


def quality_by_source(df: DataFrame, short: int = SHORT_CHARS, long: int = LONG_CHARS) -> DataFrame:
    """Per-source duplicates, near duplicates, outliers (own fences), blank,
    short, long and noisy texts, and mean length."""
    by = ["source"]
    hist = length_profile(df, by, short, long).cache()
    fences = quartile_fences(hist, by)
    # One row per (source, length) meets one row per source: both sides are
    # small aggregates, so this join never touches corpus rows.
    with_f = hist.join(fences.select("source", "lower", "upper"), by, "left")
    counts = with_f.groupBy("source").agg(
        F.sum("cnt").alias("n_rows"),
        F.sum(F.when((F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper")), F.col("cnt")).otherwise(0))
        .alias("n_outliers"),
        F.sum("n_empty").alias("n_empty"),
        F.sum(F.when(F.col("v") < short, F.col("cnt")).otherwise(0)).alias("n_short"),
        F.sum(F.when(F.col("v") > long, F.col("cnt")).otherwise(0)).alias("n_long"),
        F.sum("n_encoding").alias("n_encoding"),
        (F.sum(F.col("v") * F.col("cnt")) / F.sum(F.when(F.col("v").isNotNull(), F.col("cnt")))).alias("mean_length"))
    keys = text_key_counts(df, by)
    out = counts.join(keys, by, "left").select(
        "source", F.col("n_rows").cast("long").alias("n_rows"),
        F.coalesce(F.col("n_texts") - F.col("n_distinct"), F.lit(0)).cast("long").alias("n_duplicates"),
        F.coalesce(F.greatest(F.col("n_distinct") - F.col("n_keys"), F.lit(0)), F.lit(0)).cast("long").alias("n_near"),
        F.col("n_outliers").cast("long").alias("n_outliers"), F.col("n_empty").cast("long").alias("n_empty"),
        F.col("n_short").cast("long").alias("n_short"), F.col("n_long").cast("long").alias("n_long"),
        F.col("n_encoding").cast("long").alias("n_encoding"), F.col("mean_length").cast("double").alias("mean_length"))
    return out


COMPARISON_METRICS = ["rows", "exact_duplicates", "near_duplicates", "length_outliers", "empty_texts",
                      "encoding_issues", "short_texts", "imbalance_ratio"]


def comparison_values(report_row) -> dict:
    """The eight compared metrics of one ``quality_report`` row."""
    return {"rows": report_row["n_rows"], "exact_duplicates": report_row["n_duplicates"],
            "near_duplicates": report_row["n_near"], "length_outliers": report_row["n_outliers"],
            "empty_texts": report_row["n_empty"], "encoding_issues": report_row["n_encoding"],
            "short_texts": report_row["n_short"], "imbalance_ratio": report_row["imbalance_ratio"]}


def cleaning_comparison(before: DataFrame, after: DataFrame) -> DataFrame:
    """Eight quality metrics before and after cleaning, with change and percent."""
    b = comparison_values(quality_report(before).first())
    a = comparison_values(quality_report(after).first())
    rows = [(m, float(b[m]), float(a[m])) for m in COMPARISON_METRICS]
    out = before.sparkSession.createDataFrame(rows, "metric string, before double, after double")
    change = F.col("after") - F.col("before")
    return out.select("metric", "before", "after", change.alias("change"),
                      F.when(F.col("before") == 0, F.lit(0.0))
                      .otherwise(F.bround(F.try_divide(change, F.col("before")) * 100, 1)).alias("change_pct"))
