"""Groups of spelling variants: words one edit apart, each led to the most
frequent spelling near it.

Letters are hashed to a few symbols. Two words one edit apart then have reduced
forms that are equal or one edit apart, so the one-edit neighbourhood of a
reduced word, small over so few symbols, joins all candidates by equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.session import stage_table

LETTERS = "A-Za-zÀ-ÿ"
SYMBOLS = 8


def words_of(text: Column, min_length: int = 1) -> Column:
    """Runs of at least ``min_length`` Latin letters, with ASCII capitals
    lower-cased; none for null."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def frequent_words(docs: DataFrame, words_col: str, min_length: int, min_count: int) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words of at least
    ``min_length`` code points and ``min_count`` occurrences in the arrays of
    ``words_col``. Null arrays and words count as none."""
    words = docs.select(F.explode(words_col).alias("word")).where(F.char_length("word") >= min_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def reduced(word: Column, symbols: int = SYMBOLS) -> Column:
    """``word`` with every character replaced by one of a few symbols, from
    ``0`` on; characters other than small Latin letters share the first."""
    letters = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
    signs = F.translate(word, "".join(letters), "".join(chr(ord("0") + ord(c) % symbols) for c in letters))
    return F.regexp_replace(signs, f"[^0-{chr(ord('0') + symbols - 1)}]", "0")


def neighbourhood(word: Column, symbols: int = SYMBOLS) -> Column:
    """``word``, over the reduced alphabet, and all that one deleted, replaced or inserted symbol
    makes of it."""
    signs = F.array(*[F.lit(chr(ord("0") + s)) for s in range(symbols)])
    size = F.char_length(word)

    def edits(last: Column, skipped: int, marks: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(1), last), lambda i: F.transform(
            marks, lambda m: F.concat(F.substring(word, F.lit(1), i - 1), m, F.substring(word, i + skipped, size)))))

    return F.array_distinct(F.concat(F.array(word), edits(size, 1, F.array(F.lit(""))), edits(size, 1, signs),
                                     edits(size + 1, 0, signs)))


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Pairs ``word, near, near_n`` of distinct non-empty words exactly one edit
    (inserted, deleted or replaced code point) apart, in both directions.
    ``words`` has distinct ``word`` and its count ``n``."""
    short = words.where("word <> ''").withColumn("short", reduced(F.col("word"), symbols))
    asked = short.select("word", F.explode(neighbourhood(F.col("short"), symbols)).alias("short"))
    others = short.select("short", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # The planner takes the neighbourhoods for as small as the words and would broadcast them.
    return asked.join(others.hint("shuffle_hash"), "short").where(
        (F.abs(F.char_length("word") - F.char_length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)).drop("short")


def group_variants(words: DataFrame, ratio: int = 5, symbols: int = SYMBOLS) -> DataFrame:
    """``words`` (distinct ``word``, count ``n``) plus ``n_near``, ``form``,
    ``form_n`` and ``root``.

    ``form`` is the most frequent word one edit away (ties: the smallest by
    code point) if it is at least ``ratio`` times as frequent, else null;
    ``root`` is where following forms ends, the word itself if it has none.
    ``ratio`` must be above 1, so that forms lead nowhere in a circle. Null and empty words are left
    out; an empty table gives an empty one.
    """
    words = stage_table(words.where("word <> ''").select("word", "n"), "words")
    best = near_words(words, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = stage_table(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "word_forms")
    # Each round doubles the steps a word has taken towards its root.
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        steps = stage_table(steps.join(further, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "word_roots")
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return found.join(steps.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
