"""Credentials in texts, and who owns them, with DataFrame functions only.

Candidates are hashed and counted over distinct owners and repositories of
the whole corpus. A value that many owners hold is a copied example; one that
few hold may be live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.arrays import blocks, let, running
from corpusmill.session import stage_table

# kind: (pattern, group that holds the value, least length of the value).
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Unnamed tokens: long runs that mix letters and digits and look random.
OPAQUE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}"
OPAQUE_DISTINCT = 10
# Parts between hyphens and underscores that random tokens are not made of:
# UUIDs, plain words and numbers.
ORDINARY = (r"(?<![A-Za-z0-9])(?:[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[A-Za-z][a-z]*|[A-Z]+|[0-9]+)"
            r"(?![A-Za-z0-9])")
SWITCH = "[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"
KINDS = [*PATTERNS, "opaque"]
MAX_OWNERS = 3
SPAN = "struct<start:int,kind:int,end:int,hash:string>"


def _spans(text: Column, kind: str, pattern: str, group: int, fits: Callable[[Column], Column]) -> Column:
    """Spans of all leftmost non-overlapping matches whose value ``fits``.
    Positions come from the lengths of the matches and of the text between
    them."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(whole, F.length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole

    def placed(m: Column) -> Column:
        ends = running(F.zip_with(F.slice(m["gaps"], F.lit(1), F.size(m["sizes"])), m["sizes"], lambda g, s: g + s),
                       F.lit(0), lambda at, size: at + size)
        return let(ends, lambda end: F.array_compact(F.transform(m["values"], lambda value, i: F.when(
            fits(value), F.struct((F.get(end, i) - F.get(m["sizes"], i)).alias("start"),
                                  F.lit(KINDS.index(kind)).alias("kind"), F.get(end, i).alias("end"),
                                  F.sha2(value, 256).alias("hash"))))))

    matches = F.struct(gaps.alias("gaps"), sizes.alias("sizes"), values.alias("values"))
    return F.when(text.rlike(pattern), let(matches, placed)).otherwise(F.array()).cast(f"array<{SPAN}>")


def _looks_random(token: Column) -> Column:
    """Whether a token is unlikely to be a slug, a name or a UUID.

    What is left of it without ordinary parts must switch often between
    digits, small and capital letters, or the whole token must hardly repeat
    a character. One switch a part is normal, as in names with a number.
    """
    def size(value: Column) -> Column:
        return F.length(F.translate(value, "-_", ""))

    rest = F.regexp_replace(token, ORDINARY, "")
    switches = F.size(F.regexp_extract_all(rest, F.lit(SWITCH), F.lit(0)))
    parts = F.size(F.regexp_extract_all(rest, F.lit("[A-Za-z0-9]+"), F.lit(0)))
    different = F.size(F.array_distinct(F.split(F.translate(token, "-_", ""), "")))
    return (parts > 0) & (((switches - parts >= 3) & (switches * 5 >= size(rest)))
                          | (different * 10 >= size(token) * 9))


def _candidates(text: Column) -> Column:
    """Spans of every kind; unnamed tokens only where they have a fair number
    of different characters and look random."""
    base = F.concat(*[_spans(text, kind, pattern, group, lambda value, least=least: F.length(value) >= least)
                      for kind, (pattern, group, least) in PATTERNS.items()])
    opaque = _spans(text, "opaque", OPAQUE, 0, lambda token: (
        F.size(F.array_distinct(F.split(token, ""))) >= OPAQUE_DISTINCT) & _looks_random(token))
    return F.struct(base.alias("base"), opaque.alias("opaque"))


def _apart(found: Column) -> Column:
    """Named spans, and the unnamed ones outside them.

    In order of their starts, an unnamed span is outside when all named ones
    up to it end before it and all later ones start after it.
    """
    never = F.lit(2**31 - 1)

    def is_named(s: Column) -> Column:
        return s["kind"] < len(PATTERNS)

    def outside(spans: Column) -> Column:
        ended = running(F.transform(spans, lambda s: F.when(is_named(s), s["end"]).otherwise(0)), F.lit(0), F.greatest)
        begun = F.reverse(running(F.reverse(F.transform(spans, lambda s: F.when(is_named(s), s["start"]).otherwise(never))),
                                  never, F.least))
        return let(F.struct(ended.alias("ended"), begun.alias("begun")), lambda near: F.filter(spans, lambda s, i: (
            ~is_named(s) & (F.get(near["ended"], i) <= s["start"]) & (F.get(near["begun"], i) >= s["end"]))))

    mixed = (F.size(found["base"]) > 0) & (F.size(found["opaque"]) > 0)
    unnamed = F.when(mixed, let(F.array_sort(F.concat(found["base"], found["opaque"])), outside)).otherwise(found["opaque"])
    return F.concat(found["base"], unnamed)


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories per candidate hash (``hash, owner,
    repository``). Null owners and repositories are not counted."""
    return candidates.groupBy("hash").agg(F.count_distinct("owner").alias("owners"),
                                          F.count_distinct("repository").alias("repositories"))


def _judged(found: DataFrame, max_owners: int) -> DataFrame:
    """Reported spans per ``text_key``, from ``text_key, owner, repository, candidates``."""
    single = found.select("text_key", "owner", "repository", F.explode("candidates").alias("s"))
    known = stage_table(ownership(single.select("s.hash", "owner", "repository")), "secret_owners")
    judged = (single.select("text_key", "s.*").distinct().join(known, "hash")
              .withColumn("copied", F.col("owners") > max_owners)
              .where((F.col("kind") < len(PATTERNS)) | ~F.col("copied")))
    return judged.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct(
        "start", "kind", "end", "hash", "owners", "repositories", "copied"))).alias("spans"))


def _text_key(doc_id: Column, text: Column) -> Column:
    """128 bits that stand for a text of a document."""
    return F.unhex(F.md5(F.concat_ws(":", doc_id.cast("string"), text)))


def _scanned(docs: DataFrame, id_col: str, owner: Column, repository: Column, text_col: str,
             keep: Column) -> DataFrame:
    """Candidates of every row beside ``keep``, written to the shared folder."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(keep.alias("row"), _text_key(F.col(id_col), text).alias("text_key"),
                       owner.cast("string").alias("owner"), repository.cast("string").alias("repository"),
                       _candidates(text).alias("found"))
    return stage_table(rows.withColumn("candidates", _apart(F.col("found"))).drop("found"), "secrets")


def find_secrets(docs: DataFrame, id_col: str, owner: Column, repository: Column, text_col: str = "text",
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """One row per input row: ``id_col`` and ``spans``, an array of ``start,
    kind, end, hash, owners, repositories, copied``, in order.

    Positions count code points, ``end`` exclusive; ``kind`` is an index into
    ``KINDS``. ``copied`` marks values that more than ``max_owners`` distinct
    owners hold. Unnamed tokens are reported only when they are not copied and
    overlap no named span. Null and empty texts have no spans; repeated rows
    stay, each with the same spans.
    """
    found = _scanned(docs, id_col, owner, repository, text_col, F.col(id_col))
    per_text = _judged(found, max_owners)
    none = F.array().cast(per_text.schema["spans"].dataType)
    return (found.select(F.col("row").alias(id_col), "text_key").join(per_text, "text_key", "left")
            .select(id_col, F.coalesce("spans", none).alias("spans")))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, live: str = "[credential]", copied: str = "[example credential]") -> Column:
    """``text`` with every span replaced; overlapping spans are replaced once.

    Finding a position means counting through the text, so every block of
    spans first cuts out the part of the text that it covers.
    """
    def cuts(done: Column) -> Column:
        """Text to keep before each span, and the mark after it."""
        def cut(s: Column, i: Column) -> Column:
            at = F.coalesce(F.get(done, i - 1), F.lit(0))
            return F.when(s["start"] >= at, F.struct(at.alias("start"), (s["start"] - at).alias("size"), F.when(
                s["copied"], F.lit(copied)).otherwise(F.lit(live)).alias("mark")))
        return F.array_compact(F.transform(spans, cut))

    def replaced(block: Column) -> Column:
        first, last = F.get(block, F.lit(0)), F.element_at(block, -1)
        part = F.substring(text, first["start"] + 1, last["start"] + last["size"] - first["start"])
        return let(part, lambda p: F.array_join(F.transform(block, lambda c: F.concat(
            F.substring(p, c["start"] - first["start"] + 1, c["size"]), c["mark"])), ""))

    def whole(done: Column) -> Column:
        return F.concat(F.array_join(F.transform(blocks(cuts(done)), replaced), ""),
                        F.substring(text, F.element_at(done, -1) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, let(running(spans["end"], F.lit(0), F.greatest), whole)).otherwise(text)


def redact_secrets(docs: DataFrame, id_col: str, owner: Column, repository: Column, text_col: str = "text") -> DataFrame:
    """``docs`` with credentials in ``text_col`` replaced by a mark that tells
    copied examples from values few owners hold. All other columns, null texts
    and texts without credentials stay as they are."""
    rows = _scanned(docs, id_col, owner, repository, text_col, F.struct(*docs.columns))
    # Only rows with candidates are shuffled; all others pass as they are.
    hit = rows.where(F.size("candidates") > 0)
    text = F.col(f"row.{text_col}")
    cleaned = (hit.select("row", "text_key").join(_judged(hit, MAX_OWNERS), "text_key", "left")
               .select(F.when(F.col("spans").isNull(), F.col("row")).otherwise(
                   F.col("row").withField(text_col, redact(text, F.col("spans")))).alias("row")))
    return rows.where(F.size("candidates") == 0).select("row.*").unionByName(cleaned.select("row.*"))
