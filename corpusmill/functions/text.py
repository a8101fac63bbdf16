"""Text column expressions: white space, lengths, words, keys, entity
decoding, markup removal and label normalisation.

Everything here builds Catalyst expressions from Spark built-ins, so the work
stays inside whole-stage code generation. The regular expressions use the
``\\x{..}`` escape, which both Java (Spark) and RE2 (DuckDB) understand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it: U+0009-000D,
# U+001C-001F, U+0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)
WS_CLASS = (r"[\x{9}-\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
NON_WS_RUN = WS_CLASS.replace("[", "[^", 1) + "+"

# An HTML entity: '&', ASCII letters or '#' and decimal digits, ';'.
ENTITY_PATTERN = r"&(?:[A-Za-z]+|#[0-9]+);"
# A markup tag: '<', 1 to 60 characters other than '>', '>'.
TAG_PATTERN = r"<[^>]{1,60}>"
# Control characters replaced by a space during cleaning.
CONTROL_PATTERN = r"[\x{0}-\x{8}\x{b}\x{c}\x{e}-\x{1f}\x{7f}]"

# Named entities decoded by the cleaner (lower case only); nbsp gives a
# plain space.
NAMED_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&nbsp;": " "}

# Default label map, keyed by the lower-cased raw label.
DEFAULT_LABEL_MAP = {"positive": "pos", "1": "pos", "true": "pos",
                     "negative": "neg", "0": "neg", "false": "neg"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space from both ends."""
    return F.btrim(_c(col), F.lit(WS_CHARS))


def is_blank(col: Column | str) -> Column:
    """True for text that is empty after stripping white space (null for null)."""
    return F.length(strip_ws(col)) == 0


def char_length(col: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(_c(col))


def word_count(col: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(_c(col), F.lit(NON_WS_RUN))


def collapse_ws(col: Column | str) -> Column:
    """Replace every white-space run by one space."""
    return F.regexp_replace(_c(col), WS_CLASS + "+", " ")


def norm_key(col: Column | str) -> Column:
    """Case- and white-space-insensitive key: lower case, runs collapsed, trimmed."""
    return F.btrim(collapse_ws(F.lower(_c(col))), F.lit(" "))


def punct_key(col: Column | str) -> Column:
    """``norm_key`` with Unicode punctuation (category P) removed, re-collapsed."""
    return F.btrim(F.regexp_replace(F.regexp_replace(norm_key(col), r"\p{P}", ""), " +", " "),
                   F.lit(" "))


def _decode_token(tok: Column) -> Column:
    digits = F.regexp_extract(tok, r"^&#0*([0-9]*);$", 1)
    numeric = tok.rlike(r"^&#[0-9]+;$")
    code = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))
    valid = numeric & (F.length(digits) <= 7) & (code <= 1114111) & ~code.between(55296, 57343)
    as_char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    expr = F.when(valid, as_char)
    for name, value in NAMED_ENTITIES.items():
        expr = expr.when(tok == name, F.lit(value))
    return expr.otherwise(tok)


def decode_entities(col: Column | str) -> Column:
    """Decode HTML entities in one left-to-right pass.

    The text is cut into tokens that are an entity, a run without '&', or a
    lone '&'; entity tokens are replaced and the tokens joined again, so a
    replacement is never scanned a second time ('&amp;lt;' gives '&lt;').
    """
    c = _c(col)
    tokens = F.regexp_extract_all(c, F.lit(f"({ENTITY_PATTERN}|[^&]+|&)"), 1)
    decoded = F.array_join(F.transform(tokens, _decode_token), "")
    return F.when(F.instr(c, "&") > 0, decoded).otherwise(c)


def clean_text(col: Column | str) -> Column:
    """Decode entities, replace tags and control characters by spaces,
    collapse runs of two or more white-space characters, trim."""
    t = decode_entities(col)
    t = F.regexp_replace(t, TAG_PATTERN, " ")
    t = F.regexp_replace(t, CONTROL_PATTERN, " ")
    t = F.regexp_replace(t, WS_CLASS + "{2,}", " ")
    return strip_ws(t)


def has_encoding_noise(col: Column | str) -> Column:
    """True when the text holds an HTML entity or a markup tag."""
    return _c(col).rlike(ENTITY_PATTERN) | _c(col).rlike(TAG_PATTERN)


def map_lookup(mapping: dict[str, str], key: Column) -> Column:
    """Value of ``key`` in a literal map, null when absent."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def normalize_label(col: Column | str, label_map: dict[str, str] | None = None) -> Column:
    """Canonical label: the map's value for the lower-cased label, else unchanged."""
    mapping = DEFAULT_LABEL_MAP if label_map is None else label_map
    c = _c(col)
    return F.coalesce(map_lookup(mapping, F.lower(c)), c)


def ascii_words(col: Column | str) -> Column:
    """Runs of a-z in the lower-cased text, as an array."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit("([a-z]+)"), 1)


def vocab_tokens(col: Column | str) -> Column:
    """Lower-cased runs of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(r"([\p{L}\p{N}_]{2,})"), 1)


def content_hash(col: str | Column) -> Column:
    """256 bits that stand for a text when equal texts are grouped, so that
    the texts themselves need no shuffle; null stays null."""
    return F.unhex(F.sha2(col, 256))
