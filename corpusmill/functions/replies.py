"""Annotator replies as label and confidence items, with Spark's JSON functions.

A reply is usable when its JSON is an array whose first elements, one for
each requested text, are objects without a non-numeric confidence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusmill.functions import text as tx

ITEMS_TYPE = "array<struct<label:string,confidence:double>>"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _whole_json(text: Column) -> Column:
    """The single JSON value that ``text`` consists of, else null. Inside
    brackets, anything around or beside one value shows up as an error or as
    further elements."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return _let(F.try_variant_get(wrapped, "$", "array<variant>"), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0))))


def _unfenced(raw: Column) -> Column:
    """``raw`` without surrounding white space and Markdown code fences."""
    opened = F.regexp_replace(tx.strip_ws(raw), r"\A```[a-z]*\n?", "")
    return F.regexp_replace(tx.strip_ws(opened), r"\n?```\z", "")


def _array_part(text: Column) -> Column:
    """``text`` from its first ``[`` to its last ``]``, null without them."""
    first, last = F.instr(text, "["), F.length(text) + 1 - F.instr(F.reverse(text), "]")
    return F.when((first > 0) & (last > first) & (last <= F.length(text)), F.substring(text, first, last - first + 1))


def _item(element: Column, default_label: str) -> Column:
    """Label and clamped confidence of one element; null when it is unusable."""
    label = F.try_variant_get(element, "$.label", "variant")
    stated = F.try_variant_get(element, "$.confidence", "variant")
    number = F.when(stated.isNull(), F.lit(0.5)).otherwise(F.try_variant_get(element, "$.confidence", "double"))
    usable = F.schema_of_variant(element).startswith("OBJECT") & (F.abs(number) < float("inf"))
    text = F.when(label.isNull(), F.lit(default_label)).when(~F.is_variant_null(label),
        F.coalesce(F.try_variant_get(element, "$.label", "string"), F.to_json(label)))
    return F.when(usable, F.struct(text.alias("label"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), number))
                                   .alias("confidence")))


def parse_reply(raw: Column, expected: Column, default_label: str = "pos") -> Column:
    """The first ``expected`` items of a usable reply as ``ITEMS_TYPE``, else null.

    The reply is read as JSON or, where it is none, from its first ``[`` to
    its last ``]``. A missing label is ``default_label``, a null one stays null,
    a missing confidence is 0.5; numbers beyond the range of a double make the reply unusable.
    """
    def items(value: Column) -> Column:
        listed = F.try_variant_get(value, "$", "array<variant>")
        found = F.transform(F.slice(listed, F.lit(1), F.greatest(expected, F.lit(0)).cast("int")),
                            lambda e: _item(e, default_label))
        return _let(found, lambda f: F.when(~F.exists(f, lambda i: i.isNull()), f))

    return _let(_unfenced(raw), lambda body: _let(
        F.coalesce(_whole_json(body), _whole_json(_array_part(body))), items))
