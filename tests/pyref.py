"""Plain-Python statements of the text rules, written independently of the
Spark expressions, used as oracles in tests."""

from __future__ import annotations

import re

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) \
    + "    　"
_NAMED = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": " "}


def decode(text):
    if text is None:
        return None

    def repl(m):
        body = m.group(1)
        if body.startswith("#"):
            n = int(body[1:])
            if n <= 0x10FFFF and not (0xD800 <= n <= 0xDFFF):
                return chr(n)
            return m.group(0)
        return _NAMED.get(body, m.group(0))
    return re.sub(r"&([A-Za-z]+|#[0-9]+);", repl, text)


def clean(text):
    if text is None:
        return None
    t = decode(text)
    t = re.sub(r"<[^>]{1,60}>", " ", t)
    t = re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]", " ", t)
    t = re.sub("[" + re.escape(WS) + "]{2,}", " ", t)
    return t.strip(WS)


def key(text):
    if text is None:
        return None
    return re.sub("[" + re.escape(WS) + "]+", " ", text.lower()).strip(" ")


def quantile(values, p):
    s = sorted(values)
    pos = p * (len(s) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(s) - 1)
    return s[lo] + (s[hi] - s[lo]) * (pos - lo)
