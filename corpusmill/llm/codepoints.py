"""Texts as arrays of code points, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

BLOCK_CHARS = 2_000_000


def text_blocks(texts: Sequence[str | None], block_chars: int = BLOCK_CHARS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of consecutive whole texts, each followed by a line feed,
    and the place where every text starts (with the end of the block last).
    A text longer than a block is a block of its own."""
    held: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > block_chars:
            yield _joined(held)
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield _joined(held)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    return codes, np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))


@lru_cache(1)
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
