"""Tokenised corpora as files: whole texts to token ids, grammar-compressed in
document order, with random access by document or by position."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpusmill.llm.grammar import Block, compress
from corpusmill.session import ship_package

# Characters whose class is beyond doubt: every code point of these ranges is
# a letter, or none is a letter, number or space.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁҊ-ԧא-תぁ-ゖァ-ヺ一-龥가-힣"
SIGNS = "!-/:-@\\[-`{-~¡-©«-±´¶-¸»¿×÷–—‘’“”„†‡•…€™"
UNUSUAL, LETTER, NUMBER, SIGN, TEXT_END, SPACE, OTHER_SPACE = range(7)
# A word and the space before it start a new piece, whatever characters follow.
WORD_START = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?= [^\s\x1c-\x1f\x85])")
PLAIN_WORD = re.compile(" ?[A-Za-z]+")
WORDS_AT_ONCE = 500
CACHE_SIZE = 1_000_000
BLOCK_CHARS = 1 << 20
LONGEST_PIECE = 256
BLOCK_TOKENS = 1 << 20
FRAME_BYTES = 16 << 20


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary as little-endian unsigned
    32-bit integers.

    Such a vocabulary merges only within pieces: contractions, words, numbers
    and signs with the space before them, and runs of spaces. The pieces of
    many texts are found at once and told apart by 64-bit hashes; each distinct
    one is tokenised once and kept in a bounded cache. Texts with characters of
    doubtful class, marker strings or very long pieces go word by word.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.known: dict[int | str, bytes] = {}
        self.line_end, = self.full.encode("\n", add_special_tokens=False).ids
        every = "".join(map(chr, range(0x10000)))
        self.kinds = np.zeros(0x10001, np.uint8)
        for kind, allowed in ((LETTER, LETTERS), (NUMBER, "0-9"), (SIGN, SIGNS), (OTHER_SPACE, "\t-\r"), (SPACE, " ")):
            self.kinds[[m.start() for m in re.finditer(f"[{allowed}]", every)]] = kind
        rng = np.random.default_rng(0)
        self.values = rng.integers(1, 1 << 63, 0x10001, np.uint64)
        self.base = int(rng.integers(1 << 62, 1 << 63)) | 1
        self._extend_powers(BLOCK_CHARS)

    def _extend_powers(self, n: int) -> None:
        """Powers of the hash base and of its inverse, for blocks of ``n`` characters."""
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
        self.powers, self.inverses = powers(self.base), powers(pow(self.base, -1, 1 << 64))

    def _learn(self, keys: list, pieces: list[str]) -> None:
        """Tokenise new pieces, plain words many at a time as lines of one text."""
        rest, words = [], []
        for item in zip(keys, pieces):
            (words if PLAIN_WORD.fullmatch(item[1]) else rest).append(item)
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at:at + WORDS_AT_ONCE]
            text = "\n".join([p for _, p in some]) + "\n"
            ids = np.array(self.full.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            data, start = ids.tobytes(), 0
            for (key, _), end in zip(some, (4 * np.flatnonzero(ids == self.line_end)).tolist(), strict=True):
                self.known[key] = data[start:end]
                start = end + 4
        found = self.full.encode_batch_fast([p for _, p in rest], add_special_tokens=False)
        self.known.update((k, np.array(e.ids, "<u4").tobytes()) for (k, _), e in zip(rest, found))

    def _piece_starts(self, codes: np.ndarray, kind: np.ndarray) -> np.ndarray:
        before, after = np.roll(kind, 1), np.roll(kind, -1)
        before[0] = TEXT_END
        # The last space of a run goes with what follows, the others stay together.
        start = np.where(kind >= SPACE, (before < SPACE) | (after < TEXT_END), (kind != before) & (before != SPACE))
        start |= kind == TEXT_END
        marks = np.flatnonzero((codes == ord("'")) & start)
        if len(marks):
            padded = np.append(codes, [0, 0])
            first, second = padded[marks + 1], padded[marks + 2]
            short = np.isin(first, [*map(ord, "stmd")])
            long = np.isin(first * 256 + second, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
            start[marks[short | long] + 1] = False
            start[marks[short] + 2] = True
            start[marks[long] + 3] = True
        return np.flatnonzero(start)

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        joined = "\n".join(texts) + "\n"
        codes = np.minimum(np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4"), 0x10000)
        if len(codes) >= len(self.powers):
            self._extend_powers(len(codes))
        text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        kind = self.kinds[codes]
        kind[text_ends] = TEXT_END
        starts = self._piece_starts(codes, kind)
        ends = np.append(starts[1:], len(codes))
        values = self.values[codes]
        values[text_ends] = 0
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.powers[:len(codes)])])
        hashes = (total[ends] - total[starts]) * self.inverses[starts]
        piece, distinct = pd.factorize(hashes)
        keys = distinct.tolist()
        if len(self.known) + len(keys) > CACHE_SIZE:
            self.known.clear()
        self.known[0] = b""
        if new := [i for i, k in enumerate(keys) if k not in self.known]:
            some = np.zeros(len(keys), np.int64)
            some[piece] = np.arange(len(piece))
            self._learn([keys[i] for i in new],
                        [joined[a:b] for a, b in zip(starts[some[new]].tolist(), ends[some[new]].tolist())])
        found = [self.known[k] for k in keys]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        spans = sizes[piece]
        reach = np.cumsum(spans)
        places = np.repeat((np.cumsum(sizes) - sizes)[piece] - reach + spans, spans) + np.arange(reach[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[places].tobytes()
        cuts = [0, *(4 * reach[np.searchsorted(starts, text_ends)]).tolist()]
        out = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        odd = np.concatenate([np.flatnonzero(kind == UNUSUAL), starts[ends - starts > LONGEST_PIECE],
                              np.flatnonzero((codes[:-1] == ord("<")) & (codes[1:] == ord("|")))])
        for i in np.unique(np.searchsorted(text_ends, odd)).tolist():
            out[i] = self._encode_words(texts[i])
        return out

    def _encode_words(self, text: str) -> bytes:
        words = WORD_START.split(text)
        if len(self.known) + len(words) > CACHE_SIZE:
            self.known.clear()
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        self._learn(new, new)
        return b"".join(map(self.known.__getitem__, words))

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of every text, a null one counting as empty."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= BLOCK_CHARS:
                yield from self._encode_block(held)
                held, size = [], 0
        if held:
            yield from self._encode_block(held)


_LOADED: dict[str, ByteTokenizer] = {}


def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of ``path``, loaded once per Python worker."""
    if path not in _LOADED:
        _LOADED[path] = ByteTokenizer(path)
    return _LOADED[path]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the token ids of every row, in ascending order of ``id_col``, to a
    new folder ``path``.

    A document is its text's ids and then ``end_id``; a null text counts as
    empty. Null ids come first, rows with equal ids follow the order of a hash
    of their texts. A file row holds whole documents: their ids and lengths, and
    blocks of about a million token ids, each with a grammar of its own. A longer
    document takes several blocks. Other columns are left out.
    ``tokenizer_file`` must exist on every executor.
    """
    ship_package(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]
    end = np.array([end_id], "<u4").tobytes()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_tokenizer(tokenizer_file).encode
        part, written = TaskContext.get().partitionId(), 0
        keys: list = []
        sizes: list[int] = []
        blocks: list[bytes] = []
        held = bytearray()

        def fill(least: int) -> None:
            while len(held) >= 4 * least and held:
                blocks.append(compress(np.frombuffer(bytes(held[:4 * BLOCK_TOKENS]), "<u4")))
                del held[:4 * BLOCK_TOKENS]

        def row() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "start": [written], "ids": [list(keys)], "sizes": [list(sizes)],
                                 "blocks": [list(blocks)]})

        for frame in frames:
            for key, ids in zip(frame.iloc[:, 0].astype(object), encode(frame.iloc[:, 1])):
                ids += end
                keys.append(None if pd.isna(key) else key)
                sizes.append(len(ids) // 4)
                held += ids
                if len(held) >= 4 * BLOCK_TOKENS:
                    fill(BLOCK_TOKENS)
                    fill(1)
                    yield row()
                    written += sum(sizes)
                    keys, sizes, blocks = [], [], []
        if keys:
            fill(1)
            yield row()

    order = [F.col("id"), F.xxhash64("text")]
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange(
        *order).sortWithinPartitions(*order)
    ordered.mapInPandas(run, f"part int, start long, ids array<{kind}>, sizes array<long>, blocks array<binary>"
                        ).write.parquet(path)


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the files with ``start`` counted over the whole corpus. Only a
    token count per written partition reaches the driver."""
    rows = spark.read.parquet(path)
    totals = sorted(map(tuple, rows.groupBy("part").agg(
        F.max(F.col("start") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).collect()))
    before = [0, *accumulate(n for _, n in totals)]
    starts = spark.createDataFrame([(p, b) for (p, _), b in zip(totals, before)], "part int, before long")
    return rows.join(F.broadcast(starts), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files: ``id_col``, ``start`` (token ids of all
    documents before it) and ``ids``, little-endian unsigned 32-bit integers."""
    ship_package(spark)
    placed = _placed(spark, path)
    kind = dict(placed.dtypes)["ids"].removeprefix("array<").removesuffix(">")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start, keys, sizes, blocks in zip(*(frame[c] for c in ("start", "ids", "sizes", "blocks"))):
                rest, held, rows = iter(blocks), bytearray(), []
                sent = 0
                for key, size in zip(keys, sizes.tolist()):
                    while len(held) < 4 * size:
                        held += Block(next(rest)).read()
                    rows.append((key, start, bytes(held[:4 * size])))
                    del held[:4 * size]
                    start += size
                    sent += 4 * size
                    if sent > FRAME_BYTES:
                        yield pd.DataFrame(rows, columns=[id_col, "start", "ids"])
                        rows, sent = [], 0
                yield pd.DataFrame(rows, columns=[id_col, "start", "ids"])

    return placed.select("start", "ids", "sizes", "blocks").mapInPandas(
        run, f"`{id_col}` {kind}, start long, ids binary")


def read_token_ranges(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """Token ids of any ranges of the corpus, such as training windows that a
    sampler drew: ``ranges`` with ``ids`` added, in one row per file row that a
    range touches (``part_start`` orders them).

    ``ranges`` has the long columns ``start`` and ``stop``, and any others but ``part_start``
    and ``ids``. Only the grammar symbols around a range are expanded. Ranges
    beyond the corpus, empty ones and nulls give no row.
    """
    ship_package(spark)
    placed = _placed(spark, path).select(
        F.col("start").alias("part_start"), "blocks",
        (F.col("start") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("part_stop"))
    # Both sides are cut into cells of one block's length, so that an equality joins them.
    cells = [F.floor(F.col(c) / BLOCK_TOKENS) for c in ("part_start", "start")]
    files = placed.withColumn("cell", F.explode(F.sequence(cells[0], F.floor((F.col("part_stop") - 1) / BLOCK_TOKENS))))
    wanted = ranges.where("start < stop and start >= 0").withColumn(
        "cell", F.explode(F.sequence(cells[1], F.floor((F.col("stop") - 1) / BLOCK_TOKENS))))
    near = wanted.join(files, "cell").where("start < part_stop and stop > part_start").where(
        F.col("cell") == F.greatest(*cells)).drop("cell", "part_stop")
    kept = [*ranges.columns, "part_start"]
    fields = ", ".join(f"`{n}` {t}" for n, t in near.dtypes if n in kept)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = []
            for start, stop, at, blocks in zip(*(frame[c] for c in ("start", "stop", "part_start", "blocks"))):
                first, last = max(start - at, 0), stop - at
                ids.append(b"".join(Block(b).read(max(first - n * BLOCK_TOKENS, 0), last - n * BLOCK_TOKENS)
                                    for n, b in enumerate(blocks)
                                    if first < (n + 1) * BLOCK_TOKENS and last > n * BLOCK_TOKENS))
            yield frame.drop(columns="blocks").assign(ids=ids)

    return near.select(*kept, "blocks").mapInPandas(run, f"{fields}, ids binary")
