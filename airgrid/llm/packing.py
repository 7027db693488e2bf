"""Pack tokenised documents into fixed-size training windows.

Every task works through its own rows in chunks of a few million tokens, so
there is no shuffle and memory does not grow with the input. In a chunk:

1. Whole windows are cut off long documents; what is left of each document is
   shorter than a window.
2. Those rests are counted in 64 length classes. All combinations of one to
   three classes that fill a window are enumerated, and non-negative least
   squares finds how often to use each so that the histogram is used up.
3. The rounded counts are carried out with real rests; the last one of a window
   is the longest that still fits.
4. Rests left over are laid end to end and cut at window borders. What remains
   at the very end is cut into windows whose sizes are powers of two.

So only the left-over rests are cut, and nearly nothing is padded.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations_with_replacement
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.text import KEPT_TABLES, documents

CLASSES = 64
PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")
# How the byte-level vocabulary separates text before merging byte pairs.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"
MARKERS = {"<|endoftext|>": 50256}
WHITE = [c for c in map(chr, range(0x3001)) if c.isspace()]


class Tokenizer(dict):
    """Byte-level BPE ids as little-endian unsigned 32-bit bytes.

    No token spans the border before a space between other characters than white space, so the
    ids of a text are those of its space-separated parts. Parts repeat a lot; the ids of the first
    ``KEPT`` that a worker meets are kept. Texts where a space adjoins other white space are
    encoded as a whole, as some tokens hold several blanks.
    """

    KEPT = 200_000

    def __init__(self, folder: str):
        import tiktoken

        super().__init__()
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=MARKERS)
        self._plain, self._marked = encoding.encode_ordinary, partial(encoding.encode, allowed_special="all")

    def _bytes(self, text: str) -> bytes:
        ids = self._marked(text) if "<|" in text else self._plain(text)
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, part: str) -> bytes:
        ids = self._bytes(" " + part)
        if len(self) < self.KEPT:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(c in text and (c + " " in text or " " + c in text) for c in WHITE):
            return self._bytes(text)
        first, *rest = text.split(" ")
        return self._bytes(first) + b"".join(map(self.__getitem__, rest))


def tokenizer(folder: str) -> Tokenizer:
    """The worker's tokenizer, read once."""
    if folder not in KEPT_TABLES:
        KEPT_TABLES[folder] = Tokenizer(folder)
    return KEPT_TABLES[folder]


@cache
def combinations(depth: int = 3) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """Every set of up to ``depth`` classes that adds up to a window, largest first, and
    the matrix of how many rests of each class it takes."""
    found = [tuple(sorted(c, reverse=True)) for n in range(1, depth + 1)
             for c in combinations_with_replacement(range(1, CLASSES + 1), n) if sum(c) == CLASSES]
    uses = np.zeros((CLASSES + 1, len(found)))
    for column, classes in enumerate(found):
        np.add.at(uses[:, column], list(classes), 1)
    return found, uses


def repeat_counts(uses: np.ndarray, histogram: np.ndarray, steps: int = 600) -> np.ndarray:
    """x >= 0 that minimises |uses x - histogram|, by accelerated projected gradients."""
    gram, target = uses.T @ uses, uses.T @ histogram
    rate = 1 / np.linalg.norm(uses, 2) ** 2
    x = ahead = np.zeros(uses.shape[1])
    pace = 1.0
    for _ in range(steps):
        new = np.maximum(ahead - rate * (gram @ ahead - target), 0)
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x


def plan_windows(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (document index, start, length) that hold every token once."""
    windows: list[list[tuple[int, int, int]]] = []
    pools: list[list[tuple[int, int]]] = [[] for _ in range(CLASSES + 1)]
    for doc, length in enumerate(lengths):
        windows += [[(doc, start, window)] for start in range(0, length - window + 1, window)]
        if rest := length % window:
            pools[-(-rest * CLASSES // window)].append((rest, doc))
    for pool in pools:
        pool.sort()
    found, uses = combinations()
    counts = repeat_counts(uses, np.array([len(pool) for pool in pools], dtype=float))

    def place(rests: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        return [(doc, lengths[doc] - rest, rest) for rest, doc in rests]

    for column in np.argsort(-counts, kind="stable"):
        *opening, last = found[column]
        for _ in range(int(counts[column] + 0.5)):
            taken: list[tuple[int, int]] = []
            for size in opening:
                if pools[size]:
                    taken.append(pools[size].pop())
            room = window - sum(rest for rest, _ in taken)
            closing = next((pool for pool in (pools[min(last + 1, CLASSES)], pools[last])
                            if pool and pool[0][0] <= room), None)
            if len(taken) < len(opening) or closing is None:
                for rest in taken:
                    insort(pools[-(-rest[0] * CLASSES // window)], rest)
                break
            taken.append(closing.pop(bisect_right(closing, (room, len(lengths))) - 1))
            windows.append(place(taken))

    line = [piece for pool in reversed(pools) for piece in place(pool)]
    left = sum(length for _, _, length in line)
    room, current = 0, []
    for doc, start, length in line:
        while length:
            if not room:
                room = window if left >= window else 1 << (left.bit_length() - 1)
                current = []
                windows.append(current)
            part = min(room, length)
            current.append((doc, start, part))
            start, length, room, left = start + part, length - part, room - part, left - part
    return windows


def pack_documents(docs: DataFrame, tokenizer_dir: str, window: int = 2048, end_id: int = 1,
                   chunk_tokens: int = 2_000_000) -> DataFrame:
    """One row per piece of a document: its place in the document and in a window, and its ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document's ids are
    those of its text followed by ``end_id``, so an empty or null text is one id long. ``ids``
    holds little-endian unsigned 32-bit integers. Rows with the same or no ``doc_id`` are packed
    as separate documents. An empty table gives an empty result. ``window`` must be a power of
    two of 64 or more.
    """
    if window < CLASSES or window & (window - 1):
        raise ValueError("window must be a power of two of 64 or more")
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def packed(ids: list[int | None], tokens: list[bytes], first: int) -> tuple[int, pa.RecordBatch]:
        lengths = [len(t) // 4 for t in tokens]
        windows = plan_windows(lengths, window)
        columns: list[list] = [[] for _ in names]
        for number, pieces in enumerate(windows, first):
            offset = 0
            for doc, start, length in pieces:
                row = (ids[doc], start, length, tokens[doc][4 * start:4 * (start + length)], lengths[doc],
                       number, offset)
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
                offset += length
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
        return first + len(windows), pa.RecordBatch.from_arrays(arrays, names)

    def encode_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_dir).encode
        number = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                tokens.append(encode(text.as_py() or "") + end)
                held += len(tokens[-1]) // 4
                if held >= chunk_tokens:
                    number, out = packed(ids, tokens, number)
                    yield out
                    ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens, number)[1]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode_and_pack, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training windows, with a checksum of its ids."""
    pieces = pack_documents(documents(spark, data_dir), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
