"""Remove passages that an earlier document already holds, exactly.

A window is a fixed number of consecutive words. It is filed under the lowest hash
among its short word runs, its minimiser. Neighbouring windows mostly share their
minimiser, so they travel as one packed string to the bucket of that minimiser;
equal windows meet there wherever they come from. In a bucket, windows are compared
word by word, and each keeps only the smallest document seen so far, so memory
depends on the distinct windows of a bucket and not on how often they occur. Packed
strings that repeat within a task are settled there before anything is sent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.text import documents, slices, utf8

WINDOW, SHORT_RUN = 13, 3
CHUNK_WORDS = 500_000
Key = tuple[int, int]  # document id and a hash of its text, as ids may repeat
Spans = dict[Key, list[tuple[int, int]]]  # first window and number of windows, all to be removed


def minimisers(words: list[bytes], ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one minimiser: first word, number of windows, minimiser.

    ``ends`` holds the word positions at which documents end; no window crosses them.
    """
    short = min(SHORT_RUN, window)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - window + 1
    if n < 1:
        return np.array([], int), np.array([], int), np.array([], np.uint64)
    runs = np.zeros(len(words) - short + 1, np.uint64)
    for k in range(short):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(words) - short + 1 + k]
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(32)
    lowest = runs[:n].copy()
    for k in range(1, window - short + 1):
        np.minimum(lowest, runs[k:k + n], out=lowest)
    whole = np.ones(n, bool)
    for end in ends[:-1]:
        whole[max(0, end - window + 1):end] = False
    first = whole.copy()
    first[1:] &= ~whole[:-1] | (lowest[1:] != lowest[:-1])
    starts = np.flatnonzero(first)
    stops = whole.copy()
    stops[:-1] &= ~whole[1:] | (lowest[1:] != lowest[:-1])
    return starts, np.flatnonzero(stops) - starts + 1, lowest[starts]


def pack_chunk(keys: list[Key], texts: list[list[bytes]], window: int, buckets: int) -> tuple[dict[int, bytes], Spans]:
    """Packed strings per bucket, and spans already known to repeat a smaller document of the chunk."""
    words = [w for text in texts for w in text]
    ends = np.cumsum([len(text) for text in texts])
    starts, sizes, lowest = minimisers(words, ends, window)
    line = b" ".join(words)
    at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    owner = np.searchsorted(ends, starts, side="right")
    own_start = starts - np.concatenate([[0], ends])[owner]
    best: dict[bytes, list] = {}
    spans: Spans = defaultdict(list)
    rows = zip(at[starts].tolist(), (at[starts + sizes + window - 1] - 1).tolist(), owner.tolist(),
               own_start.tolist(), sizes.tolist(), lowest.tolist(), strict=True)
    for begin, end, doc, start, size, minimiser in rows:
        content, key = line[begin:end], keys[doc]
        known = best.get(content)
        if known is None:
            best[content] = [key[0], size, minimiser, (key, start)]
        elif key[0] > known[0]:
            spans[key].append((start, size))
        elif key[0] == known[0]:
            known.append((key, start))
        else:
            for other, other_start in known[3:]:
                spans[other].append((other_start, size))
            known[:] = [key[0], size, minimiser, (key, start)]
    runs = defaultdict(list)
    for content, (_, _, minimiser, *places) in best.items():
        runs[minimiser % buckets] += [(minimiser >> 32, key, start, b"" if n else content)
                                      for n, (key, start) in enumerate(places)]
    return {bucket: pack(found) for bucket, found in runs.items()}, spans


def pack(runs: list[tuple[int, Key, int, bytes]]) -> bytes:
    """Compressed columns: a table of documents, then per run its minimiser, document, start and words."""
    numbers: dict[Key, int] = {}
    owner = [numbers.setdefault(key, len(numbers)) for _, key, _, _ in runs]
    doc, row = np.array(list(numbers), dtype="<i8").T
    columns = (np.array([len(runs), len(doc)], "<i4"), np.diff(doc, prepend=0), row.astype("<i4"),
               np.array([minimiser for minimiser, *_ in runs], "<u4"), np.diff(owner, prepend=0).astype("<i4"),
               np.array([start for _, _, start, _ in runs], "<i4"))
    body = b"".join(column.tobytes() for column in columns) + b"\n".join(content for *_, content in runs)
    return zstandard.ZstdCompressor(level=6).compress(body)


def unpack(data: bytes) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(minimiser, document id, row, start, words) of each packed run."""
    data = zstandard.ZstdDecompressor().decompress(data)
    n, docs = np.frombuffer(data, "<i4", 2).tolist()
    at, columns = 8, []
    for kind, size in (("<i8", docs), ("<i4", docs), ("<u4", n), ("<i4", n), ("<i4", n)):
        columns.append(np.frombuffer(data, kind, size, at))
        at += columns[-1].nbytes
    doc, row, minimiser, owner, start = columns
    owner = np.cumsum(owner)
    content = b""
    for *run, words in zip(minimiser.tolist(), np.cumsum(doc)[owner].tolist(), row[owner].tolist(), start.tolist(),
                           data[at:].split(b"\n"), strict=True):
        content = words or content  # none: the same words again
        yield *run, content


class Bucket:
    """The smallest document of each window of a bucket, as far as its strings have come."""

    def __init__(self, window: int, spans: Spans):
        self.window, self.spans = window, spans
        self.waiting: dict[int, tuple] = {}  # minimisers met once; most are never met again
        self.first: dict[bytes, list] = {}

    def add(self, minimiser: int, *run) -> None:
        earlier = self.waiting.setdefault(minimiser, run)
        if earlier is run:
            return
        if earlier:
            self.waiting[minimiser] = ()
            self._compare(*earlier)
        self._compare(*run)

    def _compare(self, doc: int, row: int, start: int, content: bytes) -> None:
        words = content.split(b" ")
        begins = [0]
        for word in words:
            begins.append(begins[-1] + len(word) + 1)
        for k in range(len(words) - self.window + 1):
            text = content[begins[k]:begins[k + self.window] - 1]
            known = self.first.get(text)
            if known is None:
                self.first[text] = [doc, (row, start + k)]
            elif doc > known[0]:
                self._mark((doc, row), start + k)
            elif doc == known[0]:
                known.append((row, start + k))
            else:
                for other_row, other_start in known[1:]:
                    self._mark((known[0], other_row), other_start)
                known[:] = [doc, (row, start + k)]

    def _mark(self, key: Key, start: int) -> None:
        spans = self.spans[key]
        if spans and spans[-1][0] + spans[-1][1] == start:
            spans[-1] = (spans[-1][0], spans[-1][1] + 1)
        else:
            spans.append((start, 1))


SPAN_FIELDS = {"doc_id": pa.int64(), "row": pa.int64(), "start": pa.int32(), "windows": pa.int32()}


def _span_columns(spans: Spans) -> list[pa.Array]:
    rows = [(*key, *span) for key, found in spans.items() for span in found]
    return [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(SPAN_FIELDS.values())]


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, row, start, windows): stretches of windows that start in a document with a smaller id, too.

    ``docs`` needs ``doc_id``, ``row`` (a 31-bit hash of the text) and ``text``.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 2 * partitions
    names = ["bucket", "packed", *SPAN_FIELDS]

    def to_batch(packed: dict[int, bytes], spans: Spans) -> pa.RecordBatch:
        found = _span_columns(spans)
        none, sent = len(found[0]), len(packed)
        to = pa.array([*packed, *(doc % buckets for doc in found[0].to_pylist())], pa.int32())
        return pa.RecordBatch.from_arrays(
            [to, pa.array([*packed.values(), *[None] * none], pa.binary()),
             *(pa.concat_arrays([pa.nulls(sent, column.type), column]) for column in found)], names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, held = [], [], 0
        for batch in slices(batches):
            for doc, row, text in zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist(), utf8(batch), strict=True):
                words = text.split()
                if len(words) >= window:
                    keys.append((doc, row))
                    texts.append(words)
                    held += len(words)
                if held >= CHUNK_WORDS:
                    yield to_batch(*pack_chunk(keys, texts, window, buckets))
                    keys, texts, held = [], [], 0
        if keys:
            yield to_batch(*pack_chunk(keys, texts, window, buckets))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans: Spans = defaultdict(list)
        current, bucket = None, None
        for batch in slices(batches, 1000):
            sent = batch.column("packed").is_valid()
            settled = batch.filter(pc.invert(sent))
            yield pa.RecordBatch.from_arrays([settled.column(name) for name in SPAN_FIELDS], list(SPAN_FIELDS))
            packed = batch.filter(sent)
            for number, data in zip(packed.column("bucket").to_pylist(), packed.column("packed"), strict=True):
                if number != current:
                    current, bucket = number, Bucket(window, spans)
                for run in unpack(data.as_py()):
                    bucket.add(*run)
                if len(spans) > 20_000:
                    yield pa.RecordBatch.from_arrays(_span_columns(spans), list(SPAN_FIELDS))
                    spans.clear()
        yield pa.RecordBatch.from_arrays(_span_columns(spans), list(SPAN_FIELDS))

    fields = "doc_id long, row long, start int, windows int"
    return (docs.where("doc_id is not null and text is not null").select("doc_id", "row", "text")
            .mapInArrow(send, f"bucket int, packed binary, {fields}").repartition(partitions, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, fields))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in a window of ``window`` words that also starts in a document with a
    smaller ``doc_id``; the remaining words are joined by single spaces. Windows are those of the
    input, not of what is left. Null texts have no words. Rows without ``doc_id`` are left whole and
    take no part in the comparison; rows that share one don't remove each other's words. Columns
    of the three names are replaced.
    """
    kept = docs.drop("n_words", "n_removed", "kept_text")
    columns = kept.columns
    keyed = kept.withColumns({"doc_id": F.col("doc_id").cast("long"), "_row": F.pmod(F.xxhash64("text"), F.lit(1 << 31))})
    spans = repeated_spans(keyed.select("doc_id", F.col("_row").alias("row"), "text"), window)
    found = spans.groupBy(F.col("doc_id").alias("_doc"), F.col("row").alias("_found_row")).agg(
        F.collect_list(F.struct("start", "windows")).alias("_spans"))
    joined = keyed.join(found, (F.col("doc_id") == F.col("_doc")) & (F.col("_row") == F.col("_found_row")), "left") \
        .select(*[f"`{c}`" for c in kept.columns], "_spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, texts = [], [], []
            for text, spans in zip(utf8(batch), batch.column("_spans"), strict=True):
                words = text.split()
                counts.append(len(words))
                if spans.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    start, windows = (column.to_numpy() for column in spans.values.flatten())
                    np.add.at(change, start, 1)
                    np.add.at(change, start + windows + window - 1, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    words = [words[k] for k in np.flatnonzero(~gone)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, columns), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], [*columns, "n_words", "n_removed", "kept_text"])

    schema = keyed.select(*[f"`{c}`" for c in kept.columns], F.lit(0).cast("long").alias("n_words"),
                          F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept_text")).schema
    return joined.mapInArrow(remove, schema)


def passage_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a digest of what is left."""
    cleaned = remove_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
