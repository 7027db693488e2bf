"""Find and mask secrets, also those behind layers of encoding.

The text itself is the first layer. Each further layer is the one before with its
URL escapes, Unicode escapes, base64 runs and compressed base64 payloads replaced
by what they decode to. Every layer is scanned, and this goes on until nothing
decodes any more or a layer comes back. Each layer knows which stretch of the
original every decoded part stands for, so findings point into the original text.
"""

from __future__ import annotations

import binascii
import re
import zlib
from bisect import bisect_right
from codecs import getincrementaldecoder
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.text import documents, slices

# What counts as a secret, in the order in which kinds are listed.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
LEAST_VALUE = 6

# An escaped escape sign may be escaped again and again; such a chain becomes one sign in one step.
CHAIN = re.compile(r"%25(?:25)+|\\u005[Cc](?:u005[Cc])+")
ESCAPES = re.compile(CHAIN.pattern + r"|(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
URL_SAFE = bytes.maketrans(b"-_", b"+/")
RUN = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-.=%\\"
OVERLAP = 1000  # characters
CONTROL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f]")

FINDING = "array<struct<kind: string, start: long, end: long, encoded: boolean>>"
Segment = tuple[int, int, int, bool]  # start in the layer, start and end in the original, decoded


def scan(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the secrets that stand openly in a text, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)])


def is_compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0


def inflated(pieces: Iterator[bytes], most: int) -> Iterator[bytes]:
    """What compressed data holds, every member of it, in pieces of at most ``most`` bytes."""
    member = zlib.decompressobj(wbits=47)
    for piece in pieces:
        out = b""
        while piece or len(out) == most:
            if member.eof:
                member = zlib.decompressobj(wbits=47)
            try:
                out = member.decompress(piece, most)
            except zlib.error:
                return
            if out:
                yield out
            piece = member.unused_data if member.eof else member.unconsumed_tail
            if member.eof and not piece:
                break


def payload(data: bytes, most: int) -> Iterator[bytes]:
    """The data itself or, if it is compressed, even more than once, what it holds."""
    pieces, outer = iter([data]), None
    while is_compressed(data) and data != outer:
        pieces, outer = inflated(pieces, most), data
        data = next(pieces, b"")
        pieces = chain([data], pieces)
    return pieces


def kinds_within(pieces: Iterator[bytes], most: int) -> set[int]:
    """Numbers of the kinds of secrets in a text that is too large to be held.

    It is cut where no encoded run or value goes on, and each part begins with the end of the one before.
    """
    decode, kinds, text = getincrementaldecoder("utf-8")("replace").decode, set(), ""
    for piece in pieces:
        text += decode(piece)
        cut = len(text.rstrip(RUN))
        if cut >= most:
            kinds |= {kind for _, kind, _, _ in findings(text[:cut], most)}
            text = text[cut - min(cut, OVERLAP):]
    return kinds | {kind for _, kind, _, _ in findings(text, most)}


def decode_run(run: str, room: int, most: int = 1 << 20) -> tuple[str | None, set[int]]:
    """The text behind a base64 run, inflated if it is compressed; None if that is no readable text.

    Of a payload that inflates to more than ``room`` bytes only the kinds of its secrets are returned; it is scanned in
    parts of about ``most`` bytes.
    """
    body = run.rstrip("=").encode().translate(URL_SAFE)
    if len(body) % 4 == 1:
        return None, set()
    data = binascii.a2b_base64(body + b"=" * (-len(body) % 4))
    if is_compressed(data):
        pieces, held = payload(data, most), bytearray()
        for piece in pieces:
            held += piece
            if len(held) > room:
                return "\n", kinds_within(chain([bytes(held)], pieces), most)
        return held.decode("utf-8", "replace") or None, set()
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None, set()
    return text if text and not CONTROL.search(text) else None, set()


def unescape(run: str) -> str | None:
    if CHAIN.fullmatch(run):
        return run[0]
    if run[0] == "%":
        return binascii.unhexlify(run.replace("%", "")).decode("utf-8", "replace")
    units = bytes.fromhex(run.replace("\\u", ""))
    return units.decode("utf-16-be", "replace")


def next_layer(text: str, segments: list[Segment], most: int,
               found: dict[tuple[int, int, int], bool]) -> tuple[str, list[Segment]] | None:
    """The text with its encoded parts decoded, and where its parts come from; None if nothing decodes.

    Secrets in payloads too large for a layer are added to ``found``.
    """
    parts = []
    if "%" in text or "\\u" in text:
        parts = [(m.start(), m.end(), unescape(m[0])) for m in ESCAPES.finditer(text)]
    if not parts:
        room = most  # for all payloads of a text together
        for m in BASE64.finditer(text):
            decoded, kinds = decode_run(m[0], room, most)
            room -= len(decoded or "")
            parts.append((m.start(), m.end(), decoded))
            if kinds:
                begin, stop = original(segments, m.start(), m.end())
                for kind in kinds:
                    found.setdefault((begin, kind, stop), True)
    parts = [part for part in parts if part[2] is not None]
    if not parts:
        return None
    out, new, at, size = [], [], 0, 0
    for start, end, decoded in (*parts, (len(text), len(text), "")):
        for segment in copied(segments, at, start):
            new.append((segment[0] - at + size, *segment[1:]))
        size += start - at
        out += [text[at:start], decoded]
        new.append((size, *original(segments, start, end), True))
        size, at = size + len(decoded), end
    return "".join(out), new


def copied(segments: list[Segment], start: int, end: int) -> Iterator[Segment]:
    """The segments of a stretch of a layer, the first one cut to begin at its start."""
    first = bisect_right(segments, start, key=lambda s: s[0]) - 1
    for at, source, source_end, decoded in segments[first:]:
        if at >= end:
            return
        ahead = max(0, start - at)
        yield at + ahead, source if decoded else source + ahead, source_end, decoded


def original(segments: list[Segment], start: int, end: int) -> tuple[int, int]:
    """The stretch of the original text that a stretch of a layer stands for."""
    at, source, _, decoded = segments[bisect_right(segments, start, key=lambda s: s[0]) - 1]
    begin = source if decoded else source + start - at
    at, source, source_end, decoded = segments[bisect_right(segments, max(start, end - 1), key=lambda s: s[0]) - 1]
    return begin, source_end if decoded else source + end - at


def digest(text: str) -> bytes:
    return sha256(text.encode("utf-8", "surrogatepass")).digest()


def findings(text: str, most: int) -> list[tuple[int, int, int, bool]]:
    """(start, kind number, end, encoded) of all secrets of a text, in order."""
    found = {span: False for span in scan(text)}
    segments: list[Segment] = [(0, 0, len(text), False)]
    seen = {digest(text)}
    while (layer := next_layer(text, segments, most, found)) and (mark := digest(layer[0])) not in seen:
        text, segments = layer
        seen.add(mark)
        for start, kind, end in scan(text):
            begin, stop = original(segments, start, end)
            found.setdefault((begin, kind, stop), True)
    return sorted((*span, encoded) for span, encoded in found.items())


def find_secrets(docs: DataFrame, largest_payload: int = 16 << 20) -> DataFrame:
    """``docs`` with ``findings``: kind, start, end (code points, end exclusive) and whether it was encoded.

    A null text has no findings, repeated rows have the same, and an empty table gives an empty result. A column named
    ``findings`` is replaced. Once the compressed payloads of a document inflate to more than ``largest_payload`` bytes
    together, the rest is scanned in parts of about that size, so
    memory does not grow with it, only with the longest unbroken run of encoded characters in it.
    """
    kept = docs.drop("findings")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("encoded", pa.bool_())]))
        for batch in slices(batches, 2000):
            found = [[{"kind": KINDS[k], "start": start, "end": end, "encoded": encoded}
                      for start, k, end, encoded in findings(text or "", largest_payload)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)],
                                             [*batch.schema.names, "findings"])

    return kept.mapInArrow(search, kept.withColumn("findings", F.lit(None).cast(FINDING)).schema)


def mask_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; findings that overlap share one."""
    ordered = F.array_sort(F.transform("findings", lambda f: F.struct(f["start"], f["end"])))
    masked = F.aggregate(
        ordered, F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        lambda state, span: F.struct(
            F.when(span["start"] < state["at"], state["done"]).otherwise(F.concat(
                state["done"], F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]),
                F.lit(mark))).alias("done"),
            F.greatest(state["at"], span["end"]).alias("at")),
        lambda state: F.concat(state["done"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    found = find_secrets(docs)
    return found.withColumn("text", F.when(F.size("findings") > 0, masked).otherwise(F.col("text"))).drop("findings")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind stand openly, and the spans of all."""
    found = find_secrets(documents(spark, data_dir).select("doc_id", "text"))
    open_ones = F.filter("findings", lambda f: ~f["encoded"])

    def count(kind: str) -> Column:
        return F.size(F.filter(open_ones, lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(open_ones), 256).alias("base_sha256"),
                        joined(F.col("findings")).alias("spans"))
