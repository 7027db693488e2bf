"""Find near-duplicate texts: an exact Jaccard join on word shingles over a token-group matrix.

Two documents link if their shingle sets are at least 80 % alike. Shingles are ordered
the same way everywhere, rare ones first, and of every set only the first ones
matter: sets that link must share one of those, and it stands even earlier in the
smaller set, where it is a lead. So only leads look for partners, and they look for groups:

1. Documents that share first shingles with the same smallest document form a group of similar ones.
2. The matrix holds, for each shingle, the groups whose union of first shingles contains it. The leads that
   a document finds in a group's union bound its likeness to any member.
3. Only groups whose bound allows a link are opened. The document travels there once, and one task counts the shingles
   that it shares with each member. Large groups are compared in parts.

What a join produces therefore grows with documents and groups, not with pairs of members. Each
count is made on whole texts. How frequent shingles are only
affects speed; it comes from counters whose number does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.components import connected_components
from airgrid.llm.text import documents, release_tables, slices, utf8
from airgrid.session import shared_dir

SHINGLE = 5
PERCENT = 80
COUNTERS, SEGMENTS = 1 << 24, 64
CHUNK_DOCS = 1000
PART_SHINGLES = 2_000_000  # of the members of a group that one task compares
FIELDS = ["bucket", "packed", "doc_id", "n_shingles", "digest"]


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; A-Z count as a-z.

    A text shorter than a shingle is one shingle as a whole, a text without words has none.
    """
    words = text.lower().split()
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    runs = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word[k:k + n]
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(runs ^ (runs >> np.uint64(29)))


def frequency_levels(docs: DataFrame) -> np.ndarray:
    """For each counter, how far it is above or below the mean, in sixteenths of a standard deviation.

    Chance spreads rare shingles around the mean, so a shingle that many documents have lies above
    it at any size of corpus. Levels run from 0 to 255, with 64 at the mean.
    """
    width = COUNTERS // SEGMENTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        totals = np.zeros(COUNTERS, np.uint32)
        for batch in slices(batches):
            found = [shingles(text) for text in utf8(batch)]
            np.add.at(totals, (np.concatenate(found) % np.uint64(COUNTERS)).astype(np.int64), 1)
        pack = zstandard.ZstdCompressor(level=1).compress
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SEGMENTS), pa.int32()),
             pa.array([pack(part.tobytes()) for part in totals.reshape(SEGMENTS, width)], pa.binary())],
            ["segment", "totals"])

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, unpack = np.zeros(width, np.int64), zstandard.ZstdDecompressor().decompress
        for table in tables:
            for part in table.column("totals"):
                total += np.frombuffer(unpack(part.as_py()), np.uint32)
        spread = (total - total.mean()) / np.sqrt(total.mean() + 1)
        levels = np.clip(np.rint(64 + 16 * spread), 0, 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([levels.tobytes()])],
                                         ["segment", "levels"])

    rows = (docs.select("text").mapInArrow(count, "segment int, totals binary").groupBy("segment")
            .applyInArrow(add, "segment int, levels binary").collect())
    levels = {row["segment"]: row["levels"] for row in rows}
    return np.frombuffer(b"".join(bytes(levels.get(k, bytes(width))) for k in range(SEGMENTS)), np.uint8)


def needed(n: Column | int) -> Column | int:
    """Shingles of a set of ``n`` that a linked set must contain at least."""
    return -(-n * PERCENT // 100)


def needed_of_larger(n: int) -> int:
    """As ``needed``, where the linked set is at least as large."""
    return -(-n * 2 * PERCENT // (100 + PERCENT))


def signatures(docs: DataFrame, buckets: int) -> DataFrame:
    """Per document its number of shingles and a digest of the set; per bucket the packed first shingles.

    Each packed shingle carries twice its document's id, plus 1 for a lead.
    """
    levels = zstandard.ZstdCompressor(level=1).compress(frequency_levels(docs).tobytes())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level_of = np.frombuffer(zstandard.ZstdDecompressor().decompress(levels), np.uint8)
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in slices(batches, CHUNK_DOCS):
            ids, heads, first, owner, seen = batch.column("doc_id").to_pylist(), [], [], [], set()
            for doc_id, text in zip(ids, utf8(batch), strict=True):
                found = shingles(text)
                digest = md5(found.tobytes()).digest() if len(found) else None
                heads.append((len(found), digest))
                if doc_id is not None and len(found) and digest not in seen:
                    seen.add(digest)
                    level = level_of[(found % np.uint64(COUNTERS)).astype(np.int64)]
                    ordered = found[np.argsort(level, kind="stable")]
                    first.append(ordered[:len(found) - needed(len(found)) + 1])
                    leads = np.arange(len(first[-1])) <= len(found) - needed_of_larger(len(found))
                    owner.append(2 * doc_id + leads)
            packed = []
            if first:
                tokens, docs_of = np.concatenate(first), np.concatenate(owner)
                bucket = ((tokens >> np.uint64(24)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                borders = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                for part in np.split(order, borders[1:]):
                    near = np.diff(docs_of[part], prepend=0)
                    packed.append((int(bucket[part[0]]), pack(near.tobytes()) , tokens[part].tobytes()))
            joined = [len(near).to_bytes(4, "little") + near + raw for _, near, raw in packed]
            none, rest = [None] * len(packed), [None] * len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*rest, *(b for b, *_ in packed)], pa.int32()), pa.array([*rest, *joined], pa.binary()),
                 pa.array([*ids, *none], pa.int64()), pa.array([*(n for n, _ in heads), *none], pa.int64()),
                 pa.array([*(d for _, d in heads), *none], pa.binary())], FIELDS)

    return docs.mapInArrow(sign, "bucket int, packed binary, doc_id long, n_shingles long, digest binary")


def shared_shingles(packed: DataFrame, partitions: int) -> DataFrame:
    """(token, doc_id, lead) for the first shingles that two or more documents have, one of them as a lead."""
    def of_bucket(parts: list[bytes]) -> pa.RecordBatch:
        tokens, owners = [], []
        for part in parts:
            size = int.from_bytes(part[:4], "little")
            near = zstandard.ZstdDecompressor().decompress(part[4:4 + size])
            owners.append(np.cumsum(np.frombuffer(near, np.int64)))
            tokens.append(np.frombuffer(part, np.int64, len(owners[-1]), 4 + size))
        token = np.concatenate(tokens) if tokens else np.array([], np.int64)
        owner = np.concatenate(owners) if owners else token
        _, at, counts = np.unique(token, return_inverse=True, return_counts=True)
        lead = (owner & 1).astype(bool)
        shared = (counts[at] > 1) & (np.bincount(at, lead, len(counts))[at] > 0)
        return pa.RecordBatch.from_arrays([pa.array(token[shared]), pa.array(owner[shared] >> 1), pa.array(lead[shared])],
                                          ["token", "doc_id", "lead"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            for bucket, part in zip(batch.column("bucket").to_pylist(), batch.column("packed"), strict=True):
                if bucket != current:
                    yield of_bucket(parts)
                    current, parts = bucket, []
                parts.append(part.as_py())
        yield of_bucket(parts)

    return (packed.select("bucket", "packed").repartition(partitions, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(gather, "token long, doc_id long, lead boolean"))


def may_link(shared: Column, n: Column, least: Column, most: Column) -> Column:
    """Whether a set of ``n`` shingles can be alike enough to one of ``least`` to ``most`` that has ``shared`` of its leads.

    A shared shingle goes uncounted if it stands behind the leads of the first set or behind the first shingles
    of the other. The smaller set has one less than ``needed_of_larger`` behind its leads, the
    larger one has one less than ``needed`` behind its first shingles; at best all of them are shared.
    """
    rest = F.greatest(F.ceil(F.least(n, most) * (2 * PERCENT) / (100 + PERCENT)),
                      F.ceil(F.greatest(n, most) * PERCENT / 100)) - 1
    return ((shared + rest) * (100 + PERCENT) >= (n + least) * PERCENT) & (most * 100 >= n * PERCENT) & (n * 100 >= least * PERCENT)


def opened_groups(matrix: DataFrame, sizes: DataFrame) -> DataFrame:
    """(doc_id, group, part, with, asks, held): which parts of which groups each document is compared in.

    Cell (part, with) of a group compares the documents that are ``held`` in one part with those that ask from the other.
    """
    # A document belongs to the smallest document with which one of its shingles occurs.
    first = matrix.groupBy("token").agg(F.min("doc_id").alias("first"))
    groups = matrix.join(first, "token").groupBy("doc_id").agg(F.min("first").alias("group")).join(sizes, "doc_id").checkpoint()
    union = matrix.join(groups, "doc_id").select("token", "group").distinct()
    extent = groups.groupBy("group").agg(F.min("n").alias("least"), F.max("n").alias("most"),
                                         F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias("parts"))
    shared = matrix.where("lead").select("token", "doc_id").join(union, "token").groupBy("doc_id", "group").count()
    asking = shared.join(sizes, "doc_id").join(extent, "group").where(may_link(*map(F.col, ("count", "n", "least", "most")))) \
        .select("doc_id", "group", "parts")
    held = groups.join(extent, "group").select("doc_id", "group", "parts")
    own, every = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = held.select("doc_id", "group", own.alias("part"), every.alias("with"), F.lit(False).alias("asks"), F.lit(True).alias("held")) \
        .union(asking.select("doc_id", "group", every.alias("part"), own.alias("with"), F.lit(True), F.lit(False)))
    return cells.groupBy("group", "part", "with", "doc_id").agg(F.max("asks").alias("asks"), F.max("held").alias("held"))


def settle(table: pa.Table) -> pa.Table:
    """Links within one cell: each document that has any, with the smallest one that they reach there."""
    table = table.sort_by("doc_id")
    ids, unpack = table.column("doc_id").to_numpy(), zstandard.ZstdDecompressor().decompress
    asks, held = (np.flatnonzero(table.column(name).to_numpy()) for name in ("asks", "held"))
    sets = [shingles(unpack(body.as_py())) for body in table.column("body")]
    size, root = np.array(list(map(len, sets))), np.arange(len(ids))
    if len(asks) and len(held):
        token, owner = np.concatenate([sets[k] for k in held]), np.repeat(np.arange(len(held)), size[held])
        order = np.argsort(token, kind="stable")
        token, owner = token[order], owner[order]
        for k in asks:
            start = np.searchsorted(token, sets[k])
            count = np.searchsorted(token, sets[k], "right") - start
            at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            both = np.bincount(owner[at], minlength=len(held))
            alike = held[(both > 0) & (100 * both >= PERCENT * (size[k] + size[held] - both))]
            joined = np.unique(root[np.append(alike, k)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return pa.table({"a": ids[root[moved]], "b": ids[moved]})


def similar_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own if it has none.
    Null texts and texts without words have no shingles and link with nothing, nor do rows without
    ``doc_id``. Rows repeated in full get the same result. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = signatures(docs, 4 * partitions).checkpoint()
    heads = signed.where("packed is null").select("doc_id", "n_shingles", "digest")
    # Equal sets link at once, and one document of each goes on.
    equal = heads.where("doc_id is not null and digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("a"), F.max("n_shingles").alias("n"))
    smallest = heads.where("doc_id is not null").join(equal, "digest").select("a", F.col("doc_id").alias("b")).checkpoint()
    sizes = equal.groupBy(F.col("a").alias("doc_id")).agg(F.max("n").alias("n"))
    matrix = shared_shingles(signed.where("packed is not null"), partitions).join(smallest, F.col("doc_id") == F.col("b")) \
        .select("token", F.col("a").alias("doc_id"), "lead").distinct().checkpoint()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(compress, utf8(batch)), pa.binary())],
                                             ["doc_id", "body"])

    bodies = docs.where("doc_id is not null").mapInArrow(pack, "doc_id long, body binary")
    near = opened_groups(matrix, sizes).join(bodies, "doc_id").groupBy("group", "part", "with") \
        .applyInArrow(settle, "a long, b long")
    final = connected_components(smallest.where("a <> b").union(near))
    return heads.join(final, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def text_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return similar_texts(documents(spark, data_dir))
