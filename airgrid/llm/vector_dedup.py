"""Find near-duplicate embeddings by a pigeonhole join over subspaces, exactly.

Unit vectors with a cosine of at least t lie within a squared distance of 2 - 2t.
After a rotation the coordinates are cut into blocks; two such vectors must then be
within an equal share of that distance in at least one block. Each block is joined
by range: a grid over its first two coordinates brings together all vectors that can
be close there, distances in the block select candidates, and the cosine of the
whole vectors decides. A pair counts only in its first close block and in the cell
of its midpoint, so it is found once. Exact copies are folded before the join, and
crowded cells are divided into parts that are compared pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.components import connected_components
from airgrid.sources.tables import read_table

BLOCKS = 8
CELL_ROWS = 4000  # more rows than this are compared in parts


@cache
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, so that no coordinate carries a direction of the data."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def block_starts(size: int) -> np.ndarray:
    blocks = min(BLOCKS, size)
    return np.arange(blocks) * size // blocks


def rotated(vectors: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, as they are and rotated."""
    unit = np.frombuffer(b"".join(vectors), "<f4").reshape(-1, size).astype(float)
    unit /= np.abs(unit).max(1, keepdims=True)
    unit /= np.sqrt((unit * unit).sum(1, keepdims=True))
    return unit, unit @ rotation(size)


def cells(line: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """First and last grid cell, of width 2 * reach, that a midpoint with a close vector can lie in."""
    return tuple(np.floor((line + side * (reach / 2 + 1e-7)) / (2 * reach)).astype(np.int32) for side in (-1, 1))


def link_cell(table: pa.Table, budget: float, threshold: float) -> pa.Table:
    """Links of one cell: per vector the number of linked vectors and the smallest linked id."""
    size, block, cell = table["size"][0].as_py(), table["block"][0].as_py(), (table["x"][0].as_py(), table["y"][0].as_py())
    across = table["part"][0].as_py() != table["other"][0].as_py()
    ids, copies, own = (table[name].to_numpy() for name in ("rep", "copies", "own"))
    unit, turned = rotated(table["vector"].to_pylist(), size)
    starts = block_starts(size)
    share, reach = budget / len(starts), np.sqrt(budget / len(starts))
    end = [*starts[1:], size][block]
    corner = [starts[block], min(starts[block] + 1, end - 1)]
    near, links, root = turned[:, starts[block]:end], np.zeros(len(ids), np.int64), ids.copy()
    length, pairs = (near * near).sum(1), []
    for at in range(0, len(ids), 500):
        part = near[at:at + 500]
        square = length[at:at + 500, None] + length - 2 * part @ near.T
        i, j = np.nonzero(square <= share + 1e-9)
        i += at
        wanted = (ids[i] < ids[j]) & ((own[i] != own[j]) | (not across))
        i, j = i[wanted], j[wanted]
        for some in range(0, len(i), 20_000):
            a, b = i[some:some + 20_000], j[some:some + 20_000]
            squares = np.add.reduceat((turned[a] - turned[b]) ** 2, starts, axis=1)
            middle = np.floor((turned[a][:, corner] + turned[b][:, corner]) / 4 / reach)
            first = (squares <= share + 1e-9).argmax(1) == block
            here = (middle[:, 0] == cell[0]) & (middle[:, 1] == cell[1])
            linked = first & here & ((unit[a] * unit[b]).sum(1) >= threshold)
            pairs.append((a[linked], b[linked]))
    if pairs:
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while True:  # the smallest id of all that are linked here, so that few links leave the task
            before = root.copy()
            np.minimum.at(root, a, root[b])
            np.minimum.at(root, b, root[a])
            if (root == before).all():
                break
    found = links > 0
    return pa.table({"rep": ids[found], "links": links[found], "root": root[found]})


def vector_links(unique: DataFrame, threshold: float) -> DataFrame:
    """(rep, links, root) from rows (label, rep, copies, vector), in one or more rows per vector."""
    budget = 2 - 2 * threshold

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) // 4 for v in batch.column("vector").to_pylist()])
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                turned = rotated(rows.column("vector").to_pylist(), int(size))[1]
                starts = block_starts(size)
                reach = np.sqrt(budget / len(starts))
                for block, start in enumerate(starts):
                    second = min(start + 1, [*starts[1:], size][block] - 1)
                    (x, x_last), (y, y_last) = cells(turned[:, start], reach), cells(turned[:, second], reach)
                    for right in range(2):
                        for up in range(2):
                            at = np.flatnonzero((x + right <= x_last) & (y + up <= y_last))
                            some = rows.take(pa.array(at))
                            yield pa.RecordBatch.from_arrays(
                                [*some.columns, pa.array(np.full(len(at), size, np.int32)),
                                 pa.array(np.full(len(at), block, np.int32)),
                                 pa.array(x[at] + np.int32(right)), pa.array(y[at] + np.int32(up))],
                                [*some.schema.names, "size", "block", "x", "y"])

    kind = dict(unique.dtypes)["label"]
    placed = unique.select("label", "rep", "copies", "vector").mapInArrow(
        spread, f"label {kind}, rep long, copies long, vector binary, size int, block int, x int, y int")
    cell = ["label", "size", "block", "x", "y"]
    crowded = placed.groupBy(*cell).count().where(F.col("count") > CELL_ROWS).select(
        *cell, F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = placed.join(crowded, cell, "left").withColumn("own", F.pmod(F.xxhash64("rep"), parts).cast("int"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = dealt.withColumns({"part": F.least("own", "with"), "other": F.greatest("own", "with")}).drop("parts", "with")
    return dealt.groupBy(*cell, "part", "other").applyInArrow(
        lambda table: link_cell(table, budget, threshold), "rep long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their labels are equal and not null, they have the same length and their cosine is at
    least ``threshold``. ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable by links, ``kept`` marks the vector that bears it. Vectors that
    are null, empty, zero or hold null or non-finite values link with nothing. Rows repeated
    in full count as one vector. Columns of the three names are replaced.
    """
    kept = vectors.drop("n_links", "component_id", "kept")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull()
              & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists("embedding", lambda v: v != 0))
    distinct = kept.where(usable).select("vec_id", "label", F.col("embedding").cast("array<float>")).distinct()
    folded = distinct.groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("rep"),
                                                        F.count("*").alias("copies")).checkpoint()

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [np.array(v, "<f4").tobytes() for v in batch.column("embedding").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("label", "rep", "copies")), pa.array(data, pa.binary())],
                                             ["label", "rep", "copies", "vector"])

    kind = dict(folded.dtypes)["label"]
    packed = folded.mapInArrow(to_bytes, f"label {kind}, rep long, copies long, vector binary")
    links = vector_links(packed, threshold).checkpoint()
    groups = connected_components(links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("rep").agg(F.sum("links").alias("_links"))
    classes = (folded.join(counted, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
               .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
                       (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("_n"),
                       F.coalesce("component", "rep").alias("_component")))
    joined = kept.join(classes, (F.col("label") == F.col("_label"))
                       & (F.col("embedding").cast("array<float>") == F.col("_embedding")), "left")
    component = F.coalesce("_component", F.col("vec_id").cast("long"))
    return joined.select(*[f"`{c}`" for c in kept.columns], F.coalesce("_n", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def deduplicated_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and verdict for every vector of the embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept")
