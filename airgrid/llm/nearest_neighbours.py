"""Find nearest neighbours with a forest of random-projection trees.

Each tree halves a bounded sample of the vectors again and again, each time across the line between two random
members. All vectors are then sent down every tree. A query walks the whole forest through one priority queue: the
leaf next to open is the one, of any tree, for which the query lies least far on the wrong side of a cut. How many
leaves a query opens is measured on the sample, so that the wanted share of true neighbours is found there; it is small
where vectors form groups and large where they have no structure. Queries meet the vectors of their leaves
in tasks that each hold one leaf, or a part of a large one, and exact distances rank them.

Equal vectors travel as one with their smallest ids, so a vector of any number of copies is no heavier than another.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.vectors import is_finite, matrix, usual_length
from airgrid.sources.tables import read_table

SAMPLE_ROWS = 10_000  # vectors that the trees and the number of leaves to open are fitted on
LEAF_ROWS = 64  # of the sample in a leaf, at least
TREES = 10
TRIALS = 200  # sampled vectors that act as queries to measure the share found
BLOCK_ROWS = 20_000  # vectors, and queries, of one leaf that a task compares at once


@dataclass(frozen=True)
class Forest:
    """Complete binary trees: per tree and inner node, in breadth-first order, a direction and where to cut it."""

    directions: np.ndarray
    cuts: np.ndarray
    opened: int = 1  # leaves that a query opens

    @property
    def leaves(self) -> int:
        return self.cuts.shape[1] + 1

    def places(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point in each tree, numbered over the forest."""
        found = []
        for tree, (directions, cuts) in enumerate(zip(self.directions, self.cuts, strict=True)):
            right, node = points @ directions.T > cuts, np.zeros(len(points), np.int64)
            while self.leaves > 1 and node[:1] < len(cuts):
                node = 2 * node + 1 + right[np.arange(len(points)), node]
            found.append(node - len(cuts) + tree * self.leaves)
        return np.stack(found, 1)

    def nearest_leaves(self, query: np.ndarray, wanted: int) -> list[int]:
        """The ``wanted`` leaves for which the query is least far beyond a cut, nearest first."""
        margins = (self.directions @ query - self.cuts).tolist()
        inner, queue, found = self.leaves - 1, [(float("-inf"), tree, 0) for tree in range(len(margins))], []
        while queue and len(found) < wanted:
            beyond, tree, node = heapq.heappop(queue)
            if node >= inner:
                found.append(node - inner + tree * self.leaves)
                continue
            margin = margins[tree][node]
            heapq.heappush(queue, (max(beyond, margin), tree, 2 * node + 1))
            heapq.heappush(queue, (max(beyond, -margin), tree, 2 * node + 2))
        return found


def distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances from the lengths and products, close but not exact."""
    return (some * some).sum(1)[:, None] + (others * others).sum(1) - 2 * some @ others.T


def fit_forest(sample: np.ndarray, neighbours: int, share: float) -> Forest:
    """Trees over ``sample``, opened far enough to find ``share`` of its vectors' nearest ones."""
    random, (rows, size) = np.random.default_rng(0), sample.shape
    depth = max(0, int(np.log2(max(1, rows / LEAF_ROWS))))
    directions, cuts = np.zeros((TREES, 2 ** depth - 1, size)), np.zeros((TREES, 2 ** depth - 1))
    for tree in range(TREES):
        parts = [np.arange(rows)]
        for node in range(2 ** depth - 1):
            part = parts[node]
            line = np.subtract(*sample[random.choice(part, 2)]) if len(part) else np.zeros(size)
            length = np.sqrt(line @ line)
            directions[tree, node] = line = line / length if length else random.normal(size=size) / np.sqrt(size)
            along = sample[part] @ line
            cuts[tree, node] = cut = np.median(along) if len(part) else 0
            parts += [part[along <= cut], part[along > cut]]
    forest = Forest(directions, cuts)
    if rows < 2:
        return forest
    trials = random.choice(rows, min(TRIALS, rows), replace=False)
    apart = distances(sample[trials], sample)
    apart[np.arange(len(trials)), trials] = np.inf
    nearest = np.argsort(apart, 1)[:, :min(neighbours, rows - 1)]
    places, when = forest.places(sample), []
    for query, true in zip(sample[trials], nearest, strict=True):
        turn = np.argsort(forest.nearest_leaves(query, TREES * forest.leaves))
        when.append(turn[places[true]].min(1))
    return Forest(directions, cuts, int(np.quantile(np.concatenate(when), share)) + 1)


def nearest_in_leaf(table: pa.Table, neighbours: int, kind: str) -> pa.Table:
    """For each query of one leaf, its ``neighbours`` nearest vectors there, by exact distance and then id."""
    asks = table.column("asks").to_numpy(zero_copy_only=False)
    ids = table.column("rep").to_numpy()
    points = np.stack([np.frombuffer(v, kind) for v in table.column("vector").to_pylist()]).astype(float)
    queries, others = np.flatnonzero(asks), np.flatnonzero(~asks)
    found = []
    for at in range(0, len(queries) if len(others) else 0, 500):
        some = queries[at:at + 500]
        square = distances(points[some], points[others])
        last = np.partition(square, min(neighbours, len(others)) - 1, 1)[:, min(neighbours, len(others)) - 1]
        # Every vector that rounding may have put behind the last one stays for the exact comparison.
        slack = 1e-12 * ((points[some] ** 2).sum(1) + (points[others] ** 2).sum(1).max())
        i, j = np.nonzero(square <= (last + slack)[:, None])
        exact = np.sqrt(((points[some[i]] - points[others[j]]) ** 2).sum(1))
        order = np.lexsort((ids[others[j]], exact, i))
        i, j, exact = i[order], j[order], exact[order]
        first = np.arange(len(i)) - np.searchsorted(i, i) < neighbours
        found.append((ids[some[i]][first], ids[others[j]][first], exact[first]))
    columns = [np.concatenate(part) for part in zip(*found, strict=True)] if found else [[], [], []]
    types = pa.int64(), pa.int64(), pa.float64()
    return pa.table([pa.array(*column) for column in zip(columns, types, strict=True)], ["query", "rep", "score"])


def nearest_neighbours(vectors: DataFrame, asked: Column, neighbours: int = 10, share: float = 0.98) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``asked`` holds, its nearest other vectors.

    Ranks count from 1 by Euclidean distance in double precision, the ``score``, and then by ``vec_id``. All other rows are
    candidates; a query gets fewer than ``neighbours`` rows only if there are fewer or its leaves hold fewer.
    ``share`` of the true neighbours is what the search aims at on its sample.

    Vectors that are null, empty, zero, hold null or non-finite components or are not of the usual length take no
    part, nor do rows without ``vec_id``. Repeated rows count once. If an id has several vectors, the nearest
    counts. An empty table gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    usable = vectors.where(is_finite("embedding") & F.exists("embedding", lambda v: v != 0) & F.col("vec_id").isNotNull()) \
        .select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{kind}>"), F.coalesce(asked, F.lit(False)).alias("asks"))
    length = usual_length(usable, "embedding")
    usable = usable.where(F.size("embedding") == length)
    # A vector needs its smallest ids only, one more than the neighbours as a query leaves itself out.
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    copies = usable.withColumn("place", F.dense_rank().over(smallest)).where(F.col("place") <= neighbours + 1) \
        .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    asking = usable.where("asks").groupBy("embedding").agg(F.lit(True).alias("asks"))
    distinct = copies.join(asking, "embedding", "left").select(
        "embedding", "ids", F.get("ids", F.lit(0)).alias("rep"), F.coalesce("asks", F.lit(False)).alias("asks")).checkpoint()
    total = distinct.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = distinct.orderBy(F.xxhash64("embedding"), "rep").select("embedding").limit(SAMPLE_ROWS).toArrow()
    forest = fit_forest(matrix(sample.combine_chunks().to_batches()[0], "embedding").astype(float), neighbours, share)
    # Equal vectors are one, so the leaves of a tree hold about equally many.
    blocks = 1 + total // forest.leaves // BLOCK_ROWS
    asked_blocks = 1 + distinct.where("asks").count() * forest.opened // (TREES * forest.leaves) // BLOCK_ROWS

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                own = matrix(rows, "embedding")
                points = own.astype(float)
                queries = np.flatnonzero(rows.column("asks").to_numpy(zero_copy_only=False))
                opened = [forest.nearest_leaves(points[q], forest.opened) for q in queries]
                each = np.concatenate([np.repeat(np.arange(len(points)), TREES), np.repeat(queries, [len(o) for o in opened])])
                leaf = np.concatenate([forest.places(points).ravel(), *opened]).astype(np.int64)
                data = pa.array([vector.tobytes() for vector in own], pa.binary())
                asks = np.arange(len(each)) >= len(points) * TREES
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf), pa.array(asks), rows.column("rep").take(pa.array(each)), data.take(pa.array(each))],
                    ["leaf", "asks", "rep", "vector"])

    routed = distinct.select("embedding", "rep", "asks").mapInArrow(route, "leaf long, asks boolean, rep long, vector binary")
    # A vector lies in one block and meets every block of queries, and the other way round.
    one = [F.array(F.pmod(F.xxhash64("rep"), F.lit(n)).cast("int")) for n in (blocks, asked_blocks)]
    every = [F.sequence(F.lit(0), F.lit(n - 1)) for n in (blocks, asked_blocks)]
    dealt = routed.withColumn("block", F.explode(F.when(F.col("asks"), every[0]).otherwise(one[0]))) \
        .withColumn("asked_block", F.explode(F.when(F.col("asks"), one[1]).otherwise(every[1])))
    found = dealt.groupBy("leaf", "block", "asked_block").applyInArrow(
        lambda table: nearest_in_leaf(table, neighbours + 1, {"float": "<f4", "double": "<f8"}[kind]), "query long, rep long, score double").distinct()
    best = Window.partitionBy("query").orderBy("score", "rep")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= neighbours + 1)
    reps = distinct.select("rep", "ids", "embedding")
    queries = usable.where("asks").select(F.col("vec_id").alias("query_id"), "embedding").distinct() \
        .join(reps.drop("ids"), "embedding").select("query_id", F.col("rep").alias("query"))
    pairs = found.join(reps.drop("embedding"), "rep").select("query", "score", F.explode("ids").alias("vec_id")).join(queries, "query") \
        .where("vec_id <> query_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= neighbours) \
        .select("query_id", "rank", "vec_id", "score")


def neighbours_of_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest other embeddings of every one whose id is divisible by 100."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
