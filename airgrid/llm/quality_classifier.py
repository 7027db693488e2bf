"""Score text quality with a factorisation machine.

A document becomes a sparse vector: its distinct words hashed to buckets, shares
that describe its structure (capitals, symbols, repeats and so on) and its
length as metadata. The model adds a weight for each entry and, for each pair
of entries, the product of their values and of two short learned vectors. All
pairs are summed in time linear in the entries, as half the difference between
the square of the sum and the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.learning import fold, labelled_sample
from airgrid.llm.text import documents, labels, slices, utf8

BUCKETS = 4096
UPPER, DIGITS, SYMBOLS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@^~\\{}[]_=+", b".,;:!?'\"()-"
STATISTICS = ("capitals", "digits", "symbols", "marks", "exclamations", "bars", "line_breaks", "distinct_words",
              "repeated_neighbours", "word_length", "log_words", "log_chars")


def statistics(text: bytes, words: list[bytes], distinct: int, n_chars: int | None) -> list[float]:
    """The values named in STATISTICS; length metadata that is missing is taken from the text."""
    size, n = len(text) or 1, len(words) or 1
    share = lambda chars: 1 - len(text.translate(None, chars)) / size if text else 0.0
    return [share(UPPER), share(DIGITS), share(SYMBOLS), share(MARKS), text.count(b"!") / n, text.count(b"|") / n,
            text.count(b"\n") / n, distinct / n, sum(map(eq, words, words[1:])) / n, size / n / 10,
            float(np.log1p(len(words))), float(np.log1p(len(text) if n_chars is None or n_chars < 0 else n_chars))]


def features(text: bytes, n_chars: int | None) -> tuple[np.ndarray, list[float]]:
    words = text.split()
    distinct = set(words)
    buckets = np.unique(np.fromiter((crc32(w) % BUCKETS for w in distinct), np.uint16, len(distinct)))
    return buckets, statistics(text, words, len(distinct), n_chars)


class FactorisationMachine:
    """Weights and rank-``rank`` interaction vectors over buckets, then standardised statistics."""

    def __init__(self, rank: int = 8, seed: int = 7):
        size = BUCKETS + len(STATISTICS)
        self.bias, self.weights = np.float32(0), np.zeros(size, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.02, (size, rank)).astype(np.float32)
        self.mean, self.spread = np.zeros(len(STATISTICS)), np.ones(len(STATISTICS))
        self.constant: float | None = None

    def _values(self, stats: np.ndarray) -> np.ndarray:
        return np.clip((stats - self.mean) / self.spread, -4, 4).astype(np.float32)

    def score(self, buckets: list[np.ndarray], stats: list[list[float]]) -> np.ndarray:
        """Probability of label 1 for each document, from its non-zero entries only."""
        if self.constant is not None or not buckets:
            return np.full(len(buckets), self.constant or 0.0)
        dense = self._values(np.array(stats))
        own = np.arange(BUCKETS, BUCKETS + len(STATISTICS))
        out = np.empty(len(buckets))
        for row, (found, values) in enumerate(zip(buckets, dense, strict=True)):
            at = np.concatenate([found, own])
            x = np.concatenate([np.full(len(found), 1 / np.sqrt(max(1, len(found))), np.float32), values])
            xv = self.vectors[at] * x[:, None]
            out[row] = self.bias + self.weights[at] @ x + 0.5 * ((xv.sum(0) ** 2).sum() - (xv ** 2).sum())
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))

    def fit(self, buckets: list[np.ndarray], stats: list[list[float]], target: np.ndarray, default: float,
            epochs: int = 12, batch: int = 128, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
        """Adaptive gradient steps on the log loss, both classes weighing the same.

        Without rows of both labels every score is ``default``.
        """
        if len(set(target.tolist())) < 2:
            self.constant = default
            return self
        dense = np.array(stats)
        self.mean, self.spread = dense.mean(0), dense.std(0) + 1e-3
        dense = self._values(dense)
        weight = np.where(target == 1, 0.5 / target.mean(), 0.5 / (1 - target.mean())).astype(np.float32)
        rng = np.random.default_rng(0)
        grown = [np.full_like(p, 1e-6) for p in (self.weights, self.vectors)]
        for _ in range(epochs):
            order = rng.permutation(len(target))
            for rows in (order[i:i + batch] for i in range(0, len(order), batch)):
                x = np.zeros((len(rows), len(self.weights)), np.float32)
                for k, row in enumerate(rows):
                    x[k, buckets[row]] = 1 / np.sqrt(max(1, len(buckets[row])))
                x[:, BUCKETS:] = dense[rows]
                xv, square = x @ self.vectors, x * x
                z = self.bias + x @ self.weights + 0.5 * (xv ** 2 - square @ self.vectors ** 2).sum(1)
                slope = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - target[rows]) * weight[rows] / len(rows)
                slope = slope.astype(np.float32)
                steps = (x.T @ slope + decay * self.weights,
                         x.T @ (slope[:, None] * xv) - (square.T @ slope)[:, None] * self.vectors
                         + decay * self.vectors)
                self.bias -= np.float32(rate * slope.sum())
                for value, step, total in zip((self.weights, self.vectors), steps, grown, strict=True):
                    total += step * step
                    value -= rate * step / np.sqrt(total)
        return self


def _inputs(docs: DataFrame, *more: F.Column) -> DataFrame:
    n_chars = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return docs.select(*more, F.col("text").cast("string"), n_chars.alias("n_chars"))


def train(docs: DataFrame, label_table: DataFrame, usable: F.Column, sample: int = 12_000) -> FactorisationMachine:
    """Fit on at most ``sample`` labelled documents; only their features reach the driver."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [features(*row) for row in zip(utf8(batch), batch.column("n_chars").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("target"), pa.array([b.tobytes() for b, _ in found], pa.binary()),
                 pa.array([s for _, s in found], pa.list_(pa.float64()))], ["doc_id", "target", "buckets", "stats"])

    chosen = labelled_sample(docs, label_table, "quality", usable, sample)
    rows = _inputs(chosen, F.col("doc_id").cast("long"), F.col("target").cast("int")).mapInArrow(
        extract, "doc_id long, target int, buckets binary, stats array<double>").toArrow()
    # Steps depend on the order of rows, which must not depend on how the table is divided.
    rows = rows.sort_by([("doc_id", "ascending"), ("buckets", "ascending")])
    return FactorisationMachine().fit(
        [np.frombuffer(b, np.uint16) for b in rows["buckets"].to_pylist()], rows["stats"].to_pylist(),
        np.array(rows["target"].to_pylist(), dtype=np.float32), default=1.0)


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with ``quality_score``: how likely label 1 is, from 0 to 1.

    Null and empty texts are scored as texts without words, repeated rows alike, and an empty table gives an
    empty result. A column of that name is replaced.
    """
    kept = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_chars = batch.column("n_chars").to_pylist() if "n_chars" in batch.schema.names \
                and pa.types.is_integer(batch.schema.field("n_chars").type) else [None] * batch.num_rows
            found = [features(*row) for row in zip(utf8(batch), n_chars, strict=True)]
            scores = model.score([b for b, _ in found], [s for _, s in found])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "quality_score"])

    return kept.mapInArrow(score, kept.withColumn("quality_score", F.lit(0.0)).schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out of training."""
    docs, held_out = documents(spark, data_dir), fold(F.col("doc_id"), 4) == 2
    model = train(docs, labels(spark, data_dir), ~held_out)
    scored = score_quality(docs.select("doc_id", "text", "n_chars"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))
