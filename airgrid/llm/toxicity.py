"""Find toxic documents by weak supervision.

Many weak voters look at a document: single abusive words, patterns of abuse,
and word beginnings that labelled toxic documents share and others lack. Each
voter either fires or stays silent. A generative label model, fitted without
using the labels as truth, estimates how often each voter fires on toxic and on
other documents, and lets voters that err together share one vote. Its
posteriors are the labels on which a linear classifier over words, word
beginnings and votes is trained; the classifier scores all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.learning import fold, labelled_sample
from airgrid.llm.text import documents, labels, slices, utf8

# Abusive words of everyday English, each a voter of its own.
LEXICON = (b"idiot", b"moron", b"stupid", b"loser", b"pathetic", b"worthless", b"disgusting", b"scum", b"trash",
           b"clown", b"imbecile", b"dumb", b"filth", b"vermin", b"coward", b"bastard", b"bitch", b"asshole",
           b"fuck", b"fucking", b"shit", b"slut", b"whore", b"retard", b"degenerate", b"parasite")
# Patterns of abuse, each behind a text that all its matches contain.
PATTERNS = tuple((part, re.compile(p)) for part, p in (
    (b"you",
     rb"\byou(?: are|'re)? (?:all )?(?:an? |such an? |so )?(?:idiot|moron|loser|clown|stupid|pathetic|worthless)"),
    (b"shut ", rb"\bshut (?:the \w+ )?up\b"), (b" yourself", rb"\b(?:kill|hang) yourself\b"),
    (b"go ", rb"\bgo (?:to hell|die)\b"), (b"i ", rb"\bi (?:hate|despise) (?:you|them all)\b"),
    (b"piece", rb"\b(?:piece|pieces) of (?:shit|trash|garbage|filth)\b")))
BEGINNINGS = range(4, 10)  # bytes
BUCKETS = 1 << 15
MARKS = bytes.maketrans(b".,;:!?\"()[]{}|*#$%&<>", b" " * 21)


def distinct_words(text: bytes) -> set[bytes]:
    return set(text.lower().translate(MARKS).split())


def beginnings(words: set[bytes]) -> set[bytes]:
    """Word beginnings; those of two or more distinct words also appear with ``+`` behind them."""
    found = Counter(w[:n] for n in BEGINNINGS for w in words if len(w) > n)
    return {*found, *(start + b"+" for start, n in found.items() if n > 1)}


@dataclass
class Voters:
    """Words, patterns and learned word beginnings; a document's votes are the numbers of those that fire."""

    starts: list[bytes]

    def __post_init__(self):
        self.number = {v: k for k, v in enumerate((*LEXICON, *(s + b"*" for s in self.starts)))}
        self.lengths = sorted({len(s.rstrip(b"+")) for s in self.starts})
        self.wanted = {s.rstrip(b"+") for s in self.starts}
        self.count = len(self.number) + len(PATTERNS)

    def votes(self, text: bytes, words: set[bytes]) -> list[int]:
        fired = [self.number[w] for w in words.intersection(LEXICON)]
        if any(not self.wanted.isdisjoint({w[:n] for w in words}) for n in self.lengths):
            fired += [self.number[s + b"*"] for s in beginnings(words) if s + b"*" in self.number]
        lowered = text.lower()
        return fired + [len(self.number) + k for k, (part, pattern) in enumerate(PATTERNS)
                        if part in lowered and pattern.search(lowered)]


def learned_starts(found: DataFrame, share: float, most: int = 200, doubt: float = 14.0) -> list[bytes]:
    """Word beginnings whose documents are toxic far more often than chance explains.

    ``found`` has a row (start, target) for each beginning of a document. ``doubt`` is the least
    log-likelihood gain over the ``share`` of toxic documents. It has to outweigh the hundred
    thousands of beginnings that are tried.
    """
    if not 0 < share < 0.9:
        return []
    rate = F.col("hits") / F.col("n")
    others = F.when(F.col("n") > F.col("hits"), (F.col("n") - F.col("hits")) * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    counts = found.groupBy("start").agg(F.sum("target").alias("hits"), F.count("*").alias("n"))
    gains = counts.where((F.col("hits") > 2) & (rate >= 0.8)).select("start", (F.col("hits") * F.log(rate / share) + others).alias("gain"))
    return [bytes(row["start"]) for row in gains.where(F.col("gain") >= doubt).orderBy(F.desc("gain"), "start").limit(most).collect()]


def label_posteriors(votes: np.ndarray, prior: float, rounds: int = 25) -> np.ndarray:
    """Probability of being toxic from a matrix of votes (documents x voters).

    Expectation maximisation for the firing rates on toxic and other documents. A silent voter
    says nothing, as abuse in one language does not use the words of another. Voters whose
    votes stay correlated within a class share their weight.
    """
    belief = np.where(votes.any(1), 0.9, prior / 10)
    weight = np.ones(votes.shape[1])
    for turn in range(rounds):
        toxic = (votes.T @ belief + 0.1) / (belief.sum() + 1)
        other = (votes.T @ (1 - belief) + 0.01) / ((1 - belief).sum() + 1)
        if turn == rounds // 2:
            rest = votes - np.outer(belief, toxic) - np.outer(1 - belief, other)
            spread = np.sqrt((rest ** 2).mean(0)) + 1e-9
            linked = np.abs(rest.T @ rest / len(rest)) / np.outer(spread, spread)
            np.fill_diagonal(linked, 0)
            weight = 1 / (1 + np.where(linked > 0.5, linked, 0).sum(1))
        odds = np.log(prior / (1 - prior)) - 1 + votes @ (weight * np.log(toxic / other))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


class ToxicityModel:
    """A linear classifier over hashed words, hashed word beginnings and votes."""

    def __init__(self, voters: Voters):
        self.voters, self.bias = voters, -4.0
        self.weights = np.zeros(BUCKETS + voters.count)

    def entries(self, text: bytes) -> tuple[np.ndarray, list[int]]:
        words = distinct_words(text)
        votes = self.voters.votes(text, words)
        hashed = {crc32(w) % BUCKETS for w in words}
        return np.fromiter(hashed, np.int64, len(hashed)), votes

    def fit(self, rows: list[tuple[np.ndarray, list[int]]], belief: np.ndarray, epochs: int = 15,
            rate: float = 0.8) -> ToxicityModel:
        grown, rng = np.full_like(self.weights, 1e-2), np.random.default_rng(0)
        at = [np.concatenate([words, BUCKETS + np.array(votes, dtype=np.int64)]) for words, votes in rows]
        values = [np.concatenate([np.full(len(w), 0.3 / np.sqrt(max(1, len(w)))), np.ones(len(v))]) for w, v in rows]
        for _ in range(epochs):
            for k in rng.permutation(len(rows)):
                slope = self._odds_to_share(self.bias + self.weights[at[k]] @ values[k]) - belief[k]
                step = slope * values[k] + 1e-5 * self.weights[at[k]]
                grown[at[k]] += step * step
                self.weights[at[k]] -= rate * step / np.sqrt(grown[at[k]])
                self.bias -= 0.02 * slope
        return self

    @staticmethod
    def _odds_to_share(odds: float) -> float:
        return float(1 / (1 + np.exp(-min(30.0, max(-30.0, odds)))))

    def score(self, text: bytes) -> float:
        words, votes = self.entries(text)
        odds = self.bias + self.weights[words].sum() * 0.3 / np.sqrt(max(1, len(words)))
        return self._odds_to_share(odds + self.weights[[BUCKETS + v for v in votes]].sum())


def train(docs: DataFrame, label_table: DataFrame, usable: Column, sample: int = 8_000) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents; their hashed words and votes reach the driver."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 50):
            found = [list(beginnings(distinct_words(t))) for t in utf8(batch)]
            target = np.repeat(batch.column("target").to_numpy(), list(map(len, found)))
            yield pa.RecordBatch.from_arrays([pa.array(target), pa.array(chain.from_iterable(found), pa.binary())],
                                             ["target", "start"])

    chosen = labelled_sample(docs, label_table, "toxic", usable, sample).select(
        F.col("doc_id").cast("long"), F.col("target").cast("int"), F.col("text").cast("string"))
    share = chosen.agg(F.avg("target")).first()[0] or 0.0
    voters = Voters(learned_starts(chosen.mapInArrow(extract, "target int, start binary"), share))
    model = ToxicityModel(voters)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.entries(t) for t in utf8(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([np.sort(w).astype(np.uint16).tobytes() for w, _ in found], pa.binary()),
                 pa.array([sorted(v) for _, v in found], pa.list_(pa.int32()))], ["doc_id", "words", "votes"])

    votes = chosen.mapInArrow(vote, "doc_id long, words binary, votes array<int>").toArrow()
    # Steps depend on the order of rows, which must not depend on how the table is divided.
    votes = votes.sort_by([("doc_id", "ascending"), ("words", "ascending")])
    entries = [(np.frombuffer(w, np.uint16).astype(np.int64), v)
               for w, v in zip(votes["words"].to_pylist(), votes["votes"].to_pylist(), strict=True)]
    if not entries:
        entries = [(np.array([], dtype=np.int64), [v]) for v in range(voters.count)]
    fired = np.zeros((len(entries), voters.count))
    for row, (_, found) in enumerate(entries):
        fired[row, found] = 1
    return model.fit(entries, label_posteriors(fired, float(np.clip(share, 0.01, 0.5))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity_score``: how likely a document is toxic, from 0 to 1.

    Null and empty texts have no votes and score near 0, repeated rows score alike, and an empty table gives an
    empty result. A column of that name is replaced.
    """
    kept = docs.drop("toxicity_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = pa.array([model.score(t) for t in utf8(batch)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity_score"])

    return kept.mapInArrow(score, kept.withColumn("toxicity_score", F.lit(0.0)).schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out of training."""
    docs, held_out = documents(spark, data_dir), fold(F.col("doc_id"), 5) == 0
    model = train(docs, labels(spark, data_dir), ~held_out)
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"))
