"""Quality rules that can be read: decision lists learned from labelled text statistics.

Sequential covering finds one rule at a time. A rule is a conjunction of thresholds
on shares such as symbols per word; it grows on two thirds of the labelled rows,
threshold by threshold, and is cut back on the other third. The rows it covers are
set aside and the next rule is sought. The ordered rules become one Spark
conditional expression, so applying them needs no model and no Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.learning import labelled_sample
from airgrid.llm.text import documents, labels, slices, utf8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
# Shares that rules may test: percent of the second count, which is at least 1.
SHARES = {"symbols_per_100_words": ("n_symbols", "n_words"), "repeated_words_percent": ("n_repeat_words", "n_words"),
          "repeated_lines_percent": ("n_dup_lines", "n_lines"), "capitals_percent": ("n_capitals", "word_chars"),
          "marks_per_100_words": ("n_marks", "n_words"), "chars_per_100_words": ("word_chars", "n_words")}
WINDOW = 5
BLANKS, CONTINUATION = b" \t\n\v\f\r", bytes(range(0x80, 0xC0))
SYMBOLS, CAPITALS, MARKS = b"#*$%&|<>", bytes(range(65, 91)), b"!?"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows that a text holds twice or more, the first occurrence included."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    word = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    runs = word
    for size in range(2, window + 1):  # number the runs of each size by their run before and last word
        keys = runs[:len(words) - size + 1] * len(numbers) + word[size - 1:]
        if size < window and int(keys.max()) < 2 ** 62 // max(2, len(numbers)):
            runs = keys
        else:
            _, runs, counts = np.unique(keys, return_inverse=True, return_counts=True)
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[runs] > 1)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int((np.cumsum(change) > 0).sum())


def counts(text: bytes) -> tuple[int, ...]:
    """The values named in COUNTS."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    having = lambda chars: len(text) - len(text.translate(None, chars))
    return (len(words), len(text.translate(None, BLANKS + CONTINUATION)), having(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), having(CAPITALS), having(MARKS))


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` and with the COUNTS of each text, all 0 for a null one."""
    kept = docs.drop(*COUNTS)
    rest = [c for c in kept.columns if c != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = zip(*map(counts, utf8(batch)), strict=True)
            yield pa.RecordBatch.from_arrays([*map(batch.column, rest), *(pa.array(c, pa.int64()) for c in found)],
                                             [*rest, *COUNTS])

    schema = kept.select(*[f"`{c}`" for c in rest], *[F.lit(0).cast("long").alias(c) for c in COUNTS]).schema
    return kept.mapInArrow(count, schema)


def share(name: str) -> Column:
    part, whole = SHARES[name]
    return 100.0 * F.col(part) / F.greatest(F.col(whole), F.lit(1))


@dataclass(frozen=True)
class Threshold:
    share: str
    above: bool
    value: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        column = values[:, list(SHARES).index(self.share)]
        return column > self.value if self.above else column <= self.value

    def expression(self) -> Column:
        return share(self.share) > self.value if self.above else share(self.share) <= self.value

    def __str__(self) -> str:
        return f"{self.share} {'>' if self.above else '<='} {self.value:g}"


Rule = tuple[Threshold, ...]


def covered(rule: Rule, values: np.ndarray) -> np.ndarray:
    out = np.ones(len(values), bool)
    for threshold in rule:
        out &= threshold.holds(values)
    return out


def grow(values: np.ndarray, bad: np.ndarray, longest: int = 4) -> Rule:
    """Add the threshold that gains most information about ``bad`` until only bad rows are left."""
    rule: Rule = ()
    inside = np.ones(len(values), bool)
    while len(rule) < longest and bad[inside].any() and not bad[inside].all():
        now, hits = values[inside], bad[inside]
        base, best = np.log2(hits.mean()), (1e-9, None)
        for k, name in enumerate(SHARES):
            levels, at = np.unique(now[:, k], return_inverse=True)
            good_at, bad_at = (np.bincount(at, weights=w, minlength=len(levels)) for w in (~hits, hits))
            below = np.cumsum(bad_at)[:-1], np.cumsum(good_at)[:-1]
            for above in (True, False):
                p, n = (hits.sum() - below[0], (~hits).sum() - below[1]) if above else below
                gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + n, 1e-9)) - base), 0)
                if len(gain) and gain.max() > best[0]:
                    cut = int(gain.argmax())
                    best = gain[cut], Threshold(name, above, float(levels[cut] + levels[cut + 1]) / 2)
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(values)
    return rule


def prune(rule: Rule, values: np.ndarray, bad: np.ndarray) -> Rule:
    """The beginning of a rule that does best on rows it was not grown on; the shortest of equals."""
    def worth(size: int) -> float:
        inside = covered(rule[:size], values)
        hits = (bad & inside).sum()
        return (2 * hits - inside.sum()) / max(1, inside.sum())
    return rule[:max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))] if rule else rule


def learn_rules(values: np.ndarray, bad: np.ndarray, most: int = 20, precision: float = 0.97,
                support: int = 3) -> list[Rule]:
    """Ordered rules whose rows are to be dropped; none if nothing separates bad rows well enough."""
    rules: list[Rule] = []
    left = np.arange(len(values))
    while len(rules) < most and bad[left].sum() >= support:
        held = np.arange(len(left)) % 3 == 2
        grown = grow(values[left[~held]], bad[left[~held]])
        for rule in (prune(grown, values[left[held]], bad[left[held]]), grown):
            inside = covered(rule, values[left])
            if rule and inside.sum() >= support and bad[left][inside].mean() >= precision:
                break
        else:
            break
        rules.append(rule)
        left = left[~inside]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for rows to keep: the first rule that holds drops a row, no rule keeps it."""
    out = None
    for rule in rules:
        holds = F.lit(True)
        for threshold in rule:
            holds = holds & threshold.expression()
        out = F.when(holds, False) if out is None else out.when(holds, False)
    return F.lit(True) if out is None else out.otherwise(True)


def train_rules(docs: DataFrame, label_table: DataFrame, sample: int = 20_000) -> list[Rule]:
    """Rules from at most ``sample`` labelled documents; only their shares reach the driver."""
    chosen = labelled_sample(docs.select("doc_id", "text"), label_table, "quality", F.lit(True), sample)
    rows = text_counts(chosen.select("doc_id", "text", "target")).select("doc_id", "target", *map(share, SHARES)).toArrow()
    columns = [np.array(c.to_pylist(), dtype=float) for c in rows.columns[1:]]
    order = np.argsort(np.array(rows.column(0).to_pylist(), dtype=np.int64), kind="stable")
    return learn_rules(np.column_stack(columns[1:])[order], columns[0][order] == 0) if len(rows) else []


def ruled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, and whether fixed limits and the learned rules keep it."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    rules = train_rules(docs, labels(spark, data_dir))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return text_counts(docs).select("doc_id", *COUNTS[:5], failed.alias("base_failed"),
                                    (~failed & verdict(rules)).alias("kept"))
