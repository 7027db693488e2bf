"""Labelled training rows for the models of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """``docs`` joined with ``target`` (0 or 1) for at most ``limit`` labelled ids.

    ``usable`` says, over ``doc_id``, which labels may be learned from. Ids whose labels
    contradict each other or are neither 0 nor 1 are left out. The ids are those that hash
    lowest, so every run takes the same ones; only they are broadcast.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & usable)
        .groupBy("doc_id").agg(F.min(label).alias("target"), F.max(label).alias("_most"))
        .where("target = _most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        .select("doc_id", "target")
    )
    return docs.join(F.broadcast(chosen), "doc_id")
