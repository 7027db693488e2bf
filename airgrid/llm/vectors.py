"""Helpers that the vector operators share: usable vectors, their length, and batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True where the vector is not null and holds neither null, NaN nor an infinity."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The length that most vectors have, the greater one on a tie; 0 for an empty table."""
    lengths = vectors.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return lengths["length"] if lengths else 0


def matrix(batch: pa.RecordBatch, vector: str) -> np.ndarray:
    """The vectors of a batch, all of one length, as rows."""
    return batch.column(vector).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
