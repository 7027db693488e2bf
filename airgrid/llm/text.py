"""Helpers that the text operators share: words, table access and row streaming.

A word is a run of characters other than space and the five ASCII controls
tab, line feed, vertical tab, form feed and carriage return. ``bytes.split()``
without an argument separates at exactly those six, so UTF-8 text is split as
bytes and never re-encoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.sources.tables import read_table

# Tables that a Python worker keeps for its next task.
KEPT_TABLES: dict[str, object] = {}
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def release_tables() -> None:
    """Free the kept tables of this worker, for a stage that needs its memory for other things."""
    KEPT_TABLES.clear()


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels")


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def utf8(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes, null as empty."""
    return [value or b"" for value in batch.column(name).cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that what a task derives from one stays small too."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
