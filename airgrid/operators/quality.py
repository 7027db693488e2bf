"""Data-quality reports over observations and their inputs.

Each report is a single aggregation (partial aggregation map-side, one
shuffle at most); nothing iterates over rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import features, reconcile
from airgrid.schema import CALENDAR, KEY, MEASURES, REQUIRED_POLLUTANTS, SERIES, TIME

PROFILED = KEY + CALENDAR + MEASURES


def null_profile(obs: DataFrame) -> DataFrame:
    """One row per column: its NULL count and the total row count."""
    counts = obs.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in PROFILED],
    )
    return counts.select(
        F.inline(F.array(*[
            F.struct(F.lit(c.lower()).alias("column"), F.col(c).cast("bigint").alias("nulls"),
                     F.col("_rows").cast("bigint").alias("rows"))
            for c in PROFILED
        ]))
    )


def time_coverage(obs: DataFrame) -> DataFrame:
    """First and last timestamp and row count per series, plus an all-series row."""
    return obs.rollup(SERIES).agg(
        F.min(TIME).alias("first_timestamp"),
        F.max(TIME).alias("last_timestamp"),
        F.count(F.lit(1)).alias("rows"),
    )


def merge_report(spark: SparkSession, union: DataFrame, merged: DataFrame) -> DataFrame:
    """One row: rows before and after deduplication, duplicates removed, time range."""
    before = union.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    after = merged.agg(F.count(F.lit(1)).alias("n"), F.min(TIME).alias("lo"), F.max(TIME).alias("hi")).first()
    return spark.createDataFrame(
        [(before, after["n"], before - after["n"], after["lo"], after["hi"])],
        "union_rows BIGINT, observations BIGINT, duplicates_removed BIGINT, "
        "first_timestamp TIMESTAMP_NTZ, last_timestamp TIMESTAMP_NTZ",
    )


COUNTS = ["history_rows", "polls", "merged_rows", "merged_live", "observations", "incomplete", "training_rows"]


def _tagged(df: DataFrame, **counts) -> DataFrame:
    """``df``'s series with one column per count; unnamed counts are 0."""
    return df.select(SERIES, *[counts.get(name, F.lit(0)).cast("bigint").alias(name) for name in COUNTS])


def row_accounting(history: DataFrame, polls: DataFrame, merged: DataFrame) -> DataFrame:
    """Per series: lines and polls read, rejected, deduplicated, incomplete, trainable.

    ``merged`` are the written ``counted_observations``. Every line and poll that was not rejected is counted there, so
    the inputs are read here for their keys only. Each stage adds its counts to one stacked frame, which a single
    grouped sum adds up; no joins between the stages.
    """
    one = F.lit(1)
    incomplete = F.lit(False)
    for c in REQUIRED_POLLUTANTS:
        incomplete = incomplete | F.col(c).isNull()
    stacked = (
        _tagged(history.select(SERIES, "source_file", "line_no").distinct(), history_rows=one)
        .unionByName(_tagged(polls.select(SERIES, "poll_id").distinct(), polls=one))
        .unionByName(_tagged(merged, observations=one, incomplete=incomplete, merged_rows=F.col("merged_rows"),
                             merged_live=F.col("merged_live")))
        .unionByName(_tagged(features.training_frame(reconcile.usable_rows(merged)), training_rows=one))
    )
    sums = stacked.groupBy(SERIES).agg(*[F.sum(c).alias(c) for c in COUNTS])
    return sums.select(
        SERIES, "history_rows", (F.col("history_rows") - F.col("merged_rows") + F.col("merged_live")).alias("bad_history"),
        "polls", (F.col("polls") - F.col("merged_live")).alias("quarantined_polls"),
        (F.col("merged_rows") - F.col("observations")).alias("duplicates_removed"),
        "observations", "incomplete", "training_rows",
    )
