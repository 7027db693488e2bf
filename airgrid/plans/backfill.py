"""Backfill jobs: from landed hourly responses to the hourly history table.

Each function takes the SparkSession and the folder holding the input
tables and returns a DataFrame; ``backfill_history`` also writes its chunk
status report and the history table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import backfill as ops
from airgrid.session import run_dir
from airgrid.sources import tables
from airgrid.sources.payloads import hourly_scan


def date_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31-day request chunks covering each site's backfill range."""
    return ops.date_chunks(tables.monitor_sites(spark, data_dir))


def weather_hourly_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed weather response flattened to one row per reported hour."""
    return hourly_scan(tables.hourly_payloads(spark, data_dir), "weather")


def air_hourly_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed air-quality response flattened to one row per reported hour."""
    return hourly_scan(tables.hourly_payloads(spark, data_dir), "air")


def chunk_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each landed chunk is usable, its representing responses and row count."""
    return ops.chunk_status(tables.hourly_payloads(spark, data_dir))


def weather_air_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather entries of usable chunks with the matching air entries."""
    payloads = tables.hourly_payloads(spark, data_dir)
    return ops.weather_air_join(payloads, ops.chunk_status(payloads))


def write_backfill(spark: SparkSession, payloads: DataFrame, status_path: str, history_path: str) -> DataFrame:
    """Write the chunk status report, then overwrite the history table.

    Failed chunks are reported and skipped. When no chunk yields rows the
    history table is left untouched. Returns the history rows as written.
    """
    status = ops.chunk_status(payloads)
    status.write.mode("overwrite").parquet(status_path)
    written_status = spark.read.parquet(status_path)
    history = ops.backfill_rows(ops.weather_air_join(payloads, written_status))
    expected = written_status.where(F.col("status") == "ok").agg(F.sum("rows")).first()[0]
    if not expected:
        return history
    history.write.mode("overwrite").partitionBy("chunk_start").parquet(history_path)
    return spark.read.parquet(history_path).select(*history.columns)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed hourly responses as the hourly history table (chunks not deduplicated)."""
    out = run_dir(spark, "backfill")
    return write_backfill(spark, tables.hourly_payloads(spark, data_dir), f"{out}/chunk_status", f"{out}/history")


def backfill_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned chunks that still have to be fetched, and why."""
    payloads = tables.hourly_payloads(spark, data_dir)
    planned = ops.date_chunks(tables.monitor_sites(spark, data_dir))
    return ops.resume_plan(planned, ops.chunk_status(payloads), payloads)


def frozen_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable air responses whose first 24 AQI values are a single value."""
    payloads = tables.hourly_payloads(spark, data_dir)
    return ops.frozen_feed(payloads, ops.chunk_status(payloads))


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten hourly AQI and PM2.5 records of every usable air response."""
    payloads = tables.hourly_payloads(spark, data_dir)
    return ops.feed_preview(ops.chosen_air_rows(payloads, ops.chunk_status(payloads)))

