"""Build the live log from landed polls, one batch per day of arrival.

Replays the live rows in daily batches (by UTC date of arrival), each batch
appended in date order to a new CSV live log, and reads the log back. The rows
are laid out by day first, so each append reads its own day alone and adds as
few files as that day needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators.reconcile import live_rows
from airgrid.plans.observations import append_live_batches
from airgrid.schema import LIVE_LOG_SCHEMA
from airgrid.session import run_dir
from airgrid.sources import tables


def daily_batches(rows: DataFrame, folder: str) -> list[DataFrame]:
    """``rows`` as one DataFrame per ``arrival_day``, in date order, each read from its own part of the new ``folder``."""
    spark = rows.sparkSession
    rows.where(F.col("arrival_day").isNotNull()).hint("rebalance", "arrival_day") \
        .write.partitionBy("arrival_day").parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder)
    days = [r["arrival_day"] for r in written.select("arrival_day").distinct().orderBy("arrival_day").collect()]
    return [spark.read.schema(LIVE_LOG_SCHEMA).parquet(f"{folder}/arrival_day={day}") for day in days]


def live_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = tables.current_polls(spark, data_dir)
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("landed_at")) / 86400).cast("int"))
    arrival_day = polls.select("poll_id", utc_day.alias("arrival_day")) \
        .groupBy("poll_id").agg(F.min("arrival_day").alias("arrival_day"))
    out = run_dir(spark, "live_log")
    batches = daily_batches(live_rows(polls).join(arrival_day, "poll_id"), f"{out}/by_day")
    return append_live_batches(spark, batches, f"{out}/live_log")
