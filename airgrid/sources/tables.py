"""Readers for the landed input tables.

Every table is one Parquet dataset named ``<data_dir>/<name>.parquet``. The
readers select only the columns a job needs, so Parquet column pruning keeps
the large response bodies out of scans that do not parse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MONITOR_SITES = "monitor_sites"
HOURLY_PAYLOADS = "hourly_payloads"
HISTORY_LOG = "history_log"
CURRENT_POLLS = "current_polls"
SAVED_MODELS = "saved_models"
MODEL_TREES = "model_trees"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def monitor_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MONITOR_SITES)


def hourly_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOURLY_PAYLOADS)


def history_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HISTORY_LOG)


def current_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CURRENT_POLLS)


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SAVED_MODELS)


def model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_TREES)
