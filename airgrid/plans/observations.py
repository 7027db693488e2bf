"""Observation jobs: live ingest, history parsing, merge, profiles and exports.

Each public function takes the SparkSession and the folder holding the input
tables. "Observations" are the merged, deduplicated rows of exported history
and live polls, one per (series_id, timestamp).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.aqi import aqi_category
from airgrid.functions.timefmt import iso_date_text, iso_micros_text
from airgrid.operators import features, quality, reconcile, spells
from airgrid.plans.backfill import backfill_history
from airgrid.schema import (
    LIVE_LOG_SCHEMA,
    OBSERVATION_COLUMNS,
    OBSERVATION_SCHEMA,
    SERIES,
    TIME,
)
from airgrid.session import run_dir
from airgrid.sources import tables
from airgrid.sources.csvfiles import append_csv, read_csv, read_csv_or_empty, write_csv_replace
from airgrid.sources.payloads import current_scan as scan_current


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.history_log(spark, data_dir), tables.current_polls(spark, data_dir)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged observations with their source label (not written)."""
    return reconcile.merge_observations(*_inputs(spark, data_dir))


def written_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged observations, written once for jobs that read them several times."""
    path = f"{run_dir(spark, 'observations')}/merged"
    observations(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def usable_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written observations with all five required pollutants, observation columns only."""
    return reconcile.usable_rows(written_observations(spark, data_dir))


def current_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live poll's two snapshots parsed into eleven measures."""
    return scan_current(tables.current_polls(spark, data_dir))


def live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable live polls as live observation rows (poll_id first)."""
    return reconcile.live_rows(tables.current_polls(spark, data_dir))


def poll_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live polls that cannot be ingested, with the reason."""
    return reconcile.poll_quarantine(tables.current_polls(spark, data_dir))


def ingest_live_polls(spark: SparkSession, polls: DataFrame, log_path: str, quarantine_path: str) -> DataFrame:
    """Append readable polls to the live log and unreadable ones to the quarantine.

    Returns the rows this run appended, read back from the log.
    """
    live = reconcile.live_rows(polls)
    append_csv(live, log_path)
    reconcile.poll_quarantine(polls).write.mode("append").parquet(quarantine_path)
    return read_csv(spark, log_path, LIVE_LOG_SCHEMA)


def live_poll_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed live polls written to a new live log; readable polls read back."""
    out = run_dir(spark, "live_ingest")
    return ingest_live_polls(spark, tables.current_polls(spark, data_dir), f"{out}/live_log", f"{out}/quarantine")


def append_live_batches(spark: SparkSession, batches: list[DataFrame], log_path: str) -> DataFrame:
    """Append each batch in order to the CSV live log; read the whole log back."""
    for batch in batches:
        append_csv(batch.select(*LIVE_LOG_SCHEMA.fieldNames()), log_path)
    return read_csv_or_empty(spark, log_path, LIVE_LOG_SCHEMA)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """History timestamp texts parsed, invalid ones flagged for quarantine."""
    return reconcile.parse_history_timestamps(tables.history_log(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of valid history times, checked against the exported ones."""
    return reconcile.calendar_check(tables.history_log(spark, data_dir))


def union_history_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid history rows and live rows stacked, tagged by source, not deduplicated."""
    return reconcile.union_history_live(*_inputs(spark, data_dir))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (series_id, timestamp), the last in source order."""
    return reconcile.dedup_by_source_order(reconcile.union_history_live(*_inputs(spark, data_dir)), "last")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (series_id, timestamp), the first in source order."""
    return reconcile.dedup_by_source_order(reconcile.union_history_live(*_inputs(spark, data_dir)), "first")


def write_merge(spark: SparkSession, history, polls, out: str) -> DataFrame:
    """Merge history and live rows; write the table, quarantine and reports.

    Writes ``merged`` (sorted by series and time), ``quarantine`` (history
    lines with invalid times), ``report`` (duplicates removed and the time
    range) and ``null_profile``. Returns the merged rows read back.
    """
    union = reconcile.union_history_live(history, polls)
    merged = reconcile.observations_from_union(reconcile.dedup_by_source_order(union, "last"))
    merged.orderBy(SERIES, TIME).write.mode("overwrite").parquet(f"{out}/merged")
    written = spark.read.parquet(f"{out}/merged")
    parsed = reconcile.parse_history_timestamps(history)
    parsed.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/quarantine")
    quality.merge_report(spark, union, written).write.mode("overwrite").parquet(f"{out}/report")
    quality.null_profile(written).write.mode("overwrite").parquet(f"{out}/null_profile")
    return written


def merge_history_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported history merged with live polls into the observation table."""
    return write_merge(spark, *_inputs(spark, data_dir), run_dir(spark, "merge"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the observations."""
    return quality.null_profile(observations(spark, data_dir))


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest time and row count, per series and overall."""
    return quality.time_coverage(observations(spark, data_dir))


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows read, quarantined, deduplicated, incomplete and trainable."""
    history, polls = _inputs(spark, data_dir)
    path = f"{run_dir(spark, 'row_accounting')}/merged"
    reconcile.counted_observations(history, polls).write.parquet(path)
    return quality.row_accounting(history, polls, spark.read.parquet(path))


def format_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation's time and date as fixed-width ISO text."""
    return observations(spark, data_dir).select(
        SERIES, TIME, iso_micros_text(F.col(TIME)).alias("timestamp_text"),
        iso_date_text(F.col(TIME)).alias("day_text"))


def observation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation's AQI with its US AQI category."""
    return observations(spark, data_dir).select(SERIES, TIME, "aqi", aqi_category(F.col("aqi")).alias("category"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations that carry all five required pollutants."""
    return reconcile.usable_rows(observations(spark, data_dir))


def hazard_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell of hazardous air per site, with its start, end and peak."""
    return spells.hazard_episodes(observations(spark, data_dir))


def repair_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours missing from the observations, filled from backfill responses where those have them.

    Also writes the repaired observation table, ``repaired``, beside the returned ``repairs``.
    """
    out, merged = run_dir(spark, "gap_repair"), written_observations(spark, data_dir)
    spells.gap_repairs(merged, backfill_history(spark, data_dir)).write.parquet(f"{out}/repairs")
    repairs = spark.read.parquet(f"{out}/repairs")
    spells.repaired(merged, repairs).write.parquet(f"{out}/repaired")
    return repairs


def time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation's 0-based position in its series by ascending time."""
    return features.time_order(observations(spark, data_dir).select(SERIES, TIME))


def export_csv(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Replace the CSV folder with ``rows`` and read it back with the declared schema."""
    write_csv_replace(rows.select(*OBSERVATION_COLUMNS), path)
    return read_csv_or_empty(spark, path, OBSERVATION_SCHEMA)
