"""Reconcile exported history with live polls into one observation table.

History lines are copied into several export files and revised later; live
polls arrive late or twice. Rows are keyed by (series_id, timestamp) with the
exact timestamp, and duplicates are resolved by an explicit source order
(source_rank, source_file, line_no, poll_id), never by input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.jsonbody import is_json_object
from airgrid.functions.timefmt import calendar_columns, parse_local_time
from airgrid.schema import CALENDAR, KEY, MEASURES, OBSERVATION_COLUMNS, REQUIRED_POLLUTANTS
from airgrid.sources.payloads import TASKS_A_CORE, current_scan, parsed_polls, without_copies

SOURCE_ORDER = ["source_rank", "source_file", "line_no", "poll_id"]
UNION_COLUMNS = OBSERVATION_COLUMNS + SOURCE_ORDER
HISTORY_RANK = 0
LIVE_RANK = 1
# Rows that one task merges at most, unless more share a key.
TASK_ROWS = 200_000


def history_lines(history: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); a line loaded twice is a copy."""
    return without_copies(history, "source_file", "line_no")


def parse_history_timestamps(history: DataFrame) -> DataFrame:
    """Parsed timestamp and validity of every distinct history line."""
    lines = history_lines(history)
    ts = parse_local_time(F.col("timestamp"))
    return lines.select(
        "source_file", "line_no", "series_id",
        F.col("timestamp").alias("raw_timestamp"),
        ts.alias("timestamp"),
        ts.isNotNull().alias("valid"),
    )


def calendar_check(history: DataFrame) -> DataFrame:
    """Calendar parts of each valid history time, checked against the written ones."""
    lines = history_lines(history)
    valid = lines.select("source_file", "line_no", parse_local_time(F.col("timestamp")).alias("ts"),
                         *[F.col(c).alias(f"written_{c}") for c in CALENDAR]).where(F.col("ts").isNotNull())
    parts = calendar_columns(F.col("ts"))
    computed = valid.select("*", *[parts[c].alias(c) for c in CALENDAR])
    matches = None
    for c in CALENDAR:
        same = F.col(c).eqNullSafe(F.col(f"written_{c}"))
        matches = same if matches is None else matches & same
    return computed.select("source_file", "line_no", F.col("ts").alias("timestamp"), *CALENDAR,
                           matches.alias("matches"))


def history_rows(history: DataFrame) -> DataFrame:
    """Valid history lines in the union layout: parsed time, calendar as written."""
    return _history_union_rows(history_lines(history))


def _history_union_rows(lines: DataFrame) -> DataFrame:
    ts = parse_local_time(F.col("timestamp"))
    return lines.where(ts.isNotNull()).select(
        "series_id", ts.alias("timestamp"), *CALENDAR, *MEASURES,
        F.lit(HISTORY_RANK).alias("source_rank"),
        "source_file", "line_no",
        F.lit(None).cast("bigint").alias("poll_id"),
    )


def live_rows(polls: DataFrame) -> DataFrame:
    """Readable polls as live observations: the poll time kept to the microsecond."""
    return _readable_rows(current_scan(polls))


def _readable_rows(scan: DataFrame) -> DataFrame:
    parts = calendar_columns(F.col("polled_at"))
    return scan.where(F.col("weather_ok") & F.col("air_ok")).select(
        "poll_id", "series_id", F.col("polled_at").alias("timestamp"),
        *[parts[c].alias(c) for c in CALENDAR],
        *MEASURES,
    )


def poll_quarantine(polls: DataFrame) -> DataFrame:
    """Polls that cannot be ingested, with the first reason that applies.

    The reason is found before copies of a poll are dropped, so no body is shuffled.
    """
    reason = (
        F.when(F.col("weather_body").isNull(), F.lit("weather_missing"))
        .when(F.col("air_body").isNull(), F.lit("air_missing"))
        .when(~is_json_object(F.col("weather_body")), F.lit("weather_not_json"))
        .when(~is_json_object(F.col("air_body")), F.lit("air_not_json"))
    )
    return without_copies(polls.select("poll_id", "series_id", "polled_at", "landed_at", reason.alias("reason")), "poll_id") \
        .where(F.col("reason").isNotNull())


def live_union_rows(live: DataFrame) -> DataFrame:
    """Live observations in the union layout."""
    return live.select(
        *OBSERVATION_COLUMNS,
        F.lit(LIVE_RANK).alias("source_rank"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        "poll_id",
    )


def union_history_live(history: DataFrame, polls: DataFrame) -> DataFrame:
    """Bag union of valid history lines and live rows, tagged by source."""
    return history_rows(history).unionByName(live_union_rows(live_rows(polls)))


def union_by_key(history: DataFrame, polls: DataFrame) -> DataFrame:
    """The rows of ``union_history_live``, dealt by (series_id, timestamp) for a merge.

    Copies of a line or poll have its key, so they are dropped where the rows of a key meet, and all rows are shuffled
    and sorted once. The number of tasks follows the number of rows, so that a task's sort does not grow with the tables.
    """
    rows = _history_union_rows(history).unionByName(live_union_rows(_readable_rows(parsed_polls(polls))))
    least = TASKS_A_CORE * rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(least, (history.count() + polls.count()) // TASK_ROWS + 1)
    return rows.repartition(tasks, *KEY).dropDuplicates([*KEY, *SOURCE_ORDER])


def dedup_by_source_order(rows: DataFrame, keep: str, **counts: Column) -> DataFrame:
    """One whole row per (series_id, timestamp): the last or first in source order.

    ``counts`` are aggregates over all rows of a key that its kept row carries on.

    Written as an aggregation (``max_by``/``min_by`` over the source-order
    struct) rather than a ranking window, so each map task combines the rows
    of a key before the shuffle and a hot key never lands whole in one task.
    Rows that ``union_by_key`` has dealt by key are not shuffled again.
    """
    pick = F.max_by if keep == "last" else F.min_by
    others = [c for c in UNION_COLUMNS if c not in KEY]
    kept = rows.groupBy(*KEY).agg(
        pick(F.struct(*others), F.struct(*SOURCE_ORDER)).alias("_row"), *[c.alias(name) for name, c in counts.items()]
    )
    return kept.select(*KEY, *[F.col("_row").getField(c).alias(c) for c in others], *counts)


def observations_from_union(kept: DataFrame, *more: str) -> DataFrame:
    """Deduplicated rows as observations with their source label, and ``more`` columns that they carry."""
    return kept.select(
        *OBSERVATION_COLUMNS, *more,
        F.when(F.col("source_rank") == LIVE_RANK, F.lit("live")).otherwise(F.lit("history")).alias("source"),
    )


def merge_observations(history: DataFrame, polls: DataFrame) -> DataFrame:
    """Observations: live rows replace exported ones, later exports earlier ones."""
    return observations_from_union(dedup_by_source_order(union_by_key(history, polls), "last"))


def counted_observations(history: DataFrame, polls: DataFrame) -> DataFrame:
    """The merged observations, each with how many rows (``merged_rows``) and live rows (``merged_live``) it stands for."""
    kept = dedup_by_source_order(union_by_key(history, polls), "last", merged_rows=F.count(F.lit(1)),
                                 merged_live=F.count_if(F.col("source_rank") == LIVE_RANK))
    return observations_from_union(kept, "merged_rows", "merged_live")


def drop_incomplete(observations: DataFrame) -> DataFrame:
    """Rows with all five required pollutants; aqi, pm25 and weather may be NULL."""
    return observations.na.drop(how="any", subset=REQUIRED_POLLUTANTS)


def usable_rows(observations: DataFrame) -> DataFrame:
    """``drop_incomplete`` restricted to the observation columns."""
    return drop_incomplete(observations).select(*OBSERVATION_COLUMNS)
