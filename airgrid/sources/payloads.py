"""Scans of landed API responses.

Hourly responses hold ``hourly.time`` and one parallel array per measure;
current responses hold one scalar per measure under ``current``. Bodies are
parsed once with a declared schema by ``from_json`` (JVM side); a body that is
not a JSON object yields no hourly rows and NULL current measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airgrid.functions.jsonbody import is_json_object, strict_json
from airgrid.schema import AIR_FIELDS, WEATHER_FIELDS

# Tasks that drop copies, for each core.
TASKS_A_CORE = 4
FEED_FIELDS = {"weather": WEATHER_FIELDS, "air": AIR_FIELDS}


def hourly_schema(fields: list[tuple[str, str]]) -> T.StructType:
    arrays = [T.StructField("time", T.ArrayType(T.StringType()))] + [
        T.StructField(src, T.ArrayType(T.DoubleType())) for src, _ in fields
    ]
    return T.StructType([T.StructField("hourly", T.StructType(arrays))])


def current_fields(fields: list[tuple[str, str]]) -> str:
    return f"current STRUCT<{', '.join(f'{src}: DOUBLE' for src, _ in fields)}>"


def without_copies(rows: DataFrame, *key: str) -> DataFrame:
    """One row per ``key``, whose other rows are copies.

    Copies are few, so rows are dealt by key before any are dropped: a task that scans a file then sorts nothing. The number
    of tasks is given because Spark would otherwise merge them by compressed size, which for measures is a small part of
    the memory that their sort needs.
    """
    if rows.isStreaming:
        return rows.dropDuplicates(list(key))
    return rows.repartition(TASKS_A_CORE * rows.sparkSession.sparkContext.defaultParallelism, *key).dropDuplicates(list(key))


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload_id; re-delivered rows are identical copies."""
    return payloads.dropDuplicates(["payload_id"])


def parse_hourly(body: Column, feed: str) -> Column:
    """Parsed ``hourly`` struct, NULL when the body is not a JSON object."""
    return F.when(is_json_object(body), F.from_json(body, hourly_schema(FEED_FIELDS[feed])).getField("hourly"))


def explode_hourly(parsed: DataFrame, feed: str, keep: list[str]) -> DataFrame:
    """One row per ``hourly.time`` entry with the measures at the same index.

    ``get`` returns NULL past the end of an array, so short or absent measure
    arrays give NULL instead of failing under ANSI mode.
    """
    fields = FEED_FIELDS[feed]
    exploded = parsed.select(*keep, "hourly", F.posexplode("hourly.time").alias("pos", "time"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        "time",
        *[F.get(F.col("hourly").getField(src), F.col("pos")).alias(dst) for src, dst in fields],
    )


def hourly_scan(payloads: DataFrame, feed: str) -> DataFrame:
    """Every landed response of ``feed`` flattened to one row per reported hour."""
    rows = distinct_payloads(payloads.where(F.col("feed") == feed).select("payload_id", "series_id", "chunk_start", "body"))
    parsed = rows.select("payload_id", "series_id", "chunk_start", parse_hourly(F.col("body"), feed).alias("hourly"))
    return explode_hourly(parsed, feed, ["payload_id", "series_id", "chunk_start"])


def current_measures(feed: str) -> list[Column]:
    """The feed's measures; NULL when its body is not an object or the value not finite."""
    ok, current = F.col(f"{feed}_ok"), F.col(feed).getField("current")
    return [F.when(ok & (F.abs(current.getField(src)) < float("inf")), current.getField(src)).alias(dst)
            for src, dst in FEED_FIELDS[feed]]


def parsed_polls(polls: DataFrame) -> DataFrame:
    """Each poll, copies included, with readability flags and the eleven measures."""
    poll = ["poll_id", "series_id", "polled_at"]
    parsed = polls.select(*poll, *[c for feed, fields in FEED_FIELDS.items() for c in (
        f"{feed}_body", strict_json(F.col(f"{feed}_body"), current_fields(fields)).alias(feed))])
    checked = parsed.select(*poll, *[c for feed in FEED_FIELDS for c in (
        feed, is_json_object(F.col(f"{feed}_body"), F.col(feed)).alias(f"{feed}_ok"))])
    return checked.select(*poll, "weather_ok", "air_ok", *current_measures("weather"), *current_measures("air"))


def current_scan(polls: DataFrame) -> DataFrame:
    """One row per poll_id with readability flags and the eleven measures.

    Bodies are parsed before copies of a poll are dropped, so the measures are shuffled and sorted in place of the
    bodies, which are several times as large.
    """
    return without_copies(parsed_polls(polls), "poll_id")
