"""Hourly-history backfill: plan request chunks, judge landed responses, join feeds.

A chunk is one (series_id, chunk_start) request range. Each feed of a chunk
may have landed several times; the newest response (latest ``fetched_at``,
then highest ``payload_id``) represents it. Failed chunks are reported and
skipped, never stopping the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.functions.jsonbody import is_json_object
from airgrid.functions.timefmt import calendar_columns, is_slot_text
from airgrid.schema import AIR_FIELDS, AIR, WEATHER
from airgrid.sources.payloads import (
    FEED_FIELDS,
    distinct_payloads,
    explode_hourly,
    parse_hourly,
)

CHUNK_DAYS = 31
CHUNK = ["series_id", "chunk_start"]


def date_chunks(sites: DataFrame, start: str = "backfill_start", end: str = "backfill_end") -> DataFrame:
    """Inclusive 31-day ranges from ``start``, kept while the range start is before ``end``.

    When the span is a whole number of strides the end day is not covered.
    """
    span = F.datediff(F.col(end), F.col(start))
    count = F.floor((span + (CHUNK_DAYS - 1)) / CHUNK_DAYS).cast("int")
    numbers = F.when(span > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    planned = sites.select("series_id", F.col(start).alias("_start"), F.col(end).alias("_end"),
                           F.explode(numbers).alias("chunk_no"))
    chunk_start = F.date_add(F.col("_start"), F.col("chunk_no") * CHUNK_DAYS)
    return planned.select(
        "series_id",
        F.col("chunk_no").cast("int").alias("chunk_no"),
        chunk_start.alias("chunk_start"),
        F.least(F.date_add(chunk_start, CHUNK_DAYS - 1), F.col("_end")).alias("chunk_end"),
    )


def _chosen(feed: str) -> Column:
    return F.expr(
        f"max_by(payload_id, struct(fetched_at, payload_id)) FILTER (WHERE feed = '{feed}')"
    ).alias(f"{feed}_payload_id")


def chosen_payloads(payloads: DataFrame) -> DataFrame:
    """The representing response id of each feed per landed chunk (NULL when none).

    Reads only the light columns, so the bodies are not scanned; the
    aggregation combines map-side, which also collapses re-delivered copies.
    """
    light = payloads.select("series_id", "chunk_start", "feed", "fetched_at", "payload_id")
    return light.groupBy(*CHUNK).agg(_chosen("weather"), _chosen("air"))


def payload_checks(payloads: DataFrame) -> DataFrame:
    """Per response: is it a JSON object, how many time entries, are they all valid."""
    rows = distinct_payloads(payloads.select("payload_id", "feed", "body"))
    hourly = F.when(is_json_object(F.col("body")),
                    F.from_json(F.col("body"), "hourly STRUCT<time: ARRAY<STRING>>").getField("hourly"))
    times = hourly.getField("time")
    return rows.select(
        "payload_id",
        is_json_object(F.col("body")).alias("is_object"),
        F.coalesce(F.size(times), F.lit(0)).cast("int").alias("entries"),
        F.coalesce(F.forall(times, lambda t: t.isNotNull() & is_slot_text(t)), F.lit(True))
        .alias("times_valid"),
    )


def chunk_status(payloads: DataFrame) -> DataFrame:
    """Status, hourly row count and representing responses of every landed chunk."""
    chosen = chosen_payloads(payloads)
    checks = payload_checks(payloads)
    weather = checks.select(F.col("payload_id").alias("weather_payload_id"),
                            F.col("is_object").alias("w_object"), F.col("entries").alias("w_entries"),
                            F.col("times_valid").alias("w_times"))
    air = checks.select(F.col("payload_id").alias("air_payload_id"), F.col("is_object").alias("a_object"))
    joined = chosen.join(weather, "weather_payload_id", "left").join(air, "air_payload_id", "left")
    status = (
        F.when(F.col("weather_payload_id").isNull() | F.col("air_payload_id").isNull(), F.lit("missing_feed"))
        .when(~F.col("w_object") | ~F.col("a_object") | ~F.col("w_times"), F.lit("failed"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        *CHUNK,
        status.alias("status"),
        F.when(status == "ok", F.col("w_entries")).otherwise(F.lit(0)).cast("int").alias("rows"),
        "weather_payload_id",
        "air_payload_id",
    )


def _chosen_rows(payloads: DataFrame, status: DataFrame, feed: str) -> DataFrame:
    """Hourly rows of the representing ``feed`` response of every 'ok' chunk."""
    ids = status.where(F.col("status") == "ok").select(F.col(f"{feed}_payload_id").alias("payload_id"))
    rows = distinct_payloads(
        payloads.where(F.col("feed") == feed).select("payload_id", "series_id", "chunk_start", "body")
    ).join(ids, "payload_id", "left_semi")
    parsed = rows.select("payload_id", *CHUNK, parse_hourly(F.col("body"), feed).alias("hourly"))
    return explode_hourly(parsed, feed, ["payload_id", *CHUNK])


def chosen_air_rows(payloads: DataFrame, status: DataFrame) -> DataFrame:
    return _chosen_rows(payloads, status, "air")


def chosen_bodies(payloads: DataFrame, status: DataFrame) -> DataFrame:
    """Both representing responses of every 'ok' chunk in one row; other bodies are dropped before the shuffle."""
    ok = status.where(F.col("status") == "ok").select(*CHUNK, "weather_payload_id", "air_payload_id")
    chosen = payloads.select(*CHUNK, "payload_id", "body").join(ok, CHUNK).where(
        "payload_id IN (weather_payload_id, air_payload_id)")
    # Re-delivered rows are identical copies, so any of them will do.
    return chosen.groupBy(*CHUNK).agg(*[
        F.expr(f"any_value(body) FILTER (WHERE payload_id = {feed}_payload_id)").alias(feed) for feed in ("weather", "air")])


def _entries(feed: str, columns: dict[str, str]) -> Column:
    """One struct (time, weather, air) per time entry of a feed's parsed response, the other feed's part NULL."""
    hourly, parts = F.col(feed), {}

    def entry(time: Column, pos: Column) -> Column:
        for name, kind in columns.items():
            fields = [F.get(hourly.getField(src), pos).alias(dst) for src, dst in FEED_FIELDS[name]]
            parts[name] = F.struct(pos.alias("pos"), *fields) if name == feed else F.lit(None).cast(kind)
        return F.struct(time.alias("time"), *[part.alias(name) for name, part in parts.items()])

    return F.coalesce(F.transform(hourly.getField("time"), entry), F.array())


def weather_air_join(payloads: DataFrame, status: DataFrame) -> DataFrame:
    """Every weather entry of an 'ok' chunk with the air entry of equal time text.

    Among air entries sharing a time text the one listed last wins, so the
    join never fans out; air-only hours vanish. Both responses of a chunk lie in
    one row, so its hours are matched where they are parsed and never shuffled.
    """
    parsed = chosen_bodies(payloads, status).select(
        *CHUNK, *[parse_hourly(F.col(feed), feed).alias(feed) for feed in FEED_FIELDS])
    kinds = {feed: f"struct<pos: int, {', '.join(f'{dst}: double' for _, dst in fields)}>" for feed, fields in FEED_FIELDS.items()}
    entries = parsed.select(*CHUNK, F.inline(F.concat(*[_entries(feed, kinds) for feed in FEED_FIELDS])))
    matched = entries.where("time IS NOT NULL").groupBy(*CHUNK, "time").agg(
        F.collect_list("weather").alias("weather"), F.max_by("air", "air.pos").alias("air"))
    return matched.select(*CHUNK, "time", "air", F.inline("weather")).select(
        *CHUNK, "pos", "time", *WEATHER, *[F.col("air").getField(c).alias(c) for c in AIR])


def backfill_rows(joined: DataFrame) -> DataFrame:
    """Joined hourly entries in the observation layout, with their chunk and position."""
    ts = F.col("time").try_cast("timestamp_ntz")
    parts = calendar_columns(ts)
    return joined.select(
        "series_id",
        ts.alias("timestamp"),
        *[parts[c].alias(c) for c in ["hour", "day", "month", "day_of_week"]],
        *WEATHER,
        *AIR,
        "chunk_start",
        "pos",
    )


def resume_plan(planned: DataFrame, status: DataFrame, payloads: DataFrame) -> DataFrame:
    """Planned chunks that still need fetching, with the reason."""
    landed = payloads.select(*CHUNK).distinct()
    pending = planned.join(status.where(F.col("status") == "ok").select(*CHUNK), CHUNK, "left_anti")
    with_status = pending.join(status.select(*CHUNK, "status"), CHUNK, "left")
    return with_status.join(landed.withColumn("_landed", F.lit(True)), CHUNK, "left").select(
        *CHUNK,
        "chunk_end",
        F.when(F.col("_landed").isNull(), F.lit("never_landed")).otherwise(F.col("status")).alias("reason"),
    )


def frozen_feed(payloads: DataFrame, status: DataFrame) -> DataFrame:
    """Per 'ok' chunk: air record count and distinct AQI values among the first 24.

    A NULL value counts as a value of its own, so ``array_distinct`` (which
    keeps one NULL) is used rather than ``collect_set`` (which drops it).
    """
    ok = status.where(F.col("status") == "ok").select(*CHUNK, F.col("air_payload_id").alias("payload_id"))
    rows = distinct_payloads(payloads.where(F.col("feed") == "air").select("payload_id", "body")).join(
        ok, "payload_id", "inner")
    hourly = parse_hourly(F.col("body"), "air")
    aqi_field = dict((dst, src) for src, dst in AIR_FIELDS)["aqi"]
    records = F.coalesce(F.size(hourly.getField("time")), F.lit(0))
    first = F.transform(
        F.sequence(F.lit(0), F.least(records, F.lit(24)) - 1),
        lambda i: F.get(hourly.getField(aqi_field), i),
    )
    distinct = F.when(records > 0, F.size(F.array_distinct(first))).otherwise(F.lit(0))
    return rows.select(
        *CHUNK,
        records.cast("int").alias("records"),
        distinct.cast("int").alias("distinct_aqi"),
        (distinct == 1).alias("frozen"),
    )


def feed_preview(air_rows: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` hourly AQI and PM2.5 records of each representing air response."""
    return air_rows.where(F.col("pos") < limit).select(*CHUNK, "pos", "time", "aqi", "pm25")
