"""Payload scans, chunk status, the weather/air join, and deduplication order."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from airgrid.operators import backfill, reconcile
from airgrid.sources import tables
from airgrid.sources.payloads import current_scan, hourly_scan, without_copies
from airgrid.streaming.live import POLL_SCHEMA

PAYLOAD_DDL = ("payload_id bigint, series_id string, chunk_start date, chunk_end date, feed string, "
               "fetched_at timestamp, body string")
D0 = dt.date(2024, 8, 2)
T0 = dt.datetime(2024, 8, 3, 1, 0)


def _weather(times, temps=None, hums=None):
    hourly = {"time": times, "temperature_2m": temps if temps is not None else [20.0] * len(times),
              "relative_humidity_2m": hums if hums is not None else [50] * len(times),
              "surface_pressure": [1000.0] * len(times), "wind_speed_10m": [3.0] * len(times)}
    return json.dumps({"latitude": 1.0, "hourly_units": {"time": "iso8601"}, "hourly": hourly})


def _air(times, aqi):
    n = len(times)
    hourly = {"time": times, "us_aqi": aqi, "pm2_5": [1.0] * n, "pm10": [2.0] * n, "ozone": [3.0] * n,
              "nitrogen_dioxide": [4.0] * n, "sulphur_dioxide": [5.0] * n, "carbon_monoxide": [6.0] * n}
    return json.dumps({"hourly": hourly})


def _payloads(spark, rows):
    return spark.createDataFrame(
        [(pid, sid, start, start + dt.timedelta(days=30), feed, fetched, body)
         for pid, sid, start, feed, fetched, body in rows], PAYLOAD_DDL)


def test_short_arrays_give_null(spark):
    body = _weather(["2024-08-02T00:00", "2024-08-02T01:00", "2024-08-02T02:00"], temps=[1.0, 2.0], hums=[1, 2, 3, 4])
    rows = hourly_scan(_payloads(spark, [(1, "S", D0, "weather", T0, body)]), "weather").orderBy("pos").collect()
    assert [r["temperature"] for r in rows] == [1.0, 2.0, None]
    assert [r["humidity"] for r in rows] == [1.0, 2.0, 3.0]


def test_left_join_last_duplicate_air_time_wins(spark):
    t0, t1, t2 = "2024-08-02T00:00", "2024-08-02T01:00", "2024-08-02T02:00"
    payloads = _payloads(spark, [
        (1, "S", D0, "weather", T0, _weather([t0, t1])),
        (2, "S", D0, "air", T0, _air([t1, t1, t2], [5, 7, 9])),
    ])
    joined = backfill.weather_air_join(payloads, backfill.chunk_status(payloads)).orderBy("pos").collect()
    assert [(r["time"], r["aqi"]) for r in joined] == [(t0, None), (t1, 7.0)]


def test_error_bodies_and_failed_chunks(spark):
    good_times = ["2024-08-02T00:00", "2024-08-02T01:00"]
    d1, d2, d3, d4 = D0, D0 + dt.timedelta(days=31), D0 + dt.timedelta(days=62), D0 + dt.timedelta(days=93)
    # Made-up upstream error responses.
    payloads = _payloads(spark, [
        (1, "S", d1, "weather", T0, '{"error":true,"reason":"busy"}'),
        (2, "S", d1, "air", T0, _air(good_times, [1, 2])),
        (3, "S", d2, "weather", T0, _weather(good_times)),
        (4, "S", d2, "air", T0, '{"error":true,"reason":"busy"}'),
        (5, "S", d3, "weather", T0, _weather(good_times)),
        (6, "S", d3, "air", T0, "<html>502 Bad Gateway</html>"),
        (7, "S", d4, "weather", T0, _weather(good_times)),
        (8, "S", d4, "weather", T0 + dt.timedelta(days=1), _weather(["2024-08-02T00:00", "not a time"])),
        (9, "S", d4, "air", T0, _air(good_times, [1, 2])),
    ])
    status = {r["chunk_start"]: (r["status"], r["rows"]) for r in backfill.chunk_status(payloads).collect()}
    assert status == {d1: ("ok", 0), d2: ("ok", 2), d3: ("failed", 0), d4: ("failed", 0)}
    rows = backfill.weather_air_join(payloads, backfill.chunk_status(payloads)).collect()
    assert len(rows) == 2 and all(r["aqi"] is None for r in rows)


def test_newest_response_represents_a_chunk(spark):
    times = ["2024-08-02T00:00"]
    payloads = _payloads(spark, [
        (1, "S", D0, "weather", T0, _weather(times, temps=[1.0])),
        (2, "S", D0, "weather", T0 + dt.timedelta(days=2), _weather(times, temps=[2.0])),
        (3, "S", D0, "air", T0, _air(times, [10])),
        (3, "S", D0, "air", T0, _air(times, [10])),
    ])
    status = backfill.chunk_status(payloads).first()
    assert (status["weather_payload_id"], status["air_payload_id"]) == (2, 3)
    joined = backfill.weather_air_join(payloads, backfill.chunk_status(payloads)).collect()
    assert [(r["temperature"], r["aqi"]) for r in joined] == [(2.0, 10.0)]


def test_missing_feed(spark):
    payloads = _payloads(spark, [(1, "S", D0, "weather", T0, _weather(["2024-08-02T00:00"]))])
    row = backfill.chunk_status(payloads).first()
    assert (row["status"], row["rows"], row["air_payload_id"]) == ("missing_feed", 0, None)


def test_frozen_feed_counts_null_as_a_value(spark):
    times = [f"2024-08-02T{h:02d}:00" for h in range(24)]
    payloads = _payloads(spark, [
        (1, "S", D0, "weather", T0, _weather(times)),
        (2, "S", D0, "air", T0, _air(times, [42] * 24)),
        (3, "S", D0 + dt.timedelta(days=31), "weather", T0, _weather(times)),
        (4, "S", D0 + dt.timedelta(days=31), "air", T0, _air(times, [42] * 23 + [None])),
    ])
    rows = {r["chunk_start"]: (r["records"], r["distinct_aqi"], r["frozen"])
            for r in backfill.frozen_feed(payloads, backfill.chunk_status(payloads)).collect()}
    assert rows == {D0: (24, 1, True), D0 + dt.timedelta(days=31): (24, 2, False)}


POLL_DDL = "poll_id bigint, series_id string, polled_at timestamp_ntz, landed_at timestamp, weather_body string, air_body string"


def _current(values: dict) -> str:
    return json.dumps({"current": values})


def test_current_scan_and_quarantine(spark):
    at = dt.datetime(2024, 8, 2, 13, 7, 21, 123456)
    w = _current({"temperature_2m": 30.1, "relative_humidity_2m": 74, "surface_pressure": 999.8})
    a = _current({"us_aqi": 71, "pm10": None})
    # Made-up poll responses: good, error object, missing, not JSON, repeated delivery.
    polls = spark.createDataFrame([
        (1, "S", at, at, w, a),
        (2, "S", at, at, '{"error":true}', a),
        (3, "S", at, at, None, a),
        (4, "S", at, at, w, "upstream request timeout"),
        (1, "S", at, at, w, a),
    ], POLL_DDL)
    scan = {r["poll_id"]: r for r in current_scan(polls).collect()}
    assert len(scan) == 4
    assert (scan[1]["temperature"], scan[1]["humidity"], scan[1]["wind_speed"], scan[1]["aqi"]) == (30.1, 74.0, None, 71.0)
    assert scan[2]["weather_ok"] and scan[2]["temperature"] is None
    live = {r["poll_id"]: r for r in reconcile.live_rows(polls).collect()}
    assert set(live) == {1, 2}
    assert live[1]["timestamp"] == at
    reasons = {r["poll_id"]: r["reason"] for r in reconcile.poll_quarantine(polls).collect()}
    assert reasons == {3: "weather_missing", 4: "air_not_json"}


HISTORY_DDL = ("series_id string, timestamp string, hour int, day int, month int, day_of_week int, "
               "temperature double, humidity double, pressure double, wind_speed double, aqi double, pm25 double, "
               "pm10 double, o3 double, no2 double, so2 double, co double, source_file string, line_no bigint")


def _history(spark, rows):
    return spark.createDataFrame(
        [(s, t, 13, 2, 8, 4) + (1.0,) * 4 + (aqi,) + (1.0,) * 6 + (f, n) for s, t, aqi, f, n in rows], HISTORY_DDL)


def test_live_replaces_history_even_with_nulls(spark):
    history = _history(spark, [("S", "2024-08-02 13:00:00", 80.0, "a.csv", 1),
                               ("S", "2024-08-02T14:00", 81.0, "a.csv", 2),
                               ("S", "2024-08-02 14:00:00", 82.0, "b.csv", 7),
                               ("S", "2024-08-02 14:00:00", 82.0, "b.csv", 7)])
    at = dt.datetime(2024, 8, 2, 13, 0)
    polls = spark.createDataFrame([(1, "S", at, at, _current({}), _current({"us_aqi": None})),
                                   (2, "S", at + dt.timedelta(microseconds=1), at, _current({}), _current({}))],
                                  POLL_DDL)
    merged = {(r["timestamp"], r["source"]): r["aqi"] for r in reconcile.merge_observations(history, polls).collect()}
    assert merged == {(at, "live"): None, (at + dt.timedelta(microseconds=1), "live"): None,
                      (dt.datetime(2024, 8, 2, 14, 0), "history"): 82.0}
    first = reconcile.dedup_by_source_order(reconcile.union_history_live(history, polls), "first")
    kept = {r["timestamp"]: (r["source_file"], r["aqi"]) for r in first.collect()}
    assert kept[at] == ("a.csv", 80.0)
    assert kept[dt.datetime(2024, 8, 2, 14, 0)] == ("a.csv", 81.0)


def test_invalid_history_times_are_quarantined(spark):
    history = _history(spark, [("S", "NaT", 1.0, "a.csv", 1), ("S", "13/05/2023 14:00", 1.0, "a.csv", 2),
                               ("S", "2024-08-02T13:00", 1.0, "a.csv", 3)])
    parsed = {r["line_no"]: r["valid"] for r in reconcile.parse_history_timestamps(history).collect()}
    assert parsed == {1: False, 2: False, 3: True}
    checked = reconcile.calendar_check(history).collect()
    assert len(checked) == 1 and checked[0]["matches"] is True
    assert reconcile.history_rows(history).where(F.col("line_no") == 3).count() == 1


def test_merge_ignores_input_order_and_partitioning(spark, odd_dir):
    history, polls = tables.history_log(spark, odd_dir), tables.current_polls(spark, odd_dir)
    plain = reconcile.merge_observations(history, polls).collect()
    shuffled = reconcile.merge_observations(history.orderBy(F.rand(11)).repartition(13),
                                            polls.orderBy(F.rand(5)).repartition(3)).collect()
    assert sorted(plain) == sorted(shuffled)
    assert len({(r["series_id"], r["timestamp"]) for r in plain}) == len(plain)


@pytest.mark.parametrize("of", [current_scan, reconcile.live_rows, reconcile.poll_quarantine])
def test_poll_bodies_are_parsed_before_copies_are_dropped(spark, capsys, of):
    """Only what is kept of a poll is shuffled and sorted, never its bodies."""
    polls = spark.createDataFrame([(1, "S", None, None, _current({}), _current({}))], POLL_SCHEMA)
    of(polls).explain("formatted")
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("_body" in columns for columns in shuffled)


def test_copies_are_dropped_by_many_small_tasks(spark):
    polls = spark.range(4000).selectExpr("id % 2000 AS poll_id", "'S' AS series_id", "id % 2000 AS value")
    kept = without_copies(polls, "poll_id").withColumn("task", F.spark_partition_id()).persist()
    assert kept.select("poll_id").distinct().count() == kept.count() == 2000
    assert kept.groupBy("task").count().agg(F.max("count")).first()[0] < 2000 / spark.sparkContext.defaultParallelism
    kept.unpersist()


def test_merge_shuffles_rows_once_to_as_many_tasks_as_they_need(spark, capsys, monkeypatch):
    monkeypatch.setattr(reconcile, "TASK_ROWS", 10)
    history = _history(spark, [("S", "2024-08-02 13:00:00", float(n), "a.csv", n) for n in range(300)] * 2)
    at = dt.datetime(2024, 8, 2, 13, 0)
    polls = spark.createDataFrame([(1, "T", at, at, _current({}), _current({}))] * 2, POLL_DDL)
    merged = reconcile.counted_observations(history, polls)
    merged.explain()
    assert re.findall(r"Exchange \w+\(.*, (\d+)\)", capsys.readouterr().out) == ["61"]
    assert {(r["series_id"], r["aqi"], r["merged_rows"], r["merged_live"]) for r in merged.collect()} == {("S", 299.0, 300, 0), ("T", None, 1, 1)}
