"""Scalar expressions: time parsing, calendar parts, rounding, bands, alerts, chunks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airgrid.functions.aqi import aqi_category, is_hazardous, round_one_decimal
from airgrid.functions.jsonbody import is_json_object
from airgrid.functions.timefmt import (
    calendar_columns,
    is_local_time_text,
    is_slot_text,
    iso_micros_text,
    parse_local_time,
)
from airgrid.operators.backfill import date_chunks


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_time_text_forms(spark):
    texts = ["2024-08-02T00:00", "2024-08-02 01:00:00", "2024-08-02 13:07:21.123456", "2024-08-02 13:07:21.5",
             "", "NaT", "13/05/2023 14:00", "2024-06-11T25:00", "2023-02-29T01:00", " 2024-08-02T00:00",
             "2024-08-02 13:07:21.1234567", None]
    got = _one(spark, texts, "t string", parse_local_time)
    assert got[:4] == [dt.datetime(2024, 8, 2, 0, 0), dt.datetime(2024, 8, 2, 1, 0),
                       dt.datetime(2024, 8, 2, 13, 7, 21, 123456), dt.datetime(2024, 8, 2, 13, 7, 21, 500000)]
    assert got[4:] == [None] * 8


def test_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5), ), (dt.datetime(2024, 1, 7, 5), )], "ts timestamp_ntz")
    parts = calendar_columns(F.col("ts"))
    rows = df.select(parts["day_of_week"], parts["hour"], parts["day"], parts["month"]).collect()
    assert [tuple(r) for r in rows] == [(0, 5, 1, 1), (6, 5, 7, 1)]


def test_iso_text_keeps_six_fraction_digits(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 8, 2, 13, 0),), (dt.datetime(2024, 8, 2, 13, 0, 0, 1),)],
                               "ts timestamp_ntz")
    assert [r[0] for r in df.select(iso_micros_text(F.col("ts"))).collect()] == [
        "2024-08-02T13:00:00.000000", "2024-08-02T13:00:00.000001"]


def test_rounding_uses_the_exact_binary_value(spark):
    got = _one(spark, [0.15, 0.25, 50.05, 150.05, 150.04, 150.06, 2.675, None], "x double", round_one_decimal)
    assert got == [round(v, 1) if v is not None else None for v in [0.15, 0.25, 50.05, 150.05, 150.04, 150.06, 2.675, None]]
    assert got[:4] == [0.1, 0.2, 50.0, 150.1]


def test_bands(spark):
    got = _one(spark, [None, -1.0, 50.0, 50.1, 100.0, 150.0, 200.0, 300.0, 300.1], "x double", aqi_category)
    assert got == ["Unknown", "Good", "Good", "Moderate", "Moderate", "Unhealthy for Sensitive Groups",
                   "Unhealthy", "Very Unhealthy", "Hazardous"]


def test_alert_follows_rounding(spark):
    df = spark.createDataFrame([(150.04,), (150.06,)], "x double").select(round_one_decimal(F.col("x")).alias("r"))
    rows = df.select("r", aqi_category(F.col("r")), is_hazardous(F.col("r"))).collect()
    assert [tuple(r) for r in rows] == [(150.0, "Unhealthy for Sensitive Groups", False), (150.1, "Unhealthy", True)]


def test_json_object_check(spark):
    # Made-up response bodies, including broken ones.
    bodies = ['{"hourly": {}}', '{"error":true,"reason":"x"}', "<html>502</html>", "", None, '{"a": 1', "[1]", '"s"']
    assert _one(spark, bodies, "b string", is_json_object) == [True, True, False, False, False, False, False, False]


@pytest.mark.parametrize("days, chunks", [(0, 0), (-3, 0), (30, 1), (31, 1), (32, 2), (62, 2), (1280, 42)])
def test_chunk_counts(spark, days, chunks):
    start = dt.date(2022, 1, 1)
    sites = spark.createDataFrame([("S", start, start + dt.timedelta(days=days))],
                                  "series_id string, backfill_start date, backfill_end date")
    rows = date_chunks(sites).orderBy("chunk_no").collect()
    assert len(rows) == chunks
    if rows:
        assert rows[0]["chunk_start"] == start
        assert rows[-1]["chunk_end"] <= start + dt.timedelta(days=max(days, 0))
        assert all(r["chunk_end"] <= r["chunk_start"] + dt.timedelta(days=30) for r in rows)


def test_only_whole_json_objects_count(spark):
    # Bodies are made up for the test.
    good = ['{"a":1}', ' {"a":1,"a":2} ', "{}", '{"a":{"b":[1,{"c":null}]},"d":"\\u00e9"}']
    bad = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"a":\'b\'}', '{"a":{"b":NaN}}', '{"a":[1,}', "[1]", "", None]
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string")
    assert [r[0] for r in rows.select(is_json_object(F.col("body"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_times_allow_nothing_after_them_and_slots_need_a_t(spark):
    rows = spark.createDataFrame([("2024-08-02T00:00",), ("2024-08-02T00:00\n",), ("2024-08-02 00:00",),
                                  ("2024-08-02T00:00:00",), ("2024-08-02T00:00:00.5",), ("2024-08-02T24:00",)], "t string")
    assert [tuple(r) for r in rows.select(is_local_time_text(F.col("t")), is_slot_text(F.col("t"))).collect()] == [
        (True, True), (False, False), (True, False), (True, True), (True, True), (False, False)]


def test_time_text_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.lit("2024-03-10 02:30:00.5").cast("timestamp_ntz")
        assert spark.range(1).select(iso_micros_text(ts)).first()[0] == "2024-03-10T02:30:00.500000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
