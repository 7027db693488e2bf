"""Hazard episodes across month ends and missing hours, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from airgrid.operators.spells import hazard_episodes, missing_hours


def readings(spark, rows):
    return spark.createDataFrame([(s, dt.datetime.fromisoformat(t), a) for s, t, a in rows],
                                 "series_id STRING, timestamp TIMESTAMP_NTZ, aqi DOUBLE")


def test_episodes_join_across_months_and_part_after_a_day(spark):
    rows = readings(spark, [
        ("a", "2024-01-31T22:00", 160.0), ("a", "2024-01-31T23:00", None), ("a", "2024-02-01T00:00", 170.0),
        ("a", "2024-02-02T00:00", 170.0), ("a", "2024-02-03T00:00:01", 151.0), ("a", "2024-02-03T01:00", 150.0),
        ("a", "2024-02-29T23:00", 200.0), ("a", "2024-03-01T00:00", 90.0), ("a", "2024-03-01T01:00", 155.0),
        ("b", "2024-02-29T23:00", 10.0)])
    found = sorted(tuple(r) for r in hazard_episodes(rows).collect())
    at = dt.datetime
    assert found == [
        ("a", at(2024, 1, 31, 22), at(2024, 2, 2), 3, 170.0, at(2024, 2, 1)),
        ("a", at(2024, 2, 3, 0, 0, 1), at(2024, 2, 3, 0, 0, 1), 1, 151.0, at(2024, 2, 3, 0, 0, 1)),
        ("a", at(2024, 2, 29, 23), at(2024, 2, 29, 23), 1, 200.0, at(2024, 2, 29, 23)),
        ("a", at(2024, 3, 1, 1), at(2024, 3, 1, 1), 1, 155.0, at(2024, 3, 1, 1))]


def test_missing_hours_do_not_depend_on_the_session_zone(spark):
    rows = readings(spark, [("a", "2024-03-10T00:59:59", 1.0), ("a", "2024-03-10T04:10", None), ("b", "2024-03-10T00:00", 1.0)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = sorted(r["timestamp"].hour for r in missing_hours(rows).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [1, 2, 3]
    assert missing_hours(rows.where("false")).count() == 0 == hazard_episodes(rows.where("false")).count()
