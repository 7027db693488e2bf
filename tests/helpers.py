"""Small observation tables built inside tests."""

from __future__ import annotations

import datetime as dt

from airgrid.schema import OBSERVATION_SCHEMA

START = dt.datetime(2024, 1, 1)


def obs_row(series: str, i: int, aqi, pm10=1.0, pressure=None, start: dt.datetime = START):
    ts = start + dt.timedelta(hours=i)
    return (series, ts, ts.hour, ts.day, ts.month, ts.weekday(),
            20.0, 50.0, 1000.0 + i if pressure is None else pressure, 5.0,
            None if aqi is None else float(aqi), 10.0, pm10, 30.0, 12.0, 4.0, 200.0)


def ramp(spark, n: int, series: str = "S", null_aqi=(), null_pm10=()):
    """One hourly series with aqi = i for i = 0 .. n-1 and nothing else missing."""
    rows = [obs_row(series, i, None if i in null_aqi else i, None if i in null_pm10 else 1.0) for i in range(n)]
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)
