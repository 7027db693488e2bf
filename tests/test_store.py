"""Feature table upserts, recovery of an interrupted overwrite, loaders and CSV round trips."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from airgrid.plans.live_log import daily_batches
from airgrid.schema import LIVE_LOG_SCHEMA, OBSERVATION_SCHEMA
from helpers import obs_row


def _rows(spark, values, source="history", poll_ids=None):
    ids = poll_ids if poll_ids is not None else [None] * len(values)
    rows = [obs_row("S", i, aqi) + (source, pid) for (i, aqi), pid in zip(values, ids)]
    schema = T.StructType(OBSERVATION_SCHEMA.fields + [T.StructField("source", T.StringType()),
                                                        T.StructField("poll_id", T.LongType())])
    return spark.createDataFrame(rows, schema)


def _content(store):
    return sorted((r["timestamp"], r["aqi"], r["source"]) for r in store.read().collect())


def test_daily_batches_read_their_own_day_alone(spark, tmp_path):
    at = dt.datetime(2024, 8, 2, 13, 7, 21, 1)
    rows = spark.createDataFrame([(k,) + obs_row("S", k, 5, start=at) for k in range(60)], LIVE_LOG_SCHEMA)
    batches = daily_batches(rows.withColumn("arrival_day", F.to_date("timestamp")), str(tmp_path / "days"))
    days = [{r["timestamp"].date() for r in batch.collect()} for batch in batches]
    assert days == [{dt.date(2024, 8, day)} for day in (2, 3, 4, 5)][:len(days)] and sum(b.count() for b in batches) == 60
    assert [len(batch.inputFiles()) for batch in batches] == [1] * len(batches)
