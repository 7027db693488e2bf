"""Banded three-horizon forecasts from each series' newest complete row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.aqi import aqi_category, is_hazardous, round_one_decimal
from airgrid.functions.timefmt import iso_nanos_text
from airgrid.operators.models import HorizonModel, prediction_or_null
from airgrid.schema import HORIZONS

FORECAST_COLUMNS = ["series_id", "based_on_timestamp", "current_aqi", "current_category", "horizon",
                    "predicted_aqi", "category", "is_hazardous", "status"]


def _horizon_struct(h: int, model: HorizonModel):
    base_ok = F.col("status") == "ok"
    status = (
        F.when(~base_ok, F.col("status"))
        .when(F.lit(model.linear is None), F.lit("model_unavailable"))
        .otherwise(F.lit("ok"))
    )
    predicted = F.when(status == "ok", round_one_decimal(prediction_or_null(model)))
    return F.struct(
        F.lit(h).alias("horizon"),
        predicted.alias("predicted_aqi"),
        aqi_category(predicted).alias("category"),
        is_hazardous(predicted).alias("is_hazardous"),
        status.alias("status"),
    )


def forecast_wide(latest: DataFrame, models: dict[int, HorizonModel]) -> DataFrame:
    """One row per series with the base values and one struct per horizon."""
    return latest.select(
        "series_id",
        F.col("timestamp").alias("based_on_timestamp"),
        F.col("aqi").alias("current_aqi"),
        aqi_category(F.col("aqi")).alias("current_category"),
        F.col("status").alias("base_status"),
        *[_horizon_struct(h, models[h]).alias(f"day_{h}") for h in HORIZONS],
    )


def forecast_long(wide: DataFrame) -> DataFrame:
    """One row per (series_id, horizon), unpivoted without a join."""
    exploded = wide.select(
        "series_id", "based_on_timestamp", "current_aqi", "current_category",
        F.explode(F.array(*[F.col(f"day_{h}") for h in HORIZONS])).alias("f"),
    )
    return exploded.select(
        "series_id", "based_on_timestamp", "current_aqi", "current_category",
        F.col("f.horizon").alias("horizon"),
        F.col("f.predicted_aqi").alias("predicted_aqi"),
        F.col("f.category").alias("category"),
        F.col("f.is_hazardous").alias("is_hazardous"),
        F.col("f.status").alias("status"),
    )


def forecast_document(wide: DataFrame) -> DataFrame:
    """Nest each series' horizons into one JSON document; NULLs stay as JSON null.

    The document's status is the base row's status when that is not 'ok',
    else 'model_unavailable' when any horizon lacks a model, else 'ok'.
    """
    statuses = F.array(*[F.col(f"day_{h}.status") for h in HORIZONS])
    status = (
        F.when(F.col("base_status") != "ok", F.col("base_status"))
        .when(F.array_contains(statuses, "model_unavailable"), F.lit("model_unavailable"))
        .otherwise(F.lit("ok"))
    )
    day = lambda h: F.struct(*[F.col(f"day_{h}").getField(c).alias(c)
                               for c in ["predicted_aqi", "category", "is_hazardous"]])
    doc = F.struct(
        iso_nanos_text(F.col("based_on_timestamp")).alias("based_on_timestamp"),
        F.col("current_aqi"),
        F.col("current_category"),
        status.alias("status"),
        F.struct(*[day(h).alias(f"day_{h}") for h in HORIZONS]).alias("forecast"),
    )
    return wide.select("series_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def hazard_alerts(long: DataFrame) -> DataFrame:
    return long.where(F.col("is_hazardous")).select(
        "series_id", "horizon", "based_on_timestamp", "predicted_aqi", "category")
