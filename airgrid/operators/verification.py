"""Forecasts checked against the air quality that was measured when they came due.

A forecast is due a whole number of days after its base row, on the clock, and its outcome is the latest reading of
that time or the hour before. Forecasts and readings are put on one time line and dealt out by series and hour, each
reading to its own hour and to the next one, so that a running "last reading" finds every outcome. No pairs are formed
and no task holds a whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.aqi import is_hazardous, round_one_decimal
from airgrid.operators.models import HorizonModel, prediction_or_null
from airgrid.schema import SERIES, TIME

FRESH = "INTERVAL '1' HOUR"  # an older reading is no outcome


def hour_number(time: str) -> Column:
    """Hours since 1970 on the wall clock, whatever the session's time zone."""
    return F.unix_date(F.col(time).cast("date")).cast("long") * 24 + F.hour(time)


def forecasts_made(complete: DataFrame, models: dict[int, HorizonModel]) -> DataFrame:
    """The forecast of every horizon from every complete row: horizon, ``due`` time and predicted_aqi."""
    return complete.select(SERIES, F.inline(F.array(*[
        F.struct(F.lit(h).alias("horizon"), (F.col(TIME) + F.expr(f"INTERVAL '{h}' DAY")).alias("due"),
                 round_one_decimal(prediction_or_null(model)).alias("predicted_aqi"))
        for h, model in models.items()])))


def with_outcomes(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """``forecasts`` with ``outcome``: the series' latest aqi at the due time or less than an hour before, else NULL."""
    readings = observations.where("aqi IS NOT NULL").select(
        SERIES, F.col(TIME).alias("due"), F.struct(F.col(TIME).alias("at"), "aqi").alias("reading"))
    here = hour_number("due")
    line = forecasts.withColumn("hour", here).unionByName(
        readings.withColumn("hour", F.explode(F.array(here, here + 1))), allowMissingColumns=True)
    # A reading sorts before the forecasts that are due at the same time, as its horizon is NULL.
    so_far = Window.partitionBy(SERIES, "hour").orderBy("due", F.col("horizon").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = line.withColumn("reading", F.last("reading", ignorenulls=True).over(so_far)).where("horizon IS NOT NULL")
    return last.withColumn("outcome", F.when(F.col("reading.at") > F.col("due") - F.expr(FRESH), F.col("reading.aqi"))) \
        .select(*forecasts.columns, "outcome")


def forecast_errors(checked: DataFrame, models: dict[int, HorizonModel]) -> DataFrame:
    """Per series and horizon: forecasts made and verified, their errors, and alerts that were missed or false.

    Errors are NULL where nothing is verified; errors and alerts are NULL for a horizon without a linear model.
    """
    error = F.col("predicted_aqi") - F.col("outcome")
    warned, bad = is_hazardous(F.col("predicted_aqi")), is_hazardous(F.col("outcome"))
    scored = F.col("horizon").isin([h for h, model in models.items() if model.linear is not None])
    return checked.groupBy(SERIES, "horizon").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count("outcome").alias("verified"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(scored, F.count_if(bad & ~warned)).alias("missed_alerts"),
        F.when(scored, F.count_if(warned & ~bad)).alias("false_alarms"))
