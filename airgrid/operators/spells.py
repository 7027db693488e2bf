"""Spells in a series: runs of hazardous readings, and hours without any reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.aqi import ALERT_THRESHOLD
from airgrid.functions.timefmt import calendar_columns
from airgrid.schema import CALENDAR, KEY, MEASURES, OBSERVATION_COLUMNS, SERIES, TIME


def _hours(count: int) -> Column:
    return F.make_dt_interval(hours=F.lit(count))


def hazard_episodes(observations: DataFrame) -> DataFrame:
    """One row per longest run of readings above the alert threshold, at most 24 hours apart.

    Readings without an AQI are ignored. Runs are found within each month of a series, so that
    no task sorts a whole series; runs that touch across a month's end are then joined.
    """
    month = Window.partitionBy(SERIES, "_month")
    ordered = month.orderBy(TIME)
    hot = F.col("aqi") > ALERT_THRESHOLD
    before = F.lag(F.struct(hot.alias("hot"), F.col(TIME).alias("at"))).over(ordered)
    readings = observations.where("aqi is not null").select(*KEY, "aqi", F.trunc(F.col(TIME).cast("date"), "month").alias("_month")) \
        .withColumns({"_before": before, "_last": F.max(TIME).over(month)})
    begins = F.col("_before").isNull() | ~F.col("_before.hot") | (F.col(TIME) > F.col("_before.at") + _hours(24))
    runs = readings.withColumn("_run", F.count_if(hot & begins).over(ordered)).where(hot) \
        .groupBy(SERIES, "_month", "_run").agg(
            F.min(TIME).alias("started_at"), F.max(TIME).alias("ended_at"), F.count("*").alias("readings"),
            F.min(F.struct((-F.col("aqi")).alias("low"), F.col(TIME).alias("at"))).alias("_peak"),
            F.bool_or(F.col("_before").isNull()).alias("_opens"), F.bool_or(F.col(TIME) == F.col("_last")).alias("_closes"))

    series = Window.partitionBy(SERIES).orderBy("started_at")
    earlier = F.lag(F.struct("_closes", "ended_at")).over(series)
    goes_on = F.col("_opens") & F.col("_earlier._closes") & (F.col("started_at") <= F.col("_earlier.ended_at") + _hours(24))
    return runs.withColumn("_earlier", earlier) \
        .withColumn("_episode", F.count_if(~F.coalesce(goes_on, F.lit(False))).over(series)) \
        .groupBy(SERIES, "_episode").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"), F.min("_peak").alias("_peak")) \
        .select(SERIES, "started_at", "ended_at", "readings", (-F.col("_peak.low")).alias("peak_aqi"),
                F.col("_peak.at").alias("peak_at"))


def missing_hours(observations: DataFrame) -> DataFrame:
    """(series_id, timestamp) of each clock hour between a series' first and last that has no observation.

    Only distinct hours are put in order, so one task holds at most the hours a site has existed.
    """
    start = F.concat(F.substring(F.col(TIME).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    hours = observations.select(SERIES, start.alias("_hour")).distinct()
    following = F.lead("_hour").over(Window.partitionBy(SERIES).orderBy("_hour"))
    return hours.withColumn("_next", following).where(F.col("_next") > F.col("_hour") + _hours(1)) \
        .select(SERIES, F.explode(F.sequence(F.col("_hour") + _hours(1), F.col("_next") - _hours(1), _hours(1))).alias(TIME))


def gap_repairs(observations: DataFrame, backfill: DataFrame) -> DataFrame:
    """Every missing hour with the measures that the backfill has for it.

    Of several backfill rows the latest chunk's last entry counts. ``filled`` is false, and the
    measures are NULL, where there is none.
    """
    found = backfill.groupBy(*KEY).agg(F.max_by(F.struct(*MEASURES), F.struct("chunk_start", "pos")).alias("_row"))
    return missing_hours(observations).join(found, KEY, "left").select(
        *KEY, F.col("_row").isNotNull().alias("filled"), *[F.col("_row")[c].alias(c) for c in MEASURES])


def repaired(observations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The observations with the filled hours added, whose source is 'backfill'."""
    parts = calendar_columns(F.col(TIME))
    added = repairs.where("filled").withColumns({c: parts[c] for c in CALENDAR}).withColumn("source", F.lit("backfill"))
    columns = [*OBSERVATION_COLUMNS, "source"]
    return observations.select(*columns).unionByName(added.select(*columns))
