"""Feature jobs over usable observations (all five required pollutants present).

Each function takes the SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import features as ops
from airgrid.operators.reconcile import usable_rows
from airgrid.plans.observations import drop_incomplete, usable_observations, written_observations
from airgrid.schema import KEY, MODEL_FEATURES, TARGETS

LAG_COLUMNS = ["aqi_lag_1h", "aqi_lag_3h", "aqi_lag_24h", "pressure_lag_24h"]
ROLLING_COLUMNS = list(ops.ROLLING)
CHANGE_COLUMNS = list(ops.CHANGES)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """AQI lags of 1, 3 and 24 usable rows and the 24-row pressure lag."""
    return ops.with_features(usable_observations(spark, data_dir), targets=False).select(*KEY, *LAG_COLUMNS)


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean AQI over 6, 24, 48 and 72 usable rows, full windows only."""
    return ops.with_features(usable_observations(spark, data_dir), targets=False).select(*KEY, *ROLLING_COLUMNS)


def change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row AQI change and 24-row pressure change, as plain differences."""
    return ops.with_features(usable_observations(spark, data_dir), targets=False).select(*KEY, *CHANGE_COLUMNS)


def lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """AQI 24, 48 and 72 usable rows ahead."""
    return ops.with_features(usable_observations(spark, data_dir), targets=True).select(*KEY, *TARGETS)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows: features and targets with no NULL anywhere."""
    return ops.training_frame(usable_observations(spark, data_dir))


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 82 newest usable rows of every series."""
    return ops.recent_rows(drop_incomplete(spark, data_dir))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast features from each series' 82 newest usable rows, complete rows only."""
    return ops.serving_features(drop_incomplete(spark, data_dir))


def latest_complete_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series the newest complete forecast row, or 'insufficient_history'."""
    obs = written_observations(spark, data_dir)
    return ops.latest_complete_row(ops.serving_features(usable_rows(obs)), obs)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' training rows split in time order, 80 percent train."""
    return ops.chronological_split(training_frame(spark, data_dir)).select(*KEY, "row_idx", "split")


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 ordered model features and the three labels of every training row."""
    return training_frame(spark, data_dir).select(
        *KEY, ops.feature_array(MODEL_FEATURES).alias("features"),
        *[F.col(t).alias(t.replace("target_", "label_")) for t in TARGETS],
    )
