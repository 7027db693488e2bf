"""Forecast jobs: three horizons for every series from its newest complete row.

Observations are loaded through the feature view (CSV fallback), the newest
82 usable rows of each series feed the serving features, and each horizon's
newest registered model is loaded once per job and applied as a column
expression. A series without a complete row gets status
'insufficient_history' instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.operators import features
from airgrid.operators import forecast as ops
from airgrid.operators import verification
from airgrid.operators.models import load_horizon_models
from airgrid.operators.reconcile import usable_rows
from airgrid.plans.observations import written_observations
from airgrid.plans.store import stored_observations
from airgrid.schema import HORIZONS, SERVING_COLUMNS
from airgrid.sources import tables


def forecast_from(obs: DataFrame, saved: DataFrame) -> DataFrame:
    """Wide forecast rows (one per series) from observations and the registry."""
    latest = features.latest_complete_row(features.serving_features(usable_rows(obs)), obs)
    return ops.forecast_wide(latest, load_horizon_models(saved, HORIZONS))


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_from(stored_observations(spark, data_dir), tables.saved_models(spark, data_dir))


def forecast_3day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and horizon: predicted AQI, its band and the hazard flag."""
    return ops.forecast_long(_wide(spark, data_dir)).select(*ops.FORECAST_COLUMNS)


def forecast_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' three-horizon forecast as one JSON document."""
    return ops.forecast_document(_wide(spark, data_dir))


def hazard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts whose rounded AQI is above the alert threshold of 150."""
    return ops.hazard_alerts(ops.forecast_long(_wide(spark, data_dir)))


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast each site would have been given, checked against what was measured when it came due."""
    obs = written_observations(spark, data_dir)
    models = load_horizon_models(tables.saved_models(spark, data_dir), HORIZONS)
    complete = features.with_features(usable_rows(obs), targets=False).select(*SERVING_COLUMNS).na.drop(how="any")
    checked = verification.with_outcomes(verification.forecasts_made(complete, models), obs)
    return verification.forecast_errors(checked, models)
