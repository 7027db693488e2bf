"""airgrid: hourly weather and air-quality forecasting on Spark DataFrames.

The package turns landed JSON responses and exported history files into a
deduplicated observation table, builds lag, rolling and lead features for many
monitoring sites at once, fits and compares regression models per forecast
horizon, and produces banded forecasts, alerts and per-feature attributions.

Layout:
  functions/  column expressions (time parsing, AQI bands, JSON checks)
  sources/    table readers, payload scans, CSV logs, feature store, registry
  operators/  DataFrame-to-DataFrame building blocks
  plans/      end-to-end jobs, each a function of (spark, data_dir)
  streaming/  Structured Streaming jobs over landed live polls
"""

from airgrid.session import build_session

__all__ = ["build_session"]
