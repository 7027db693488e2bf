"""Declared schemas and column lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

SERIES = "series_id"
TIME = "timestamp"
KEY = [SERIES, TIME]

CALENDAR = ["hour", "day", "month", "day_of_week"]
WEATHER = ["temperature", "humidity", "pressure", "wind_speed"]
AIR = ["aqi", "pm25", "pm10", "o3", "no2", "so2", "co"]
MEASURES = WEATHER + AIR

# Upstream field names of each feed, paired with our column names, in the
# order the feeds list them.
WEATHER_FIELDS = [
    ("temperature_2m", "temperature"),
    ("relative_humidity_2m", "humidity"),
    ("surface_pressure", "pressure"),
    ("wind_speed_10m", "wind_speed"),
]
AIR_FIELDS = [
    ("us_aqi", "aqi"),
    ("pm2_5", "pm25"),
    ("pm10", "pm10"),
    ("ozone", "o3"),
    ("nitrogen_dioxide", "no2"),
    ("sulphur_dioxide", "so2"),
    ("carbon_monoxide", "co"),
]

# A row missing any of these pollutants is not usable.
REQUIRED_POLLUTANTS = ["pm10", "o3", "no2", "so2", "co"]

OBSERVATION_COLUMNS = KEY + CALENDAR + MEASURES

OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(SERIES, T.StringType()), T.StructField(TIME, T.TimestampNTZType())]
    + [T.StructField(c, T.IntegerType()) for c in CALENDAR]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
)

LIVE_LOG_SCHEMA = T.StructType([T.StructField("poll_id", T.LongType())] + OBSERVATION_SCHEMA.fields)

# Derived features, in model order after the fifteen base columns.
LAG_FEATURES = ["aqi_lag_1h", "aqi_lag_3h", "aqi_lag_24h"]
ROLLING_FEATURES = ["aqi_roll_mean_6h", "aqi_roll_mean_24h", "aqi_roll_mean_48h", "aqi_roll_mean_72h"]
DERIVED_FEATURES = LAG_FEATURES + ROLLING_FEATURES + [
    "aqi_change_rate_1h", "pressure_lag_24h", "pressure_change_24h",
]

# The 25 model features in the order every model expects them.
MODEL_FEATURES = CALENDAR + MEASURES + DERIVED_FEATURES

HORIZONS = [1, 2, 3]
HORIZON_ROWS = {1: 24, 2: 48, 3: 72}
TARGETS = [f"target_day{h}" for h in HORIZONS]

TRAINING_COLUMNS = OBSERVATION_COLUMNS + DERIVED_FEATURES + TARGETS
SERVING_COLUMNS = OBSERVATION_COLUMNS + DERIVED_FEATURES

# Model family labels as the registry records them, in tie-break order.
FAMILIES = ["Ridge Regression", "Random Forest", "XGBoost"]
