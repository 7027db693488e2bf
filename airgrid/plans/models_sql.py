"""Reference SQL (DuckDB dialect) for registry, scoring and forecast jobs."""

from __future__ import annotations

from airgrid.plans.observations_sql import AQI_CATEGORY_TEMPLATE, FEATURES_CTE, OBSERVATIONS_CTE, OBS_LIST
from airgrid.schema import MODEL_FEATURES

MAX_TERMS = len(MODEL_FEATURES)


def _feature_value(name_expr: str, row: str) -> str:
    cases = " ".join(
        f"WHEN '{c}' THEN CAST({row}.{c} AS DOUBLE)" for c in MODEL_FEATURES)
    return f"(CASE {name_expr} {cases} END)"


def linear_prediction_sql(model: str, row: str) -> str:
    """intercept + w[1] x(name[1]) + ... summed left to right, as the Spark job does."""
    expr = f"{model}.intercept"
    for j in range(1, MAX_TERMS + 1):
        expr = f"({expr} + {model}.coefficients[{j}] * {_feature_value(f'{model}.feature_names[{j}]', row)})"
    return (f"CASE WHEN {model}.coefficients IS NOT NULL AND {model}.feature_names IS NOT NULL "
            f"AND {model}.intercept IS NOT NULL THEN {expr} END")


LATEST_BY_HORIZON = """
latest_models AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY version DESC) AS rn FROM saved_models
    ) WHERE rn = 1
)"""

SCORED_CTE = f"""{FEATURES_CTE},{LATEST_BY_HORIZON},
scored AS (
    SELECT t.series_id, t.timestamp, m.horizon, m.model_id,
           {linear_prediction_sql('m', 't')} AS prediction,
           CASE m.horizon WHEN 1 THEN t.target_day1 WHEN 2 THEN t.target_day2 ELSE t.target_day3 END AS actual,
           t.split
    FROM split_labels t CROSS JOIN latest_models m
    WHERE m.horizon IN (1, 2, 3)
)"""

SCORE_ROWS_SQL = f"WITH {SCORED_CTE}\nSELECT series_id, timestamp, horizon, model_id, prediction, actual FROM scored"

REGRESSION_METRICS_SQL = f"""
WITH {SCORED_CTE},
agg AS (
    SELECT horizon, count(*) AS n, count(prediction - actual) AS k,
           sum((prediction - actual) * (prediction - actual)) AS sse,
           avg(abs(prediction - actual)) AS mae,
           var_pop(CASE WHEN prediction IS NOT NULL THEN actual END) AS v
    FROM scored WHERE split = 'test' GROUP BY horizon
), h AS (SELECT unnest([1, 2, 3]) AS horizon)
SELECT h.horizon, m.model_id, CAST(coalesce(a.n, 0) AS BIGINT) AS n,
       CASE WHEN a.k > 0 THEN sqrt(a.sse / a.k) END AS rmse,
       CASE WHEN a.k > 0 THEN a.mae END AS mae,
       CASE WHEN a.k > 0 AND a.v * a.k > 0 THEN 1 - a.sse / (a.v * a.k) END AS r2
FROM h LEFT JOIN latest_models m ON m.horizon = h.horizon LEFT JOIN agg a ON a.horizon = h.horizon
"""

SERIES_FORECAST_ACCURACY_SQL = f"""
WITH {SCORED_CTE},
agg AS (
    SELECT series_id, horizon, model_id, count(*) AS n, count(prediction - actual) AS k,
           sum((prediction - actual) * (prediction - actual)) AS sse,
           avg(abs(prediction - actual)) AS mae,
           var_pop(CASE WHEN prediction IS NOT NULL THEN actual END) AS v
    FROM scored WHERE split = 'test' GROUP BY series_id, horizon, model_id
)
SELECT series_id, CAST(horizon AS INTEGER) AS horizon, model_id, CAST(n AS BIGINT) AS n,
       CASE WHEN k > 0 THEN sqrt(sse / k) END AS rmse,
       CASE WHEN k > 0 THEN mae END AS mae,
       CASE WHEN k > 0 AND v * k > 0 THEN 1 - sse / (v * k) END AS r2
FROM agg
"""

BEST_MODEL_SQL = """
SELECT horizon, model_id, name, version, family, rmse FROM (
    SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY rmse,
        CASE family WHEN 'Ridge Regression' THEN 1 WHEN 'Random Forest' THEN 2 WHEN 'XGBoost' THEN 3 ELSE 4 END,
        version DESC) AS rn
    FROM saved_models
) WHERE rn = 1
"""

LATEST_REGISTERED_MODELS_SQL = """
SELECT name, version, horizon, family, model_id, path FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS rn FROM saved_models
) WHERE rn = 1
"""

FORECAST_CTE = f"""{FEATURES_CTE},{LATEST_BY_HORIZON},
h AS (SELECT unnest([1, 2, 3]) AS horizon),
fc AS (
    SELECT b.series_id, b.timestamp AS based_on_timestamp, b.aqi AS current_aqi,
           {AQI_CATEGORY_TEMPLATE.format(v='b.aqi')} AS current_category, h.horizon,
           CASE WHEN b.status <> 'ok' THEN b.status
                WHEN m.coefficients IS NULL OR m.feature_names IS NULL OR m.intercept IS NULL
                THEN 'model_unavailable' ELSE 'ok' END AS status,
           {linear_prediction_sql('m', 'b')} AS raw
    FROM latest b CROSS JOIN h LEFT JOIN latest_models m ON m.horizon = h.horizon
), rounded AS (
    SELECT *, CASE WHEN status = 'ok' THEN CAST(printf('%.1f', raw) AS DOUBLE) END AS predicted_aqi FROM fc
), forecast AS (
    SELECT series_id, based_on_timestamp, current_aqi, current_category, CAST(horizon AS INTEGER) AS horizon,
           predicted_aqi, {AQI_CATEGORY_TEMPLATE.format(v='predicted_aqi')} AS category,
           predicted_aqi > 150 AS is_hazardous, status
    FROM rounded
)"""

FORECAST_3DAY_SQL = f"WITH {FORECAST_CTE}\nSELECT * FROM forecast"
HAZARD_ALERTS_SQL = (f"WITH {FORECAST_CTE}\nSELECT series_id, horizon, based_on_timestamp, predicted_aqi, category "
                     f"FROM forecast WHERE is_hazardous")

FORECAST_VERIFICATION_SQL = f"""
WITH {FEATURES_CTE},{LATEST_BY_HORIZON},
h AS (SELECT CAST(unnest([1, 2, 3]) AS INTEGER) AS horizon),
made AS (
    SELECT c.series_id, h.horizon, c.timestamp + to_days(h.horizon) AS due, m.intercept IS NOT NULL
           AND m.coefficients IS NOT NULL AND m.feature_names IS NOT NULL AS scored,
           CAST(printf('%.1f', {linear_prediction_sql('m', 'c')}) AS DOUBLE) AS predicted
    FROM complete c CROSS JOIN h LEFT JOIN latest_models m ON m.horizon = h.horizon
), readings AS (SELECT series_id, timestamp, aqi FROM observations WHERE aqi IS NOT NULL),
checked AS (
    SELECT f.*, CASE WHEN r.timestamp > f.due - INTERVAL 1 HOUR THEN r.aqi END AS outcome
    FROM made f ASOF LEFT JOIN readings r ON r.series_id = f.series_id AND r.timestamp <= f.due
)
SELECT series_id, horizon, count(*) AS forecasts, count(outcome) AS verified,
       sqrt(avg((predicted - outcome) * (predicted - outcome))) AS rmse, avg(abs(predicted - outcome)) AS mae,
       CASE WHEN scored THEN count(*) FILTER (outcome > 150 AND predicted <= 150) END AS missed_alerts,
       CASE WHEN scored THEN count(*) FILTER (predicted > 150 AND outcome <= 150) END AS false_alarms
FROM checked GROUP BY series_id, horizon, scored
"""

STORE_LIST = OBS_LIST + ", source"
PUBLISH_FEATURE_TABLE_SQL = f"WITH {OBSERVATIONS_CTE}\nSELECT {STORE_LIST} FROM observations"
FEATURE_UPSERT_SQL = PUBLISH_FEATURE_TABLE_SQL
FEATURE_VIEW_LOAD_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT {OBS_LIST}, CAST(row_number() OVER (PARTITION BY series_id ORDER BY timestamp) - 1 AS BIGINT) AS row_idx
FROM observations
"""
OBSERVATION_LOAD_FALLBACK_SQL = f"WITH {OBSERVATIONS_CTE}\nSELECT {OBS_LIST} FROM observations"
