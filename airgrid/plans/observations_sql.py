"""Reference SQL (DuckDB dialect) for the observation and feature jobs.

The constants are built from shared fragments: distinct history lines with
parsed times, readable live polls, their union, the deduplicated
observations, and the per-series window features. Each ``*_SQL`` constant
states what the Spark job of the same name returns.
"""

from __future__ import annotations

from airgrid.plans.backfill_sql import BACKFILL_HISTORY_SQL, TIME_TEXT_PATTERN, is_object_sql
from airgrid.schema import AIR_FIELDS, CALENDAR, MEASURES, MODEL_FEATURES, WEATHER_FIELDS

MEASURE_LIST = ", ".join(MEASURES)
OBS_LIST = "series_id, timestamp, " + ", ".join(CALENDAR) + ", " + MEASURE_LIST


def _current(body: str, fields) -> str:
    ok = f"{body}_ok"
    return ",\n           ".join(
        f"CASE WHEN {ok} THEN TRY_CAST(json_extract_string({body}, '$.current.{src}') AS DOUBLE) END AS {dst}"
        for src, dst in fields)


def calendar_sql(ts: str) -> str:
    return (f"CAST(hour({ts}) AS INTEGER) AS hour, CAST(day({ts}) AS INTEGER) AS day, "
            f"CAST(month({ts}) AS INTEGER) AS month, CAST(isodow({ts}) - 1 AS INTEGER) AS day_of_week")


HISTORY_CTE = f"""
hist AS (
    SELECT DISTINCT ON (source_file, line_no) * FROM history_log
), hist_parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timestamp, '{TIME_TEXT_PATTERN}')
                   THEN try_cast(timestamp AS TIMESTAMP) END AS ts
    FROM hist
)"""

LIVE_CTE = f"""
polls AS (
    SELECT DISTINCT ON (poll_id) * FROM current_polls
), scan AS (
    SELECT poll_id, series_id, polled_at, landed_at, weather_body, air_body,
           {is_object_sql('weather_body')} AS weather_body_ok,
           {is_object_sql('air_body')} AS air_body_ok
    FROM polls
), current_rows AS (
    SELECT poll_id, series_id, polled_at, weather_body_ok AS weather_ok, air_body_ok AS air_ok,
           {_current('weather_body', WEATHER_FIELDS)},
           {_current('air_body', AIR_FIELDS)}
    FROM scan
), live AS (
    SELECT poll_id, series_id, polled_at AS timestamp, {calendar_sql('polled_at')}, {MEASURE_LIST}
    FROM current_rows WHERE weather_ok AND air_ok
)"""

UNION_CTE = f"""{HISTORY_CTE},{LIVE_CTE},
union_rows AS (
    SELECT series_id, ts AS timestamp, {", ".join(CALENDAR)}, {MEASURE_LIST},
           0 AS source_rank, source_file, line_no, CAST(NULL AS BIGINT) AS poll_id
    FROM hist_parsed WHERE ts IS NOT NULL
    UNION ALL
    SELECT series_id, timestamp, {", ".join(CALENDAR)}, {MEASURE_LIST},
           1 AS source_rank, CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS BIGINT) AS line_no, poll_id
    FROM live
)"""


def _dedup(direction: str) -> str:
    return f"""
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, timestamp
            ORDER BY source_rank {direction}, source_file {direction}, line_no {direction}, poll_id {direction}) AS rn
        FROM union_rows
    ) WHERE rn = 1"""


OBSERVATIONS_CTE = f"""{UNION_CTE},
kept AS ({_dedup('DESC')}),
observations AS (
    SELECT {OBS_LIST}, CASE WHEN source_rank = 1 THEN 'live' ELSE 'history' END AS source FROM kept
),
usable AS (
    SELECT {OBS_LIST} FROM observations
    WHERE pm10 IS NOT NULL AND o3 IS NOT NULL AND no2 IS NOT NULL AND so2 IS NOT NULL AND co IS NOT NULL
)"""


def _w(frame: str = "") -> str:
    return f"OVER (PARTITION BY series_id ORDER BY timestamp{frame})"


def _roll(k: int) -> str:
    frame = _w(f" ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW")
    return f"CASE WHEN count(aqi) {frame} = {k} THEN avg(aqi) {frame} END AS aqi_roll_mean_{k}h"


FEATURE_EXPRS = f"""lag(aqi, 1) {_w()} AS aqi_lag_1h,
           lag(aqi, 3) {_w()} AS aqi_lag_3h,
           lag(aqi, 24) {_w()} AS aqi_lag_24h,
           {_roll(6)}, {_roll(24)}, {_roll(48)}, {_roll(72)},
           aqi - lag(aqi, 1) {_w()} AS aqi_change_rate_1h,
           lag(pressure, 24) {_w()} AS pressure_lag_24h,
           pressure - lag(pressure, 24) {_w()} AS pressure_change_24h"""
TARGET_EXPRS = ", ".join(f"lead(aqi, {k}) {_w()} AS target_day{h}" for h, k in [(1, 24), (2, 48), (3, 72)])
TRAINING_LIST = OBS_LIST + ", " + ", ".join(MODEL_FEATURES[15:]) + ", target_day1, target_day2, target_day3"
SERVING_LIST = OBS_LIST + ", " + ", ".join(MODEL_FEATURES[15:])


def _not_null(cols: str) -> str:
    return " AND ".join(f"{c.strip()} IS NOT NULL" for c in cols.split(","))


FEATURES_CTE = f"""{OBSERVATIONS_CTE},
feat AS (SELECT *, {FEATURE_EXPRS}, {TARGET_EXPRS} FROM usable),
training AS (SELECT {TRAINING_LIST} FROM feat WHERE {_not_null(TRAINING_LIST)}),
recent AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY timestamp DESC) AS rn FROM usable
    ) WHERE rn <= 82
),
complete AS (SELECT {SERVING_LIST} FROM feat WHERE {_not_null(SERVING_LIST)}),
serving_feat AS (SELECT *, {FEATURE_EXPRS} FROM recent),
serving AS (SELECT {SERVING_LIST} FROM serving_feat WHERE {_not_null(SERVING_LIST)}),
latest AS (
    SELECT s.series_id, n.* EXCLUDE (series_id, rn),
           CASE WHEN n.series_id IS NULL THEN 'insufficient_history' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT series_id FROM observations) s
    LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY timestamp DESC) AS rn FROM serving
    ) n ON n.series_id = s.series_id AND n.rn = 1
),
split AS (
    SELECT *, CAST(row_number() {_w()} - 1 AS BIGINT) AS row_idx,
           count(*) OVER (PARTITION BY series_id) AS n_rows
    FROM training
),
split_labels AS (
    SELECT *, CASE WHEN row_idx < (n_rows * 4) // 5 THEN 'train' ELSE 'test' END AS split FROM split
)"""

CURRENT_SCAN_SQL = f"WITH {LIVE_CTE}\nSELECT * FROM current_rows"
LIVE_POLL_INGEST_SQL = f"WITH {LIVE_CTE}\nSELECT * FROM live"
POLL_QUARANTINE_SQL = f"""
WITH {LIVE_CTE}
SELECT poll_id, series_id, polled_at, landed_at,
       CASE WHEN weather_body IS NULL THEN 'weather_missing'
            WHEN air_body IS NULL THEN 'air_missing'
            WHEN NOT weather_body_ok THEN 'weather_not_json'
            ELSE 'air_not_json' END AS reason
FROM scan WHERE NOT (weather_body_ok AND air_body_ok)
"""
PARSE_TIMESTAMP_SQL = f"""
WITH {HISTORY_CTE}
SELECT source_file, line_no, series_id, timestamp AS raw_timestamp, ts AS timestamp, ts IS NOT NULL AS valid
FROM hist_parsed
"""
CALENDAR_PARTS_SQL = f"""
WITH {HISTORY_CTE}, parts AS (
    SELECT source_file, line_no, ts, {calendar_sql('ts')},
           hour AS w_hour, day AS w_day, month AS w_month, day_of_week AS w_dow
    FROM hist_parsed WHERE ts IS NOT NULL
)
SELECT source_file, line_no, ts AS timestamp, hour, day, month, day_of_week,
       coalesce(hour = w_hour AND day = w_day AND month = w_month AND day_of_week = w_dow, false) AS matches
FROM parts
"""
UNION_HISTORY_LIVE_SQL = f"WITH {UNION_CTE}\nSELECT * FROM union_rows"
DEDUP_KEEP_LAST_SQL = f"WITH {UNION_CTE}\n{_dedup('DESC')}"
DEDUP_KEEP_FIRST_SQL = f"WITH {UNION_CTE}\n{_dedup('ASC')}"
MERGE_HISTORY_LIVE_SQL = f"WITH {OBSERVATIONS_CTE}\nSELECT * FROM observations"
HISTORY_CSV_EXPORT_SQL = f"WITH {OBSERVATIONS_CTE}\nSELECT {OBS_LIST} FROM observations"
DROP_INCOMPLETE_SQL = f"WITH {OBSERVATIONS_CTE}\nSELECT * FROM usable"
NULL_PROFILE_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT lower(col) AS "column", CAST(nulls AS BIGINT) AS nulls, CAST(total AS BIGINT) AS rows FROM (
    SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c in OBS_LIST.split(", "))}, count(*) AS total
    FROM observations
) UNPIVOT (nulls FOR col IN ({OBS_LIST}))
"""
TIME_COVERAGE_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT series_id, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       CAST(count(*) AS BIGINT) AS rows
FROM observations GROUP BY ROLLUP (series_id)
"""
FORMAT_TIME_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT series_id, timestamp, strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp_text,
       strftime(timestamp, '%Y-%m-%d') AS day_text
FROM observations
"""
AQI_CATEGORY_TEMPLATE = """CASE WHEN {v} IS NULL THEN 'Unknown' WHEN {v} <= 50 THEN 'Good'
            WHEN {v} <= 100 THEN 'Moderate' WHEN {v} <= 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN {v} <= 200 THEN 'Unhealthy' WHEN {v} <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END"""
OBSERVATION_BANDS_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT series_id, timestamp, aqi, {AQI_CATEGORY_TEMPLATE.format(v='aqi')} AS category FROM observations
"""
TIME_ORDER_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT series_id, timestamp, CAST(row_number() {_w()} - 1 AS BIGINT) AS row_idx FROM observations
"""
ROW_ACCOUNTING_SQL = f"""
WITH {FEATURES_CTE},
series AS (SELECT series_id FROM history_log UNION SELECT series_id FROM current_polls),
h AS (SELECT series_id, count(*) AS history_rows, count(*) FILTER (WHERE ts IS NULL) AS bad_history
      FROM hist_parsed GROUP BY series_id),
p AS (SELECT series_id, count(*) AS polls,
             count(*) FILTER (WHERE NOT (weather_body_ok AND air_body_ok)) AS quarantined_polls
      FROM scan GROUP BY series_id),
u AS (SELECT series_id, count(*) AS union_rows FROM union_rows GROUP BY series_id),
o AS (SELECT series_id, count(*) AS observations,
             count(*) FILTER (WHERE pm10 IS NULL OR o3 IS NULL OR no2 IS NULL OR so2 IS NULL OR co IS NULL)
               AS incomplete
      FROM observations GROUP BY series_id),
t AS (SELECT series_id, count(*) AS training_rows FROM training GROUP BY series_id)
SELECT s.series_id,
       CAST(coalesce(h.history_rows, 0) AS BIGINT) AS history_rows,
       CAST(coalesce(h.bad_history, 0) AS BIGINT) AS bad_history,
       CAST(coalesce(p.polls, 0) AS BIGINT) AS polls,
       CAST(coalesce(p.quarantined_polls, 0) AS BIGINT) AS quarantined_polls,
       CAST(coalesce(u.union_rows, 0) - coalesce(o.observations, 0) AS BIGINT) AS duplicates_removed,
       CAST(coalesce(o.observations, 0) AS BIGINT) AS observations,
       CAST(coalesce(o.incomplete, 0) AS BIGINT) AS incomplete,
       CAST(coalesce(t.training_rows, 0) AS BIGINT) AS training_rows
FROM series s
LEFT JOIN h USING (series_id) LEFT JOIN p USING (series_id) LEFT JOIN u USING (series_id)
LEFT JOIN o USING (series_id) LEFT JOIN t USING (series_id)
"""

KEY_LIST = "series_id, timestamp"
LAG_FEATURES_SQL = f"WITH {FEATURES_CTE}\nSELECT {KEY_LIST}, aqi_lag_1h, aqi_lag_3h, aqi_lag_24h, pressure_lag_24h FROM feat"
ROLLING_MEANS_SQL = (f"WITH {FEATURES_CTE}\nSELECT {KEY_LIST}, aqi_roll_mean_6h, aqi_roll_mean_24h, "
                     f"aqi_roll_mean_48h, aqi_roll_mean_72h FROM feat")
CHANGE_FEATURES_SQL = f"WITH {FEATURES_CTE}\nSELECT {KEY_LIST}, aqi_change_rate_1h, pressure_change_24h FROM feat"
LEAD_TARGETS_SQL = f"WITH {FEATURES_CTE}\nSELECT {KEY_LIST}, target_day1, target_day2, target_day3 FROM feat"
TRAINING_FRAME_SQL = f"WITH {FEATURES_CTE}\nSELECT * FROM training"
RECENT_ROWS_SQL = f"WITH {FEATURES_CTE}\nSELECT * FROM recent"
SERVING_FEATURES_SQL = f"WITH {FEATURES_CTE}\nSELECT * FROM serving"
LATEST_COMPLETE_ROW_SQL = f"WITH {FEATURES_CTE}\nSELECT series_id, {SERVING_LIST.split(', ', 1)[1]}, status FROM latest"
CHRONOLOGICAL_SPLIT_SQL = f"WITH {FEATURES_CTE}\nSELECT {KEY_LIST}, row_idx, split FROM split_labels"
FEATURE_VECTOR_SQL = f"""
WITH {FEATURES_CTE}
SELECT {KEY_LIST}, [{", ".join(f"CAST({c} AS DOUBLE)" for c in MODEL_FEATURES)}] AS features,
       target_day1 AS label_day1, target_day2 AS label_day2, target_day3 AS label_day3
FROM training
"""
HAZARD_EPISODES_SQL = f"""
WITH {OBSERVATIONS_CTE},
seen AS (
    SELECT series_id, timestamp, aqi, lag(aqi) OVER w AS aqi_before, lag(timestamp) OVER w AS time_before
    FROM observations WHERE aqi IS NOT NULL WINDOW w AS (PARTITION BY series_id ORDER BY timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE aqi > 150 AND (aqi_before IS NULL OR aqi_before <= 150
                               OR timestamp - time_before > INTERVAL 24 HOURS))
              OVER (PARTITION BY series_id ORDER BY timestamp) AS episode
    FROM seen
)
SELECT series_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings,
       max(aqi) AS peak_aqi, first(timestamp ORDER BY aqi DESC, timestamp) AS peak_at
FROM numbered WHERE aqi > 150 GROUP BY series_id, episode
"""
REPAIR_HISTORY_GAPS_SQL = f"""
WITH {OBSERVATIONS_CTE},
spans AS (
    SELECT series_id, unnest(generate_series(date_trunc('hour', min(timestamp)), max(timestamp), INTERVAL 1 HOUR)) AS timestamp
    FROM observations GROUP BY series_id
), gaps AS (
    SELECT s.* FROM spans s
    ANTI JOIN (SELECT series_id, date_trunc('hour', timestamp) AS timestamp FROM observations) o USING (series_id, timestamp)
), landed AS (
    SELECT DISTINCT ON (series_id, timestamp) *, true AS found FROM ({BACKFILL_HISTORY_SQL})
    ORDER BY series_id, timestamp, chunk_start DESC, pos DESC
)
SELECT g.series_id, g.timestamp, coalesce(found, false) AS filled, {MEASURE_LIST}
FROM gaps g LEFT JOIN landed l ON g.series_id = l.series_id AND g.timestamp = l.timestamp
"""
