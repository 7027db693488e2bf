"""Reference SQL (DuckDB dialect) for the backfill jobs.

Each constant states, over the raw tables registered as views under their
own names, what the Spark job of the same name returns. Tests run both and
compare.
"""

from __future__ import annotations

from airgrid.schema import AIR_FIELDS, WEATHER_FIELDS

# A text is a valid local time when it has this form and names a real time.
TIME_TEXT_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?"

DATE_CHUNKS_SQL = """
SELECT series_id,
       CAST(k AS INTEGER) AS chunk_no,
       CAST(backfill_start + CAST(k * 31 AS INTEGER) AS DATE) AS chunk_start,
       CAST(least(backfill_start + CAST(k * 31 + 30 AS INTEGER), backfill_end) AS DATE) AS chunk_end
FROM (
    SELECT series_id, backfill_start, backfill_end,
           unnest(range(0, CAST(CASE WHEN backfill_end > backfill_start
                                     THEN ceil(date_diff('day', backfill_start, backfill_end) / 31.0)
                                     ELSE 0 END AS BIGINT))) AS k
    FROM monitor_sites
)
"""


def is_object_sql(col: str) -> str:
    return f"(CASE WHEN {col} IS NOT NULL AND json_valid({col}) THEN json_type({col}) = 'OBJECT' ELSE false END)"


def _hourly_scan(feed: str, fields: list[tuple[str, str]]) -> str:
    arrays = ",\n           ".join(
        f"TRY_CAST(json_extract(h, '$.{src}') AS DOUBLE[]) AS a_{dst}" for src, dst in fields)
    measures = ", ".join(f"a_{dst}[i] AS {dst}" for _, dst in fields)
    return f"""
WITH p AS (
    SELECT DISTINCT ON (payload_id) payload_id, series_id, chunk_start, body
    FROM hourly_payloads WHERE feed = '{feed}'
), j AS (
    SELECT payload_id, series_id, chunk_start,
           CASE WHEN {is_object_sql('body')} THEN json_extract(body, '$.hourly') END AS h
    FROM p
), a AS (
    SELECT payload_id, series_id, chunk_start,
           TRY_CAST(json_extract(h, '$.time') AS VARCHAR[]) AS t,
           {arrays}
    FROM j
), x AS (
    SELECT *, generate_subscripts(t, 1) AS i FROM a WHERE t IS NOT NULL
)
SELECT payload_id, series_id, chunk_start, CAST(i - 1 AS INTEGER) AS pos, t[i] AS time, {measures}
FROM x
"""


WEATHER_HOURLY_SCAN_SQL = _hourly_scan("weather", WEATHER_FIELDS)
AIR_HOURLY_SCAN_SQL = _hourly_scan("air", AIR_FIELDS)

CHUNK_STATUS_CTE = f"""
ranked AS (
    SELECT series_id, chunk_start, feed, payload_id,
           row_number() OVER (PARTITION BY series_id, chunk_start, feed
                              ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM hourly_payloads
), chosen AS (
    SELECT series_id, chunk_start,
           max(CASE WHEN feed = 'weather' THEN payload_id END) AS weather_payload_id,
           max(CASE WHEN feed = 'air' THEN payload_id END) AS air_payload_id
    FROM ranked WHERE rn = 1 GROUP BY series_id, chunk_start
), pc AS (
    SELECT DISTINCT ON (payload_id) payload_id, body FROM hourly_payloads
), pj AS (
    SELECT payload_id, {is_object_sql('body')} AS is_object, body FROM pc
), pt AS (
    SELECT payload_id, is_object,
           CASE WHEN is_object THEN TRY_CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) END AS t
    FROM pj
), checks AS (
    SELECT payload_id, is_object, coalesce(len(t), 0) AS entries,
           coalesce(list_bool_and(list_transform(t, lambda x: x IS NOT NULL
               AND regexp_full_match(x, '{TIME_TEXT_PATTERN}')
               AND try_cast(x AS TIMESTAMP) IS NOT NULL)), true) AS times_valid
    FROM pt
), status AS (
    SELECT c.series_id, c.chunk_start,
           CASE WHEN c.weather_payload_id IS NULL OR c.air_payload_id IS NULL THEN 'missing_feed'
                WHEN NOT w.is_object OR NOT a.is_object OR NOT w.times_valid THEN 'failed'
                ELSE 'ok' END AS status,
           w.entries AS w_entries, c.weather_payload_id, c.air_payload_id
    FROM chosen c
    LEFT JOIN checks w ON w.payload_id = c.weather_payload_id
    LEFT JOIN checks a ON a.payload_id = c.air_payload_id
)"""

CHUNK_STATUS_SQL = f"""
WITH {CHUNK_STATUS_CTE}
SELECT series_id, chunk_start, status,
       CAST(CASE WHEN status = 'ok' THEN w_entries ELSE 0 END AS INTEGER) AS rows,
       weather_payload_id, air_payload_id
FROM status
"""

JOIN_CTE = f"""{CHUNK_STATUS_CTE},
weather AS ({_hourly_scan('weather', WEATHER_FIELDS)}),
air AS ({_hourly_scan('air', AIR_FIELDS)}),
ok AS (SELECT * FROM status WHERE status = 'ok'),
w_rows AS (
    SELECT w.* FROM weather w JOIN ok ON w.payload_id = ok.weather_payload_id
), a_rows AS (
    SELECT a.* FROM air a JOIN ok ON a.payload_id = ok.air_payload_id
), a_last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, chunk_start, time ORDER BY pos DESC) AS rn
        FROM a_rows WHERE time IS NOT NULL
    ) WHERE rn = 1
), joined AS (
    SELECT w.series_id, w.chunk_start, w.pos, w.time,
           w.temperature, w.humidity, w.pressure, w.wind_speed,
           a.aqi, a.pm25, a.pm10, a.o3, a.no2, a.so2, a.co
    FROM w_rows w
    LEFT JOIN a_last a ON a.series_id = w.series_id AND a.chunk_start = w.chunk_start AND a.time = w.time
)"""

WEATHER_AIR_JOIN_SQL = f"WITH {JOIN_CTE}\nSELECT * FROM joined"

BACKFILL_HISTORY_SQL = f"""
WITH {JOIN_CTE}, parsed AS (SELECT *, CAST(time AS TIMESTAMP) AS ts FROM joined)
SELECT series_id, ts AS timestamp,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day,
       CAST(month(ts) AS INTEGER) AS month, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       temperature, humidity, pressure, wind_speed, aqi, pm25, pm10, o3, no2, so2, co,
       chunk_start, pos
FROM parsed
"""

BACKFILL_RESUME_PLAN_SQL = f"""
WITH {CHUNK_STATUS_CTE}, planned AS ({DATE_CHUNKS_SQL}),
landed AS (SELECT DISTINCT series_id, chunk_start FROM hourly_payloads)
SELECT p.series_id, p.chunk_start, p.chunk_end,
       CASE WHEN l.series_id IS NULL THEN 'never_landed' ELSE s.status END AS reason
FROM planned p
LEFT JOIN status s ON s.series_id = p.series_id AND s.chunk_start = p.chunk_start
LEFT JOIN landed l ON l.series_id = p.series_id AND l.chunk_start = p.chunk_start
WHERE s.status IS DISTINCT FROM 'ok'
"""

FROZEN_FEED_CHECK_SQL = f"""
WITH {CHUNK_STATUS_CTE},
ok AS (SELECT * FROM status WHERE status = 'ok'),
bodies AS (SELECT DISTINCT ON (payload_id) payload_id, body FROM hourly_payloads WHERE feed = 'air'),
h AS (
    SELECT ok.series_id, ok.chunk_start,
           TRY_CAST(json_extract(b.body, '$.hourly.time') AS VARCHAR[]) AS t,
           TRY_CAST(json_extract(b.body, '$.hourly.us_aqi') AS DOUBLE[]) AS v
    FROM ok JOIN bodies b ON b.payload_id = ok.air_payload_id
), f AS (
    SELECT series_id, chunk_start, coalesce(len(t), 0) AS records,
           list_transform(range(1, least(coalesce(len(t), 0), 24) + 1), lambda i: v[i]) AS firsts
    FROM h
), d AS (
    SELECT series_id, chunk_start, records,
           CASE WHEN records = 0 THEN 0
                ELSE len(list_distinct(firsts))
                     + CASE WHEN len(list_filter(firsts, lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END
           END AS distinct_aqi
    FROM f
)
SELECT series_id, chunk_start, CAST(records AS INTEGER) AS records,
       CAST(distinct_aqi AS INTEGER) AS distinct_aqi, distinct_aqi = 1 AS frozen
FROM d
"""

FEED_PREVIEW_SQL = f"""
WITH {JOIN_CTE}
SELECT series_id, chunk_start, pos, time, aqi, pm25 FROM a_rows WHERE pos < 10
"""
