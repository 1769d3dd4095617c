"""DuckDB SQL equivalents of the forecast jobs."""

from wildclime.queries.shared_sql import (
    FILE_CACHE,
    FORECASTS,
    LAST_ATTEMPTS,
    RESPONSES,
    VALID_ITEM_CONDITION,
    item_rows,
    json_number,
    new_days_sql,
)

READ_FORECAST_CACHE = f"""
WITH {FILE_CACHE},
items AS (
    SELECT *, TRY_CAST(regexp_extract(cache_key, '_([+-]?[0-9]+)$', 1) AS INTEGER) AS day_limit
    FROM {item_rows("file_entries")}
)
SELECT file_id, cache_key, item_pos::INTEGER AS item_pos,
    if(day_limit IS NULL, NULL, regexp_replace(cache_key, '_[^_]*$', '')) AS provider_key,
    day_limit, date,
    CASE WHEN json_type(item, '$.EpochDate') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> '$.EpochDate' AS BIGINT) END AS epoch_date,
    {json_number("$.Temperature.Minimum.Value")} AS min_temp,
    temperature AS max_temp,
    CASE (item -> '$.Day.HasPrecipitation')::VARCHAR
        WHEN 'true' THEN true WHEN 'false' THEN false END AS day_wet,
    CASE (item -> '$.Night.HasPrecipitation')::VARCHAR
        WHEN 'true' THEN true WHEN 'false' THEN false END AS night_wet,
    {json_number("$.Day.Wind.Speed.Value")} AS wind_speed
FROM items
"""

UPDATE_FORECAST_CACHE = f"""
WITH {FILE_CACHE}, {RESPONSES},
offers AS (
    SELECT cache_key, 'file' AS origin, file_id, NULL::BIGINT AS response_id, items FROM file_cache
    UNION ALL
    SELECT provider_key || '_5', 'response', NULL, response_id, items
    FROM responses WHERE items IS NOT NULL
)
SELECT cache_key, origin, file_id, response_id, len(items)::INTEGER AS item_count,
    items[1] ->> '$.Date' AS first_date_text
FROM offers QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY origin, response_id) = 1
"""

VALIDATE_FORECAST_RESPONSES = f"""
WITH {RESPONSES},
judged AS (
    SELECT response_id, deliveries, CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status <> 200 THEN 'http_error'
        WHEN items IS NULL THEN 'bad_body'
        WHEN provider_key NOT IN (SELECT provider_key FROM locations) THEN 'unknown_key'
        ELSE 'ok' END AS outcome
    FROM responses
)
SELECT j.response_id, j.deliveries, outcome,
    (count(item_pos) FILTER (date IS NULL))::INTEGER AS bad_date,
    (count(date) FILTER (NOT has_day))::INTEGER AS no_day,
    (count(date) FILTER (has_day AND temperature IS NULL))::INTEGER AS bad_temperature,
    (count(*) FILTER ({VALID_ITEM_CONDITION}))::INTEGER AS usable
FROM judged j LEFT JOIN {item_rows("responses")} i
    ON i.response_id = if(outcome = 'ok', j.response_id, NULL)
GROUP BY ALL
"""

FORECAST_REVISION_DRIFT = f"""
WITH {FORECASTS},
once AS (
    SELECT * FROM forecasts
    QUALIFY row_number() OVER (PARTITION BY location_id, response_id, date ORDER BY item_pos) = 1
),
days AS (
    SELECT location_id,
        last(temperature ORDER BY fetched_at, response_id)
            - first(temperature ORDER BY response_id) AS change,
        last(precipitation ORDER BY fetched_at, response_id)
            <> first(precipitation ORDER BY response_id) AS flipped
    FROM once GROUP BY location_id, date HAVING count(*) > 1
)
SELECT location_id, count(*) AS days_compared, avg(change) AS mean_change,
    avg(abs(change)) AS mean_abs_change, max(abs(change)) AS max_abs_change,
    count(*) FILTER (flipped) AS rain_flips
FROM days GROUP BY ALL
"""

FETCH_MISSING_FORECASTS = f"""
WITH {FILE_CACHE}, {LAST_ATTEMPTS}
SELECT location_id, provider_key || '_5' AS cache_key,
    CASE WHEN attempt IS NULL THEN 'cached' WHEN items IS NULL THEN 'failed' ELSE 'fetched' END
        AS outcome,
    coalesce(attempt, 0) AS attempts, status AS last_status, len(items)::INTEGER AS item_count
FROM locations LEFT JOIN (FROM last_attempts ANTI JOIN cached_locations USING (location_id))
    USING (location_id)
"""

FETCH_WITHIN_BUDGET = f"""
SELECT location_id,
    CASE WHEN attempts = 0 OR attempts <= budget THEN outcome
        WHEN budget > 0 THEN 'failed' ELSE 'skipped' END AS outcome,
    greatest(least(attempts, budget), 0)::INTEGER AS attempts
FROM (SELECT *, 5 + attempts - sum(attempts) OVER (ORDER BY location_id) AS budget
      FROM ({FETCH_MISSING_FORECASTS}))
"""

RESUME_FORECAST_FETCH = f"""
SELECT location_id, cached_in, if(cached_in = 1, 0, attempts) AS rerun_attempts, item_count
FROM (SELECT *, if(outcome = 'failed', NULL, least(attempts, 2)) AS cached_in
      FROM ({FETCH_MISSING_FORECASTS}))
"""

REFRESH_WEATHER_STORE = f"WITH {LAST_ATTEMPTS} {new_days_sql('last_attempts')}"

LOAD_WEATHER_FROM_CACHE = f"WITH {FILE_CACHE} {new_days_sql('cached_locations')}"

LOAD_WEATHER = f"""
WITH {FORECASTS}
SELECT (SELECT coalesce(max(weather_id), 0) FROM weather)
        + row_number() OVER (ORDER BY location_id, date) AS weather_id,
    location_id, date, temperature, humidity, precipitation,
    if(d.id IS NULL, f.wind_speed, d.wind_speed) AS wind_speed, d.id IS NULL AS detail_added
FROM (FROM first_forecasts ANTI JOIN weather USING (location_id, date)) f
LEFT JOIN weather_details d USING (location_id, date)
"""

LOAD_WEATHER_CAPPED = f"""
SELECT (1 + (sum(detail_added::INTEGER) OVER (ORDER BY location_id, date)
        - detail_added::INTEGER) // 25)::INTEGER AS run_no,
    location_id, date, temperature, detail_added AS counted
FROM ({LOAD_WEATHER}) QUALIFY run_no <= 5
"""

RESUME_WEATHER_LOAD = f"""
WITH added AS ({LOAD_WEATHER}),
w AS (SELECT location_id, date FROM weather UNION ALL SELECT location_id, date FROM added),
d AS (SELECT location_id, date FROM weather_details UNION SELECT location_id, date FROM added)
SELECT location_id, count(w.date) AS weather_rows, count(d.date) AS detail_rows,
    count(*) - count(d.date) AS days_without_details,
    count(*) - count(w.date) AS days_without_weather
FROM w FULL JOIN d USING (location_id, date) GROUP BY ALL
"""

LATEST_FORECASTS = """
newest AS (
    SELECT * FROM forecasts QUALIFY row_number() OVER (
        PARTITION BY location_id, date ORDER BY fetched_at DESC, response_id DESC, item_pos DESC
    ) = 1
)"""

UPSERT_REVISED_FORECASTS = f"""
WITH {FORECASTS}, {LATEST_FORECASTS}
SELECT coalesce(w.weather_id, (SELECT coalesce(max(weather_id), 0) FROM weather)
        + row_number() OVER (PARTITION BY w.weather_id ORDER BY location_id, date)) AS weather_id,
    location_id, date,
    coalesce(n.temperature, w.temperature) AS temperature,
    coalesce(n.precipitation, w.precipitation) AS precipitation,
    CASE WHEN w.weather_id IS NULL THEN 'inserted'
        WHEN n.temperature IS NULL THEN 'kept'
        WHEN n.temperature = w.temperature AND n.precipitation = w.precipitation THEN 'kept'
        ELSE 'updated' END AS action
FROM weather w FULL JOIN newest n USING (location_id, date)
"""

REVISED_WEATHER_DAYS = f"""
SELECT date, count(*) FILTER (action = 'kept') AS rows_kept,
    count(*) FILTER (action = 'updated') AS rows_updated,
    count(*) FILTER (action = 'inserted') AS rows_inserted, rows_updated > 0 AS rewritten
FROM ({UPSERT_REVISED_FORECASTS}) GROUP BY date
"""
