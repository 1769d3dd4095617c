"""DuckDB SQL reference queries for the streaming jobs, whose final states match batch results."""

from wildclime.queries.regions_sql import (
    ANOMALY_ENTRIES,
    CATEGORY_COUNTS_EXPORT,
    CONVERT_SPECIES_SNAPSHOTS,
    LOAD_ANOMALY_STAR,
    LOAD_SPECIES_STAR,
    SPECIES_VALUES,
)
from wildclime.queries.shared_sql import (
    FILE_CACHE,
    FORECASTS,
    NEW_SPECIES,
    REGION_ID,
    latest_weather_sql,
    location_stats,
    valid_anomalies,
)
from wildclime.queries.weather_sql import UPSERT_REVISED_FORECASTS

STREAM_INGEST_ANOMALIES = f"""
WITH {valid_anomalies()}
SELECT src_pos, ({REGION_ID})::BIGINT AS region_id, year, anomaly FROM valid_anomalies
"""

STREAM_NEW_YEARS = f"""
SELECT row_number() OVER (ORDER BY min(src_pos)) AS id, region_id, year,
    arg_min(anomaly, src_pos) AS anomaly
FROM ({STREAM_INGEST_ANOMALIES}) WHERE region_id IS NOT NULL GROUP BY region_id, year
"""

STREAM_REGION_STORE = f"""
WITH yearly AS ({LOAD_ANOMALY_STAR}), listed AS ({LOAD_SPECIES_STAR}),
first_listings AS (
    SELECT src_pos, {SPECIES_VALUES} FROM species_records
    QUALIFY row_number() OVER (PARTITION BY scientific_name ORDER BY src_pos) = 1
)
SELECT * EXCLUDE src_pos, src_pos IS NOT NULL AS streamed FROM (
    SELECT 'yearly' AS table_name, * FROM yearly
    UNION ALL BY NAME SELECT 'species' AS table_name, * FROM listed
    UNION ALL BY NAME SELECT 'yearly' AS table_name, *,
        (SELECT count(*) FROM yearly) + row_number() OVER (ORDER BY src_pos) AS id
    FROM ({STREAM_INGEST_ANOMALIES})
    UNION ALL BY NAME SELECT 'species' AS table_name, *,
        (SELECT count(*) FROM listed) + row_number() OVER (ORDER BY src_pos) AS id
    FROM first_listings ANTI JOIN listed USING (species))
"""

STREAM_LANDED_FILES = f"""
WITH {ANOMALY_ENTRIES}, {valid_anomalies("anomaly_entries")}, {FILE_CACHE},
judged AS (
    SELECT file_id, kind, CASE
        WHEN kind NOT IN ('anomalies', 'species', 'forecast_cache') THEN 'ignored'
        WHEN json_type(TRY_CAST(content AS JSON))
            IS DISTINCT FROM if(kind = 'anomalies', 'ARRAY', 'OBJECT') THEN 'corrupt'
        WHEN file_id > min(file_id) OVER (PARTITION BY kind, content) THEN 'repeat'
        ELSE 'loaded' END AS status
    FROM landed_files
),
added AS (
    SELECT file_id, row_number() OVER (ORDER BY file_id, pos) AS id, year
    FROM valid_anomalies JOIN judged USING (file_id) WHERE status = 'loaded'
    UNION ALL
    SELECT file_id, row_number() OVER (ORDER BY file_id), NULL
    FROM (SELECT min(file_id) AS file_id FROM ({CONVERT_SPECIES_SNAPSHOTS})
          GROUP BY scientific_name)
    UNION ALL
    SELECT file_id, NULL, NULL FROM file_cache
)
SELECT file_id, kind, status, count(added.file_id) AS rows_stored, min(id) AS first_id,
    max(id) AS last_id, max(year) AS newest_year
FROM judged LEFT JOIN added USING (file_id) GROUP BY ALL
"""

STREAM_APPEND_WEATHER = f"""
WITH {FORECASTS} SELECT * FROM first_forecasts ANTI JOIN weather USING (location_id, date)
"""

STREAM_REVISED_FORECASTS = f"""
SELECT * EXCLUDE (weather_id, action) FROM ({UPSERT_REVISED_FORECASTS})
"""

STREAM_APPEND_SPECIES = f"""
WITH {NEW_SPECIES}
SELECT src_pos, location_id, common_name, population_status, red_list_category FROM new_species
"""

STREAM_CATEGORY_COUNTS = CATEGORY_COUNTS_EXPORT

STREAM_LATEST_SPECIES_WEATHER = latest_weather_sql()

STREAM_LOCATION_STATS = location_stats()

STREAM_HOURLY_REQUEST_USAGE = """
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS requests,
    count(*) FILTER (status = 200) AS served, count(*) FILTER (status = 503) AS rate_limited,
    count(*) FILTER (status IS NULL OR status NOT IN (200, 503)) AS failed,
    count(DISTINCT provider_key) AS distinct_keys, greatest(count(*) - 50, 0) AS over_allowance
FROM (SELECT DISTINCT response_id, provider_key, fetched_at, status FROM forecast_responses)
GROUP BY hour_start
"""
