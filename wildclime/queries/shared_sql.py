"""DuckDB SQL fragments shared by the reference queries of several jobs.

They favour simplicity, using all-pairs joins and global windows, and share no code with
the Spark jobs they validate. Constants named after a table hold comma-separated CTEs.
"""

REGION_LIST = "['globe', 'africa', 'europe', 'gulfOfAmerica']"
TREND_LIST = "['Unknown', 'Stable', 'Decreasing', 'Increasing']"
CATEGORY_LIST = """['Not Evaluated', 'Data Deficient', 'Least Concern', 'Near Threatened',
    'Vulnerable', 'Endangered', 'Critically Endangered', 'Extinct in the Wild', 'Extinct']"""

REGION_ID = (
    "list_position(['globe', 'africa', 'europe', 'gulfofamerica'], lower(region)) - 1"
)
GEO_KEY = """CASE
    WHEN contains(replace(lower(scope), ' ', ''), 'globe') THEN 0
    WHEN contains(replace(lower(scope), ' ', ''), 'africa') THEN 1
    WHEN contains(replace(lower(scope), ' ', ''), 'europe') THEN 2
    WHEN contains(replace(lower(scope), ' ', ''), 'gulfofamerica') THEN 3
    ELSE 0 END"""
RED_LIST_KEY = f"coalesce(list_position({CATEGORY_LIST}, red_list_category) - 1, 0)"

WHITE_SPACE = r"\t-\r\x{85}\pZ"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    return (
        f"TRY_CAST(regexp_extract({trim_sql(expr)}, '^(?:{pattern})$') AS {sql_type})"
    )


YEAR = cast_if_matches("year", "[0-9]{4}", "INTEGER")
_DECIMAL = cast_if_matches(
    "anomaly", r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"
)
ANOMALY = f"CASE WHEN isfinite({_DECIMAL}) THEN {_DECIMAL} END"


def valid_anomalies(source: str = "anomaly_records") -> str:
    return f"""
valid_anomalies AS (
    SELECT * FROM (SELECT * REPLACE ({YEAR} AS year, {ANOMALY} AS anomaly) FROM {source})
    WHERE year IS NOT NULL AND anomaly IS NOT NULL
)"""


def json_number(path: str) -> str:
    return f"""CASE WHEN json_type(item, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (item ->> '{path}')::DOUBLE END"""


def json_documents(kind: str, json_type: str) -> str:
    """Build a subquery for landed files of ``kind`` that parse as JSON of type ``json_type``."""
    return f"""(SELECT file_id, TRY_CAST(content AS JSON) AS doc FROM landed_files
        WHERE kind = '{kind}' AND json_type(TRY_CAST(content AS JSON)) = '{json_type}')"""


def json_members(kind: str) -> str:
    return f"""(SELECT file_id, unnest(json_keys(doc)) AS key, unnest(doc -> '$.*') AS value,
        generate_subscripts(json_keys(doc), 1) AS pos FROM {json_documents(kind, "OBJECT")})"""


ITEM_DATE = """TRY_CAST(
    regexp_extract(item ->> '$.Date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE)"""
ITEM_VALUES = f"""
    {ITEM_DATE} AS date,
    coalesce(json_type(item, '$.Day') = 'OBJECT', false) AS has_day,
    {json_number("$.Temperature.Maximum.Value")} AS temperature,
    50::DOUBLE AS humidity,
    if((item -> '$.Day.HasPrecipitation')::VARCHAR = 'true', 50, 0)::DOUBLE AS precipitation,
    coalesce({json_number("$.Day.Wind.Speed.Value")}, 0) AS wind_speed"""
DAY_VALUES = "location_id, date, temperature, humidity, precipitation, wind_speed"


def item_rows(source: str) -> str:
    """Build a subquery that explodes the source's ``items`` and parses each item's fields."""
    return f"""(SELECT *, {ITEM_VALUES} FROM (
        SELECT * EXCLUDE items, unnest(items) AS item, generate_subscripts(items, 1) AS item_pos
        FROM {source}))"""


VALID_ITEM_CONDITION = "date IS NOT NULL AND has_day AND temperature IS NOT NULL"

RESPONSES = """
responses AS (
    SELECT response_id, provider_key, fetched_at, status, deliveries,
        CASE WHEN status = 200 AND json_type(doc, '$.DailyForecasts') = 'ARRAY'
            THEN (doc -> '$.DailyForecasts[*]')[1:5] END AS items
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc, count(*) AS deliveries
          FROM forecast_responses GROUP BY ALL)
)"""

FORECASTS = f"""{RESPONSES},
forecasts AS (
    SELECT * FROM {item_rows("responses")} JOIN locations USING (provider_key) WHERE {VALID_ITEM_CONDITION}
),
first_forecasts AS (
    SELECT {DAY_VALUES} FROM forecasts
    QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY response_id, item_pos) = 1
)"""

LAST_ATTEMPTS = f"""{RESPONSES},
numbered_responses AS (
    SELECT *, row_number() OVER (PARTITION BY provider_key ORDER BY response_id) AS attempt
    FROM responses
),
last_attempts AS (
    SELECT location_id, attempt::INTEGER AS attempt, status, items
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS attempt FROM locations)
    LEFT JOIN numbered_responses USING (provider_key, attempt)
    WHERE status IS DISTINCT FROM 503 OR attempt = 4
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY attempt) = 1
)"""

FILE_CACHE = f"""
file_entries AS (
    SELECT file_id, key AS cache_key, value -> '$[*]' AS items
    FROM (SELECT * FROM {json_members("forecast_cache")}
          QUALIFY row_number() OVER (PARTITION BY file_id, key ORDER BY pos DESC) = 1)
    WHERE json_type(value) = 'ARRAY'
),
file_cache AS (
    SELECT * FROM file_entries
    QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY file_id) = 1
),
cached_locations AS (
    SELECT location_id, items FROM locations JOIN file_cache ON cache_key = provider_key || '_5'
)"""


def new_days_sql(source: str) -> str:
    """Build a query for days in the source's per-location ``items`` that are not in weather."""
    return f"""SELECT {DAY_VALUES} FROM (
        SELECT * FROM {item_rows(source)} WHERE {VALID_ITEM_CONDITION}
        QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY item_pos) = 1
    ) ANTI JOIN weather USING (location_id, date)"""


MEMBERS = """
members AS (
    SELECT kind, area, location_id, min(pos)::INTEGER AS member_pos, city, provider_key
    FROM (SELECT kind, area, unnest(cities) AS city, generate_subscripts(cities, 1) AS pos
          FROM area_cities)
    JOIN locations USING (city) GROUP BY ALL
)"""

LOCATION_LISTINGS = """
scope_places AS (
    SELECT area AS scope, location_id, member_pos, 'listed' AS rule
    FROM members WHERE kind = 'scope'
    UNION ALL
    SELECT scope, min(location_id), 1, 'city_name'
    FROM (SELECT scope FROM species_records
          EXCEPT SELECT area FROM area_cities WHERE kind = 'scope' AND len(cities) > 0)
    JOIN locations ON contains(city, scope) GROUP BY scope
),
placed_listings AS (SELECT * FROM species_records JOIN scope_places USING (scope)),
first_listings AS (
    SELECT * FROM placed_listings
    QUALIFY row_number() OVER (PARTITION BY common_name, location_id ORDER BY src_pos) = 1
)"""

NEW_SPECIES = f"""{MEMBERS}, {LOCATION_LISTINGS},
new_species AS (
    SELECT l.* FROM first_listings l ANTI JOIN species s
        ON s.location_id = l.location_id AND s.common_name IS NOT DISTINCT FROM l.common_name
)"""

FIRST_CLIMATE = f"""{valid_anomalies()},
first_climate AS (
    SELECT src_pos, member_pos, region, year, anomaly AS temp_anomaly, location_id
    FROM valid_anomalies JOIN members ON kind = 'region' AND area = region
    QUALIFY row_number() OVER (PARTITION BY region, year, location_id ORDER BY src_pos) = 1
)"""

LATEST_LISTINGS = """
last_listings AS (
    SELECT * FROM species_records
    QUALIFY row_number() OVER (PARTITION BY scientific_name ORDER BY src_pos DESC) = 1
)"""


def location_stats(
    weather_table: str = "weather",
    details_table: str = "weather_details",
    species_table: str = "species",
    climate_table: str = "climate",
) -> str:
    return f"""
SELECT location_id, avg_temp,
    (SELECT count(DISTINCT common_name) FROM {species_table} s
     WHERE s.location_id = w.location_id) AS species_count,
    (SELECT avg(temp_anomaly) FROM {climate_table} c
     WHERE c.location_id = w.location_id AND year >= 2020) AS recent_temp_anomaly,
    (SELECT avg(d.wind_speed) FROM {details_table} d SEMI JOIN {weather_table} USING (location_id, date)
     WHERE d.location_id = w.location_id) AS avg_wind_speed
FROM (SELECT location_id, avg(temperature) AS avg_temp FROM {weather_table} GROUP BY ALL) w"""


def latest_weather_sql(condition: str = "true") -> str:
    return f"""
SELECT location_id, date, temperature, precipitation, common_name, red_list_category
FROM species JOIN weather USING (location_id)
WHERE common_name <> '' AND {condition}
    AND (location_id, date) IN (SELECT (location_id, max(date)) FROM weather GROUP BY location_id)
QUALIFY row_number() OVER (PARTITION BY common_name ORDER BY date DESC, location_id, id) = 1"""
