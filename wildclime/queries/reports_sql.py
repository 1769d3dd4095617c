"""DuckDB SQL reference queries for the city store's reports and data quality checks."""

from wildclime.queries.shared_sql import (
    CATEGORY_LIST,
    FILE_CACHE,
    FIRST_CLIMATE,
    FORECASTS,
    LAST_ATTEMPTS,
    MEMBERS,
    LOCATION_LISTINGS,
    TREND_LIST,
    latest_weather_sql,
    location_stats,
    new_days_sql,
    trim_sql,
)
from wildclime.queries.weather_sql import LATEST_FORECASTS, UPSERT_REVISED_FORECASTS


def _format_number(value: str, decimals: int) -> str:
    """Build SQL to format a number, casting via VARCHAR to avoid floating-point rounding errors."""
    return (
        f"coalesce(round(({value})::VARCHAR::DECIMAL(38, 9), {decimals})::VARCHAR, '')"
    )


LOCATION_STATS = location_stats()

LOCATION_STATS_REPORT = f"""
SELECT 1::BIGINT AS line_no,
    'Location ID | Avg Temp (°C) | Species Count | Recent Temp Anomaly (°C) | Avg Wind Speed (km/h)'
        AS line
UNION ALL SELECT 2, repeat('-', 90)
UNION ALL SELECT 2 + row_number() OVER (ORDER BY location_id),
    printf('%-11d | %-13s | %-13d | %-23s | %-7s', location_id, {_format_number("avg_temp", 1)},
        species_count, {_format_number("coalesce(recent_temp_anomaly, 0)", 2)},
        {_format_number("coalesce(avg_wind_speed, 0)", 1)})
FROM ({LOCATION_STATS})
"""

LOCATION_CHART_SERIES = f"""
SELECT row_number() OVER (ORDER BY location_id) AS bar_no, location_id, city AS location_name,
    avg_temp, species_count
FROM ({LOCATION_STATS}) JOIN locations USING (location_id) WHERE city IS NOT NULL
"""

LATEST_WEATHER_PER_SPECIES = latest_weather_sql()

LATEST_WEATHER_REPORT = f"""
SELECT 1::BIGINT AS line_no,
    'Location ID | Date       | Temp (°C) | Precip (%) | Species Name       | Red List Status'
        AS line
UNION ALL SELECT 2, repeat('-', 80)
UNION ALL SELECT 2 + row_number() OVER (ORDER BY common_name),
    printf('%-11d | %s | %-9s | %-10s | %s | %s', location_id, date::VARCHAR,
        {_format_number("temperature", 1)}, {_format_number("precipitation", 1)},
        rpad(common_name, greatest(length(common_name), 18)::INTEGER, ' '),
        coalesce(red_list_category, ''))
FROM ({LATEST_WEATHER_PER_SPECIES} ORDER BY common_name LIMIT 25)
"""

DAILY_WEATHER_WITH_WIND = """
SELECT location_id, date, city, temperature, humidity, precipitation, wind_speed,
    id IS NOT NULL AS has_details
FROM weather LEFT JOIN weather_details USING (location_id, date)
LEFT JOIN locations USING (location_id)
"""

SPECIES_WEATHER_EXPOSURE = """
SELECT common_name, count(DISTINCT location_id) AS location_count, count(*) AS location_days,
    avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
    avg((precipitation > 0)::INTEGER) AS wet_share, max(date) AS last_date
FROM (SELECT DISTINCT common_name, location_id FROM species WHERE common_name <> '')
JOIN weather USING (location_id) GROUP BY ALL
"""

THREATENED_SPECIES_HOTSPOTS = """
WITH counts AS (
    SELECT location_id, count(DISTINCT common_name) AS named_species,
        count(DISTINCT common_name) FILTER (at_risk) AS threatened,
        count(DISTINCT common_name) FILTER (at_risk AND population_status = 'Decreasing')
            AS declining
    FROM (SELECT *, red_list_category IN ('Vulnerable', 'Endangered', 'Critically Endangered')
              AS at_risk
          FROM species WHERE common_name <> '')
    GROUP BY ALL
)
SELECT *,
    (SELECT avg(temp_anomaly) FROM climate c WHERE c.location_id = n.location_id AND year >= 2020)
        AS recent_temp_anomaly,
    (SELECT last(temperature ORDER BY date) FROM weather w WHERE w.location_id = n.location_id)
        AS latest_temp,
    rank() OVER (ORDER BY threatened DESC) AS threat_rank
FROM counts n
"""

WEATHER_COVERAGE_GAPS = """
WITH expected AS (
    SELECT location_id, latest, latest - unnest(range(latest - earliest + 1))::INTEGER AS date
    FROM (SELECT location_id, min(date) AS earliest, max(max(date)) OVER () AS latest
          FROM weather GROUP BY location_id)
),
missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY location_id ORDER BY date))::INTEGER AS run
    FROM expected ANTI JOIN weather USING (location_id, date)
)
SELECT location_id, min(date) AS gap_start, max(date) AS gap_end,
    count(*)::INTEGER AS missing_days, bool_or(date = latest) AS is_open
FROM missing GROUP BY location_id, run
"""


def _integrity_check_sql(table: str, rule: str, violation_condition: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS rows_checked,
    count(*) FILTER (broken) AS violations, min(row_id) FILTER (broken) AS first_id
FROM (SELECT #1 AS row_id, {violation_condition} AS broken FROM {table} t)"""


def _missing_day_condition(table: str) -> str:
    return f"NOT EXISTS (FROM {table} o WHERE o.location_id = t.location_id AND o.date = t.date)"


_UNKNOWN_LOCATION = "location_id NOT IN (SELECT location_id FROM locations)"

STORE_INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        _integrity_check_sql("weather", "unknown_location", _UNKNOWN_LOCATION),
        _integrity_check_sql("weather_details", "unknown_location", _UNKNOWN_LOCATION),
        _integrity_check_sql("species", "unknown_location", _UNKNOWN_LOCATION),
        _integrity_check_sql("climate", "unknown_location", _UNKNOWN_LOCATION),
        _integrity_check_sql(
            "weather", "unpaired_day", _missing_day_condition("weather_details")
        ),
        _integrity_check_sql(
            "weather_details", "unpaired_day", _missing_day_condition("weather")
        ),
        _integrity_check_sql("species", "unnamed", "coalesce(common_name, '') = ''"),
        _integrity_check_sql(
            "species",
            "unknown_trend",
            f"coalesce(population_status, '') NOT IN {TREND_LIST}",
        ),
        _integrity_check_sql(
            "species",
            "unknown_category",
            f"coalesce(red_list_category, '') NOT IN {CATEGORY_LIST}",
        ),
    ]
)

STORE_CATALOG = """
SELECT 'weather' AS table_name,
    'weather_id,location_id,date,temperature,humidity,precipitation' AS column_names,
    count(*) AS row_count, coalesce(max(weather_id), 0) AS max_id FROM weather
UNION ALL SELECT 'weather_details', 'id,location_id,date,wind_speed',
    count(*), coalesce(max(id), 0) FROM weather_details
UNION ALL SELECT 'species', 'id,common_name,population_status,red_list_category,location_id',
    count(*), coalesce(max(id), 0) FROM species
UNION ALL SELECT 'climate', 'id,region,year,temp_anomaly,location_id',
    count(*), coalesce(max(id), 0) FROM climate
UNION ALL SELECT 'yearly_anomalies', 'id,region_id,year,anomaly', 0, 0
"""

BOOTSTRAP_LOCATION_STATS = f"""
WITH {FORECASTS}, {MEMBERS}, {LOCATION_LISTINGS}, {FIRST_CLIMATE}
{location_stats("first_forecasts", "first_forecasts", "first_listings", "first_climate")}
"""

LOAD_AND_REPORT_RUN = f"""
WITH {FILE_CACHE}, {LAST_ATTEMPTS},
entries AS (
    SELECT * FROM cached_locations UNION ALL
    SELECT location_id, items FROM last_attempts ANTI JOIN cached_locations USING (location_id)
),
added AS ({new_days_sql("entries")}),
all_weather AS (FROM weather UNION ALL BY NAME FROM added),
all_details AS (
    FROM weather_details UNION ALL BY NAME
    FROM added ANTI JOIN weather_details USING (location_id, date)
)
SELECT location_id, city, avg_temp, species_count, recent_temp_anomaly, avg_wind_speed
FROM ({location_stats("all_weather", "all_details")}) LEFT JOIN locations USING (location_id)
"""

LOCATION_STATS_BUCKETED = LOCATION_STATS

LOCATION_STATS_AFTER_MERGE = f"""
WITH {FORECASTS}, {LATEST_FORECASTS},
merged AS ({UPSERT_REVISED_FORECASTS}),
inserted AS (FROM newest ANTI JOIN weather USING (location_id, date)),
all_details AS (
    FROM weather_details UNION ALL BY NAME
    FROM inserted ANTI JOIN weather_details USING (location_id, date)
)
{location_stats("merged", "all_details")}
"""


def _standardize_label(label: str, labels: str) -> str:
    is_ascii = f"strlen({trim_sql(label)}) = length({trim_sql(label)})"
    is_match = f"lower(name) = lower({trim_sql(label)})"
    return f"coalesce([name FOR name IN {labels} IF {is_match} AND {is_ascii}][1], {label})"


def _violations_sql(table: str, id_col: str, key: str, extra_cases: str = "") -> str:
    return f"""
SELECT '{table}' AS table_name, {id_col} AS id, location_id, CASE
    WHEN location_id NOT IN (SELECT location_id FROM locations) THEN 'unknown_location'
    WHEN {key} IS NOT NULL AND {id_col} > min({id_col}) OVER (PARTITION BY location_id, {key})
        THEN 'repeat'
    {extra_cases} END AS action
FROM {table} t"""


_ORPHAN_CASE = """
    WHEN NOT EXISTS (FROM weather w WHERE w.location_id = t.location_id AND w.date = t.date)
    THEN 'orphan'"""
_RELABELLED_CASE = "WHEN id IN (SELECT id FROM corrected) THEN 'relabelled'"

REPAIR_CITY_STORE = f"""
WITH corrected AS (
    SELECT id, {_standardize_label("population_status", TREND_LIST)} AS trend,
        {_standardize_label("red_list_category", CATEGORY_LIST)} AS category
    FROM species WHERE trend <> population_status OR category <> red_list_category
),
faults AS (
    {_violations_sql("weather", "weather_id", "date")}
    UNION ALL {_violations_sql("weather_details", "id", "date", _ORPHAN_CASE)}
    UNION ALL {_violations_sql("species", "id", "common_name", _RELABELLED_CASE)}
    UNION ALL {_violations_sql("climate", "id", "(region, year)")}
)
SELECT faults.*, trend AS population_status, category AS red_list_category
FROM faults LEFT JOIN corrected ON action = 'relabelled' AND faults.id = corrected.id
WHERE action IS NOT NULL
"""
