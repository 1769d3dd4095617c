"""DuckDB SQL reference queries for the normalization jobs."""

from wildclime.queries.climate_sql import LOAD_CLIMATE
from wildclime.queries.shared_sql import (
    MEMBERS,
    LOCATION_LISTINGS,
    REGION_LIST,
    latest_weather_sql,
    location_stats,
)
from wildclime.queries.species_sql import LOAD_SPECIES


def _keyed_species(source: str) -> str:
    return f"""
SELECT id,
    if(common_name IS NULL, NULL, dense_rank() OVER (ORDER BY name_seen)) AS species_name_key,
    if(population_status IS NULL, NULL, dense_rank() OVER (ORDER BY trend_seen))
        AS population_status_key,
    if(red_list_category IS NULL, NULL, dense_rank() OVER (ORDER BY category_seen)) AS red_list_key,
    location_id
FROM (SELECT *, min(id) OVER (PARTITION BY common_name) AS name_seen,
          min(id) OVER (PARTITION BY population_status) AS trend_seen,
          min(id) OVER (PARTITION BY red_list_category) AS category_seen
      FROM {source})
"""


def _keyed_climate(source: str) -> str:
    return f"""
SELECT id, coalesce(fixed, 4 + dense_rank() OVER (PARTITION BY fixed ORDER BY seen)) AS geo_key,
    year, temp_anomaly, location_id
FROM (SELECT *, list_position({REGION_LIST}, region) AS fixed,
          min(id) OVER (PARTITION BY region) AS seen
      FROM {source})
"""


def _post_load_cte(table: str, new_rows_sql: str) -> str:
    return f"""loaded AS (SELECT *, false AS is_new FROM {table}
        UNION ALL BY NAME SELECT *, true AS is_new FROM ({new_rows_sql}))"""


def _merged_key(label_column: str) -> str:
    return f"""(SELECT key FROM (
        SELECT {label_column} AS label, row_number() OVER (ORDER BY min((late, seen))) AS key
        FROM (SELECT {label_column}, 0 AS late, id AS seen FROM species
              UNION ALL SELECT {label_column}, 1, src_pos FROM newest)
        GROUP BY {label_column}) WHERE label = merged.{label_column})"""


NORMALIZE_SPECIES = _keyed_species("species")

NORMALIZE_CLIMATE = _keyed_climate("climate")

LOAD_SPECIES_NORMALIZED = f"""
WITH {_post_load_cte("species", LOAD_SPECIES)}
SELECT keyed.*, common_name, population_status, red_list_category, is_new
FROM ({_keyed_species("loaded")}) keyed JOIN loaded USING (id)
"""

UPSERT_ASSESSMENTS_NORMALIZED = f"""
WITH {MEMBERS}, {LOCATION_LISTINGS},
newest AS (
    SELECT * FROM placed_listings WHERE common_name <> ''
    QUALIFY row_number() OVER (PARTITION BY common_name, location_id ORDER BY src_pos DESC) = 1
),
merged AS (
    SELECT coalesce(s.id, (SELECT coalesce(max(id), 0) FROM species) + row_number() OVER (
            PARTITION BY s.id ORDER BY src_pos, member_pos, n.location_id)) AS id,
        location_id, common_name,
        if(src_pos IS NULL, s.population_status, n.population_status) AS population_status,
        if(src_pos IS NULL, s.red_list_category, n.red_list_category) AS red_list_category,
        CASE WHEN s.id IS NULL THEN 'inserted' WHEN src_pos IS NULL THEN 'kept'
            WHEN n.population_status IS DISTINCT FROM s.population_status
                OR n.red_list_category IS DISTINCT FROM s.red_list_category THEN 'updated'
            ELSE 'kept' END AS action
    FROM species s FULL JOIN newest n USING (common_name, location_id)
)
SELECT id, {_merged_key("common_name")} AS species_name_key,
    {_merged_key("population_status")} AS population_status_key,
    {_merged_key("red_list_category")} AS red_list_key, * EXCLUDE id
FROM merged
"""

LOAD_CLIMATE_NORMALIZED = f"""
WITH {_post_load_cte("climate", LOAD_CLIMATE)}
SELECT id, geo_key, region, loaded.year, loaded.temp_anomaly, loaded.location_id, is_new
FROM ({_keyed_climate("loaded")}) keyed JOIN loaded USING (id)
"""

VERIFY_NORMALIZATION = """
(SELECT 'species' AS table_name, id, location_id, common_name, population_status, red_list_category,
    NULL::VARCHAR AS region, NULL::INTEGER AS year, NULL::DOUBLE AS temp_anomaly,
    'id,species_name_key,population_status_key,red_list_key,location_id' AS column_names,
    (SELECT count(*) FROM species) AS total_rows, count(*) OVER () AS decoded_rows
 FROM species WHERE common_name || population_status || red_list_category IS NOT NULL
 ORDER BY id LIMIT 5)
UNION ALL
(SELECT 'climate', id, location_id, NULL, NULL, NULL, region, year, temp_anomaly,
    'id,geo_key,year,temp_anomaly,location_id', count(*) OVER (), count(*) OVER ()
 FROM climate ORDER BY id LIMIT 5)
"""

EXTEND_NAME_DIMENSION = """
SELECT row_number() OVER (ORDER BY is_new, position) AS id, common_name, is_new
FROM (SELECT * FROM (SELECT common_name, false AS is_new, id AS position FROM species
                     UNION ALL SELECT common_name, true, src_pos FROM species_records)
      QUALIFY row_number() OVER (PARTITION BY common_name ORDER BY is_new, position) = 1)
"""

LATEST_WEATHER_NORMALIZED = latest_weather_sql("red_list_category IS NOT NULL")

LOCATION_STATS_NORMALIZED = location_stats()
