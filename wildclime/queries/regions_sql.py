"""DuckDB SQL reference queries for the region store jobs."""

from wildclime.queries.shared_sql import (
    CATEGORY_LIST,
    GEO_KEY,
    LATEST_LISTINGS,
    RED_LIST_KEY,
    REGION_ID,
    REGION_LIST,
    TREND_LIST,
    json_documents,
    json_members,
    valid_anomalies,
)

ANOMALY_ENTRIES = f"""
anomaly_entries AS (
    SELECT file_id, pos, entry ->> 0 AS region, entry ->> 1 AS year, entry ->> 2 AS anomaly
    FROM (SELECT file_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS pos
          FROM (SELECT file_id, doc -> '$[*]' AS entries
                FROM {json_documents("anomalies", "ARRAY")}))
    WHERE json_array_length(entry) = 3 AND region IS NOT NULL
)"""

_SPECIES_ENTRIES = f"""
species_entries AS (
    SELECT file_id, (file_id, pos) AS place, key AS scientific_name,
        value ->> 'Common Name' AS common_name,
        value ->> 'Population Status' AS population_status,
        value ->> 'Red List Category' AS red_list_category,
        value ->> 'Location' AS scope
    FROM {json_members("species")}
)"""

CONVERT_ANOMALY_SNAPSHOTS = f"""
WITH {ANOMALY_ENTRIES}
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY pos) - 1 AS src_pos,
    region, year, anomaly
FROM anomaly_entries
"""

CONVERT_SPECIES_SNAPSHOTS = f"""
WITH {_SPECIES_ENTRIES}
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY first_place) - 1 AS src_pos,
    scientific_name, common_name, population_status, red_list_category, scope
FROM (SELECT *, min(place) OVER name AS first_place FROM species_entries
      WINDOW name AS (PARTITION BY file_id, scientific_name) QUALIFY place = max(place) OVER name)
"""

SPLIT_SPECIES_DOCUMENTS = f"""
WITH {_SPECIES_ENTRIES}
SELECT file_id, place[2] AS entry_pos, * EXCLUDE (file_id, place) FROM species_entries
UNION ALL BY NAME
SELECT file_id, 'corrupt_file' AS reason
FROM landed_files ANTI JOIN {json_documents("species", "OBJECT")} USING (file_id)
WHERE kind = 'species'
"""

SPECIES_VALUES = f"""scientific_name AS species, common_name,
    coalesce(list_position({TREND_LIST}, population_status) - 1, 0)::BIGINT
        AS population_status_key,
    ({GEO_KEY})::BIGINT AS geo_key, {RED_LIST_KEY}::BIGINT AS red_list_key"""


def _species_facts_sql(source: str, order_by: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY first_place) AS id, {SPECIES_VALUES}
FROM (SELECT *, min({order_by}) OVER name AS first_place FROM {source}
      WINDOW name AS (PARTITION BY scientific_name) QUALIFY {order_by} = max({order_by}) OVER name)"""


LOAD_ANOMALY_STAR = f"""
WITH {ANOMALY_ENTRIES}, {valid_anomalies("anomaly_entries")}
SELECT row_number() OVER (ORDER BY file_id, pos) AS id, ({REGION_ID})::BIGINT AS region_id,
    year, anomaly
FROM valid_anomalies
"""

LOAD_SPECIES_STAR = (
    f"WITH {_SPECIES_ENTRIES} {_species_facts_sql('species_entries', 'place')}"
)

_RUN_NO = "least(ceil(id / 25), 3)::INTEGER AS run_no"

RESUME_STAR_LOAD = f"""
WITH {valid_anomalies()}
SELECT *, {_RUN_NO} FROM (
    SELECT row_number() OVER (ORDER BY src_pos) AS id, ({REGION_ID})::BIGINT AS region_id,
        year, anomaly
    FROM valid_anomalies)
"""

RESUME_SPECIES_STAR_LOAD = f"""
SELECT *, {_RUN_NO} FROM ({_species_facts_sql("species_records", "src_pos")})
"""

RESUME_SNAPSHOT_LOAD = f"""
WITH {ANOMALY_ENTRIES}, {valid_anomalies("anomaly_entries")}
SELECT file_id, count(id) AS facts, min(id) AS first_id, max(id) AS last_id
FROM landed_files
LEFT JOIN (SELECT file_id, row_number() OVER (ORDER BY file_id, pos) AS id FROM valid_anomalies)
    USING (file_id)
WHERE kind = 'anomalies' GROUP BY file_id
"""

_FACT_CTES = f"yearly AS ({LOAD_ANOMALY_STAR}), listed AS ({LOAD_SPECIES_STAR})"

BUILD_REGION_STORE = f"""
WITH {_FACT_CTES},
labels AS (
    SELECT dimension, generate_subscripts(names, 1) - 1 AS key, unnest(names) AS label
    FROM (VALUES ('region', {REGION_LIST}), ('category', {CATEGORY_LIST}), ('trend', {TREND_LIST}))
        AS t(dimension, names)
)
SELECT dimension, key AS id, label,
    (SELECT count(*) FROM listed WHERE key = CASE dimension WHEN 'region' THEN geo_key
        WHEN 'category' THEN red_list_key ELSE population_status_key END) AS species_rows,
    (SELECT count(*) FROM yearly WHERE dimension = 'region' AND region_id = key) AS anomaly_rows
FROM labels
"""

RECONCILE_SPECIES_STORES = f"""
WITH city AS (
    SELECT common_name, count(DISTINCT location_id) AS location_count,
        array_to_string(list_sort(list(DISTINCT {RED_LIST_KEY})), ',') AS city_keys
    FROM species WHERE common_name <> '' GROUP BY common_name
),
regional AS (
    SELECT common_name, count(*) AS fact_count,
        array_to_string(list_sort(list(DISTINCT red_list_key)), ',') AS region_keys
    FROM ({LOAD_SPECIES_STAR}) WHERE common_name <> '' GROUP BY common_name
)
SELECT common_name, coalesce(location_count, 0) AS location_count,
    coalesce(fact_count, 0) AS fact_count, city_keys, region_keys,
    CASE WHEN region_keys IS NULL THEN 'city_only' WHEN city_keys IS NULL THEN 'region_only'
        WHEN fact_count > 1 THEN 'ambiguous' WHEN city_keys = region_keys THEN 'agree'
        ELSE 'conflict' END AS verdict
FROM city FULL JOIN regional USING (common_name)
"""

REGIONAL_WARMING_AND_THREAT = f"""
WITH {_FACT_CTES},
recent AS (
    SELECT region_id, arg_min(anomaly, id) AS anomaly FROM yearly WHERE year >= 2020
    GROUP BY region_id, year
),
threat AS (
    SELECT key, count(*) FILTER (red_list_key >= 2) AS assessed,
        count(*) FILTER (red_list_key IN (4, 5, 6)) AS threatened
    FROM range(4) AS t(key) LEFT JOIN listed ON geo_key = key GROUP BY ALL
)
SELECT {REGION_LIST}[key + 1] AS region, assessed, threatened,
    threatened / nullif(assessed, 0) AS threatened_share,
    count(anomaly) AS recent_years, avg(anomaly) AS recent_anomaly
FROM threat LEFT JOIN recent ON region_id = key GROUP BY ALL
"""

CATEGORY_COUNTS_EXPORT = f"""
WITH {LATEST_LISTINGS}
SELECT {REGION_LIST}[{GEO_KEY} + 1] AS region, red_list_category, count(*) AS species_count
FROM last_listings WHERE {RED_LIST_KEY} >= 2 GROUP BY ALL
"""
