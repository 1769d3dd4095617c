"""DuckDB SQL reference queries for the species listing jobs."""

from wildclime.queries.shared_sql import (
    CATEGORY_LIST,
    GEO_KEY,
    LATEST_LISTINGS,
    MEMBERS,
    NEW_SPECIES,
    LOCATION_LISTINGS,
    RED_LIST_KEY,
    REGION_LIST,
    trim_sql,
)

AREA_CITY_BRIDGE = f"WITH {MEMBERS} SELECT * FROM members"

_SCOPES = """
scopes AS (
    SELECT scope, count(*) AS records FROM species_records WHERE scope IS NOT NULL GROUP BY ALL
)"""

RESOLVE_SCOPES = f"""
WITH {MEMBERS}, {LOCATION_LISTINGS}, {_SCOPES}
SELECT scope, records, coalesce(min(rule), 'rejected') AS rule,
    count(DISTINCT location_id) AS location_count, min(location_id) AS lowest_location_id,
    {REGION_LIST}[{GEO_KEY} + 1] AS region
FROM scopes LEFT JOIN scope_places USING (scope) GROUP BY scope, records
"""

# DuckDB's levenshtein works on bytes, so re-encode each pair as one ASCII character per code point.
SUGGEST_SCOPE_MATCHES = f"""
WITH {_SCOPES},
unmapped AS (
    SELECT *, string_split(replace(lower(scope), ' ', ''), '') AS word FROM scopes
    WHERE scope NOT IN (SELECT area FROM area_cities WHERE kind = 'scope')
        AND NOT EXISTS (FROM locations WHERE contains(city, scope))
),
spellings AS (
    SELECT label, string_split(replace(lower(label), ' ', ''), '') AS entry
    FROM (SELECT area AS label FROM area_cities WHERE kind = 'scope' AND len(cities) > 0
          UNION SELECT city FROM locations WHERE city IS NOT NULL)
),
measured AS (
    SELECT scope, label, levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN word IF c <> ''], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN entry IF c <> ''], '')) AS edits
    FROM (SELECT *, list_distinct(word || entry) AS letters
          FROM unmapped JOIN spellings ON abs(len(word) - len(entry)) <= 2)
)
SELECT scope, records, first(label ORDER BY edits, label) AS suggestion,
    min(edits)::INTEGER AS distance
FROM unmapped LEFT JOIN (FROM measured WHERE edits <= 2) USING (scope) GROUP BY ALL
"""

LOAD_SPECIES = f"""
WITH {NEW_SPECIES}
SELECT (SELECT coalesce(max(id), 0) FROM species)
        + row_number() OVER (ORDER BY src_pos, member_pos, location_id) AS id,
    common_name, population_status, red_list_category, location_id
FROM new_species
"""

LOAD_SPECIES_CAPPED = f"""
WITH {NEW_SPECIES}
SELECT ceil(row_number() OVER (ORDER BY src_pos, member_pos, location_id) / 25)::INTEGER AS run_no,
    src_pos, location_id, common_name, red_list_category
FROM new_species QUALIFY run_no <= 3
"""

SPECIES_LOAD_SUMMARY = f"""
WITH {NEW_SPECIES},
counts AS (
    SELECT (SELECT count(*) FROM species_records) AS records_read,
        (SELECT count(DISTINCT src_pos) FROM placed_listings) AS placed,
        (SELECT count(*) FROM placed_listings) AS candidate_rows,
        (SELECT count(*) FROM first_listings) AS keys,
        (SELECT count(*) FROM new_species) AS rows_stored,
        (SELECT coalesce(max(id), 0) FROM species) AS largest
)
SELECT records_read, records_read - placed AS records_rejected, candidate_rows,
    candidate_rows - keys AS repeated_rows, keys - rows_stored AS already_stored, rows_stored,
    if(rows_stored > 0, largest + 1, NULL) AS first_id, largest + nullif(rows_stored, 0) AS last_id
FROM counts
"""

UPSERT_SPECIES_ASSESSMENTS = f"""
WITH {MEMBERS}, {LOCATION_LISTINGS},
newest AS (
    SELECT * FROM placed_listings WHERE common_name <> ''
    QUALIFY row_number() OVER (PARTITION BY common_name, location_id ORDER BY src_pos DESC) = 1
),
old AS (
    SELECT * FROM species
    QUALIFY row_number() OVER (PARTITION BY common_name, location_id ORDER BY id) = 1
)
SELECT common_name, location_id, n.population_status, n.red_list_category,
    o.red_list_category AS old_category, if(o.id IS NULL, 'inserted', 'updated') AS action
FROM newest n LEFT JOIN old o USING (common_name, location_id)
WHERE o.id IS NULL OR n.population_status IS DISTINCT FROM o.population_status
    OR n.red_list_category IS DISTINCT FROM o.red_list_category
"""

REPLAY_QUARANTINED_LISTINGS = f"""
WITH {MEMBERS}, {LOCATION_LISTINGS},
loaded AS (SELECT * FROM species UNION ALL BY NAME SELECT * FROM ({LOAD_SPECIES})),
held AS (
    SELECT r.*, suggestion AS corrected_scope
    FROM (FROM species_records ANTI JOIN scope_places USING (scope)) r
    LEFT JOIN ({SUGGEST_SCOPE_MATCHES}) USING (scope)
),
corrected_places AS (
    SELECT area AS corrected_scope, location_id, member_pos FROM members WHERE kind = 'scope'
    UNION ALL
    SELECT corrected_scope, min(location_id), 1
    FROM (SELECT corrected_scope FROM held
          EXCEPT SELECT area FROM area_cities WHERE kind = 'scope' AND len(cities) > 0)
    JOIN locations ON contains(city, corrected_scope) GROUP BY corrected_scope
),
added AS (
    SELECT src_pos, (SELECT coalesce(max(id), 0) FROM loaded)
        + row_number() OVER (ORDER BY src_pos, member_pos, location_id) AS id
    FROM (SELECT * FROM held JOIN corrected_places USING (corrected_scope)
          QUALIFY row_number() OVER (PARTITION BY common_name, location_id ORDER BY src_pos) = 1) l
    ANTI JOIN loaded s
        ON s.location_id = l.location_id AND s.common_name IS NOT DISTINCT FROM l.common_name
)
SELECT *, CASE WHEN location_count = 0 THEN 'quarantined' WHEN rows_stored > 0 THEN 'stored'
    ELSE 'known' END AS outcome
FROM (SELECT src_pos, scope, corrected_scope,
          (SELECT count(*) FROM corrected_places p WHERE p.corrected_scope = held.corrected_scope)
              AS location_count,
          count(id) AS rows_stored, min(id) AS first_id, max(id) AS last_id
      FROM held LEFT JOIN added USING (src_pos) GROUP BY src_pos, scope, corrected_scope)
"""

CATEGORY_TRANSITIONS = f"""
SELECT {CATEGORY_LIST}[a + 1] AS from_category, {CATEGORY_LIST}[b + 1] AS to_category,
    CASE WHEN a = b THEN 'same' WHEN a < 2 OR b < 2 THEN 'unassessed'
        WHEN b > a THEN 'worse' ELSE 'better' END AS direction,
    count(*) AS species_count
FROM (SELECT arg_min({RED_LIST_KEY}, src_pos) AS a, arg_max({RED_LIST_KEY}, src_pos) AS b
      FROM species_records GROUP BY scientific_name HAVING count(*) > 1)
GROUP BY a, b
"""

COMMON_NAME_COLLISIONS = f"""
WITH {LATEST_LISTINGS}
SELECT common_name, count(*) AS species_count, count(DISTINCT red_list_category) AS category_count,
    min(scientific_name) AS first_species, max(scientific_name) AS last_species
FROM last_listings WHERE common_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

SPECIES_NAME_GROUPS = f"""
WITH RECURSIVE listed AS (
    SELECT DISTINCT scientific_name AS name, common_name FROM species_records
    WHERE scientific_name <> ''
),
links AS (
    SELECT a.name, b.name AS other FROM listed a JOIN listed b USING (common_name)
    WHERE {trim_sql("common_name")} <> ''
),
reachable AS (
    SELECT name, name AS other FROM listed
    UNION SELECT r.name, l.other FROM reachable r JOIN links l ON l.name = r.other
)
SELECT name AS scientific_name, min(other) AS group_name, count(*) AS group_size
FROM reachable GROUP BY ALL
"""
