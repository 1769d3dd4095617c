"""DuckDB SQL reference queries for the anomaly jobs."""

from wildclime.queries.shared_sql import (
    ANOMALY,
    FIRST_CLIMATE,
    MEMBERS,
    YEAR,
    valid_anomalies,
)

VALIDATE_ANOMALY_RECORDS = f"""
WITH {MEMBERS},
parsed AS (SELECT src_pos, region, {YEAR} AS year, {ANOMALY} AS anomaly FROM anomaly_records),
checked AS (
    SELECT *, CASE
        WHEN year IS NULL THEN 'bad_year'
        WHEN anomaly IS NULL THEN 'bad_anomaly'
        WHEN region NOT IN (SELECT area FROM area_cities WHERE kind = 'region')
            THEN 'unknown_region'
        WHEN region NOT IN (SELECT area FROM members WHERE kind = 'region') THEN 'no_location'
        END AS defect
    FROM parsed
)
SELECT src_pos, year, anomaly,
    coalesce(defect, CASE WHEN src_pos = first(src_pos) OVER series THEN 'accepted'
        WHEN anomaly = first(anomaly) OVER series THEN 'repeat' ELSE 'revision' END) AS verdict,
    if(defect IS NULL, first(src_pos) OVER series, NULL) AS accepted_pos
FROM checked WINDOW series AS (PARTITION BY region, year, defect ORDER BY src_pos)
"""

_NEW_CLIMATE = f"""{MEMBERS}, {FIRST_CLIMATE},
new_climate AS (FROM first_climate ANTI JOIN climate USING (region, year, location_id))"""

LOAD_CLIMATE = f"""
WITH {_NEW_CLIMATE}
SELECT (SELECT coalesce(max(id), 0) FROM climate)
        + row_number() OVER (ORDER BY src_pos, member_pos, location_id) AS id,
    region, year, temp_anomaly, location_id
FROM new_climate
"""

LOAD_CLIMATE_CAPPED = f"""
WITH {_NEW_CLIMATE},
left_1 AS (SELECT *, rank() OVER (ORDER BY src_pos) AS place FROM new_climate),
left_2 AS (SELECT * REPLACE (rank() OVER (ORDER BY src_pos) AS place) FROM left_1 WHERE place > 25),
left_3 AS (SELECT * REPLACE (rank() OVER (ORDER BY src_pos) AS place) FROM left_2 WHERE place > 25)
SELECT run_no, src_pos, region, year, location_id, temp_anomaly
FROM (SELECT 1 AS run_no, * FROM left_1 UNION ALL SELECT 2, * FROM left_2
      UNION ALL SELECT 3, * FROM left_3)
WHERE place <= 25
"""

_SERIES = f"""{valid_anomalies()},
series AS (
    SELECT region, year, arg_min(anomaly, src_pos) AS anomaly FROM valid_anomalies GROUP BY ALL
)"""

ANOMALY_DECADE_MEANS = f"""
WITH {_SERIES},
decades AS (
    SELECT region, year // 10 * 10 AS decade, count(*) AS year_count, avg(anomaly) AS mean_anomaly,
        last(year ORDER BY anomaly, year) AS warmest_year
    FROM series GROUP BY ALL
)
SELECT d.*, p.mean_anomaly AS previous_mean
FROM decades d LEFT JOIN decades p ON p.region = d.region AND p.decade = d.decade - 10
"""

FIT_WARMING_TRENDS = f"""
WITH {_SERIES},
lines AS (
    SELECT region, regr_slope(anomaly, year) AS slope, regr_intercept(anomaly, year) AS intercept
    FROM series GROUP BY ALL HAVING count(*) >= 3
)
SELECT region, count(*) AS year_count, max(year) AS last_year, 10 * slope AS slope_per_decade,
    intercept + slope * (max(year) + 1) AS next_anomaly,
    sqrt(avg((anomaly - intercept - slope * year) ** 2)) AS rmse
FROM series JOIN lines USING (region) GROUP BY region, slope, intercept
"""
