"""Reference SQL (DuckDB dialect) stating what the monthly-trip queries return."""

_DUR = "trim(replace(tripduration, ',', ''))"
_BY = "trim(birthyear)"
_OK_DUR = f"regexp_full_match({_DUR}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"
_OK_BY = f"({_BY} = '' OR (regexp_full_match({_BY}, '[+-]?[0-9]+') AND TRY_CAST({_BY} AS INTEGER) IS NOT NULL))"

LOADED = f"""(
  SELECT trip_id, start_time, end_time, bikeid,
         CAST(round(CAST({_DUR} AS DECIMAL(38,10)), 2) AS DECIMAL(16,2)) AS tripduration,
         from_station_id, from_station_name, to_station_id, to_station_name, usertype, gender,
         CASE WHEN {_BY} = '' THEN NULL ELSE TRY_CAST({_BY} AS INTEGER) END AS birthyear, year, month
  FROM trip_months WHERE {_OK_DUR} AND {_OK_BY})"""

MONTHLY_TRIP_FACTS_SQL = f"""
SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       avg(CAST(tripduration AS DOUBLE)) AS average_tripduration
FROM {LOADED} t WHERE year = 2018 AND month <= 12 GROUP BY bikeid
"""

STATION_TRAFFIC_SQL = f"""
WITH d AS (SELECT from_station_id AS id, count(*) AS n FROM {LOADED} t GROUP BY 1),
a AS (SELECT to_station_id AS id, count(*) AS n FROM {LOADED} t GROUP BY 1),
s AS (SELECT DISTINCT from_station_id AS id, from_station_name AS name FROM {LOADED} t)
SELECT s.id AS station_id, s.name AS station_name, d.n AS num_departures, a.n AS num_arrivals
FROM s JOIN d ON s.id = d.id JOIN a ON s.id = a.id
"""

STATION_TRAFFIC_FULL_SQL = f"""
WITH r AS (SELECT from_station_id AS id, from_station_name AS name, 1 AS dep, 0 AS arr FROM {LOADED} t
           UNION ALL SELECT to_station_id, to_station_name, 0, 1 FROM {LOADED} t)
SELECT id AS station_id, min(name) AS station_name, CAST(sum(dep) AS BIGINT) AS num_departures,
       CAST(sum(arr) AS BIGINT) AS num_arrivals
FROM r WHERE id IS NOT NULL GROUP BY id
"""

STATION_DURATION_FACTS_SQL = f"""
SELECT from_station_id, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       avg(CAST(tripduration AS DOUBLE)) AS average_tripduration
FROM {LOADED} t GROUP BY from_station_id
"""

TRIPS_MONTH_LOAD_SQL = f"SELECT * FROM {LOADED} t WHERE year = 2018 AND month = 6"

TRIP_LOAD_REJECTS_SQL = f"""
SELECT trip_id, year, month, 'tripduration' AS column_name, tripduration AS value,
       CASE WHEN {_DUR} = '' THEN 'empty' ELSE 'not_a_number' END AS reason
FROM trip_months WHERE NOT {_OK_DUR}
UNION ALL
SELECT trip_id, year, month, 'birthyear', birthyear, 'not_a_number' FROM trip_months WHERE NOT {_OK_BY}
"""

DOCKS_LOAD_CHECK_SQL = """
SELECT 'stations' AS "table", 'has_rows' AS "check", CAST(count(*) AS VARCHAR) AS observed, '>0' AS expected,
       count(*) > 0 AS passed FROM docks
UNION ALL SELECT 'stations', 'unique_id', CAST(count(DISTINCT id) AS VARCHAR), CAST(count(*) AS VARCHAR),
       count(DISTINCT id) = count(*) FROM docks
UNION ALL SELECT 'stations', 'not_null',
       CAST(count(*) FILTER (WHERE id IS NULL OR name IS NULL OR city IS NULL OR latitude IS NULL
            OR longitude IS NULL OR dpcapacity IS NULL OR online_date IS NULL) AS VARCHAR), '0',
       count(*) FILTER (WHERE id IS NULL OR name IS NULL OR city IS NULL OR latitude IS NULL
            OR longitude IS NULL OR dpcapacity IS NULL OR online_date IS NULL) = 0 FROM docks
"""

TRIP_MONTHS_LATE_ROWS_SQL = """
SELECT year, month, count(*) AS rows,
       count(*) FILTER (WHERE year(start_time) <> year OR month(start_time) <> month) AS late_rows,
       min(start_time) AS earliest_start
FROM trip_months GROUP BY year, month
"""

TRIP_STATION_ORPHANS_SQL = """
SELECT role, station_id, count(*) AS trips FROM (
  SELECT 'from' AS role, from_station_id AS station_id FROM trip_months
  UNION ALL SELECT 'to', to_station_id FROM trip_months)
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM docks)
GROUP BY 1, 2
"""
