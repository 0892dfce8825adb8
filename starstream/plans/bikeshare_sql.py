"""Reference SQL (DuckDB dialect) stating what the bikeshare queries return."""

UNIFIED = """(
  SELECT * FROM (
    SELECT NULL AS ride_id, NULL AS rideable_type, start_date AS started_at, end_date AS ended_at,
           start_station_number AS start_station_id, end_station_number AS end_station_id,
           member_type AS member_casual
    FROM trips_legacy
    UNION ALL
    SELECT ride_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, member_casual
    FROM rides)
  WHERE start_station_id IS NOT NULL AND start_station_id <> '00000'
    AND end_station_id IS NOT NULL AND end_station_id <> '00000')"""

PAIRS = """(
  SELECT start_station_number AS station_id, start_station AS station_name, start_date AS used_at
    FROM trips_legacy
  UNION ALL SELECT end_station_number, end_station, end_date FROM trips_legacy
  UNION ALL SELECT start_station_id, start_station_name, started_at FROM rides
  UNION ALL SELECT end_station_id, end_station_name, ended_at FROM rides)"""

STATIONS_DIM_SQL = f"""
SELECT station_id, min(station_name) AS station_name FROM {PAIRS} p
WHERE station_id IS NOT NULL AND station_id <> '00000' GROUP BY station_id
"""

TRIPS_FACT_SQL = f"""
SELECT ride_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, member_casual,
       CAST(started_at AS DATE) AS start_date
FROM {UNIFIED} u
"""

COVID = """(
  SELECT d, struct_extract(m, 1) AS death, struct_extract(m, 2) AS deathIncrease,
         struct_extract(m, 3) AS hospitalizedCurrently, struct_extract(m, 4) AS positive,
         struct_extract(m, 5) AS positiveIncrease, struct_extract(m, 6) AS recovered
  FROM (SELECT TRY_STRPTIME(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS d,
               min(row(coalesce(death, 0), coalesce(deathIncrease, 0), coalesce(hospitalizedCurrently, 0),
                       coalesce(positive, 0), coalesce(positiveIncrease, 0), coalesce(recovered, 0))) AS m
        FROM covid_daily WHERE state = 'DC' GROUP BY 1)
  WHERE d IS NOT NULL)"""

COVID_DIM_SQL = f"""
SELECT d AS date, death, deathIncrease, hospitalizedCurrently, positive, positiveIncrease, recovered
FROM {COVID} c
"""


def _flag(c: str) -> str:
    t = f"lower(trim({c}))"
    return (f"CASE WHEN {c} IS NULL THEN false WHEN {t} IN ('1','t','true','y','yes') THEN true "
            f"WHEN {t} IN ('0','f','false','n','no') THEN false END AS {c}")


FLAGS = ["WT01", "WT02", "WT03", "WT04", "WT05", "WT06", "WT08", "WT11"]

WEATHER = f"""(
  SELECT DATE, AWND, TAVG, TMAX, TMIN, {", ".join(_flag(c) for c in FLAGS)}
  FROM weather_daily
  WHERE STATION = 'ZZW00000000' AND AWND IS NOT NULL AND TAVG IS NOT NULL AND TMAX IS NOT NULL
    AND TMIN IS NOT NULL)"""

WEATHER_DIM_SQL = f"SELECT * FROM {WEATHER} w"

POPULAR_STATIONS_SQL = f"""
WITH c AS (SELECT start_station_id AS station_id, count(*) AS trips FROM {UNIFIED} u GROUP BY 1),
s AS ({STATIONS_DIM_SQL})
SELECT CAST(row_number() OVER (ORDER BY trips DESC, station_id) AS INTEGER) AS rank,
       c.station_id, s.station_name, c.trips
FROM c LEFT JOIN s USING (station_id)
ORDER BY trips DESC, station_id LIMIT 10
"""

POPULAR_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
       start_station_id, end_station_id, count(*) AS trips
FROM {UNIFIED} u GROUP BY 2, 3
ORDER BY trips DESC, start_station_id, end_station_id LIMIT 10
"""

RIDES_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(started_at) + 1 AS INTEGER) AS weekday, lower(member_casual) AS member_casual,
       count(*) AS trips
FROM {UNIFIED} u GROUP BY 1, 2
"""

DAILY = f"(SELECT CAST(started_at AS DATE) AS d, count(*) AS trips FROM {UNIFIED} u GROUP BY 1)"

RIDES_VS_WEATHER_SQL = f"""
SELECT w.DATE AS date, coalesce(t.trips, 0) AS trips, avg(TAVG) AS tavg, avg(TMAX) AS tmax,
       avg(TMIN) AS tmin, avg(AWND) AS awnd,
       coalesce(bool_or(coalesce(WT01 OR WT02 OR WT03, false)), false) AS wet
FROM {WEATHER} w LEFT JOIN {DAILY} t ON t.d = w.DATE
GROUP BY w.DATE, t.trips
"""

RIDES_VS_COVID_SQL = f"""
SELECT c.d AS date, coalesce(t.trips, 0) AS trips, c.positiveIncrease, c.deathIncrease,
       c.hospitalizedCurrently
FROM {COVID} c LEFT JOIN {DAILY} t ON t.d = c.d
"""

RIDE_FACTOR_CORRELATIONS_SQL = f"""
WITH days AS (
  UNPIVOT (SELECT date, trips, tavg, tmax, tmin, awnd, wet::INT::DOUBLE AS wet FROM ({RIDES_VS_WEATHER_SQL}))
  ON tavg, tmax, tmin, awnd, wet INTO NAME factor VALUE x
  UNION ALL BY NAME
  UNPIVOT (SELECT date, trips, positiveIncrease::DOUBLE AS positiveIncrease, deathIncrease::DOUBLE AS deathIncrease,
                  hospitalizedCurrently::DOUBLE AS hospitalizedCurrently FROM ({RIDES_VS_COVID_SQL}))
  ON positiveIncrease, deathIncrease, hospitalizedCurrently INTO NAME factor VALUE x),
inside AS (
  SELECT * FROM days WHERE date BETWEEN (SELECT min(d) FROM {DAILY} a) AND (SELECT max(d) FROM {DAILY} b))
SELECT f.factor, count(x) AS days,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT trips) > 1 THEN corr(trips, x) END AS correlation
FROM (SELECT unnest(['tavg', 'tmax', 'tmin', 'awnd', 'wet', 'positiveIncrease', 'deathIncrease',
                     'hospitalizedCurrently']) AS factor) f
LEFT JOIN inside i ON i.factor = f.factor GROUP BY f.factor
"""

RIDES_UNIQUE_CHECK_SQL = """
SELECT 'rides' AS "table", 'unique_ride_id' AS "check", CAST(count(DISTINCT ride_id) AS VARCHAR) AS observed,
       CAST(count(*) AS VARCHAR) AS expected, count(DISTINCT ride_id) = count(*) AS passed
FROM rides
"""

RIDES_CONSTRAINTS_CHECK_SQL = """
SELECT column_name, rule, violations, violations = 0 AS passed FROM (
  SELECT 'ride_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ride_id IS NULL) AS violations
    FROM rides
  UNION ALL SELECT 'started_at', 'not_null', count(*) FILTER (WHERE started_at IS NULL) FROM rides
  UNION ALL SELECT 'ended_at', 'not_null', count(*) FILTER (WHERE ended_at IS NULL) FROM rides
  UNION ALL SELECT 'start_station_id', 'not_null', count(*) FILTER (WHERE start_station_id IS NULL) FROM rides
  UNION ALL SELECT 'end_station_id', 'not_null', count(*) FILTER (WHERE end_station_id IS NULL) FROM rides
  UNION ALL SELECT 'member_casual', 'not_null', count(*) FILTER (WHERE member_casual IS NULL) FROM rides
  UNION ALL SELECT 'ride_id', 'max_length', count(*) FILTER (WHERE length(ride_id) > 32) FROM rides
  UNION ALL SELECT 'rideable_type', 'max_length', count(*) FILTER (WHERE length(rideable_type) > 256) FROM rides
  UNION ALL SELECT 'member_casual', 'max_length', count(*) FILTER (WHERE length(member_casual) > 256) FROM rides)
"""

DISTINCT_VALUES_WITH_NULL_SQL = """
SELECT 'rideable_type' AS column_name, count(DISTINCT rideable_type) + max(CASE WHEN rideable_type IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM rides
UNION ALL SELECT 'member_casual', count(DISTINCT member_casual) + max(CASE WHEN member_casual IS NULL THEN 1 ELSE 0 END) FROM rides
UNION ALL SELECT 'start_station_id', count(DISTINCT start_station_id) + max(CASE WHEN start_station_id IS NULL THEN 1 ELSE 0 END) FROM rides
UNION ALL SELECT 'end_station_id', count(DISTINCT end_station_id) + max(CASE WHEN end_station_id IS NULL THEN 1 ELSE 0 END) FROM rides
"""

STATION_RENAMES_SQL = f"""
WITH p AS (SELECT * FROM {PAIRS} x WHERE station_id IS NOT NULL AND station_id <> '00000'
           AND station_name IS NOT NULL),
n AS (SELECT station_id FROM p GROUP BY 1 HAVING count(DISTINCT station_name) >= 2)
SELECT station_id, station_name, min(used_at) AS first_used, max(used_at) AS last_used, count(*) AS trips
FROM p WHERE station_id IN (SELECT station_id FROM n) GROUP BY 1, 2
"""

RAW_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) > 0 AS passed FROM {t}"
    for t in ["song_catalog", "listen_log", "trips_legacy", "rides", "weather_daily", "trip_months",
              "profile_feed", "score_feed", "transit_topics"])

BIKESHARE_LAKE_SQL = f"""
SELECT 'station_data' AS table_name, count(*) AS rows FROM ({STATIONS_DIM_SQL})
UNION ALL SELECT 'trip_data', count(*) FROM {UNIFIED} u
UNION ALL SELECT 'covid_data', count(*) FROM {COVID} c
UNION ALL SELECT 'weather_data', count(*) FROM {WEATHER} w
"""

PUBLISH_TRIP_STAR_SQL = f"""
SELECT 'stations' AS "table", 'has_rows' AS "check", CAST(count(*) AS VARCHAR) AS observed, '>0' AS expected,
       count(*) > 0 AS passed FROM ({STATIONS_DIM_SQL})
UNION ALL SELECT 'trips', 'has_rows', CAST(count(*) AS VARCHAR), '>0', count(*) > 0 FROM {UNIFIED} u
UNION ALL SELECT 'covid', 'has_rows', CAST(count(*) AS VARCHAR), '>0', count(*) > 0 FROM {COVID} c
UNION ALL SELECT 'weather', 'has_rows', CAST(count(*) AS VARCHAR), '>0', count(*) > 0 FROM {WEATHER} w
UNION ALL SELECT 'trips', 'min_start_date', strftime(min(CAST(started_at AS DATE)), '%Y-%m-%d'), '2019-01-01',
       strftime(min(CAST(started_at AS DATE)), '%Y-%m-%d') = '2019-01-01' FROM {UNIFIED} u
UNION ALL SELECT 'trips', 'max_start_date', strftime(max(CAST(started_at AS DATE)), '%Y-%m-%d'), '2020-12-31',
       strftime(max(CAST(started_at AS DATE)), '%Y-%m-%d') = '2020-12-31' FROM {UNIFIED} u
"""

STATION_DAILY_BALANCE_SQL = f"""
SELECT station_id, d AS date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM (SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS d, 1 AS dep, 0 AS arr FROM {UNIFIED} u
      UNION ALL
      SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM {UNIFIED} u)
GROUP BY 1, 2
"""
