"""Reference SQL (DuckDB dialect) stating what the transit queries return."""

REGISTERED = """(
  SELECT line, station_id, struct_extract(m, 2) AS station_name, struct_extract(m, 3) AS "order"
  FROM (SELECT line, station_id, min(row(stop_id, station_name, "order")) AS m FROM (
          SELECT 'red' AS line, * FROM stops WHERE red
          UNION ALL SELECT 'blue', * FROM stops WHERE blue
          UNION ALL SELECT 'green', * FROM stops WHERE green)
        GROUP BY line, station_id))"""

REGISTERED_STATIONS_SQL = f"SELECT * FROM {REGISTERED} r"

STATION_TABLE_SQL = """
SELECT station_id, struct_extract(m, 2) AS station_name, struct_extract(m, 3) AS "order",
       CASE WHEN struct_extract(m, 4) THEN 'red' WHEN struct_extract(m, 5) THEN 'blue'
            WHEN struct_extract(m, 6) THEN 'green' END AS line
FROM (SELECT station_id, max(row(stop_id, station_name, "order", red, blue, green)) AS m
      FROM stops GROUP BY station_id)
"""

LINE_ROUTE_NEIGHBOURS_SQL = """
WITH s AS (SELECT line, station_id, min("order") AS o FROM (
             SELECT 'red' AS line, * FROM stops WHERE red
             UNION ALL SELECT 'blue', * FROM stops WHERE blue
             UNION ALL SELECT 'green', * FROM stops WHERE green) GROUP BY 1, 2)
SELECT line, station_id,
       CAST(row_number() OVER (PARTITION BY line ORDER BY o, station_id) AS INTEGER) AS position,
       lag(station_id) OVER (PARTITION BY line ORDER BY o, station_id) AS prev_station_id,
       lead(station_id) OVER (PARTITION BY line ORDER BY o, station_id) AS next_station_id
FROM s
"""

COUNTS = """(
  SELECT json_extract_string(value, '$.line') AS line,
         TRY_CAST(json_extract(value, '$.station_id') AS BIGINT) AS station_id, count(*) AS count
  FROM transit_topics WHERE topic = 'transit.station.turnstile' GROUP BY 1, 2)"""

TURNSTILE_RUNNING_COUNT_SQL = f"SELECT * FROM {COUNTS} c"

STATION_ENTRIES_SQL = f"""
SELECT r.line, r.station_id, coalesce(c.count, 0) AS entries
FROM {REGISTERED} r LEFT JOIN {COUNTS} c ON c.line = r.line AND c.station_id = r.station_id
"""

WEATHER = """(
  SELECT coalesce(max(struct_extract(m, 4)) , -1.0)::FLOAT AS temperature,
         coalesce(max(struct_extract(m, 5)), 'unknown') AS status
  FROM (SELECT max(row("key", "partition", "offset",
                       TRY_CAST(json_extract(value, '$.temperature') AS FLOAT),
                       json_extract_string(value, '$.status'))) AS m
        FROM transit_topics WHERE topic = 'transit.weather'))"""

LATEST_WEATHER_SQL = f"SELECT * FROM {WEATHER} w"

ACTIONS = f"""(
  WITH a AS (
    SELECT "key", "partition", "offset",
           json_extract_string(value, '$.line') AS line,
           TRY_CAST(json_extract(value, '$.station_id') AS BIGINT) AS station_id,
           json_extract_string(value, '$.train_id') AS train_id,
           json_extract_string(value, '$.train_status') AS train_status,
           json_extract_string(value, '$.direction') AS direction,
           TRY_CAST(json_extract(value, '$.prev_station_id') AS BIGINT) AS prev_station_id,
           json_extract_string(value, '$.prev_direction') AS prev_direction
    FROM transit_topics WHERE topic = 'transit.station.arrivals')
  SELECT x.* FROM (
    SELECT "key", "partition", "offset", 0 AS step, line, prev_station_id AS station_id,
           CASE WHEN prev_direction = 'a' THEN 'a' ELSE 'b' END AS direction,
           NULL::VARCHAR AS train_id, NULL::VARCHAR AS train_status FROM a
    WHERE line IN ('red', 'blue', 'green') AND prev_station_id IS NOT NULL
    UNION ALL
    SELECT "key", "partition", "offset", 1, line, station_id,
           CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END, train_id, train_status FROM a
    WHERE line IN ('red', 'blue', 'green') AND station_id IS NOT NULL) x
  JOIN {REGISTERED} r ON r.line = x.line AND r.station_id = x.station_id)"""

POSITIONS = f"""(
  SELECT line, station_id, direction, struct_extract(m, 5) AS train_id, struct_extract(m, 6) AS train_status
  FROM (SELECT line, station_id, direction,
               max(row("key", "partition", "offset", step, train_id, train_status)) AS m
        FROM {ACTIONS} x GROUP BY 1, 2, 3)
  WHERE struct_extract(m, 4) = 1)"""

TRAIN_POSITIONS_SQL = f"SELECT * FROM {POSITIONS} p"

TRANSIT_STATUS_BOARD_SQL = f"""
SELECT r.line, r.station_id, r.station_name, r."order",
       coalesce(pa.train_id, '---') AS train_a, coalesce(pb.train_id, '---') AS train_b,
       coalesce(c.count, 0) AS entries, CAST(trunc(w.temperature) AS INTEGER) AS temperature,
       w.status AS weather_status
FROM {REGISTERED} r
LEFT JOIN {POSITIONS} pa ON pa.line = r.line AND pa.station_id = r.station_id AND pa.direction = 'a'
LEFT JOIN {POSITIONS} pb ON pb.line = r.line AND pb.station_id = r.station_id AND pb.direction = 'b'
LEFT JOIN {COUNTS} c ON c.line = r.line AND c.station_id = r.station_id
CROSS JOIN {WEATHER} w
"""

STOPS_SNAPSHOT_INCREMENTAL_SQL = "SELECT * FROM stops WHERE stop_id > 30100"

READ_TOPICS_BY_PATTERN_SQL = """
SELECT topic, "partition", "offset", "key", value, "timestamp" FROM transit_topics
WHERE regexp_full_match(topic, 'transit\\.station\\..*')
"""

RIDERSHIP_WATCH_SQL = """
WITH entries AS (
  SELECT epoch_ms("key")::DATE AS date, hour(epoch_ms("key")) AS hour,
         TRY_CAST(json_extract(value, '$.station_id') AS BIGINT) AS station_id, count(*) AS entries
  FROM transit_topics WHERE topic = 'transit.station.turnstile' AND "key" IS NOT NULL GROUP BY ALL),
expected AS (
  SELECT d.date, c.hour, s.station_id, s.station_name,
         round_even(CASE isodow(d.date) WHEN 6 THEN avg_saturday_rides WHEN 7 THEN avg_sunday_rides
                    ELSE avg_weekday_rides END, 0) * c.ridership_ratio AS expected
  FROM (SELECT DISTINCT date FROM entries) d, ridership_curve c, station_ridership s WHERE c.hour BETWEEN 0 AND 23)
SELECT x.date, x.hour, x.station_id, x.station_name, coalesce(e.entries, 0) AS entries, x.expected,
       coalesce(e.entries, 0) / nullif(x.expected, 0) AS ratio
FROM expected x LEFT JOIN entries e ON e.date = x.date AND e.hour = x.hour AND e.station_id = x.station_id
"""

PLATFORM_HEADWAYS_SQL = """
WITH a AS (
  SELECT json_extract_string(value, '$.line') AS line,
         TRY_CAST(json_extract(value, '$.station_id') AS BIGINT) AS station_id,
         CASE WHEN json_extract_string(value, '$.direction') = 'a' THEN 'a' ELSE 'b' END AS direction,
         json_extract_string(value, '$.train_status') AS status, "key" AS ms
  FROM transit_topics WHERE topic = 'transit.station.arrivals'),
w AS (
  SELECT *, lag(ms) OVER (PARTITION BY line, station_id, direction ORDER BY ms) AS before
  FROM a WHERE line IN ('red', 'blue', 'green') AND station_id IS NOT NULL)
SELECT line, station_id, direction, count(*) AS arrivals, count(*) FILTER (WHERE status = 'on_time') AS on_time,
       max(ms - before) / 1000 AS longest_gap,
       make_timestamptz(arg_max(before, row(ms - before, -before)) * 1000) AS gap_start
FROM w GROUP BY line, station_id, direction
"""

TRAIN_TRAVEL_TIMES_SQL = """
WITH arrivals AS (
  SELECT key, partition, "offset", value->>'train_id' AS train_id, lower(value->>'line') AS line, (value->>'station_id')::BIGINT AS station_id
  FROM transit_topics WHERE topic = 'transit.station.arrivals' AND json_valid(value)),
usable AS (SELECT * FROM arrivals WHERE line IN ('red', 'blue', 'green') AND train_id IS NOT NULL AND station_id IS NOT NULL),
placed AS (SELECT *, lag(station_id) OVER (PARTITION BY train_id ORDER BY key, partition, "offset") AS from_station_id FROM usable),
timed AS (SELECT *, lag(key) OVER (PARTITION BY train_id ORDER BY key, partition, "offset") AS before
          FROM placed WHERE from_station_id IS DISTINCT FROM station_id)
SELECT line, from_station_id, station_id AS to_station_id, count(*) AS trips, min(key - before) / 1000 AS shortest,
       avg(key - before) / 1000 AS average, max(key - before) / 1000 AS longest,
       to_timestamp(arg_min(key, (before - key, key)) / 1000) AS longest_at
FROM timed WHERE before IS NOT NULL GROUP BY ALL
"""
