"""Reference SQL (DuckDB dialect) stating what the fleet queries return."""

BIKES_IN_USE_SQL = """
WITH trips AS (
  SELECT start_date AS s, end_date AS e FROM (SELECT DISTINCT * FROM trips_legacy)
  UNION ALL SELECT started_at, ended_at FROM (SELECT DISTINCT * FROM rides)),
days AS (SELECT DISTINCT s::DATE AS date FROM trips),
moments AS (
  SELECT date, date::TIMESTAMP AS moment FROM days
  UNION SELECT s::DATE, s FROM trips WHERE e > s),
parts AS (
  SELECT date, greatest(s, date::TIMESTAMP) AS s, least(e, date::TIMESTAMP + INTERVAL 1 DAY) AS e
  FROM days JOIN trips ON e > s AND s < date::TIMESTAMP + INTERVAL 1 DAY AND e > date::TIMESTAMP),
under_way AS (
  SELECT date, moment, (SELECT count(*) FROM parts p WHERE p.date = m.date AND p.s <= moment AND p.e > moment) AS trips FROM moments m),
peaks AS (SELECT date, max(trips) AS peak, arg_min(moment, (-trips, moment)) AS peak_from FROM under_way GROUP BY date)
SELECT date, peak, peak_from,
       coalesce((SELECT sum(epoch_us(e) - epoch_us(s)) / 3.6e9 FROM parts p WHERE p.date = peaks.date), 0) AS hours
FROM peaks
"""

RIDE_DISTANCES_SQL = """
WITH once AS (SELECT DISTINCT ride_id, started_at, member_casual, radians(start_lat) AS a, radians(start_lng) AS b,
                     radians(end_lat) AS c, radians(end_lng) AS d FROM rides),
measured AS (SELECT *, 2 * 6371 * asin(sqrt(least(1, sin((c - a) / 2) ** 2 + cos(a) * cos(c) * sin((d - b) / 2) ** 2))) AS km
             FROM once WHERE a + b + c + d IS NOT NULL UNION ALL SELECT *, NULL FROM once WHERE a + b + c + d IS NULL)
SELECT date_trunc('month', started_at)::DATE AS month, member_casual, count(*) AS rides, count(km) AS measured,
       sum(km) AS total_km, avg(km) AS average_km, max(km) AS longest_km
FROM measured GROUP BY ALL
"""
