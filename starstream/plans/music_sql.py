"""Reference SQL (DuckDB dialect) stating what the music queries return.

Each constant runs over views named after the raw tables and is compared with
the Spark job of the same name in the tests.
"""

PLAYS = "(SELECT * FROM listen_log WHERE page = 'NextSong')"

SONGS_DIM_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM song_catalog WHERE song_id IS NOT NULL
"""

ARTISTS_DIM_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

USERS_DIM_DISTINCT_SQL = f"""
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM {PLAYS} p WHERE userId <> ''
"""

USERS_DIM_CURRENT_SQL = f"""
SELECT userId AS user_id,
       first(firstName ORDER BY ts, sessionId, itemInSession, firstName NULLS LAST) AS first_name,
       first(lastName ORDER BY ts, sessionId, itemInSession, lastName NULLS LAST) AS last_name,
       first(gender ORDER BY ts, sessionId, itemInSession, gender NULLS LAST) AS gender,
       first(level ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level NULLS LAST) AS level
FROM {PLAYS} p WHERE userId <> ''
GROUP BY userId
"""

TIME_DIM_SQL = f"""
SELECT epoch_ms(ts) AS start_time,
       CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
       CAST(day(epoch_ms(ts)) AS INTEGER) AS day,
       CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS week,
       CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       CAST(year(epoch_ms(ts)) AS INTEGER) AS year,
       CAST(dayofweek(epoch_ms(ts)) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT ts FROM {PLAYS} p)
"""

SONG_PLAYS_BY_LEVEL_SQL = f"""
WITH s AS (SELECT DISTINCT song_id, title, artist_name FROM song_catalog)
SELECT s.song_id, min(s.title) AS title, min(s.artist_name) AS artist_name, p.level,
       count(*) AS plays
FROM {PLAYS} p JOIN s ON p.song = s.title AND p.artist = s.artist_name
GROUP BY s.song_id, p.level
"""

PLAYS_BY_TITLE_SQL = f"""
WITH s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
           WHERE song_id IS NOT NULL)
SELECT p.ts, p.sessionId AS session_id, p.itemInSession AS item_in_session, p.userId AS user_id,
       p.song, s.song_id, s.artist_id
FROM {PLAYS} p JOIN s ON p.song = s.title
"""

PLAYS_BY_TITLE_ARTIST_SQL = f"""
SELECT p.ts, p.sessionId AS session_id, p.itemInSession AS item_in_session, p.userId AS user_id,
       p.song, c.song_id, c.artist_id
FROM {PLAYS} p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
"""

PLAYS_LEFT_ENRICHED_SQL = f"""
WITH s AS (SELECT DISTINCT song_id, artist_id, title, artist_name, duration FROM song_catalog)
SELECT p.ts, p.sessionId AS session_id, p.itemInSession AS item_in_session, p.userId AS user_id,
       p.song, p.artist, p.length, s.song_id, s.artist_id
FROM {PLAYS} p LEFT JOIN s
  ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
"""

PLAYS_LOOKUP_FIRST_SQL = f"""
WITH c AS (
  SELECT title, artist_name, duration, min(row(song_id, artist_id)) AS m
  FROM song_catalog GROUP BY title, artist_name, duration)
SELECT p.ts, p.sessionId AS session_id, p.itemInSession AS item_in_session, p.userId AS user_id,
       p.level, p.song, struct_extract(c.m, 1) AS song_id, struct_extract(c.m, 2) AS artist_id
FROM {PLAYS} p LEFT JOIN c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""

PLAY_KEY_COLLISIONS_SQL = f"""
SELECT md5(CAST(sessionId AS VARCHAR) || strftime(epoch_ms((ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S'))
         AS playid,
       min(sessionId) AS session_id, min(epoch_ms((ts // 1000) * 1000)) AS start_time,
       count(*) AS plays
FROM {PLAYS} p
GROUP BY 1 HAVING count(*) >= 2
"""

SONGS_INSERT_IGNORE_SQL = """
SELECT song_id,
       struct_extract(m, 2) AS title, struct_extract(m, 3) AS artist_id,
       struct_extract(m, 4) AS year, struct_extract(m, 5) AS duration,
       struct_extract(m, 1) AS source_file
FROM (SELECT song_id, min(row(source_file, title, artist_id, year, duration)) AS m
      FROM song_catalog WHERE song_id IS NOT NULL GROUP BY song_id)
"""

USER_LEVEL_HISTORY_SQL = """
WITH e AS (
  SELECT userId, ts, sessionId, itemInSession, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev
  FROM (SELECT DISTINCT * FROM listen_log WHERE userId <> '')),
c AS (SELECT * FROM e WHERE prev IS NULL OR prev <> level)
SELECT userId AS user_id, level, epoch_ms(ts) AS changed_at,
       epoch_ms(lead(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level)) AS until
FROM c
"""

SESSION_SUMMARY_SQL = """
SELECT userId AS user_id, sessionId AS session_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                           THEN row(song, artist) END) AS songs,
       count(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_plays,
       epoch_ms(min(ts)) AS first_ts, epoch_ms(max(ts)) AS last_ts
FROM (SELECT DISTINCT * FROM listen_log WHERE userId <> '')
GROUP BY userId, sessionId
"""

RECENT_PLAYS_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ts DESC, sessionId DESC, itemInSession DESC, userId) AS INTEGER)
         AS rank,
       ts, userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, song, artist
FROM (SELECT DISTINCT * FROM {PLAYS} p)
ORDER BY ts DESC, sessionId DESC, itemInSession DESC, userId
LIMIT 5
"""

STAGE_LOG_EVENTS_SQL = """
SELECT artist, auth, firstName AS first_name, gender, itemInSession AS item_in_session,
       lastName AS last_name, length, level, location, method, page, registration,
       sessionId AS session_id, song, status, epoch_ms(ts) AS ts, userAgent AS user_agent,
       userId AS user_id
FROM listen_log
"""

CATALOG_LOAD_REJECTS_SQL = """
SELECT source_file, song_id, 'song_id' AS column_name, NULL AS value, 'missing' AS reason
  FROM song_catalog WHERE song_id IS NULL
UNION ALL SELECT source_file, song_id, 'artist_id', NULL, 'missing' FROM song_catalog WHERE artist_id IS NULL
UNION ALL SELECT source_file, song_id, 'title', NULL, 'missing' FROM song_catalog WHERE title IS NULL
UNION ALL SELECT source_file, song_id, 'artist_name', NULL, 'missing' FROM song_catalog WHERE artist_name IS NULL
UNION ALL SELECT source_file, song_id, 'source_file', NULL, 'missing' FROM song_catalog WHERE source_file IS NULL
UNION ALL SELECT source_file, song_id, 'artist_name', artist_name, 'too_long' FROM song_catalog
  WHERE length(artist_name) > 256
UNION ALL SELECT source_file, song_id, 'title', title, 'too_long' FROM song_catalog WHERE length(title) > 256
UNION ALL SELECT source_file, song_id, 'artist_location', artist_location, 'too_long' FROM song_catalog
  WHERE length(artist_location) > 256
UNION ALL SELECT source_file, song_id, 'year', CAST(year AS VARCHAR), 'out_of_range' FROM song_catalog
  WHERE year NOT BETWEEN 0 AND 9999
"""

ARTIST_COORDS_TRUNCATED_SQL = """
SELECT artist_id, CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM (SELECT DISTINCT artist_id, artist_latitude, artist_longitude FROM song_catalog)
"""

TITLE_LOWERCASE_SQL = "SELECT song_id, title, lower(title) AS title_lower FROM song_catalog"

SOURCE_FILE_INVENTORY_SQL = """
WITH f AS (
  SELECT source_file, sum(n) AS rows FROM (
    SELECT source_file, count(*) AS n FROM song_catalog GROUP BY 1
    UNION ALL SELECT source_file, count(*) FROM listen_log GROUP BY 1) GROUP BY 1)
SELECT split_part(source_file, '/', 1) AS folder, count(*) AS files, min(source_file) AS first_file,
       max(source_file) AS last_file, sum(rows) AS rows
FROM f GROUP BY 1
"""

LAKE_PLAYS_SQL = f"""
WITH s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
           WHERE song_id IS NOT NULL)
SELECT epoch_ms(p.ts) AS start_time, p.userId AS user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM {PLAYS} p JOIN s ON p.song = s.title
"""
