"""Reference SQL (DuckDB dialect) stating what the serving and warehouse queries return."""

_MISSING = " OR ".join(
    [f"{c} IS NULL OR {c} = ''" for c in
     ["artist", "auth", "firstName", "gender", "lastName", "level", "location", "method", "page",
      "song", "userId"]]
    + [f"{c} IS NULL" for c in ["itemInSession", "length", "registration", "sessionId", "status", "ts"]])

CLEAN = f"(SELECT * FROM listen_log WHERE NOT ({_MISSING}))"

EVENT_EXPORT_CLEAN_SQL = f"""
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song,
       TRY_CAST(userId AS INTEGER) AS userId
FROM {CLEAN} c
"""

EXPORT_CLEAN_AUDIT_SQL = f"""
SELECT 'read' AS stage, count(*) AS rows, 17 AS columns FROM listen_log
UNION ALL SELECT 'complete', count(*), 17 FROM {CLEAN} c
UNION ALL SELECT 'written', count(*), 11 FROM {CLEAN} c
"""

SONG_AT_SESSION_ITEM_SQL = f"""
SELECT sessionId AS session_id, itemInSession AS item_in_session,
       struct_extract(m, 2) AS artist_name, struct_extract(m, 3) AS song_title,
       struct_extract(m, 4) AS song_length
FROM (SELECT sessionId, itemInSession, max(row(source_file, artist, song, length)) AS m
      FROM {CLEAN} c GROUP BY sessionId, itemInSession)
"""

SESSION_PLAYLIST_SQL = f"""
SELECT TRY_CAST(userId AS INTEGER) AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
       struct_extract(m, 2) AS artist_name, struct_extract(m, 3) AS song_title,
       struct_extract(m, 4) AS first_name, struct_extract(m, 5) AS last_name
FROM (SELECT userId, sessionId, itemInSession,
             max(row(source_file, artist, song, firstName, lastName)) AS m
      FROM {CLEAN} c GROUP BY TRY_CAST(userId AS INTEGER), userId, sessionId, itemInSession)
"""

SONG_LISTENERS_SQL = f"""
SELECT song AS song_title, uid AS user_id,
       struct_extract(m, 2) AS first_name, struct_extract(m, 3) AS last_name
FROM (SELECT song, TRY_CAST(userId AS INTEGER) AS uid, max(row(source_file, firstName, lastName)) AS m
      FROM {CLEAN} c GROUP BY song, TRY_CAST(userId AS INTEGER))
"""

SERVING_LOOKUPS_SQL = f"""
WITH song AS ({SONG_AT_SESSION_ITEM_SQL}), playlist AS ({SESSION_PLAYLIST_SQL}), listeners AS ({SONG_LISTENERS_SQL})
SELECT 1 AS question, item_in_session, artist_name, song_title, song_length, NULL AS user_id, NULL AS first_name, NULL AS last_name
FROM song WHERE session_id = 338 AND item_in_session = 4
UNION ALL
SELECT 2, item_in_session, artist_name, song_title, NULL, user_id, first_name, last_name
FROM playlist WHERE user_id = 26 AND session_id = (SELECT max(session_id) FROM playlist WHERE user_id = 26)
UNION ALL
SELECT 3, NULL, NULL, song_title, NULL, user_id, first_name, last_name FROM listeners WHERE song_title = 'Wild Silver'
"""

SERVING_LOAD_SQL = f"""
SELECT 'session_song' AS table_name, count(DISTINCT (sessionId, itemInSession)) AS rows FROM {CLEAN} c
UNION ALL SELECT 'user_session', count(DISTINCT (TRY_CAST(userId AS INTEGER), sessionId, itemInSession))
  FROM {CLEAN} c
UNION ALL SELECT 'song_user', count(DISTINCT (song, TRY_CAST(userId AS INTEGER))) FROM {CLEAN} c
"""

WAREHOUSE_LOAD_REPORT_SQL = """
SELECT 'staging_events' AS table_name, count(*) AS rows FROM listen_log
UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog
UNION ALL SELECT 'songplays', count(*) FROM listen_log l JOIN song_catalog c
  ON c.title = l.song AND c.artist_name = l.artist WHERE l.page = 'NextSong'
UNION ALL SELECT 'users', count(*) FROM (
  SELECT DISTINCT userId, firstName, lastName, gender, level FROM listen_log WHERE userId <> '')
UNION ALL SELECT 'songs', count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
UNION ALL SELECT 'artists', count(*) FROM (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
UNION ALL SELECT 'time', count(*) FROM (SELECT DISTINCT ts FROM listen_log WHERE page = 'NextSong')
"""

CHECKED_STAR_SQL = """
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(epoch_ms((p.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S'))
         AS playid,
       epoch_ms((p.ts // 1000) * 1000) AS start_time, p.userId AS userid, p.level,
       c.song_id AS songid, c.artist_id AS artistid, p.sessionId AS sessionid, p.location,
       p.userAgent AS user_agent
FROM (SELECT * FROM listen_log WHERE page = 'NextSong') p
LEFT JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""

WAREHOUSE_PLAYS_SQL = """
SELECT epoch_ms(p.ts) AS start_time, p.userId AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM (SELECT * FROM listen_log WHERE page = 'NextSong') p
JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
"""

PLAYS_TO_DATABASE_SQL = """
WITH c AS (
  SELECT title, artist_name, duration, min(row(song_id, artist_id)) AS m
  FROM song_catalog GROUP BY title, artist_name, duration)
SELECT epoch_ms(p.ts) AS start_time, p.userId AS user_id, p.level,
       struct_extract(c.m, 1) AS song_id, struct_extract(c.m, 2) AS artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM (SELECT * FROM listen_log WHERE page = 'NextSong') p LEFT JOIN c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""
