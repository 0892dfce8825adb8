"""Reference SQL (DuckDB dialect) for the weekly listening queries."""

WEEKLY_SONG_CHART_SQL = """
WITH counts AS (
  SELECT CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start, song, artist, count(*) AS plays,
         count(DISTINCT nullif(userId, '')) AS listeners
  FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL),
chart AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, listeners DESC, song, artist) AS rank
  FROM counts QUALIFY rank <= 10)
SELECT c.week_start, c.rank, c.song, c.artist, c.plays, c.listeners, p.rank AS previous_rank
FROM chart c LEFT JOIN chart p ON p.week_start + 7 = c.week_start AND p.song = c.song AND p.artist = c.artist
"""

WEEKLY_RETENTION_SQL = """
WITH users AS (
  SELECT DISTINCT CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start, userId
  FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
weeks AS (
  SELECT u.week_start, count(*) AS listeners,
         CASE WHEN u.week_start < (SELECT max(week_start) FROM users) THEN count(n.userId) END AS returned
  FROM users u LEFT JOIN users n ON n.userId = u.userId AND n.week_start = u.week_start + 7 GROUP BY u.week_start)
SELECT *, returned / listeners AS retention FROM weeks
"""

SONGS_HEARD_TOGETHER_SQL = """
WITH heard AS (SELECT DISTINCT userId, sessionId, song, artist FROM listen_log
               WHERE page = 'NextSong' AND userId != '' AND song IS NOT NULL AND artist IS NOT NULL)
SELECT a.song, a.artist, row_number() OVER (PARTITION BY a.song, a.artist ORDER BY count(*) DESC, b.song, b.artist)::INT AS rank,
       b.song AS companion_song, b.artist AS companion_artist, count(*) AS sessions
FROM heard a JOIN heard b ON a.userId = b.userId AND a.sessionId = b.sessionId AND (a.song, a.artist) != (b.song, b.artist)
GROUP BY a.song, a.artist, b.song, b.artist QUALIFY rank <= 5
"""
