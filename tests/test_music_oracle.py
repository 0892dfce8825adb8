"""Music queries against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from starstream.plans import music, music_sql as sql
from tests.oracle import assert_same

CASES = [
    (music.songs_dim_job, sql.SONGS_DIM_SQL),
    (music.artists_dim_job, sql.ARTISTS_DIM_SQL),
    (music.users_dim_distinct_job, sql.USERS_DIM_DISTINCT_SQL),
    (music.users_dim_current_job, sql.USERS_DIM_CURRENT_SQL),
    (music.time_dim_job, sql.TIME_DIM_SQL),
    (music.song_plays_by_level_job, sql.SONG_PLAYS_BY_LEVEL_SQL),
    (music.plays_by_title_job, sql.PLAYS_BY_TITLE_SQL),
    (music.plays_by_title_artist_job, sql.PLAYS_BY_TITLE_ARTIST_SQL),
    (music.plays_left_enriched_job, sql.PLAYS_LEFT_ENRICHED_SQL),
    (music.plays_lookup_first_job, sql.PLAYS_LOOKUP_FIRST_SQL),
    (music.play_key_collisions_job, sql.PLAY_KEY_COLLISIONS_SQL),
    (music.songs_insert_ignore_job, sql.SONGS_INSERT_IGNORE_SQL),
    (music.user_level_history_job, sql.USER_LEVEL_HISTORY_SQL),
    (music.session_summary_job, sql.SESSION_SUMMARY_SQL),
    (music.recent_plays_top_job, sql.RECENT_PLAYS_TOP_SQL),
    (music.stage_log_events_job, sql.STAGE_LOG_EVENTS_SQL),
    (music.catalog_load_rejects_job, sql.CATALOG_LOAD_REJECTS_SQL),
    (music.artist_coords_truncated_job, sql.ARTIST_COORDS_TRUNCATED_SQL),
    (music.title_lowercase_job, sql.TITLE_LOWERCASE_SQL),
    (music.source_file_inventory_job, sql.SOURCE_FILE_INVENTORY_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_sql(spark, request, which, job, query):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, query)


def test_lake_star_matches_sql(spark, tiny):
    fact = music.lake_star_job(spark, tiny)
    assert fact.columns == music.LAKE_PLAYS_COLUMNS
    assert fact.select("songplay_id").distinct().count() == fact.count()
    assert_same(fact, tiny, sql.LAKE_PLAYS_SQL)


def test_busy_titles_keep_all_matches(spark, tiny):
    log, songs = music.activity(spark, tiny), music.catalog(spark, tiny)
    assert music.busy_titles(music.plays(log), music.songs_dim(songs).withColumnRenamed("title", "song"), 2).count() > 1
    shared = music.lake_plays(log, songs, matches_per_task=2)
    assert shared.select("songplay_id").distinct().count() == shared.count()
    assert_same(shared.select(*music.LAKE_PLAYS_COLUMNS), tiny, sql.LAKE_PLAYS_SQL)
