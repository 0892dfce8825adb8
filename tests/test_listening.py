"""Weekly listening queries against reference SQL and exact ranks."""

import math

import pytest

from starstream.plans import listening, listening_sql as sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_weekly_queries_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(listening.weekly_song_chart_job(spark, folder), folder, sql.WEEKLY_SONG_CHART_SQL) > 20
    assert_same(listening.songs_heard_together_job(spark, folder), folder, sql.SONGS_HEARD_TOGETHER_SQL)
    assert_same(listening.weekly_retention_job(spark, folder), folder, sql.WEEKLY_RETENTION_SQL)


def test_session_quantiles_are_close_in_rank(spark, small):
    exact = dict(duck(small).sql("""
        SELECT level, list(seconds ORDER BY seconds) FROM (
          SELECT (max(ts) - min(ts)) / 1000 AS seconds, arg_max(level, (ts, itemInSession, level)) AS level
          FROM listen_log WHERE userId <> '' GROUP BY userId, sessionId) GROUP BY level""").fetchall())
    rows = listening.session_length_quantiles_job(spark, small).collect()
    assert {r.level for r in rows} == set(exact)
    for row in rows:
        lengths = exact[row.level]
        assert row.sessions == len(lengths)
        for share, value in ((0.5, row.p50), (0.9, row.p90)):
            rank, slack = math.ceil(share * len(lengths)), max(1, 0.01 * len(lengths))
            ranks = [i for i, x in enumerate(lengths, 1) if x == value]
            assert ranks and ranks[0] - slack <= rank <= ranks[-1] + slack
