"""Risk jobs: decoding against reference SQL, and the streaming jobs' restart rules."""

from __future__ import annotations

import pytest

from starstream.plans import risk, risk_sql as sql
from starstream.streaming.topics import read_captured
from tests.oracle import assert_same

CASES = [
    (risk.risk_scores_job, sql.RISK_SCORES_SQL),
    (risk.customer_change_decode_job, sql.CUSTOMER_CHANGE_DECODE_SQL),
    (risk.customer_birth_years_job, sql.CUSTOMER_BIRTH_YEARS_SQL),
    (risk.risk_join_job, sql.RISK_JOIN_SQL),
    (risk.risk_join_bounded_job, sql.RISK_JOIN_BOUNDED_SQL),
    (risk.risk_topic_counts_job, sql.RISK_TOPIC_COUNTS_SQL),
    (risk.latest_customer_risk_job, sql.LATEST_CUSTOMER_RISK_SQL),
    (risk.risk_by_birth_year_job, sql.RISK_BY_BIRTH_YEAR_SQL),
    (risk.customer_feed_rejects_job, sql.CUSTOMER_FEED_REJECTS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_sql(spark, request, which, job, query):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, query)


def test_join_restart_adds_nothing(spark, tiny, scratch):
    first = risk.risk_join_stream(spark, tiny, scratch).count()
    again = risk.risk_join_stream(spark, tiny, scratch).count()
    assert first == again > 0


def test_streamed_views_answer_sql(spark, tiny, scratch):
    from starstream.streaming.runner import run_append
    risk.offer_views(read_captured(spark, tiny, "score_feed"), read_captured(spark, tiny, "profile_feed"))
    high = spark.sql("SELECT customer, score FROM parsed_scores WHERE score > 5")
    assert high.isStreaming
    run_append(high, scratch + "/high", scratch + "/ck")
    expected = risk.risk_scores_job(spark, tiny).where("score > 5").count()
    assert spark.read.parquet(scratch + "/high").count() == expected > 0


def test_topic_pattern_is_anchored(spark, tiny, scratch):
    from starstream.streaming.runner import run_append
    stream = read_captured(spark, tiny, "transit_topics", pattern=r"transit\.station\..*")
    run_append(stream, scratch + "/out", scratch + "/ck")
    topics = {r[0] for r in spark.read.parquet(scratch + "/out").select("topic").distinct().collect()}
    assert topics == {"transit.station.arrivals", "transit.station.turnstile"}
