"""Streams fed one file per micro-batch give the same final state as one batch."""

from __future__ import annotations

import json
import os
import shutil

import pytest

from starstream.plans import risk, risk_sql
from starstream.streaming import runner
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def split_tables(spark, tiny, tmp_path_factory):
    """The topic tables of ``tiny`` rewritten as folders of four files each, in
    offset order, plus the stop list as it is."""
    out = str(tmp_path_factory.mktemp("split"))
    for name in ["profile_feed", "score_feed", "transit_topics"]:
        df = spark.read.parquet(os.path.join(tiny, f"{name}.parquet"))
        df.repartitionByRange(4, "offset").write.parquet(os.path.join(out, f"{name}.parquet"))
    spark.read.parquet(os.path.join(tiny, "stops.parquet")).write.parquet(os.path.join(out, "stops.parquet"))
    return out


def test_risk_join_over_many_batches(spark, tiny, split_tables, scratch):
    got = risk.risk_join_stream(spark, split_tables, scratch, max_files_per_trigger=1)
    assert_same(got, tiny, risk_sql.RISK_JOIN_SQL)
    batches = spark.read.parquet(scratch + "/rows").select("batch_id").distinct().count()
    assert batches >= 2


def test_latest_customer_risk_over_many_batches(spark, tiny, split_tables, scratch):
    got = risk.latest_customer_risk_stream(spark, split_tables, scratch, max_files_per_trigger=1)
    assert_same(got, tiny, risk_sql.LATEST_CUSTOMER_RISK_SQL)


def test_captures_in_any_order_and_number_of_calls(spark, tiny, scratch):
    """Late, added, changed and removed files give the rows of one run over what is there."""
    def put(frame, name: str, mode: str = "append") -> None:
        frame.coalesce(1).write.mode(mode).parquet(f"{scratch}/{name}.parquet")

    feeds = {name: spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("profile_feed", "score_feed")}
    middle = feeds["score_feed"].selectExpr("percentile(unix_seconds(timestamp), 0.5)").first()[0]
    newer = f"unix_seconds(timestamp) >= {middle}"
    for condition in (newer, f"not {newer}"):
        for name, feed in feeds.items():
            put(feed.where(condition), name)
        bounded = risk.risk_join_bounded_job(spark, scratch)
        everything = risk.risk_join_job(spark, scratch)
    assert assert_same(bounded, tiny, risk_sql.RISK_JOIN_BOUNDED_SQL) > 0
    assert_same(everything, tiny, risk_sql.RISK_JOIN_SQL)

    part = sorted(f for f in os.listdir(f"{scratch}/score_feed.parquet") if f.endswith(".parquet"))[0]
    os.remove(f"{scratch}/score_feed.parquet/{part}")
    left = spark.read.parquet(f"{scratch}/score_feed.parquet").count()
    counts = {r.topic: r.messages for r in risk.risk_topic_counts_job(spark, scratch).collect()}
    assert left in counts.values() and 0 < left < feeds["score_feed"].count()
    joined = risk.join_scores(risk.customer_scores(spark.read.parquet(f"{scratch}/score_feed.parquet")),
                              risk.registrations(feeds["profile_feed"]))
    assert risk.risk_join_job(spark, scratch).count() == joined.count()


def test_changelog_is_summed_up(spark, scratch):
    path = f"{scratch}/log"
    for batch in range(6):
        rows = spark.createDataFrame([("a", batch), (f"k{batch % 2}", 10 * batch)], "k string, n int")
        rows.write.parquet(f"{path}/batch_id={batch}")
        if batch in (1, 3):
            runner.compact_changelog(spark, path, ["k"], batch)
    for batch in range(4):
        shutil.move(f"{path}/batch_id={batch}", f"{scratch}/aside-{batch}")
    assert {(r.k, r.n) for r in runner.read_snapshot(spark, path, ["k"]).collect()} == {("a", 5), ("k0", 40), ("k1", 50)}
