"""Serving and warehouse jobs against their reference SQL and load rules."""

from __future__ import annotations

import pytest

from starstream.plans import serving, serving_sql as sql


def sorted_rows(table, columns):
    return sorted(map(tuple, table.select(*columns).collect()), key=repr)


def test_lookup_reads_one_bucket(spark, tiny, scratch):
    events = serving.activity(spark, tiny)
    serving.store_lookup_tables(spark, events, scratch, "lookup_test")
    song = events.where("page = 'NextSong'").first().song
    # Plans name the buckets only where Spark is told to read tables by bucket.
    by_bucket = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(by_bucket, "false")
    try:
        for rows in (serving.heard_at(spark, "lookup_test", 338, 4), serving.listeners_of(spark, "lookup_test", song)):
            assert "SelectedBucketsCount: 1 out of 16" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(by_bucket)
