"""Monthly-trip jobs against their reference SQL, and month-load rerun rules."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from starstream.plans import traffic, traffic_sql as sql
from starstream.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (traffic.monthly_trip_facts_job, sql.MONTHLY_TRIP_FACTS_SQL),
    (traffic.station_traffic_job, sql.STATION_TRAFFIC_SQL),
    (traffic.station_traffic_full_job, sql.STATION_TRAFFIC_FULL_SQL),
    (traffic.station_duration_facts_job, sql.STATION_DURATION_FACTS_SQL),
    (traffic.trips_month_load_job, sql.TRIPS_MONTH_LOAD_SQL),
    (traffic.trip_load_rejects_job, sql.TRIP_LOAD_REJECTS_SQL),
    (traffic.docks_load_check_job, sql.DOCKS_LOAD_CHECK_SQL),
    (traffic.trip_months_late_rows_job, sql.TRIP_MONTHS_LATE_ROWS_SQL),
    (traffic.trip_station_orphans_job, sql.TRIP_STATION_ORPHANS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_sql(spark, request, which, job, query):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, query)


def test_month_reload_replaces_only_that_month(spark, tiny, scratch):
    raw = read_table(spark, tiny, "trip_months")
    path = scratch + "/trips"
    traffic.load_months(raw, path, 2018, [5, 6])
    before = traffic.read_trips_table(spark, path).groupBy("month").count().collect()
    traffic.load_months(raw, path, 2018, [6])
    traffic.load_months(raw, path, 2018, [6])
    after = traffic.read_trips_table(spark, path).groupBy("month").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_monthly_run_loads_only_what_is_new(spark, tiny, scratch):
    raw, docks = read_table(spark, tiny, "trip_months"), read_table(spark, tiny, "docks")

    def files() -> dict:
        return {f: os.path.getmtime(f) for f in glob.glob(f"{scratch}/out/months/trips/*/*/*.parquet")}

    traffic.monthly_trip_facts(spark, raw, docks, f"{scratch}/out", month=11)
    before = files()
    # Rows of earlier months would fail the run if it read them.
    broken = raw.withColumn("bikeid", F.when(F.col("month") < 12, F.raise_error(F.lit("read again")).cast("long")).otherwise(F.col("bikeid")))
    for _ in range(2):
        facts = traffic.monthly_trip_facts(spark, broken, docks, f"{scratch}/out", month=12)
        assert_same(facts, tiny, sql.MONTHLY_TRIP_FACTS_SQL)
    after = files()
    assert before.items() < after.items() and all("part=2018-12" in f for f in after.keys() - before.keys())
