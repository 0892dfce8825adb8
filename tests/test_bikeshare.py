"""Bikeshare jobs against their reference SQL, plus checks of approximate results."""

from __future__ import annotations

import math

import pytest

from starstream.plans import bikeshare as bs, bikeshare_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    (bs.stations_dim_job, sql.STATIONS_DIM_SQL),
    (bs.covid_dim_job, sql.COVID_DIM_SQL),
    (bs.weather_dim_job, sql.WEATHER_DIM_SQL),
    (bs.popular_stations_job, sql.POPULAR_STATIONS_SQL),
    (bs.popular_routes_job, sql.POPULAR_ROUTES_SQL),
    (bs.rides_by_weekday_job, sql.RIDES_BY_WEEKDAY_SQL),
    (bs.rides_vs_weather_job, sql.RIDES_VS_WEATHER_SQL),
    (bs.rides_vs_covid_job, sql.RIDES_VS_COVID_SQL),
    (bs.rides_unique_check_job, sql.RIDES_UNIQUE_CHECK_SQL),
    (bs.rides_constraints_check_job, sql.RIDES_CONSTRAINTS_CHECK_SQL),
    (bs.distinct_values_with_null_job, sql.DISTINCT_VALUES_WITH_NULL_SQL),
    (bs.station_renames_job, sql.STATION_RENAMES_SQL),
    (bs.station_daily_balance_job, sql.STATION_DAILY_BALANCE_SQL),
    (bs.raw_table_counts_job, sql.RAW_TABLE_COUNTS_SQL),
    (bs.bikeshare_lake_job, sql.BIKESHARE_LAKE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_sql(spark, request, which, job, query):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, query)


def test_trips_fact(spark, tiny):
    fact = bs.trips_fact_job(spark, tiny)
    assert fact.select("tid").distinct().count() == fact.count()
    assert_same(fact, tiny, sql.TRIPS_FACT_SQL)
    ids = {r[0] for r in fact.select("start_station_id").distinct().collect()}
    assert any(i.startswith("0") for i in ids), "leading zeros must survive the partitioned write"


def test_publish_trip_star(spark, tiny):
    assert_same(bs.publish_trip_star_job(spark, tiny), tiny, sql.PUBLISH_TRIP_STAR_SQL)


def test_covid_constant_columns(spark, tiny):
    got = {r["column_name"]: r["value"] for r in bs.covid_constant_columns_job(spark, tiny).collect()}
    con = duck(tiny)
    expected = {}
    for c in con.sql("SELECT * FROM covid_daily LIMIT 0").columns:
        n, d, v = con.sql(f'SELECT count("{c}"), count(DISTINCT "{c}"), CAST(min("{c}") AS VARCHAR) '
                          f"FROM covid_daily").fetchall()[0]
        total = con.sql("SELECT count(*) FROM covid_daily").fetchall()[0][0]
        if n == 0 or (n == total and d == 1):
            expected[c] = v
    assert got == expected
    assert "dataQualityGrade" in got and got["dataQualityGrade"] is None


def test_duration_quantiles_within_one_percent(spark, small):
    got = {r["start_station_id"]: r for r in bs.trip_duration_quantiles_approx_job(spark, small).collect()}
    con = duck(small)
    rows = con.sql(f"""
        SELECT start_station_id, list(epoch(ended_at) - epoch(started_at) ORDER BY
               epoch(ended_at) - epoch(started_at)) FROM {sql.UNIFIED} u GROUP BY 1""").fetchall()
    assert len(rows) == len(got)
    for sid, durs in rows:
        n = len(durs)
        assert got[sid]["trips"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            lo, hi = durs[max(0, target - 1 - slack)], durs[min(n - 1, target - 1 + slack)]
            assert lo <= got[sid][col] <= hi, (sid, col)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_factor_correlations(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(bs.ride_factor_correlations_job(spark, folder), folder, sql.RIDE_FACTOR_CORRELATIONS_SQL) == 8


def test_factors_are_listed_without_trips(spark, tiny):
    none = [table.limit(0) for table in (bs.legacy(spark, tiny), bs.rides(spark, tiny))]
    days = [bs.read_table(spark, tiny, name) for name in ("weather_daily", "covid_daily")]
    rows = bs.ride_factor_correlations(*none, *days).collect()
    assert len(rows) == 8 and {(row.days, row.correlation) for row in rows} == {(0, None)}
