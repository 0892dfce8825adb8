"""Fleet queries against reference SQL, and the monthly update against a full load."""

import datetime as dt

import pytest

from starstream.plans import bikeshare, fleet, fleet_sql as sql, music
from starstream.sources.tables import read_table
from tests.oracle import assert_same, normalise


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(fleet.bikes_in_use_job(spark, folder), folder, sql.BIKES_IN_USE_SQL)
    assert_same(fleet.ride_distances_job(spark, folder), folder, sql.RIDE_DISTANCES_SQL)


def test_updated_tables_equal_a_full_load(spark, tiny, scratch):
    inputs = {name: read_table(spark, tiny, name) for name in ("trips_legacy", "rides", "covid_daily", "weather_daily")}
    month = dt.date(2020, 12, 1)
    fleet.load_bikeshare_part(spark, inputs, scratch, "earlier", before=month)
    first = {r.table_name: r for r in fleet.update_month(spark, inputs, scratch, month).collect()}
    again = {r.table_name: r for r in fleet.update_month(spark, inputs, scratch, month).collect()}
    assert first["trip_data"].added > 0 and first["covid_data"].added > 0
    assert all((r.added, r.changed, r.rows) == (0, 0, first[name].rows) for name, r in again.items())
    stored = fleet.read_bikeshare(spark, inputs, scratch)
    assert stored["trip_data"].select("tid").distinct().count() == first["trip_data"].rows
    for name, table in bikeshare.bikeshare_tables(spark, tiny).items():
        columns = [c for c in table.columns if c != "tid"]
        assert normalise(map(tuple, stored[name].select(*columns).collect())) == normalise(map(tuple, table.select(*columns).collect()))


def test_missing_levels_are_levels(spark):
    columns = "userId string, ts long, sessionId long, itemInSession long, level string"
    log = spark.createDataFrame([("7", 1000 * i, 1, i, level) for i, level in enumerate([None, None, "free", None, None, "free"])], columns)
    changes = music.user_level_history(log).orderBy("changed_at").collect()
    assert [r.level for r in changes] == [None, "free", None, "free"]
