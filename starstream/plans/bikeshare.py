"""Bike share: two trip layouts, COVID cases and weather into a daily star schema.

Trips arrive in an old layout (2019 to March 2020) and a new one (from April
2020).  Both are unified by name, stations are collected from the start and
end roles of both, and the daily COVID and weather series become date-keyed
dimensions.  The rider questions (busiest stations and routes, weekday
pattern, ridership against weather and case counts) are joins and aggregates
over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.functions.time import compact_date, seconds_between, weekday_number
from starstream.functions.values import flags_to_boolean
from starstream.operators.quality import (check_constraints, check_date_range, check_has_rows,
                                          check_unique, constant_columns, enforce)
from starstream.operators.relational import (count_distinct_with_null, drop_sentinel, preview,
                                             union_layouts, unique_id)
from starstream.schemas import WEATHER_FLAGS
from starstream.session import input_tag, work_dir
from starstream.sinks import load_truncate, reset_tables, write_parquet, write_partitioned
from starstream.sources.tables import read_table

SENTINEL = "00000"
REFERENCE_STATION = "ZZW00000000"
STATE = "DC"

# Old layout -> unified trip columns.
LEGACY_TO_TRIPS = {
    "start_date": "started_at", "end_date": "ended_at",
    "start_station_number": "start_station_id", "end_station_number": "end_station_id",
    "member_type": "member_casual",
}
TRIP_COLUMNS = ["ride_id", "rideable_type", "started_at", "ended_at", "start_station_id",
                "end_station_id", "member_casual"]

COVID_MEASURES = ["death", "deathIncrease", "hospitalizedCurrently", "positive", "positiveIncrease",
                  "recovered"]
WEATHER_MEASURES = ["AWND", "TAVG", "TMAX", "TMIN"]


def legacy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trips_legacy")


def rides(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rides")


# ------------------------------------------------------------- dimensions

def unified_trips(old: DataFrame, new: DataFrame) -> DataFrame:
    """Both layouts as one table (old rows padded with null ride id and type);
    trips without a valid start and end station id are dropped."""
    both = union_layouts([old, new.select(*TRIP_COLUMNS)], [LEGACY_TO_TRIPS, None])
    return drop_sentinel(both.select(*TRIP_COLUMNS), ["start_station_id", "end_station_id"], SENTINEL)


def station_pairs(old: DataFrame, new: DataFrame, with_time: bool = True) -> DataFrame:
    """(station_id, station_name[, used_at]) from all four roles, one scan per layout.

    Without ``with_time`` the time columns are not even read from the files.
    """
    def roles(df, specs):
        return df.select(F.inline(F.array(*[
            F.struct(F.col(i).alias("station_id"), F.col(n).alias("station_name"),
                     *([F.col(t).alias("used_at")] if with_time else []))
            for i, n, t in specs])))

    return roles(old, [("start_station_number", "start_station", "start_date"),
                       ("end_station_number", "end_station", "end_date")]).unionByName(
        roles(new, [("start_station_id", "start_station_name", "started_at"),
                    ("end_station_id", "end_station_name", "ended_at")]))


def stations_dim(old: DataFrame, new: DataFrame) -> DataFrame:
    """One name per station id (the smallest non-null name); null and sentinel ids dropped.

    The aggregate combines map-side, so a station that starts a tenth of all
    trips is reduced in every task before the shuffle.
    """
    pairs = drop_sentinel(station_pairs(old, new, with_time=False), ["station_id"], SENTINEL)
    return pairs.groupBy("station_id").agg(F.min("station_name").alias("station_name"))


def trips_fact(old: DataFrame, new: DataFrame) -> DataFrame:
    """Unified trips with a unique id ``tid`` and the start date."""
    return unified_trips(old, new).select(
        *TRIP_COLUMNS, unique_id("tid"), F.to_date("started_at").alias("start_date"))


def covid_dim(daily: DataFrame, state: str = STATE) -> DataFrame:
    """One state's measures, zero-filled, one row per real calendar date.

    A repeated date keeps its smallest row after zero-filling.
    """
    rows = (daily.filter(F.col("state") == state)
            .select(compact_date("date").alias("date"),
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in COVID_MEASURES])
            .filter(F.col("date").isNotNull()))
    best = rows.groupBy("date").agg(F.min(F.struct(*COVID_MEASURES)).alias("m"))
    return best.select("date", *[F.col(f"m.{c}").alias(c) for c in COVID_MEASURES])


def weather_dim(daily: DataFrame, station: str = REFERENCE_STATION) -> DataFrame:
    """The reference station's days with wind and three temperatures present;
    the eight weather-type flags as booleans (null is false)."""
    kept = (daily.filter(F.col("STATION") == station)
            .dropna(subset=WEATHER_MEASURES)
            .select("DATE", *WEATHER_MEASURES, *WEATHER_FLAGS))
    return flags_to_boolean(kept, WEATHER_FLAGS)


# ------------------------------------------------------------- lake + load

TABLE_NAMES = {"station_data": "stations", "trip_data": "trips", "covid_data": "covid",
               "weather_data": "weather"}


def bikeshare_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    old, new = legacy(spark, folder), rides(spark, folder)
    return {
        "station_data": stations_dim(old, new),
        "trip_data": trips_fact(old, new),
        "covid_data": covid_dim(read_table(spark, folder, "covid_daily")),
        "weather_data": weather_dim(read_table(spark, folder, "weather_daily")),
    }


def bikeshare_lake(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> dict[str, str]:
    """Write the four tables as Parquet; trips partitioned by start station id.

    Partition values are read back with the declared text type, so ids such as
    ``001042`` keep their leading zeros.
    """
    paths = {}
    for name, df in tables.items():
        if name == "trip_data":
            paths[name] = write_partitioned(df, f"{out}/{name}", ["start_station_id"])
        else:
            paths[name] = write_parquet(df, f"{out}/{name}")
    return paths


def read_lake(spark: SparkSession, tables: dict[str, DataFrame], paths: dict[str, str]) -> dict[str, DataFrame]:
    return {n: spark.read.schema(tables[n].schema).parquet(p).select(*tables[n].columns) for n, p in paths.items()}


def publish_trip_star(spark: SparkSession, tables: dict[str, DataFrame], db: str, location: str,
                      first: str = "2019-01-01", last: str = "2020-12-31") -> DataFrame:
    """Empty and reload the four warehouse tables, then check rows and trip dates.

    Raises ``CheckFailed`` when a check fails; returns the check rows otherwise.
    """
    ddl = {TABLE_NAMES[n]: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
           for n, df in tables.items()}
    reset_tables(spark, db, location, ddl)
    for n, df in tables.items():
        load_truncate(df, f"{db}.{TABLE_NAMES[n]}")
    loaded = {t: spark.table(f"{db}.{t}") for t in TABLE_NAMES.values()}
    checks = check_has_rows(loaded).unionByName(
        check_date_range(loaded["trips"], "trips", "start_date", first, last))
    return enforce(checks)


# ----------------------------------------------------------- rider questions

def popular_stations(old: DataFrame, new: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest start stations; names are looked up for those ``n`` only.

    The station pairs are semi-joined to the ``n`` winning ids (a broadcast of at
    most ``n`` rows) before their names are aggregated.
    """
    counts = unified_trips(old, new).groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("trips"))
    top = preview(counts, n, [F.col("trips").desc(), F.col("station_id").asc()])
    pairs = station_pairs(old, new, with_time=False).join(
        F.broadcast(top.select("station_id")), "station_id", "left_semi")
    names = pairs.groupBy("station_id").agg(F.min("station_name").alias("station_name"))
    return (top.join(names, "station_id", "left")
            .select("rank", "station_id", "station_name", "trips"))


def popular_routes(old: DataFrame, new: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent (start, end) station pairs; direction matters."""
    counts = unified_trips(old, new).groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"))
    top = preview(counts, n, [F.col("trips").desc(), F.col("start_station_id").asc(),
                              F.col("end_station_id").asc()])
    return top.select("rank", "start_station_id", "end_station_id", "trips")


def rides_by_weekday(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trips per weekday (Sunday = 1) and lower-cased rider type."""
    t = unified_trips(old, new)
    return (t.groupBy(weekday_number("started_at", "sun1").cast("int").alias("weekday"),
                      F.lower("member_casual").alias("member_casual"))
            .agg(F.count(F.lit(1)).alias("trips")))


def daily_trips(old: DataFrame, new: DataFrame) -> DataFrame:
    return (unified_trips(old, new).groupBy(F.to_date("started_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("trips")))


def rides_vs_weather(old: DataFrame, new: DataFrame, weather: DataFrame) -> DataFrame:
    """Per weather date: trips that day, mean measures, and whether it was wet."""
    w = weather_dim(weather).groupBy(F.col("DATE").alias("date")).agg(
        F.avg("TAVG").alias("tavg"), F.avg("TMAX").alias("tmax"), F.avg("TMIN").alias("tmin"),
        F.avg("AWND").alias("awnd"),
        F.coalesce(F.bool_or(F.coalesce(F.col("WT01") | F.col("WT02") | F.col("WT03"), F.lit(False))),
                   F.lit(False)).alias("wet"))
    return (w.join(daily_trips(old, new), "date", "left")
            .select("date", F.coalesce("trips", F.lit(0)).alias("trips"),
                    "tavg", "tmax", "tmin", "awnd", "wet"))


def rides_vs_covid(old: DataFrame, new: DataFrame, covid: DataFrame) -> DataFrame:
    """Per COVID date of the state: trips that day next to three case measures."""
    c = covid_dim(covid)
    return (c.join(daily_trips(old, new), "date", "left")
            .select("date", F.coalesce("trips", F.lit(0)).alias("trips"), "positiveIncrease",
                    "deathIncrease", "hospitalizedCurrently"))


WEATHER_FACTORS = ["tavg", "tmax", "tmin", "awnd", "wet"]
COVID_FACTORS = ["positiveIncrease", "deathIncrease", "hospitalizedCurrently"]


def ride_factor_correlations(old: DataFrame, new: DataFrame, weather: DataFrame, covid: DataFrame) -> DataFrame:
    """Pearson correlation of a day's trips with each weather and COVID factor.

    Days from the first to the last trip count, those without trips as 0.  The
    correlation is null where either side never varies or fewer than two days
    have the factor.
    """
    def factors(days: DataFrame, names: list[str]) -> DataFrame:
        return days.select("date", F.inline(F.array(*[
            F.struct(F.lit(name).alias("factor"), F.col(name).cast("double").alias("value")) for name in names])),
            F.col("trips").cast("double").alias("trips"))

    # One row: the first and last day with trips.
    period = daily_trips(old, new).agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    known = (factors(rides_vs_weather(old, new, weather), WEATHER_FACTORS)
             .unionByName(factors(rides_vs_covid(old, new, covid), COVID_FACTORS))
             .where("value IS NOT NULL")
             .join(F.broadcast(period), F.col("date").between(F.col("first_day"), F.col("last_day"))))
    spread = F.stddev_pop("trips") * F.stddev_pop("value")
    measured = known.groupBy("factor").agg(
        F.count("*").alias("days"), F.try_divide(F.covar_pop("trips", "value"), spread).alias("correlation"))
    names = old.sparkSession.createDataFrame([(name,) for name in WEATHER_FACTORS + COVID_FACTORS], "factor string")
    # Rounding can carry a perfect correlation just past 1.
    bounded = F.when(F.abs("correlation") > 1, F.signum("correlation")).otherwise(F.col("correlation"))
    return names.join(measured, "factor", "left").select(
        "factor", F.coalesce("days", F.lit(0)).alias("days"), bounded.alias("correlation"))


def trip_duration_quantiles_approx(old: DataFrame, new: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip counts and approximate median / 90th-percentile durations per
    start station (sketches merged map-side; rank error about 1/accuracy)."""
    t = unified_trips(old, new).withColumn("dur", seconds_between("started_at", "ended_at"))
    q = F.percentile_approx("dur", [0.5, 0.9], accuracy)
    return (t.groupBy("start_station_id")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("start_station_id", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def station_renames(old: DataFrame, new: DataFrame) -> DataFrame:
    """Station ids seen with two or more names, with each name's first and last use.

    Pairs are aggregated per (id, name) first, so the window that counts names
    per id runs over one row per distinct name.
    """
    pairs = drop_sentinel(station_pairs(old, new), ["station_id"], SENTINEL).filter(
        F.col("station_name").isNotNull())
    per_name = pairs.groupBy("station_id", "station_name").agg(
        F.min("used_at").alias("first_used"), F.max("used_at").alias("last_used"),
        F.count(F.lit(1)).alias("trips"))
    names = per_name.groupBy("station_id").agg(F.count(F.lit(1)).alias("_names")).filter("_names >= 2")
    return per_name.join(names, "station_id", "left_semi")


def station_daily_balance(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per station and day: departures, arrivals and their difference, from both
    layouts, to plan moving bikes between stations.

    Each trip is unpivoted into a departure and an arrival (one scan), then
    counted in one aggregation that combines map-side.
    """
    t = unified_trips(old, new)
    moves = t.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("date"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("date"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")))))
    return (moves.groupBy("station_id", "date")
            .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
            .withColumn("net", F.col("arrivals") - F.col("departures")))


# ------------------------------------------------------------------ checks

def rides_unique_check(new: DataFrame) -> DataFrame:
    return check_unique(new, "rides", ["ride_id"], name="unique_ride_id")


RIDES_NOT_NULL = ["ride_id", "started_at", "ended_at", "start_station_id", "end_station_id",
                  "member_casual"]
RIDES_MAX_LENGTH = {"ride_id": 32, "rideable_type": 256, "member_casual": 256}


def rides_constraints_check(new: DataFrame) -> DataFrame:
    return check_constraints(new, RIDES_NOT_NULL, RIDES_MAX_LENGTH)


RAW_INPUTS = ["song_catalog", "listen_log", "trips_legacy", "rides", "weather_daily", "trip_months",
              "profile_feed", "score_feed", "transit_topics"]


def raw_table_counts(spark: SparkSession, folder: str, tables: list[str] = RAW_INPUTS) -> DataFrame:
    """Rows per raw input table and a non-empty gate; raises when a table is empty."""
    checks = check_has_rows({t: read_table(spark, folder, t) for t in tables})
    result = enforce(checks)
    return result.select(F.col("table").alias("table_name"), F.col("observed").cast("long").alias("rows"),
                         "passed")


# ------------------------------------------------------------------ jobs

def bikeshare_lake_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = bikeshare_tables(spark, folder)
    paths = bikeshare_lake(spark, tables, work_dir(spark, "bikeshare_lake", folder))
    written = read_lake(spark, tables, paths)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stations_dim_job(spark, folder):
    return stations_dim(legacy(spark, folder), rides(spark, folder))


def trips_fact_job(spark, folder):
    tables = {"trip_data": trips_fact(legacy(spark, folder), rides(spark, folder))}
    path = write_partitioned(tables["trip_data"], f"{work_dir(spark, 'trips_fact', folder)}/trip_data",
                             ["start_station_id"])
    return spark.read.schema(tables["trip_data"].schema).parquet(path).select(
        *TRIP_COLUMNS, "tid", "start_date")


def covid_dim_job(spark, folder):
    return covid_dim(read_table(spark, folder, "covid_daily"))


def weather_dim_job(spark, folder):
    return weather_dim(read_table(spark, folder, "weather_daily"))


def publish_trip_star_job(spark, folder):
    return publish_trip_star(spark, bikeshare_tables(spark, folder), f"bikeshare_{input_tag(folder)}",
                             work_dir(spark, "publish_trip_star", folder))


def popular_stations_job(spark, folder):
    return popular_stations(legacy(spark, folder), rides(spark, folder))


def popular_routes_job(spark, folder):
    return popular_routes(legacy(spark, folder), rides(spark, folder))


def rides_by_weekday_job(spark, folder):
    return rides_by_weekday(legacy(spark, folder), rides(spark, folder))


def rides_vs_weather_job(spark, folder):
    return rides_vs_weather(legacy(spark, folder), rides(spark, folder),
                            read_table(spark, folder, "weather_daily"))


def rides_vs_covid_job(spark, folder):
    return rides_vs_covid(legacy(spark, folder), rides(spark, folder),
                          read_table(spark, folder, "covid_daily"))


def ride_factor_correlations_job(spark, folder):
    return ride_factor_correlations(legacy(spark, folder), rides(spark, folder),
                                    read_table(spark, folder, "weather_daily"), read_table(spark, folder, "covid_daily"))


def trip_duration_quantiles_approx_job(spark, folder):
    return trip_duration_quantiles_approx(legacy(spark, folder), rides(spark, folder))


def rides_unique_check_job(spark, folder):
    return rides_unique_check(rides(spark, folder))


def rides_constraints_check_job(spark, folder):
    return rides_constraints_check(rides(spark, folder))


def covid_constant_columns_job(spark, folder):
    return constant_columns(read_table(spark, folder, "covid_daily"))


def raw_table_counts_job(spark, folder):
    return raw_table_counts(spark, folder)


def distinct_values_with_null_job(spark, folder):
    return count_distinct_with_null(rides(spark, folder),
                                    ["rideable_type", "member_casual", "start_station_id", "end_station_id"])


def station_daily_balance_job(spark, folder):
    return station_daily_balance(legacy(spark, folder), rides(spark, folder))


def station_renames_job(spark, folder):
    return station_renames(legacy(spark, folder), rides(spark, folder))
