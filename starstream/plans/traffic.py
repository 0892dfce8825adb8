"""Monthly trip exports of a second city: typed month loads, per-bike and
per-station facts, traffic per station, and load audits.

Exports arrive as ``year/month`` folders.  A month is loaded into its own
partition of the trips table with dynamic partition overwrite, so rerunning a
month replaces exactly that month and a range of months is a backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starstream.operators.quality import check_has_rows, check_unique, enforce
from starstream.operators.relational import group_facts
from starstream.session import work_dir
from starstream.sinks import write_parquet
from starstream.sinks.loads import Loads
from starstream.sources.tables import read_table
from starstream.streaming.runner import resumable_dir

DURATION_TYPE = "decimal(16,2)"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"

TRIP_TABLE_COLUMNS = ["trip_id", "start_time", "end_time", "bikeid", "tripduration", "from_station_id",
                      "from_station_name", "to_station_id", "to_station_name", "usertype", "gender",
                      "birthyear", "year", "month"]


def exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_months")


def _duration_text():
    return F.trim(F.regexp_replace("tripduration", ",", ""))


def _birthyear_text():
    return F.trim(F.col("birthyear"))


def typed_trips(raw: DataFrame) -> DataFrame:
    """Rows the typed load accepts, converted: duration without thousands
    separators at 2 decimals (half up), birth year null when empty."""
    dur, by = _duration_text(), _birthyear_text()
    ok_dur = dur.rlike(_DECIMAL)
    ok_by = (by == "") | (by.rlike(_INTEGER) & by.try_cast("int").isNotNull())
    return raw.filter(ok_dur & ok_by).withColumns({
        "tripduration": F.round(dur.try_cast("decimal(38,10)"), 2).cast(DURATION_TYPE),
        "birthyear": F.when(by == "", F.lit(None).cast("int")).otherwise(by.try_cast("int")),
    }).select(*TRIP_TABLE_COLUMNS)


def load_rejects(raw: DataFrame) -> DataFrame:
    """Export rows the typed load rejects, one row per failing column."""
    dur, by = _duration_text(), _birthyear_text()

    def problem(col, reason, cond):
        return F.when(cond, F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value"),
                                     F.lit(reason).alias("reason")))

    rules = F.array(
        problem("tripduration", "empty", dur == ""),
        problem("tripduration", "not_a_number", (dur != "") & ~dur.rlike(_DECIMAL)),
        problem("birthyear", "not_a_number",
                (by != "") & ~(by.rlike(_INTEGER) & by.try_cast("int").isNotNull())),
    )
    return (raw.select("trip_id", "year", "month", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("r"))
            .select("trip_id", "year", "month", "r.column_name", "r.value", "r.reason"))


def load_months(raw: DataFrame, table_path: str, year: int, months: list[int]) -> str:
    """Append the given ``year/month`` folders to the trips table.

    Each month's own folder is replaced, so a rerun never duplicates its rows, a
    month whose rows are all rejected is emptied, and other months stay as they
    are.  The folder filter is a partition filter on the raw exports.
    """
    for month in months:
        part = typed_trips(raw.filter((F.col("year") == year) & (F.col("month") == month)))
        write_parquet(part.drop("year", "month"), f"{table_path}/year={year}/month={month}")
    return table_path


TRIPS_TABLE = T.StructType([
    T.StructField("trip_id", T.LongType()), T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()), T.StructField("bikeid", T.LongType()),
    T.StructField("tripduration", T.DecimalType(16, 2)), T.StructField("from_station_id", T.LongType()),
    T.StructField("from_station_name", T.StringType()), T.StructField("to_station_id", T.LongType()),
    T.StructField("to_station_name", T.StringType()), T.StructField("usertype", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("birthyear", T.IntegerType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])
PARTIAL_FACTS = T.StructType([
    T.StructField("bikeid", T.LongType()), T.StructField("longest", T.DecimalType(16, 2)),
    T.StructField("shortest", T.DecimalType(16, 2)), T.StructField("total", T.DecimalType(26, 2)),
    T.StructField("trips", T.LongType())])


def read_trips_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(TRIPS_TABLE).parquet(table_path).select(*TRIP_TABLE_COLUMNS)


def station_duration_facts(trips: DataFrame) -> DataFrame:
    """Maximum, minimum and average duration per origin station."""
    return group_facts(trips, ["from_station_id"], "tripduration", DURATION_TYPE)


def partial_facts(trips: DataFrame, by: list[str]) -> DataFrame:
    """Longest, shortest and summed duration and their number per group, which can be merged with others."""
    return trips.groupBy(*by).agg(F.max("tripduration").alias("longest"), F.min("tripduration").alias("shortest"),
                                  F.sum("tripduration").alias("total"), F.count("tripduration").alias("trips"))


def merged_facts(partial: DataFrame) -> DataFrame:
    """Maximum, minimum and average duration per bike from the partial results of any number of months."""
    merged = partial.groupBy("bikeid").agg(F.max("longest").alias("max_tripduration"), F.min("shortest").alias("min_tripduration"),
                                           F.sum("total").alias("total"), F.sum("trips").alias("trips"))
    return merged.select("bikeid", "max_tripduration", "min_tripduration",
                         F.try_divide(F.col("total").cast("double"), "trips").alias("average_tripduration"))


def monthly_trip_facts(spark: SparkSession, raw: DataFrame, docks: DataFrame, out: str,
                       year: int = 2018, month: int = 12) -> DataFrame:
    """The monthly run: load the month and refresh the facts per bike over all months up to it.

    Trips and partial facts are stored per month.  The run loads its own month,
    in place of an earlier load of it, and months of the year before it that
    aren't there yet; all others are neither read again nor written.
    """
    name = lambda number: f"{year}-{number:02d}"
    loads = Loads(spark, f"{out}/months")
    known = {row.part for row in loads.finished().collect()}
    months = [n for n in range(1, month + 1) if n == month or name(n) not in known]
    trips = typed_trips(raw.where((F.col("year") == year) & F.col("month").isin(months))).withColumn(
        "part", F.format_string("%d-%02d", "year", "month"))
    loads.add({"trips": trips, "facts": partial_facts(trips, ["part", "bikeid"])}, parts=[name(n) for n in months])
    so_far = [name(n) for n in range(1, month + 1)]
    enforce(check_has_rows({"trips": loads.read("trips", TRIPS_TABLE, parts=so_far)}))
    facts_path = write_parquet(merged_facts(loads.read("facts", PARTIAL_FACTS, parts=so_far)), f"{out}/bike_facts")
    stations_path = write_parquet(docks, f"{out}/stations")
    enforce(check_has_rows({"stations": spark.read.parquet(stations_path)}))
    return spark.read.parquet(facts_path)


def station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per origin station, joined to distinct origin
    (id, name) pairs.  Counts are aggregated before the joins."""
    dep = trips.groupBy(F.col("from_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_departures"))
    arr = trips.groupBy(F.col("to_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_arrivals"))
    names = trips.select(F.col("from_station_id").alias("station_id"),
                         F.col("from_station_name").alias("station_name")).distinct()
    return (names.join(dep, "station_id").join(arr, "station_id")
            .select("station_id", "station_name", "num_departures", "num_arrivals"))


def station_traffic_full(trips: DataFrame) -> DataFrame:
    """Every station seen in either role: smallest name, zero-filled counts.

    Both roles are unpivoted in one scan and counted in one aggregation.
    """
    roles = trips.select(F.inline(F.array(
        F.struct(F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("name"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("to_station_id").alias("station_id"), F.col("to_station_name").alias("name"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")))))
    return (roles.filter(F.col("station_id").isNotNull()).groupBy("station_id")
            .agg(F.min("name").alias("station_name"), F.sum("dep").cast("long").alias("num_departures"),
                 F.sum("arr").cast("long").alias("num_arrivals")))


def docks_load_check(spark: SparkSession, docks: DataFrame, out: str) -> DataFrame:
    """Replace the stations table with the dock list, then check rows, unique
    ids and missing values; raises when a check fails."""
    path = write_parquet(docks, f"{out}/stations")
    stations = spark.read.parquet(path)
    any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in stations.columns]) == 1
    nulls = stations.agg(F.count_if(any_null).alias("n")).select(F.inline(F.array(F.struct(
        F.lit("stations").alias("table"), F.lit("not_null").alias("check"),
        F.col("n").cast("string").alias("observed"), F.lit("0").alias("expected"),
        (F.col("n") == 0).alias("passed")))))
    checks = (check_has_rows({"stations": stations})
              .unionByName(check_unique(stations, "stations", ["id"], name="unique_id"))
              .unionByName(nulls))
    return enforce(checks)


def late_rows(raw: DataFrame) -> DataFrame:
    """Per folder: rows, rows whose trip started in another month, earliest start."""
    late = (F.year("start_time") != F.col("year")) | (F.month("start_time") != F.col("month"))
    return raw.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.min("start_time").alias("earliest_start"))


def station_orphans(raw: DataFrame, docks: DataFrame) -> DataFrame:
    """Trips per (role, station id) whose id is missing from the dock list.

    Trips are counted per role and id first, so the anti join sees one row per
    station id rather than every trip.
    """
    roles = raw.select(F.inline(F.array(
        F.struct(F.lit("from").alias("role"), F.col("from_station_id").alias("station_id")),
        F.struct(F.lit("to").alias("role"), F.col("to_station_id").alias("station_id")))))
    counts = (roles.filter(F.col("station_id").isNotNull()).groupBy("role", "station_id")
              .agg(F.count(F.lit(1)).alias("trips")))
    return counts.join(docks.select(F.col("id").alias("station_id")), "station_id", "left_anti") \
        .select("role", "station_id", "trips")


# ------------------------------------------------------------------ jobs

def monthly_trip_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_trip_facts(spark, exports(spark, folder), read_table(spark, folder, "docks"),
                              resumable_dir(spark, "monthly_trip_facts", folder, ["trip_months"]))


def station_traffic_job(spark, folder):
    result = station_traffic(typed_trips(exports(spark, folder)))
    path = write_parquet(result, f"{work_dir(spark, 'station_traffic', folder)}/station_traffic")
    return spark.read.parquet(path)


def station_traffic_full_job(spark, folder):
    return station_traffic_full(typed_trips(exports(spark, folder)))


def station_duration_facts_job(spark, folder):
    return station_duration_facts(typed_trips(exports(spark, folder)))


def trips_month_load_job(spark, folder, year: int = 2018, month: int = 6):
    path = load_months(exports(spark, folder), f"{work_dir(spark, 'trips_month_load', folder)}/trips",
                       year, [month])
    return read_trips_table(spark, path).filter((F.col("year") == year) & (F.col("month") == month))


def trip_load_rejects_job(spark, folder):
    return load_rejects(exports(spark, folder))


def docks_load_check_job(spark, folder):
    return docks_load_check(spark, read_table(spark, folder, "docks"),
                            work_dir(spark, "docks_load_check", folder))


def trip_months_late_rows_job(spark, folder):
    return late_rows(exports(spark, folder))


def trip_station_orphans_job(spark, folder):
    return station_orphans(exports(spark, folder), read_table(spark, folder, "docks"))
