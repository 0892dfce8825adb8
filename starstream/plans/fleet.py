"""The bikeshare fleet: bikes in use, distances ridden, and tables kept up to date by month."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starstream.plans.bikeshare import covid_dim, legacy, rides, stations_dim, unified_trips, weather_dim
from starstream.session import work_dir
from starstream.sinks.loads import Loads
from starstream.sources.tables import read_table

EARTH_RADIUS_KM = 6371


def bikes_in_use(old: DataFrame, new: DataFrame) -> DataFrame:
    """Most trips under way at once per date, since when, and all hours ridden that day.

    Trips are cut at midnight, so that every date is swept on its own.  Starts and
    ends are counted per moment first: a date's sweep sees each moment once,
    however many trips there are.
    """
    trips = (old.distinct().select(F.col("start_date").alias("start"), F.col("end_date").alias("end"))
             .unionByName(new.distinct().select(F.col("started_at").alias("start"), F.col("ended_at").alias("end"))))
    midnight = lambda date: date.cast("timestamp_ntz")
    micros = lambda time: F.unix_micros(time.cast("timestamp"))
    last = F.to_date(F.col("end") - F.expr("INTERVAL '0.000001' SECOND"))
    parts = (trips.where("end > start").select("start", "end", F.explode(F.sequence(F.to_date("start"), last)).alias("date"))
             .select("date", F.greatest("start", midnight(F.col("date"))).alias("start"),
                     F.least("end", midnight(F.date_add("date", 1))).alias("end")))
    hours = parts.groupBy("date").agg((F.sum(micros(F.col("end")) - micros(F.col("start"))) / 3_600_000_000).alias("hours"))
    changes = (parts.select("date", F.inline(F.array(F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
                                                     F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")))))
               .groupBy("date", "moment").agg(F.sum("change").alias("change")))
    running = changes.withColumn("trips", F.sum("change").over(Window.partitionBy("date").orderBy("moment")))
    peaks = running.groupBy("date").agg(F.max("trips").alias("peak"), F.min_by("moment", F.struct(-F.col("trips"), "moment")).alias("peak_from"))
    dates = trips.select(F.to_date("start").alias("date")).where("date is not null").distinct()
    return dates.join(peaks, "date", "left").join(hours, "date", "left").select(
        "date", F.coalesce("peak", F.lit(0)).cast("long").alias("peak"),
        F.coalesce("peak_from", midnight(F.col("date"))).alias("peak_from"), F.coalesce("hours", F.lit(0.0)).alias("hours"))


def ride_distances(new: DataFrame) -> DataFrame:
    """Great-circle distance between start and end of rides, per month and type of rider.

    A repeated ride counts once.  Rides without all coordinates count as rides only.
    """
    places = ["start_lat", "start_lng", "end_lat", "end_lng"]
    once = new.select("ride_id", "started_at", "member_casual", *places).dropDuplicates(["ride_id"])
    a, b, c, d = (F.radians(name) for name in places)
    half = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return (once.select(F.trunc(F.to_date("started_at"), "month").alias("month"), "member_casual",
                        F.when(~F.isnull(a + b + c + d), distance).alias("km"))
            .groupBy("month", "member_casual")
            .agg(F.count("*").alias("rides"), F.count("km").alias("measured"), F.sum("km").alias("total_km"),
                 F.avg("km").alias("average_km"), F.max("km").alias("longest_km")))


# ------------------------------------------------------- updates by month

def _fields(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


STORED = {
    "station_data": _fields(station_id=T.StringType(), station_name=T.StringType()),
    "trip_data": _fields(tid=T.StringType(), ride_id=T.StringType(), rideable_type=T.StringType(), started_at=T.TimestampNTZType(),
                         ended_at=T.TimestampNTZType(), start_station_id=T.StringType(), end_station_id=T.StringType(),
                         member_casual=T.StringType(), start_date=T.DateType()),
    "covid_data": None,
    "weather_data": None,
}


def load_bikeshare_part(spark: SparkSession, inputs: dict[str, DataFrame], out: str, part: str,
                        since: dt.date | None = None, before: dt.date | None = None) -> None:
    """Store what the inputs say about trips and days from ``since`` on and ``before`` some date as one part.

    Loading a part again replaces it; the files of other parts stay as they are.
    Rows without a date belong to the part without an end.
    """
    def within(frame: DataFrame, date) -> DataFrame:
        if since:
            frame = frame.where(F.coalesce(date >= F.lit(since), F.lit(before is None)))
        return frame.where(date < F.lit(before)) if before else frame

    old = within(inputs["trips_legacy"], F.to_date("start_date"))
    new = within(inputs["rides"], F.to_date("started_at"))
    trips = unified_trips(old, new).withColumns({
        "tid": F.uuid(), "start_date": F.to_date("started_at")})
    tables = {"station_data": stations_dim(old, new), "trip_data": trips,
              "covid_data": within(covid_dim(inputs["covid_daily"]), F.col("date")),
              "weather_data": within(weather_dim(inputs["weather_daily"]), F.col("DATE"))}
    Loads(spark, out).add({name: table.withColumn("part", F.lit(part)) for name, table in tables.items()}, parts=[part])


def read_bikeshare(spark: SparkSession, inputs: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """The four tables over all stored parts; a station has the smallest name that any part gives it."""
    schemas = STORED | {"covid_data": covid_dim(inputs["covid_daily"]).schema, "weather_data": weather_dim(inputs["weather_daily"]).schema}
    tables = {name: Loads(spark, out).read(name, schema).select(*schema.names) for name, schema in schemas.items()}
    tables["station_data"] = tables["station_data"].groupBy("station_id").agg(F.min("station_name").alias("station_name"))
    return tables


def update_month(spark: SparkSession, inputs: dict[str, DataFrame], out: str, month: dt.date) -> DataFrame:
    """Add everything from ``month`` on to the stored tables; report their rows, added rows and renamed stations."""
    before = read_bikeshare(spark, inputs, out)
    load_bikeshare_part(spark, inputs, out, f"{month:%Y-%m}", since=month)
    after = read_bikeshare(spark, inputs, out)
    earlier = before["station_data"].select("station_id", F.col("station_name").alias("earlier_name"))
    changed = after["station_data"].join(earlier, "station_id").where(~F.col("station_name").eqNullSafe(F.col("earlier_name"))).count()
    counts = {name: (after[name].count(), before[name].count()) for name in STORED}
    return spark.createDataFrame([(name, rows, rows - was, changed if name == "station_data" else 0)
                                  for name, (rows, was) in counts.items()], "table_name string, rows long, added long, changed long")


# ------------------------------------------------------------------ jobs

def bikes_in_use_job(spark: SparkSession, folder: str) -> DataFrame:
    return bikes_in_use(legacy(spark, folder), rides(spark, folder))


def ride_distances_job(spark: SparkSession, folder: str) -> DataFrame:
    return ride_distances(rides(spark, folder))


def month_update_job(spark: SparkSession, folder: str, month: dt.date = dt.date(2020, 12, 1)) -> DataFrame:
    """Store all earlier months, then run the update of ``month``."""
    inputs = {name: read_table(spark, folder, name) for name in ("trips_legacy", "rides", "covid_daily", "weather_daily")}
    out = f"{work_dir(spark, 'bikeshare_month_update', folder)}/{uuid.uuid4().hex[:12]}"
    load_bikeshare_part(spark, inputs, out, "earlier", before=month)
    return update_month(spark, inputs, out, month)
