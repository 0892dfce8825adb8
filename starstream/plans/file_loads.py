"""Loads of raw files into typed staging tables, with what was rejected and why.

* The activity log grows by daily JSON files.  A run loads only files that no
  earlier run has loaded; a file that was delivered again with another content
  replaces its earlier rows.
* The song catalog is loaded whole.  Any value that doesn't fit its column
  rejects its line.
* Bikeshare trips come as CSV files in two layouts, each with a staging table.
* Daily event exports are CSV files whose columns change over time; they are
  merged by column name, with types that fit all values.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starstream.schemas import LISTEN_LOG, RIDES, SONG_CATALOG, TRIPS_LEGACY
from starstream.sinks.loads import Loads
from starstream.sources.files import list_files, scan_csv, stage_json_auto, text_lines

PROBLEM = [T.StructField(name, T.StringType()) for name in ("raw_line", "reason", "column_name", "value")]
STAGED_EVENTS = T.StructType([*LISTEN_LOG.fields, *PROBLEM])
STAGED_SONGS = T.StructType([T.StructField("file", T.StringType()), *SONG_CATALOG.fields, *PROBLEM])
LOADED_FILES = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("length", T.LongType()),
                             T.StructField("modified", T.TimestampType())])


# ------------------------------------------------------------- activity log

def load_event_files(spark: SparkSession, root: str, out: str) -> int:
    """Stage the daily JSON files below ``root`` that aren't loaded yet; returns how many."""
    loads = Loads(spark, out)
    known = loads.read("files", LOADED_FILES).select(*LOADED_FILES.names)
    files = list_files(spark, root)
    fresh = files.join(known, LOADED_FILES.names, "left_anti")
    # The names of new files only, which Spark needs on the driver to read them.
    paths = [row.path for row in fresh.select("path").toLocalIterator()]
    if paths:
        columns = T.StructType([f for f in LISTEN_LOG.fields if f.name != "source_file"])
        staged = stage_json_auto(text_lines(spark, root, paths), columns)
        loads.add({"events": staged.select(*STAGED_EVENTS.names),
                   "files": files.where(F.col("path").isin(paths)).select(*LOADED_FILES.names)})
    return len(paths)


def staged_lines(spark: SparkSession, out: str) -> DataFrame:
    """All staged lines of the activity log, each file as it was delivered last."""
    loads = Loads(spark, out)
    latest = loads.read("files", LOADED_FILES).groupBy("source_file").agg(F.max("load").alias("load"))
    return loads.read("events", STAGED_EVENTS).join(latest, ["source_file", "load"], "left_semi")


def staged_events(spark: SparkSession, out: str) -> DataFrame:
    """The typed events."""
    return staged_lines(spark, out).where("reason is null").select(*LISTEN_LOG.names)


def rejected_events(spark: SparkSession, out: str) -> DataFrame:
    """Lines that gave no event: file, raw line and reason."""
    return staged_lines(spark, out).where("reason is not null").select("source_file", "raw_line", "reason")


def event_file_report(spark: SparkSession, out: str) -> DataFrame:
    """Per file: lines, loaded and rejected lines, plays, seconds listened, first and last event."""
    loaded = F.col("reason").isNull()
    event = lambda pick: F.timestamp_millis(pick(F.when(loaded, F.col("ts"))))
    return staged_lines(spark, out).groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count_if(loaded).alias("loaded"), F.count_if(~loaded).alias("rejected"),
        F.count_if(loaded & (F.col("page") == "NextSong")).alias("plays"),
        F.coalesce(F.sum(F.when(loaded, F.col("length"))), F.lit(0.0)).alias("listened"),
        event(F.min).alias("first_event"), event(F.max).alias("last_event"))


# ------------------------------------------------------------- song catalog

def load_catalog_files(spark: SparkSession, root: str, out: str) -> None:
    """Stage all JSON files below ``root``, in place of what was staged before."""
    lines = text_lines(spark, root).withColumnRenamed("source_file", "file")
    staged = stage_json_auto(lines, SONG_CATALOG, strict=True)
    Loads(spark, out).add({"songs": staged.select(*STAGED_SONGS.names).withColumn("part", F.lit("all"))}, parts=["all"])


def staged_songs(spark: SparkSession, out: str) -> DataFrame:
    return Loads(spark, out).read("songs", STAGED_SONGS).where("reason is null").select(*SONG_CATALOG.names)


def rejected_songs(spark: SparkSession, out: str) -> DataFrame:
    """Rejected catalog lines as they stand in their file, with its folder, the reason and the value at fault."""
    rejected = Loads(spark, out).read("songs", STAGED_SONGS).where("reason is not null")
    return rejected.select(F.regexp_replace("file", "/?[^/]*$", "").alias("folder"), "source_file", "column_name", "value",
                           "reason", "raw_line")


# ------------------------------------------------------------- bikeshare trips

TRIP_LAYOUTS = {"legacy": TRIPS_LEGACY, "rides": RIDES}


def load_trip_files(spark: SparkSession, folders: dict[str, str], out: str) -> None:
    """Stage the CSV files of each layout's folder, in place of both tables staged before.

    Names may hold commas, quotes and line breaks, so that a file can't be split and
    one task reads all of it: deliver large months in several files of about a
    hundred megabytes.
    """
    tables = {layout: scan_csv(spark, folders[layout], schema, check_header=True).withColumn("part", F.lit("all"))
              for layout, schema in TRIP_LAYOUTS.items()}
    Loads(spark, out).add(tables, parts=["all"])


def staged_trips(spark: SparkSession, out: str, layout: str) -> DataFrame:
    return Loads(spark, out).read(layout, TRIP_LAYOUTS[layout]).select(*TRIP_LAYOUTS[layout].names)


def trip_file_report(spark: SparkSession, out: str) -> DataFrame:
    """Per layout and month of start: trips, start stations, trips without one, and seconds ridden."""
    columns = {"legacy": ("start_date", "end_date", "start_station_number"), "rides": ("started_at", "ended_at", "start_station_id")}
    trips = None
    for layout, (start, end, station) in columns.items():
        part = staged_trips(spark, out, layout).select(
            F.lit(layout).alias("layout"), F.trunc(F.col(start).cast("date"), "month").alias("month"),
            F.when(F.col(station) != "", F.col(station)).alias("station"),
            (F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))).alias("micros"))
        trips = part if trips is None else trips.unionByName(part)
    return trips.groupBy("layout", "month").agg(
        F.count("*").alias("trips"), F.count_distinct("station").alias("stations"),
        F.count_if(F.col("station").isNull()).alias("no_station"),
        (F.coalesce(F.sum("micros"), F.lit(0)) / 1_000_000).alias("seconds"))


# ------------------------------------------------------------- daily exports

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
MERGED_COLUMN = "column_name string, type string, files long, filled long"


def merge_event_exports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Merge all CSV files below ``root`` into one typed table at ``out`` and report its columns.

    Columns are matched by the names in each file's header.  A column is
    ``bigint`` if all its values in all files are whole numbers that fit,
    ``double`` if all are numbers, else ``string``.  Null and empty text both count
    as missing.  Files with the same header are read together.
    """
    headers = text_lines(spark, root).withColumn("place", F.monotonically_increasing_id()).groupBy("source_file").agg(
        F.min_by("raw_line", "place").alias("header"))
    paths = list_files(spark, root).join(headers, "source_file").groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    layouts = [(next(csv.reader([row.header])), row.paths) for row in paths]
    texts = [scan_csv(spark, files, T.StructType([T.StructField(name, T.StringType()) for name in names]))
             for names, files in layouts]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), texts)
    merged = merged.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in merged.columns])
    whole = lambda c: F.col(c).rlike(WHOLE_NUMBER) & F.col(c).try_cast("bigint").isNotNull()
    counts = merged.agg(*[measure.alias(f"{kind}_{i}") for i, c in enumerate(merged.columns) for kind, measure in (
        ("filled", F.count(c)), ("whole", F.count_if(whole(c))), ("number", F.count_if(F.col(c).rlike(NUMBER))))]).first()
    report = []
    for i, name in enumerate(merged.columns):
        filled = counts[f"filled_{i}"]
        kind = "string" if not filled else "bigint" if counts[f"whole_{i}"] == filled else \
            "double" if counts[f"number_{i}"] == filled else "string"
        report.append((name, kind, sum(len(files) for names, files in layouts if name in names), filled))
    merged.select(*[F.col(name).cast(kind).alias(name) for name, kind, *_ in report]).write.mode("overwrite").parquet(out)
    return spark.createDataFrame(report, MERGED_COLUMN)
