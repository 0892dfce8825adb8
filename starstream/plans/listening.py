"""How listening develops from week to week, from the activity log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starstream.plans.music import activity, logged_in, plays

CHART_SIZE = 10
DAY_MILLIS = 86_400_000


def week_start(millis: str) -> Column:
    """Monday, in UTC whatever the session's zone, of a time in epoch milliseconds."""
    day = F.date_from_unix_date(F.floor(F.col(millis) / DAY_MILLIS).cast("int"))
    return F.trunc(day, "week")


def weekly_song_chart(log: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """The most played songs of each week with their rank in the week before.

    Plays are counted per song first; the ranking then only sees one row per
    week and song.
    """
    counts = (plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
              .groupBy(week_start("ts").alias("week_start"), "song", "artist")
              .agg(F.count("*").alias("plays"),
                   F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners")))
    order = Window.partitionBy("week_start").orderBy(F.desc("plays"), F.desc("listeners"), "song", "artist")
    chart = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    before = chart.select(F.date_add("week_start", 7).alias("week_start"), "song", "artist",
                          F.col("rank").alias("previous_rank"))
    return (chart.join(before, ["week_start", "song", "artist"], "left")
            .select("week_start", "rank", "song", "artist", "plays", "listeners", "previous_rank"))


def songs_heard_together(log: DataFrame, size: int = 5) -> DataFrame:
    """The songs most often played in the same sessions as each song.

    A session counts once for a pair, so its plays are reduced to different songs
    before they are paired.
    """
    song = F.struct("song", "artist")
    heard = (logged_in(plays(log)).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
             .select("userId", "sessionId", song.alias("heard")).distinct())
    pairs = (heard.join(heard.withColumnRenamed("heard", "companion"), ["userId", "sessionId"]).where("heard != companion")
             .groupBy("heard", "companion").agg(F.count("*").alias("sessions")))
    order = Window.partitionBy("heard").orderBy(F.desc("sessions"), "companion")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
            .select("heard.song", "heard.artist", "rank", F.col("companion.song").alias("companion_song"),
                    F.col("companion.artist").alias("companion_artist"), "sessions"))


def weekly_retention(log: DataFrame) -> DataFrame:
    """Per week, how many listeners play again in the next one; unknown for the latest week."""
    listeners = logged_in(plays(log)).select(week_start("ts").alias("week_start"), "userId").distinct()
    again = listeners.select(F.date_sub("week_start", 7).alias("week_start"), "userId", F.lit(1).alias("again"))
    weeks = (listeners.join(again, ["week_start", "userId"], "left").groupBy("week_start")
             .agg(F.count("*").alias("listeners"), F.count("again").alias("returned")))
    # One row per week.
    known = F.col("week_start") < F.max("week_start").over(Window.partitionBy())
    return (weeks.withColumn("returned", F.when(known, F.col("returned")))
            .withColumn("retention", F.col("returned") / F.col("listeners")))


def session_length_quantiles(log: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate median and 90th percentile of session seconds, by the level of a session's last event."""
    sessions = logged_in(log).groupBy("userId", "sessionId").agg(
        ((F.max("ts") - F.min("ts")) / 1000).alias("seconds"),
        F.max(F.struct("ts", "itemInSession", "level"))["level"].alias("level"))
    quantiles = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return (sessions.groupBy("level").agg(F.count("*").alias("sessions"), quantiles.alias("q"))
            .select("level", "sessions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def weekly_song_chart_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_song_chart(activity(spark, folder))


def weekly_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_retention(activity(spark, folder))


def session_length_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return session_length_quantiles(activity(spark, folder))


def songs_heard_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return songs_heard_together(activity(spark, folder))
