"""Music listening: catalog and activity log into a star schema, and the play joins.

The song catalog (one JSON record per song file) and the app's activity log
(one JSON line per event) become the five-table star: songs, artists, users,
time and the plays fact.  Four ways of deciding "which song was played" are
kept side by side because they answer different questions:

* ``plays_by_title``        - title only; songs sharing a title multiply rows.
* ``plays_by_title_artist`` - title and artist name against raw catalog rows.
* ``plays_left_enriched``   - every play kept, ids where title, artist and
  duration match.
* ``plays_lookup_first``    - exactly one row per play, at most one match.

Job functions ``*_job(spark, folder)`` read the raw tables from ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.functions.time import (calendar_parts, epoch_millis_to_second, epoch_millis_to_ts,
                                       utc_wall_clock, utc_wall_clock_seconds)
from starstream.functions.values import hash_key, map_of_records, truncate_decimal
from starstream.operators.keyed import insert_ignore
from starstream.operators.relational import preview, unique_id
from starstream.operators.sequence import next_value, previous_value
from starstream.session import cut_lineage, work_dir
from starstream.sinks import write_parquet, write_partitioned
from starstream.sources.tables import read_table

PLAY_PAGE = "NextSong"


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_catalog")


# Tasks that share out the song table's many small folders, one per year and artist.
SONG_FOLDER_TASKS = 64


def activity(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listen_log")


def plays(log: DataFrame) -> DataFrame:
    """Play events: rows of the ``NextSong`` page, repeats included."""
    return log.filter(F.col("page") == PLAY_PAGE)


def logged_in(log: DataFrame) -> DataFrame:
    """Events of identified users (logged-out events carry an empty user id)."""
    return log.filter(F.col("userId").isNotNull() & (F.col("userId") != ""))


# --------------------------------------------------------------- dimensions

def songs_dim(cat: DataFrame) -> DataFrame:
    """Distinct song tuples; rows without a song id are left out."""
    return (cat.filter(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration").distinct())


def artists_dim(cat: DataFrame) -> DataFrame:
    """Distinct artist tuples; an artist id may appear with several locations."""
    return cat.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    ).distinct()


_USER_COLS = {"userId": "user_id", "firstName": "first_name", "lastName": "last_name",
              "gender": "gender", "level": "level"}


def user_levels(events: DataFrame) -> DataFrame:
    """One row per identified user and level seen in ``events``."""
    return logged_in(events).select(*[F.col(s).alias(d) for s, d in _USER_COLS.items()]).distinct()


def users_dim_distinct(log: DataFrame) -> DataFrame:
    """One row per user and level seen in plays."""
    return user_levels(plays(log))


def users_dim_current(log: DataFrame) -> DataFrame:
    """One row per user: names from the first play, level from the latest.

    Each choice is a ``min`` over a struct (order, value) in a single
    aggregation; ties on the order pick the smallest value of that column.
    The latest play is the smallest of the *negated* order, so the level tie
    also resolves to the smallest level.  Aggregates combine map-side, so a
    heavy user costs no more than any other.
    """
    p = logged_in(plays(log))
    order = [F.col("ts"), F.col("sessionId"), F.col("itemInSession")]
    neg = [-F.col("ts"), -F.col("sessionId"), -F.col("itemInSession")]

    def smallest(keys, c):
        # Among rows tied on the order, a present value beats a missing one.
        return F.min(F.struct(*keys, F.col(c).isNull(), F.col(c).alias("v")))["v"]

    return p.groupBy(F.col("userId").alias("user_id")).agg(
        smallest(order, "firstName").alias("first_name"),
        smallest(order, "lastName").alias("last_name"),
        smallest(order, "gender").alias("gender"),
        smallest(neg, "level").alias("level"))


def time_dim(log: DataFrame) -> DataFrame:
    """One row per distinct play start time with its UTC calendar parts."""
    ts = plays(log).select("ts").distinct()
    wall = utc_wall_clock("ts")
    parts = calendar_parts(wall, "sun1")
    return ts.select(epoch_millis_to_ts("ts").alias("start_time"),
                     *[v.cast("int").alias(k) for k, v in parts.items()])


# ------------------------------------------------------------ play joins

def plays_by_title(log: DataFrame, cat: DataFrame) -> DataFrame:
    """Plays matched to distinct songs on exact title alone."""
    s = songs_dim(cat).select(F.col("title").alias("_title"), "song_id", "artist_id")
    return (plays(log).join(s, F.col("song") == F.col("_title"), "inner")
            .select("ts", F.col("sessionId").alias("session_id"),
                    F.col("itemInSession").alias("item_in_session"), F.col("userId").alias("user_id"),
                    "song", "song_id", "artist_id"))


def plays_by_title_artist(log: DataFrame, cat: DataFrame) -> DataFrame:
    """Plays matched to raw catalog rows on exact title and artist name."""
    c = cat.select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
                   "song_id", "artist_id")
    return (plays(log).join(c, (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist")))
            .select("ts", F.col("sessionId").alias("session_id"),
                    F.col("itemInSession").alias("item_in_session"), F.col("userId").alias("user_id"),
                    "song", "song_id", "artist_id"))


def plays_left_enriched(log: DataFrame, cat: DataFrame) -> DataFrame:
    """Every play; catalog ids attached where title, artist and duration all match."""
    s = cat.select("song_id", "artist_id", F.col("title").alias("_title"),
                   F.col("artist_name").alias("_artist"), F.col("duration").alias("_dur")).distinct()
    cond = ((F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist"))
            & (F.col("length") == F.col("_dur")))
    return (plays(log).join(s, cond, "left")
            .select("ts", F.col("sessionId").alias("session_id"),
                    F.col("itemInSession").alias("item_in_session"), F.col("userId").alias("user_id"),
                    "song", "artist", "length", "song_id", "artist_id"))


def first_candidates(cat: DataFrame) -> DataFrame:
    """At most one catalog candidate per (title, artist name, duration): the
    smallest song id, then the smallest artist id."""
    best = (cat.filter(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                       & F.col("duration").isNotNull())
            .groupBy(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
                     F.col("duration").alias("_dur"))
            .agg(F.min(F.struct("song_id", "artist_id")).alias("_m")))
    return best.select("_title", "_artist", "_dur", F.col("_m.song_id").alias("song_id"),
                       F.col("_m.artist_id").alias("artist_id"))


def lookup_first(p: DataFrame, cat: DataFrame) -> DataFrame:
    """Attach ``song_id``/``artist_id`` of the first candidate to each play.

    The candidate side is unique on its join key, so the left join keeps
    exactly one row per play.
    """
    cond = ((F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist"))
            & (F.col("length") == F.col("_dur")))
    return p.join(first_candidates(cat), cond, "left").drop("_title", "_artist", "_dur")


def plays_lookup_first(log: DataFrame, cat: DataFrame) -> DataFrame:
    """Exactly one row per play with at most one catalog match."""
    return lookup_first(plays(log), cat).select(
        "ts", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        F.col("userId").alias("user_id"), "level", "song", "song_id", "artist_id")


def song_plays_by_level(log: DataFrame, cat: DataFrame) -> DataFrame:
    """Plays per catalog song and subscription level, matching title and artist.

    Plays are first counted per (song, artist, level), so the join sees one row
    per distinct played pair instead of every play.
    """
    counted = (plays(log).groupBy("song", "artist", "level").agg(F.count(F.lit(1)).alias("n")))
    songs = cat.select("song_id", "title", "artist_name").distinct()
    joined = counted.join(songs, (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name")))
    return joined.groupBy("song_id", "level").agg(
        F.min("title").alias("title"), F.min("artist_name").alias("artist_name"),
        F.sum("n").alias("plays")).select("song_id", "title", "artist_name", "level", "plays")


# --------------------------------------------------------- play analytics

def play_key_collisions(log: DataFrame) -> DataFrame:
    """Hash play keys (session + whole-second start) shared by two or more plays."""
    p = plays(log).select(
        F.col("sessionId").alias("session_id"), epoch_millis_to_second("ts").alias("start_time"),
        hash_key("sessionId", F.date_format(utc_wall_clock_seconds("ts"), "yyyy-MM-dd HH:mm:ss"))
        .alias("playid"))
    return (p.groupBy("playid")
            .agg(F.min("session_id").alias("session_id"), F.min("start_time").alias("start_time"),
                 F.count(F.lit(1)).alias("plays"))
            .filter(F.col("plays") >= 2)
            .select("playid", "session_id", "start_time", "plays"))


def songs_insert_ignore(cat: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Catalog files loaded in file order into a songs table keyed by song id,
    the first row per key staying (smallest file, then smallest values)."""
    rows = cat.filter(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year", "duration", "source_file")
    return insert_ignore(target, rows, ["song_id"],
                         ["source_file", "title", "artist_id", "year", "duration"])


def user_level_history(log: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Each change of a user's subscription level, with the time it lasted until.

    Exact repeated rows need no separate pass: a repeat has the same level as
    the row before it, so it never starts a change.  The ordered scan per user
    runs per (user, hour) so a heavy user is spread over many tasks.
    """
    ev = logged_in(log).select(F.col("userId").alias("user_id"), "ts", "sessionId",
                               "itemInSession", "level")
    order = ["ts", "sessionId", "itemInSession", "level"]
    bucket = F.floor(F.col("ts") / F.lit(bucket_ms))
    # Only the first event of a user has no previous one; its level may be null like any other.
    with_prev = previous_value(ev.withColumn("_level", F.struct("level")), ["user_id"], bucket, order, "_level", "_prev")
    changes = with_prev.filter(~F.col("_prev").eqNullSafe(F.col("_level")))
    # Change rows are few; materialising them keeps the second ordered scan from
    # recomputing the first over the whole log.
    changes = cut_lineage(changes.select("user_id", "level", "ts", "sessionId", "itemInSession"))
    with_next = next_value(changes, ["user_id"], F.floor(F.col("ts") / F.lit(bucket_ms)),
                           ["ts", "sessionId", "itemInSession", "level"], "ts", "_next")
    return with_next.select("user_id", "level", epoch_millis_to_ts("ts").alias("changed_at"),
                            epoch_millis_to_ts("_next").alias("until"))


def session_summary(log: DataFrame) -> DataFrame:
    """Per user session: events, plays, distinct songs, paid plays, first and last time."""
    ev = logged_in(log).distinct()
    is_play = F.col("page") == PLAY_PAGE
    return ev.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        F.count_distinct(F.when(is_play & F.col("song").isNotNull() & F.col("artist").isNotNull(),
                                F.struct("song", "artist"))).alias("songs"),
        F.count_if(is_play & (F.col("level") == "paid")).alias("paid_plays"),
        epoch_millis_to_ts(F.min("ts")).alias("first_ts"),
        epoch_millis_to_ts(F.max("ts")).alias("last_ts"),
    ).select("user_id", "session_id", "events", "plays", "songs", "paid_plays", "first_ts", "last_ts")


def daily_listeners_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listening users per UTC day (HyperLogLog++ sketches,
    merged map-side, so the cost does not grow with the number of users)."""
    p = logged_in(plays(log))
    return (p.groupBy(F.to_date(utc_wall_clock("ts")).alias("day"))
            .agg(F.greatest(F.approx_count_distinct("userId", rsd), F.lit(1)).cast("long").alias("listeners")))


def recent_plays_top(log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent distinct plays, ranked in a repeatable order."""
    # Only plays of the newest times can be among them, so only those are compared as whole rows.
    newest = plays(log).select("ts").distinct().orderBy(F.desc("ts")).limit(n)
    p = plays(log).join(F.broadcast(newest), "ts", "left_semi").distinct()
    order = [F.col("ts").desc(), F.col("sessionId").desc(), F.col("itemInSession").desc(),
             F.col("userId").asc()]
    top = preview(p, n, order)
    return top.select("rank", "ts", F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
                      F.col("itemInSession").alias("item_in_session"), "song", "artist")


# ------------------------------------------------------ staging and loads

def stage_log_events(log: DataFrame) -> DataFrame:
    """The activity log in snake-case warehouse columns, epoch-ms time parsed."""
    return log.select(
        "artist", "auth", F.col("firstName").alias("first_name"), "gender",
        F.col("itemInSession").alias("item_in_session"), F.col("lastName").alias("last_name"),
        "length", "level", "location", "method", "page", "registration",
        F.col("sessionId").alias("session_id"), "song", "status", epoch_millis_to_ts("ts").alias("ts"),
        F.col("userAgent").alias("user_agent"), F.col("userId").alias("user_id"))


def catalog_load_rejects(cat: DataFrame, max_text: int = 256) -> DataFrame:
    """Catalog rows a typed warehouse load would reject, one row per failed rule."""
    def problem(col, value, reason, cond):
        return F.when(cond, F.struct(F.lit(col).alias("column_name"),
                                     value.cast("string").alias("value"), F.lit(reason).alias("reason")))

    rules = [problem(c, F.lit(None), "missing", F.col(c).isNull())
             for c in ["song_id", "artist_id", "title", "artist_name", "source_file"]]
    rules += [problem(c, F.col(c), "too_long", F.length(c) > max_text)
              for c in ["artist_name", "title", "artist_location"]]
    rules.append(problem("year", F.col("year"), "out_of_range", ~F.col("year").between(0, 9999)))
    return (cat.select("source_file", "song_id",
                       F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("r"))
            .select("source_file", "song_id", "r.column_name", "r.value", "r.reason"))


def artist_coords_truncated(cat: DataFrame) -> DataFrame:
    """Artist coordinates as scale-0 decimals, cut toward zero like the warehouse load."""
    return (cat.select("artist_id", "artist_latitude", "artist_longitude").distinct()
            .select("artist_id", truncate_decimal("artist_latitude").alias("latitude"),
                    truncate_decimal("artist_longitude").alias("longitude")))


def title_lowercase(cat: DataFrame) -> DataFrame:
    """Every catalog title lower-cased by the locale-independent Unicode mapping."""
    return cat.select("song_id", "title", F.lower("title").alias("title_lower"))


CLICK_ATTRIBUTES = ["artist", "song", "location"]


def click_events(log: DataFrame) -> DataFrame:
    """Click-style events whose non-null attributes are nested as a map of records."""
    return logged_in(log).select(
        F.concat(F.col("userId"), F.lit("@listener.example.test")).alias("email"),
        F.col("ts").cast("string").alias("timestamp"), F.col("page").alias("uri"),
        F.col("itemInSession").cast("int").alias("number"),
        map_of_records(CLICK_ATTRIBUTES).alias("attributes"))


def flatten_click_attributes(clicks: DataFrame) -> DataFrame:
    """Back from the map: one row per attribute (name, element, content)."""
    return clicks.select("email", "timestamp", F.explode("attributes").alias("name", "record")) \
        .select("email", "timestamp", "name", "record.element", "record.content")


def source_file_inventory(cat: DataFrame, log: DataFrame) -> DataFrame:
    """Per top-level folder: files, first and last file name, rows read."""
    per_file = (cat.groupBy("source_file").count()
                .unionByName(log.groupBy("source_file").count())
                .groupBy("source_file").agg(F.sum("count").alias("rows")))
    return (per_file.groupBy(F.substring_index("source_file", "/", 1).alias("folder"))
            .agg(F.count(F.lit(1)).alias("files"), F.min("source_file").alias("first_file"),
                 F.max("source_file").alias("last_file"), F.sum("rows").alias("rows")))


# ------------------------------------------------------------- lake star

# Matches of plays and songs that one task joins and writes; a title with more is shared out.
MATCHES_PER_TASK = 5_000_000


def busy_titles(p: DataFrame, songs: DataFrame, most: int) -> DataFrame:
    """Titles with more than ``most`` matches of plays ``p`` and ``songs``, and the ``shares`` to part them into."""
    matches = (p.groupBy("song").agg(F.count("*").alias("plays"))
               .join(songs.groupBy("song").agg(F.count("*").alias("songs")), "song"))
    return matches.select("song", F.ceil(F.col("plays") * F.col("songs") / most).alias("shares")).where("shares > 1")


def lake_plays(log: DataFrame, cat: DataFrame, matches_per_task: int = MATCHES_PER_TASK) -> DataFrame:
    """The lake's plays fact: plays joined to songs on title, with a unique id
    and year/month partition columns.

    A play has a row for each song of its title.  The plays of a title with very
    many such rows are parted into shares, and its songs are repeated for each.
    """
    p, songs = plays(log), songs_dim(cat).withColumnRenamed("title", "song")
    busy = F.broadcast(busy_titles(p, songs, matches_per_task))
    shares = F.coalesce("shares", F.lit(1))
    p = p.join(busy, "song", "left").withColumn("_share", F.pmod(F.xxhash64("ts", "sessionId", "itemInSession"), shares))
    s = songs.join(busy, "song", "left").select(
        "song", "song_id", "artist_id", F.explode(F.sequence(F.lit(0).cast("bigint"), shares - 1)).alias("_share"))
    wall = utc_wall_clock("ts")
    return (p.join(s, ["song", "_share"])
            .select(unique_id("songplay_id"), epoch_millis_to_ts("ts").alias("start_time"),
                    F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
                    F.col("sessionId").alias("session_id"), "location",
                    F.col("userAgent").alias("user_agent"),
                    F.year(wall).alias("year"), F.month(wall).alias("month")))


def lake_star(log: DataFrame, cat: DataFrame, out: str) -> dict[str, str]:
    """Write the five star tables as Parquet under ``out``; a rerun replaces them.

    Songs are partitioned by year and artist, time and plays by year and month;
    users and artists are small and unpartitioned.  Plays can have far more rows
    than the log, so they are written where they are joined.
    """
    paths = {}
    paths["songs"] = write_partitioned(songs_dim(cat), f"{out}/songs", ["year", "artist_id"],
                                       tasks=SONG_FOLDER_TASKS)
    paths["artists"] = write_parquet(artists_dim(cat), f"{out}/artists")
    paths["users"] = write_parquet(users_dim_distinct(log), f"{out}/users")
    paths["time"] = write_partitioned(time_dim(log), f"{out}/time", ["year", "month"])
    paths["songplays"] = write_partitioned(lake_plays(log, cat), f"{out}/songplays", ["year", "month"], in_place=True)
    return paths


LAKE_PLAYS_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                      "session_id", "location", "user_agent", "year", "month"]


# ------------------------------------------------------------------ jobs

def lake_star_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "lake_star", folder)
    paths = lake_star(activity(spark, folder), catalog(spark, folder), out)
    fact = spark.read.parquet(paths["songplays"])
    return fact.select(*[F.col(c).cast("int") if c in ("year", "month") else F.col(c)
                         for c in LAKE_PLAYS_COLUMNS])


def songs_dim_job(spark, folder):
    return songs_dim(catalog(spark, folder))


def artists_dim_job(spark, folder):
    return artists_dim(catalog(spark, folder))


def users_dim_distinct_job(spark, folder):
    return users_dim_distinct(activity(spark, folder))


def users_dim_current_job(spark, folder):
    return users_dim_current(activity(spark, folder))


def time_dim_job(spark, folder):
    return time_dim(activity(spark, folder))


def song_plays_by_level_job(spark, folder):
    return song_plays_by_level(activity(spark, folder), catalog(spark, folder))


def plays_by_title_job(spark, folder):
    return plays_by_title(activity(spark, folder), catalog(spark, folder))


def plays_by_title_artist_job(spark, folder):
    return plays_by_title_artist(activity(spark, folder), catalog(spark, folder))


def plays_left_enriched_job(spark, folder):
    return plays_left_enriched(activity(spark, folder), catalog(spark, folder))


def plays_lookup_first_job(spark, folder):
    return plays_lookup_first(activity(spark, folder), catalog(spark, folder))


def play_key_collisions_job(spark, folder):
    return play_key_collisions(activity(spark, folder))


def songs_insert_ignore_job(spark, folder):
    return songs_insert_ignore(catalog(spark, folder))


def user_level_history_job(spark, folder):
    return user_level_history(activity(spark, folder))


def session_summary_job(spark, folder):
    return session_summary(activity(spark, folder))


def daily_listeners_approx_job(spark, folder):
    return daily_listeners_approx(activity(spark, folder))


def recent_plays_top_job(spark, folder):
    return recent_plays_top(activity(spark, folder))


def stage_log_events_job(spark, folder):
    return stage_log_events(activity(spark, folder))


def catalog_load_rejects_job(spark, folder):
    return catalog_load_rejects(catalog(spark, folder))


def artist_coords_truncated_job(spark, folder):
    return artist_coords_truncated(catalog(spark, folder))


def title_lowercase_job(spark, folder):
    return title_lowercase(catalog(spark, folder))


def click_attribute_map_job(spark, folder):
    return click_events(activity(spark, folder))


def source_file_inventory_job(spark, folder):
    return source_file_inventory(catalog(spark, folder), activity(spark, folder))
