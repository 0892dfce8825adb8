"""Serving tables: the daily event export cleaned, then three query-shaped keyed tables.

Each keyed table answers one lookup without a scan: which song was heard at a
session position, a user's session playlist in play order, and who listened to
a title.  A repeated key overwrites, so the row from the latest daily file
wins (then the largest values, which makes the choice deterministic).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.functions.values import any_missing
from starstream.operators.keyed import cluster_layout, keyed_table
from starstream.operators.quality import audit_counts
from starstream.plans.music import activity
from starstream.session import input_tag, work_dir
from starstream.sinks import load_truncate, reset_tables, write_bucketed, write_csv, write_parquet
from starstream.schemas import LISTEN_LOG
from pyspark.sql import types as T

# The daily CSV export carries every log column except the agent and the file name.
EXPORT_COLUMNS = [f.name for f in LISTEN_LOG.fields if f.name not in ("userAgent", "source_file")]
_EXPORT_STRINGS = {f.name for f in LISTEN_LOG.fields if isinstance(f.dataType, T.StringType)}
DROPPED_COLUMNS = ["auth", "method", "page", "registration", "status", "ts"]
CLEAN_COLUMNS = [c for c in EXPORT_COLUMNS if c not in DROPPED_COLUMNS]

CLEAN_SCHEMA = T.StructType([
    T.StructField(c, T.IntegerType() if c == "userId" else LISTEN_LOG[c].dataType)
    for c in CLEAN_COLUMNS])


def complete(log: DataFrame):
    """True for export rows with no missing value (null, or empty text)."""
    return ~any_missing(EXPORT_COLUMNS, _EXPORT_STRINGS)


def clean_events(log: DataFrame, keep_source: bool = False) -> DataFrame:
    """Drop incomplete rows first, then the six unused columns; user id as an integer."""
    extra = ["source_file"] if keep_source else []
    return (log.filter(complete(log))
            .select(*[F.col(c).try_cast("int").alias(c) if c == "userId" else F.col(c)
                      for c in CLEAN_COLUMNS], *extra))


def export_clean_audit(log: DataFrame) -> DataFrame:
    """Rows after each cleaning step, counted in one pass, with column counts."""
    ok = complete(log)
    counts = audit_counts(log, {"read": None, "complete": ok, "written": ok})
    widths = F.when(F.col("stage") == "written", F.lit(len(CLEAN_COLUMNS))).otherwise(
        F.lit(len(EXPORT_COLUMNS)))
    return counts.select("stage", "rows", widths.cast("int").alias("columns"))


def session_song(events: DataFrame) -> DataFrame:
    """Keyed by (session, item): artist, title and length heard there."""
    return keyed_table(
        events, ["sessionId"], ["itemInSession"],
        {"artist_name": "artist", "song_title": "song", "song_length": "length"},
        ["source_file", "artist", "song", "length"],
    ).select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
             "artist_name", "song_title", "song_length")


def user_session(events: DataFrame) -> DataFrame:
    """Partitioned by (user, session), clustered by item: the session playlist."""
    return keyed_table(
        events, ["userId", "sessionId"], ["itemInSession"],
        {"artist_name": "artist", "song_title": "song", "first_name": "firstName",
         "last_name": "lastName"},
        ["source_file", "artist", "song", "firstName", "lastName"],
    ).select(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
             F.col("itemInSession").alias("item_in_session"), "artist_name", "song_title",
             "first_name", "last_name")


def song_user(events: DataFrame) -> DataFrame:
    """Partitioned by title, clustered by user: who listened to a song."""
    return keyed_table(
        events, ["song"], ["userId"],
        {"first_name": "firstName", "last_name": "lastName"},
        ["source_file", "firstName", "lastName"],
    ).select(F.col("song").alias("song_title"), F.col("userId").alias("user_id"),
             "first_name", "last_name")


KEYED_TABLES = {
    "session_song": (session_song, ["session_id"], ["item_in_session"]),
    "user_session": (user_session, ["user_id", "session_id"], ["item_in_session"]),
    "song_user": (song_user, ["song_title"], ["user_id"]),
}


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def serving_load(spark: SparkSession, log: DataFrame, out: str, db: str) -> DataFrame:
    """Clean, export CSV, recreate the keyspace, load the three keyed tables.

    Returns ``table_name, rows`` read from the loaded tables.
    """
    events = clean_events(log, keep_source=True)
    write_csv(events.drop("source_file"), f"{out}/events_csv", single_file=False)
    tables = {name: build(events) for name, (build, _, _) in KEYED_TABLES.items()}
    reset_tables(spark, db, f"{out}/keyspace", {n: _ddl(t) for n, t in tables.items()})
    for name, (_, pk, ck) in KEYED_TABLES.items():
        load_truncate(cluster_layout(tables[name], pk, ck), f"{db}.{name}")
    counts = [spark.table(f"{db}.{n}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows") for n in KEYED_TABLES]
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df


# ------------------------------------------------------------- lookups

# The column that each stored table is looked up by, and the order of its rows.
LOOKUP_KEYS = {"session_song": ["session_id", "item_in_session"], "user_session": ["user_id", "session_id", "item_in_session"],
               "song_user": ["song_title", "user_id"]}
ANSWER = {"item_in_session": "bigint", "artist_name": "string", "song_title": "string", "song_length": "double",
          "user_id": "int", "first_name": "string", "last_name": "string"}


def store_lookup_tables(spark: SparkSession, log: DataFrame, out: str, db: str) -> None:
    """Store the three keyed tables in buckets by the column that is looked up."""
    events = clean_events(log, keep_source=True)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{out}/{db}'")
    for name, (first, *rest) in LOOKUP_KEYS.items():
        write_bucketed(KEYED_TABLES[name][0](events), f"{db}.{name}", f"{out}/{name}", first, [first, *rest])


def heard_at(spark: SparkSession, db: str, session_id: int, item_in_session: int) -> DataFrame:
    """What was heard at one position of a session."""
    return spark.table(f"{db}.session_song").where(
        (F.col("session_id") == session_id) & (F.col("item_in_session") == item_in_session))


def latest_playlist(spark: SparkSession, db: str, user_id: int) -> DataFrame:
    """Playlist of a user's session with the largest number."""
    mine = spark.table(f"{db}.user_session").where(F.col("user_id") == user_id)
    return mine.join(mine.agg(F.max("session_id").alias("session_id")), "session_id")


def listeners_of(spark: SparkSession, db: str, song_title: str) -> DataFrame:
    """Everyone who played a song, by its exact title."""
    return spark.table(f"{db}.song_user").where(F.col("song_title") == song_title)


def answers(questions: dict[int, DataFrame]) -> DataFrame:
    """Several lookups as one table, with the number of the question; columns that one lacks are null."""
    parts = [rows.select(F.lit(number).cast("int").alias("question"), *[
        (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in ANSWER.items()])
        for number, rows in questions.items()]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ jobs

def serving_lookups_job(spark: SparkSession, folder: str, session_id: int = 338, item_in_session: int = 4, user_id: int = 26,
                        song_title: str = "Wild Silver") -> DataFrame:
    """The music app's questions: a song at a session position, a user's latest playlist, and a song's listeners."""
    db = f"lookups_{input_tag(folder)}"
    store_lookup_tables(spark, activity(spark, folder), work_dir(spark, "serving_lookups", folder), db)
    return answers({1: heard_at(spark, db, session_id, item_in_session).drop("session_id"),
                    2: latest_playlist(spark, db, user_id), 3: listeners_of(spark, db, song_title)})


def event_export_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "event_export_clean", folder)
    events = spark.read.parquet(write_parquet(clean_events(activity(spark, folder)), f"{out}/events"))
    write_csv(events, f"{out}/events_csv")
    return events


def export_clean_audit_job(spark, folder):
    return export_clean_audit(activity(spark, folder))


def serving_load_job(spark, folder):
    return serving_load(spark, activity(spark, folder), work_dir(spark, "serving_load", folder),
                        f"serving_{input_tag(folder)}")


def song_at_session_item_job(spark, folder):
    return session_song(clean_events(activity(spark, folder), keep_source=True))


def session_playlist_job(spark, folder):
    return user_session(clean_events(activity(spark, folder), keep_source=True))


def song_listeners_job(spark, folder):
    return song_user(clean_events(activity(spark, folder), keep_source=True))
