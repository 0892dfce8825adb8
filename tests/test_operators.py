"""Operators and functions on small hand-built rows, against brute-force versions."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starstream.functions import time as tf
from starstream.functions import values as vf
from starstream.operators import quality, relational, sequence
from starstream.plans import music


def rows(df, order=None):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# ------------------------------------------------------------ ordered scans

def test_neighbours_match_plain_windows_with_a_hot_key(spark):
    rnd = random.Random(7)
    data = [("hot", rnd.randrange(0, 50_000), rnd.choice("ab")) for _ in range(3000)]
    data += [(f"u{k}", rnd.randrange(0, 50_000), rnd.choice("ab")) for k in range(40) for _ in range(5)]
    df = spark.createDataFrame(data, "key string, ts long, v string").withColumn("id", F.monotonically_increasing_id())
    order = ["ts", "id"]
    bucket = F.floor(F.col("ts") / 1000)
    got_prev = sequence.previous_value(df, ["key"], bucket, order, "v", "p")
    got_next = sequence.next_value(df, ["key"], bucket, order, "v", "n")
    w = Window.partitionBy("key").orderBy(*order)
    want_prev = df.withColumn("p", F.lag("v").over(w))
    want_next = df.withColumn("n", F.lead("v").over(w))
    assert rows(got_prev.select("id", "p")) == rows(want_prev.select("id", "p"))
    assert rows(got_next.select("id", "n")) == rows(want_next.select("id", "n"))


# --------------------------------------------------------------- keyed loads


def test_sequence_id_is_dense(spark):
    df = spark.range(0, 1000, numPartitions=7).filter("id % 3 <> 0")
    got = relational.sequence_id(df, "n", start=0)
    assert sorted(r[0] for r in got.select("n").collect()) == list(range(df.count()))


def test_count_distinct_with_null(spark):
    df = spark.createDataFrame([("a", None), ("a", "x"), (None, "x"), ("b", "y")], "c1 string, c2 string")
    assert rows(relational.count_distinct_with_null(df, ["c1", "c2"])) == [("c1", 3), ("c2", 3)]


# ------------------------------------------------------------------ checks

def test_enforce_raises_on_failure(spark):
    empty = spark.createDataFrame([], "x int")
    full = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(quality.CheckFailed):
        quality.enforce(quality.check_has_rows({"empty": empty, "full": full}))
    assert quality.enforce(quality.check_has_rows({"full": full})).count() == 1


def test_constraints_and_references(spark):
    df = spark.createDataFrame([("abc", None), ("x" * 40, "m")], "id string, kind string")
    got = {(r["column_name"], r["rule"]): r["violations"]
           for r in quality.check_constraints(df, ["id", "kind"], {"id": 32}).collect()}
    assert got == {("id", "not_null"): 0, ("kind", "not_null"): 1, ("id", "max_length"): 1}
    dim = spark.createDataFrame([("abc",)], "id string")
    orphans = quality.check_references(df, dim, {"id": "id"})
    assert rows(orphans) == [("x" * 40, 1)]


# ---------------------------------------------------------------- functions

def test_scalar_functions(spark):
    good = base64.b64encode(json.dumps({"email": "a@b.test"}).encode()).decode()
    df = spark.createDataFrame(
        [(good, " 1", 32.7, 20200230, 1543622400000), ("YWJ", "No", -0.5, 20200229, 0),
         ("ab$$", "", -77.9, None, 1546214400000)],
        "b string, flag string, x double, d long, ms long")
    out = df.select(vf.decode_base64("b").alias("txt"), vf.text_to_boolean("flag").alias("flag"),
                    vf.truncate_decimal("x").alias("t"), tf.compact_date("d").alias("d"),
                    tf.weekday_number(tf.utc_wall_clock("ms"), "sun1").alias("w1"),
                    tf.weekday_number(tf.utc_wall_clock("ms"), "mon0").alias("w0"),
                    F.weekofyear(tf.utc_wall_clock("ms")).alias("wk"),
                    F.year(tf.utc_wall_clock("ms")).alias("yr")).collect()
    assert out[0]["txt"] == '{"email": "a@b.test"}' and out[1]["txt"] is None and out[2]["txt"] is None
    assert [r["flag"] for r in out] == [True, False, None]
    assert [int(r["t"]) for r in out] == [32, 0, -77]
    assert out[0]["d"] is None and out[1]["d"] == dt.date(2020, 2, 29)
    # 2018-12-01 is a Saturday; 2018-12-31 is ISO week 1 of calendar year 2018.
    assert (out[0]["w1"], out[0]["w0"]) == (7, 5)
    assert (out[2]["wk"], out[2]["yr"]) == (1, 2018)


def test_click_map_round_trip(spark):
    # Made-up activity rows for the test.
    log = spark.createDataFrame(
        [("Band", "Song", None, "NextSong", 3, 1, "7"), (None, None, None, "Home", 0, 2, "8"),
         (None, None, "Town, ST", "Home", 1, 3, "")],
        "artist string, song string, location string, page string, itemInSession long, ts long, userId string")
    clicks = music.click_events(log)
    got = {r["email"]: r["attributes"] for r in clicks.collect()}
    assert set(got) == {"7@listener.example.test", "8@listener.example.test"}
    assert got["8@listener.example.test"] == {}
    flat = rows(music.flatten_click_attributes(clicks).select("name", "element", "content"))
    assert flat == [("artist", "artist", "Band"), ("song", "song", "Song")]


def test_daily_listeners_within_five_percent(spark, small):
    got = {r["day"]: r["listeners"] for r in music.daily_listeners_approx_job(spark, small).collect()}
    log = music.logged_in(music.plays(music.activity(spark, small)))
    exact = {r["day"]: r["n"] for r in log.groupBy(F.to_date(tf.utc_wall_clock("ts")).alias("day"))
             .agg(F.count_distinct("userId").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n)


# ----------------------------------------------------------------- sources

def test_file_sources_round_trip(spark, scratch):
    from pyspark.sql import types as T
    from starstream.sources import files
    root = os.path.join(scratch, "songs")
    os.makedirs(os.path.join(root, "A", "B"))
    with open(os.path.join(root, "A", "B", "one.json"), "w") as fh:
        fh.write(json.dumps({"song_id": "S1", "title": "Café", "year": 2001}))
    with open(os.path.join(root, "A", "two.json"), "w") as fh:
        fh.write(json.dumps({"song_id": "S2", "title": "Über", "year": 0}))
    schema = T.StructType([T.StructField("song_id", T.StringType()), T.StructField("title", T.StringType()),
                           T.StructField("year", T.LongType())])
    tree = files.scan_json_tree(spark, root, schema)
    assert rows(tree.select("song_id", "title", "year")) == [("S1", "Café", 2001), ("S2", "Über", 0)]
    assert all(r[0].endswith(".json") for r in tree.select("source_file").collect())
    inv = files.file_inventory(spark, root).collect()
    assert [(r["folder"], r["files"]) for r in inv] == [("A", 2)]
    staged = files.stage_json_paths(spark, os.path.join(root, "A", "two.json"),
                                    {"id": "$.song_id", "y": "$.year"}, {"y": "bigint"})
    assert rows(staged) == [("S2", 0)]

    csv_dir = os.path.join(scratch, "csv")
    os.makedirs(csv_dir)
    with open(os.path.join(csv_dir, "a.csv"), "w") as fh:
        fh.write('id,amount\n1,"2,5"\nx,3\n2,4\n')
    spec = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("amount", T.IntegerType())])
    rej = files.load_rejects(spark, csv_dir, spec)
    assert rows(rej.select("column_name", "value", "reason")) == [
        ("amount", "2,5", "bad_type"), ("id", "x", "bad_type")]
