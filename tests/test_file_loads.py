"""File loads into staging tables; all files are made for the tests."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import types as T

from starstream.plans import file_loads
from starstream.sinks.loads import Loads
from starstream.sources.files import load_rejects


def put(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_event_files_are_loaded_once(spark, scratch):
    root, out = f"{scratch}/log data", f"{scratch}/staged"
    put(f"{root}/2018/11/a.json", '{"page":"NextSong","length":2.5,"ts":1500,"userId":"7"}\n{"artist":"Unfin\n')
    put(f"{root}/2018/11/b.json", '{"PAGE":"Home","ts":"2000","sessionId":"x"}\n')

    def report():
        return {r.source_file: (r.lines, r.loaded, r.rejected, r.plays, r.listened) for r in
                file_loads.event_file_report(spark, out).collect()}

    assert file_loads.load_event_files(spark, root, out) == 2
    first = {"2018/11/a.json": (2, 1, 1, 1, 2.5), "2018/11/b.json": (1, 1, 0, 0, 0.0)}
    assert report() == first
    assert [tuple(r) for r in file_loads.rejected_events(spark, out).collect()] == [("2018/11/a.json", '{"artist":"Unfin', "not_json")]
    events = {r.source_file: r for r in file_loads.staged_events(spark, out).collect()}
    assert events["2018/11/b.json"].page == "Home" and events["2018/11/b.json"].ts == 2000
    assert events["2018/11/b.json"].sessionId is None

    assert file_loads.load_event_files(spark, root, out) == 0 and report() == first
    put(f"{root}/2018/12/c.json", '{"page":"NextSong","length":1,"ts":1}\n')
    assert file_loads.load_event_files(spark, root, out) == 1
    assert report() == first | {"2018/12/c.json": (1, 1, 0, 1, 1.0)}
    put(f"{root}/2018/11/b.json", "[]\n\n{}")
    assert file_loads.load_event_files(spark, root, out) == 1
    assert report() == first | {"2018/12/c.json": (1, 1, 0, 1, 1.0), "2018/11/b.json": (3, 1, 2, 0, 0.0)}


def test_catalog_lines_with_unfit_values_are_rejected_whole(spark, scratch):
    root, out = f"{scratch}/songs", f"{scratch}/staged"
    bad = '{"song_id":"S2", "year":"2007?", "duration":"long", "source_file":"A/x.json"}'
    put(f"{root}/A/B/one.json", '{"song_id":"S1","year":1999,"duration":1.5,"title":null}\n' + bad + '\n{"song_id":"Unfin')
    for _ in range(2):
        file_loads.load_catalog_files(spark, root, out)
        assert [(r.song_id, r.year, r.duration, r.title) for r in file_loads.staged_songs(spark, out).collect()] == [
            ("S1", 1999, 1.5, None)]
        assert {tuple(r) for r in file_loads.rejected_songs(spark, out).collect()} == {
            ("A/B", "A/x.json", "duration", "long", "bad_value", bad), ("A/B", None, None, None, "not_json", '{"song_id":"Unfin')}


def test_quoted_breaks_never_split_a_trip(spark, scratch):
    folders, out = {"legacy": f"{scratch}/legacy", "rides": f"{scratch}/rides"}, f"{scratch}/staged"
    put(f"{folders['legacy']}/2020-01.csv", ",".join(file_loads.TRIPS_LEGACY.names) + "\n" +
        '60,2020-01-31T23:59:30.000,2020-02-01T00:00:30.000,001042,"Elm, ""North""\nGate",,,W1,Member\n' * 2)
    put(f"{folders['rides']}/2020-04.csv", ",".join(file_loads.RIDES.names) + "\n" +
        'A1,bike,2020-04-01T10:00:00.000,2020-04-01T09:59:59.500,,"",x,000101,1.5,,,2,member\n')
    for _ in range(2):
        file_loads.load_trip_files(spark, folders, out)
        assert {tuple(map(str, r)) for r in file_loads.trip_file_report(spark, out).collect()} == {
            ("legacy", "2020-01-01", "2", "1", "0", "120.0"), ("rides", "2020-04-01", "1", "0", "1", "-0.5")}
    names = {(r.start_station_number, r.start_station) for r in file_loads.staged_trips(spark, out, "legacy").collect()}
    assert names == {("001042", 'Elm, "North"\nGate')}
    put(f"{folders['rides']}/2020-05.csv", "ride_id,started_at\nA2,x\n")
    with pytest.raises(Py4JJavaError):
        file_loads.load_trip_files(spark, folders, out)
    assert file_loads.trip_file_report(spark, out).count() == 2


def test_unfinished_loads_are_not_seen(spark, scratch):
    loads, schema = Loads(spark, scratch), T.StructType.fromDDL("n int")
    rows = lambda *items: spark.createDataFrame(items, "n int, part string")
    assert loads.read("t", schema).count() == 0
    loads.add({"t": rows((1, "jan"), (2, "feb"))}, parts=["jan", "feb", "mar"], mark="m1")
    rows((9, "jan")).write.partitionBy("part").parquet(f"{scratch}/t/load=00000009-dead")
    loads.add({"t": rows((3, "feb"))}, parts=["feb", "jan"])
    loads.add({"t": spark.createDataFrame([(4,)], "n int")}, mark="m2")
    assert sorted(r.n for r in loads.read("t", schema).collect()) == [3, 4]
    assert [r.n for r in loads.read("t", schema, parts=["feb"]).collect()] == [3]
    assert {(r.part, r.mark) for r in loads.finished().collect() if r.part in ("jan", "mar")} == {("jan", None), ("mar", "m1")}


def test_rejects_carry_their_line(spark, scratch):
    put(f"{scratch}/in/a.csv", 'id,name,day\n1,"a, b",2020-01-01\nx,ok,2020-01-02\n3,toolong,yesterday\n4\n5,"open,2020-01-01\n')
    got = {tuple(r) for r in load_rejects(spark, f"{scratch}/in", T.StructType.fromDDL("id int, name string, day date"),
                                          {"name": 5}).collect()}
    assert got == {("a.csv", "x,ok,2020-01-02", "id", "x", "bad_type"), ("a.csv", "3,toolong,yesterday", "name", "toolong", "too_long"),
                   ("a.csv", "3,toolong,yesterday", "day", "yesterday", "bad_type"), ("a.csv", "4", None, None, "malformed"),
                   ("a.csv", '5,"open,2020-01-01', None, None, "malformed")}


def test_exports_with_changing_columns_are_merged_by_name(spark, scratch):
    put(f"{scratch}/raw/1/a.csv", 'user,"item",note\n1,3,"a, ""b""\nc"\n,4,\n')
    put(f"{scratch}/raw/2/b.csv", 'note,item,size,none\n"",5.0,1e3,\nx,,-2,\n')
    report = file_loads.merge_event_exports(spark, f"{scratch}/raw", f"{scratch}/merged")
    assert {tuple(r) for r in report.collect()} == {("user", "bigint", 1, 1), ("item", "double", 2, 3), ("note", "string", 2, 2),
                                                    ("size", "double", 1, 2), ("none", "string", 1, 0)}
    rows = spark.read.parquet(f"{scratch}/merged").select("user", "item", "note", "size")
    assert {tuple(r) for r in rows.collect()} == {(1, 3.0, 'a, "b"\nc', None), (None, 4.0, None, None), (None, 5.0, None, 1000.0),
                                                  (None, None, "x", -2.0)}
