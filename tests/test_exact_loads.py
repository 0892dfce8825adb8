"""Loads and parsers keep every row and value as it is; rows are made for the tests."""

from pyspark.sql import functions as F

from starstream.functions.values import is_json_object, parse_json
from starstream.operators.relational import count_distinct_with_null
from starstream.plans.traffic import load_months, read_trips_table
from starstream.sinks import OPEN_FILES, reset_tables, write_csv, write_partitioned
from starstream.streaming.topics import select_topics


def test_json_must_be_one_whole_object(spark):
    texts = ['{"a":"x","d":"2020-02-01"}', '{"a":"x"} xx', '{"a":"x"},{"a":"y"}', '[{"a":"x"}]', '{"a":"x","d":"2020"}', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", is_json_object("t").alias("whole"), parse_json("t", "a string, d date").alias("v")).select("i", "whole", "v.a", "v.d")
    got = {r.i: (bool(r.whole), r.a, str(r.d)) for r in rows.collect()}
    assert got == {0: (True, "x", "2020-02-01"), 1: (False, None, "None"), 2: (False, None, "None"), 3: (False, None, "None"),
                   4: (True, "x", "None"), 5: (False, None, "None"), 6: (False, None, "None")}


def test_text_survives_csv_and_partition_folders(spark, scratch):
    rows = [(" lead", "a"), ("trail ", ""), ('q"uo,te', "001042")]
    table = spark.createDataFrame(rows, "text string, id string")
    write_csv(table, f"{scratch}/csv")
    back = spark.read.schema(table.schema).option("header", True).option("escape", '"').csv(f"{scratch}/csv")
    assert {r.text for r in back.collect()} == {r[0] for r in rows}
    for _ in range(2):
        write_partitioned(table, f"{scratch}/parts", ["id"])
    assert sorted(map(tuple, spark.read.schema(table.schema).parquet(f"{scratch}/parts").select("text", "id").collect())) == sorted(rows)
    write_partitioned(table.where("id = 'a'"), f"{scratch}/parts", ["id"])
    assert spark.read.parquet(f"{scratch}/parts").count() == 1


def test_one_csv_file_is_written_without_a_shuffle(spark, scratch):
    spark.range(0, 40, 1, 4).write.parquet(f"{scratch}/stored")
    stored, jobs = spark.read.parquet(f"{scratch}/stored"), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(scratch, "one CSV file")
    try:
        write_csv(stored, f"{scratch}/csv")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [len(jobs.getJobInfo(job).stageIds) for job in jobs.getJobIdsForGroup(scratch)] == [1]
    back = spark.read.option("header", True).csv(f"{scratch}/csv")
    assert len(back.inputFiles()) == 1 and sorted(int(r.id) for r in back.collect()) == list(range(40))


def test_rows_written_in_place_are_not_shuffled(spark, scratch):
    table = spark.range(0, 40, 1, 4).selectExpr("id", "int(id % 2) AS month")
    for _ in range(2):
        path = write_partitioned(table, f"{scratch}/parts", ["month"], in_place=True)
    stored = spark.read.parquet(path)
    assert sorted(map(tuple, stored.select("id", "month").collect())) == [(i, i % 2) for i in range(40)]
    # Four tasks made the rows, and each wrote its own to both folders.
    assert len(stored.inputFiles()) == 8
    assert spark.conf.get(OPEN_FILES) == "0"


def test_small_folders_are_shared_out_by_neighbours(spark, scratch):
    rows = [(year, f"a{i}", i) for year in range(2000, 2008) for i in range(50)]
    rows += [(None, "a1", 1), (2001, None, 2), (2001, "", 3), (2003, "a3", 3)]
    table = spark.createDataFrame(rows, "year int, artist string, n int").repartition(3)
    for _ in range(2):
        path = write_partitioned(table, f"{scratch}/songs", ["year", "artist"], tasks=4)
    stored = spark.read.parquet(path)
    assert sorted(map(tuple, stored.select("year", "artist", "n").collect()), key=str) == sorted(rows, key=str)
    files = [f.split("/")[-3:] for f in stored.inputFiles()]
    # Null and empty text share a folder, and no folder has files of two tasks.
    assert len(files) == len({(year, artist) for year, artist, _ in files}) == 8 * 50 + 2
    # A year is written by one task, or by the next one too where its share ends.
    assert len({(year, name.split("-")[1]) for year, _, name in files}) <= 9 + 4 - 1
    write_partitioned(table.limit(0), f"{scratch}/none", ["year", "artist"], tasks=4)


def test_recreated_tables_are_empty(spark, scratch):
    for _ in range(2):
        reset_tables(spark, "exact_loads", f"{scratch}/db", {"t": "id INT"})
        assert spark.table("exact_loads.t").count() == 0
        spark.sql("INSERT INTO exact_loads.t VALUES (1)")
        spark.sql("DROP TABLE exact_loads.t")


def test_month_without_accepted_rows_is_emptied(spark, scratch, tiny):
    raw = spark.read.parquet(f"{tiny}/trip_months.parquet")
    path = load_months(raw, f"{scratch}/trips", 2018, [5, 6])
    before = read_trips_table(spark, path).groupBy("month").count().collect()
    load_months(raw.withColumn("tripduration", F.when(F.col("month") != 6, F.col("tripduration")).otherwise("junk")), path, 2018, [6])
    assert {r.month: r["count"] for r in read_trips_table(spark, path).groupBy("month").count().collect()} == {
        r.month: r["count"] for r in before if r.month != 6}


def test_small_operators(spark):
    table = spark.createDataFrame([("a",), ("ab",)], "topic string")
    assert [r.topic for r in select_topics(table, pattern="^a").collect()] == ["a"]
    assert [tuple(r) for r in count_distinct_with_null(table.limit(0), ["topic"]).collect()] == [("topic", 0)]
