"""Customer risk: change-feed customers joined to risk scores, continuously.

Two topics feed the job: customer profile changes (a JSON envelope wrapping
base64 customer JSON) and risk scores (plain JSON).  Decoded customers with an
email and birthday are joined to scores on ``customer = email`` and published
as keyed JSON.  The unbounded join keeps all state, as a customer may register
after their scores arrive.  The bounded join only matches broker times within a
day; it keeps messages in a table instead of state, so that late ones still meet
their partners, and reads no more of it than a day around each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starstream.functions.values import is_json_object
from starstream.sources.tables import folder_exists, read_table
from starstream.streaming.changefeed import (birth_years, decode_change_feed, parse_scores,
                                             reject_reasons)
from starstream.streaming.runner import (batch_folder_sink, read_snapshot, resumable_dir, run_append,
                                         run_changelog, run_fan_out)
from starstream.streaming.topics import as_topic_records, read_captured

# Tasks that one customer's scores are shared out to in a join.
SALTS = 16
JOIN_COLUMNS = ["customer", "score", "email", "birthYear"]
JOIN_SCHEMA = T.StructType([T.StructField("customer", T.StringType()), T.StructField("score", T.FloatType()),
                            T.StructField("email", T.StringType()), T.StructField("birthYear", T.StringType())])


# ------------------------------------------------------------- transforms

def risk_scores(messages: DataFrame) -> DataFrame:
    """One row per score message: partition, offset, customer, score."""
    return parse_scores(messages).select("partition", "offset", "customer", "score")


def customer_records(messages: DataFrame) -> DataFrame:
    """Decoded customers: partition, offset and the four customer fields."""
    return decode_change_feed(messages).select("partition", "offset", "customerName", "email", "phone",
                                               "birthDay")


def customer_birth_years(messages: DataFrame) -> DataFrame:
    return birth_years(decode_change_feed(messages)).select("email", "birthYear")


def customer_scores(messages: DataFrame) -> DataFrame:
    """``customer``, ``score``, time ``sent`` and ``salt``, which shares a customer's scores out over ``SALTS`` tasks."""
    return parse_scores(messages).select("customer", "score", F.col("timestamp").alias("sent"),
                                         F.pmod(F.xxhash64("partition", "offset"), F.lit(SALTS)).cast("int").alias("salt"))


def registrations(messages: DataFrame) -> DataFrame:
    """``email``, ``birthYear`` and time ``registered`` of usable customer records."""
    return birth_years(decode_change_feed(messages)).select("email", "birthYear", F.col("timestamp").alias("registered"))


def join_scores(scores: DataFrame, customers: DataFrame, within: str | None = None) -> DataFrame:
    """``customer_scores`` joined to ``registrations`` on ``customer = email`` (exact), as batches or streams.

    With ``within`` a pair matches only if it was sent that close together.  The
    few customer records are repeated for every salt.
    """
    repeated = customers.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    match = (F.col("customer") == F.col("email")) & (F.col("salt") == F.col("_salt"))
    if within:
        margin = F.expr(f"INTERVAL {within}")
        match &= F.col("sent").between(F.col("registered") - margin, F.col("registered") + margin)
    return scores.join(repeated, match).select(*JOIN_COLUMNS)


def topic_counts(messages: DataFrame) -> DataFrame:
    """Messages, complete-JSON messages and distinct partitions per topic."""
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(is_json_object("value")).alias("parsed"),
        F.size(F.collect_set("partition")).cast("long").alias("partitions"))


def latest_risk_state(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Per email, the latest customer record and the latest non-null score.

    Both feeds are unioned into one keyed aggregation (batch or streaming,
    update mode): ``max`` over a struct led by (timestamp, partition, offset)
    picks the latest of each kind; score rows are counted.
    """
    c = birth_years(decode_change_feed(customers)).select(
        F.col("email"), F.struct("timestamp", "partition", "offset", "birthYear").alias("c"),
        F.lit(None).cast("struct<timestamp:timestamp,partition:int,offset:bigint,score:float,riskDate:date>")
        .alias("s"))
    s = (parse_scores(scores).filter(F.col("customer").isNotNull() & F.col("score").isNotNull())
         .select(F.col("customer").alias("email"),
                 F.lit(None).cast("struct<timestamp:timestamp,partition:int,offset:bigint,birthYear:string>")
                 .alias("c"),
                 F.struct("timestamp", "partition", "offset", "score", "riskDate").alias("s")))
    return c.unionByName(s).groupBy("email").agg(
        F.max("c").alias("c"), F.max("s").alias("s"), F.count("s").alias("scores"))


def latest_risk_view(state: DataFrame) -> DataFrame:
    """Registered customers with at least one score: the live table's rows."""
    return (state.filter(F.col("c").isNotNull() & F.col("s").isNotNull())
            .select("email", F.col("c.birthYear").alias("birthYear"), F.col("s.score").alias("score"),
                    F.col("s.riskDate").alias("riskDate"), "scores"))


def risk_by_birth_year(latest: DataFrame) -> DataFrame:
    """Customers per year of birth with the mean, lowest and highest of their latest scores."""
    return latest.groupBy("birthYear").agg(
        F.count("*").alias("customers"), F.avg(F.col("score").cast("double")).alias("average_score"),
        F.min("score").alias("lowest_score"), F.max("score").alias("highest_score"))


def offer_views(scores: DataFrame, customers: DataFrame) -> None:
    """Name the parsed feeds ``parsed_scores`` and ``registered_customers`` for SQL, batch or streaming."""
    parse_scores(scores).createOrReplaceTempView("parsed_scores")
    birth_years(decode_change_feed(customers)).createOrReplaceTempView("registered_customers")


def feed_rejects(messages: DataFrame) -> DataFrame:
    """Change messages that give no usable customer, with the first failing reason."""
    return reject_reasons(messages).filter(F.col("reason").isNotNull()).select("partition", "offset", "reason")


# ----------------------------------------------------------- continuous jobs

def _publish(out: str) -> dict:
    """Sinks of the join: each row as topic record (key = customer, value = JSON), and as it is."""
    return {"topic": lambda b, i: batch_folder_sink(f"{out}/topic")(as_topic_records(b, "customer"), i),
            "rows": batch_folder_sink(f"{out}/rows")}


def risk_join_stream(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Join both captured topics as streams and publish each row; returns the rows published so far."""
    scores = read_captured(spark, folder, "score_feed", max_files_per_trigger=max_files_per_trigger)
    customers = read_captured(spark, folder, "profile_feed", max_files_per_trigger=max_files_per_trigger)
    run_fan_out(join_scores(customer_scores(scores), registrations(customers)), _publish(out), checkpoint=f"{out}/checkpoint")
    return _read_or_empty(spark, f"{out}/rows", JOIN_SCHEMA).select(*JOIN_COLUMNS)


def bounded_risk_join_stream(spark: SparkSession, folder: str, out: str, within: str = "24 hours",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The same for pairs sent ``within`` some time of each other, complete however late messages come.

    Each batch is stored by time, then joined to what is stored: its scores to all
    customer records, and earlier scores to its customer records.
    """
    score = read_captured(spark, folder, "score_feed", max_files_per_trigger=max_files_per_trigger)
    profile = read_captured(spark, folder, "profile_feed", max_files_per_trigger=max_files_per_trigger)
    messages = (customer_scores(score).withColumnsRenamed({"sent": "at"})
                .unionByName(registrations(profile).withColumnRenamed("registered", "at"), allowMissingColumns=True))
    schema = T.StructType([*messages.schema.fields, T.StructField("batch_id", T.LongType())])

    def join_stored(batch: DataFrame, batch_id: int) -> None:
        batch_folder_sink(f"{out}/messages")(batch.sort("at"), batch_id)
        stored = batch.sparkSession.read.schema(schema).parquet(f"{out}/messages").where(F.col("batch_id") <= batch_id)
        first, last = stored.where(F.col("batch_id") == batch_id).agg(F.min("at"), F.max("at")).first()
        margin = F.expr(f"INTERVAL {within}")
        near = stored.where(F.col("at").between(F.lit(first) - margin, F.lit(last) + margin))
        scores = near.where("email is null").select("customer", "score", F.col("at").alias("sent"), "salt", "batch_id")
        customers = near.where("email is not null").select("email", "birthYear", F.col("at").alias("registered"), "batch_id")
        new, old = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        pairs = (join_scores(scores.where(new).drop("batch_id"), customers.drop("batch_id"), within)
                 .unionByName(join_scores(scores.where(old).drop("batch_id"), customers.where(new).drop("batch_id"), within)))
        pairs.persist()
        for sink in _publish(out).values():
            sink(pairs, batch_id)
        pairs.unpersist()

    run_fan_out(messages, {"join": join_stored}, checkpoint=f"{out}/checkpoint")
    return _read_or_empty(spark, f"{out}/rows", JOIN_SCHEMA).select(*JOIN_COLUMNS)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if folder_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


COUNT_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("messages", T.LongType()),
                             T.StructField("parsed", T.LongType()), T.StructField("partitions", T.LongType())])


def topic_counts_stream(spark: SparkSession, folder: str, out: str) -> DataFrame:
    both = read_captured(spark, folder, "profile_feed").unionByName(read_captured(spark, folder, "score_feed"))
    run_changelog(topic_counts(both), f"{out}/changelog", f"{out}/checkpoint", output_mode="update", key=["topic"])
    return read_snapshot(spark, f"{out}/changelog", ["topic"]).select(*COUNT_SCHEMA.fieldNames())


def latest_customer_risk_stream(spark: SparkSession, folder: str, out: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    state = latest_risk_state(
        read_captured(spark, folder, "score_feed", max_files_per_trigger=max_files_per_trigger),
        read_captured(spark, folder, "profile_feed", max_files_per_trigger=max_files_per_trigger))
    run_changelog(state, f"{out}/changelog", f"{out}/checkpoint", output_mode="update", key=["email"])
    return latest_risk_view(read_snapshot(spark, f"{out}/changelog", ["email"]))


def feed_rejects_stream(spark: SparkSession, folder: str, out: str) -> DataFrame:
    run_append(feed_rejects(read_captured(spark, folder, "profile_feed")), f"{out}/quarantine",
               f"{out}/checkpoint")
    schema = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                           T.StructField("reason", T.StringType())])
    return _read_or_empty(spark, f"{out}/quarantine", schema)


# ------------------------------------------------------------------ jobs

def risk_scores_job(spark, folder):
    return risk_scores(read_table(spark, folder, "score_feed"))


def customer_change_decode_job(spark, folder):
    return customer_records(read_table(spark, folder, "profile_feed"))


def customer_birth_years_job(spark, folder):
    return customer_birth_years(read_table(spark, folder, "profile_feed"))


def risk_join_job(spark, folder):
    return risk_join_stream(spark, folder, resumable_dir(spark, "risk_join", folder, ["profile_feed", "score_feed"]))


def risk_join_bounded_job(spark, folder):
    out = resumable_dir(spark, "risk_join_bounded", folder, ["profile_feed", "score_feed"])
    return bounded_risk_join_stream(spark, folder, out)


def risk_topic_counts_job(spark, folder):
    return topic_counts_stream(spark, folder, resumable_dir(spark, "risk_topic_counts", folder, ["profile_feed", "score_feed"]))


def latest_customer_risk_job(spark, folder):
    return latest_customer_risk_stream(
        spark, folder, resumable_dir(spark, "latest_customer_risk", folder, ["profile_feed", "score_feed"]))


def customer_feed_rejects_job(spark, folder):
    return feed_rejects_stream(spark, folder, resumable_dir(spark, "customer_feed_rejects", folder, ["profile_feed"]))


def risk_by_birth_year_job(spark, folder):
    offer_views(read_captured(spark, folder, "score_feed"), read_captured(spark, folder, "profile_feed"))
    out = resumable_dir(spark, "risk_by_birth_year", folder, ["profile_feed", "score_feed"])
    return risk_by_birth_year(latest_customer_risk_stream(spark, folder, out))
