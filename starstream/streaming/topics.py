"""Topic transport: subscribe to topics by name or pattern, publish keyed JSON.

With a broker, ``read_kafka``/``write_kafka`` use Spark's Kafka source and sink.
A table of captured messages with the same columns (topic, partition, offset,
timestamp, key, value) is read as a stream by ``read_captured``, which applies
the same topic selection, so the jobs run unchanged against either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.functions.values import row_to_json
from starstream.sources.tables import read_table_stream


def select_topics(messages: DataFrame, topics: list[str] | None = None,
                  pattern: str | None = None) -> DataFrame:
    """Keep messages of the named topics, or of topics whose whole name matches ``pattern``."""
    if topics is not None:
        return messages.filter(F.col("topic").isin(topics))
    if pattern is not None:
        return messages.filter(F.col("topic").rlike(f"^(?:{pattern})$"))
    return messages


def read_captured(spark: SparkSession, folder: str, table: str, topics: list[str] | None = None,
                  pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a captured message table from the start, as a stream."""
    return select_topics(read_table_stream(spark, folder, table, max_files_per_trigger), topics, pattern)


def read_kafka(spark: SparkSession, servers: str, topics: list[str] | None = None,
               pattern: str | None = None, start: str = "earliest") -> DataFrame:
    """Subscribe to a broker by topic list or regex, replaying from ``start``.

    Keys and values arrive as bytes and are cast to text.
    """
    r = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    r = r.option("subscribePattern", pattern) if pattern else r.option("subscribe", ",".join(topics or []))
    df = r.option("startingOffsets", start).load()
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def as_topic_records(df: DataFrame, key_col: str) -> DataFrame:
    """Rows as topic records: ``key`` = one column's text, ``value`` = the row as JSON."""
    return df.select(F.col(key_col).cast("string").alias("key"), row_to_json(df).alias("value"))


def write_kafka(df: DataFrame, key_col: str, topic: str, servers: str, checkpoint: str):
    """Publish each row as keyed JSON to a broker topic, with a checkpoint."""
    return (as_topic_records(df, key_col).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
