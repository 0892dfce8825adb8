"""Running streaming queries to completion and reading their results.

Three sink shapes cover every continuous job here:

* ``run_append``    - append-only results into a Parquet file sink; the sink's
  own log plus the checkpoint give exactly-once output across restarts.
* ``run_changelog`` - update/complete-mode aggregates; each micro-batch's
  changed rows are written under ``batch_id=<n>`` (overwriting that folder if
  the batch is replayed, so a restart never duplicates).  ``read_snapshot``
  turns the changelog into the current value per key.  With ``key`` the changes
  so far are summed up now and then, so that reading them doesn't get slower.
* ``run_fan_out``   - one stream, several sinks, computed once per batch.

``available_now`` processes everything present and stops, which is how a
scheduled job drives a stream; a long-running service passes a processing-time
trigger instead.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starstream.session import work_dir
from starstream.sinks.loads import Loads
from starstream.sources.files import list_files
from starstream.sources.tables import table_path


# Batches after which a changelog is summed up.
COMPACT_EVERY = 50
CAPTURED_FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("length", T.LongType()),
                               T.StructField("modified", T.TimestampType())])


def resumable_dir(spark: SparkSession, job: str, folder: str, tables: list[str]) -> str:
    """Folder for the checkpoint and output of a stream over captured ``tables``.

    It stays the same while the tables only gain files, so a later call goes on
    where the last one stopped.  Once a file that was read has changed or gone,
    as in a new capture, the folder is a new one, and the stream starts afresh.
    The files read are listed beside the output; like Spark's file streams, this
    holds their names on the driver.
    """
    root = work_dir(spark, job, folder)
    captures = Loads(spark, f"{root}/captures")
    present = {tuple(row) for table in tables
               for row in list_files(spark, table_path(folder, table)).select(*CAPTURED_FILES.names).collect()}
    entries = captures.finished().collect()
    run = max(entries)["mark"] if entries else None
    mine = [row["part"] for row in entries if row["mark"] == run]
    known = {tuple(row) for row in captures.read("files", CAPTURED_FILES, parts=mine).select(*CAPTURED_FILES.names).collect()}
    if run is None or not known <= present:
        run, known = uuid.uuid4().hex[:12], set()
    if present - known:
        captures.add({"files": spark.createDataFrame(sorted(present - known), CAPTURED_FILES).coalesce(1)}, mark=run)
    return f"{root}/{run}"


def _trigger(writer, available_now: bool, interval: str | None):
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True) if available_now else writer


def run_append(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
               interval: str | None = None, partition_by: list[str] | None = None,
               timeout_s: float | None = None):
    """Append the stream's rows to a Parquet table at ``path``."""
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = _trigger(w, available_now, interval).start()
    if available_now:
        q.awaitTermination(timeout_s)
    return q


def _write_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def run_changelog(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                  available_now: bool = True, interval: str | None = None,
                  timeout_s: float | None = None, key: list[str] | None = None):
    """Write each micro-batch's changed rows of an aggregating stream to ``path``.

    With ``key``, every ``COMPACT_EVERY`` batches the current rows are stored too.
    """
    write_batch = _write_batch(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id)
        if key is not None and batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_changelog(batch.sparkSession, path, key, batch_id)

    w = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(write))
    q = _trigger(w, available_now, interval).start()
    if available_now:
        q.awaitTermination(timeout_s)
    return q


def compact_changelog(spark: SparkSession, path: str, key: list[str], upto: int) -> None:
    """Store the last row per key of all batches up to ``upto``; readers then skip those batches."""
    rows = _latest_rows(_changes(spark, path).where(F.col("batch_id") <= upto), key)
    Loads(spark, f"{path}-state").add({"rows": rows.withColumn("part", F.lit("state"))}, parts=["state"], mark=str(upto))


def _changes(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The stored state, if there is one, and the batches after it."""
    log = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    state = Loads(spark, f"{path}-state")
    last = state.finished().first()
    if last is None:
        return log
    # Batches are folders, so those that the state covers are not opened.
    return state.read("rows", log.schema).select(*log.columns).unionByName(log.where(F.col("batch_id") > int(last["mark"])))


def _latest_rows(log: DataFrame, key: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in key and c != "batch_id"]
    last = F.max(F.struct("batch_id", *values)).alias("_last")
    return (log.groupBy(*key).agg(last) if key else log.agg(last)).select(*key, "_last.*")


def read_snapshot(spark: SparkSession, path: str, key: list[str], schema=None) -> DataFrame:
    """Current value per key: the row from the latest batch that changed it.

    Keys with no change yet are absent.  The reduction is an aggregate over the
    changelog, so it combines map-side like any other.
    """
    return _latest_rows(_changes(spark, path, schema), key).drop("batch_id")


def run_fan_out(stream: DataFrame, sinks: dict[str, Callable[[DataFrame, int], None]], checkpoint: str,
                available_now: bool = True, interval: str | None = None, timeout_s: float | None = None,
                output_mode: str = "append"):
    """Send each micro-batch to several sinks, computing the batch only once.

    Each sink must be idempotent for a given batch id (for example, overwrite a
    folder named after it), so a batch replayed after a failure is not doubled.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks.values():
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(each)
    q = _trigger(w, available_now, interval).start()
    if available_now:
        q.awaitTermination(timeout_s)
    return q


def batch_folder_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A sink writing each batch to ``path/batch_id=<n>`` (idempotent per batch)."""
    return _write_batch(path)


def console_sink(n: int = 20) -> Callable[[DataFrame, int], None]:
    """Show each batch on the driver's console, as a console sink would."""
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"batch {batch_id}")
        batch.show(n, truncate=False)
    return show

