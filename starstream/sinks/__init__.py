"""Sinks and load modes: Parquet tables, catalog tables, CSV and JDBC.

Catalog tables are always created with an explicit location under a folder the
caller passes in (normally below ``spark.checkpoint.dir``), so a warehouse built
by these loads lives on shared storage, never in a process-local default.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Files that one task may write at the same time; rows of further folders are sorted first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 100


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace the table at ``path``."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite",
                      tasks: int | None = None, in_place: bool = False) -> str:
    """Write a table partitioned by ``by``.

    ``rebalance`` on the partition columns gives each output folder a few
    well-sized files; adaptive execution splits a hot partition value across
    tasks instead of writing it from one task.  For very many small folders name
    a number of ``tasks``, which then share them out in the order of ``by``: folders
    below the same one mostly come from one task, so that few tasks have to create
    it and the commit can move it as a whole.

    ``in_place`` suits very many rows in few folders: each task writes the rows it
    has made, to a file in every folder, so they are neither shuffled nor sorted.
    These files are compressed harder.

    Folder names can't tell empty text from null, so the columns stay in the
    files and the folders are named after copies, ``<column>_folder``.
    """
    folders = [f"{column}_folder" for column in by]
    copied = df.withColumns({folder: F.col(column) for folder, column in zip(folders, by)})
    if not in_place:
        spread = copied.repartitionByRange(tasks, *folders) if tasks else copied.hint("rebalance", *folders)
        (spread.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*folders).parquet(path))
        return path
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, str(MOST_OPEN_FILES))
    try:
        (copied.write.mode(mode).option("partitionOverwriteMode", "static").option("compression", "zstd")
         .partitionBy(*folders).parquet(path))
    finally:
        conf.set(OPEN_FILES, before)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Export as CSV with a header, RFC 4180 quoting, no index column.

    ``single_file`` asks for one output file.  One task then reads ``df`` and writes
    it, so store the rows first if they take work to make: a stored Parquet table is
    several times smaller than the same rows in a shuffle.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))
    return path


def reset_tables(spark: SparkSession, db: str, location: str, ddl: dict[str, str]) -> list[str]:
    """Drop and create a database and its tables, then list them.

    ``ddl`` maps table name to a column list such as ``"id BIGINT, name STRING"``.
    Each table gets a new folder under ``location``, so it starts empty even where
    the catalog no longer knows what an earlier session wrote.
    """
    run = uuid.uuid4().hex[:12]
    spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{location}'")
    for name, cols in ddl.items():
        spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")
        spark.sql(f"CREATE TABLE {db}.{name} ({cols}) USING parquet "
                  f"LOCATION '{location}/{name}-{run}'")
    return [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {db}").collect()]


def _in_table_order(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    return df.select(*spark.table(table).columns)


def load_append(df: DataFrame, table: str) -> None:
    """``INSERT INTO ... SELECT``: append rows, matched to the table by name."""
    _in_table_order(df.sparkSession, df, table).write.insertInto(table, overwrite=False)


def load_truncate(df: DataFrame, table: str) -> None:
    """Empty the table, then load it: ``INSERT OVERWRITE``."""
    _in_table_order(df.sparkSession, df, table).write.insertInto(table, overwrite=True)


def replace_table_as(df: DataFrame, table: str, location: str) -> None:
    """Drop a table and recreate it from a query (``CREATE TABLE AS SELECT``)."""
    df.write.mode("overwrite").option("path", location).saveAsTable(table)


def write_bucketed(df: DataFrame, table: str, location: str, by: str, sort: list[str], buckets: int = 16) -> str:
    """Replace a catalog table stored in ``buckets`` by a hash of column ``by`` and sorted within them.

    A query for one value of ``by`` reads one bucket.  Choose the number of
    buckets so that one holds some hundred megabytes.
    """
    (df.repartition(buckets, by).write.mode("overwrite").option("path", location)
       .bucketBy(buckets, by).sortBy(*sort).saveAsTable(table))
    return table


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batchsize: int = 10_000, properties: dict | None = None) -> None:
    """Publish rows to a relational table in batches of ``batchsize`` per task."""
    (df.write.format("jdbc").mode(mode)
       .option("url", url).option("dbtable", table).option("batchsize", batchsize)
       .options(**(properties or {})).save())
