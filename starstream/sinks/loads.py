"""Tables that grow and change by whole loads, each of which counts as one step.

Parquet folders have no transactions: a job that dies halfway leaves some of its
files behind, and a rerun would add them twice.  ``Loads`` keeps every load in a
folder of its own and notes it in a list of finished loads as the last step.
Readers see finished loads only.  A load is made of named parts, such as months;
a later load of a part replaces it, and all other parts stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starstream.sources.tables import folder_exists

FINISHED = "load string, part string, mark string"


class Loads:
    """The tables below ``path``, which one job at a time writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def finished(self) -> DataFrame:
        """The load that each part comes from, with the mark that was left with it."""
        folder = f"{self.path}/finished"
        if not folder_exists(self.spark, folder):
            return self.spark.createDataFrame([], FINISHED)
        entries = self.spark.read.schema(FINISHED).parquet(folder)
        return entries.groupBy("part").agg(F.max_by(F.struct("load", "mark"), "load").alias("last")).select(
            "last.load", "part", "last.mark")

    def add(self, tables: dict[str, DataFrame], parts: list[str] | None = None, mark: str | None = None) -> None:
        """Write the rows of ``tables`` as one load.

        With ``parts`` each table has a column ``part`` that names the part of a
        row; parts without rows are emptied.  Without them the rows are added to
        what is there.
        """
        order = 0
        if folder_exists(self.spark, f"{self.path}/finished"):
            order = self.spark.read.schema(FINISHED).parquet(f"{self.path}/finished").select("load").distinct().count()
        load = f"{order:08d}-{uuid.uuid4().hex[:12]}"
        for name, table in tables.items():
            rows = table if parts else table.withColumn("part", F.lit(load))
            rows.write.partitionBy("part").parquet(f"{self.path}/{name}/load={load}")
        entries = [(load, part, mark) for part in parts or [load]]
        self.spark.createDataFrame(entries, FINISHED).coalesce(1).write.mode("append").parquet(f"{self.path}/finished")

    def read(self, name: str, schema: T.StructType, parts: list[str] | None = None) -> DataFrame:
        """Current rows of table ``name``, of all parts or of some, with the columns ``load`` and ``part``."""
        layout = T.StructType([*schema.fields, T.StructField("load", T.StringType()), T.StructField("part", T.StringType())])
        current = self.finished()
        if parts is not None:
            current = current.where(F.col("part").isin(parts))
        folders = [f"{row.load}/{row.part}" for row in current.collect()]
        if not folders or not folder_exists(self.spark, f"{self.path}/{name}"):
            return self.spark.createDataFrame([], layout)
        # Only folder names are compared here, so that files of other loads are not opened.
        return (self.spark.read.schema(layout).parquet(f"{self.path}/{name}")
                .where(F.concat_ws("/", "load", "part").isin(folders)))
